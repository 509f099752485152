"""How players had served and fared in the time before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.matches import player_entries

MEASURES = ("first_serve_pctg", "second_serve_pctg", "double_faults")


def player_form(summary: DataFrame, days: int = 365) -> DataFrame:
    """Two rows per match: each player's matches of the ``days`` before it, matches of the same day left out.

    Entries are summed up per player and day first, so what a player's window
    runs over is bounded by the calendar and not by the number of matches.
    """
    entries = player_entries(summary)
    # Decimal sums are exact in any order.
    sums = {f"sum_{m}": F.sum(F.col(m).cast("decimal(28,1)")) for m in MEASURES}
    daily = entries.groupBy("player", "match_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("win").alias("won"), *[s.alias(name) for name, s in sums.items()])
    before = Window.partitionBy("player").orderBy(F.unix_date("match_date")).rangeBetween(-days, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    form = daily.select(
        "player", "match_date", n.alias("matches"), F.coalesce(F.sum("won").over(before), F.lit(0)).alias("wins"),
        *[F.try_divide(F.sum(f"sum_{m}").over(before).cast("double"), n).alias(f"avg_{m}") for m in MEASURES],
        F.date_diff("match_date", F.max("match_date").over(before)).alias("days_since_last"))
    return (entries.select("match_id", "player", "match_date").join(form, ["player", "match_date"])
            .select("match_id", "player", "match_date", "matches", "wins", *[f"avg_{m}" for m in MEASURES], "days_since_last"))
