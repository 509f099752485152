"""Serve analytics over match summaries and serve points.

Aggregations keyed by player, year or tournament run as partial (map-side)
aggregations, so a player who appears in a large share of all matches is
combined per task before the shuffle instead of landing whole in one task.
Point-level statistics are counted per match and serving side in the same
aggregation that assesses the matches, so the point log is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.notation import NOT_FOUND, SERVE_DIRECTION
from courtline.operators.matches import assess_matches, player_entries
from courtline.operators.ranking import top_k


def mean_of_tenths(c: str):
    """Mean of values carrying one decimal: an exact decimal sum divided once in double.

    Summing doubles in task order can differ in the last bit between runs
    and engines; the decimal sum cannot, so the mean is the same double
    everywhere.
    """
    return F.sum(F.col(c).cast("decimal(38,1)")).cast("double") / F.count(c)


def top_first_serve_by_year(summary: DataFrame, k: int = 10, min_matches: int = 5) -> DataFrame:
    """Per year, the ``k`` best average first-serve percentages (at least ``min_matches``)."""
    per = (player_entries(summary).groupBy("year", "player")
           .agg(F.count(F.lit(1)).alias("matches"), mean_of_tenths("first_serve_pctg").alias("avg_first_serve_pctg"))
           .where(F.col("matches") >= min_matches))
    ranked = top_k(per, ["year"], [F.desc("avg_first_serve_pctg"), F.asc("player")], k)
    return ranked.select("year", "rank", "player", "matches", "avg_first_serve_pctg")


def player_year_serve_trend(summary: DataFrame) -> DataFrame:
    """Per player and year: matches, wins, average first serve and change from the prior year."""
    per = (player_entries(summary).groupBy("player", "year")
           .agg(F.count(F.lit(1)).alias("matches"),
                F.count_if("win").alias("wins"),
                mean_of_tenths("first_serve_pctg").alias("avg_first_serve_pctg")))
    w = Window.partitionBy("player").orderBy("year")
    prev = F.lag(F.struct("year", "avg_first_serve_pctg")).over(w)
    return (per.withColumn("prev", prev)
            .select("player", "year", "matches", "wins", "avg_first_serve_pctg",
                    F.col("prev.year").alias("prev_year"),
                    (F.col("avg_first_serve_pctg") - F.col("prev.avg_first_serve_pctg")).alias("change")))


def approx_first_serve_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per player, approximate quartiles of per-match first-serve percentage.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default
    accuracy the rank error is at most n / 10000.
    """
    e = player_entries(summary)
    q = F.percentile_approx("first_serve_pctg", [0.25, 0.5, 0.75], accuracy)
    return (e.groupBy("player")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("player", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_distinct_players_per_year(summary: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year: exact match count and a HyperLogLog++ count of distinct players.

    One pass over the two entries of each match: matches are half the
    entries, players a mergeable sketch per task.
    """
    names = summary.select("year", F.explode(F.array("player1", "player2")).alias("player"))
    return names.groupBy("year").agg(
        (F.count(F.lit(1)) / 2).cast("bigint").alias("matches"),
        F.approx_count_distinct("player", rsd).alias("players"))


def player_career_serve_stats(summary: DataFrame) -> DataFrame:
    """Per player over all matches: counts, mean serve percentages, double faults, years."""
    return (player_entries(summary).groupBy("player")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if("win").alias("wins"),
                 mean_of_tenths("first_serve_pctg").alias("avg_first_serve_pctg"),
                 mean_of_tenths("second_serve_pctg").alias("avg_second_serve_pctg"),
                 F.sum("double_faults").alias("double_faults"),
                 F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))


def head_to_head(summary: DataFrame) -> DataFrame:
    """Per unordered pair of players: matches and wins of each."""
    a = F.least("player1", "player2")
    b = F.greatest("player1", "player2")
    return (summary.groupBy(a.alias("player_a"), b.alias("player_b"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("winner") == a).alias("wins_a"),
                 F.count_if(F.col("winner") == b).alias("wins_b")))


def tournament_year_serve_stats(summary: DataFrame) -> DataFrame:
    """Per tournament and year: matches, mean serve percentages, double faults."""
    return (player_entries(summary).groupBy("tournament", "year")
            .agg((F.count(F.lit(1)) / 2).cast("bigint").alias("matches"),
                 mean_of_tenths("first_serve_pctg").alias("avg_first_serve_pctg"),
                 mean_of_tenths("second_serve_pctg").alias("avg_second_serve_pctg"),
                 F.sum("double_faults").alias("double_faults")))


def serve_stats_rollup(summary: DataFrame) -> DataFrame:
    """Serve measures of every player by tournament and year, by each of them, and overall, in one pass.

    ``level`` names the columns that a row is about; the others are null.
    """
    by = ["player", "tournament", "year"]
    levels = [by, ["player", "year"], ["player", "tournament"], ["player"], ["tournament", "year"], ["tournament"], ["year"], []]
    about = F.concat_ws(", ", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    return (player_entries(summary).groupingSets([[F.col(c) for c in level] for level in levels], *by)
            .agg(about.alias("level"), F.count(F.lit(1)).alias("entries"), F.count_if("win").alias("wins"),
                 mean_of_tenths("first_serve_pctg").alias("avg_first_serve_pctg"),
                 mean_of_tenths("second_serve_pctg").alias("avg_second_serve_pctg"),
                 F.sum("double_faults").alias("double_faults"))
            .select("level", *by, "entries", "wins", "avg_first_serve_pctg", "avg_second_serve_pctg", "double_faults"))


def _served_by_player(clean: DataFrame, counts: dict[str, Column], receiver: bool = False) -> DataFrame:
    """Per player of a usable match, how many points served meet each condition of ``counts``.

    The counts are taken in the aggregation that assesses the matches, so
    the points are read and grouped once.  With ``receiver`` the points are
    those that the player received.
    """
    both = {f"{name}_{side}": F.count_if((F.col("server") == side) & cond)
            for side in ("1", "2") for name, cond in counts.items()}
    usable = assess_matches(clean, both).where(F.col("reason").isNull())
    sides = [F.struct(F.col(f"player{me}").alias("player"), *[F.col(f"{name}_{side}").alias(name) for name in counts])
             for side, me in (("1", "2" if receiver else "1"), ("2", "1" if receiver else "2"))]
    return (usable.select(F.inline(F.array(*sides)))
            .groupBy("player").agg(*[F.sum(name).alias(name) for name in counts]))


def serve_direction_mix(clean: DataFrame) -> DataFrame:
    """Per player, how first serves spread over wide, body, T and other directions."""
    labels = [*SERVE_DIRECTION.values(), NOT_FOUND]
    per = _served_by_player(clean, {label: F.col("first_direction") == label for label in labels})
    total = sum((F.col(f"`{label}`") for label in labels), F.lit(0))
    spread = F.array(*[F.struct(F.lit(label).alias("first_direction"), F.col(f"`{label}`").alias("n"))
                       for label in labels])
    return (per.select("player", total.alias("total"), F.inline(spread)).where(F.col("n") > 0)
            .select("player", "first_direction", "n", (F.col("n") / F.col("total")).alias("share")))


def ace_and_volley_rates(clean: DataFrame) -> DataFrame:
    """Per player: points served, aces, serve-and-volley points, double faults, ace rate."""
    ff = F.col("first_fault")
    aces = (F.coalesce(F.col("first_ace"), F.lit(False))
            | (ff & F.coalesce(F.col("second_ace"), F.lit(False))))
    snv = (F.col("first_snv") & ~ff) | (ff & F.col("second_snv"))
    return (_served_by_player(clean, {"served": F.lit(True), "aces": aces, "snv": snv,
                                      "double_faults": ff & F.col("second_fault")})
            .withColumn("ace_rate", F.col("aces") / F.col("served")))


def serve_points_won(clean: DataFrame) -> DataFrame:
    """Per player: share of points won behind the first serve and behind the second.

    A point counts for the server (side ``1`` or ``2``) of a usable match.
    First-serve points are those whose first serve went in; second-serve
    points those with a first fault (double faults included, as lost).  The
    server won when ``point_winner`` equals ``server``.
    """
    ff = F.col("first_fault")
    won = F.coalesce(F.col("point_winner") == F.col("server"), F.lit(False))
    agg = _served_by_player(clean, {
        "served": F.lit(True), "first_in": ~ff, "first_won": ~ff & won, "second_played": ff, "second_won": ff & won})
    return agg.select("player", "served", "first_in", "first_won", "second_played", "second_won",
                      F.try_divide(F.col("first_won").cast("double"), F.col("first_in")).alias("first_won_pct"),
                      F.try_divide(F.col("second_won").cast("double"), F.col("second_played")).alias("second_won_pct"))


def return_points_won(clean: DataFrame) -> DataFrame:
    """Per player: points received and won against the first serve and the second.

    A point counts for the receiver (the side that did not serve) of a usable
    match.  Against the first serve are the points whose first serve went
    in; against the second those with a first fault (double faults included,
    as won).  The receiver won when ``point_winner`` is the receiving side.
    """
    ff = F.col("first_fault")
    other = F.when(F.col("server") == "1", F.lit("2")).otherwise(F.lit("1"))
    won = F.coalesce(F.col("point_winner") == other, F.lit(False))
    agg = _served_by_player(clean, {
        "received": F.lit(True), "first_faced": ~ff, "first_won": ~ff & won, "second_faced": ff,
        "second_won": ff & won}, receiver=True)
    won_all = F.col("first_won") + F.col("second_won")
    return agg.select("player", "received", "first_faced", "first_won", "second_faced", "second_won",
                      F.try_divide(won_all.cast("double"), F.col("received")).alias("won_pct"),
                      F.try_divide(F.col("first_won").cast("double"), F.col("first_faced")).alias("first_won_pct"),
                      F.try_divide(F.col("second_won").cast("double"), F.col("second_faced")).alias("second_won_pct"))
