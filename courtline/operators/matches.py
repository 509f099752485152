"""Match-level operators: id parsing, winners, serve statistics, rejects.

One partial aggregation over the clean points (keyed by ``match_id``)
yields everything a match needs: the last point's winner by natural point
order (``max_by`` with a total order key, no window sort) and conditional
counts per serving side.  The id is parsed after the aggregation, once
per match rather than once per point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import match_ids
from courtline.operators.points import last_point_key, serve_flags

NO_WINNER = "no_winner"
NO_SERVICE_POINTS = "no_service_points"
SAME_PLAYERS = "same_players"

SUMMARY_COLUMNS = [
    "match_id", "match_date", "year", "tournament", "round", "player1", "player2",
    "winner", "loser",
    "p1_first_serve_pctg", "p1_second_serve_pctg", "p1_double_faults",
    "p2_first_serve_pctg", "p2_second_serve_pctg", "p2_double_faults",
]


def parse_match_ids(clean: DataFrame) -> DataFrame:
    """Every distinct match id parsed, or the reason it cannot be used."""
    ids = clean.select("match_id").where(F.col("match_id").isNotNull()).distinct()
    return ids.select("match_id", match_ids.parse_match_id(F.col("match_id")).alias("p")).select("match_id", "p.*")


def rounded_percentage(k, n):
    """``k / n * 100`` rounded half to even to one decimal (1/16 -> 6.2)."""
    return F.bround(F.try_divide(k.cast("double"), n.cast("double")) * F.lit(100.0), 1)


def match_stats(clean: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Per match id: point count, last point winner, per-side serve counts and the aggregates in ``more``."""
    pts = serve_flags(clean)
    stats = []
    for side in ("1", "2"):
        on = F.col("server") == F.lit(side)
        fault = F.col("first_fault")
        dbl = fault & F.col("second_fault")
        stats += [
            F.count_if(on).alias(f"n{side}"),
            F.count_if(on & fault).alias(f"f{side}"),
            F.count_if(on & dbl).alias(f"d{side}"),
        ]
    return pts.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max_by(F.col("point_winner"), last_point_key()).alias("last_winner"),
        *stats,
        *[agg.alias(name) for name, agg in (more or {}).items()],
    )


def _side_measures(side: str):
    n, f, d = F.col(f"n{side}"), F.col(f"f{side}"), F.col(f"d{side}")
    return [
        rounded_percentage(n - f, n).alias(f"p{side}_first_serve_pctg"),
        F.when(f == 0, F.lit(100.0)).otherwise(rounded_percentage(f - d, f)).alias(f"p{side}_second_serve_pctg"),
        d.alias(f"p{side}_double_faults"),
    ]


def assess_matches(clean: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Every distinct match id with its parsed fields, statistics and reason.

    ``more`` names further aggregates over the match's points and their serve
    flags, taken in the same pass.

    ``reason`` is null for a usable match, else the first of
    ``bad_match_id``/``bad_date``, ``no_winner``, ``no_service_points`` and
    ``same_players``.
    """
    return judge_stats(match_stats(clean, more), list(more or {}))


def judge_stats(stats: DataFrame, more: list[str]) -> DataFrame:
    """As :func:`assess_matches`, from the columns of :func:`match_stats` and the further columns ``more``."""
    s = stats.withColumn("p", match_ids.parse_match_id(F.col("match_id")))
    lw = F.col("last_winner")
    has2 = F.coalesce(F.contains(lw, F.lit("2")), F.lit(False))
    has1 = F.coalesce(F.contains(lw, F.lit("1")), F.lit(False))
    reason = (F.when(F.col("p.status") != F.lit(match_ids.OK), F.col("p.status"))
              .when(~(has1 | has2), F.lit(NO_WINNER))
              .when((F.col("n1") == 0) | (F.col("n2") == 0), F.lit(NO_SERVICE_POINTS))
              .when(F.col("p.player1") == F.col("p.player2"), F.lit(SAME_PLAYERS)))
    winner = F.when(has2, F.col("p.player2")).otherwise(F.col("p.player1"))
    loser = F.when(has2, F.col("p.player1")).otherwise(F.col("p.player2"))
    return s.select(
        "match_id", reason.alias("reason"), "n_points",
        "p.match_date", "p.year", "p.tournament", "p.round", "p.player1", "p.player2",
        winner.alias("winner"), loser.alias("loser"),
        *_side_measures("1"), *_side_measures("2"), *more,
    )


def match_summary(clean: DataFrame) -> DataFrame:
    """One row per usable match: metadata, winner, loser and serve measures."""
    return assess_matches(clean).where(F.col("reason").isNull()).select(*SUMMARY_COLUMNS)


def match_rejects(clean: DataFrame) -> DataFrame:
    """Every distinct match id that cannot become a match, with its reason."""
    return assess_matches(clean).where(F.col("reason").isNotNull()).select("match_id", "reason", "n_points")


def player_entries(summary: DataFrame) -> DataFrame:
    """Two entries per match: each side with its own measures and win flag."""
    sides = []
    for s in ("1", "2"):
        sides.append(F.struct(
            F.col(f"player{s}").alias("player"),
            (F.col("winner") == F.col(f"player{s}")).alias("win")
            if s == "1" else (F.col("winner") != F.col("player1")).alias("win"),
            F.col(f"p{s}_first_serve_pctg").alias("first_serve_pctg"),
            F.col(f"p{s}_second_serve_pctg").alias("second_serve_pctg"),
            F.col(f"p{s}_double_faults").alias("double_faults"),
        ))
    return summary.select("match_id", "match_date", "year", "tournament", "round",
                          F.inline(F.array(*sides)))
