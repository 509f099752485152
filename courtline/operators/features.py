"""Player-match features: the unpivot of matches and the feature-file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ["player", "match_id", "first_serve_pctg", "second_serve_pctg", "double_faults", "win"]


def player_match_features(matches: DataFrame) -> DataFrame:
    """Two rows per stored match, one per side; side 2 wins whenever side 1 does not.

    ``matches`` carries the stored names of both player ids (``player1``,
    ``player2``), as the merged match table does.
    """
    p1_won = F.coalesce(F.col("winner_id") == F.col("player1_id"), F.lit(False))
    sides = [
        F.struct(F.col("player1").alias("player"), F.col("match_id"),
                 F.col("p1_first_serve_pctg").alias("first_serve_pctg"),
                 F.col("p1_second_serve_pctg").alias("second_serve_pctg"),
                 F.col("p1_double_faults").cast("bigint").alias("double_faults"),
                 p1_won.alias("win")),
        F.struct(F.col("player2").alias("player"), F.col("match_id"),
                 F.col("p2_first_serve_pctg").alias("first_serve_pctg"),
                 F.col("p2_second_serve_pctg").alias("second_serve_pctg"),
                 F.col("p2_double_faults").cast("bigint").alias("double_faults"),
                 (~p1_won).alias("win")),
    ]
    return matches.select(F.inline(F.array(*sides)))


NULL_LABEL = "null_label"
NULL_FEATURE = "null_feature"
OUT_OF_RANGE = "out_of_range"


def flag_feature_rows(features: DataFrame) -> DataFrame:
    """Every feature row with ``problem``: null when usable, else the first reason."""
    fs, ss, df = F.col("first_serve_pctg"), F.col("second_serve_pctg"), F.col("double_faults")

    def outside(c):
        return F.coalesce((c < 0) | (c > 100) | F.isnan(c), F.lit(False))

    problem = (F.when(F.col("win").isNull(), F.lit(NULL_LABEL))
               .when(fs.isNull() | df.isNull(), F.lit(NULL_FEATURE))
               .when(outside(fs) | outside(ss) | (df < 0), F.lit(OUT_OF_RANGE)))
    return features.select(*FEATURE_COLUMNS, problem.alias("problem"))


def training_rows(features: DataFrame) -> DataFrame:
    """Rows usable for modelling: both model features and the label present."""
    return features.where(
        F.col("first_serve_pctg").isNotNull() & F.col("double_faults").isNotNull() & F.col("win").isNotNull())
