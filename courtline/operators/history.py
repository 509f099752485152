"""Nested player histories: player -> map of match id -> measures and match data.

Histories are nested per player and match month, so one row holds at most a
month of one player's matches, however long the career.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.match_ids import parse_match_id


def player_histories(features: DataFrame) -> DataFrame:
    """One row per (player, year, month): ``matches`` maps match id to measures and match data."""
    per = (features.groupBy("player", "match_id")
           .agg(F.max(F.struct("first_serve_pctg", "second_serve_pctg", "double_faults", "win")).alias("m")))
    p = parse_match_id(F.col("match_id"))
    entry = F.struct(
        F.col("match_id").alias("key"),
        F.struct("m.first_serve_pctg", "m.second_serve_pctg", "m.double_faults", "m.win",
                 F.struct(p["year"].alias("year"), p["tournament"].alias("tournament"),
                          p["round"].alias("round")).alias("match_data")).alias("value"))
    rows = per.select("player", "match_id", p["year"].alias("year"),
                      F.month(p["match_date"]).alias("month"), entry.alias("e"))
    return (rows.groupBy("player", "year", "month")
            .agg(F.map_from_entries(F.array_sort(F.collect_list("e"))).alias("matches"))
            .withColumn("n_matches", F.size("matches").cast("bigint")))


def explode_player_histories(histories: DataFrame) -> DataFrame:
    """One flat row per player and match from the nested histories."""
    return (histories.select("player", F.explode("matches").alias("match_id", "v"))
            .select("player", "match_id", "v.first_serve_pctg", "v.second_serve_pctg", "v.double_faults", "v.win",
                    "v.match_data.year", "v.match_data.tournament", "v.match_data.round"))
