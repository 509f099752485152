"""Jobs over the stored player, tournament and match tables.

``build_match_tables`` is the whole load: points become match rows, bad
matches are rejected, and players, tournaments and matches are merged into
new snapshots written below an output folder.  The other jobs answer one
question each about the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import changes, features, history, matches, points, search, tables
from courtline.session import reliable_checkpoint, scratch_path
from courtline.sources.tables import (
    parse_points_csv, read_player_match_csv, read_table, write_parquet, write_player_match_csv,
)

STORE_TABLES = ("player_store", "tournament_store", "match_store")


def _accepted_and_rejected(spark: SparkSession, raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Assess every match id once, write the assessment, and split it."""
    write_parquet(matches.assess_matches(points.clean_points(raw)), f"{out}/assessed")
    assessed = spark.read.parquet(f"{out}/assessed")
    summary = assessed.where(F.col("reason").isNull()).select(*matches.SUMMARY_COLUMNS)
    rejects = assessed.where(F.col("reason").isNotNull()).select("match_id", "reason", "n_points")
    return summary, rejects


def load_matches(spark: SparkSession, raw: DataFrame, players: DataFrame, tournaments: DataFrame,
                 stored_matches: DataFrame, out: str) -> DataFrame:
    """Whole load of raw points into new snapshots below ``out``; returns the merged match table.

    Writes ``rejects``, ``players``, ``tournaments`` and ``matches`` (the last
    partitioned by year).  The stored inputs are only read.
    """
    summary, rejects = _accepted_and_rejected(spark, raw, out)
    write_parquet(rejects, f"{out}/rejects")
    write_parquet(tables.upsert_players(players, summary).drop("is_new"), f"{out}/players")
    write_parquet(tables.upsert_tournaments(tournaments, summary).drop("is_new"), f"{out}/tournaments")
    new_players = spark.read.parquet(f"{out}/players")
    new_tournaments = spark.read.parquet(f"{out}/tournaments")
    merge = tables.upsert_matches(stored_matches, new_players, new_tournaments, summary)
    write_parquet(merge.merged, f"{out}/matches", partition_by=["year"])
    return spark.read.parquet(f"{out}/matches").select(*tables.MATCH_COLUMNS, "player1", "player2", "tournament", "year")


def _stores(spark: SparkSession, base: str):
    return [read_table(spark, base, t) for t in STORE_TABLES]


def build_match_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the point log of ``base`` into snapshots of its stored tables."""
    out = out or scratch_path(spark, "match-tables")
    players, tournaments, stored = _stores(spark, base)
    return load_matches(spark, read_table(spark, base, "points"), players, tournaments, stored, out)


def load_points_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the delivered CSV files of ``base`` into snapshots of its stored tables."""
    out = out or scratch_path(spark, "csv-load")
    write_parquet(parse_points_csv(read_table(spark, base, "points_csv")), f"{out}/points")
    players, tournaments, stored = _stores(spark, base)
    return load_matches(spark, spark.read.parquet(f"{out}/points"), players, tournaments, stored, out)


def export_player_match_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whole export: load, unpivot every stored match and write the feature CSV."""
    out = out or scratch_path(spark, "feature-export")
    merged = build_match_tables(spark, base, f"{out}/tables")
    write_player_match_csv(features.player_match_features(merged), f"{out}/features")
    return read_player_match_csv(spark, f"{out}/features")


def _summary(spark: SparkSession, base: str) -> DataFrame:
    """Accepted matches, materialised once for the merges that read them repeatedly."""
    return reliable_checkpoint(matches.match_summary(points.clean_points(read_table(spark, base, "points"))))


def upsert_players(spark: SparkSession, base: str) -> DataFrame:
    return tables.upsert_players(read_table(spark, base, "player_store"), _summary(spark, base))


def upsert_tournaments(spark: SparkSession, base: str) -> DataFrame:
    return tables.upsert_tournaments(read_table(spark, base, "tournament_store"), _summary(spark, base))


def _merge(spark: SparkSession, base: str) -> tables.MatchMerge:
    summary = _summary(spark, base)
    players, tournaments, stored = _stores(spark, base)
    new_players = tables.upsert_players(players, summary).drop("is_new")
    new_tournaments = tables.upsert_tournaments(tournaments, summary).drop("is_new")
    return tables.upsert_matches(stored, new_players, new_tournaments, summary)


def upsert_matches(spark: SparkSession, base: str) -> DataFrame:
    return _merge(spark, base).merged


def overwritten_matches(spark: SparkSession, base: str) -> DataFrame:
    return _merge(spark, base).overwritten


def validate_matches(spark: SparkSession, base: str) -> DataFrame:
    players, tournaments, stored = _stores(spark, base)
    return tables.validate_matches(stored, players, tournaments)


def denormalized_matches(spark: SparkSession, base: str) -> DataFrame:
    players, tournaments, stored = _stores(spark, base)
    return tables.denormalized_matches(stored, players, tournaments)


def apply_deletions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the admin deletions and write the reduced snapshots below ``out``."""
    out = out or scratch_path(spark, "deletions")
    players, tournaments, stored = _stores(spark, base)
    d = tables.apply_deletions(read_table(spark, base, "delete_requests"), players, tournaments, stored)
    write_parquet(d.deleted, f"{out}/deleted")
    write_parquet(d.players, f"{out}/players")
    write_parquet(d.tournaments, f"{out}/tournaments")
    write_parquet(d.matches, f"{out}/matches")
    return spark.read.parquet(f"{out}/deleted")


def duplicate_player_names(spark: SparkSession, base: str) -> DataFrame:
    return tables.duplicate_player_names(read_table(spark, base, "player_store"))


def merge_duplicate_players(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge players whose names differ in case and spacing only; writes players, merged ids and matches."""
    out = out or scratch_path(spark, "player-merge")
    players = read_table(spark, base, "joined_player_store")
    write_parquet(tables.merged_player_ids(players), f"{out}/merged_ids")
    merged = spark.read.parquet(f"{out}/merged_ids")
    write_parquet(players.join(merged, "player_id", "left_anti"), f"{out}/players")
    write_parquet(tables.replace_players(read_table(spark, base, "joined_match_store"), merged), f"{out}/matches")
    return spark.read.parquet(f"{out}/matches")


def match_table_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What joining and merging a second store changed in the match table, written as a table of its own."""
    out = out or scratch_path(spark, "match-changes")
    new = merge_duplicate_players(spark, base, f"{out}/merge")
    write_parquet(changes.table_changes(read_table(spark, base, "match_store"), new), f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


def match_store_duplicate_keys(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the point log into stored matches that repeat keys; afterwards each key has one row.

    Writes the merged matches, and every stored row that went with the id of
    the row that stays.
    """
    out = out or scratch_path(spark, "key-merge")
    summary = _summary(spark, base)
    stored = read_table(spark, base, "joined_match_store")
    players = reliable_checkpoint(
        tables.upsert_players(read_table(spark, base, "joined_player_store"), summary).drop("is_new"))
    tournaments = reliable_checkpoint(
        tables.upsert_tournaments(read_table(spark, base, "tournament_store"), summary).drop("is_new"))
    single = reliable_checkpoint(tables.one_row_per_key(stored))
    write_parquet(stored.join(single.select(*tables.MATCH_KEY, F.col("id").alias("stays")), tables.MATCH_KEY)
                  .where("id != stays").select(*tables.MATCH_COLUMNS, "stays"), f"{out}/dropped")
    merge = tables.upsert_matches(single, players, tournaments, summary, next_id=tables.first_free_id(stored, "id"))
    counted = merge.merged.join(single.select("id", "n_stored"), "id", "left")
    write_parquet(counted.withColumn("n_stored", F.coalesce("n_stored", F.lit(0)).cast("bigint")), f"{out}/matches")
    return spark.read.parquet(f"{out}/matches")


def player_view_rows(spark: SparkSession, base: str) -> DataFrame:
    return tables.player_view_rows(read_table(spark, base, "player_views"),
                                   read_table(spark, base, "player_store"),
                                   read_table(spark, base, "match_features"))


def load_match_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Flag unusable feature rows; quarantine them apart from the usable ones."""
    out = out or scratch_path(spark, "feature-check")
    flagged = features.flag_feature_rows(read_table(spark, base, "match_features"))
    write_parquet(flagged, f"{out}/flagged")
    checked = spark.read.parquet(f"{out}/flagged")
    write_parquet(checked.where(F.col("problem").isNull()).drop("problem"), f"{out}/usable")
    write_parquet(checked.where(F.col("problem").isNotNull()), f"{out}/quarantine")
    return checked


def search_players(spark: SparkSession, base: str) -> DataFrame:
    return search.search_players(read_table(spark, base, "search_log"), read_table(spark, base, "player_store"))


def search_players_misspelt(spark: SparkSession, base: str) -> DataFrame:
    """Suggestions for every logged search that finds nobody."""
    return search.search_players_misspelt(read_table(spark, base, "search_log"), read_table(spark, base, "player_store"))


def player_histories(spark: SparkSession, base: str) -> DataFrame:
    return history.player_histories(read_table(spark, base, "match_features"))


def explode_player_histories(spark: SparkSession, base: str) -> DataFrame:
    return history.explode_player_histories(player_histories(spark, base))
