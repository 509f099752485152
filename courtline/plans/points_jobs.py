"""Jobs over the raw point log.

Each function takes a SparkSession and the folder holding the tables
(``points.parquet`` and friends) and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import forecast, form, matches, patterns, points, ratings, restoration, scores, sketches, stats, win_chance
from courtline.session import reliable_checkpoint, scratch_path
from courtline.sources.tables import read_table, write_parquet


def load_points(spark: SparkSession, base: str) -> DataFrame:
    """The raw point log, bound by name to its declared schema."""
    return read_table(spark, base, "points")


def load_clean_points(spark: SparkSession, base: str) -> DataFrame:
    """The clean point table derived from the raw log."""
    return points.clean_points(load_points(spark, base))


def ingest_points(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the log, remove lets, drop re-delivered copies; write the clean table.

    The clean table is written to ``out`` (by default a new folder below the
    checkpoint folder) and the written table is returned.
    """
    out = out or scratch_path(spark, "clean-points")
    write_parquet(load_clean_points(spark, base), out)
    return spark.read.parquet(out)


def serve_features(spark: SparkSession, base: str) -> DataFrame:
    return points.serve_features(load_clean_points(spark, base))


def serve_miss_types(spark: SparkSession, base: str) -> DataFrame:
    return points.miss_types(load_clean_points(spark, base))


def decode_notation_codes(spark: SparkSession, base: str) -> DataFrame:
    return points.decode_codes(load_clean_points(spark, base))


def rally_shots(spark: SparkSession, base: str) -> DataFrame:
    return points.rally_shots(load_clean_points(spark, base))


def point_order(spark: SparkSession, base: str) -> DataFrame:
    return points.point_order(points.ranged_points(load_points(spark, base)))


def count_matches(spark: SparkSession, base: str) -> DataFrame:
    raw = load_points(spark, base)
    return points.count_matches(raw, points.clean_points(raw))


def redelivered_points(spark: SparkSession, base: str) -> DataFrame:
    return points.redelivered_points(load_points(spark, base))


def late_points(spark: SparkSession, base: str) -> DataFrame:
    return points.late_points(load_clean_points(spark, base))


def parse_match_ids(spark: SparkSession, base: str) -> DataFrame:
    return matches.parse_match_ids(load_clean_points(spark, base))


def match_summary(spark: SparkSession, base: str) -> DataFrame:
    return matches.match_summary(load_clean_points(spark, base))


def match_rejects(spark: SparkSession, base: str) -> DataFrame:
    return matches.match_rejects(load_clean_points(spark, base))


def _summary(spark: SparkSession, base: str) -> DataFrame:
    return matches.match_summary(load_clean_points(spark, base))


def top_first_serve_by_year(spark: SparkSession, base: str) -> DataFrame:
    return stats.top_first_serve_by_year(_summary(spark, base))


def player_year_serve_trend(spark: SparkSession, base: str) -> DataFrame:
    return stats.player_year_serve_trend(_summary(spark, base))


def approx_first_serve_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_first_serve_quantiles(_summary(spark, base))


def approx_distinct_players_per_year(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_distinct_players_per_year(_summary(spark, base))


def player_career_serve_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.player_career_serve_stats(_summary(spark, base))


def head_to_head(spark: SparkSession, base: str) -> DataFrame:
    return stats.head_to_head(_summary(spark, base))


def tournament_year_serve_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.tournament_year_serve_stats(_summary(spark, base))


def serve_direction_mix(spark: SparkSession, base: str) -> DataFrame:
    return stats.serve_direction_mix(load_clean_points(spark, base))


def ace_and_volley_rates(spark: SparkSession, base: str) -> DataFrame:
    return stats.ace_and_volley_rates(load_clean_points(spark, base))


def serve_points_won(spark: SparkSession, base: str) -> DataFrame:
    return stats.serve_points_won(load_clean_points(spark, base))


def return_points_won(spark: SparkSession, base: str) -> DataFrame:
    return stats.return_points_won(load_clean_points(spark, base))


def break_points_saved(spark: SparkSession, base: str) -> DataFrame:
    return scores.break_points_saved(read_table(spark, base, "scored_points"))


def check_match_endings(spark: SparkSession, base: str) -> DataFrame:
    return scores.check_match_endings(read_table(spark, base, "scored_points"))


def player_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings in which a win over a strong player counts for more."""
    return ratings.player_ratings(match_summary(spark, base))


def player_form_before_match(spark: SparkSession, base: str) -> DataFrame:
    """How both players of every match had served and fared in the year before it."""
    return form.player_form(reliable_checkpoint(match_summary(spark, base)))


def frequent_rally_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Shot sequences found in at least one in a thousand rallies, and how often they win the point."""
    return patterns.frequent_patterns(load_clean_points(spark, base))


def win_chance_by_score(spark: SparkSession, base: str) -> DataFrame:
    """The server's chance to win the match at every score played, and what the next point is worth."""
    return win_chance.win_chance_by_score(read_table(spark, base, "scored_points"))


def forecast_matches(spark: SparkSession, base: str) -> DataFrame:
    """Chances of every match from the form of its players, by models of earlier years."""
    return forecast.forecast_matches(reliable_checkpoint(match_summary(spark, base)))


def restore_point_values(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Scored points with lost values restored.

    The rows of matches that cannot have been played as charted are written
    unchanged to ``set_aside`` in ``out`` (by default a new folder below the
    checkpoint folder).
    """
    restored, aside = restoration.restore_points(read_table(spark, base, "scored_points"))
    write_parquet(aside, f"{out or scratch_path(spark, 'restored-points')}/set_aside")
    return restored


def serve_stats_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Serve measures at every level of player, tournament and year."""
    return stats.serve_stats_rollup(match_summary(spark, base))


def merged_serve_sketches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Players and first-serve quartiles of each year, merged from monthly sketches.

    The sketches are written to ``out`` (by default a new folder below the
    checkpoint folder), from which other periods can be merged.
    """
    out = out or scratch_path(spark, "serve-sketches")
    write_parquet(sketches.monthly_sketches(match_summary(spark, base)), out)
    return sketches.merged_figures(spark.read.parquet(out), F.year("month"))
