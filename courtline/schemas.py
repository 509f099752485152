"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen fields that make up one charted point, in delivery order.
POINT_FIELDS = [
    "match_id", "pt", "set1", "set2", "gm1", "gm2", "pts", "game_no",
    "tb_set", "server", "first_serve", "second_serve", "notes", "point_winner",
]

POINT_TYPES = {name: T.StringType() for name in POINT_FIELDS}
POINT_TYPES["tb_set"] = T.BooleanType()

# Raw point log: the point fields plus the delivery columns.
RAW_POINTS = T.StructType(
    [T.StructField(n, POINT_TYPES[n]) for n in POINT_FIELDS]
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

# Column headers used by charting CSV exports, mapped to our names.
POINT_CSV_HEADERS = {
    "match_id": "match_id", "Pt": "pt", "Set1": "set1", "Set2": "set2",
    "Gm1": "gm1", "Gm2": "gm2", "Pts": "pts", "Gm#": "game_no", "TbSet": "tb_set",
    "Svr": "server", "1st": "first_serve", "2nd": "second_serve", "Notes": "notes",
    "PtWinner": "point_winner",
}

CLEAN_POINTS = T.StructType(
    [T.StructField(n, POINT_TYPES[n]) for n in POINT_FIELDS]
    + [T.StructField("first_loaded_at", T.TimestampType())]
)

PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

TOURNAMENTS = T.StructType([
    T.StructField("tournament_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

MATCHES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("player1_id", T.LongType()),
    T.StructField("player2_id", T.LongType()),
    T.StructField("winner_id", T.LongType()),
    T.StructField("loser_id", T.LongType()),
    T.StructField("tournament_id", T.LongType()),
    T.StructField("round", T.StringType()),
    T.StructField("p1_first_serve_pctg", T.DoubleType()),
    T.StructField("p2_first_serve_pctg", T.DoubleType()),
    T.StructField("p1_second_serve_pctg", T.DoubleType()),
    T.StructField("p2_second_serve_pctg", T.DoubleType()),
    T.StructField("p1_double_faults", T.IntegerType()),
    T.StructField("p2_double_faults", T.IntegerType()),
])

PLAYER_MATCH = T.StructType([
    T.StructField("player", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("first_serve_pctg", T.DoubleType()),
    T.StructField("second_serve_pctg", T.DoubleType()),
    T.StructField("double_faults", T.LongType()),
    T.StructField("win", T.BooleanType()),
])

MODEL_DOCS = T.StructType([
    T.StructField("doc_name", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("first_serve_input", T.StringType()),
    T.StructField("double_faults_input", T.StringType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("searched_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
])

PLAYER_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("viewed_at", T.TimestampType()),
    T.StructField("player_id", T.LongType()),
])

DELETE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("tournament_id", T.LongType()),
])

# Points with the running score before each of them.
SCORED_POINTS = T.StructType([T.StructField(n, T.StringType()) for n in (
    "match_id", "pt", "set1", "set2", "gm1", "gm2", "pts", "game_no", "server", "point_winner")])

# Delivered charting exports, one whole CSV file per row.
POINTS_CSV = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# A fitted or imported logistic model, one row per model.
MODEL = T.StructType([
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("feature_order", T.ArrayType(T.StringType())),
])

TABLE_SCHEMAS = {
    "points": RAW_POINTS,
    "player_store": PLAYERS,
    "tournament_store": TOURNAMENTS,
    "match_store": MATCHES,
    "match_features": PLAYER_MATCH,
    "model_docs": MODEL_DOCS,
    "score_requests": SCORE_REQUESTS,
    "search_log": SEARCH_LOG,
    "player_views": PLAYER_VIEWS,
    "delete_requests": DELETE_REQUESTS,
    "joined_player_store": PLAYERS,
    "joined_match_store": MATCHES,
    "scored_points": SCORED_POINTS,
    "points_csv": POINTS_CSV,
}
