"""Point-level operators: cleaning, serve flags, ordering and notation.

All of them are projections or aggregations keyed by the point or the
match, so they partition on ``match_id`` (or the full point) and never
gather a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import match_ids, notation
from courtline.functions.frames import join_one_row
from courtline.operators.ranking import prefix_before
from courtline.schemas import POINT_FIELDS


def without_lets(raw: DataFrame) -> DataFrame:
    """The point fields and load time of every row with a match id, lets removed from both serves."""
    return raw.where(F.col("match_id").isNotNull()).select(
        *[
            notation.strip_lets(F.col(c)).alias(c) if c in ("first_serve", "second_serve") else F.col(c)
            for c in POINT_FIELDS
        ],
        "loaded_at",
    )


def _order_bucket() -> Column:
    """Bucket of a point that never decreases along natural point order, and is never null.

    Numbers of up to 18 digits fall in buckets of 1024 consecutive values per
    digit count; longer numbers share one bucket per match; points without
    leading digits come first.
    """
    k = match_ids.natural_order_key(F.col("pt"))
    n = k["n_digits"]
    value = F.when(n <= 18, k["digits"].cast("bigint"))
    bucket = (F.when(n <= 18, n.cast("bigint") * F.lit(1 << 56) + F.shiftright(value, 10))
              .when(n > 18, F.lit(19 * (1 << 56)).cast("bigint")))
    return F.coalesce(bucket, F.lit(-1).cast("bigint"))


def _dealt(rows: DataFrame, point_range: Column | None = None) -> DataFrame:
    """Rows of points dealt to tasks by match and range of point numbers (``point_range``).

    Neighbouring points share most of their text, so they compress well when
    they travel together, and what follows per point, per range or per match
    needs no further shuffle of the points.  A match with very many points is
    still spread over many tasks.  Another ``point_range`` may be given, the
    same for all copies of a point.
    """
    point_range = _order_bucket() if point_range is None else point_range
    return rows.withColumn("point_range", point_range).repartition("match_id", "point_range")


def ranged_points(raw: DataFrame) -> DataFrame:
    """The clean points of :func:`clean_points` with the ``point_range`` by which they are dealt to tasks."""
    return (_dealt(without_lets(raw)).groupBy(*POINT_FIELDS, "point_range")
            .agg(F.min("loaded_at").alias("first_loaded_at")))


def clean_points(raw: DataFrame) -> DataFrame:
    """Clean point table: lets removed, one row per distinct point.

    Rows equal in all fourteen point fields (after let removal) are one
    point, whatever file delivered them; ``first_loaded_at`` is the earliest
    load of any copy.  Rows without a match id are dropped.  Every point is
    shuffled once, together with its neighbours in the match.
    """
    return ranged_points(raw).drop("point_range")


def serve_flags(points: DataFrame) -> DataFrame:
    """Add first/second serve direction, serve-and-volley, fault and ace flags."""
    fs, ss = F.col("first_serve"), F.col("second_serve")
    return points.withColumns({
        "first_direction": notation.first_direction(fs),
        "second_direction": notation.raw_direction(ss),
        "first_snv": notation.serve_and_volley(fs),
        "second_snv": notation.serve_and_volley(ss),
        "first_fault": notation.first_fault(ss),
        "second_fault": notation.second_fault(ss),
        "first_ace": notation.ace(fs),
        "second_ace": notation.ace(ss),
    })


SERVE_FEATURE_COLUMNS = [
    "match_id", "pt", "point_winner", "first_serve", "second_serve",
    "first_direction", "second_direction", "first_snv", "second_snv",
    "first_fault", "second_fault", "first_ace", "second_ace",
]


def serve_features(points: DataFrame) -> DataFrame:
    """One row per clean point with its eight derived serve columns."""
    return serve_flags(points).select(*SERVE_FEATURE_COLUMNS)


def miss_types(points: DataFrame) -> DataFrame:
    """Why each serve missed, from its second character (nothing removed)."""
    return points.select(
        "match_id", "pt", "first_serve", "second_serve",
        notation.miss_type(F.col("first_serve")).alias("first_miss_type"),
        notation.miss_type(F.col("second_serve")).alias("second_miss_type"),
    )


def decode_codes(points: DataFrame) -> DataFrame:
    """Direction and outcome labels of both serves of every point."""
    fs, ss = F.col("first_serve"), F.col("second_serve")
    return points.select(
        "match_id", "pt", "first_serve", "second_serve",
        notation.decoded_direction(fs).alias("first_direction"),
        notation.decoded_direction(ss).alias("second_direction"),
        notation.serve_outcome(fs).alias("first_outcome"),
        notation.serve_outcome(ss).alias("second_outcome"),
    )


def point_order_key():
    """Total order of the points of one match.

    Natural order of ``pt``, then the point winner (nulls first), then the
    remaining point fields as text, so no two distinct points tie.
    """
    rest = [c for c in POINT_FIELDS if c not in ("match_id", "pt", "point_winner")]
    return F.struct(
        match_ids.natural_order_key(F.col("pt")).alias("pt_key"),
        F.col("point_winner"),
        *[F.col(c).cast("string").alias(c) for c in rest],
    )


def last_point_key():
    """Order key whose maximum row gives the point winner of the last point.

    Points tied on natural ``pt`` order and on ``point_winner`` share the
    winner, so the remaining tiebreak fields of :func:`point_order_key`
    cannot change the result and are left out of the aggregation buffer.
    """
    return F.struct(match_ids.natural_order_key(F.col("pt")).alias("pt_key"), F.col("point_winner"))


def point_order(points: DataFrame) -> DataFrame:
    """Number the points of each match 1..n in natural point order.

    The numbering is a running count in point order within each match,
    computed per (match, point-number range) bucket and shifted by the
    counts of earlier buckets, so even a match holding a large share of all
    rows is numbered by many tasks.  Points that come from
    :func:`ranged_points` are numbered where they are, without a shuffle.
    """
    bucket = F.col("point_range") if "point_range" in points.columns else _order_bucket()
    d = points.select("match_id", "pt", "point_winner", "server", point_order_key().alias("__k"),
                      F.lit(1).alias("__one"), bucket.alias("__range"))
    d = prefix_before(d, ["match_id"], [F.col("__k")], F.col("__range"), "__one", "__before")
    return d.select("match_id", "pt", "point_winner", "server", (F.col("__before") + 1).cast("bigint").alias("seq"))


def count_matches(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct non-null match ids and row count of the log, and clean points."""
    log = raw.agg(
        F.count_distinct("match_id").alias("n_match_ids"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    pts = clean.agg(F.count(F.lit(1)).alias("n_points"))
    return join_one_row(log, pts)


def redelivered_points(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows repeating an earlier copy, match ids.

    Copies of a point are ordered by load time, then file name; the first
    is new.  Every point is shuffled once, together with its neighbours in the
    match, and its copies are dropped there; points without a match id are
    dealt by all their fields, so they spread over the tasks.
    """
    first = (_dealt(raw, F.when(F.col("match_id").isNull(), F.xxhash64(*POINT_FIELDS)).otherwise(_order_bucket()))
             .groupBy(*POINT_FIELDS, "point_range")
             .agg(F.min(F.struct("loaded_at", "source_file")).alias("first"))
             .groupBy(F.col("first.source_file").alias("source_file"))
             .agg(F.count(F.lit(1)).alias("n_new")))
    files = raw.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("match_id").alias("n_matches"),
    )
    return (files.join(first, "source_file", "left")
            .select("source_file", "loaded_at", "n_rows",
                    (F.col("n_rows") - F.coalesce("n_new", F.lit(0))).alias("n_repeats"),
                    "n_matches"))


def late_points(clean: DataFrame) -> DataFrame:
    """Matches whose points arrived in two or more loads, and how late."""
    per_load = clean.groupBy("match_id", "first_loaded_at").agg(F.count(F.lit(1)).alias("n"))
    m = per_load.groupBy("match_id").agg(
        F.min("first_loaded_at").alias("first_load"),
        F.max("first_loaded_at").alias("last_load"),
        F.sum("n").alias("total"),
        F.min_by("n", "first_loaded_at").alias("on_time"),
    )
    return m.where(F.col("last_load") > F.col("first_load")).select(
        "match_id", "first_load", "last_load",
        (F.col("total") - F.col("on_time")).alias("late_points"),
        F.floor((F.unix_micros("last_load") - F.unix_micros("first_load")) / F.lit(86_400_000_000))
        .cast("int").alias("lag_days"),
    )


# Shot letters of the rally notation.
SHOT_LETTERS = "fbrsvzuylmhijkopqt"


def shot_tokens() -> Column:
    """The shots of a point in order, each with all that is noted about it."""
    rally = F.substring(F.coalesce(F.col("second_serve"), F.col("first_serve")), 2, 1 << 30)
    return F.regexp_extract_all(rally, F.lit(f"[{SHOT_LETTERS}][^{SHOT_LETTERS}]*"), 0)


def rally_shots(points: DataFrame) -> DataFrame:
    """One row per rally shot with its type, direction, depth, modifier, ending, error.

    The rally is the second serve when charted, else the first, without its
    leading direction character.  A shot is a shot letter plus everything up
    to the next one; text before the first letter belongs to no shot.
    """
    def first_of(chars: str):
        cls = "".join("\\" + ch if ch in "^-]\\" else ch for ch in chars)
        return F.nullif(F.regexp_extract(F.col("tok"), f"[{cls}]", 0), F.lit(""))

    return (points.select("match_id", "pt", F.posexplode(shot_tokens()).alias("pos", "tok"))
            .select("match_id", "pt",
                    (F.col("pos") + 1).cast("int").alias("shot_no"),
                    F.substring("tok", 1, 1).alias("shot"),
                    first_of("123").alias("direction"),
                    first_of("7890").alias("depth"),
                    first_of("+-=^").alias("modifier"),
                    first_of("@#*").alias("ending"),
                    first_of("nwdx!e").alias("error")))
