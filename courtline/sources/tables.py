"""Readers and writers for the point log, stored tables and feature files.

Every reader binds columns by name and casts them to the declared schema,
so a file whose columns come in another order, or carry extra columns,
reads the same.  Only the columns a query touches survive column pruning,
and filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas

# Text that stands for a missing value in a charting export.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "NULL", "null", "None",
]
# Spellings of booleans in charting exports.
TRUE_TOKENS = ["True", "TRUE", "true", "1", "1.0"]
FALSE_TOKENS = ["False", "FALSE", "false", "0", "0.0"]


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its type."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one named Parquet table below ``base`` with its declared schema."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return bind_schema(df, schemas.TABLE_SCHEMAS[name])


def _text_to_type(c, data_type):
    """A field of a CSV file as a value; missing-value tokens are null and nothing is trimmed."""
    value = F.when(~c.isin(NULL_TOKENS), c)
    if isinstance(data_type, T.BooleanType):
        return F.when(value.isin(TRUE_TOKENS), F.lit(True)).when(value.isin(FALSE_TOKENS), F.lit(False))
    return value if isinstance(data_type, T.StringType) else value.try_cast(data_type)


def read_points_csv(spark: SparkSession, path: str, source_file: str | None = None,
                    line_breaks: bool = True) -> DataFrame:
    """Read a charting CSV export (header row) into the raw point schema.

    Columns bind by header name, never by position; missing-value tokens
    become null and booleans may be written ``True`` or ``1``.  Rows get
    ``source_file`` (the file name unless given) and the load time.  Where no
    field holds a line break, ``line_breaks=False`` lets many tasks share a
    large file.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=line_breaks,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    cols = []
    present = set(raw.columns)
    for header, name in schemas.POINT_CSV_HEADERS.items():
        src = header if header in present else name
        if src in present:
            cols.append(_text_to_type(F.col(f"`{src}`"), schemas.POINT_TYPES[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(schemas.POINT_TYPES[name]).alias(name))
    file_col = F.lit(source_file) if source_file else F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1)
    return raw.select(*cols, file_col.alias("source_file"), F.current_timestamp().alias("loaded_at"))


# A record: everything up to a line feed that stands outside quotes.  A field: a comma (one is put before
# the first field) and then quoted text, in which quotes are doubled, or text without commas.
_RECORD = r'(?:[^"\n]++|"[^"]*+")++'
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _fields(record):
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def parse_points_csv(files: DataFrame) -> DataFrame:
    """Raw points from a table of whole CSV files (``file_name, content, loaded_at``).

    Each file's own header says where its columns are; other columns are
    ignored, and a file that lacks one of the point columns gives no rows.
    Lines end in LF or CRLF, and quoted fields may hold either.
    """
    records = F.transform(F.regexp_extract_all("content", F.lit(_RECORD), 0),
                          lambda r: F.regexp_replace(r, r"\r\z", ""))
    lines = (files.select("file_name", "loaded_at", F.filter(records, lambda r: r != "").alias("records"))
             .withColumn("header", _fields(F.get("records", F.lit(0))))
             .where(F.size(F.array_except(F.array(*map(F.lit, schemas.POINT_CSV_HEADERS)), "header")) == 0)
             .select("file_name", "loaded_at", "header",
                     F.explode(F.slice("records", F.lit(2), F.size("records"))).alias("record"))
             .select("file_name", "loaded_at", "header", _fields(F.col("record")).alias("fields")))
    cols = [_text_to_type(F.get("fields", F.array_position("header", F.lit(header)).cast("int") - 1),
                          schemas.POINT_TYPES[name]).alias(name) for header, name in schemas.POINT_CSV_HEADERS.items()]
    return lines.select(*cols, F.col("file_name").alias("source_file"), "loaded_at")


# How feature files are written, so that every text comes back as it was: spaces, line breaks and words like None included.
FEATURE_CSV = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def read_player_match_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a player-match feature file written by :func:`write_player_match_csv`."""
    raw = spark.read.options(**FEATURE_CSV, multiLine=True, inferSchema=False).csv(path)
    present = set(raw.columns)
    aliases = {"player": ["player", "Player"], "match_id": ["match_id", "Match"]}
    cols = []
    for f in schemas.PLAYER_MATCH.fields:
        src = next((a for a in aliases.get(f.name, [f.name]) if a in present), None)
        c = F.lit(None) if src is None else F.col(f"`{src}`")
        text = src is None or isinstance(f.dataType, T.StringType)
        cols.append((c.cast(f.dataType) if text else _text_to_type(c, f.dataType)).alias(f.name))
    return raw.select(*cols)


def write_player_match_csv(df: DataFrame, path: str) -> None:
    """Write the feature file as CSV with a header row, replacing any earlier one."""
    (df.select([f.name for f in schemas.PLAYER_MATCH.fields])
       .write.mode("overwrite").options(**FEATURE_CSV, quoteAll=True).csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a snapshot folder (new files, replacing only that folder)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
