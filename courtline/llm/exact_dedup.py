"""Exact deduplication of documents by recipes of content-defined chunks.

A text, with each run of white space taken as one space, is cut where its
own characters call for it, so equal passages give equal chunks wherever
they stand.  A chunk is known by a 64-bit hash.  One pass over the distinct
chunks verifies that no two different chunks share a hash; any that do are
numbered apart.  Documents are equal exactly when their ordered lists of
chunk identifiers are, and only these short lists are grouped and joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.spread import join_group_values
from courtline.llm.words import one_spaced
from courtline.session import reliable_checkpoint

# A chunk has 2,048 characters or more and ends at the first space whose two neighbours are equal,
# or else after 8,192 characters; the rest of the text is the last chunk.
CHUNK = r"(?s).{2047,8190}?(?<=(.)) (?=\1)|.{1,8192}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _distinct_chunks(docs: DataFrame, hash_of: Callable[[Column], Column]) -> DataFrame:
    """Every different chunk once, with its hash; copies collapse before the shuffle."""
    return (docs.select(F.explode(_chunks(one_spaced(F.col("text")))).alias("chunk"))
            .select(hash_of(F.col("chunk")).alias("hash"), "chunk").distinct())


def document_recipes(docs: DataFrame, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``doc_id, row, text_sha256, recipe`` per row; equal recipes mean equal texts.

    ``row`` tells rows apart that share an id.
    """
    spaced = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), one_spaced(F.col("text")).alias("t"))
    rows = spaced.select("doc_id", "row", F.sha2(F.col("t").cast("binary"), 256).alias("text_sha256"),
                         _chunks(F.col("t")).alias("chunks"))
    chunks = _distinct_chunks(docs, hash_of)
    clashes = reliable_checkpoint(chunks.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    if clashes.isEmpty():
        return rows.withColumn("recipe", F.transform("chunks", lambda c: hash_of(c))).drop("chunks")
    variants = (chunks.join(clashes, "hash")
                .withColumn("variant", F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))))
    items = (rows.select("doc_id", "row", "text_sha256", F.posexplode_outer("chunks").alias("pos", "chunk"))
             .withColumn("hash", hash_of(F.col("chunk"))).join(variants, ["hash", "chunk"], "left"))
    return (items.groupBy("doc_id", "row", "text_sha256")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "hash", "variant"))).alias("recipe")))


def exact_duplicates(docs: DataFrame, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest id stays (``keep_id``); where
    that id is repeated, one of its rows does.  A null text equals the empty
    text.  Rows without an id come after all others, so one stays only if its
    whole group has none.  Other columns are ignored.
    """
    recipes = reliable_checkpoint(document_recipes(docs, hash_of))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = recipes.groupBy("recipe").agg(first, F.count(F.lit(1)).alias("group_size"))
    return (join_group_values(recipes, groups, "recipe", spread_by="row")
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without later copies of the same text, all columns kept.

    Rows are told apart by id: rows without one stay, and rows that repeat
    both id and text become one.
    """
    verdicts = reliable_checkpoint(exact_duplicates(docs).select("doc_id", "kept"))
    by_id = verdicts.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows"))
    left = docs.join(by_id.where(~F.col("stays")), "doc_id", "left_anti").select(*docs.columns)
    if by_id.where("rows > 1").isEmpty():
        return left
    return left.dropDuplicates(["doc_id", "text"])
