"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Each of its documents expects
``target / source words`` copies.  The expected copies are summed along the
source, one random offset per source is added, and a document is taken once
for each whole number that the running sum crosses at it.  A document's
copies thus differ from its expectation by less than one, and the source's
total cannot drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.words import word_count
from courtline.session import reliable_checkpoint

# One expected copy, as a whole number, so that running sums are exact and agree between runs.
COPY = 1 << 24
DOCS_PER_PART = 1 << 20


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size`` (one row per source).

    Sources in code-point order, null last, take ``weights`` in turn and
    share ``share`` times all words; no source gets more than ``most`` times
    its own, and the excess is shared again by weight.  Sources are filled in
    order of the level at which they are full: the first that does not fill
    gives the level of all the rest.
    """
    ranked = sources.withColumn("w", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1)))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("full") / F.col("w"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("w").over(onward)
    return (ranked.withColumn("full", F.col("source_size") * F.lit(float(most)))
            .withColumn("level", level)
            .withColumn("open", F.col("level") * F.col("w") < F.col("full"))
            .withColumn("common", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("open"), F.col("common") * F.col("w")).otherwise(F.col("full")))
            .drop("w", "full", "level", "open", "common"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 20, docs_per_part: int = DOCS_PER_PART) -> DataFrame:
    """``docs`` with a struct ``__mix``: ``size, source_size, target`` and ``copies``, the times the mix takes the row.

    Documents run by size class along their source, so long ones are spread
    evenly over the draw, and by a hash of the id within a class.  A source is
    cut into cells along this order, by class and the leading bits of the
    hash; cells are summed first and each continues from the sum of those
    before it, so no task holds a whole source, and into how many cells it is
    cut changes nothing.  Null texts have size 0, a
    null source is a source of its own, and repeated rows are separate
    documents that share the copies of the source like any others.  Column
    names that start with two underscores are reserved.
    """
    bits = max(4, (docs.count() // docs_per_part).bit_length())
    source = F.col("source").cast("string")
    sized = (docs.withColumn("__size", word_count(F.col("text")))
             .withColumn("__source", F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source)))
             .withColumn("__class", F.floor(F.log2(F.col("__size") + 1) * 4).cast("int"))
             .withColumn("__hash", F.xxhash64("doc_id", F.lit(seed)))
             .withColumn("__part", F.shiftright("__hash", 64 - bits).cast("int")))
    cell = ["__source", "__class", "__part"]
    cells = reliable_checkpoint(sized.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.sum("__size").alias("words")))
    sources = (cells.groupBy("__source").agg(F.sum("words").alias("source_size"))
               .withColumn("source", F.when(F.col("__source") != "", F.expr("substring(__source, 2)"))))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = (source_targets(sources, weights, share, most)
             .withColumn("__each", F.floor(rate * COPY).cast("bigint")))
    offset = F.pmod(F.xxhash64("__source", F.lit(seed)), F.lit(COPY))
    earlier = Window.partitionBy("__source").orderBy("__class", "__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.join(rates, "__source")
              .withColumn("__start", offset + F.coalesce(F.sum(F.col("n") * F.col("__each")).over(earlier), F.lit(0)))
              .select(*cell, F.col("source_size").alias("__total"), F.col("target").alias("__target"),
                      "__each", "__start"))
    along = (Window.partitionBy(*cell).orderBy("__hash", "doc_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sized.join(starts, cell)
            .withColumn("__reached", F.col("__start") + F.sum("__each").over(along))
            .withColumn("__copies", F.expr(f"__reached div {COPY} - (__reached - __each) div {COPY}").cast("int"))
            .select(*[F.col(f"`{c}`") for c in docs.columns],
                    F.struct(F.col("__size").alias("size"), F.col("__total").alias("source_size"),
                             F.col("__target").alias("target"), F.col("__copies").alias("copies")).alias("__mix")))


def mixed_sizes(docs: DataFrame, **how) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken`` (in words)."""
    return (mix_sources(docs.select("doc_id", "source", "text"), **how)
            .select("doc_id", "__mix.size", "__mix.source_size", "__mix.target",
                    (F.col("__mix.size") * F.col("__mix.copies")).alias("taken")))


def draw_mix(docs: DataFrame, **how) -> DataFrame:
    """The mixed collection itself: each document as often as it is taken, with its own columns."""
    mixed = mix_sources(docs, **how).where(F.col("__mix.copies") > 0)
    return (mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__mix.copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
