"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A fingerprint is cut into two segments of 32 bits.  Of two fingerprints that
differ in two bits or fewer, one segment differs in at most one.  Each
segment is therefore indexed 32 times, each time with another bit left out:
two such segments meet in at least one of these variants.  Fingerprints that
meet are compared in full, and linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.components import components
from courtline.llm.spread import join_group_values
from courtline.session import reliable_checkpoint

MAX_BITS = 2
SEED = 42
CROWDED = 256
_BLOCK = 1 << 20
_WHITE = b" \t\n\r\x0b\x0c"


def _word_blocks(raw: bytes) -> Iterator[list[bytes]]:
    """Words of a text, in blocks of about a megabyte that end between words."""
    at = 0
    while at < len(raw):
        end = min(len(raw), at + _BLOCK)
        while end < len(raw) and raw[end] not in _WHITE:
            end += 1
        yield raw[at:end].split()
        at = end


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed number; 0 without words.

    A-Z are lower-cased.  A text with fewer words than a shingle counts as
    one shingle.  A bit is set when more than half of the shingle hashes
    have it set.
    """
    raw = (text or "").encode().lower()
    ones, n, carried = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_blocks(raw):
        words = carried + words
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
        carried = words[-(shingle - 1):] if shingle > 1 else []
    if not n and carried:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(carried), SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(shingle: int = 3) -> Callable[[Column], Column]:
    @F.pandas_udf("bigint")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return run


def _halves(prints: DataFrame) -> DataFrame:
    """Each fingerprint twice, with one of its segments as ``half``; those of the second have bit 32 set."""
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32).bitwiseOR(F.lit(1 << 32))
    return prints.select("fp", "id", F.explode(F.array(low, high)).alias("half"))


def _variants(halves: DataFrame) -> DataFrame:
    """Each segment 32 times, as ``slot`` and ``rest``: one bit left out."""
    first = F.shiftright("half", 32).cast("int") * 32
    keys = [F.struct((first + i).alias("slot"), F.col("half").bitwiseAND(F.lit(0x1FFFFFFFF ^ 1 << i)).alias("rest"))
            for i in range(32)]
    return halves.select("fp", "id", F.inline(F.array(*keys)))


def _beside(halves: DataFrame) -> DataFrame:
    """The given segments and all that differ from one of them in a single bit."""
    masks = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i).cast("bigint") for i in range(32)])
    return halves.select(F.explode(masks).alias("mask"), "half").select(F.col("half").bitwiseXOR(F.col("mask")).alias("half")).distinct()


def _crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links within a crowd, by leaving two bits out of the whole fingerprint.

    At most four different fingerprints agree in the other 62 bits, so the
    work grows with the crowd and not with its square.
    """
    masks = [(1 << i | 1 << j) - (1 << 64 if j == 63 else 0) for i, j in combinations(range(64), 2)]
    met = (crowd.select("fp", "id", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask"))
           .groupBy("mask", F.col("fp").bitwiseAND(F.bitwise_not("mask")).alias("rest"))
           .agg(F.collect_set(F.struct("fp", "id")).alias("met")).where(F.size("met") > 1))
    pairs = (met.select("met", F.explode("met").alias("x")).select("x", F.explode("met").alias("y"))
             .where((F.col("x.fp") < F.col("y.fp")) & _near(F.col("x.fp"), F.col("y.fp"), max_bits)))
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _near(x: Column, y: Column, max_bits: int) -> Column:
    return F.bit_count(x.bitwiseXOR(y)) <= max_bits


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` between the ids of different fingerprints (``fp, id``) within ``max_bits`` (0 to 2).

    Fingerprints that share a variant are paired.  A variant is shared by the
    fingerprints of two segments at most, which differ in the bit left out.
    So if no segment is common to more than half of ``crowded`` fingerprints,
    no variant is crowded.  Fingerprints with a more common segment, or one
    beside it, are searched with two bits left out of the whole instead,
    which finds the same links.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    halves = _halves(prints)
    common = reliable_checkpoint(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n"))
                                 .where(F.col("n") > crowded // 2).select("half"))
    crowd = None
    if not common.isEmpty():
        crowd = join_group_values(halves, _beside(common), "half", spread_by="fp").select("fp", "id").distinct()
        halves = halves.join(common, "half", "left_anti")
    n = F.count(F.lit(1)).over(Window.partitionBy("slot", "rest"))
    some = reliable_checkpoint(_variants(halves).withColumn("n", n).where("n > 1").drop("n"))
    x, y = some.alias("x"), some.alias("y")
    # Equal segments meet in all 32 variants; only the first of them counts.
    segment = F.shiftrightunsigned(F.col("x.fp").bitwiseXOR(F.col("y.fp")), 0)
    half = F.when(F.col("x.slot") < 32, segment.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned(segment, 32))
    pairs = x.join(y, (F.col("x.slot") == F.col("y.slot")) & (F.col("x.rest") == F.col("y.rest"))
                   & (F.col("x.fp") < F.col("y.fp")) & _near(F.col("x.fp"), F.col("y.fp"), max_bits)
                   & ((half != 0) | (F.col("x.slot") % 32 == 0)))
    links = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    if crowd is not None:
        links = links.unionByName(_crowd_links(crowd, max_bits))
    return links.distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id reachable over links of fingerprints,
    the document itself included.  Null and blank texts have fingerprint
    zero, which links like any other.  Repeated rows each get a result.  A
    fingerprint found only on rows without an id has no component (null).
    """
    rows = reliable_checkpoint(docs.select("doc_id", fingerprint_column(shingle)(F.col("text").cast("string")).alias("fp")))
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("id"))
    # Two fingerprints may share their smallest id where ids repeat; the id then links them.
    groups = components(fingerprint_links(prints.where("id IS NOT NULL"), max_bits, crowded))
    found = (prints.join(groups, prints["id"] == groups["node"], "left")
             .select("fp", F.coalesce("component", "id").alias("component_id")))
    return (join_group_values(rows, found, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each near-duplicate group left, all columns kept.

    The one with the smallest id stays; rows without an id stay too.
    """
    gone = near_duplicates(docs, shingle, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
