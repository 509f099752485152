"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Callable[[Column], Column],
                   per_class: int, seed: int = 17) -> tuple[pd.DataFrame, dict]:
    """About ``per_class`` whole texts of each label value, and the size of each class.

    ``labels`` holds ``doc_id`` and the column ``label``; ``learn_from``
    tells from the id column which documents may be learned from.  A hash of
    the id picks the sample, so it is the same on every run.  Its expected
    size is ``per_class`` times the number of label values, whatever the
    size of the input, which also bounds the joined table that is broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn_from(F.col("doc_id")))
    known = known.select("doc_id", F.col(label).alias("label"))
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    empty = pd.DataFrame({"text": pd.Series(dtype=object), "label": pd.Series(dtype=object)})
    if not sizes:
        return empty, sizes
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items()
                                        for x in (k, min(_STEPS, -(-_STEPS * per_class // n)))]), F.col("label"))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_STEPS)) < share)
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toPandas())
    if rows.empty:
        return empty, sizes
    return rows.sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]], sizes
