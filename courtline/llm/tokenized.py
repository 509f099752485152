"""SentencePiece ids of whole tables of documents, and their texts again."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.sentencepiece_scan import MARK, chunk_rows, encoder, settle
from courtline.session import reliable_checkpoint

CHUNK_CHARS = 1 << 16
# Texts that a task encodes and hands on at a time; a batch of Arrow may hold thousands.
TEXTS_AT_ONCE = 100


def read_model(path: str) -> bytes:
    """A model file as bytes, which travel with the tasks; executors need no copy of the file."""
    return Path(path).read_bytes()


def encode_column(model: bytes) -> Callable[[Column], Column]:
    """Column function from a text to ``ids`` and ``lossless``: whether they decode to the same text."""

    @F.pandas_udf("ids array<int>, lossless boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = encoder(model)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                some = [t or "" for t in texts[at:at + TEXTS_AT_ONCE]]
                ids = pieces.encode(some)
                yield pd.DataFrame({"ids": [np.array(x, dtype=np.int32) for x in ids],
                                    "lossless": [a == b for a, b in zip(pieces.decode(ids), some)]})

    return run


def decode_column(model: bytes) -> Callable[[Column], Column]:
    """Column function from ids to the text that they stand for."""

    @F.pandas_udf("string")
    def run(ids: pd.Series) -> pd.Series:
        return pd.Series(encoder(model).decode([[int(i) for i in x] if x is not None else [] for x in ids]), dtype=object)

    return run


def _spans(part: str, start: int, end: int, tight: tuple[bool, bool], pieces) -> tuple[list, list]:
    return (pieces.open_pieces(part, start) if tight[0] else [], pieces.open_pieces(part, end) if tight[1] else [])


def _encode_giants(docs: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """``doc_id, ids, lossless`` of giant texts, whose chunks are spread over all tasks."""
    key = "doc_id {}, row long, print long".format(docs.schema["doc_id"].dataType.simpleString())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = 2 * encoder(model).longest
        for batch in batches:
            for r in batch.itertuples(index=False):
                rows = [(r.doc_id, r.row, r.print, *c)
                        for c in chunk_rows(f" {r.text.replace(MARK, ' ')}", chunk_chars, margin)]
                yield pd.DataFrame(rows, columns=["doc_id", "row", "print", "k", "part", "start", "end", "from_open", "to_open"])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = encoder(model)
        for batch in batches:
            found = [pieces.transfer(r.part, r.start, r.end,
                                     *_spans(r.part, r.start, r.end, (r.from_open, r.to_open), pieces))
                     for r in batch.itertuples(index=False)]
            yield pd.DataFrame({"row": batch["row"], "k": batch["k"], "width": [m.shape[1] for m in found],
                                "cells": [m.ravel() for m in found]})

    def choose(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("k", ignore_index=True)
        states = settle([np.asarray(c).reshape(-1, w) for c, w in zip(one["cells"], one["width"])])
        return pd.DataFrame({"row": one["row"], "k": one["k"], "came": [0, *states], "goes": [*states, 0]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = encoder(model)
        for batch in batches:
            ids = []
            for r in batch.itertuples(index=False):
                first, last = _spans(r.part, r.start, r.end, (r.from_open, r.to_open), pieces)
                begin = first[r.came][0] if first else r.start
                done = len(pieces.part(r.part[slice(*first[r.came])])) if first else 0
                part = r.part[begin:last[r.goes][1] if last else r.end]
                ids.append((pieces.encode([part[1:]])[0] if part[:1] == " " else pieces.part(part))[done:])
            yield batch[["doc_id", "row", "print", "k"]].assign(ids=ids)

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("print"), "text")
    chunks = reliable_checkpoint(rows.mapInPandas(
        cut, f"{key}, k int, part string, start int, end int, from_open boolean, to_open boolean").repartition("row", "k"))
    states = (chunks.mapInPandas(matrices, "row long, k int, width int, cells array<double>")
              .groupBy("row").applyInPandas(choose, "row long, k int, came int, goes int"))
    encoded = chunks.join(states, ["row", "k"]).mapInPandas(write, f"{key}, k int, ids array<int>")
    whole = (encoded.groupBy("doc_id", "row", "print").agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("all"))
             .select("doc_id", "print", F.flatten(F.col("all.ids")).alias("ids")))
    return whole.select("doc_id", "ids", (F.xxhash64(decode_column(model)(F.col("ids"))) == F.col("print")).alias("lossless"))


def encode_documents(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, ids, n_tokens, lossless`` of every document.

    The ids are those that the model's own library gives for the whole text.
    Null and empty texts have none.  ``lossless`` is false only for texts
    that hold the model's own sign for a space.  Texts of more than
    ``chunk_chars`` characters are encoded in chunks.  Repeated rows each get
    a result; other columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    small = (rows.where(~giant).select("doc_id", encode_column(model)(F.col("text")).alias("e"))
             .select("doc_id", "e.ids", "e.lossless"))
    every = small.unionByName(_encode_giants(rows.where(giant), model, chunk_chars))
    return every.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "lossless")
