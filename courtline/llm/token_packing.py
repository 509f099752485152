"""Token ids packed into rows of one length, for training without padding waste.

Documents are encoded with a byte-level vocabulary.  Those longer than a row
are split: full rows first, then the rest.  Everything shorter is packed by
best fit, longest first: each piece goes to the row with the least room that
still holds it, found in a tree over the room left.  Each task packs its own
documents in groups of bounded size, so no document moves between tasks.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is split before its bytes are merged; it belongs to the rank files.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern sees it, in runs long enough to exhaust its search (which fails from a million characters on).
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")
ROW_TOKENS = 2048
GROUP_TOKENS = 1 << 21


class RoomTree:
    """Open rows by the room they have left, with a search for the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = np.zeros(2 * self.leaves, dtype=np.int64)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of ``need`` or more, and its room."""
        node = self.leaves + need
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Items (by place) of each row of ``size``, longest items first; every length is 1 to ``size``."""
    tree, rows = RoomTree(size), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        row, room = found or (len(rows), size)
        if found is None:
            rows.append([])
        rows[row].append(i)
        tree.put(room - lengths[i], row)
    return rows


@lru_cache(maxsize=4)
def byte_encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """Encoding of a rank file, kept by each Python worker between tasks."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=merges, special_tokens={})


def encode_text(ranks: bytes, text: str) -> list[int]:
    """Token ids of a text of any length.

    A long run of white space is one piece, but for its last character where
    more text follows.  Such pieces are merged apart, which gives the same ids.
    """
    encode, ids, at = byte_encoding(ranks).encode_ordinary, [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 65536 else ():
        end = run.end() - (run.end() < len(text))
        ids += encode(text[at:run.start()]) + byte_encoding(ranks, "(?s).+").encode_ordinary(text[run.start():end])
        at = end
    return ids + encode(text[at:]) if at else encode(text)


def position_ids(segment_ends: list[int], size: int = ROW_TOKENS) -> np.ndarray:
    """Position of every token of a packed row, beginning at 0 again with each segment; 0 in the unused rest."""
    out = np.zeros(size, dtype="<i4")
    for a, b in zip(segment_ends, segment_ends[1:]):
        out[a:b] = np.arange(b - a)
    return out


def pack_group(docs: list[tuple[object, np.ndarray]], size: int) -> Iterator[dict]:
    """Rows for some documents, given as id and token ids."""
    pieces = [(doc, at, ids[at:at + size]) for doc, ids in docs for at in range(0, len(ids), size)]
    for row in best_fit([len(p[2]) for p in pieces], size):
        own = [pieces[i] for i in row]
        ids = np.zeros(size, dtype="<i4")
        ends = np.cumsum([len(p[2]) for p in own])
        ids[:ends[-1]] = np.concatenate([p[2] for p in own])
        yield {"token_ids": ids.tobytes(), "segment_ends": [0, *map(int, ends)], "doc_ids": [p[0] for p in own],
               "starts": [p[1] for p in own], "position_ids": position_ids([0, *ends], size).tobytes()}


def pack_documents(docs: DataFrame, ranks: bytes, row_tokens: int = ROW_TOKENS,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Packed rows of all token ids: ``token_ids, n_tokens, segment_ends, doc_ids, starts, position_ids``.

    ``token_ids`` holds ``row_tokens`` little-endian 32-bit ids, zero after the last segment.
    ``segment_ends`` are the cumulative lengths of the segments, from 0: what
    variable-length attention takes, and where positions begin again.
    ``doc_ids`` and ``starts`` tell which document each segment is from and
    at which of its tokens it begins, so every document can be put together
    again.  ``position_ids`` holds the position of every token in its segment,
    in the form of ``token_ids``.  Null and empty texts have no tokens and
    so no segment; repeated rows are packed each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    out = (f"token_ids binary, n_tokens int, segment_ends array<int>, doc_ids array<{id_type}>, starts array<int>, "
           "position_ids binary")

    def frame(group: list) -> pd.DataFrame:
        rows = pd.DataFrame(pack_group(group, row_tokens))
        rows.insert(1, "n_tokens", [e[-1] for e in rows["segment_ends"]])
        return rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = np.array(encode_text(ranks, text), dtype="<i4")
                group.append((None if pd.isna(doc) else doc, ids))
                held += len(ids)
                if held >= group_tokens:
                    yield frame(group)
                    group, held = [], 0
        if group:
            yield frame(group)

    return docs.where(F.length("text") > 0).select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(run, out)


def read_ranks(path: str) -> bytes:
    """A rank file as bytes, which travel with the tasks."""
    return Path(path).read_bytes()
