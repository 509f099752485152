"""Runs of a repeated phrase in texts: found exactly, and collapsed to the phrase itself.

A run is a stretch of consecutive words that repeats with some smallest
period and cannot be extended.  Words are appended one by one to a suffix
automaton.  Each state stands for phrases that end at the same places, and
the path from the new state to the root for all phrases that end at the new
word.  The path is walked by link-cut access: it comes in a few segments
whose phrases all ended last at one place, and is then recoloured with the
new place.  Where the old and the new end of a segment are no further apart
than its longest phrase, two copies of a phrase touch: a square.  Every
square is extended to its run once.

Most texts hold no run.  Words that no run can contain are told by the
distances between equal triples of words, and only the stretches between
them go through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_POWER = 4
_ROUNDS = 8


def repetitive_parts(codes: np.ndarray, min_power: int = MIN_POWER) -> list[tuple[int, int]]:
    """Separate stretches ``(begin, end)`` of a text that together hold all its runs whole.

    In a run of period ``q`` the triples beyond the first ``q`` words were
    all seen at most ``q`` words before, and there are at least
    ``(min_power - 1) * q - 2`` of them in a row.  Triples too far from the
    one before for the row they stand in are struck out, which shortens the
    rows; stopping after some rounds only leaves longer stretches.
    """
    if len(codes) < 5:
        return []
    c = codes.astype(np.uint64)
    triples = c[:-2] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + c[2:]
    order = np.argsort(triples, kind="stable")
    again = np.flatnonzero(triples[order[1:]] == triples[order[:-1]])
    if not len(again):
        return []
    gap = np.zeros(len(triples) + 2, dtype=np.int64)
    gap[order[again + 1] + 1] = order[again + 1] - order[again]
    for _ in range(_ROUNDS):
        edges = np.diff((gap > 0).astype(np.int8))
        begin, end = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        most = (end - begin + 2) // (min_power - 1)
        limit = np.zeros(len(gap), dtype=np.int64)
        limit[gap > 0] = np.repeat(most, end - begin)
        if not (far := gap > limit).any():
            break
        gap[far] = 0
    parts: list[tuple[int, int]] = []
    for a, b in sorted(zip(np.maximum(begin - 1 - most, 0).tolist(), (end + 1).tolist())):
        if parts and a <= parts[-1][1]:
            a, b = parts[-1][0], max(b, parts.pop()[1])
        parts.append((a, b))
    return parts


def _agreeing(codes: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal the word one period before them."""
    n, step = 0, 64
    while at + n < len(codes):
        here = codes[at + n:at + n + step]
        differ = here != codes[at + n - period:at + n - period + len(here)]
        if differ.any():
            return n + int(differ.argmax())
        n, step = n + len(here), 2 * step
    return n


def runs_of(codes: np.ndarray, min_words: int = MIN_WORDS, min_power: int = MIN_POWER) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of at least ``min_words`` words and ``min_power`` periods.

    State 0 means none and state 1 the empty phrase.  ``left``, ``right`` and
    ``above`` are the balanced trees of the segments, shorter phrases to the
    left; the top of such a tree holds the last end of its segment.
    """
    size = 2 * len(codes) + 2
    length, link, above, left, right, ended = ([0] * size for _ in range(6))
    only, to, more = [-1] * size, [0] * size, {}

    def rotate(x: int) -> None:
        f = above[x]
        g = above[f]
        if left[f] == x:
            inner = left[f] = right[x]
            right[x] = f
        else:
            inner = right[f] = left[x]
            left[x] = f
        if inner:
            above[inner] = f
        above[f], above[x] = x, g
        if left[g] == f:
            left[g] = x
        elif right[g] == f:
            right[g] = x
        else:
            ended[x] = ended[f]

    def raise_to_top(x: int) -> None:
        f = above[x]
        while left[f] == x or right[f] == x:
            g = above[f]
            if left[g] == f or right[g] == f:
                rotate(f if (left[f] == x) == (left[g] == f) else x)
            rotate(x)
            f = above[x]

    def follow(state: int, word: int) -> int:
        if only[state] == word:
            return to[state]
        return more[state].get(word, 0) if state in more else 0

    def lead(state: int, word: int, target: int) -> None:
        if only[state] in (-1, word):
            only[state], to[state] = word, target
        else:
            more.setdefault(state, {})[word] = target

    # No state has the place 0 for a parent, and the empty phrase has not ended yet.
    left[0] = right[0] = ended[1] = -1
    found, reach, states, whole = [], {}, 1, 1
    for i, word in enumerate(codes.tolist()):
        states += 1
        new = states
        length[new] = i + 1
        p, whole = whole, new
        while p and not (q := follow(p, word)):
            lead(p, word, new)
            p = link[p]
        if not p:
            q = 1
        elif length[p] + 1 < length[q]:
            states += 1
            short = states
            length[short], link[short], only[short], to[short] = length[p] + 1, link[q], only[q], to[q]
            if q in more:
                more[short] = dict(more[q])
            while p and follow(p, word) == q:
                lead(p, word, short)
                p = link[p]
            raise_to_top(q)
            if left[q]:
                left[short] = left[q]
                above[left[q]] = short
            left[q], above[short], link[q] = short, q, short
            q = short
        link[new] = above[new] = q
        x, below = q, new
        while x:
            raise_to_top(x)
            last, n = ended[x], length[x]
            period = i - last
            if period <= n and i > reach.get(period, -1):
                start = i - n - period + 1
                end = i + 1 + _agreeing(codes, i + 1, period)
                reach[period] = end - 1
                if end - start >= max(min_words, min_power * period):
                    found.append((start, end - start, period))
            if right[x]:
                ended[right[x]] = last
            right[x], above[below] = below, x
            x, below = above[x], x
        ended[below] = i
    return found


def phrase_runs(words: list[bytes], min_words: int = MIN_WORDS, min_power: int = MIN_POWER) -> list[tuple[int, int, int]]:
    """All runs of a list of words, by start and then period."""
    if min_words < 5 or min_power < 2:
        raise ValueError("runs need 5 words and 2 periods at least")
    hashes, found = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)), []
    for a, b in repetitive_parts(hashes, min_power):
        known: dict[bytes, int] = {}
        codes = np.array([known.setdefault(w, len(known)) for w in words[a:b]])
        found += [(a + start, n, period) for start, n, period in runs_of(codes, min_words, min_power)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays."""
    if not runs:
        return words
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    for start, n, period in runs:
        inside[start + period] += 1
        inside[start + n] -= 1
    return list(compress(words, np.cumsum(inside) == 0))


def collapse_documents(docs: DataFrame, min_words: int = MIN_WORDS, min_power: int = MIN_POWER) -> DataFrame:
    """``doc_id, n_words, runs, text`` of every document, its text collapsed and with single spaces.

    ``runs`` lists ``start, length, period`` of each run in words, by start
    and then period.  Null and blank texts have no words, no runs and an
    empty text.  Repeated rows each get a result, and other columns are
    ignored.  Documents never leave their task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode().split()
                runs = phrase_runs(words, min_words, min_power)
                rows.append((len(words), [dict(zip(("start", "length", "period"), r)) for r in runs],
                             b" ".join(collapsed(words, runs)).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "runs", "text"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        run, f"doc_id {kind}, n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, text string")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one repeated most often, and digests of runs and collapsed text.

    The run with the most periods comes first, then the earliest, then the
    one of the shortest period; its four columns are null without a run.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    top = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("power"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (collapse_documents(docs).withColumn("top", top)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    _sha256(listed).alias("runs_sha256"), _sha256(F.col("text")).alias("collapsed_sha256")))
