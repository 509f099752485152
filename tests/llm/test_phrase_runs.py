import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm.phrase_runs import collapse_documents, collapsed, phrase_runs, repetitive_parts, run_report, runs_of


def plain_runs(words, min_words, min_power):
    """All runs by trying every period."""
    found = set()
    for q in range(1, len(words) // min_power + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            smaller = any(all(words[j] == words[j - p] for j in range(start + p, i)) for p in range(1, q))
            if i - start >= max(min_words, min_power * q) and not smaller:
                found.add((start, i - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    """Made-up word lists with many repeats of short phrases."""
    kinds, words = rng.choice([1, 2, 3, 5, 8]), []
    for _ in range(rng.randrange(12)):
        phrase = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(1, 6))]
        words += (phrase * 8)[:rng.randrange(1, 8 * len(phrase))] if rng.random() < 0.6 else phrase
    return words


@pytest.mark.parametrize("min_words, min_power", [(6, 4), (5, 2), (8, 3)])
def test_runs_match_a_search_of_every_period(min_words, min_power):
    rng = random.Random(min_power)
    for _ in range(1500):
        words = repetitive_words(rng)
        runs = plain_runs(words, min_words, min_power)
        assert phrase_runs(words, min_words, min_power) == runs
        dropped = {i for start, n, q in runs for i in range(start + q, start + n)}
        assert collapsed(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_long_texts_take_time_in_step_with_their_length():
    rng = random.Random(3)
    phrase = [b"%d" % rng.randrange(900) for _ in range(4000)]
    assert phrase_runs(phrase * 50) == [(0, 200_000, 4000)]
    assert phrase_runs([b"same"] * 300_000) == [(0, 300_000, 1)]
    a, b = [0], [0, 1]
    while len(b) < 50_000:
        a, b = b, b + a
    assert len(runs_of(np.array(b), 6, 3)) > 5000


def test_only_repetitive_parts_are_searched():
    rng = random.Random(5)
    prose = [rng.randrange(300) for _ in range(20_000)]
    text = np.array(prose[:9000] + [1, 2, 3] * 5 + prose[9000:])
    parts = repetitive_parts(text)
    assert any(a <= 9000 and b >= 9015 for a, b in parts)
    assert sum(b - a for a, b in parts) < 400
    with pytest.raises(ValueError):
        phrase_runs([b"a"] * 9, min_words=4)


def test_documents_with_odd_rows(spark, odd_docs, no_docs):
    said = spark.createDataFrame([(20, "go on and on and on and on and on and stop"), (21, "ha " * 7)], "doc_id long, text string")
    docs = odd_docs.unionByName(said, allowMissingColumns=True).withColumn("runs", F.lit("x")).withColumn("n_words", F.lit(1))
    got = collapse_documents(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r.doc_id) for r in docs.collect())
    for r in got:
        words = (texts[r.doc_id] or "").encode().split()
        assert r.n_words == len(words)
        assert len(words) > 1000 or [tuple(x) for x in r.runs] == plain_runs(words, 6, 4)
    by_id = {r.doc_id: r for r in got}
    assert by_id[20].text == "go on and stop" and by_id[21].text == "ha" and by_id[1].text == ""
    assert collapse_documents(no_docs).count() == 0


def test_report_names_the_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x c c c c c c y d d d d d d"), (2, None)], "doc_id long, text string")
    first, empty = run_report(docs).orderBy("doc_id").collect()
    assert first[1:6] == (3, 9, 6, 1, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,8,2\n9,6,1\n16,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b x c y d").hexdigest()
    assert empty[1:6] == (0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
