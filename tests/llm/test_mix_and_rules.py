import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from courtline.llm.host_rules import host_failure_rates, judge_documents
from courtline.llm.source_mix import COPY, draw_mix, mixed_sizes


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_mix_meets_its_targets(documents, odd_docs):
    for docs in (documents, odd_docs.withColumn("size", F.lit("x"))):
        source = {r.doc_id: r.source for r in docs.collect()}
        rows = mixed_sizes(docs).collect()
        assert len(rows) == docs.count()
        sizes, taken, longest = Counter(), Counter(), Counter()
        for r in rows:
            s = source[r.doc_id]
            sizes[s] += r.size
            taken[s] += r.taken
            longest[s] = max(longest[s], r.size)
            assert r.taken in (0, r.size, 2 * r.size)
        want = plain_targets(sizes)
        for r in rows:
            assert r.source_size == sizes[source[r.doc_id]]
            assert r.target == pytest.approx(want[source[r.doc_id]])
        for s in sizes:
            assert abs(taken[s] - want[s]) <= 1.5 * longest[s] + 1
        assert sorted(map(str, rows)) == sorted(map(str, mixed_sizes(docs.repartition(5)).collect()))


def test_the_number_of_cells_changes_no_draw(documents):
    few, many = (sorted(mixed_sizes(documents, docs_per_part=n).collect()) for n in (1 << 20, 3))
    assert few == many


def plain_mix(docs):
    """The mix of a table in one loop along each source."""
    def signed_hash(*values):
        return docs.sparkSession.range(1).select(F.xxhash64(*[F.lit(v) for v in values])).first()[0]

    rows, sizes, drawn = defaultdict(list), Counter(), {}
    for r in docs.select("doc_id", "source", "text", F.xxhash64("doc_id", F.lit(20)).alias("h")).collect():
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        rows[r.source].append((int(math.log2(size + 1) * 4), r.h, r.doc_id, size))
        sizes[r.source] += size
    targets = plain_targets(sizes)
    for source, found in rows.items():
        each = int(targets[source] / sizes[source] * COPY)
        at = signed_hash("" if source is None else f"={source}", 20) % COPY
        for _, _, doc, size in sorted(found):
            drawn[doc] = size * ((at + each) // COPY - at // COPY)
            at += each
    return drawn


def test_draw_matches_one_loop_along_each_source(documents):
    assert {r.doc_id: r.taken for r in mixed_sizes(documents).collect()} == plain_mix(documents)


def test_drawn_documents_repeat_as_often_as_taken(documents, no_docs):
    docs = documents.withColumn("size", F.lit("own"))
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns
    copies = Counter(r.doc_id for r in drawn.collect())
    assert all(r.taken == r.size * copies[r.doc_id] for r in mixed_sizes(documents).collect())
    assert draw_mix(no_docs).count() == mixed_sizes(no_docs).count() == 0


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for found in at.values() if len(found) > 1 for i in found for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_rule_measures_match_a_plain_count(documents, odd_docs, no_docs):
    for docs in (documents, odd_docs):
        want = sorted((str(r.doc_id), *plain_measures(r.text)) for r in docs.collect())
        rows = judge_documents(docs).collect()
        assert sorted((str(r[0]), *r[1:6]) for r in rows) == want
        for r in rows:
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
            assert r.kept == (not r.base_failed and r.host_rate <= 0.5)
    assert judge_documents(no_docs).count() == 0


def test_host_rates_are_drawn_towards_the_common_rate(spark):
    hosts = [("big-bad", 10_000, 9_000), ("small-bad", 2, 2), *[(f"h{i}", 1_000, 50 + i) for i in range(40)]]
    rates = {r.host: r.rate for r in host_failure_rates(spark.createDataFrame(hosts, "host string, docs long, failed long")).collect()}
    assert rates["big-bad"] > 0.85
    assert 0.1 < rates["small-bad"] < rates["big-bad"]
    alike = spark.createDataFrame([("a", 100, 10), ("b", 10, 1), ("c", 1, 0)], "host string, docs long, failed long")
    assert all(r.rate == pytest.approx(0.2 / 3, abs=0.01) for r in host_failure_rates(alike).collect())


def test_a_host_that_mostly_fails_loses_its_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good if i % 10 == 0 else "too short", "bad.example") for i in range(200)]
    rows += [(1000 + i, good, f"fine{i % 5}.example") for i in range(400)]
    kept = {r.doc_id for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(1000, 1400))


def test_a_host_full_of_junk_loses_its_good_documents(spark):
    """Made-up junk of each kind, long enough and without repeated words; Chinese text has few spaces but is no junk."""
    words = [f"word{i}" for i in range(80)]
    good = " ".join(words)
    junk = {
        "symbols": " ".join(w + "$$$" for w in words),
        "lines": good + "\n" + "\n".join(["more", "less"] * 2),
        "letters": " ".join(chr(0x100 + i) for i in range(80)),
        "codes": " ".join(w * 4 for w in words),
    }
    fine = {"plain": good, "chinese": " ".join(chr(0x4E00 + i) * 20 for i in range(80))}
    rows = [(good if i % 10 == 0 else text, host) for host, text in (junk | fine).items() for i in range(100)]
    rows += [(good, f"other{i % 8}") for i in range(800)]
    judged = judge_documents(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string"))
    judged = judged.collect()
    assert not any(r.base_failed for r in judged)
    assert {rows[r.doc_id][1] for r in judged if not r.kept} == set(junk)
    assert sum(not r.kept for r in judged) == 100 * len(junk)
