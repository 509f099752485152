import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from courtline.llm.components import components
from courtline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from courtline.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from courtline.llm.spread import SHARES, join_group_values


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def check_exact(docs, result):
    groups = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        groups[hashlib.sha256(spaced(r.text).encode()).hexdigest()].append(r.doc_id)
    got = defaultdict(list)
    for r in result.collect():
        got[r.text_sha256].append(r)
    assert got.keys() == groups.keys()
    for key, ids in groups.items():
        named = [i for i in ids if i is not None]
        rows = got[key]
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in rows)
        assert {(r.keep_id, r.group_size) for r in rows} == {(min(named, default=None), len(ids))}
        assert [r.doc_id for r in rows if r.kept] == [min(named, default=None)]


def test_exact_duplicates_match_grouping_by_text(documents, odd_docs, no_docs):
    check_exact(documents, exact_duplicates(documents))
    check_exact(odd_docs, exact_duplicates(odd_docs.withColumn("kept", F.lit(1)).withColumn("recipe", F.lit("x"))))
    assert exact_duplicates(no_docs).count() == 0


def test_chunks_that_share_a_hash_are_told_apart(odd_docs):
    check_exact(odd_docs, exact_duplicates(odd_docs, lambda c: F.length(c).cast("bigint") % 3))


def test_dropping_exact_duplicates_keeps_one_row_of_each_text(odd_docs, no_docs):
    left = drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == [1, 3, 4, 6, 7, 8, 10, 11, 12, 13, 14]
    assert drop_exact_duplicates(no_docs).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = {f: f for f in prints}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    known = list(prints)
    for i, a in enumerate(known):
        for b in known[:i]:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    least = defaultdict(list)
    for f, doc_ids in prints.items():
        least[root(f)] += doc_ids
    return {f: min(least[root(f)]) for f in prints}


@pytest.mark.parametrize("crowded", [256, 1])
def test_near_duplicates_match_comparison_of_all_pairs(documents, odd_docs, crowded):
    for docs in (documents, odd_docs.where("doc_id is not null")):
        prints = defaultdict(list)
        for r in docs.collect():
            prints[plain_fingerprint(r.text)].append(r.doc_id)
        want = plain_components(prints)
        expected = sorted((i, f"{f:016x}", want[f]) for f, ids in prints.items() for i in ids)
        assert sorted(map(tuple, near_duplicates(docs, crowded=crowded).collect())) == expected


def test_links_of_a_dense_crowd(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre} | {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    d = spark.createDataFrame(signed, "fp long, id long")
    want = {(min(i, j), max(i, j)) for a, i in signed for b, j in signed
            if i != j and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    for crowded in (4, 10_000):
        assert {(min(r), max(r)) for r in fingerprint_links(d, crowded=crowded).collect()} == want


def test_fingerprint_of_blocks_and_short_texts():
    long = "Some words Of several lengths, " * 90_000
    assert fingerprint(long) % (1 << 64) == plain_fingerprint(long)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_one_document_of_each_near_group_stays(odd_docs, no_docs):
    left = drop_near_duplicates(odd_docs)
    groups = {r.doc_id: r.component_id for r in near_duplicates(odd_docs).collect()}
    assert sorted(r.doc_id for r in left.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()) == sorted(
        {c for i, c in groups.items() if i is not None})
    assert left.where("doc_id is null").count() == 1
    assert drop_near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (300, 299)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in [100, *range(200, 250)]} | {299: 299, 300: 299}


def test_a_node_with_many_links_is_dealt_over_many_tasks(spark):
    star = spark.range(1, 20_001).select((F.col("id") * 7).alias("a"), F.lit(3).cast("bigint").alias("b"))
    found = components(star.unionByName(spark.createDataFrame([(3, 1), (7, 14)], "a long, b long")))
    assert found.where("component = 1").count() == found.count() == 20_002
    links = star.select(F.col("b").alias("a"), F.col("a").alias("b"))
    joined = join_group_values(links, links.groupBy("a").agg(F.min("b").alias("m")), "a", spread_by="b")
    shares = joined.groupBy(F.pmod(F.xxhash64("b"), F.lit(SHARES))).count().agg(F.max("count"), F.count("count")).first()
    assert shares[0] < 500 and shares[1] == SHARES
