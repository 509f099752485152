from collections import Counter

import corpus_pipeline
from courtline.llm.source_mix import mixed_sizes
from courtline.session import reliable_checkpoint


def stages_of(spark, docs):
    """What each stage returns, given the documents that the one before it kept."""
    found = []
    for _, stage in corpus_pipeline.STAGES:
        docs = reliable_checkpoint(stage(spark, docs, ""))
        found.append(docs)
    return found


def ids(docs):
    return Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_each_stage_works_on_what_the_one_before_it_kept(spark, odd_docs):
    known, distinct, single, mixed, encoded = stages_of(spark, odd_docs)
    assert all(d.columns == odd_docs.columns for d in (known, distinct, single, mixed))
    assert ids(known) == ids(odd_docs.where("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 10)"))
    # 5 and 9 are copies of others but for their white space, and 8 is there twice.
    assert ids(distinct) == Counter({4: 1, 6: 1, 7: 1, 8: 1, 11: 1, 12: 1, 13: 1, 14: 1, None: 1})
    assert set(ids(single)) <= set(ids(distinct)) and 4 in ids(single)
    taken = {r.doc_id: r.taken // r.size for r in mixed_sizes(single).collect() if r.taken}
    assert ids(mixed) == ids(encoded) == taken
    assert all(r.lossless for r in encoded.collect())


def test_an_empty_table_stays_empty(spark, no_docs):
    assert [d.count() for d in stages_of(spark, no_docs)] == [0] * 5


def test_run_reads_the_documents_of_a_folder(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert ids(corpus_pipeline.run(spark, str(tmp_path))) == ids(stages_of(spark, odd_docs)[-1])
