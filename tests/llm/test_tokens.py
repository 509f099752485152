import os
import random

import numpy as np
import pytest
import sentencepiece

from courtline.llm.sentencepiece_scan import PieceEncoder, combine
from courtline.llm.token_packing import best_fit, byte_encoding, encode_text, pack_documents, position_ids, read_ranks
from courtline.llm.tokenized import decode_column, encode_documents, read_model

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def model():
    return read_model(f"{FOLDER}/piece_bpe_32k.model")


@pytest.mark.parametrize("chunk_chars", [1 << 16, 500])
def test_ids_are_those_of_the_library(documents, odd_docs, model, chunk_chars):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for docs in (documents, odd_docs) if chunk_chars > 500 else (documents.where("doc_id < 60"), odd_docs.where("doc_id != 7")):
        want = sorted((str(r.doc_id), library.encode(r.text or "")) for r in docs.collect())
        rows = encode_documents(docs, model, chunk_chars).collect()
        assert sorted((str(r.doc_id), r.ids) for r in rows) == want
        assert all(r.lossless and r.n_tokens == len(r.ids) for r in rows)


def test_texts_without_spaces_are_cut_anywhere(spark, model):
    rng = random.Random(3)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "theing", "aab", "äöé日本ab\n", "in   "]
    texts = ["".join(rng.choice(alphabets[i % 5]) for _ in range(rng.choice([90, 400]))) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in encode_documents(docs, model, 64).collect()}
    assert got == {i: library.encode(t) for i, t in enumerate(texts)}


def test_only_the_space_sign_itself_is_not_kept(spark, model, no_docs):
    docs = spark.createDataFrame([(1, "a▁b"), (2, "a b"), (3, " lead and trail  ")], "doc_id long, text string")
    rows = {r.doc_id: r for r in encode_documents(docs, model).withColumn("text", decode_column(model)("ids")).collect()}
    assert {i: (r.lossless, r.text) for i, r in rows.items()} == {
        1: (False, "a b"), 2: (True, "a b"), 3: (True, " lead and trail  ")}
    assert encode_documents(no_docs, model).count() == 0


def test_transfer_matrices_combine_in_any_order():
    rng = np.random.default_rng(1)
    a, b, c = (np.where(rng.random(s) < 0.5, 0.0, -np.inf) for s in ((3, 4), (4, 2), (2, 5)))
    assert np.array_equal(combine(combine(a, b), c), combine(a, combine(b, c)))


def test_models_of_another_kind_are_refused(model, monkeypatch):
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "get_score", lambda self, i: -i / 7)
    with pytest.raises(ValueError, match="byte-pair"):
        PieceEncoder(model)


def test_best_fit_takes_the_least_room():
    rng = random.Random(5)
    lengths = [rng.randint(1, 64) for _ in range(500)]
    rows, room = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(64 - lengths[i])
    rows = best_fit(lengths, 64)
    assert sorted(i for r in rows for i in r) == list(range(500))
    assert sorted(64 - sum(lengths[i] for i in r) for r in rows) == sorted(room)


def test_packed_documents_can_be_put_together_again(documents, odd_docs, no_docs):
    ranks = read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    encoding = byte_encoding(ranks)
    wide = odd_docs.sparkSession.createDataFrame([(1, "a" + " " * 2_000_000 + "b"), (2, "\r\n" * 1_000_000), (3, "\u2003 " * 600_000 + ".")],
                                                 "doc_id long, text string")
    for docs in (documents, odd_docs.where("doc_id != 8"), wide):
        parts = {}
        for r in pack_documents(docs, ranks, row_tokens=512, group_tokens=20_000).collect():
            ids = np.frombuffer(bytes(r.token_ids), dtype="<i4")
            assert len(ids) == 512 and r.n_tokens == r.segment_ends[-1] and not ids[r.n_tokens:].any()
            positions = position_ids(r.segment_ends, 512)
            assert bytes(r.position_ids) == positions.tobytes()
            for doc, start, a, b in zip(r.doc_ids, r.starts, r.segment_ends, r.segment_ends[1:]):
                parts.setdefault(doc, []).append((start, ids[a:b]))
                assert positions[a] == 0 and positions[b - 1] == b - a - 1
        texts = {d: encoding.decode(np.concatenate([p for _, p in sorted(ps, key=lambda x: x[0])])) for d, ps in parts.items()}
        assert texts == {r.doc_id: r.text for r in docs.collect() if r.text}
    assert pack_documents(no_docs, ranks).count() == 0


def test_long_white_space_has_the_ids_of_the_pattern():
    ranks = read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    rng = random.Random(7)
    for _ in range(30):
        spaces = ["".join(rng.choice(" \n\t\u3000") for _ in range(9)) * rng.choice([1, 8_000, 9_000]) for _ in range(4)]
        text = "".join(rng.choice(["word", "", ".", "it's", "\x1c"]) + s for s in spaces) + rng.choice(["", "end"])
        assert encode_text(ranks, text) == byte_encoding(ranks).encode_ordinary(text)


def test_repeated_rows_are_packed_each(odd_docs):
    ranks = read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    rows = pack_documents(odd_docs.where("doc_id = 8"), ranks).collect()
    assert sorted(d for r in rows for d in r.doc_ids) == [8, 8]
