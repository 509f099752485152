import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm.language_id import drop_unidentified, predict_languages
from courtline.llm.samples import fold_of, labelled_texts
from courtline.llm.text_quality import score_quality
from courtline.llm.toxicity import fit_counterfactual, score_toxicity


def held_out(scored, labels, label):
    rows = scored.where("held_out").join(labels.select("doc_id", label), "doc_id").where(f"{label} is not null").collect()
    return np.array([r.score for r in rows]), np.array([r[label] for r in rows]), np.array([r.predicted for r in rows])


def area_under_curve(score, y):
    return np.mean([(a > b) + (a == b) / 2 for a in score[y == 1] for b in score[y == 0]])


def test_languages_of_held_out_documents(documents, odd_docs, no_docs):
    rows = predict_languages(documents, lambda i: fold_of(i, 4) != 2).join(documents.select("doc_id", "lang"), "doc_id")
    rows = rows.where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = predict_languages(odd_docs.withColumn("score", F.lit("x")), lambda i: F.lit(True)).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {1, 2, 3, 10}
    assert predict_languages(no_docs, lambda i: F.lit(True)).count() == 0
    assert {r.lang_pred for r in predict_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")),
                                                   lambda i: F.lit(True)).collect()} == {"und"}


def test_only_texts_without_a_language_are_dropped(documents, odd_docs):
    texts = documents.where("text is not null")
    assert drop_unidentified(texts).count() == texts.count()
    left = drop_unidentified(odd_docs)
    assert left.columns == odd_docs.columns
    assert odd_docs.count() - left.count() == 4
    assert drop_unidentified(odd_docs.withColumn("lang", F.lit(None).cast("string"))).count() == odd_docs.count()
    assert drop_unidentified(odd_docs.limit(0)).count() == 0


def test_texts_in_languages_not_learned_are_dropped(spark, documents):
    texts = [
        "Река течёт через весь город, и по вечерам на её берегах собираются люди, чтобы посмотреть на закат.",
        "Rzeka płynie przez całe miasto, a wieczorami nad jej brzegami zbierają się ludzie, żeby popatrzeć na zachód słońca.",
        "Joki virtaa koko kaupungin läpi, ja iltaisin ihmiset kokoontuvat sen rannoille katsomaan auringonlaskua.",
        "这条河流穿过整个城市，每到傍晚，人们就聚集在河岸上，一边看日落，一边谈论当天发生的事情。",
    ]
    other = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = documents.where("text is not null").unionByName(other, allowMissingColumns=True)
    left = {r.doc_id for r in drop_unidentified(docs, lambda i: fold_of(i, 4) != 2).select("doc_id").collect()}
    assert left == {r.doc_id for r in documents.where("text is not null").select("doc_id").collect()}


def test_toxicity_of_held_out_documents(spark, data_dir, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    score, y, predicted = held_out(score_toxicity(docs, labels, lambda i: fold_of(i, 5) != 0), labels, "toxic")
    assert area_under_curve(score, y) > 0.95 and np.mean(predicted == y) > 0.95
    assert score_toxicity(odd_docs, labels, lambda i: F.lit(True)).count() == odd_docs.count()
    assert {r.score for r in score_toxicity(odd_docs, labels.limit(0), lambda i: F.lit(True)).collect()} == {0.5}
    assert score_toxicity(no_docs, labels, lambda i: F.lit(True)).count() == 0


def test_swapping_identity_terms_hardly_moves_the_score():
    """Made-up sentences in which one group is named mostly in toxic texts."""
    rng = random.Random(2)
    fill = [f"word{i}" for i in range(30)]
    texts, y = [], []
    for i in range(600):
        toxic = i % 2
        group = "muslims" if rng.random() < (0.7 if toxic else 0.1) else "christians"
        insult = "awful" if toxic and rng.random() < 0.8 else "nice"
        texts.append(" ".join([group, insult, *rng.sample(fill, 4)]))
        y.append(toxic)
    gaps = []
    for pairing in (0.0, 20.0):
        model = fit_counterfactual(texts, np.array(y), 0.5, pairing=pairing)
        gaps.append(abs(model.score("muslims nice") - model.score("christians nice")))
        assert model.score("they are awful") > 0.5 > model.score("they are nice")
    assert gaps[1] < gaps[0] / 3


def test_quality_of_held_out_documents(spark, data_dir, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    score, y, predicted = held_out(score_quality(docs, labels, lambda i: fold_of(i, 3) != 1), labels, "quality")
    assert area_under_curve(score, y) > 0.98 and np.mean(predicted == y) > 0.97
    assert score_quality(odd_docs, labels, lambda i: F.lit(True)).count() == odd_docs.count()
    assert score_quality(no_docs, labels, lambda i: F.lit(True)).count() == 0


def test_samples_are_bounded_and_repeatable(documents):
    labels = documents.select("doc_id", "lang")
    one, sizes = labelled_texts(documents, labels, "lang", lambda i: F.lit(True), 40)
    two, _ = labelled_texts(documents.repartition(7), labels, "lang", lambda i: F.lit(True), 40)
    assert one.equals(two) and sum(sizes.values()) == documents.where("lang is not null").count()
    assert 100 < len(one) < 230
