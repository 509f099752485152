"""Our metrics and fits against Spark MLlib on the same weighted rows."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler

from courtline.operators import evaluation as ev
from courtline.operators import modeling as md


def test_auc_matches_mllib_exact_evaluator(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(400):
        y = int(rnd.random() < 0.45)
        p = float(round(min(max(rnd.gauss(0.55 if y else 0.45, 0.15), 0.0), 1.0), 2))
        rows.append((y, p, int(p > 0.5), float(rnd.randint(1, 4))))
    df = spark.createDataFrame(rows, "label int, probability double, predicted int, w double")
    ours = ev.roc_auc(df, [], "w").first()["auc"]
    mllib = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", weightCol="w",
                                          metricName="areaUnderROC", numBins=0).evaluate(
        df.withColumn("label", df["label"].cast("double")))
    assert ours == pytest.approx(mllib, rel=1e-9)


def test_fit_matches_mllib_with_scaled_penalty(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        fs = round(rnd.uniform(45, 80), 1)
        dfl = rnd.randint(0, 9)
        y = rnd.random() < 1 / (1 + 2.718281828 ** (-(-3 + 0.06 * fs - 0.2 * dfl)))
        rows.append(("p", f"m{i}", fs, dfl, y, rnd.randint(1, 3)))
    df = spark.createDataFrame(rows, "player string, match_id string, first_serve_pctg double, "
                                     "double_faults bigint, win boolean, w bigint")
    ours = md.fit_logistic(df, [], md.FEATURES, "win", weight="w").first()
    total = sum(r[5] for r in rows)
    data = VectorAssembler(inputCols=md.FEATURES, outputCol="features").transform(
        df.withColumn("label", df["win"].cast("double")).withColumn("wd", df["w"].cast("double")))
    # MLlib minimises the weighted mean loss plus regParam/2 |coef|^2: regParam = 1 / total weight
    lr = LogisticRegression(regParam=1.0 / total, elasticNetParam=0.0, standardization=False,
                            weightCol="wd", tol=1e-12, maxIter=1000).fit(data)
    assert ours["intercept"] == pytest.approx(lr.intercept, rel=1e-5, abs=1e-7)
    assert list(ours["coef"]) == pytest.approx(list(lr.coefficients), rel=1e-5, abs=1e-7)
