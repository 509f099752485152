"""Fits against a NumPy Newton solution; splits against their exact quotas."""

import numpy as np
from pyspark.sql import functions as F

from courtline.operators import modeling as md


def rows_df(spark, rows):
    return spark.createDataFrame(rows, "player string, match_id string, first_serve_pctg double, "
                                       "double_faults bigint, win boolean")


def brute_force(x, y):
    """Plain Newton on the penalised objective (intercept free)."""
    X = np.column_stack([np.ones(len(y))] + [np.asarray(c, float) for c in x])
    b = np.zeros(X.shape[1])
    pen = np.r_[0.0, np.ones(X.shape[1] - 1)]
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (p - y) + pen * b
        H = (X * (p * (1 - p))[:, None]).T @ X + np.diag(pen)
        b = b - np.linalg.solve(H, g)
    return b


def sample_rows(n=60, seed=1, player="A"):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        fs = float(np.round(rng.uniform(45, 80), 1))
        dfl = int(rng.integers(0, 9))
        win = bool(rng.random() < 1 / (1 + np.exp(-(-3 + 0.06 * fs - 0.2 * dfl))))
        out.append((player, f"m{i}", fs, dfl, win))
    return out


def test_fit_matches_brute_force_with_repeated_rows(spark):
    rows = sample_rows() + sample_rows()[:7]
    df = rows_df(spark, rows)
    got = md.fit_logistic(df, [], md.FEATURES, "win").first()
    y = np.array([r[4] for r in rows], float)
    b = brute_force([[r[2] for r in rows], [r[3] for r in rows]], y)
    assert got["n_rows"] == len(rows)
    assert np.allclose([got["intercept"], *got["coef"]], b, rtol=1e-7, atol=1e-9)


def test_grouped_fit_equals_fit_on_each_group_alone(spark):
    rows = sample_rows(40, 2, "A") + sample_rows(55, 3, "B")
    df = rows_df(spark, rows)
    grouped = {r["player"]: r for r in md.fit_logistic(df, ["player"], md.FEATURES, "win").collect()}
    for p in ("A", "B"):
        alone = md.fit_logistic(df.where(F.col("player") == p), [], md.FEATURES, "win").first()
        assert np.allclose([grouped[p]["intercept"], *grouped[p]["coef"]],
                           [alone["intercept"], *alone["coef"]], rtol=1e-9, atol=1e-12)


def test_one_feature_fit(spark):
    rows = sample_rows(50, 4)
    got = md.fit_logistic(rows_df(spark, rows), [], ["double_faults"], "win").first()
    b = brute_force([[r[3] for r in rows]], np.array([r[4] for r in rows], float))
    assert np.allclose([got["intercept"], *got["coef"]], b, rtol=1e-7, atol=1e-9)


def split_sizes(split):
    return {r["win"]: (r["tr"], r["te"]) for r in
            split.groupBy("win").agg(F.sum("train_w").alias("tr"), F.sum("test_w").alias("te")).collect()}


def test_split_quotas_largest_remainder(spark):
    # 7 wins and 4 losses: 8 train seats, 5 wins and 3 losses
    rows = [("A", f"w{i}", 60.0, 1, True) for i in range(7)] + [("A", f"l{i}", 50.0, 2, False) for i in range(4)]
    split = md.stratified_split(md.weighted_rows(rows_df(spark, rows)), [])
    assert split_sizes(split) == {True: (5, 2), False: (3, 1)}


def test_split_tie_goes_to_losses(spark):
    # 3 wins and 3 losses: 4 train seats; both remainders are 0.4, the tie goes to losses
    rows = [("A", f"w{i}", 60.0, 1, True) for i in range(3)] + [("A", f"l{i}", 50.0, 2, False) for i in range(3)]
    split = md.stratified_split(md.weighted_rows(rows_df(spark, rows)), [])
    assert split_sizes(split) == {True: (2, 1), False: (2, 1)}


def test_split_is_stable_under_partitioning_and_copies(spark):
    rows = sample_rows(80, 5) + [("A", "copy", 61.0, 3, True)] * 25
    df = rows_df(spark, rows)
    a = md.split_rows(md.stratified_split(md.weighted_rows(df), [])).collect()
    b = md.split_rows(md.stratified_split(md.weighted_rows(df.repartition(7)), [])).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == len(rows)
    n_train = sum(1 for r in a if r["split"] == "train")
    assert n_train == (len(rows) * 4) // 5


def test_per_player_split_sizes(spark):
    rows = sample_rows(20, 6, "A") + sample_rows(13, 7, "B")
    split = md.stratified_split(md.weighted_rows(rows_df(spark, rows)), ["player"])
    got = {r["player"]: r["tr"] for r in split.groupBy("player").agg(F.sum("train_w").alias("tr")).collect()}
    assert got == {"A": 16, "B": 10}


def test_expand_spreads_large_weights(spark):
    df = spark.createDataFrame([("x", 250_001), ("y", 3)], "k string, n bigint")
    out = md.expand(df, "n").groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in out} == {"x": 250_001, "y": 3}


def test_evaluation_models_fitted_together_equal_separate_fits(spark):
    from courtline.plans import model_jobs

    rows = sample_rows(70, 8) + sample_rows(30, 9, "B")
    weighted = md.weighted_rows(rows_df(spark, rows))
    split = md.stratified_split(weighted, [])
    st = model_jobs.standardization(weighted)
    together = model_jobs.fit_evaluation_models(split, st)
    fs = md.fit_logistic(weighted, [], ["first_serve_pctg"], "win", weight="w").first()
    tr = md.fit_logistic(split, [], md.FEATURES, "win", weight="train_w").first()
    std = model_jobs.standardized_fit(weighted)
    assert np.allclose([together["first_serve"]["intercept"], *together["first_serve"]["coef"]],
                       [fs["intercept"], *fs["coef"]], rtol=1e-9)
    assert np.allclose([together["train"]["intercept"], *together["train"]["coef"]],
                       [tr["intercept"], *tr["coef"]], rtol=1e-9)
    assert np.allclose(together["standardized"]["coef_raw"], std["coef_raw"], rtol=1e-9)
    assert np.isclose(together["standardized"]["intercept_raw"], std["intercept_raw"], rtol=1e-9)


def test_players_fitted_alone_and_together_agree_with_numpy(spark):
    rows = sample_rows(60, 10) + sample_rows(25, 11, "B") + [("C", f"m{i}", 50.0, i % 3, True) for i in range(12)]
    data = md.weighted_rows(rows_df(spark, rows))
    for fit in (md.fit_logistic, md.fit_logistic_jointly):
        got = {r["player"]: r for r in fit(data, ["player"], md.FEATURES, "win", weight="w").where("player != 'C'").collect()}
        for player in ("A", "B"):
            own = [r for r in rows if r[0] == player]
            want = brute_force([[r[2] for r in own], [r[3] for r in own]], np.array([r[4] for r in own], float))
            assert np.allclose([got[player]["intercept"], *got[player]["coef"]], want, rtol=1e-6)
            assert got[player]["n_rows"] == len(own)


def test_fits_that_differ_are_told(spark):
    from courtline.plans import model_jobs

    data = md.weighted_rows(rows_df(spark, sample_rows(40, 12) + sample_rows(40, 13, "B") + sample_rows(40, 14, "D")))
    single = md.fit_logistic(data, ["player"], md.FEATURES, "win", weight="w")
    joint = md.fit_logistic_jointly(data, ["player"], md.FEATURES, "win", weight="w")
    spoilt = joint.where("player != 'D'").withColumn(
        "intercept", F.col("intercept") + F.when(F.col("player") == "B", 0.01).otherwise(0.0))
    assert {r["player"]: r["agree"] for r in model_jobs.compare_fits(single, joint).collect()} == {"A": True, "B": True, "D": True}
    assert {r["player"]: r["agree"] for r in model_jobs.compare_fits(single, spoilt).collect()} == {"A": True, "B": False, "D": False}
