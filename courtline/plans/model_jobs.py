"""Win-model jobs over the player-match feature file.

Training rows are the feature rows with both model features and the label.
They are collapsed once into weighted distinct rows; the split, the fits
and the metrics all work on weights, so repeated rows cost nothing extra.
Every job exists for the whole field (no grouping) and, where it makes
sense, for every player at once (grouped by player).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import match_ids
from courtline.functions.frames import join_one_row
from courtline.operators import evaluation as ev
from courtline.operators import features as feat
from courtline.operators import modeling as md
from courtline.operators import strengths
from courtline.plans.table_jobs import export_player_match_features
from courtline.session import reliable_checkpoint, scratch_path
from courtline.sources.tables import read_player_match_csv, read_table, write_parquet

TOO_FEW_MATCHES = "too_few_matches"
TOO_FEW_PER_CLASS = "too_few_per_class"
OK = "ok"
SEED = 42
MIN_ROWS = 11
MIN_PER_CLASS = 2
CURVE_STEPS = 400
GRID_STEPS = 300
FIRST_SERVE_PAD = 5.0
GRID_PAD = 2.0
EVALUATION_SCHEMA = ("n_rows bigint, n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
                     "accuracy double, auc double")


def training_rows(spark: SparkSession, base: str, player: str | None = None) -> DataFrame:
    """Usable feature rows; with ``player`` only that player's (exact name), empty means everyone."""
    rows = feat.training_rows(read_table(spark, base, "match_features"))
    return rows.where(F.col("player") == F.lit(player)) if player else rows


def weighted_training(spark: SparkSession, base: str, player: str | None = None) -> DataFrame:
    """Training rows collapsed to distinct rows with weight ``w`` (checkpointed)."""
    return reliable_checkpoint(md.weighted_rows(training_rows(spark, base, player)))


def eligibility(weighted: DataFrame) -> DataFrame:
    """Per player: row, win and loss counts and whether a per-player model can be fitted."""
    w = F.col("w")
    e = weighted.groupBy("player").agg(
        F.sum(w).cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("win"), w).otherwise(0)).cast("bigint").alias("n_wins"),
        F.sum(F.when(~F.col("win"), w).otherwise(0)).cast("bigint").alias("n_losses"))
    status = (F.when(F.col("n_rows") < MIN_ROWS, F.lit(TOO_FEW_MATCHES))
              .when((F.col("n_wins") < MIN_PER_CLASS) | (F.col("n_losses") < MIN_PER_CLASS), F.lit(TOO_FEW_PER_CLASS))
              .otherwise(F.lit(OK)))
    return e.withColumn("status", status)


def eligible_players(spark: SparkSession, base: str) -> DataFrame:
    return eligibility(md.weighted_rows(training_rows(spark, base)))


def bounds(weighted: DataFrame) -> DataFrame:
    return weighted.agg(
        F.min("first_serve_pctg").alias("min_first_serve_pctg"),
        F.max("first_serve_pctg").alias("max_first_serve_pctg"),
        F.min("double_faults").alias("min_double_faults"),
        F.max("double_faults").alias("max_double_faults"),
        F.sum("w").cast("bigint").alias("n_rows"))


def feature_bounds(spark: SparkSession, base: str) -> DataFrame:
    return bounds(md.weighted_rows(training_rows(spark, base)))


def _split(spark: SparkSession, base: str, by: list[str] | None = None) -> DataFrame:
    return reliable_checkpoint(md.stratified_split(weighted_training(spark, base), by or [], seed=SEED))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return md.split_rows(_split(spark, base)).select(*md.ROW_COLS, "split")


def split_scatter(spark: SparkSession, base: str) -> DataFrame:
    s = _split(spark, base)
    sides = s.select("first_serve_pctg", "double_faults",
                     F.when(F.col("win"), "win").otherwise("loss").alias("label"),
                     F.inline(F.array(F.struct(F.lit("train").alias("split"), F.col("train_w").alias("n")),
                                      F.struct(F.lit("test").alias("split"), F.col("test_w").alias("n")))))
    return (sides.where(F.col("n") > 0).groupBy("split", "label", "first_serve_pctg", "double_faults")
            .agg(F.sum("n").cast("bigint").alias("n")))


def standardization(weighted: DataFrame) -> dict:
    """Mean and population deviation of each feature; a feature with one value has scale 1.

    The deviation takes two passes (mean first, then squared deviations).
    """
    w = F.col("w").cast("double")
    means = weighted.agg(*[(F.sum(w * F.col(c)) / F.sum(w)).alias(c) for c in md.FEATURES]).first()
    dev = weighted.agg(*[(F.sum(w * (F.col(c) - F.lit(means[c])) ** 2) / F.sum(w)).alias(c)
                         for c in md.FEATURES]).first()
    ends = weighted.agg(*[f(c).alias(f"{n}_{c}") for c in md.FEATURES for n, f in (("min", F.min), ("max", F.max))]).first()
    same = {c: ends[f"min_{c}"] == ends[f"max_{c}"] for c in md.FEATURES}
    return {c: (float(ends[f"min_{c}"]), 1.0) if same[c] else (means[c], dev[c] ** 0.5) for c in md.FEATURES}


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base)
    st = standardization(md.weighted_rows(rows))
    (m1, s1), (m2, s2) = st["first_serve_pctg"], st["double_faults"]
    return rows.select(
        *md.ROW_COLS,
        ((F.col("first_serve_pctg") - F.lit(m1)) / F.lit(s1)).alias("z_first_serve"),
        ((F.col("double_faults") - F.lit(m2)) / F.lit(s2)).alias("z_double_faults"),
        F.lit(m1).alias("mean_first_serve"), F.lit(s1).alias("scale_first_serve"),
        F.lit(m2).alias("mean_double_faults"), F.lit(s2).alias("scale_double_faults"))


def _fit_one(weighted: DataFrame, feats: list[str], weight: str = "w") -> dict:
    m = md.fit_logistic(weighted, [], feats, "win", weight=weight).first()
    return {"intercept": m["intercept"], "coef": list(m["coef"]), "n_rows": m["n_rows"]}


def _model_row(spark: SparkSession, m: dict, feats: list[str], n_name: str = "n_rows") -> DataFrame:
    return spark.createDataFrame(
        [(float(m["intercept"]), [float(c) for c in m["coef"]], feats, int(m["n_rows"]))],
        f"intercept double, coef array<double>, feature_order array<string>, {n_name} bigint")


def fit_first_serve_model(spark: SparkSession, base: str) -> DataFrame:
    f = ["first_serve_pctg"]
    return _model_row(spark, _fit_one(weighted_training(spark, base), f), f)


def fit_double_fault_model(spark: SparkSession, base: str) -> DataFrame:
    f = ["double_faults"]
    return _model_row(spark, _fit_one(weighted_training(spark, base), f), f)


def standardized_fit(weighted: DataFrame) -> dict:
    st = standardization(weighted)
    z = weighted.select(
        "win", "w", *[((F.col(c) - F.lit(st[c][0])) / F.lit(st[c][1])).alias(f"z_{c}") for c in md.FEATURES])
    m = _fit_one(z, [f"z_{c}" for c in md.FEATURES])
    coef_raw = [m["coef"][i] / st[c][1] for i, c in enumerate(md.FEATURES)]
    icpt_raw = m["intercept"] - sum(m["coef"][i] * st[c][0] / st[c][1] for i, c in enumerate(md.FEATURES))
    return {"intercept_std": m["intercept"], "coef_std": m["coef"], "intercept_raw": icpt_raw,
            "coef_raw": coef_raw, "n_rows": m["n_rows"]}


def fit_standardized_model(spark: SparkSession, base: str) -> DataFrame:
    m = standardized_fit(weighted_training(spark, base))
    return spark.createDataFrame(
        [(m["intercept_std"], m["coef_std"], m["intercept_raw"], m["coef_raw"], md.FEATURES)],
        "intercept_std double, coef_std array<double>, intercept_raw double, coef_raw array<double>, "
        "feature_order array<string>")


def train_model(split: DataFrame) -> dict:
    return _fit_one(split, md.FEATURES, weight="train_w")


def train_and_export_model(spark: SparkSession, base: str, out: str | None = None,
                           feature_file: str | None = None) -> DataFrame:
    """Split 80/20 by outcome, fit on the train part, save the model and export JSON.

    With ``feature_file`` the rows come from that exported CSV instead of the
    feature table of ``base``.
    """
    out = out or scratch_path(spark, "win-model")
    features = read_player_match_csv(spark, feature_file) if feature_file else read_table(spark, base, "match_features")
    weighted = reliable_checkpoint(md.weighted_rows(feat.training_rows(features)))
    m = train_model(reliable_checkpoint(md.stratified_split(weighted, [], seed=SEED)))
    model = _model_row(spark, m, md.FEATURES, "n_train")
    write_parquet(model.coalesce(1), f"{out}/model")
    doc = json.dumps({"intercept": m["intercept"], "coef": m["coef"], "feature_order": md.FEATURES})
    write_parquet(spark.createDataFrame([("win_model", doc)], "doc_name string, payload string").coalesce(1),
                  f"{out}/export")
    (spark.createDataFrame([(doc,)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{out}/model_json"))
    return spark.read.parquet(f"{out}/model")


def retrain_from_points(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load new points, export the feature file and train the win model on that file."""
    out = out or scratch_path(spark, "retrain")
    rows = export_player_match_features(spark, base, f"{out}/export")
    model = train_and_export_model(spark, base, f"{out}/model", feature_file=f"{out}/export/features")
    counts = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("win").alias("n_wins"),
                      F.count_distinct("player").alias("n_players"))
    return join_one_row(counts, model).select("n_rows", "n_wins", "n_players", "n_train", "intercept", "coef",
                                              "feature_order")


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Reload a model saved by :func:`train_and_export_model`."""
    return spark.read.parquet(f"{path}/model")


def _scored_test(spark: SparkSession, base: str):
    split = _split(spark, base)
    m = train_model(split)
    scored = ev.score_rows(split.where(F.col("test_w") > 0), m["intercept"], m["coef"][0], m["coef"][1])
    return reliable_checkpoint(scored), m


def predict_test_rows(spark: SparkSession, base: str) -> DataFrame:
    scored, _ = _scored_test(spark, base)
    return md.expand(scored.select("player", "match_id", "label", "probability", "predicted", "test_w"), "test_w")


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    scored, _ = _scored_test(spark, base)
    return ev.confusion_matrix(ev.confusion_counts(scored, [], "test_w"), [])


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    scored, _ = _scored_test(spark, base)
    return ev.classification_report(ev.confusion_counts(scored, [], "test_w"), [])


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    scored, _ = _scored_test(spark, base)
    return ev.roc_curve(scored, [], "test_w")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    scored, _ = _scored_test(spark, base)
    return ev.roc_auc(scored, [], "test_w")


def _bounds_dict(weighted: DataFrame) -> dict:
    return bounds(weighted).first().asDict()


def first_serve_curve(spark: SparkSession, base: str) -> DataFrame:
    w = weighted_training(spark, base)
    b = _bounds_dict(w)
    m = _fit_one(w, ["first_serve_pctg"])
    return ev.curve(spark, CURVE_STEPS, b["min_first_serve_pctg"] - FIRST_SERVE_PAD,
                    b["max_first_serve_pctg"] + FIRST_SERVE_PAD, "first_serve_pctg", m["intercept"], m["coef"][0])


def double_fault_curve(spark: SparkSession, base: str) -> DataFrame:
    w = weighted_training(spark, base)
    b = _bounds_dict(w)
    m = _fit_one(w, ["double_faults"])
    return ev.curve(spark, CURVE_STEPS, float(b["min_double_faults"]), float(b["max_double_faults"]),
                    "double_faults", m["intercept"], m["coef"][0])


def _surface(spark: SparkSession, w: DataFrame, m: dict | None = None):
    b = _bounds_dict(w)
    m = m or standardized_fit(w)
    lo1, hi1 = b["min_first_serve_pctg"] - GRID_PAD, b["max_first_serve_pctg"] + GRID_PAD
    lo2, hi2 = b["min_double_faults"] - GRID_PAD, b["max_double_faults"] + GRID_PAD
    grid = ev.surface(spark, GRID_STEPS, lo1, hi1, lo2, hi2, m["intercept_raw"], m["coef_raw"][0], m["coef_raw"][1])
    return grid, m, (lo1, hi1)


def probability_surface(spark: SparkSession, base: str) -> DataFrame:
    grid, _, _ = _surface(spark, weighted_training(spark, base))
    return grid


def decision_contours(spark: SparkSession, base: str) -> DataFrame:
    grid, m, (lo1, hi1) = _surface(spark, weighted_training(spark, base))
    x1 = ev.even_steps(spark, GRID_STEPS, lo1, hi1, "x1")
    return ev.contours(spark, grid, x1, m["intercept_raw"], m["coef_raw"][0], m["coef_raw"][1])


def fit_evaluation_models(split: DataFrame, st: dict) -> dict:
    """Fit the train-side model and the three all-row models in the same passes over the rows."""
    fs, faults = (F.col(c).cast("double") for c in md.FEATURES)
    (m1, s1), (m2, s2) = (st[c] for c in md.FEATURES)
    fits = md.fit_models(split, {
        "train": ([fs, faults], F.col("train_w")),
        "first_serve": ([fs], F.col("w")),
        "double_faults": ([faults], F.col("w")),
        "standardized": ([(fs - m1) / s1, (faults - m2) / s2], F.col("w")),
    }, F.col("win"))
    std = fits["standardized"]
    raw = [c / s for c, s in zip(std["coef"], (s1, s2))]
    fits["standardized"] = {"intercept_std": std["intercept"], "coef_std": std["coef"], "coef_raw": raw,
                            "intercept_raw": std["intercept"] - raw[0] * m1 - raw[1] * m2}
    return fits


def evaluate_all_players(spark: SparkSession, base: str, out: str | None = None,
                         player: str | None = None) -> DataFrame:
    """Whole-field evaluation: split, four fits, test metrics; writes every table.

    Below ``out``: report, roc_curve, split_scatter, first_serve_curve,
    double_fault_curve, probability_surface and decision_contours.  With
    ``player`` the same evaluation runs on that player's rows only; for fewer
    than ``MIN_ROWS`` of them nothing is fitted or written and the result is empty.
    """
    out = out or scratch_path(spark, "evaluation")
    weighted = weighted_training(spark, base, player)
    if player and (weighted.agg(F.sum("w")).first()[0] or 0) < MIN_ROWS:
        return spark.createDataFrame([], EVALUATION_SCHEMA)
    split = reliable_checkpoint(md.stratified_split(weighted, [], seed=SEED))
    b = _bounds_dict(weighted)
    models = fit_evaluation_models(split, standardization(weighted))
    m, fs, dfm = models["train"], models["first_serve"], models["double_faults"]
    scored = reliable_checkpoint(
        ev.score_rows(split.where(F.col("test_w") > 0), m["intercept"], m["coef"][0], m["coef"][1]))
    counts = ev.confusion_counts(scored, [], "test_w")
    grid, std, (lo1, hi1) = _surface(spark, weighted, models["standardized"])
    write_parquet(ev.classification_report(counts, []), f"{out}/report")
    write_parquet(ev.roc_curve(scored, [], "test_w"), f"{out}/roc_curve")
    write_parquet(ev.curve(spark, CURVE_STEPS, b["min_first_serve_pctg"] - FIRST_SERVE_PAD,
                           b["max_first_serve_pctg"] + FIRST_SERVE_PAD, "first_serve_pctg",
                           fs["intercept"], fs["coef"][0]), f"{out}/first_serve_curve")
    write_parquet(ev.curve(spark, CURVE_STEPS, float(b["min_double_faults"]), float(b["max_double_faults"]),
                           "double_faults", dfm["intercept"], dfm["coef"][0]), f"{out}/double_fault_curve")
    write_parquet(grid, f"{out}/probability_surface")
    x1 = ev.even_steps(spark, GRID_STEPS, lo1, hi1, "x1")
    write_parquet(ev.contours(spark, spark.read.parquet(f"{out}/probability_surface"), x1,
                              std["intercept_raw"], std["coef_raw"][0], std["coef_raw"][1]), f"{out}/decision_contours")
    sides = split.select("first_serve_pctg", "double_faults",
                         F.when(F.col("win"), "win").otherwise("loss").alias("label"),
                         F.inline(F.array(F.struct(F.lit("train").alias("split"), F.col("train_w").alias("n")),
                                          F.struct(F.lit("test").alias("split"), F.col("test_w").alias("n")))))
    write_parquet(sides.where(F.col("n") > 0).groupBy("split", "label", "first_serve_pctg", "double_faults")
                  .agg(F.sum("n").cast("bigint").alias("n")), f"{out}/split_scatter")
    head = join_one_row(join_one_row(
        split.agg(F.sum("w").cast("bigint").alias("n_rows"), F.sum("train_w").cast("bigint").alias("n_train"),
                  F.sum("test_w").cast("bigint").alias("n_test")), counts),
        ev.roc_auc(scored, [], "test_w").select("auc"))
    write_parquet(head.select("n_rows", "n_train", "n_test", "tn", "fp", "fn", "tp",
                              ((F.col("tn") + F.col("tp")) / F.col("n_test")).alias("accuracy"), "auc"),
                  f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def _player_split(weighted: DataFrame, elig: DataFrame) -> DataFrame:
    ok = elig.where(F.col("status") == OK).select("player")
    return reliable_checkpoint(md.stratified_split(weighted.join(ok, "player", "left_semi"), ["player"], seed=SEED))


def fit_player_models(spark: SparkSession, base: str) -> DataFrame:
    weighted = weighted_training(spark, base)
    elig = eligibility(weighted)
    split = _player_split(weighted, elig)
    fits = md.fit_logistic(split, ["player"], md.FEATURES, "win", weight="train_w")
    return (elig.join(fits.select("player", "intercept", "coef", F.col("n_rows").alias("n_train")), "player", "left")
            .select("player", "status", "n_rows", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
                    "intercept", "coef"))


def _eligible_rows(spark: SparkSession, base: str) -> DataFrame:
    weighted = weighted_training(spark, base)
    return weighted.join(eligibility(weighted).where(F.col("status") == OK).select("player"), "player", "left_semi")


def fit_player_models_all_rows(spark: SparkSession, base: str) -> DataFrame:
    fits = md.fit_logistic(_eligible_rows(spark, base), ["player"], md.FEATURES, "win", weight="w")
    return fits.select("player", "n_rows", "intercept", "coef")


def compare_fits(single: DataFrame, joint: DataFrame, allowed: float = 1e-5) -> DataFrame:
    """Two fits of the same players side by side, with their largest difference and whether they agree.

    A player that only one of them has is listed and does not agree.
    """
    def named(fits: DataFrame, name: str) -> DataFrame:
        return fits.select("player", F.col("n_rows").alias(f"n_{name}"), F.col("intercept").alias(f"intercept_{name}"),
                           F.col("coef").alias(f"coef_{name}"))

    gaps = F.zip_with("coef_single", "coef_joint", lambda a, b: F.abs(a - b))
    both = named(single, "single").join(named(joint, "joint"), "player", "full").withColumn(
        "max_diff", F.greatest(F.abs(F.col("intercept_single") - F.col("intercept_joint")), F.array_max(gaps)))
    agree = F.col("max_diff") <= allowed * F.greatest(F.lit(1.0), F.abs("intercept_single"))
    return both.select("player", F.coalesce("n_single", "n_joint").alias("n_rows"), "intercept_single", "coef_single",
                       "intercept_joint", "coef_joint", "max_diff",
                       F.coalesce(agree & (F.col("n_single") == F.col("n_joint")), F.lit(False)).alias("agree"))


def fit_player_models_distributed_check(spark: SparkSession, base: str) -> DataFrame:
    """Every eligible player's model by two separate ways: alone in one task, and in steps shared by all players."""
    rows = reliable_checkpoint(_eligible_rows(spark, base))
    return compare_fits(md.fit_logistic(rows, ["player"], md.FEATURES, "win", weight="w"),
                        md.fit_logistic_jointly(rows, ["player"], md.FEATURES, "win", weight="w"))


def evaluate_per_player(spark: SparkSession, base: str) -> DataFrame:
    return evaluate_players(weighted_training(spark, base))


def evaluate_players(weighted: DataFrame) -> DataFrame:
    """Status, split sizes and test metrics of every player with weighted training rows."""
    elig = eligibility(weighted)
    split = _player_split(weighted, elig)
    fits = md.fit_logistic(split, ["player"], md.FEATURES, "win", weight="train_w")
    scored = ev.score_rows(
        split.where(F.col("test_w") > 0).join(fits.select("player", "intercept", "coef"), "player"),
        F.col("intercept"), F.col("coef")[0], F.col("coef")[1])
    scored = reliable_checkpoint(scored)
    counts = ev.confusion_counts(scored, ["player"], "test_w")
    auc = ev.roc_auc(scored, ["player"], "test_w").select("player", "auc")
    sizes = split.groupBy("player").agg(F.sum("train_w").cast("bigint").alias("n_train"),
                                        F.sum("test_w").cast("bigint").alias("n_test"))
    per = sizes.join(counts, "player", "left").join(auc, "player", "left")
    acc = (F.col("tn") + F.col("tp")) / F.col("n_test")
    return (elig.join(per, "player", "left")
            .select("player", "status", "n_rows", "n_train", "n_test", "tn", "fp", "fn", "tp",
                    acc.alias("accuracy"), "auc"))


def _whole_field_page(weighted: DataFrame) -> DataFrame:
    """The figures of the whole field, under the empty name."""
    split = reliable_checkpoint(md.stratified_split(weighted, [], seed=SEED))
    m = train_model(split)
    scored = reliable_checkpoint(
        ev.score_rows(split.where(F.col("test_w") > 0), m["intercept"], m["coef"][0], m["coef"][1]))
    sizes = split.agg(F.sum("w").alias("n_rows"), F.sum("train_w").alias("n_train"), F.sum("test_w").alias("n_test"))
    counts = join_one_row(join_one_row(sizes, ev.confusion_counts(scored, [], "test_w")),
                          ev.roc_auc(scored, [], "test_w").select("auc"))
    return counts.select(F.lit("").alias("name"), F.lit(OK).alias("status"), "n_rows", "n_train", "n_test",
                         ((F.col("tn") + F.col("tp")) / F.col("n_test")).alias("accuracy"), "auc")


def evaluate_viewed_players(spark: SparkSession, base: str) -> DataFrame:
    """The result page of every player whose page was opened, or the reason why there is none.

    Models are fitted for the viewed names only.  The empty name stands for
    the whole field, which is evaluated only if such a page was opened.
    """
    views = read_table(spark, base, "player_views").groupBy("player_id").agg(F.count(F.lit(1)).alias("n_views"))
    pages = reliable_checkpoint(
        views.join(read_table(spark, base, "player_store").select("player_id", "name"), "player_id", "left"))
    weighted = weighted_training(spark, base)
    viewed = pages.where(F.col("name") != "").select(F.col("name").alias("player")).distinct()
    figures = (evaluate_players(reliable_checkpoint(weighted.join(viewed, "player", "left_semi")))
               .select(F.col("player").alias("name"), "status", "n_rows", "n_train", "n_test", "accuracy", "auc"))
    if not pages.where(F.col("name") == "").isEmpty():
        figures = figures.unionByName(_whole_field_page(weighted))
    found = F.col("name").isNotNull()
    return (pages.join(figures, "name", "left")
            .select("player_id", "n_views", "name",
                    F.when(found, F.coalesce("status", F.lit(TOO_FEW_MATCHES))).otherwise("not_found").alias("status"),
                    F.when(found, F.coalesce("n_rows", F.lit(0))).cast("bigint").alias("n_rows"),
                    "n_train", "n_test", "accuracy", "auc"))


def backtest_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Each year's matches predicted by a model fitted on all earlier years.

    Rows are first summed up per year and distinct values; only these sums
    are copied to the later years, whose models are fitted together.
    """
    rows = (training_rows(spark, base).withColumn("p", match_ids.parse_match_id(F.col("match_id")))
            .where(F.col("p.status") == match_ids.OK).select("p.year", *md.FEATURES, "win"))
    weighted = reliable_checkpoint(md.weighted_rows(rows, ["year", *md.FEATURES, "win"]))
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = (weighted.groupBy("year")
             .agg(F.sum("w").alias("n_test"), F.sum(F.when(F.col("win"), F.col("w")).otherwise(0)).alias("wins"))
             .select("year", "n_test", F.sum("n_test").over(earlier).alias("n_train"),
                     F.sum("wins").over(earlier).alias("wins")).where("n_train IS NOT NULL"))
    years = reliable_checkpoint(years)
    fitted = F.array(*[F.lit(r["year"]) for r in years.where("wins > 0 AND wins < n_train").collect()])
    later = F.filter(fitted.cast("array<int>"), lambda y: y > F.col("year"))
    fits = md.fit_logistic(weighted.select(F.explode(later).alias("year"), *md.FEATURES, "win", "w"),
                           ["year"], md.FEATURES, "win", weight="w").select("year", "intercept", "coef")
    coefs = [F.col("coef")[i] for i in range(len(md.FEATURES))]
    scored = reliable_checkpoint(ev.score_rows(weighted.join(F.broadcast(fits), "year"), F.col("intercept"), *coefs))
    z = ev.linear_score(F.col("intercept"), coefs, [F.col(c).cast("double") for c in md.FEATURES])
    total = F.sum("w")
    measures = scored.groupBy("year").agg(
        (F.sum(F.when(F.col("label") == F.col("predicted"), F.col("w")).otherwise(0)) / total).alias("accuracy"),
        (F.sum(F.col("w") * (md.log1pexp(z) - F.col("label") * z)) / total).alias("log_loss"))
    return (years.join(fits, "year", "left").join(measures, "year", "left")
            .join(ev.roc_auc(scored, ["year"], "w").select("year", "auc"), "year", "left")
            .select("year", "n_train", "n_test", "intercept", "coef", "accuracy", "log_loss", "auc"))


def serve_effect_given_strength(spark: SparkSession, base: str) -> DataFrame:
    """What serving adds to the chance of winning once every player has a strength of its own."""
    return strengths.serve_effect_given_strength(training_rows(spark, base))
