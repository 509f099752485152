"""Laws of the model jobs on the feature file: sizes fixed by the split rule."""

from courtline.plans import model_jobs
from helpers import duck


def _quota(n_loss, n_win):
    seats = (4 * (n_loss + n_win)) // 5
    base = {False: (4 * n_loss) // 5, True: (4 * n_win) // 5}
    rem = {False: (4 * n_loss) % 5, True: (4 * n_win) % 5}
    extra = seats - base[False] - base[True]
    if extra:
        base[True if rem[True] > rem[False] else False] += extra
    return base


def test_whole_field_sizes_and_counts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    n_loss, n_win = duck(base).execute(
        "SELECT count(*) FILTER (WHERE NOT win), count(*) FILTER (WHERE win) FROM match_features "
        "WHERE first_serve_pctg IS NOT NULL AND double_faults IS NOT NULL AND win IS NOT NULL").fetchone()
    train = _quota(n_loss, n_win)
    test_loss, test_win = n_loss - train[False], n_win - train[True]
    cm = {(r["actual"], r["predicted"]): r["count"] for r in model_jobs.confusion_matrix(spark, base).collect()}
    assert len(cm) == 4
    assert cm[("loss", "loss")] + cm[("loss", "win")] == test_loss
    assert cm[("win", "loss")] + cm[("win", "win")] == test_win
    sc = model_jobs.split_scatter(spark, base).collect()
    per = {}
    for r in sc:
        per[(r["split"], r["label"])] = per.get((r["split"], r["label"]), 0) + r["n"]
    assert per == {("train", "loss"): train[False], ("train", "win"): train[True],
                   ("test", "loss"): test_loss, ("test", "win"): test_win}
    head = model_jobs.evaluate_all_players(spark, base).first()
    assert (head["n_rows"], head["n_train"], head["n_test"]) == (n_loss + n_win, sum(train.values()),
                                                                   test_loss + test_win)
    assert head["tn"] + head["fp"] == test_loss and head["fn"] + head["tp"] == test_win
    auc = model_jobs.roc_auc(spark, base).first()
    assert (auc["n_pos"], auc["n_neg"]) == (test_win, test_loss)
    rep = {r["label"]: r for r in model_jobs.classification_report(spark, base).collect()}
    assert rep["loss"]["support"] == test_loss and rep["win"]["support"] == test_win


def test_per_player_sizes(spark, data_dir):
    base = f"{data_dir}/odd"
    elig = {r["player"]: r for r in model_jobs.eligible_players(spark, base).collect()}
    per = {r["player"]: r for r in model_jobs.evaluate_per_player(spark, base).collect()}
    fits = {r["player"]: r for r in model_jobs.fit_player_models(spark, base).collect()}
    assert set(per) == set(elig) == set(fits)
    for p, e in elig.items():
        if e["status"] != "ok":
            assert per[p]["n_train"] is None and fits[p]["n_train"] == 0 and fits[p]["coef"] is None
            continue
        q = _quota(e["n_losses"], e["n_wins"])
        assert per[p]["n_train"] == sum(q.values()) == fits[p]["n_train"]
        assert per[p]["n_test"] == e["n_rows"] - sum(q.values())
        assert per[p]["tn"] + per[p]["fp"] + per[p]["fn"] + per[p]["tp"] == per[p]["n_test"]
