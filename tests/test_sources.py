"""Readers bind by column name; model files reload with identical predictions."""

import json

from pyspark.sql import functions as F

from courtline.plans import model_jobs
from courtline.sources import tables


def test_points_csv_binds_by_header_name(spark, tmp_path):
    # Made-up charting export with columns in a different order, missing-value tokens and 1/0 booleans.
    csv = tmp_path / "points.csv"
    csv.write_text(
        "PtWinner,Pt,match_id,1st,2nd,Svr,TbSet,Notes,Set1,Set2,Gm1,Gm2,Pts,Gm#\n"
        "1,1,20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim,4*,,1,1,NA,0,0,0,0,0-0,1\n"
        "2,2,20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim,c5n,4f2*,1,False,\"said \"\"out\"\"\",0,0,0,0,15-0,1\n")
    df = tables.read_points_csv(spark, str(csv))
    rows = {r["pt"]: r for r in df.collect()}
    assert rows["1"]["tb_set"] is True and rows["2"]["tb_set"] is False
    assert rows["1"]["second_serve"] is None and rows["1"]["notes"] is None
    assert rows["2"]["first_serve"] == "c5n" and rows["2"]["notes"] == 'said "out"'
    assert rows["1"]["source_file"] == "points.csv"
    assert df.columns[:14] == [
        "match_id", "pt", "set1", "set2", "gm1", "gm2", "pts", "game_no",
        "tb_set", "server", "first_serve", "second_serve", "notes", "point_winner"]


def test_feature_file_round_trip(spark, tmp_path):
    rows = [("Ann Lee", "m1", 57.1, 66.7, 1, True), ("Bo Kim", "m1", 100.0, None, 0, False),
            ("Ann ", "m2", 50.0, 50.0, 2, True), ("None", "m2", 1.5, 2.5, 0, False),
            (None, "m4", 1.0, 2.0, 0, True), ("", "m4", 1.0, 2.0, 0, False), ("A\r\nB\rC", "m5", 1.0, 2.0, 0, True),
            ("NA", "m5", 1.0, 2.0, 0, False), (" A\n\"B\", C", "m3", 0.0, 0.0, 0, True)]
    df = spark.createDataFrame(rows, "player string, match_id string, first_serve_pctg double, "
                                     "second_serve_pctg double, double_faults bigint, win boolean")
    tables.write_player_match_csv(df, str(tmp_path / "f"))
    back = tables.read_player_match_csv(spark, str(tmp_path / "f"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_saved_model_reloads_with_identical_predictions(spark, data_dir, tmp_path):
    out = str(tmp_path / "model")
    fitted = model_jobs.train_and_export_model(spark, f"{data_dir}/sf0.01", out).first()
    again = model_jobs.load_model(spark, out).first()
    assert list(again["coef"]) == list(fitted["coef"]) and again["intercept"] == fitted["intercept"]
    doc = json.loads(spark.read.text(f"{out}/model_json").first()[0])
    assert doc["intercept"] == fitted["intercept"] and doc["coef"] == list(fitted["coef"])
    assert doc["feature_order"] == ["first_serve_pctg", "double_faults"]
    x = spark.range(5).select((F.col("id") * 10 + 40).cast("double").alias("fs"), F.col("id").alias("df"))

    def score(m):
        z = F.lit(m["intercept"]) + F.lit(m["coef"][0]) * F.col("fs") + F.lit(m["coef"][1]) * F.col("df")
        return [r[0] for r in x.select(1 / (1 + F.exp(-z))).collect()]

    assert score(fitted) == score(again)
    assert fitted["n_train"] == (241 * 4) // 5
