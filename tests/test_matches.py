import datetime as dt

from courtline.operators import matches, points
from helpers import ONE_MATCH, ONE_MATCH_ID, point_rows, points_df


def assess(spark, rows):
    return {r["match_id"]: r for r in matches.assess_matches(points.clean_points(points_df(spark, rows))).collect()}


def test_one_match_summary(spark):
    r = assess(spark, point_rows(ONE_MATCH_ID, ONE_MATCH))[ONE_MATCH_ID]
    assert r["reason"] is None
    assert (r["match_date"], r["year"], r["tournament"], r["round"]) == (dt.date(2024, 1, 5), 2024, "Test Open", "QF")
    assert (r["winner"], r["loser"]) == ("Ann Lee", "Bo Kim")
    assert (r["p1_first_serve_pctg"], r["p1_second_serve_pctg"], r["p1_double_faults"]) == (57.1, 66.7, 1)
    assert (r["p2_first_serve_pctg"], r["p2_second_serve_pctg"], r["p2_double_faults"]) == (100.0, 100.0, 0)


def test_text_order_of_points_would_pick_the_wrong_winner(spark):
    shuffled = list(reversed(ONE_MATCH))
    r = assess(spark, point_rows(ONE_MATCH_ID, shuffled))[ONE_MATCH_ID]
    assert r["winner"] == "Ann Lee"


def test_match_id_cases(spark):
    ids = {
        "20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim": None,
        "x20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim": None,
        "20240105-W-Test_Open-QF-Ann_Lee-Bo_Kim": "bad_match_id",
        "20240105-M-Test_Open-QF-Ann_Lee-Ray-Bo_Kim": "bad_match_id",
        "20241305-M-Test_Open-QF-Ann_Lee-Bo_Kim": "bad_date",
        "20230230-M-Test_Open-QF-Ann_Lee-Bo_Kim": "bad_date",
        "00000101-M-Test_Open-QF-Ann_Lee-Bo_Kim": "bad_date",
        "20240105-m-Test_Open-QF-Ann_Lee-Bo_Kim": "bad_match_id",
    }
    rows = []
    for mid in ids:
        rows += point_rows(mid, ONE_MATCH)
    got = assess(spark, rows)
    assert {k: got[k]["reason"] for k in ids} == ids
    ok = got["x20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim"]
    assert (ok["player1"], ok["player2"]) == ("Ann Lee", "Bo Kim")


def test_reject_reasons(spark):
    no_winner = [p if p[0] != "10" else (p[0], p[1], p[2], p[3], None) for p in ONE_MATCH]
    no_service = ONE_MATCH[:7]
    same = "20240105-M-Test_Open-QF-Ann_Lee-Ann_Lee"
    rows = (point_rows("20240106-M-Test_Open-QF-Ann_Lee-Bo_Kim", no_winner)
            + point_rows("20240107-M-Test_Open-QF-Ann_Lee-Bo_Kim", no_service)
            + point_rows(same, ONE_MATCH)
            + point_rows("20240108-M-Test_Open-QF-Ann_Lee-Bo_Kim",
                         [p if p[0] != "10" else (p[0], p[1], p[2], p[3], "0") for p in ONE_MATCH]))
    got = {r["match_id"]: (r["reason"], r["n_points"])
           for r in matches.match_rejects(points.clean_points(points_df(spark, rows))).collect()}
    assert got == {
        "20240106-M-Test_Open-QF-Ann_Lee-Bo_Kim": ("no_winner", 10),
        "20240107-M-Test_Open-QF-Ann_Lee-Bo_Kim": ("no_service_points", 7),
        same: ("same_players", 10),
        "20240108-M-Test_Open-QF-Ann_Lee-Bo_Kim": ("no_winner", 10),
    }


def test_both_digits_in_winner_means_player_two(spark):
    rows = point_rows(ONE_MATCH_ID, [p if p[0] != "10" else (p[0], p[1], p[2], p[3], "12") for p in ONE_MATCH])
    assert assess(spark, rows)[ONE_MATCH_ID]["winner"] == "Bo Kim"


def test_rounding_is_half_to_even(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 16), (3, 16), (5, 16), (2, 3)], "k int, n int")
    got = [r[0] for r in df.select(matches.rounded_percentage(F.col("k"), F.col("n"))).collect()]
    assert got == [6.2, 18.8, 31.2, 66.7]


def test_redelivered_copies_count_once(spark):
    first = point_rows(ONE_MATCH_ID, ONE_MATCH, "a.csv", dt.datetime(2024, 1, 8))
    again = point_rows(ONE_MATCH_ID, ONE_MATCH[:3], "b.csv", dt.datetime(2024, 2, 8))
    df = points_df(spark, first + again + first[:1])
    clean = points.clean_points(df)
    assert clean.count() == 10
    red = {r["source_file"]: (r["n_rows"], r["n_repeats"], r["n_matches"])
           for r in points.redelivered_points(df).collect()}
    assert red == {"a.csv": (11, 1, 1), "b.csv": (3, 3, 1)}
    assert matches.match_summary(clean).count() == 1


def test_redelivered_copies_without_match_id_count_once(spark):
    first = point_rows(None, ONE_MATCH, "a.csv", dt.datetime(2024, 1, 8))
    again = point_rows(None, ONE_MATCH[:3], "b.csv", dt.datetime(2024, 2, 8))
    red = {r["source_file"]: (r["n_rows"], r["n_repeats"], r["n_matches"])
           for r in points.redelivered_points(points_df(spark, first + again)).collect()}
    assert red == {"a.csv": (10, 0, 0), "b.csv": (3, 3, 0)}


def test_late_points(spark):
    first = point_rows(ONE_MATCH_ID, ONE_MATCH[:8], "a.csv", dt.datetime(2024, 1, 8, 10))
    late = point_rows(ONE_MATCH_ID, ONE_MATCH[8:], "b.csv", dt.datetime(2024, 4, 9, 9))
    got = points.late_points(points.clean_points(points_df(spark, first + late))).collect()
    assert [(r["late_points"], r["lag_days"]) for r in got] == [(2, 91)]


def test_serve_points_won_on_one_match(spark):
    from courtline.operators import stats
    clean = points.clean_points(points_df(spark, point_rows(ONE_MATCH_ID, ONE_MATCH)))
    got = {r["player"]: tuple(r)[1:6] for r in stats.serve_points_won(clean).collect()}
    # side 1 serves points 1-7: first serves in on 1, 4, 6, 7 (all won); second serves on 2, 3, 5 (5 won)
    # side 2 serves points 8-10, all first serves in, won 8 and 9
    assert got == {"Ann Lee": (7, 4, 4, 3, 1), "Bo Kim": (3, 3, 2, 0, 0)}


def test_return_points_won_mirrors_serve_points(spark):
    from courtline.operators import stats
    clean = points.clean_points(points_df(spark, point_rows(ONE_MATCH_ID, ONE_MATCH)))
    got = {r["player"]: tuple(r)[1:6] for r in stats.return_points_won(clean).collect()}
    # each player receives the other's serve points and wins those the server lost
    assert got == {"Ann Lee": (3, 3, 1, 0, 0), "Bo Kim": (7, 4, 0, 3, 2)}
