from pyspark.sql import functions as F

from courtline.operators import points
from helpers import ONE_MATCH, ONE_MATCH_ID, point_rows, points_df


def flags(spark, pairs):
    rows = point_rows("20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim",
                      [(str(i + 1), "1", a, b, "1") for i, (a, b) in enumerate(pairs)])
    df = points.serve_flags(points.clean_points(points_df(spark, rows)))
    return {int(r["pt"]): r for r in df.collect()}


def test_fault_flags_of_the_charting_cases(spark):
    got = flags(spark, [("6#", None), ("6#", "4#"), ("6#", "4w")])
    assert (got[1]["first_fault"], got[1]["second_fault"]) == (False, False)
    assert (got[2]["first_fault"], got[2]["second_fault"]) == (True, False)
    assert (got[3]["first_fault"], got[3]["second_fault"]) == (True, True)


def test_lets_are_removed_and_lets_only_serve_stays_empty(spark):
    rows = point_rows("m", [("1", "1", "cc4*", "c", "1"), ("2", "1", None, None, "2")])
    clean = points.clean_points(points_df(spark, rows)).collect()
    serves = {r["pt"]: (r["first_serve"], r["second_serve"]) for r in clean}
    assert serves == {"1": ("4*", ""), "2": (None, None)}


def test_serve_cases(spark):
    cases = [
        ("cc4*", None, "W", None, False, False, False, False, True, None),
        ("5n", "6*", "B", "6", False, False, True, False, False, True),
        ("6+d", "4+w", "T", "4", True, True, True, True, False, False),
        ("4+*", None, "W", None, True, False, False, False, False, None),
        ("ux", "4^w", "Underhand", "4", False, True, True, False, False, False),
        ("0", "c", "Not Found", None, False, False, True, False, None, None),
        ("4w", None, "W", None, False, False, False, False, False, None),
        (None, "5!", "Not Found", "5", False, False, True, True, None, False),
    ]
    got = flags(spark, [(c[0], c[1]) for c in cases])
    for i, c in enumerate(cases, start=1):
        r = got[i]
        assert (r["first_direction"], r["second_direction"]) == (c[2], c[3]), c
        assert (r["first_snv"], r["second_snv"]) == (c[4], c[5]), c
        assert (r["first_fault"], r["second_fault"]) == (c[6], c[7]), c
        assert (r["first_ace"], r["second_ace"]) == (c[8], c[9]), c


def test_miss_types_read_the_second_character_only(spark):
    rows = point_rows("m", [("1", "1", "5n", "4+w", "1"), ("2", "1", "ux", "5!", "1"), ("3", "1", "4W", None, "1")])
    got = {r["pt"]: (r["first_miss_type"], r["second_miss_type"])
           for r in points.miss_types(points.clean_points(points_df(spark, rows))).collect()}
    assert got == {"1": ("net", None), "2": ("wide and deep", "shank"), "3": (None, None)}


def test_decoded_codes(spark):
    rows = point_rows("m", [("1", "1", "6*", None, "1"), ("2", "1", "u+", "5=", "1"), ("3", "1", "7", "", "1")])
    got = {r["pt"]: tuple(r)[4:] for r in points.decode_codes(points.clean_points(points_df(spark, rows))).collect()}
    assert got["1"] == ("T", None, "winner", None)
    assert got["2"] == ("Underhand", "B", "approach shot", "baseline")
    assert got["3"] == (None, None, None, None)


def test_rally_shots_split_on_shot_letters(spark):
    rows = point_rows("m", [("1", "1", "4f18b2w@", None, "1"), ("2", "1", "6n", "5s28+f1n#", "1"),
                            ("3", "1", "4*", None, "1")])
    got = points.rally_shots(points.clean_points(points_df(spark, rows))).orderBy("pt", "shot_no").collect()
    shots = [(r["pt"], r["shot_no"], r["shot"], r["direction"], r["depth"], r["modifier"], r["ending"], r["error"])
             for r in got]
    assert shots == [
        ("1", 1, "f", "1", "8", None, None, None),
        ("1", 2, "b", "2", None, None, "@", "w"),
        ("2", 1, "s", "2", "8", "+", None, None),
        ("2", 2, "f", "1", None, None, "#", "n"),
    ]


def test_point_order_is_natural(spark):
    rows = point_rows(ONE_MATCH_ID, ONE_MATCH) + point_rows(ONE_MATCH_ID, [("57b", "1", "4*", None, "1"),
                                                                            (None, "1", "4*", None, "2")])
    got = points.point_order(points.clean_points(points_df(spark, rows))).orderBy("seq").collect()
    assert [r["pt"] for r in got] == [None] + [str(i) for i in range(1, 11)] + ["57b"]
    assert [r["seq"] for r in got] == list(range(1, 13))
    assert points.point_order(points.clean_points(points_df(spark, rows))).where(F.col("seq") > 12).count() == 0
