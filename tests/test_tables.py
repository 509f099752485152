"""Merges of stored tables: laws of the upserts, checks, deletions and histories."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.operators import features, history, matches, points, ranking, tables
from courtline.plans import table_jobs
from courtline.schemas import MATCHES
from courtline.sources.tables import read_table
from helpers import ONE_MATCH, point_rows, points_df


def summary_of(spark, ids):
    rows = []
    for mid in ids:
        rows += point_rows(mid, ONE_MATCH)
    return matches.match_summary(points.clean_points(points_df(spark, rows)))


def stores(spark):
    players = spark.createDataFrame([(10, "Ann Lee"), (11, "Cy Dow"), (12, "Ann Lee")], "player_id bigint, name string")
    tournaments = spark.createDataFrame([(5, "Test Open", 2024)], "tournament_id bigint, name string, year int")
    stored = spark.createDataFrame(
        [(100, "20230101-M-Old_Cup-F-Cy_Dow-Ann_Lee", 11, 10, 11, 10, 5, "F", 60.0, 61.0, 70.0, 71.0, 1, 2)],
        "id bigint, match_id string, player1_id bigint, player2_id bigint, winner_id bigint, loser_id bigint, "
        "tournament_id bigint, round string, p1_first_serve_pctg double, p2_first_serve_pctg double, "
        "p1_second_serve_pctg double, p2_second_serve_pctg double, p1_double_faults int, p2_double_faults int")
    return players, tournaments, stored


def test_upserts_add_only_new_names_and_are_idempotent(spark):
    players, tournaments, stored = stores(spark)
    s = summary_of(spark, ["20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim", "20240301-M-Spring_Cup-R16-Bo_Kim-Cy_Dow"])
    p = tables.upsert_players(players, s)
    new = {r["name"]: r["player_id"] for r in p.where("is_new").collect()}
    assert set(new) == {"Bo Kim"} and new["Bo Kim"] > 12
    assert p.where("not is_new").count() == 3
    again = tables.upsert_players(p.drop("is_new"), s)
    assert again.where("is_new").count() == 0
    t = tables.upsert_tournaments(tournaments, s)
    assert {(r["name"], r["year"]) for r in t.where("is_new").collect()} == {("Spring Cup", 2024)}
    assert tables.upsert_tournaments(t.drop("is_new"), s).where("is_new").count() == 0


def test_match_merge_last_write_wins_and_rerun_changes_nothing(spark):
    players, tournaments, stored = stores(spark)
    ids = ["20240105-M-Test_Open-QF-Ann_Lee-Bo_Kim", "20240107-M-Test_Open-SF-Ann_Lee-Bo_Kim",
           "20240108-M-Test_Open-F-Bo_Kim-Ann_Lee"]
    s = summary_of(spark, ids)
    p = tables.upsert_players(players, s).drop("is_new")
    t = tables.upsert_tournaments(tournaments, s).drop("is_new")
    merge = tables.upsert_matches(stored, p, t, s)
    rows = {r["match_id"]: r for r in merge.merged.collect()}
    assert set(rows) == {"20230101-M-Old_Cup-F-Cy_Dow-Ann_Lee", ids[1], ids[2]}
    assert rows[ids[1]]["player1_id"] == 10 and rows[ids[1]]["player1"] == "Ann Lee"
    over = {(r["origin"], r["match_id"]): r["replaced_by"] for r in merge.overwritten.collect()}
    assert over == {("loaded", ids[0]): ids[1]}
    second = tables.upsert_matches(merge.merged.select(*tables.MATCH_COLUMNS), p, t, s).merged
    key = sorted(tuple(r) for r in merge.merged.collect())
    assert sorted(tuple(r) for r in second.collect()) == key


def test_build_match_tables_rerun_on_own_output(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    first = table_jobs.build_match_tables(spark, base, str(tmp_path / "one"))
    players = spark.read.parquet(str(tmp_path / "one" / "players"))
    tournaments = spark.read.parquet(str(tmp_path / "one" / "tournaments"))
    again = table_jobs.load_matches(spark, read_table(spark, base, "points"), players, tournaments,
                                    first.select(*tables.MATCH_COLUMNS), str(tmp_path / "two"))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    rejected = {r["match_id"] for r in spark.read.parquet(str(tmp_path / "one" / "rejects")).collect()}
    assert rejected.isdisjoint({r["match_id"] for r in first.collect()})
    assert first.select("id").distinct().count() == first.count()


def test_validation_lists_every_broken_rule(spark):
    players, tournaments, _ = stores(spark)
    m = spark.createDataFrame(
        [(1, "a", 10, 10, 10, 10, 5), (2, "b", 10, 11, 99, 11, 5), (3, "c", 10, 11, 10, 11, 6),
         (4, "d", 10, 11, 10, 11, 6), (5, "e", 11, 10, 11, 10, 5)],
        "id bigint, match_id string, player1_id bigint, player2_id bigint, winner_id bigint, loser_id bigint, "
        "tournament_id bigint")
    got = {r["id"]: r["problems"] for r in tables.validate_matches(m, players, tournaments).collect()}
    assert got == {
        1: ["same_players", "winner_is_loser"],
        2: ["winner_not_player", "unknown_player"],
        3: ["unknown_tournament", "duplicate_key"],
        4: ["unknown_tournament", "duplicate_key"],
    }


def test_deletions_cascade_to_matches(spark):
    players, tournaments, stored = stores(spark)
    req = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), 11, None), (2, dt.datetime(2026, 1, 2), 11, None),
                                 (3, dt.datetime(2026, 1, 3), 777, None)],
                                "request_id bigint, requested_at timestamp, player_id bigint, tournament_id bigint")
    d = tables.apply_deletions(req, players, tournaments, stored)
    assert sorted(tuple(r) for r in d.deleted.collect()) == [("match", 100), ("player", 11)]
    assert d.players.count() == 2 and d.matches.count() == 0 and d.tournaments.count() == 1


def test_duplicate_names_ignore_case_and_spacing(spark):
    # Made-up names for the test.
    p = spark.createDataFrame([(1, "Ann Lee"), (2, " ann  LEE\t"), (3, "Ann　Lee"), (4, "Bo Kim"), (5, "Ánn Lee")],
                              "player_id bigint, name string")
    got = tables.duplicate_player_names(p).collect()
    assert [(r["name_key"], r["n_ids"], r["player_ids"]) for r in got] == [("ann lee", 3, [1, 2, 3])]


def test_dense_ids_are_unique_and_dense(spark):
    df = spark.range(5000).select(F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
    ids = [r["pid"] for r in ranking.dense_ids(df, ["name"], 1000, "pid", buckets=16).collect()]
    assert sorted(ids) == list(range(1000, 6000))


def test_dense_ids_bucket_count_grows_with_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 4)
    df = spark.range(3000).select(F.concat(F.lit("n"), F.col("id").cast("string")).alias("name"))
    out = ranking.dense_ids(df, ["name"], 7, "pid")
    ids = [r["pid"] for r in out.collect()]
    assert sorted(ids) == list(range(7, 3007))
    again = {r["name"]: r["pid"] for r in ranking.dense_ids(df, ["name"], 7, "pid").collect()}
    assert again == {r["name"]: r["pid"] for r in out.collect()}


def test_prefix_before_matches_running_total(spark):
    rows = [(g, i, (i * 7) % 5 + 1) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k int, w int")
    got = ranking.prefix_before(df, ["g"], [F.col("k")], F.floor(F.col("k") / 37), "w", "before").collect()
    exp = {}
    for g in ("a", "b"):
        run = 0
        for i in range(300):
            exp[(g, i)] = run
            run += (i * 7) % 5 + 1
    assert {(r["g"], r["k"]): r["before"] for r in got} == exp


def test_histories_round_trip(spark, data_dir):
    f = read_table(spark, f"{data_dir}/odd", "match_features")
    h = history.player_histories(f)
    flat = history.explode_player_histories(h)
    assert flat.count() == h.agg(F.sum("n_matches")).first()[0]
    assert flat.count() == f.select("player", "match_id").distinct().count()


def test_feature_unpivot(spark):
    m = spark.createDataFrame([("x", 1, 2, 2, 60.0, 70.0, 80.0, 90.0, 1, 2, "A", "B")],
                              "match_id string, player1_id bigint, player2_id bigint, winner_id bigint, "
                              "p1_first_serve_pctg double, p2_first_serve_pctg double, p1_second_serve_pctg double, "
                              "p2_second_serve_pctg double, p1_double_faults int, p2_double_faults int, "
                              "player1 string, player2 string")
    got = sorted(tuple(r) for r in features.player_match_features(m).collect())
    assert got == [("A", "x", 60.0, 80.0, 1, False), ("B", "x", 70.0, 90.0, 2, True)]


def test_histories_have_one_row_per_month(spark):
    rows = [("Ann", f"2024{m:02d}{d:02d}-M-Open-F-Ann-Bo", 60.0, 50.0, 1, True) for m in (1, 2) for d in range(1, 26)]
    f = spark.createDataFrame(rows, "player string, match_id string, first_serve_pctg double, "
                                    "second_serve_pctg double, double_faults bigint, win boolean")
    h = history.player_histories(f)
    assert sorted((r.year, r.month, r.n_matches) for r in h.collect()) == [(2024, 1, 25), (2024, 2, 25)]
    assert history.explode_player_histories(h).count() == 50


def test_a_tournament_stored_twice_gives_one_match(spark):
    summary = spark.createDataFrame(
        [("m1", "Ann", "Bo", "Ann", "Open", 2024, "F", 60.0, 61.0, 50.0, 51.0, 1, 2)],
        "match_id string, player1 string, player2 string, winner string, tournament string, year int, round string, "
        "p1_first_serve_pctg double, p2_first_serve_pctg double, p1_second_serve_pctg double, "
        "p2_second_serve_pctg double, p1_double_faults long, p2_double_faults long")
    players = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "player_id long, name string")
    tournaments = spark.createDataFrame([(9, "Open", 2024), (4, "Open", 2024)], "tournament_id long, name string, year int")
    assert [r.tournament_id for r in tables.resolve_match_keys(summary, players, tournaments).collect()] == [4]


def test_repeated_keys_load_into_one_row_each(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    stored = read_table(spark, base, "joined_match_store")
    got = table_jobs.match_store_duplicate_keys(spark, base, str(tmp_path / "one"))
    rows = {(r["player1_id"], r["player2_id"], r["tournament_id"]): r for r in got.collect()}
    assert len(rows) == got.count() == got.select("id").distinct().count()
    by_key = {}
    for r in stored.collect():
        by_key.setdefault((r["player1_id"], r["player2_id"], r["tournament_id"]), []).append(r)
    assert max(map(len, by_key.values())) > 1
    old_ids = {r["id"] for rs in by_key.values() for r in rs}
    for key, row in rows.items():
        olds = by_key.get(key, [])
        assert row["n_stored"] == len(olds)
        assert row["id"] == min(r["id"] for r in olds) if olds else row["id"] not in old_ids
    assert by_key.keys() <= rows.keys()
    dropped = spark.read.parquet(str(tmp_path / "one" / "dropped")).collect()
    assert len(dropped) == len(old_ids) - len(by_key)


def test_one_row_per_key_takes_the_latest_match(spark):
    values = ("QF", 50.0, 50.0, 60.0, 60.0, 1, 2)
    rows = [(5, "b", 1, 2, 1, 2, 9, *values), (3, "a", 1, 2, 2, 1, 9, *values), (8, "b", 1, 2, 2, 1, 9, *values),
            (4, "a", 2, 1, 1, 2, 9, *values)]
    got = {r["id"]: r for r in tables.one_row_per_key(spark.createDataFrame(rows, MATCHES)).collect()}
    assert set(got) == {3, 4}
    assert (got[3]["match_id"], got[3]["winner_id"], got[3]["n_stored"]) == ("b", 2, 3)
