"""Form before matches, frequent rally patterns and table changes against plain loops."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from courtline import schemas
from courtline.operators.changes import table_changes
from courtline.operators.form import player_form
from courtline.operators.patterns import frequent_patterns
from courtline.operators.points import clean_points, rally_shots
from courtline.plans import points_jobs, table_jobs
from courtline.session import reliable_checkpoint
from courtline.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_form_counts_the_year_before_and_not_the_day(spark, data_dir, folder):
    summary = reliable_checkpoint(points_jobs.match_summary(spark, f"{data_dir}/{folder}"))
    sides = defaultdict(list)
    for m in summary.collect():
        for s in "12":
            own = m[f"player{s}"]
            won = m.winner == own if s == "1" else m.winner != m.player1
            sides[own].append((m.match_date, m.match_id, won, m[f"p{s}_first_serve_pctg"], m[f"p{s}_second_serve_pctg"],
                               m[f"p{s}_double_faults"]))
    got = {(r.match_id, r.player): r for r in player_form(summary).collect()}
    assert len(got) == 2 * summary.count()
    for player, own in sides.items():
        for date, match, *_ in own:
            past = [x for x in own if 1 <= (date - x[0]).days <= 365]
            r = got[match, player]
            assert (r.matches, r.wins) == (len(past), sum(x[2] for x in past))
            means = [sum(x[i] for x in past) / len(past) if past else None for i in (3, 4, 5)]
            assert [r.avg_first_serve_pctg, r.avg_second_serve_pctg, r.avg_double_faults] == (
                [None] * 3 if not past else pytest.approx(means))
            assert r.days_since_last == min(((date - x[0]).days for x in past), default=None)


@pytest.mark.parametrize("one_in", [1000, 20])
def test_patterns_match_a_plain_count(spark, data_dir, one_in):
    points = reliable_checkpoint(clean_points(read_table(spark, f"{data_dir}/sf0.001", "points")))
    sided = points.where("server IN ('1', '2') AND point_winner IN ('1', '2')")
    sided = reliable_checkpoint(sided.selectExpr("CAST(monotonically_increasing_id() AS STRING) AS id", "*").drop("match_id")
                                .withColumnRenamed("id", "match_id"))
    held = {r.match_id: r.server == r.point_winner for r in sided.collect()}
    rallies = defaultdict(dict)
    for r in rally_shots(sided).collect():
        rallies[r.match_id][r.shot_no] = r.shot + (r.direction or "")
    count, won = Counter(), Counter()
    for rally, shots in rallies.items():
        shots, seen = [shots[i] for i in sorted(shots)], set()
        for end in range(2, len(shots) + 1):
            for start in range(end - 1):
                pattern = " ".join(shots[start:end])
                if pattern not in seen:
                    seen.add(pattern)
                    count[pattern] += 1
                    won[pattern] += (end % 2 == 0) == held[rally]
    want = {(p, p.count(" ") + 1, n, won[p]) for p, n in count.items() if n * one_in >= len(rallies)}
    assert {tuple(r)[:4] for r in frequent_patterns(points, one_in).collect()} == want and want


def test_changes_turn_the_old_table_into_the_new(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    old = {r.id: tuple(r) for r in read_table(spark, base, "match_store").collect()}
    new = {r.id: tuple(r) for r in table_jobs.merge_duplicate_players(spark, base).collect()}
    rows = table_jobs.match_table_changes(spark, base).collect()
    now = dict(old)
    for r in rows:
        assert r.change == ("added" if r.id not in old else "removed" if r.id not in new else "changed")
        assert (r.changed_columns is None) == (r.change != "changed")
        now.pop(r.id, None)
        if r.change != "removed":
            now[r.id] = (r.id, *tuple(r)[3:])
        if r.change == "changed":
            names = [f for f, a, b in zip(schemas.MATCHES.names, old[r.id], new[r.id]) if a != b]
            assert r.changed_columns == names and names
    assert now == new
    same = read_table(spark, base, "match_store")
    assert table_changes(same, same).count() == 0


def test_changes_of_nulls_and_dates(spark):
    schema = "id long, a string, b date"
    day = dt.date(2024, 1, 1)
    old = spark.createDataFrame([(1, None, day), (2, "x", None), (3, None, None), (4, "y", day)], schema)
    new = spark.createDataFrame([(1, None, None), (2, "x", None), (3, None, None), (5, None, None)], schema)
    assert sorted(map(tuple, table_changes(old, new).collect())) == [
        (1, "changed", ["b"], None, None), (4, "removed", None, None, None), (5, "added", None, None, None)]
