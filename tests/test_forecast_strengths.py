"""Match forecasts and player strengths against dense solutions of the same problems."""

import datetime as dt
import random

import numpy as np
import pytest

from courtline.operators.forecast import forecast_matches
from courtline.operators.strengths import serve_effect_given_strength
from courtline.plans import model_jobs

SUMMARY = ("match_id string, match_date date, year int, tournament string, round string, player1 string, player2 string, "
           "winner string, loser string, p1_first_serve_pctg double, p1_second_serve_pctg double, p1_double_faults bigint, "
           "p2_first_serve_pctg double, p2_second_serve_pctg double, p2_double_faults bigint")


def minimum(x, y, penalty):
    """The penalised logistic fit of dense rows."""
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * b)
    return b


def test_strengths_match_a_dense_solution(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        k = min(int(rng.expovariate(0.3)), 11)
        rows.append((f"p{k}" if k else None, f"m{i}", round(rng.uniform(40, 80), 1), rng.randrange(7), rng.random() < 0.3 + k / 20))
    rows += rows[:40]
    got = {r.player: r for r in serve_effect_given_strength(
        spark.createDataFrame(rows, "player string, match_id string, first_serve_pctg double, double_faults bigint, win boolean")).collect()}
    names = sorted({r[0] for r in rows}, key=str)
    x = np.array([[1.0, r[2], r[3], *[float(r[0] == n) for n in names]] for r in rows])
    b = minimum(x, np.array([float(r[4]) for r in rows]), np.array([0.0] + [1.0] * (len(names) + 2)))
    assert set(got) == set(names)
    for n, strength in zip(names, b[3:]):
        r = got[n]
        assert [r.strength, r.intercept, *r.coef] == pytest.approx([strength, *b[:3]], abs=1e-7)
        assert (r.n_rows, r.n_wins) == (sum(q[0] == n for q in rows), sum(q[0] == n and q[4] for q in rows))
    assert sum(r.strength for r in got.values()) == pytest.approx(0, abs=1e-7)


@pytest.mark.parametrize("rows", [[], [("a", "m", 50.0, 1, True), ("b", "n", 60.0, 0, True)]])
def test_no_strengths_without_wins_and_losses(spark, rows):
    schema = "player string, match_id string, first_serve_pctg double, double_faults bigint, win boolean"
    got = serve_effect_given_strength(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(rows) and all(r.strength is None and r.coef is None for r in got)


def test_strengths_explain_the_wins_of_every_player(spark, data_dir):
    got = {r.player: r for r in model_jobs.serve_effect_given_strength(spark, f"{data_dir}/sf0.01").collect()}
    expected = dict.fromkeys(got, 0.0)
    for r in model_jobs.training_rows(spark, f"{data_dir}/sf0.01").collect():
        m = got[r.player]
        expected[r.player] += 1 / (1 + np.exp(-(m.intercept + m.coef[0] * r.first_serve_pctg + m.coef[1] * r.double_faults + m.strength)))
    assert all(m.strength == pytest.approx(m.n_wins - expected[n], abs=1e-6) for n, m in got.items())


def some_matches(n=250, players=12):
    rng = random.Random(3)
    out = []
    for i in range(n):
        a, b = rng.sample(range(players), 2)
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(1400))
        sides = [(round(rng.gauss(50 + 2 * k, 5), 1), 80.0, rng.randrange(6)) for k in (a, b)]
        won = rng.random() < 1 / (1 + np.exp((b - a) / 4))
        names = f"p{a}", f"p{b}"
        out.append((f"m{i}", day, day.year, "T", "F", *names, *(names if won else names[::-1]), *sides[0], *sides[1]))
    return out


def plain_forecasts(matches):
    """Each match's chance, by loops over all earlier matches."""
    def form(player, day):
        past = [m[9 + 3 * s:12 + 3 * s] for m in matches for s in (0, 1) if m[5 + s] == player and 1 <= (day - m[1]).days <= 365]
        return np.mean([(p[0], p[2]) for p in past], axis=0) if past else None

    known = [(m, form(m[5], m[1]), form(m[6], m[1])) for m in matches]
    known = [(m, a - b) for m, a, b in known if a is not None and b is not None]
    out = {}
    for year in {m[2] for m, _ in known}:
        past = [(x, m[7] == m[5]) for m, x in known if m[2] < year]
        if past:
            c = minimum(np.array([x for x, _ in past]), np.array([float(w) for _, w in past]), np.ones(2))
            out |= {m[0]: (len(past), *c, 1 / (1 + np.exp(-x @ c))) for m, x in known if m[2] == year}
    return out


def test_forecasts_match_plain_loops_and_ignore_who_is_named_first(spark):
    matches = some_matches()
    got = {r.match_id: r for r in forecast_matches(spark.createDataFrame(matches, SUMMARY)).collect()}
    expected = plain_forecasts(matches)
    assert set(got) == set(expected) and len(got) > 100
    for i, r in got.items():
        assert [r.n_train, *r.coef, r.chance] == pytest.approx(expected[i], abs=1e-7)
        assert r.player1_won == (matches[int(i[1:])][7] == r.player1)
    turned = [(*m[:5], m[6], m[5], *m[7:9], *m[12:], *m[9:12]) if k % 2 else m for k, m in enumerate(matches)]
    for r in forecast_matches(spark.createDataFrame(turned, SUMMARY)).collect():
        chance = got[r.match_id].chance
        assert r.chance == pytest.approx(1 - chance if int(r.match_id[1:]) % 2 else chance, abs=1e-7)


def test_no_forecasts_without_an_earlier_year(spark):
    assert forecast_matches(spark.createDataFrame([], SUMMARY)).count() == 0
    one_year = [m for m in some_matches() if m[2] == 2020]
    assert forecast_matches(spark.createDataFrame(one_year, SUMMARY)).count() == 0
