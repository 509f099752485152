"""Ratings of all players against a dense solution of the same problem."""

import random

import numpy as np
import pytest

from courtline.operators.ratings import player_ratings

MATCHES = "winner string, loser string"


def dense_ratings(matches):
    names = sorted({n for m in matches for n in m})
    won, lost = (np.array([names.index(m[i]) for m in matches]) for i in (0, 1))
    r = np.zeros(len(names))
    for _ in range(50):
        p = 1 / (1 + np.exp(r[won] - r[lost]))
        slope, curve = r.copy(), np.eye(len(names))
        np.add.at(slope, won, -p)
        np.add.at(slope, lost, p)
        for (i, j), h in (((won, won), 1), ((lost, lost), 1), ((won, lost), -1), ((lost, won), -1)):
            np.add.at(curve, (i, j), h * p * (1 - p))
        r -= np.linalg.solve(curve, slope)
    return dict(zip(names, 1500 + 400 * r / np.log(10)))


def test_ratings_match_a_dense_solution(spark):
    rng = random.Random(4)
    strength = {f"p{i}": rng.gauss(0, 1.5) for i in range(40)} | {"p0": 3.0}
    matches = []
    for i in range(600):
        a, b = rng.sample(sorted(strength), 2) if i % 4 else ("p0", f"p{rng.randrange(1, 40)}")
        matches.append((a, b) if rng.random() < 1 / (1 + np.exp(strength[b] - strength[a])) else (b, a))
    matches += [("loner", "other")] * 3
    rows = player_ratings(spark.createDataFrame(matches, MATCHES)).collect()
    want = dense_ratings(matches)
    assert {r.player: r.rating for r in rows} == pytest.approx(want, abs=1e-5)
    assert np.mean([r.rating for r in rows]) == pytest.approx(1500)
    assert {r.player: (r.matches, r.wins) for r in rows} == {
        p: (sum(p in m for m in matches), sum(p == m[0] for m in matches)) for p in want}


def test_odd_matches(spark):
    assert player_ratings(spark.createDataFrame([], MATCHES)).count() == 0
    rows = player_ratings(spark.createDataFrame([("a", "b"), ("b", "a"), ("a", None), (None, "b"), ("a", "a")], MATCHES)).collect()
    assert {tuple(r) for r in rows} == {("a", 2, 1, 1500.0), ("b", 2, 1, 1500.0)}
