"""Chances by score: played-out matches, the rule that joins a point to the next, and the rows of the job."""

import random

import pytest

from courtline.operators.win_chance import GAME_POINTS, MatchChances
from courtline.plans import points_jobs


def play(p, sets, games, pts, rng):
    """Whether the server of the coming point wins a match played out point by point (player 0 serves it)."""
    sets, games = list(sets), list(games)
    a, b = pts.split("-")
    tiebreak = games == [6, 6]
    score = [int(a), int(b)] if tiebreak else [GAME_POINTS[a], GAME_POINTS[b]]
    server, first = 0, 0
    if tiebreak and (sum(score) + 1) // 2 % 2:
        first = 1
    while max(sets) < 2:
        winner = server if rng.random() < p else 1 - server
        score[winner] += 1
        if tiebreak and sum(score) % 2:
            server = 1 - server
        if max(score) >= (7 if tiebreak else 4) and abs(score[0] - score[1]) >= 2:
            games[winner] += 1
            if max(games) == 7 or max(games) == 6 and abs(games[0] - games[1]) >= 2:
                sets[winner] += 1
                games = [0, 0]
            first = 1 - first
            server, score, tiebreak = first, [0, 0], games == [6, 6]
    return sets[0] == 2


@pytest.mark.parametrize("score", [
    (0, 0, 0, 0, "0-0"), (1, 0, 5, 4, "40-AD"), (0, 1, 5, 6, "15-30"), (1, 1, 6, 6, "5-6"), (0, 1, 6, 6, "3-2"), (1, 1, 6, 6, "9-8"),
    (0, 0, 6, 6, "0-0"),
])
def test_chances_match_matches_played_out(score):
    rng, p, n = random.Random(5), 0.62, 20_000
    wins = sum(play(p, score[:2], score[2:4], score[4], rng) for _ in range(n))
    assert MatchChances(p).at(*score)[0] == pytest.approx(wins / n, abs=0.015)


def test_points_that_decide_the_match():
    chances = MatchChances(0.6)
    assert chances.at(1, 0, 5, 3, "40-0")[1] == 1.0
    assert chances.at(0, 1, 2, 5, "0-40")[2] == 0.0
    assert chances.at(1, 1, 6, 6, "6-4")[1] == 1.0
    assert MatchChances(1.0).at(0, 0, 0, 0, "0-0")[1] == MatchChances(1.0).at(0, 0, 0, 0, "0-0")[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_played(spark, data_dir, folder):
    rows = points_jobs.win_chance_by_score(spark, f"{data_dir}/{folder}").collect()
    assert len({tuple(r)[:5] for r in rows}) == len(rows) > 50
    # The chance on serve that joins the three chances is the same for every score.
    p = [(r.chance - r.chance_if_lost) / (r.chance_if_won - r.chance_if_lost) for r in rows]
    assert p == pytest.approx([p[0]] * len(p)) and 0.5 < p[0] < 0.8
