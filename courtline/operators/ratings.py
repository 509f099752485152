"""Player ratings from all matches at once.

Every player has one rating, and each match pulls the ratings of its two
players, so all ratings hang together.  They are found by Newton's method.
Its linear systems have one unknown per player and are solved by conjugate
gradients: each step is a join of the table of opponents with the players
and a sum per player.  Only single sums reach the driver, never ratings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import reliable_checkpoint

MEAN = 1500.0
SCALE = 400.0 / math.log(10.0)


def opponents(matches: DataFrame) -> DataFrame:
    """``player, other, wins, matches`` for both directions of every pair, from ``winner, loser``."""
    pairs = matches.groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("n"))
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("winner").alias("player"), F.col("loser").alias("other"), F.col("n").alias("wins"), "n"),
        F.struct(F.col("loser").alias("player"), F.col("winner").alias("other"), F.lit(0).cast("bigint").alias("wins"), "n"))))
    return sides.groupBy("player", "other").agg(F.sum("wins").alias("wins"), F.sum("n").alias("matches"))


def _slopes(pairs: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Curvature of every pair, slope and curvature of every player at some ratings, and the objective there."""
    gap = F.col("r") - F.col("other_r")
    chance = 0.5 * (1.0 + F.tanh(0.5 * gap))
    # Each side of a pair counts the matches that it won.
    lost = F.col("wins") * F.log1p(F.exp(-F.abs(gap))) + F.col("wins") * F.greatest(-gap, F.lit(0.0))
    met = reliable_checkpoint(
        pairs.join(ratings, "player").join(ratings.select(F.col("player").alias("other"), F.col("r").alias("other_r")), "other")
        .select("player", "other", (F.col("matches") * chance * (1.0 - chance)).alias("h"),
                (F.col("matches") * chance - F.col("wins")).alias("g"), lost.alias("loss")))
    sums = met.groupBy("player").agg(F.sum("g").alias("g"), F.sum("h").alias("h"), F.sum("loss").alias("loss"))
    players = reliable_checkpoint(ratings.join(sums, "player").select(
        "player", "r", (F.col("r") + F.col("g")).alias("g"), (1.0 + F.col("h")).alias("d"), "loss"))
    objective = players.agg(F.sum(F.col("loss") + 0.5 * F.col("r") * F.col("r"))).first()[0]
    return met.select("player", "other", "h"), players, objective


def _solve(pairs: DataFrame, players: DataFrame, accuracy: float, most: int = 200) -> DataFrame:
    """``player, r, step``: the Newton step by conjugate gradients, to a relative ``accuracy``.

    Residuals are measured against the curvature ``d`` of each player, which
    evens out players with many and with few matches.
    """
    state = players.select("player", "r", "d", F.lit(0.0).alias("step"), (-F.col("g")).alias("left"), (-F.col("g") / F.col("d")).alias("way"))
    size = first = players.agg(F.sum(F.col("g") * F.col("g") / F.col("d"))).first()[0]
    for _ in range(most):
        if not size > accuracy ** 2 * first:
            break
        ways = state.select(F.col("player").alias("other"), F.col("way").alias("other_way"))
        pulled = pairs.join(ways, "other").groupBy("player").agg(F.sum(F.col("h") * F.col("other_way")).alias("pull"))
        state = reliable_checkpoint(state.join(pulled, "player").withColumn("turn", F.col("d") * F.col("way") - F.col("pull"))
                                    .drop("pull"))
        along, mixed, square = state.agg(F.sum(F.col("way") * F.col("turn")), F.sum(F.col("left") * F.col("turn") / F.col("d")),
                                         F.sum(F.col("turn") * F.col("turn") / F.col("d"))).first()
        far = size / along
        after = max(size - 2 * far * mixed + far * far * square, 0.0)
        left = F.col("left") - far * F.col("turn")
        state = state.select("player", "r", "d", (F.col("step") + far * F.col("way")).alias("step"), left.alias("left"),
                             (left / F.col("d") + after / size * F.col("way")).alias("way"))
        size = after
    return state.select("player", "r", "step")


def player_ratings(matches: DataFrame, accuracy: float = 1e-8) -> DataFrame:
    """``player, matches, wins, rating`` from ``winner, loser`` of every match.

    With a rating ``r`` each, the ratings minimise the sum of
    ``ln(1 + exp(r of the loser - r of the winner))`` over all matches plus
    half the sum of squares, and are given as ``1500 + 400 r / ln(10)``: ten
    to one on to win for 400 points more, and 1500 on average.  Names are
    compared exactly.  Matches without a winner or a loser, and
    those of a player against the same name, are left out.
    ``accuracy`` bounds the slope that is left, against that at equal ratings.
    """
    pairs = reliable_checkpoint(opponents(matches.where("winner != loser")))
    games = reliable_checkpoint(pairs.groupBy("player").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins")))
    ratings = games.select("player", F.lit(0.0).alias("r"))
    curves, players, best = _slopes(pairs, ratings)
    first = before = players.agg(F.sum(F.col("g") * F.col("g") / F.col("d"))).first()[0]
    while before and before > accuracy ** 2 * first:
        steps = reliable_checkpoint(_solve(curves, players, accuracy=min(0.1, max(before / first, 1e-5))))
        share, now = 1.0, math.inf
        while now > best + 1e-12 * abs(best) and share > 1e-6:
            ratings = steps.select("player", (F.col("r") + share * F.col("step")).alias("r"))
            curves, players, now = _slopes(pairs, ratings)
            share /= 2.0
        left = players.agg(F.sum(F.col("g") * F.col("g") / F.col("d"))).first()[0]
        if not left < before:
            break
        best, before = now, left
    return (games.join(players.select("player", "r"), "player")
            .select("player", "matches", "wins", (MEAN + SCALE * F.col("r")).alias("rating")))
