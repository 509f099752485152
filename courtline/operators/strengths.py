"""The effect of serving on winning, with a strength of its own for every player.

Two coefficients and an intercept are shared by all rows, and every player
adds one unknown.  Players meet only in the shared values, so a Newton step
needs no large system: each player's unknown is expressed by the shared
ones, sums over the players give three equations for these, and the players
follow.  Only these sums reach the driver, never the strengths.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.modeling import FEATURES, log1pexp, sigmoid
from courtline.session import reliable_checkpoint

PAIRS = [(i, k) for i in range(3) for k in range(i, 3)]


def _player_sums(rows: DataFrame, strengths: DataFrame, shared: np.ndarray) -> DataFrame:
    """Per player, the slopes ``g`` and curvatures ``h`` of the objective, and its share of the loss."""
    x = [F.lit(1.0), *[F.col(c) for c in FEATURES]]
    z = sum((F.lit(float(b)) * c for b, c in zip(shared, x)), F.col("strength"))
    p = sigmoid(z)
    off, bend = F.col("w") * (p - F.col("y")), F.col("w") * p * (1.0 - p)
    sums = rows.join(strengths, "player").groupBy("player", "strength").agg(
        F.sum(F.col("w") * (log1pexp(z) - F.col("y") * z)).alias("loss"),
        *[F.sum(off * c).alias(f"g{i}") for i, c in enumerate(x)],
        *[F.sum(bend * x[i] * x[k]).alias(f"h{i}{k}") for i, k in PAIRS])
    return reliable_checkpoint(sums.withColumns({
        "slope": F.col("g0") + F.col("strength"), "curve": F.col("h00") + 1.0,
        "loss": F.col("loss") + 0.5 * F.col("strength") * F.col("strength")}))


def _shared_step(players: DataFrame, shared: np.ndarray) -> tuple[float, np.ndarray, float]:
    """The objective, the Newton step of the shared values, and how much the whole step promises."""
    link = [F.col("h00"), F.col("h01"), F.col("h02")]
    s = players.agg(
        F.sum("loss").alias("loss"), F.sum(F.col("slope") * F.col("slope") / F.col("curve")).alias("own"),
        *[F.sum(F.col(f"g{i}")).alias(f"g{i}") for i in range(3)],
        *[F.sum(link[i] * F.col("slope") / F.col("curve")).alias(f"r{i}") for i in range(3)],
        *[F.sum(F.col(f"h{i}{k}") - link[i] * link[k] / F.col("curve")).alias(f"h{i}{k}") for i, k in PAIRS]).first()
    penalty = np.array([0.0, 1.0, 1.0])
    slope = np.array([s[f"g{i}"] - s[f"r{i}"] for i in range(3)]) + penalty * shared
    curve = np.array([[s[f"h{min(i, k)}{max(i, k)}"] for k in range(3)] for i in range(3)]) + np.diag(penalty)
    step = -np.linalg.solve(curve, slope)
    return s["loss"] + 0.5 * float(penalty @ shared ** 2), step, float(s["own"] - slope @ step)


def serve_effect_given_strength(rows: DataFrame, accuracy: float = 1e-18, most: int = 100) -> DataFrame:
    """``player, n_rows, n_wins, strength, intercept, coef`` from training rows.

    The chance of a win is the logistic function of the intercept, the two
    serve measures by their coefficients, and the player's strength.  All
    values together minimise the summed log loss plus half the squares of
    coefficients and strengths.  Repeated rows count each time.  Strengths and
    model are null when all rows are wins or all are losses.
    """
    data = reliable_checkpoint(
        rows.select("player", *[F.col(c).cast("double").alias(c) for c in FEATURES], F.col("win").cast("double").alias("y"))
        .withColumn("player", F.struct("player"))  # a null name is a player too
        .groupBy("player", *FEATURES, "y").agg(F.count(F.lit(1)).alias("w")))
    counts = reliable_checkpoint(data.groupBy("player").agg(
        F.sum("w").alias("n_rows"), F.sum(F.col("w") * F.col("y")).cast("bigint").alias("n_wins")))
    total, wins = counts.agg(F.sum("n_rows"), F.sum("n_wins")).first()
    if not wins or wins == total:
        return counts.select("player.player", "n_rows", "n_wins", F.lit(None).cast("double").alias("strength"),
                             F.lit(None).cast("double").alias("intercept"), F.lit(None).cast("array<double>").alias("coef"))
    shared = np.zeros(3)
    players = _player_sums(data, counts.select("player", F.lit(0.0).alias("strength")), shared)
    best, step, promise = _shared_step(players, shared)
    for _ in range(most):
        if promise <= accuracy * max(1.0, abs(best)):
            break
        pulled = sum((F.col(f"h0{i}") * float(step[i]) for i in range(3)), F.col("slope"))
        share = 1.0
        while True:
            moved = players.select("player", (F.col("strength") - share * pulled / F.col("curve")).alias("strength"))
            new = _player_sums(data, moved, shared + share * step)
            now, next_step, next_promise = _shared_step(new, shared + share * step)
            if now <= best + 1e-13 * abs(best) or share < 1e-12:
                break
            share /= 2.0
        shared, players, best, step, promise = shared + share * step, new, now, next_step, next_promise
    return counts.join(players.select("player", "strength"), "player").select(
        "player.player", "n_rows", "n_wins", "strength", F.lit(float(shared[0])).alias("intercept"),
        F.array(*[F.lit(float(b)) for b in shared[1:]]).alias("coef"))
