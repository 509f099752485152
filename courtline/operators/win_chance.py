"""The server's chance to win a match of best of three sets at any score.

Every server wins a point with the same chance.  A match is decided level by
level: points decide a game, games a set, and sets the match.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import match_ids

# Python workers get the chances by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAME_POINTS = {"0": 0, "15": 1, "30": 2, "40": 3, "AD": 4}
SCORE = ["server_sets", "receiver_sets", "server_games", "receiver_games", "pts"]


class MatchChances:
    """Chances of the player who serves the coming point, or game, if servers win points with chance ``p``."""

    def __init__(self, p: float):
        self.p = p
        self.game = lru_cache(None)(self._game)
        self.tiebreak = lru_cache(None)(self._tiebreak)
        self.next_game = lru_cache(None)(self._next_game)

    def _game(self, a: int, b: int) -> float:
        """Chance to win the game with ``a`` points against ``b``."""
        p, q = self.p, 1.0 - self.p
        if max(a, b) >= 4 and abs(a - b) >= 2:
            return float(a > b)
        if min(a, b) >= 3:
            even = p * p / (p * p + q * q)
            return even if a == b else p + q * even if a > b else p * even
        return p * self.game(a + 1, b) + q * self.game(a, b + 1)

    def _tiebreak(self, a: int, b: int, serves: bool) -> float:
        """Chance of a player with ``a`` points to win the tiebreak, who serves the next point or not."""
        if max(a, b) >= 7 and abs(a - b) >= 2:
            return float(a > b)
        if a == b >= 6:
            return 0.5  # both then need one point on their own serve and one on the other's
        more = min(a, b) - 6
        if more > 0:
            return self.tiebreak(a - more, b - more, serves)
        p = self.p if serves else 1.0 - self.p
        after = serves != ((a + b + 1) % 2 == 1)
        return p * self.tiebreak(a + 1, b, after) + (1.0 - p) * self.tiebreak(a, b + 1, after)

    def _next_game(self, sets: int, other_sets: int, games: int, other_games: int) -> float:
        """Chance to win the match for the player who serves the coming game."""
        if max(sets, other_sets) == 2:
            return float(sets == 2)
        won, lost = self.after_game(sets, other_sets, games, other_games)
        chance = self.tiebreak(0, 0, True) if games == other_games == 6 else self.game(0, 0)
        return chance * won + (1.0 - chance) * lost

    def after_game(self, sets: int, other_sets: int, games: int, other_games: int) -> tuple[float, float]:
        """The server's chance to win the match after winning and after losing this game; the other serves next."""
        found = []
        for own, other in ((games + 1, other_games), (games, other_games + 1)):
            if max(own, other) == 7 or max(own, other) == 6 and abs(own - other) >= 2:
                found.append(1.0 - self.next_game(other_sets + (other > own), sets + (own > other), 0, 0))
            else:
                found.append(1.0 - self.next_game(other_sets, sets, other, own))
        return found[0], found[1]

    def at(self, sets: int, other_sets: int, games: int, other_games: int, pts: str) -> tuple[float, float, float]:
        """The server's chance to win the match now, after winning this point, and after losing it."""
        own, other = pts.split("-")
        if games == other_games == 6:
            a, b = int(own), int(other)
            won, lost = self.after_game(sets, other_sets, 6, 6)
            if (a + b + 1) // 2 % 2:
                # The other player served first and receives first in the next set.
                lost, won = (1.0 - x for x in self.after_game(other_sets, sets, 6, 6))
            after = (a + b + 1) % 2 == 0
            chances = self.tiebreak(a, b, True), self.tiebreak(a + 1, b, after), self.tiebreak(a, b + 1, after)
        else:
            a, b = GAME_POINTS[own], GAME_POINTS[other]
            won, lost = self.after_game(sets, other_sets, games, other_games)
            chances = self.game(a, b), self.game(a + 1, b), self.game(a, b + 1)
        now, then, else_ = (c * won + (1.0 - c) * lost for c in chances)
        return now, then, else_


def _possible():
    """Whether a score can stand before a point, given as numbers and the text ``pts``."""
    s, r, a, b = (F.col(c) for c in SCORE[:4])
    own, other = (F.split_part("pts", F.lit("-"), F.lit(i)).try_cast("int") for i in (1, 2))
    open_set = (F.greatest(a, b) <= 5) | (F.greatest(a, b) == 6) & (F.least(a, b) >= 5)
    tiebreak = F.col("pts").rlike("^(0|[1-9][0-9]{0,5})-(0|[1-9][0-9]{0,5})$") & ((F.greatest(own, other) < 7) | (F.abs(own - other) < 2))
    game = F.col("pts").rlike("^((0|15|30|40)-(0|15|30|40)|AD-40|40-AD)$")
    return s.between(0, 1) & r.between(0, 1) & (F.least(a, b) >= 0) & open_set & F.when((a == 6) & (b == 6), tiebreak).otherwise(game)


def used_points(scored: DataFrame) -> DataFrame:
    """Points with the score as their server sees it: known server and winner, possible score, usable match id."""
    served = F.col("server") == "1"
    sides = {name: F.when(served, F.col(f"{x}{a}")).otherwise(F.col(f"{x}{b}")).try_cast("int")
             for name, x, a, b in zip(SCORE, ("set", "set", "gm", "gm"), (1, 2, 1, 2), (2, 1, 2, 1))}
    usable = match_ids.parse_match_id(F.col("match_id"))["status"] == match_ids.OK
    known = F.col("server").isin("1", "2") & F.col("point_winner").isin("1", "2")
    return scored.where(known & usable).withColumns(sides).where(_possible())


def win_chance_by_score(scored: DataFrame) -> DataFrame:
    """One row per score that was played: how often, and the server's chance now and after this point.

    Copies of a point count once.  Points with an unknown server or winner,
    an impossible score or an unusable match id are left out.  The chance to
    win a point on serve is that of all points used.
    """
    held = F.count_if(F.col("server") == F.col("point_winner")).alias("held")
    played = used_points(scored.distinct()).groupBy(*SCORE).agg(F.count(F.lit(1)).alias("n_points"), held)
    total = F.sum("held").over(Window.partitionBy()) / F.sum("n_points").over(Window.partitionBy())

    @F.pandas_udf("chance double, chance_if_won double, chance_if_lost double")
    def chances(p: pd.Series, s: pd.Series, r: pd.Series, a: pd.Series, b: pd.Series, pts: pd.Series) -> pd.DataFrame:
        known = {x: MatchChances(x) for x in p.unique()}
        return pd.DataFrame([known[x].at(*score) for x, *score in zip(p, s, r, a, b, pts)],
                            columns=["chance", "chance_if_won", "chance_if_lost"])

    return played.withColumn("p", total).withColumn("c", chances("p", *SCORE)).select(*SCORE, "n_points", "c.*")
