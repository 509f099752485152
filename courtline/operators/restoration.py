"""Lost scores, servers and winners of points, restored from the points around them.

The points of a match follow each other by the rules of play.  Going forward
through a match gives every state it can be in before each point, and going
back leaves only those from which the rest of the points can follow.  A lost
value is known when all states that are left agree on it.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import match_ids
from courtline.session import reliable_checkpoint

# Python workers get the rules by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES = ["set1", "set2", "gm1", "gm2", "pts", "game_no", "server", "point_winner"]
RESTORED = ["pts", "server", "point_winner"]
CALLS = ["0", "15", "30", "40", "AD"]


class Score(NamedTuple):
    """A match before a point: sets, games and points of both sides, and who served first in this game (0 or 1)."""

    sets: tuple[int, int] = (0, 0)
    games: tuple[int, int] = (0, 0)
    points: tuple[int, int] = (0, 0)
    game_no: int = 1
    first: int = 0


@lru_cache(1 << 16)
def shown(score: Score) -> tuple[str, ...]:
    """The score as charted: ``VALUES`` but for the winner of the point."""
    tiebreak = score.games == (6, 6)
    server = score.first ^ ((sum(score.points) + 1) // 2 % 2 if tiebreak else 0)
    own, other = score.points[server], score.points[1 - server]
    pts = f"{own}-{other}" if tiebreak else f"{CALLS[own]}-{CALLS[other]}"
    return (*map(str, score.sets), *map(str, score.games), pts, str(score.game_no), str(server + 1))


def _add(pair: tuple[int, int], side: int) -> tuple[int, int]:
    return (pair[0] + 1, pair[1]) if side == 0 else (pair[0], pair[1] + 1)


@lru_cache(1 << 16)
def after(score: Score, winner: int) -> Score | None:
    """The score after ``winner`` (0 or 1) takes the point; None once the match is over."""
    points, tiebreak = _add(score.points, winner), score.games == (6, 6)
    ahead = points[winner] - points[1 - winner]
    if points[winner] < (7 if tiebreak else 4) or ahead < 2:
        # After deuce and advantage a game is back at deuce.
        return score._replace(points=(3, 3) if points == (4, 4) and not tiebreak else points)
    games, sets = _add(score.games, winner), score.sets
    if games[winner] == 7 or games[winner] == 6 and games[1 - winner] <= 4:
        games, sets = (0, 0), _add(sets, winner)
    return None if sets[winner] == 2 else Score(sets, games, (0, 0), score.game_no + 1, 1 - score.first)


def possible_values(points: list[tuple]) -> list[list[set[str]]] | None:
    """For each point of a match, what each of ``VALUES`` can be; None if the points cannot follow each other.

    ``points`` holds the known ``VALUES`` of each point in order, None where lost.
    """
    scores, steps = {Score(first=0), Score(first=1)}, []
    for *seen, winner in points:
        fits = [s for s in scores if s and all(a is None or a == b for a, b in zip(seen, shown(s)))]
        steps.append([(s, w, after(s, w)) for s in fits for w in (0, 1) if winner in (None, str(w + 1))])
        scores = {then for *_, then in steps[-1]}
    if not scores:
        return None
    found = []
    for step in reversed(steps):
        step = [x for x in step if x[2] in scores]
        scores = {s for s, *_ in step}
        found.append([set(c) for c in zip(*((*shown(s), str(w + 1)) for s, w, _ in step))])
    return found[::-1]


def _restore(match: pd.DataFrame) -> pd.DataFrame:
    """The points of one match with ``filled``, or only its id where it has to be set aside."""
    columns = ["match_id", "pt", *VALUES, "filled", "usable"]
    match = match.sort_values("place")
    known = [tuple(None if pd.isna(v) else v for v in row) for row in match[VALUES].itertuples(index=False)]
    possible = None if match["conflict"].any() else possible_values(known)
    if possible is None:
        return pd.DataFrame([(match["match_id"].iloc[0], None, *[None] * len(VALUES), [], False)], columns=columns)
    rows = []
    for (match_id, pt), given, can_be in zip(match[["match_id", "pt"]].itertuples(index=False), known, possible):
        new = {c: next(iter(v)) for c, g, v in zip(VALUES, given, can_be) if c in RESTORED and g is None and len(v) == 1}
        rows.append((match_id, pt, *(new.get(c, g) for c, g in zip(VALUES, given)), list(new), True))
    return pd.DataFrame(rows, columns=columns)


def restore_points(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The points with lost values restored, and the rows of matches set aside.

    Rows of one match and point number are one point.  ``filled`` names the
    values that none of them had.  A match is set aside when rows of a point
    disagree or no possible play leads through its points.  Points are reduced
    to one row each before the points of a match meet in one task.
    """
    merged = scored.groupBy("match_id", "pt").agg(
        *[F.max(c).alias(c) for c in VALUES],
        F.coalesce(F.greatest(*[F.min(c) != F.max(c) for c in VALUES]), F.lit(False)).alias("conflict"))
    in_match = Window.partitionBy("match_id").orderBy(match_ids.natural_order_key(F.col("pt")))
    texts = ", ".join(f"{c} string" for c in ["match_id", "pt", *VALUES])
    done = reliable_checkpoint(merged.withColumn("place", F.row_number().over(in_match)).groupBy("match_id")
                               .applyInPandas(_restore, f"{texts}, filled array<string>, usable boolean"))
    bad = done.where("NOT usable").select(F.col("match_id").alias("bad_id"))
    aside = scored.join(bad, F.col("match_id").eqNullSafe(F.col("bad_id")), "left_semi")
    return done.where("usable").drop("usable"), aside
