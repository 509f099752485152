"""Statistics that read the running score: break points and how matches end.

A scored point carries sets, games and the game score before the point was
played; ``pts`` gives the server's score first.  Copies of a point (rows
equal in every column) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import match_ids

BREAK_POINTS = ["0-40", "15-40", "30-40", "40-AD"]


def break_points_saved(scored: DataFrame) -> DataFrame:
    """Per player: break points faced and saved on serve, chances and conversions on return.

    Only break points of known server and winner are shuffled; they are
    reduced to one row per match, whose id is then parsed once.
    """
    sides = F.col("server").isin("1", "2") & F.col("point_winner").isin("1", "2")
    points = scored.where(F.col("pts").isin(BREAK_POINTS) & sides).distinct()
    held = F.col("server") == F.col("point_winner")
    per_match = points.groupBy("match_id").agg(
        *[F.count_if((F.col("server") == s) & cond).alias(f"{name}{s}")
          for s in ("1", "2") for name, cond in (("faced", F.lit(True)), ("saved", held))])
    entries = [F.struct(F.col(f"p.player{me}").alias("player"), F.col(f"faced{me}").alias("faced"),
                        F.col(f"saved{me}").alias("saved"), F.col(f"faced{other}").alias("chances"),
                        (F.col(f"faced{other}") - F.col(f"saved{other}")).alias("converted"))
               for me, other in (("1", "2"), ("2", "1"))]
    names = ("faced", "saved", "chances", "converted")
    total = (per_match.withColumn("p", match_ids.parse_match_id(F.col("match_id")))
             .where(F.col("p.status") == match_ids.OK)
             .select(F.inline(F.array(*entries)))
             .groupBy("player").agg(*[F.sum(c).alias(c) for c in names])
             .where(F.col("faced") + F.col("chances") > 0))
    return total.select("player", "faced", "saved", _share("saved", "faced"),
                        "chances", "converted", _share("converted", "chances"))


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole)).alias(f"{part}_share")


def _of(side: Column, first: str, second: str) -> Column:
    """The value of the side ``1`` or ``2`` that ``side`` names, as a number."""
    return F.when(side == "1", F.col(first)).when(side == "2", F.col(second)).try_cast("int")


def _ends_match() -> Column:
    """Whether a point decided a match of best of three sets, from the score before it."""
    winner = F.col("point_winner")
    loser = F.translate(winner, "12", "21")
    served = F.col("server") == winner
    before, behind = F.split_part("pts", F.lit("-"), F.lit(1)), F.split_part("pts", F.lit("-"), F.lit(2))
    own, other = F.when(served, before).otherwise(behind), F.when(served, behind).otherwise(before)
    games, against = _of(winner, "gm1", "gm2"), _of(loser, "gm1", "gm2")
    tie_break = (games == 6) & (against == 6)
    game_won = (own == "AD") | (own == "40") & other.isin("0", "15", "30")
    tie_break_won = (own.try_cast("int") >= 6) & (own.try_cast("int") > other.try_cast("int"))
    return ((_of(winner, "set1", "set2") == 1) & F.col("server").isin("1", "2")
            & ((games == 6) | (games == 5) & (against <= 4))
            & F.when(tie_break, tie_break_won).otherwise(game_won))


def check_match_endings(scored: DataFrame) -> DataFrame:
    """Per match: how many points it has, the last one, and whether that point ended the match.

    The last point is the greatest in natural point order, found by a
    partial aggregation.  ``finished`` is null when its server, score or
    winner is missing.
    """
    used = ("pt", "point_winner", "set1", "set2", "gm1", "gm2", "pts", "game_no", "server")
    order = F.struct(match_ids.natural_order_key(F.col("pt")).alias("pt_key"), *used[1:])
    last = (scored.distinct().groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("n_points"), F.max(order).alias("last"))
            .select("match_id", "n_points", "last.*"))
    known = F.col("server").isNotNull() & F.col("pts").isNotNull() & F.col("point_winner").isNotNull()
    return last.select("match_id", "n_points", F.col("pt_key.pt").alias("last_pt"),
                       F.when(known, F.coalesce(_ends_match(), F.lit(False))).alias("finished"))
