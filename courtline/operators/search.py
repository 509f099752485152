"""Player name search answered for a whole log of searches at once.

A search matches stored players whose lower-cased name contains the
lower-cased query.  Instead of testing every (search, player) pair, names
are indexed by their character n-grams (length 1 to 3): a query of up to
three characters looks up its own gram, a longer one its rarest 3-gram,
and only those candidates are checked with ``contains``.  The first
``limit`` names per query are kept with a two-stage (salted) top-k, so a
query that matches very many names is ranked by many tasks.

Misspelt searches use the same index.  A query that is ``k`` edits away from
a part of a name, cut into ``k + 1`` pieces, has at least one piece in the
name as it is; names that hold the first letters of a piece are compared in
full.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.ranking import top_k
from courtline.session import reliable_checkpoint

# Python workers get the comparison by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
GRAM = 3
SALTS = 64
# Cells of the comparison table held at a time.
PAIR_CELLS = 1 << 22


def _grams(text, k: int):
    n = F.length(text) - k + 1
    return F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(0))), lambda i: F.substring(text, i, k))


def _asked(searches: DataFrame) -> DataFrame:
    """``search_id, q``: searches that are not blank, stripped and in lower case."""
    q = F.lower(F.regexp_replace(F.col("query"), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""))
    return searches.select("search_id", q.alias("q")).where(F.col("q") != F.lit(""))


def _name_index(players: DataFrame) -> DataFrame:
    """Every player once for each different run of up to ``GRAM`` letters in the name."""
    names = players.select("player_id", "name", F.lower("name").alias("lname"))
    return names.select("player_id", "name", "lname", F.explode(F.array_distinct(F.flatten(F.array(
        *[F.filter(_grams(F.col("lname"), k), lambda g: F.length(g) > 0) for k in range(1, GRAM + 1)])))).alias("gram"))


def _look_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """Index entries of each ``q, gram``.

    Nearly every name holds the common letters: their entries are spread over
    salts, the few keys copied to each.
    """
    salted = index.withColumn("salt", F.pmod(F.xxhash64("player_id", "name"), F.lit(SALTS)))
    keys = keys.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    return keys.join(salted, ["gram", "salt"])


def search_players(searches: DataFrame, players: DataFrame, limit: int = 20) -> DataFrame:
    """Up to ``limit`` matching players per search, ranked by name then id."""
    s, index = _asked(searches), _name_index(players)
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    dq = s.select("q").distinct()
    short = dq.where(F.length("q") <= GRAM).withColumn("gram", F.col("q"))
    long_grams = (dq.where(F.length("q") > GRAM)
                  .select("q", F.explode(F.array_distinct(_grams(F.col("q"), GRAM))).alias("gram"))
                  .join(freq, "gram", "left")
                  .groupBy("q").agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), F.col("gram"))).alias("gram")))
    keys = short.unionByName(long_grams)
    cand = (_look_up(keys, index)
            .where(F.contains(F.col("lname"), F.col("q")))
            .select("q", "player_id", "name"))
    order = [F.col("name").asc(), F.col("player_id").asc()]
    top = top_k(cand, ["q"], order, limit, salts=SALTS).select("q", "rank", "player_id", "name")
    return s.join(top, "q").select("search_id", "rank", "player_id", "name")


def part_distances(queries: list[str], names: list[str]) -> np.ndarray:
    """For each pair, the fewest characters to insert, delete or replace that turn the query into a part of the name."""
    found = np.zeros(len(queries), dtype=np.int32)
    step = max(1, PAIR_CELLS // max(map(len, names), default=1))
    for at in range(0, len(queries), step):
        some = slice(at, at + step)
        q, n = (np.array(x[some], dtype=str) for x in (queries, names))
        lengths = np.char.str_len(q)
        q, n = (x.view(np.uint32).reshape(len(x), -1) if x.dtype.itemsize else np.zeros((len(x), 0), np.uint32) for x in (q, n))
        place = np.arange(n.shape[1] + 1, dtype=np.int32)
        row = np.zeros((len(q), len(place)), dtype=np.int32)
        for i in range(q.shape[1]):
            after = row + 1
            after[:, 1:] = np.minimum(after[:, 1:], row[:, :-1] + (n != q[:, i:i + 1]))
            row = np.minimum.accumulate(after - place, axis=1) + place
            done = lengths == i + 1
            found[some][done] = row[done].min(axis=1)
    return found


def search_players_misspelt(searches: DataFrame, players: DataFrame, limit: int = 20, most: int = 2) -> DataFrame:
    """Up to ``limit`` suggestions for each search that finds no player as it is typed.

    A player fits when up to ``most`` edits, and no more than a third of the
    query's length, turn the query into a part of the name.  Nearest names
    come first, then by name and id.
    """
    @F.pandas_udf("int")
    def distance(queries: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series(part_distances(list(queries), list(names)))

    asked = reliable_checkpoint(_asked(searches))
    answered = search_players(searches, players, limit=1).select("search_id")
    lost = reliable_checkpoint(asked.where(F.length("q") >= 3).join(answered, "search_id", "left_anti"))
    edits = F.least(F.lit(most), F.floor(F.length("q") / 3)).cast("int")
    size = F.floor(F.length("q") / (F.col("edits") + 1)).cast("int")
    starts = F.transform(F.sequence(F.lit(0), F.col("edits")), lambda i: F.substring("q", i * F.col("size") + 1, F.least(F.col("size"), F.lit(GRAM))))
    keys = (lost.select("q").distinct().withColumn("edits", edits).withColumn("size", size)
            .select("q", "edits", F.explode(F.array_distinct(starts)).alias("gram")))
    near = (_look_up(keys, _name_index(players)).select("q", "edits", "player_id", "name", "lname").distinct()
            .withColumn("distance", distance("q", "lname")).where(F.col("distance") <= F.col("edits"))
            .select("q", "player_id", "name", "distance"))
    top = top_k(near, ["q"], [F.col("distance").asc(), F.col("name").asc(), F.col("player_id").asc()], limit, salts=SALTS)
    return lost.join(top, "q").select("search_id", "rank", "player_id", "name", "distance")
