"""Suggestions for misspelt searches against a comparison of every query with every name."""

import random

import pytest

from courtline.operators.search import part_distances, search_players_misspelt
from courtline.sources.tables import read_table


def plain_distance(query, name):
    row = [0] * (len(name) + 1)
    for i, c in enumerate(query):
        after = [i + 1]
        for j, d in enumerate(name):
            after.append(min(row[j] + (c != d), row[j + 1] + 1, after[j] + 1))
        row = after
    return min(row)


def test_distances_match_a_plain_table():
    rng = random.Random(8)
    words = [("".join(rng.choice("abcé漢") for _ in range(rng.randrange(9))), "".join(rng.choice("abcé漢") for _ in range(rng.randrange(14))))
             for _ in range(3000)]
    assert list(part_distances(*map(list, zip(*words)))) == [plain_distance(*w) for w in words]
    assert len(part_distances([], [])) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_match_a_comparison_of_all_pairs(spark, data_dir, folder):
    searches, players = (read_table(spark, f"{data_dir}/{folder}", t) for t in ("search_log", "player_store"))
    names = [(r.player_id, r.name) for r in players.collect()]
    typed = [(-1 - i, None, n[:2] + n[3:9]) for i, (_, n) in enumerate(names[:60])] + [(-100 - i, None, n[:3] + "x" + n[4:5]) for i, (_, n) in enumerate(names[:40])]
    searches = searches.unionByName(spark.createDataFrame(typed, searches.schema))
    want = []
    for r in searches.collect():
        q = r.query.strip().lower()
        if not q or any(q in n.lower() for _, n in names):
            continue
        near = sorted((plain_distance(q, n.lower()), n, i) for i, n in names)
        want += [(r.search_id, k, i, n, d) for k, (d, n, i) in enumerate([x for x in near if x[0] <= min(2, len(q) // 3)][:20], 1)]
    got = sorted(map(tuple, search_players_misspelt(searches, players).collect()))
    assert got == sorted(want) and len(got) > 20
