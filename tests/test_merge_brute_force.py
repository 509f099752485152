"""The match merge against a plain-Python merge of the same rows (new ids compared by key)."""

import pytest

from courtline.operators import points_sql
from courtline.plans import table_jobs
from helpers import duck

MEASURES = ["p1_first_serve_pctg", "p2_first_serve_pctg", "p1_second_serve_pctg", "p2_second_serve_pctg",
            "p1_double_faults", "p2_double_faults"]


def expected_merge(con):
    summary = [dict(zip([d[0] for d in c.description], r)) for c in [con.execute(points_sql.MATCH_SUMMARY)]
               for r in c.fetchall()]
    players = con.execute("SELECT player_id, name FROM player_store").fetchall()
    tourns = con.execute("SELECT tournament_id, name, year FROM tournament_store").fetchall()
    cur = con.execute("SELECT * FROM match_store")
    stored = [dict(zip([d[0] for d in cur.description], r)) for r in cur.fetchall()]
    by_name = {}
    for pid, name in players:
        by_name[name] = min(pid, by_name.get(name, pid))
    t_id = {(n, y): tid for tid, n, y in tourns}

    def pkey(name):
        return by_name.get(name, ("new", name))

    best = {}
    for m in summary:
        key = (pkey(m["player1"]), pkey(m["player2"]), t_id.get((m["tournament"], m["year"]),
                                                              ("new", m["tournament"], m["year"])))
        if key not in best or m["match_id"] > best[key]["match_id"]:
            best[key] = m
    rows = []
    seen = set()
    for s in stored:
        key = (s["player1_id"], s["player2_id"], s["tournament_id"])
        if key in best:
            b = best[key]
            seen.add(key)
            rows.append((s["id"], b["match_id"], key[0], key[1], pkey(b["winner"]), pkey(b["loser"]), key[2],
                         b["round"], *[b[c] for c in MEASURES]))
        else:
            rows.append((s["id"], s["match_id"], s["player1_id"], s["player2_id"], s["winner_id"], s["loser_id"],
                         s["tournament_id"], s["round"], *[s[c] for c in MEASURES]))
    for key, b in best.items():
        if key not in seen:
            rows.append(("new", b["match_id"], key[0], key[1], pkey(b["winner"]), pkey(b["loser"]), key[2],
                         b["round"], *[b[c] for c in MEASURES]))
    return rows, {pid for pid, _ in players}, {tid for tid, _, _ in tourns}, {s["id"] for s in stored}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_build_match_tables_equals_plain_merge(spark, data_dir, scale, tmp_path):
    base = f"{data_dir}/{scale}"
    exp, stored_p, stored_t, stored_m = expected_merge(duck(base))
    out = str(tmp_path / "load")
    merged = table_jobs.build_match_tables(spark, base, out)
    players = {r["player_id"]: r["name"] for r in spark.read.parquet(f"{out}/players").collect()}
    tourns = {r["tournament_id"]: (r["name"], r["year"]) for r in spark.read.parquet(f"{out}/tournaments").collect()}

    def pk(pid):
        return pid if pid in stored_p else ("new", players[pid])

    def tk(tid):
        return tid if tid in stored_t else ("new", *tourns[tid])

    got = [(r["id"] if r["id"] in stored_m else "new", r["match_id"], pk(r["player1_id"]), pk(r["player2_id"]),
            pk(r["winner_id"]), pk(r["loser_id"]), tk(r["tournament_id"]), r["round"], *[r[c] for c in MEASURES])
           for r in merged.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, exp))
    new_ids = [r["id"] for r in merged.collect() if r["id"] not in stored_m]
    assert len(set(new_ids)) == len(new_ids) and not set(new_ids) & stored_m
