"""Player, tournament and match tables: merges, checks, joins and deletions.

Plain Parquet has no MERGE, so every merge is set-based: anti-joins find
what is new, ``dense_ids`` numbers it above the largest stored id, and the
result is a new snapshot that never overwrites its own input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.ranking import dense_ids

MATCH_COLUMNS = [
    "id", "match_id", "player1_id", "player2_id", "winner_id", "loser_id", "tournament_id", "round",
    "p1_first_serve_pctg", "p2_first_serve_pctg", "p1_second_serve_pctg", "p2_second_serve_pctg",
    "p1_double_faults", "p2_double_faults",
]
MATCH_KEY = ["player1_id", "player2_id", "tournament_id"]


def first_free_id(df: DataFrame, col: str) -> int:
    top = df.agg(F.max(col)).first()[0]
    return 1 if top is None else int(top) + 1


def upsert_players(store: DataFrame, summary: DataFrame) -> DataFrame:
    """Stored players plus one new row per distinct unstored name of an accepted match."""
    names = summary.select(F.explode(F.array("player1", "player2")).alias("name")).distinct()
    new = names.join(store.select("name"), "name", "left_anti")
    new = dense_ids(new, ["name"], first_free_id(store, "player_id"), "player_id")
    return (store.select("player_id", "name", F.lit(False).alias("is_new"))
            .unionByName(new.select("player_id", "name", F.lit(True).alias("is_new"))))


def upsert_tournaments(store: DataFrame, summary: DataFrame) -> DataFrame:
    """Stored tournaments plus one new row per unstored (name, year) of an accepted match."""
    pairs = summary.select(F.col("tournament").alias("name"), "year").distinct()
    new = pairs.join(store.select("name", "year"), ["name", "year"], "left_anti")
    new = dense_ids(new, ["name", "year"], first_free_id(store, "tournament_id"), "tournament_id")
    return (store.select("tournament_id", "name", "year", F.lit(False).alias("is_new"))
            .unionByName(new.select("tournament_id", "name", "year", F.lit(True).alias("is_new"))))


@dataclass
class MatchMerge:
    """Result of merging loaded matches into the stored match table."""

    merged: DataFrame
    overwritten: DataFrame


def resolve_match_keys(summary: DataFrame, players: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Loaded matches with player and tournament ids; a repeated name (and year) takes its smallest id."""
    by_name = players.groupBy("name").agg(F.min("player_id").alias("pid"))
    p1 = by_name.select(F.col("name").alias("player1"), F.col("pid").alias("player1_id"))
    p2 = by_name.select(F.col("name").alias("player2"), F.col("pid").alias("player2_id"))
    t = (tournaments.groupBy(F.col("name").alias("tournament"), "year")
         .agg(F.min("tournament_id").alias("tournament_id")))
    r = summary.join(p1, "player1").join(p2, "player2").join(t, ["tournament", "year"])
    p1_won = F.col("winner") == F.col("player1")
    return r.select(
        "match_id", "player1_id", "player2_id",
        F.when(p1_won, F.col("player1_id")).otherwise(F.col("player2_id")).alias("winner_id"),
        F.when(p1_won, F.col("player2_id")).otherwise(F.col("player1_id")).alias("loser_id"),
        "tournament_id", "round",
        "p1_first_serve_pctg", "p2_first_serve_pctg", "p1_second_serve_pctg", "p2_second_serve_pctg",
        F.col("p1_double_faults").cast("int").alias("p1_double_faults"),
        F.col("p2_double_faults").cast("int").alias("p2_double_faults"),
    )


def attach_names(matches: DataFrame, players: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Add player1, player2, tournament and year: the stored values of each id."""
    p1 = players.select(F.col("player_id").alias("player1_id"), F.col("name").alias("player1"))
    p2 = players.select(F.col("player_id").alias("player2_id"), F.col("name").alias("player2"))
    t = tournaments.select("tournament_id", F.col("name").alias("tournament"), "year")
    return (matches.join(p1, "player1_id", "left").join(p2, "player2_id", "left")
            .join(t, "tournament_id", "left")
            .select(*MATCH_COLUMNS, "player1", "player2", "tournament", "year"))


def upsert_matches(store: DataFrame, players: DataFrame, tournaments: DataFrame, summary: DataFrame,
                   next_id: int | None = None) -> MatchMerge:
    """Merge loaded matches; per ordered player pair and tournament-year the last write wins.

    Among loaded rows of one key the greatest ``match_id`` wins (a partial
    ``max`` over a struct led by ``match_id``, no sort).  The winner replaces
    every stored row of its key, keeping the stored id, or takes a new id,
    counted from ``next_id`` (by default after the largest stored one).
    """
    loaded = resolve_match_keys(summary, players, tournaments)
    value_cols = [c for c in MATCH_COLUMNS if c not in ("id", *MATCH_KEY)]
    best = (loaded.groupBy(*MATCH_KEY)
            .agg(F.max(F.struct(*value_cols)).alias("w"), F.count(F.lit(1)).alias("n_loaded"))
            .select(*MATCH_KEY, "n_loaded", "w.*"))
    stored = store.select(*MATCH_COLUMNS)
    replaced = (stored.select("id", F.col("match_id").alias("stored_match_id"), *MATCH_KEY)
                .join(best, MATCH_KEY, "inner"))
    kept = stored.join(best.select(*MATCH_KEY), MATCH_KEY, "left_anti")
    fresh = best.join(stored.select(*MATCH_KEY), MATCH_KEY, "left_anti")
    fresh = dense_ids(fresh, MATCH_KEY, first_free_id(store, "id") if next_id is None else next_id, "id")
    merged = (kept.select(*MATCH_COLUMNS)
              .unionByName(replaced.select(*MATCH_COLUMNS))
              .unionByName(fresh.select(*MATCH_COLUMNS)))
    winners = best.select(*MATCH_KEY, F.col("match_id").alias("replaced_by"))
    beaten = (loaded.select(*MATCH_KEY, "match_id").join(winners, MATCH_KEY)
              .where(F.col("match_id") != F.col("replaced_by"))
              .select(F.lit("loaded").alias("origin"), "match_id", "replaced_by"))
    overwritten = beaten.unionByName(
        replaced.select(F.lit("stored").alias("origin"), F.col("stored_match_id").alias("match_id"),
                        F.col("match_id").alias("replaced_by")))
    return MatchMerge(attach_names(merged, players, tournaments), overwritten)


def match_rules():
    """The row-level match rules, in reporting order: (name, broken condition)."""
    return [
        ("same_players", F.col("player1_id") == F.col("player2_id")),
        ("winner_not_player", ~F.col("winner_id").isin(F.col("player1_id"), F.col("player2_id"))),
        ("loser_not_player", ~F.col("loser_id").isin(F.col("player1_id"), F.col("player2_id"))),
        ("winner_is_loser", F.col("winner_id") == F.col("loser_id")),
    ]


def validate_matches(matches: DataFrame, players: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Stored matches breaking a rule, with every rule broken, in rule order.

    Player existence is checked with one join of the four role ids against
    the player ids (no per-role join); key duplicates with an aggregated
    count joined back on the key.
    """
    roles = matches.select("id", F.explode(F.array("player1_id", "player2_id", "winner_id", "loser_id")).alias("pid"))
    known = players.select(F.col("player_id").alias("pid")).distinct()
    unknown_p = roles.join(known, "pid", "left_anti").select("id").distinct().withColumn("unknown_player", F.lit(True))
    known_t = tournaments.select("tournament_id").distinct().withColumn("t_known", F.lit(True))
    dup = (matches.groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("n_key"))
           .where(F.col("n_key") > 1))
    m = (matches.join(unknown_p, "id", "left").join(known_t, "tournament_id", "left")
         .join(dup, MATCH_KEY, "left"))
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in match_rules()]
    checks += [
        F.when(F.col("unknown_player").isNotNull(), F.lit("unknown_player")),
        F.when(F.col("t_known").isNull(), F.lit("unknown_tournament")),
        F.when(F.col("n_key").isNotNull(), F.lit("duplicate_key")),
    ]
    return (m.select("id", "match_id", F.array_compact(F.array(*checks)).alias("problems"))
            .where(F.size("problems") > 0))


def denormalized_matches(matches: DataFrame, players: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Matches with names instead of ids; rows with an unknown id are left out."""
    def role(r):
        return players.select(F.col("player_id").alias(f"{r}_id"), F.col("name").alias(r))

    t = tournaments.select("tournament_id", F.col("name").alias("tournament"), "year")
    return (matches.join(role("player1"), "player1_id").join(role("player2"), "player2_id")
            .join(role("winner"), "winner_id").join(role("loser"), "loser_id")
            .join(t, "tournament_id")
            .select("id", "match_id", "player1", "player2", "winner", "loser", "tournament", "year", "round"))


@dataclass
class Deletion:
    """Deleted objects and the snapshots left after the deletion."""

    deleted: DataFrame
    players: DataFrame
    tournaments: DataFrame
    matches: DataFrame


def apply_deletions(requests: DataFrame, players: DataFrame, tournaments: DataFrame, matches: DataFrame) -> Deletion:
    """Delete requested players and tournaments and every match that refers to one."""
    del_p = (players.select("player_id")
             .join(requests.select(F.col("player_id")).where(F.col("player_id").isNotNull()).distinct(),
                   "player_id", "left_semi"))
    del_t = (tournaments.select("tournament_id")
             .join(requests.select("tournament_id").where(F.col("tournament_id").isNotNull()).distinct(),
                   "tournament_id", "left_semi"))
    gone = (del_p.select(F.lit("player").alias("kind"), F.col("player_id").alias("ref"))
            .unionByName(del_t.select(F.lit("tournament").alias("kind"), F.col("tournament_id").alias("ref"))))
    refs = matches.select("id", F.inline(F.array(
        *[F.struct(F.lit("player").alias("kind"), F.col(c).alias("ref"))
          for c in ("player1_id", "player2_id", "winner_id", "loser_id")],
        F.struct(F.lit("tournament").alias("kind"), F.col("tournament_id").alias("ref")))))
    del_m = refs.join(gone.distinct(), ["kind", "ref"], "left_semi").select("id").distinct()
    deleted = (gone.select("kind", F.col("ref").alias("id"))
               .unionByName(del_m.select(F.lit("match").alias("kind"), "id")))
    return Deletion(
        deleted=deleted,
        players=players.join(del_p, "player_id", "left_anti"),
        tournaments=tournaments.join(del_t, "tournament_id", "left_anti"),
        matches=matches.join(del_m, "id", "left_anti"),
    )


WHITE_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def name_key(c):
    """Lower-cased name with outer white space removed and inner runs made one space."""
    trimmed = F.regexp_replace(c, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{WHITE_SPACE}+", " "))


def duplicate_player_names(players: DataFrame) -> DataFrame:
    """Stored players whose names differ only in case and spacing."""
    return (players.groupBy(name_key(F.col("name")).alias("name_key"))
            .agg(F.count(F.lit(1)).alias("n_ids"),
                 F.array_sort(F.collect_list("player_id")).alias("player_ids"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.col("n_ids") >= 2))


def merged_player_ids(players: DataFrame) -> DataFrame:
    """Ids of players that another player replaces (``player_id, stays``): of equal names the smallest id stays."""
    keyed = players.select("player_id", name_key(F.col("name")).alias("name_key"))
    stays = keyed.groupBy("name_key").agg(F.min("player_id").alias("stays"))
    return keyed.join(stays, "name_key").where(F.col("player_id") != F.col("stays")).select("player_id", "stays")


def one_row_per_key(matches: DataFrame) -> DataFrame:
    """One match per ordered player pair and tournament, with ``n_stored``, the rows it stands for.

    It has their smallest id and the other values of the row with the
    greatest ``match_id``, or of these the greatest id.
    """
    values = [c for c in MATCH_COLUMNS if c not in ("id", "match_id", *MATCH_KEY)]
    latest = F.max(F.struct("match_id", "id", *values)).alias("latest")
    return (matches.groupBy(*MATCH_KEY)
            .agg(F.min("id").alias("first_id"), latest, F.count(F.lit(1)).alias("n_stored"))
            .select(*MATCH_KEY, "first_id", "n_stored", "latest.*")
            .select(*[F.col("first_id" if c == "id" else c).alias(c) for c in MATCH_COLUMNS], "n_stored"))


def replace_players(matches: DataFrame, merged: DataFrame) -> DataFrame:
    """Matches with merged players' ids replaced, and rows that then share a key made one."""
    for role in ("player1_id", "player2_id", "winner_id", "loser_id"):
        matches = (matches.join(merged.select(F.col("player_id").alias(role), "stays"), role, "left")
                   .withColumn(role, F.coalesce("stays", role)).drop("stays"))
    return one_row_per_key(matches).select(*MATCH_COLUMNS)


def player_view_rows(views: DataFrame, players: DataFrame, features: DataFrame) -> DataFrame:
    """Each page view resolved to the stored name, with that name's feature-row counts."""
    counts = features.groupBy(F.col("player").alias("name")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("win").alias("n_wins"))
    v = views.join(players.select("player_id", "name"), "player_id", "left").join(counts, "name", "left")
    known = F.col("name").isNotNull()
    return v.select(
        "view_id", "player_id", "name",
        F.when(known, F.lit("ok")).otherwise(F.lit("unknown_player")).alias("status"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_wins", F.lit(0)).cast("bigint").alias("n_wins"),
    )
