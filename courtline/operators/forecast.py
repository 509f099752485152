"""Forecasts of matches from what was known before they were played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.form import player_form
from courtline.operators.modeling import fit_models, sigmoid
from courtline.session import reliable_checkpoint

MEASURES = ["avg_first_serve_pctg", "avg_double_faults"]


def form_gaps(summary: DataFrame) -> DataFrame:
    """Matches whose players both played in the year before, with player1's form minus player2's as ``x1, x2``."""
    form = player_form(summary).where("matches > 0")
    # A match has two rows of form, so the map has two entries at most.
    known = form.groupBy("match_id").agg(F.map_from_entries(F.collect_set(F.struct("player", F.struct(*MEASURES)))).alias("form"))
    first, second = (F.try_element_at("form", F.col(p)) for p in ("player1", "player2"))
    return (summary.join(known, "match_id").where(first.isNotNull() & second.isNotNull())
            .select("match_id", F.year("match_date").alias("year"), "player1", "player2",
                    (F.col("winner") == F.col("player1")).alias("player1_won"),
                    *[(first[m] - second[m]).alias(f"x{i}") for i, m in enumerate(MEASURES, 1)]))


def forecast_matches(summary: DataFrame) -> DataFrame:
    """Player1's chance to win each match, by a model fitted on the matches of earlier years.

    The models of all years are fitted together, each step one aggregation
    over the matches.  They have no intercept, so it does not matter who is
    named first.  Matches of the first year, and of players without a match in
    the year before, get no forecast.
    """
    matches = reliable_checkpoint(form_gaps(summary))
    # One row per calendar year.
    years = sorted(r["year"] for r in matches.select("year").distinct().collect())
    x = [F.col("x1"), F.col("x2")]
    models = {f"y{y}": (x, (F.col("year") < y).cast("int")) for y in years[1:]}
    fits = fit_models(matches, models, F.col("player1_won"), intercept=False) if models else {}
    rows = [(int(name[1:]), m["n_rows"], m["coef"]) for name, m in fits.items()]
    coefs = matches.sparkSession.createDataFrame(rows, "year int, n_train bigint, coef array<double>")
    score = F.col("coef")[0] * x[0] + F.col("coef")[1] * x[1]
    return (matches.join(F.broadcast(coefs), "year")
            .select("match_id", "year", "player1", "player2", "n_train", "coef", sigmoid(score).alias("chance"), "player1_won"))
