"""Jobs over the point log shuffle every point once, next to the other points of its match."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter

from courtline.plans import model_jobs, points_jobs, table_jobs

POINT_JOBS = [
    points_jobs.point_order,
    points_jobs.return_points_won,
    points_jobs.serve_points_won,
    points_jobs.ingest_points,
    model_jobs.retrain_from_points,
    table_jobs.export_player_match_features,
    table_jobs.build_match_tables,
    points_jobs.serve_direction_mix,
    points_jobs.player_ratings,
    points_jobs.ace_and_volley_rates,
    points_jobs.match_rejects,
    points_jobs.serve_stats_rollup,
    points_jobs.forecast_matches,
    table_jobs.match_store_duplicate_keys,
    points_jobs.player_form_before_match,
    table_jobs.upsert_matches,
    table_jobs.overwritten_matches,
    points_jobs.match_summary,
    points_jobs.player_career_serve_stats,
    points_jobs.player_year_serve_trend,
    points_jobs.redelivered_points,
]


class FirstWrite(Exception):
    """Carries the plan of the first table that a job writes."""


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def stop_at_write(writer, *_args, **_kwargs):
    raise FirstWrite(plan_of(writer._df))


def first_plan(job, spark, base):
    """Plan of the first table that the job writes, or of its result when it writes none."""
    try:
        return plan_of(job(spark, base))
    except FirstWrite as seen:
        return str(seen)


@pytest.mark.parametrize("job", POINT_JOBS, ids=lambda job: job.__name__)
def test_points_are_dealt_by_match_and_not_by_all_their_fields(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(DataFrameWriter, "parquet", stop_at_write)
    plan = first_plan(job, spark, f"{data_dir}/sf0.001")
    keys = [re.findall(r"(\w+)#\d+", k) for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]
    assert ["match_id", "point_range"] in keys
    assert not [k for k in keys if "first_serve" in k or "pts" in k]
