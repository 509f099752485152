"""Laws that hold for any input: order and partitioning do not matter, plans stay JVM-side."""

import contextlib
import io

from pyspark.sql import functions as F

from courtline.operators import features, matches, points
from courtline.plans import points_jobs, table_jobs
from courtline.sources.tables import read_table


def test_match_summary_ignores_row_order_and_partitioning(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "points")
    a = sorted(tuple(r) for r in matches.match_summary(points.clean_points(raw)).collect())
    shuffled = raw.orderBy(F.rand(7)).repartition(13)
    b = sorted(tuple(r) for r in matches.match_summary(points.clean_points(shuffled)).collect())
    assert a == b


def test_percentages_are_bounded_and_each_match_has_one_winner(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    s = points_jobs.match_summary(spark, base)
    pct = [c for c in s.columns if c.endswith("_pctg")]
    bad = s.where(" OR ".join(f"{c} < 0 OR {c} > 100 OR {c} IS NULL" for c in pct)).count()
    assert bad == 0
    assert s.where("winner = loser OR winner NOT IN (player1, player2)").count() == 0
    merged = table_jobs.build_match_tables(spark, base, str(tmp_path / "load"))
    f = features.player_match_features(merged)
    per = f.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("win").alias("w"))
    assert per.where("n <> 2 OR w <> 1").count() == merged.groupBy("match_id").count().where("count > 1").count()


def test_split_sizes_do_not_depend_on_partitioning(spark, data_dir):
    from courtline.operators import modeling as md
    rows = features.training_rows(read_table(spark, f"{data_dir}/odd", "match_features"))
    a = md.split_rows(md.stratified_split(md.weighted_rows(rows), [])).collect()
    b = md.split_rows(md.stratified_split(md.weighted_rows(rows.repartition(5)), [])).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_match_summary_has_two_exchanges_and_no_python(spark, data_dir):
    plan = _plan(points_jobs.match_summary(spark, f"{data_dir}/sf0.01"))
    assert plan.count("Exchange (") == 2
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_player_serve_statistics_read_the_log_once(spark, data_dir):
    for job in (points_jobs.serve_direction_mix, points_jobs.ace_and_volley_rates, points_jobs.serve_points_won,
                points_jobs.return_points_won):
        assert _plan(job(spark, f"{data_dir}/sf0.001")).count("Scan parquet") == \
            _plan(points_jobs.match_summary(spark, f"{data_dir}/sf0.001")).count("Scan parquet")
