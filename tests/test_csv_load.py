"""Whole CSV files as points, against Python's own CSV reader, and the load built on them."""

import csv
import datetime as dt
import io

from courtline import schemas
from courtline.plans import table_jobs
from courtline.sources import tables
from helpers import ONE_MATCH, ONE_MATCH_ID, point_rows, points_df

HEADER = list(schemas.POINT_CSV_HEADERS)


def parsed_by_python(text):
    rows = list(csv.reader(io.StringIO(text, newline="")))
    at = {h: i for i, h in enumerate(rows[0])}
    if any(h not in at for h in HEADER):
        return []
    out = []
    for r in filter(None, rows[1:]):
        v = {n: None if r[at[h]] in tables.NULL_TOKENS else r[at[h]] for h, n in schemas.POINT_CSV_HEADERS.items()}
        v["tb_set"] = True if v["tb_set"] in tables.TRUE_TOKENS else False if v["tb_set"] in tables.FALSE_TOKENS else None
        out.append(tuple(v.values()))
    return out


def test_delivered_files_parse_like_python(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        files = tables.read_table(spark, f"{data_dir}/{scale}", "points_csv")
        want = [r for f in files.collect() for r in parsed_by_python(f["content"] or "")]
        got = [tuple(r) for r in tables.parse_points_csv(files).select(*schemas.POINT_FIELDS).collect()]
        assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_odd_files(spark):
    # Made-up files: other column order, an extra column, line breaks and quotes in notes, a missing column.
    order = ["Extra", *reversed(HEADER)]
    notes = 'said "out",\r\nthen left' + "\n" * 3 + "x" * 20_000
    row = dict.fromkeys(HEADER, "1") | {"match_id": " m", "Notes": notes, "TbSet": "FALSE", "2nd": "<NA>", "Extra": "?"}
    text = io.StringIO()
    w = csv.DictWriter(text, order, lineterminator="\r\n")
    w.writeheader()
    w.writerow(row)
    short = ",".join(HEADER[1:]) + "\n" + ",".join("1" * 13)
    files = spark.createDataFrame([(n, c, dt.datetime(2024, 1, 1)) for n, c in (
        ("a", text.getvalue()), ("b", short), ("c", ""), ("d", None), ("e", ",".join(HEADER)))], schemas.POINTS_CSV)
    got = tables.parse_points_csv(files).collect()
    assert len(got) == 1
    assert (got[0]["match_id"], got[0]["notes"], got[0]["tb_set"], got[0]["second_serve"]) == (" m", notes, False, None)


def test_csv_and_parquet_points_give_the_same_tables(spark, tmp_path):
    rows = point_rows(ONE_MATCH_ID, ONE_MATCH)
    text = io.StringIO()
    csv.writer(text).writerows([HEADER, *[r[:14] for r in rows]])
    base = str(tmp_path)
    stores = [spark.createDataFrame([], schemas.TABLE_SCHEMAS[t]) for t in table_jobs.STORE_TABLES]
    for name, df in zip(table_jobs.STORE_TABLES, stores):
        df.write.parquet(f"{base}/{name}.parquet")
    (spark.createDataFrame([("f.csv", text.getvalue(), rows[0][-1])], schemas.POINTS_CSV)
     .write.parquet(f"{base}/points_csv.parquet"))
    points_df(spark, rows).write.parquet(f"{base}/points.parquet")
    got, want = table_jobs.load_points_csv(spark, base), table_jobs.build_match_tables(spark, base)
    assert got.count() == 1 and got.collect() == want.collect()
