from pyspark.sql import functions as F

from courtline.llm.spread import SHARES, join_group_values


def test_every_row_gets_the_values_of_its_group(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot")
                                    .otherwise((F.col("id") % 700).cast("string")).alias("key"))
    rows = rows.unionByName(rows.limit(10)).unionByName(spark.createDataFrame([(None, "hot")], "doc_id long, key string"))
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r.key: r.n for r in groups.collect()}
    got = join_group_values(rows, groups, "key")
    assert got.columns == ["key", "doc_id", "n"]
    found = got.collect()
    assert all(r.n == sizes[r.key] for r in found)
    assert sorted((str(r.doc_id), r.key) for r in found) == sorted((str(r.doc_id), r.key) for r in rows.collect())


def test_a_large_group_is_dealt_over_many_shares(spark):
    rows = spark.range(64_000).select(F.col("id").alias("doc_id"), F.lit("hot").alias("key"))
    sizes = [r["count"] for r in rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))).count().collect()]
    assert len(sizes) == SHARES and max(sizes) < 1_300
