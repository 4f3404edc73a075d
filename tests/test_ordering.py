"""Positions over a total order spread across many partitions."""

from pyspark.sql import functions as F

from marquee.operators.ordering import top_k, with_position


def test_positions_are_dense_across_partitions(spark):
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 20000).select(
            (F.col("id") * 7919 % 20000).alias("k"), (F.col("id") % 13).alias("g")
        )
        out = with_position(df, [F.desc("g"), F.asc("k")])
        rows = out.collect()
        assert [r.pos for r in rows] == list(range(1, 20001))
        expected = sorted(((r.g, r.k) for r in df.collect()), key=lambda t: (-t[0], t[1]))
        assert [(r.g, r.k) for r in rows] == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)


def test_top_k_ranks_the_first_rows(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("v"), F.col("id"))
    got = top_k(df, [F.desc("v"), F.asc("id")], 5).orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    assert [r.v for r in got] == [96] * 5
