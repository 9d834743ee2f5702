"""Global ranks and tiers equal a brute-force ranking at any partition count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators.ranking import global_rank, tercile


def brute_tier(r: int, n: int) -> int:
    if n < 3:
        return 1
    if 3 * (r - 1) <= n - 1:
        return 1
    if 3 * (r - 1) <= 2 * (n - 1):
        return 2
    return 3


@pytest.mark.parametrize("partitions", [1, 3, 8])
@pytest.mark.parametrize("n", range(1, 11))
def test_tiers(spark, n, partitions):
    values = [(f"u{i:02d}", (i * 7) % 4) for i in range(n)]  # ties on the metric on purpose
    df = spark.createDataFrame(values, "user_id string, metric int")
    ranked = global_rank(df, [F.col("metric").asc(), F.col("user_id").asc()], "rank", partitions=partitions)
    got = {r.user_id: (r.rank, r.tier) for r in ranked.withColumn("tier", tercile(F.col("rank"), F.lit(n))).collect()}
    expected_order = sorted(values, key=lambda v: (v[1], v[0]))
    expected = {u: (i + 1, brute_tier(i + 1, n)) for i, (u, _) in enumerate(expected_order)}
    assert got == expected


def test_five_customers_are_not_ntile(spark):
    df = spark.createDataFrame([(f"u{i}", i) for i in range(5)], "user_id string, metric int")
    ranked = global_rank(df, [F.col("metric").asc(), F.col("user_id").asc()], "rank")
    tiers = [r.t for r in ranked.select(tercile(F.col("rank"), F.lit(5)).alias("t")).orderBy("t").collect()]
    assert tiers == [1, 1, 2, 3, 3]


def test_rank_of_a_larger_skewed_table(spark):
    # A third of the rows share one metric value.
    n = 3000
    df = spark.range(n).select(F.col("id").cast("string").alias("user_id"),
                               F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("metric"))
    ranked = global_rank(df, [F.col("metric").asc(), F.col("user_id").asc()], "rank", partitions=7)
    rows = ranked.collect()
    assert sorted(r.rank for r in rows) == list(range(1, n + 1))
    by_rank = sorted(rows, key=lambda r: r.rank)
    assert [(r.metric, r.user_id) for r in by_rank] == sorted((r.metric, r.user_id) for r in rows)
