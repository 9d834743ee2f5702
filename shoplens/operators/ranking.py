"""Exact global ranks without pulling a table into one task.

``row_number()`` over an unpartitioned window sends every row to a single
partition. ``global_rank`` instead range-partitions the rows on the sort key,
sorts each partition, and checkpoints the result so the sampled range bounds
and row positions are fixed. The per-partition row counts (one row per
partition, a size bounded by the partition count) give each partition its
offset, which is broadcast back. Every partition then numbers its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so the rank is
    deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__rank_pid", F.spark_partition_id())
        .withColumn("__rank_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.col("__rank_pid").cast("long"), _POSITION_BITS))
        .checkpoint(eager=True)
    )
    counts = placed.groupBy("__rank_pid").agg(F.count(F.lit(1)).alias("__rank_n"))
    before = Window.orderBy("__rank_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__rank_pid", F.coalesce(F.sum("__rank_n").over(before), F.lit(0)).alias("__rank_offset"))
    return (
        placed.join(F.broadcast(offsets), "__rank_pid")
        .withColumn(name, (F.col("__rank_offset") + F.col("__rank_pos") + 1).cast("long"))
        .drop("__rank_pid", "__rank_pos", "__rank_offset")
    )


def tercile(rank: Column, n: Column) -> Column:
    """Tier 1, 2 or 3 of rank r among n: 1 if 3(r-1) <= n-1, 2 if 3(r-1) <= 2(n-1), else 3.

    Everyone is tier 1 when n < 3. This is not ``ntile(3)``, which splits
    five customers 1,1,2,2,3 instead of 1,1,2,3,3.
    """
    step = (rank - 1) * 3
    return (
        F.when(n < 3, F.lit(1))
        .when(step <= n - 1, F.lit(1))
        .when(step <= (n - 1) * 2, F.lit(2))
        .otherwise(F.lit(3))
        .cast("int")
    )


def tercile_sql(rank: str, n: str) -> str:
    return (f"CAST(CASE WHEN {n} < 3 THEN 1 WHEN 3 * ({rank} - 1) <= {n} - 1 THEN 1 "
            f"WHEN 3 * ({rank} - 1) <= 2 * ({n} - 1) THEN 2 ELSE 3 END AS INTEGER)")
