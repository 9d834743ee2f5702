"""Which products are bought together in uploaded orders.

An order becomes its set of distinct SKUs. Orders of one SKU only count towards
the totals; the others meet themselves in a join that pairs their SKUs. A very
large order would pair all its SKUs in one task, so its SKUs are dealt into
blocks of about ``BLOCK`` and each block is paired with the whole order on its
own. Counts per pair are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.metrics import ratio
from ..session import checkpoint
from .lines import LINES_CTE, valid_lines

BLOCK = 200


def _pairs(baskets: DataFrame, block: int) -> DataFrame:
    """Every pair of SKUs of one order, the smaller first; one row per order that holds both."""
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
                                            F.count(F.lit(1)).alias("skus")).filter("skus > 1").drop("skus")
    sized = baskets.join(sizes, "order_id")
    left = sized.select("order_id", F.pmod(F.xxhash64("sku"), "blocks").cast("int").alias("block"),
                        F.col("sku").alias("sku_a"))
    right = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                         F.col("sku").alias("sku_b"))
    return left.join(right, ["order_id", "block"]).filter(F.col("sku_a") < F.col("sku_b"))


def product_affinity(cleaned: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of SKUs that share a valid order, with confidence both ways and lift.

    ``confidence_ab`` is the share of the orders with ``sku_a`` that also hold
    ``sku_b``. A ``lift`` over 1 means that the two meet more often than two
    independent products would. Lines without a SKU are left out.
    """
    baskets = checkpoint(valid_lines(cleaned).filter(F.col("sku") != config.UNKNOWN).select("order_id", "sku").distinct())
    together = _pairs(baskets, block).groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select("order_id").distinct().agg(F.count(F.lit(1)).alias("_all"))
    a, b = (orders.select(F.col("sku").alias(f"sku_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    expected = F.col("orders_a").cast("double") * F.col("orders_b") / F.col("_all")
    return together.join(a, "sku_a").join(b, "sku_b").crossJoin(F.broadcast(total)).select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
        ratio("orders_together", "orders_a", None).alias("confidence_ab"),
        ratio("orders_together", "orders_b", None).alias("confidence_ba"),
        ratio("orders_together", expected, None).alias("lift"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

PRODUCT_AFFINITY_SQL = f"""WITH {LINES_CTE},
baskets AS (SELECT DISTINCT order_id, sku FROM lines_valid WHERE sku <> '{config.UNKNOWN}'),
skus AS (SELECT sku, count(*) AS orders FROM baskets GROUP BY sku),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL
)
SELECT sku_a, sku_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  orders_together / a.orders AS confidence_ab, orders_together / b.orders AS confidence_ba,
  orders_together * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs JOIN skus a ON a.sku = sku_a JOIN skus b ON b.sku = sku_b"""
