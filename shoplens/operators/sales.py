"""Sales and refund results over cleaned detail orders.

Sales metrics read the valid rows (valid status, known amount); refund metrics
read every cleaned row. Money is summed as ``decimal(18,4)`` so totals do not
depend on partitioning, and turned into doubles only for output. Shares divide
by a one-row total that is cross-joined as a broadcast (its size is one row by
construction). After keep-first deduplication an order id appears on one row
only, so "distinct orders" is ``count(order_id)``, which needs no distinct
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.metrics import money_out, money_out_sql, ratio, ratio_sql
from ..functions.parsing import product_key, product_key_sql
from ..session import checkpoint
from .cleaning import cleaned_detail_cte


def zero() -> Column:
    return F.lit(0).cast("decimal(28,4)")


def dsum(col: str | Column) -> Column:
    """Exact money sum; 0 over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), zero())


def total_gmv(valid: DataFrame, name: str = "_total") -> DataFrame:
    """One row: the valid GMV as an exact decimal."""
    return valid.agg(dsum("amount").alias(name))


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row."""
    return df.crossJoin(F.broadcast(total))


def with_own_total(groups: DataFrame) -> DataFrame:
    """Attach the sum of the groups' ``_gmv``; the groups are kept, so their rows are read and cleaned once."""
    groups = checkpoint(groups)
    return with_total(groups, groups.agg(dsum("_gmv").alias("_total")))


def kpi(valid: DataFrame) -> DataFrame:
    """Headline KPIs of the valid rows."""
    row = valid.agg(
        dsum("amount").alias("g"),
        F.count("order_id").alias("orders"),
        F.sum("quantity").alias("q"),
        F.count_distinct(F.when(F.col("user_id") != config.UNKNOWN, F.col("user_id"))).alias("customers"),
    )
    q = F.coalesce(F.col("q"), zero())
    return row.select(
        money_out("g").alias("gmv"),
        F.col("orders").cast("long"),
        ratio("g", "orders", 2).alias("aov"),
        money_out(q).alias("quantity"),
        F.col("customers").cast("long"),
        ratio(q, "orders", 2).alias("items_per_order"),
    )


def _group_sales(valid: DataFrame, key: str | Column, name: str) -> DataFrame:
    return valid.groupBy(F.col(key).alias(name) if isinstance(key, str) else key.alias(name)).agg(
        dsum("amount").alias("_gmv"),
        F.count("order_id").alias("orders"),
        F.sum("quantity").alias("_qty"),
    )


def channel_sales(valid: DataFrame) -> DataFrame:
    """Per channel (unknown included): gmv, orders, quantity, aov, share; unrounded."""
    return channel_shares(_group_sales(valid, "channel", "channel"))


def channel_shares(g: DataFrame) -> DataFrame:
    """Results from the exact sums of each channel: ``_gmv``, ``orders`` and ``_qty``."""
    t = g.agg(dsum("_gmv").alias("_total"))
    return with_total(g, t).select(
        "channel",
        money_out("_gmv", None).alias("gmv"),
        F.col("orders").cast("long"),
        money_out(F.coalesce(F.col("_qty"), zero()), None).alias("quantity"),
        ratio("_gmv", "orders", None).alias("aov"),
        ratio("_gmv", "_total", None).alias("share"),
    )


def monthly_sales(valid: DataFrame) -> DataFrame:
    """Per order month of dated valid rows: gmv, orders, quantity, aov; unrounded."""
    dated = valid.filter(F.col("order_ts").isNotNull())
    g = _group_sales(dated, F.date_format("order_ts", "yyyy-MM"), "month")
    return g.select(
        "month",
        money_out("_gmv", None).alias("gmv"),
        F.col("orders").cast("long"),
        money_out(F.coalesce(F.col("_qty"), zero()), None).alias("quantity"),
        ratio("_gmv", "orders", None).alias("aov"),
    )


def product_totals(valid: DataFrame) -> DataFrame:
    """Per product name key: the most frequent spelling, exact gmv, orders, quantity.

    ``mode`` keeps a small map of spellings per key in each partial aggregate,
    so a hot product is combined before the shuffle.
    """
    return valid.groupBy(product_key("product_name").alias("product_key")).agg(
        F.mode("product_name", deterministic=True).alias("product_name"),
        dsum("amount").alias("_gmv"),
        F.count("order_id").alias("orders"),
        F.sum("quantity").alias("_qty"),
    )


def product_sales(valid: DataFrame) -> DataFrame:
    return with_own_total(product_totals(valid)).select(
        "product_key", "product_name",
        money_out("_gmv", None).alias("gmv"),
        F.col("orders").cast("long"),
        money_out(F.coalesce(F.col("_qty"), zero()), None).alias("quantity"),
        ratio("_gmv", "_total", None).alias("gmv_share"),
    )


def product_pareto(valid: DataFrame, top_n: int = config.PARETO_TOP_N) -> DataFrame:
    """Top products by GMV with running share of the total valid GMV.

    The top-N is a bounded ``TakeOrderedAndProject``; the running sum then
    runs over at most ``top_n`` rows.
    """
    return top_products(product_totals(valid), top_n).select(
        "rank", "product_key", "product_name", "gmv", "gmv_share", "cumulative_share")


def top_products(totals: DataFrame, top_n: int = config.PARETO_TOP_N) -> DataFrame:
    """The products with the highest GMV from the exact sums of each (``_gmv``, ``orders`` and ``_qty``)."""
    products = with_own_total(totals)
    top = products.orderBy(F.col("_gmv").desc(), F.col("product_key").asc()).limit(top_n)
    w = Window.orderBy(F.col("_gmv").desc(), F.col("product_key").asc())
    ranked = top.select(
        F.row_number().over(w).alias("rank"),
        "product_key", "product_name", "_gmv", "orders", "_qty", "_total",
        F.sum("_gmv").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
    )
    return ranked.select(
        F.col("rank").cast("int"), "product_key", "product_name",
        money_out("_gmv", None).alias("gmv"),
        F.col("orders").cast("long"),
        money_out(F.coalesce(F.col("_qty"), zero()), None).alias("quantity"),
        ratio("_gmv", "_total", None).alias("gmv_share"),
        ratio("_cum", "_total", None).alias("cumulative_share"),
    )


def _known_flag(g: DataFrame, key: str) -> DataFrame:
    """Keep the groups only when some key is a real value (not the unknown label)."""
    flag = g.agg(F.bool_or(F.col(key) != config.UNKNOWN).alias("_any"))
    return g.crossJoin(F.broadcast(flag)).filter(F.col("_any")).drop("_any")


def category_sales(valid: DataFrame) -> DataFrame:
    g = _known_flag(with_own_total(_group_sales(valid, "category", "category")), "category")
    return g.select(
        "category",
        money_out("_gmv").alias("gmv"),
        F.col("orders").cast("long"),
        money_out(F.coalesce(F.col("_qty"), zero()), None).alias("quantity"),
        ratio("_gmv", "orders", 2).alias("aov"),
        ratio("_gmv", "_total").alias("gmv_share"),
    )


def region_sales(valid: DataFrame) -> DataFrame:
    g = valid.groupBy("province").agg(
        dsum("amount").alias("_gmv"),
        F.count("order_id").alias("orders"),
        F.count_distinct("user_id").alias("customers"),
    )
    return _known_flag(with_own_total(g), "province").select(
        "province",
        money_out("_gmv").alias("gmv"),
        F.col("orders").cast("long"),
        F.col("customers").cast("long"),
        ratio("_gmv", "_total").alias("gmv_share"),
        ratio("_gmv", "orders", 2).alias("aov"),
    )


def top_regions(valid: DataFrame, top_n: int = 10) -> DataFrame:
    regions = region_sales(valid)
    w = Window.orderBy(F.col("gmv").desc(), F.col("province").asc())
    top = regions.orderBy(F.col("gmv").desc(), F.col("province").asc()).limit(top_n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *regions.columns)


def _refund_aggs() -> list[Column]:
    refunded = F.col("status") == config.REFUNDED
    return [
        F.count("order_id").alias("orders"),
        F.count_if(refunded).alias("refund_orders"),
        dsum(F.when(refunded, F.abs("amount"))).alias("_refund"),
    ]


def _refund_out(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys,
        F.col("orders").cast("long"),
        F.col("refund_orders").cast("long"),
        ratio("refund_orders", "orders").alias("refund_rate"),
        money_out("_refund").alias("refund_amount"),
    )


def refund_totals(cleaned: DataFrame) -> DataFrame:
    return _refund_out(cleaned.agg(*_refund_aggs()))


def refund_by_channel(cleaned: DataFrame) -> DataFrame:
    return _refund_out(cleaned.groupBy("channel").agg(*_refund_aggs()), "channel")


def refund_reasons(cleaned: DataFrame) -> DataFrame:
    rows = cleaned.filter((F.col("status") == config.REFUNDED) & F.col("refund_reason").isNotNull())
    g = rows.groupBy("refund_reason").agg(F.count(F.lit(1)).alias("orders"))
    t = g.agg(F.sum("orders").alias("_all"))
    return with_total(g, t).select(
        "refund_reason", F.col("orders").cast("long"), ratio("orders", "_all").alias("share"),
    )


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_W = f"WITH {cleaned_detail_cte()}"
_TOTAL = "(SELECT coalesce(sum(amount), 0) FROM valid)"

KPI_SQL = f"""{_W}
SELECT {money_out_sql('coalesce(sum(amount), 0)')} AS gmv, count(order_id) AS orders,
  {ratio_sql('coalesce(sum(amount), 0)', 'count(order_id)', 2)} AS aov,
  {money_out_sql('coalesce(sum(quantity), 0)')} AS quantity,
  count(DISTINCT CASE WHEN user_id <> '{config.UNKNOWN}' THEN user_id END) AS customers,
  {ratio_sql('coalesce(sum(quantity), 0)', 'count(order_id)', 2)} AS items_per_order
FROM valid"""

CHANNEL_SALES_SQL = f"""{_W}
SELECT channel, CAST(sum(amount) AS DOUBLE) AS gmv, count(order_id) AS orders,
  CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS quantity,
  CAST(sum(amount) AS DOUBLE) / count(order_id) AS aov,
  CAST(sum(amount) AS DOUBLE) / nullif(CAST({_TOTAL} AS DOUBLE), 0) AS share
FROM valid GROUP BY channel"""

MONTHLY_SALES_SQL = f"""{_W}
SELECT strftime(order_ts, '%Y-%m') AS month, CAST(sum(amount) AS DOUBLE) AS gmv,
  count(order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS quantity,
  CAST(sum(amount) AS DOUBLE) / count(order_id) AS aov
FROM valid WHERE order_ts IS NOT NULL GROUP BY 1"""

_PRODUCT_CTE = f"""{_W},
keyed AS (SELECT *, {product_key_sql('product_name')} AS product_key FROM valid),
names AS (SELECT product_key, product_name, count(*) AS n FROM keyed GROUP BY ALL),
best AS (SELECT product_key, arg_min(product_name, (-n, product_name)) AS product_name FROM names GROUP BY 1),
products AS (
  SELECT k.product_key, b.product_name, sum(amount) AS gmv_dec, count(order_id) AS orders,
    coalesce(sum(quantity), 0) AS qty
  FROM keyed k JOIN best b USING (product_key) GROUP BY k.product_key, b.product_name
)"""

PRODUCT_SALES_SQL = f"""{_PRODUCT_CTE}
SELECT product_key, product_name, CAST(gmv_dec AS DOUBLE) AS gmv, orders,
  CAST(qty AS DOUBLE) AS quantity,
  CAST(gmv_dec AS DOUBLE) / nullif(CAST({_TOTAL} AS DOUBLE), 0) AS gmv_share
FROM products"""

PRODUCT_PARETO_SQL = f"""{_PRODUCT_CTE},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY gmv_dec DESC, product_key) AS rank,
    sum(gmv_dec) OVER (ORDER BY gmv_dec DESC, product_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM products
)
SELECT CAST(rank AS INTEGER) AS rank, product_key, product_name, CAST(gmv_dec AS DOUBLE) AS gmv,
  CAST(gmv_dec AS DOUBLE) / nullif(CAST({_TOTAL} AS DOUBLE), 0) AS gmv_share,
  CAST(cum AS DOUBLE) / nullif(CAST({_TOTAL} AS DOUBLE), 0) AS cumulative_share
FROM ranked WHERE rank <= {config.PARETO_TOP_N}"""

CATEGORY_SALES_SQL = f"""{_W},
g AS (SELECT category, sum(amount) AS gmv_dec, count(order_id) AS orders, coalesce(sum(quantity), 0) AS qty
      FROM valid GROUP BY category)
SELECT category, {money_out_sql('gmv_dec')} AS gmv, orders, CAST(qty AS DOUBLE) AS quantity,
  {ratio_sql('gmv_dec', 'orders', 2)} AS aov, {ratio_sql('gmv_dec', _TOTAL)} AS gmv_share
FROM g WHERE EXISTS (SELECT 1 FROM g WHERE category <> '{config.UNKNOWN}')"""

REGION_SALES_CTE = f"""{_W},
g AS (SELECT province, sum(amount) AS gmv_dec, count(order_id) AS orders, count(DISTINCT user_id) AS customers
      FROM valid GROUP BY province),
region_sales AS (
  SELECT province, {money_out_sql('gmv_dec')} AS gmv, orders, customers,
    {ratio_sql('gmv_dec', _TOTAL)} AS gmv_share, {ratio_sql('gmv_dec', 'orders', 2)} AS aov
  FROM g WHERE EXISTS (SELECT 1 FROM g WHERE province <> '{config.UNKNOWN}')
)"""

REGION_SALES_SQL = f"{REGION_SALES_CTE} SELECT * FROM region_sales"

TOP_REGIONS_SQL = f"""{REGION_SALES_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gmv DESC, province) AS INTEGER) AS rank, * FROM region_sales
) WHERE rank <= 10"""

_REFUND_SELECT = f"""count(order_id) AS orders, count(*) FILTER (WHERE status = '{config.REFUNDED}') AS refund_orders,
  {ratio_sql("count(*) FILTER (WHERE status = '" + config.REFUNDED + "')", 'count(order_id)')} AS refund_rate,
  {money_out_sql("coalesce(sum(abs(amount)) FILTER (WHERE status = '" + config.REFUNDED + "'), 0)")} AS refund_amount"""

REFUND_TOTALS_SQL = f"{_W} SELECT {_REFUND_SELECT} FROM cleaned"

REFUND_BY_CHANNEL_SQL = f"{_W} SELECT channel, {_REFUND_SELECT} FROM cleaned GROUP BY channel"

REFUND_REASONS_SQL = f"""{_W},
r AS (SELECT refund_reason, count(*) AS orders FROM cleaned
      WHERE status = '{config.REFUNDED}' AND refund_reason IS NOT NULL GROUP BY 1)
SELECT refund_reason, orders, {ratio_sql('orders', '(SELECT sum(orders) FROM r)')} AS share FROM r"""
