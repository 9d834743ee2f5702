"""Fulfilment: shipping and delivery lags against their promises.

Every cleaned row counts, whatever its status. A row is shipped when it has an
order and a ship time, delivered when it has a ship and a delivery time. Lags
are whole days, floored, and may be negative. A row is late (overdue) when its
lag is strictly greater than its promise; a null promise is never late but
stays in the denominator. All results are empty when no row has a ship time.
Each result is one conditional aggregation over the cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.metrics import floor_days, floor_days_sql, ratio, ratio_sql
from ..session import checkpoint
from .cleaning import cleaned_detail_cte


def with_lags(cleaned: DataFrame) -> DataFrame:
    shipped = F.col("order_ts").isNotNull() & F.col("shipped_ts").isNotNull()
    delivered = F.col("shipped_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    ship_lag = F.when(shipped, floor_days("order_ts", "shipped_ts"))
    delivery_lag = F.when(delivered, floor_days("shipped_ts", "delivered_ts"))
    return cleaned.select(
        "order_id", "order_ts", "carrier",
        shipped.alias("_shipped"), delivered.alias("_delivered"),
        ship_lag.alias("ship_lag"), delivery_lag.alias("delivery_lag"),
        F.coalesce(ship_lag > F.col("ship_sla_days"), F.lit(False)).alias("_late"),
        F.coalesce(delivery_lag > F.col("delivery_sla_days"), F.lit(False)).alias("_overdue"),
        F.col("shipped_ts").isNotNull().alias("_has_ship_time"),
    )


def _available() -> Column:
    """Whether any row has a ship time; without one there are no results."""
    return F.coalesce(F.bool_or("_has_ship_time"), F.lit(False)).alias("_available")


def _fulfilment_aggs() -> list[Column]:
    return [
        F.count_if("_shipped").alias("shipped_orders"),
        F.count_if("_late").alias("late_orders"),
        F.sum("ship_lag").alias("_ship_lag_sum"),
        F.count_if("_delivered").alias("delivered_orders"),
        F.count_if("_overdue").alias("overdue_orders"),
        F.sum("delivery_lag").alias("_delivery_lag_sum"),
    ]


def ship_lag_stats(cleaned: DataFrame) -> DataFrame:
    lags = with_lags(cleaned)
    row = lags.agg(
        F.count("ship_lag").alias("count"),
        F.sum("ship_lag").alias("_sum"),
        F.percentile("ship_lag", F.lit(0.5)).alias("_median"),
        F.percentile("ship_lag", F.lit(0.9)).alias("_p90"),
        F.max("ship_lag").alias("max"), _available(),
    )
    return row.filter("_available").select(
        F.col("count").cast("long"),
        ratio("_sum", "count", 2).alias("mean"),
        F.bround("_median", 2).alias("median"),
        F.bround("_p90", 2).alias("p90"),
        F.col("max").cast("long"),
    )


def ship_lag_histogram(cleaned: DataFrame) -> DataFrame:
    lags = with_lags(cleaned)
    shipped = lags.filter("_shipped")
    g = checkpoint(shipped.groupBy(F.col("ship_lag").alias("days")).agg(F.count(F.lit(1)).alias("orders")))
    t = g.agg(F.sum("orders").alias("_all"))
    return g.crossJoin(F.broadcast(t)).select(
        F.col("days").cast("long"), F.col("orders").cast("long"), ratio("orders", "_all").alias("share"))


def late_shipments(cleaned: DataFrame, line: float = config.LATE_RATE_LINE) -> DataFrame:
    lags = with_lags(cleaned)
    rate = ratio("late_orders", "shipped_orders")
    return lags.agg(*_fulfilment_aggs(), _available()).filter("_available").select(
        F.col("shipped_orders").cast("long"), F.col("late_orders").cast("long"),
        rate.alias("late_rate"), F.coalesce(rate > line, F.lit(False)).alias("above_threshold"),
    )


def overdue_deliveries(cleaned: DataFrame) -> DataFrame:
    lags = with_lags(cleaned)
    return lags.agg(*_fulfilment_aggs(), _available()).filter("_available").select(
        F.col("delivered_orders").cast("long"),
        ratio("_delivery_lag_sum", "delivered_orders", 2).alias("mean_lag"),
        F.col("overdue_orders").cast("long"),
        ratio("overdue_orders", "delivered_orders").alias("overdue_rate"),
    )


def carrier_performance(cleaned: DataFrame) -> DataFrame:
    lags = with_lags(cleaned).filter(F.col("carrier") != config.UNKNOWN)
    g = lags.groupBy("carrier").agg(*_fulfilment_aggs()).filter(F.col("shipped_orders") > 0)
    return g.select(
        "carrier", F.col("shipped_orders").cast("long").alias("orders"),
        ratio("_ship_lag_sum", "shipped_orders", 2).alias("mean_ship_lag"),
        F.col("late_orders").cast("long"),
        ratio("late_orders", "shipped_orders").alias("late_rate"),
        F.col("delivered_orders").cast("long"),
        ratio("_delivery_lag_sum", "delivered_orders", 2).alias("mean_delivery_lag"),
        ratio("overdue_orders", "delivered_orders").alias("overdue_rate"),
    )


def fulfilment_monthly(cleaned: DataFrame) -> DataFrame:
    lags = with_lags(cleaned)
    dated = lags.filter(F.col("order_ts").isNotNull() & (F.col("_shipped") | F.col("_delivered")))
    g = dated.groupBy(F.date_format("order_ts", "yyyy-MM").alias("month")).agg(*_fulfilment_aggs())
    return g.select(
        "month", F.col("shipped_orders").cast("long"),
        ratio("late_orders", "shipped_orders").alias("late_rate"),
        F.col("delivered_orders").cast("long"),
        ratio("overdue_orders", "delivered_orders").alias("overdue_rate"),
        (F.col("shipped_orders") < config.SMALL_SAMPLE_SHIPPED).alias("small_sample"),
    )


def fulfilment_funnel(cleaned: DataFrame) -> DataFrame:
    lags = with_lags(cleaned)
    row = lags.agg(
        F.count("order_id").alias("p"),
        F.count(F.when(F.col("_shipped"), F.col("order_id"))).alias("s"),
        F.count(F.when(F.col("_delivered"), F.col("order_id"))).alias("d"), _available(),
    ).filter("_available")
    (s1, l1), (s2, l2), (s3, l3) = config.FULFILMENT_STAGES
    long = row.selectExpr(
        "p >= s AND s >= d AS monotonic",
        f"stack(3, {s1}, '{l1}', p, {s2}, '{l2}', s, {s3}, '{l3}', d) AS (step, stage, orders)")
    return long.select(F.col("step").cast("int"), "stage", F.col("orders").cast("long"), "monotonic")


# --- Reference SQL (DuckDB) ----------------------------------------------------------

LAGS_CTE = f"""WITH {cleaned_detail_cte()},
lags0 AS (
  SELECT *, order_ts IS NOT NULL AND shipped_ts IS NOT NULL AS shipped,
    shipped_ts IS NOT NULL AND delivered_ts IS NOT NULL AS delivered FROM cleaned
),
lags1 AS (
  SELECT *, CASE WHEN shipped THEN {floor_days_sql('order_ts', 'shipped_ts')} END AS ship_lag,
    CASE WHEN delivered THEN {floor_days_sql('shipped_ts', 'delivered_ts')} END AS delivery_lag FROM lags0
),
lags AS (
  SELECT *, coalesce(ship_lag > ship_sla_days, false) AS late,
    coalesce(delivery_lag > delivery_sla_days, false) AS overdue FROM lags1
),
avail AS (SELECT bool_or(shipped_ts IS NOT NULL) AS ok FROM cleaned)"""

_GATE = "(SELECT coalesce(ok, false) FROM avail)"

SHIP_LAG_STATS_SQL = f"""{LAGS_CTE}
SELECT count(ship_lag) AS count, {ratio_sql('sum(ship_lag)', 'count(ship_lag)', 2)} AS mean,
  round_even(quantile_cont(ship_lag, 0.5), 2) AS median, round_even(quantile_cont(ship_lag, 0.9), 2) AS p90,
  max(ship_lag) AS max
FROM lags HAVING {_GATE}"""

SHIP_LAG_HISTOGRAM_SQL = f"""{LAGS_CTE},
h AS (SELECT ship_lag AS days, count(*) AS orders FROM lags WHERE shipped GROUP BY 1)
SELECT days, orders, {ratio_sql('orders', '(SELECT sum(orders) FROM h)')} AS share FROM h WHERE {_GATE}"""

_LATE_RATE = ratio_sql("count(*) FILTER (WHERE late)", "count(*) FILTER (WHERE shipped)")

LATE_SHIPMENTS_SQL = f"""{LAGS_CTE}
SELECT count(*) FILTER (WHERE shipped) AS shipped_orders, count(*) FILTER (WHERE late) AS late_orders,
  {_LATE_RATE} AS late_rate, coalesce({_LATE_RATE} > 0.04, false) AS above_threshold
FROM lags HAVING {_GATE}"""

OVERDUE_DELIVERIES_SQL = f"""{LAGS_CTE}
SELECT count(*) FILTER (WHERE delivered) AS delivered_orders,
  {ratio_sql('sum(delivery_lag)', 'count(*) FILTER (WHERE delivered)', 2)} AS mean_lag,
  count(*) FILTER (WHERE overdue) AS overdue_orders,
  {ratio_sql('count(*) FILTER (WHERE overdue)', 'count(*) FILTER (WHERE delivered)')} AS overdue_rate
FROM lags HAVING {_GATE}"""

CARRIER_PERFORMANCE_SQL = f"""{LAGS_CTE}
SELECT carrier, count(*) FILTER (WHERE shipped) AS orders,
  {ratio_sql('sum(ship_lag)', 'count(*) FILTER (WHERE shipped)', 2)} AS mean_ship_lag,
  count(*) FILTER (WHERE late) AS late_orders, {_LATE_RATE} AS late_rate,
  count(*) FILTER (WHERE delivered) AS delivered_orders,
  {ratio_sql('sum(delivery_lag)', 'count(*) FILTER (WHERE delivered)', 2)} AS mean_delivery_lag,
  {ratio_sql('count(*) FILTER (WHERE overdue)', 'count(*) FILTER (WHERE delivered)')} AS overdue_rate
FROM lags WHERE carrier <> '{config.UNKNOWN}' AND {_GATE}
GROUP BY carrier HAVING count(*) FILTER (WHERE shipped) > 0"""

FULFILMENT_MONTHLY_CTE = f"""{LAGS_CTE},
fulfilment_monthly AS (
  SELECT strftime(order_ts, '%Y-%m') AS month, count(*) FILTER (WHERE shipped) AS shipped_orders,
    {_LATE_RATE} AS late_rate, count(*) FILTER (WHERE delivered) AS delivered_orders,
    {ratio_sql('count(*) FILTER (WHERE overdue)', 'count(*) FILTER (WHERE delivered)')} AS overdue_rate,
    count(*) FILTER (WHERE shipped) < 5 AS small_sample
  FROM lags WHERE order_ts IS NOT NULL AND (shipped OR delivered) AND {_GATE} GROUP BY 1
)"""

FULFILMENT_MONTHLY_SQL = f"{FULFILMENT_MONTHLY_CTE} SELECT * FROM fulfilment_monthly"

FULFILMENT_FUNNEL_CTE = f"""{LAGS_CTE},
c AS (SELECT count(order_id) AS p, count(order_id) FILTER (WHERE shipped) AS s,
      count(order_id) FILTER (WHERE delivered) AS d FROM lags),
fulfilment_funnel AS (
  SELECT CAST(step AS INTEGER) AS step, stage, orders, (SELECT p >= s AND s >= d FROM c) AS monotonic FROM (
    SELECT 1 AS step, '下单' AS stage, p AS orders FROM c UNION ALL
    SELECT 2, '发货', s FROM c UNION ALL SELECT 3, '签收', d FROM c
  ) WHERE {_GATE}
)"""

FULFILMENT_FUNNEL_SQL = f"{FULFILMENT_FUNNEL_CTE} SELECT * FROM fulfilment_funnel"
