"""Traffic funnel: cleaned daily channel counts, funnel totals, rates and the
comparison of traffic orders with the order files.

The traffic table has one row per day and channel, so it stays small; order
rows are always aggregated to one row per channel (or day and channel) before
they are joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.metrics import money_out, money_out_sql, ratio, ratio_sql
from ..functions.parsing import parse_timestamp, parse_timestamp_sql, whole_number, whole_number_sql
from ..session import checkpoint
from .cleaning import cleaned_detail_cte, keep_first
from .sales import dsum

COUNTS = ("impressions", "visitors", "carts", "orders")


def traffic_ingest(raw: DataFrame) -> DataFrame:
    """Typed counts (0 when unreadable), unknown channel filled, undated rows dropped."""
    typed = raw.select(
        F.to_date(parse_timestamp("day")).alias("day"),
        F.coalesce(F.col("channel"), F.lit(config.UNKNOWN)).alias("channel"),
        *[F.coalesce(whole_number(c), F.lit(0)).cast("long").alias(c) for c in COUNTS],
    )
    return typed.filter(F.col("day").isNotNull())


def _sums(df: DataFrame, *keys) -> DataFrame:
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def traffic_funnel(traffic: DataFrame) -> DataFrame:
    """Four stage totals with their share of impressions; empty without traffic rows."""
    totals = _sums(traffic).crossJoin(traffic.agg(F.count(F.lit(1)).alias("_rows"))).filter(F.col("_rows") > 0)
    pairs = ", ".join(f"{step}, '{label}', {col}" for step, label, col in config.FUNNEL_STAGES)
    long = totals.selectExpr("impressions AS _imp", f"stack(4, {pairs}) AS (step, stage, count)")
    return long.select(F.col("step").cast("int"), "stage", F.col("count").cast("long"),
                       ratio("count", "_imp").alias("share"))


def traffic_rates(traffic: DataFrame) -> DataFrame:
    t = _sums(traffic)
    return t.select(
        ratio("visitors", "impressions").alias("visit_rate"),
        ratio("carts", "visitors").alias("cart_rate"),
        ratio("orders", "visitors").alias("conversion"),
        ratio("orders", "impressions").alias("end_to_end"),
    )


def traffic_monthly(traffic: DataFrame) -> DataFrame:
    g = _sums(traffic, F.date_format("day", "yyyy-MM").alias("month"))
    return g.select("month", *COUNTS, ratio("orders", "visitors").alias("conversion"))


def channel_traffic(traffic: DataFrame, valid: DataFrame) -> DataFrame:
    """Per traffic channel: funnel sums, valid GMV and shares, gap and rates."""
    t = _sums(traffic, "channel")
    gmv = checkpoint(valid.groupBy("channel").agg(dsum("amount").alias("_gmv")))
    totals = (gmv.agg(dsum("_gmv").alias("_gmv_all"))
              .crossJoin(traffic.agg(F.coalesce(F.sum("impressions"), F.lit(0)).alias("_imp_all"))))
    joined = t.join(gmv, "channel", "left").crossJoin(F.broadcast(totals))
    g = F.coalesce(F.col("_gmv"), F.lit(0).cast("decimal(28,4)"))
    gmv_share = ratio(g, "_gmv_all")
    imp_share = ratio("impressions", "_imp_all")
    return joined.select(
        "channel", *COUNTS,
        money_out(g).alias("gmv"),
        gmv_share.alias("gmv_share"),
        imp_share.alias("impression_share"),
        F.bround(gmv_share - imp_share, 4).alias("share_gap"),
        ratio("orders", "visitors").alias("conversion"),
        ratio("carts", "visitors").alias("cart_rate"),
        ratio("visitors", "impressions").alias("visit_rate"),
    )


def channel_funnel(traffic: DataFrame, valid: DataFrame) -> DataFrame:
    """Per traffic channel: funnel sums, valid GMV and rates."""
    gmv = valid.groupBy("channel").agg(dsum("amount").alias("_gmv"))
    return _sums(traffic, "channel").join(gmv, "channel", "left").select(
        "channel", *COUNTS,
        money_out(F.coalesce("_gmv", F.lit(0).cast("decimal(28,4)"))).alias("gmv"),
        ratio("visitors", "impressions").alias("visit_rate"),
        ratio("carts", "visitors").alias("cart_rate"),
        ratio("orders", "visitors").alias("conversion"),
    )


def daily_channel_orders(raw_orders: DataFrame) -> DataFrame:
    """Deduplicated orders of any status per day and channel on a zero-filled calendar.

    The calendar spans the earliest to the latest order day (a few hundred
    days per year of data) for every distinct channel; orders are counted per
    day and channel before they are joined to it.
    """
    first = keep_first(raw_orders.select("order_id", "line_no", "order_date", "channel"), "order_id")
    dated = first.select(F.to_date(parse_timestamp("order_date")).alias("day"), "channel").filter(
        F.col("day").isNotNull() & F.col("channel").isNotNull())
    counts = dated.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("orders"))
    bounds = counts.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).filter(F.col("_lo").isNotNull())
    channels = counts.select("channel").distinct()
    # Each channel meets the one-row date bounds and expands into its own calendar.
    grid = channels.join(F.broadcast(bounds), how="inner", on=F.lit(True)).select(
        F.explode(F.sequence("_lo", "_hi")).alias("day"), "channel")
    return grid.join(counts, ["day", "channel"], "left").select(
        "day", "channel", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))


def traffic_conservation(traffic: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Traffic orders against attributable cleaned orders; absent without traffic rows."""
    t = traffic.agg(F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum("orders"), F.lit(0)).alias("traffic_orders"))
    a = cleaned.agg(F.count_if((F.col("channel") != config.UNKNOWN) & F.col("order_ts").isNotNull())
                    .alias("attributable_orders"))
    row = t.filter(F.col("_rows") > 0).crossJoin(a)
    diff = F.col("traffic_orders") - F.col("attributable_orders")
    return row.select(
        F.col("traffic_orders").cast("long"), F.col("attributable_orders").cast("long"),
        diff.cast("long").alias("difference"), (diff == 0).alias("passed"),
    )


# --- Reference SQL (DuckDB) ----------------------------------------------------------

TRAFFIC_CTE = f"""
traffic AS (
  SELECT CAST({parse_timestamp_sql('day')} AS DATE) AS day, coalesce(channel, '{config.UNKNOWN}') AS channel,
    {', '.join(f"CAST(coalesce({whole_number_sql(c)}, 0) AS BIGINT) AS {c}" for c in COUNTS)}
  FROM traffic_daily WHERE {parse_timestamp_sql('day')} IS NOT NULL
)"""

TRAFFIC_INGEST_SQL = f"WITH {TRAFFIC_CTE} SELECT * FROM traffic"

_SUMS = ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in COUNTS)

TRAFFIC_FUNNEL_SQL = f"""WITH {TRAFFIC_CTE},
t AS (SELECT {_SUMS} FROM traffic HAVING count(*) > 0)
SELECT CAST(step AS INTEGER) AS step, stage, count, {ratio_sql('count', 'impressions')} AS share FROM (
  {' UNION ALL '.join(f"SELECT {s} AS step, '{label}' AS stage, {c} AS count, impressions FROM t" for s, label, c in config.FUNNEL_STAGES)}
)"""

TRAFFIC_RATES_SQL = f"""WITH {TRAFFIC_CTE}, t AS (SELECT {_SUMS} FROM traffic)
SELECT {ratio_sql('visitors', 'impressions')} AS visit_rate, {ratio_sql('carts', 'visitors')} AS cart_rate,
  {ratio_sql('orders', 'visitors')} AS conversion, {ratio_sql('orders', 'impressions')} AS end_to_end FROM t"""

TRAFFIC_MONTHLY_SQL = f"""WITH {TRAFFIC_CTE}
SELECT strftime(day, '%Y-%m') AS month, {_SUMS}, {ratio_sql('sum(orders)', 'sum(visitors)')} AS conversion
FROM traffic GROUP BY 1"""

CHANNEL_TRAFFIC_CTE = f"""WITH {cleaned_detail_cte()},{TRAFFIC_CTE},
t AS (SELECT channel, {_SUMS} FROM traffic GROUP BY channel),
g AS (SELECT channel, sum(amount) AS gmv_dec FROM valid GROUP BY channel),
j AS (
  SELECT t.*, coalesce(g.gmv_dec, 0) AS gmv_dec,
    {ratio_sql('coalesce(g.gmv_dec, 0)', '(SELECT coalesce(sum(amount), 0) FROM valid)')} AS gmv_share,
    {ratio_sql('t.impressions', '(SELECT sum(impressions) FROM traffic)')} AS impression_share
  FROM t LEFT JOIN g USING (channel)
),
channel_traffic AS (
  SELECT channel, impressions, visitors, carts, orders, {money_out_sql('gmv_dec')} AS gmv, gmv_share,
    impression_share, round_even(gmv_share - impression_share, 4) AS share_gap,
    {ratio_sql('orders', 'visitors')} AS conversion, {ratio_sql('carts', 'visitors')} AS cart_rate,
    {ratio_sql('visitors', 'impressions')} AS visit_rate
  FROM j
)"""

CHANNEL_TRAFFIC_SQL = f"{CHANNEL_TRAFFIC_CTE} SELECT * FROM channel_traffic"

DAILY_CHANNEL_ORDERS_SQL = f"""
WITH f AS (SELECT * FROM order_rows QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1),
d AS (SELECT CAST({parse_timestamp_sql('order_date')} AS DATE) AS day, channel FROM f),
c AS (SELECT day, channel, count(*) AS orders FROM d WHERE day IS NOT NULL AND channel IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c HAVING count(*) > 0),
grid AS (SELECT day, channel FROM days CROSS JOIN (SELECT DISTINCT channel FROM c))
SELECT grid.day, grid.channel, CAST(coalesce(c.orders, 0) AS BIGINT) AS orders
FROM grid LEFT JOIN c USING (day, channel)"""

TRAFFIC_CONSERVATION_CTE = f"""WITH {cleaned_detail_cte()},{TRAFFIC_CTE},
traffic_conservation AS (
  SELECT CAST(t.o AS BIGINT) AS traffic_orders, a.n AS attributable_orders,
    CAST(t.o - a.n AS BIGINT) AS difference, t.o - a.n = 0 AS passed
  FROM (SELECT coalesce(sum(orders), 0) AS o, count(*) AS rows FROM traffic) t,
       (SELECT count(*) FILTER (WHERE channel <> '{config.UNKNOWN}' AND order_ts IS NOT NULL) AS n FROM cleaned) a
  WHERE t.rows > 0
)"""

TRAFFIC_CONSERVATION_SQL = f"{TRAFFIC_CONSERVATION_CTE} SELECT * FROM traffic_conservation"
