"""Order-level platform exports: one row per order, no products or users.

Cleaning trims every cell, turns blanks into nulls, parses money and times and
keeps the first row of each order number in file order. The results are
order, payment and refund totals per day and region, the order-to-payment lag
and six reconciliation checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import hours_between, hours_between_sql, money_out, money_out_sql, ratio, ratio_sql
from ..functions.parsing import (
    blank_to_null, blank_to_null_sql, money, money_sql, parse_timestamp, parse_timestamp_sql,
)
from ..session import checkpoint
from .cleaning import keep_first
from .ranking import global_rank
from .sales import dsum

EXPORT_COLUMNS = ("order_id", "line_no", "order_amount", "paid_amount", "order_ts", "province",
                  "paid_ts", "refund_amount")
_MONEY = ("order_amount", "paid_amount", "refund_amount")


def _optional(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def clean_export_orders(raw: DataFrame) -> DataFrame:
    trimmed = raw.select(
        F.col("line_no"),
        blank_to_null("order_no").alias("order_id"),
        *[blank_to_null(_optional(raw, c)).alias(c) for c in _MONEY],
        blank_to_null("created_at").alias("_created"),
        blank_to_null(_optional(raw, "paid_at")).alias("_paid"),
        blank_to_null(_optional(raw, "province")).alias("province"),
    )
    typed = trimmed.select(
        "order_id", "line_no",
        money("order_amount").alias("order_amount"),
        money("paid_amount").alias("paid_amount"),
        parse_timestamp("_created", stripped=True).alias("order_ts"),
        "province",
        parse_timestamp("_paid", stripped=True).alias("paid_ts"),
        money("refund_amount").alias("refund_amount"),
    )
    return keep_first(typed, "order_id")


def export_cleaning_log(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("order_no").alias("unique_raw_ids"))
    c = cleaned.agg(
        F.count(F.lit(1)).alias("rows_after_dedup"),
        F.count_if(F.col("order_id").isNull()).alias("null_ids"),
        F.count_if(F.col("order_ts").isNull()).alias("null_order_ts"),
        F.count_if(F.col("paid_ts").isNull()).alias("null_paid_ts"),
        *[F.count_if(F.col(m).isNull()).alias(f"null_{m}") for m in _MONEY],
        *[dsum(m).alias(f"_{m}") for m in _MONEY],
    )
    return r.crossJoin(c).select(
        F.col("raw_rows").cast("long"), F.col("unique_raw_ids").cast("long"),
        (F.col("raw_rows") - F.col("rows_after_dedup")).cast("long").alias("duplicates_removed"),
        F.col("rows_after_dedup").cast("long"),
        *[F.col(n).cast("long") for n in ("null_ids", "null_order_ts", "null_paid_ts")],
        *[F.col(f"null_{m}").cast("long") for m in _MONEY],
        *[money_out(f"_{m}").alias(f"{m}_total") for m in _MONEY],
    )


def export_kpi(cleaned: DataFrame) -> DataFrame:
    row = cleaned.agg(
        F.count("order_id").alias("orders"),
        dsum("order_amount").alias("_order"),
        dsum("paid_amount").alias("_paid"),
        F.count_if(F.col("paid_ts").isNotNull()).alias("payment_time_orders"),
        F.count_if(F.col("paid_amount") > 0).alias("positive_paid_orders"),
        F.count_if(F.col("refund_amount") > 0).alias("_refund_orders"),
        dsum("refund_amount").alias("_refund"),
        F.count("refund_amount").alias("_has_refund"),
        F.min(F.to_date("order_ts")).alias("first_day"),
        F.max(F.to_date("order_ts")).alias("last_day"),
    )
    has_refund = F.col("_has_refund") > 0
    return row.select(
        F.col("orders").cast("long"),
        money_out("_order").alias("order_amount"),
        money_out("_paid").alias("paid_amount"),
        F.col("payment_time_orders").cast("long"),
        ratio("payment_time_orders", "orders").alias("payment_time_rate"),
        F.col("positive_paid_orders").cast("long"),
        ratio("positive_paid_orders", "orders").alias("positive_paid_rate"),
        ratio("_paid", "positive_paid_orders", 2).alias("paid_aov"),
        F.when(has_refund, F.col("_refund_orders")).cast("long").alias("refund_orders"),
        F.when(has_refund, money_out("_refund")).alias("refund_amount"),
        F.when(has_refund, ratio("_refund", "_order")).alias("refund_ratio"),
        "first_day", "last_day",
    )


def export_daily(cleaned: DataFrame) -> DataFrame:
    dated = cleaned.filter(F.col("order_ts").isNotNull())
    g = dated.groupBy(F.to_date("order_ts").alias("day")).agg(
        F.count("order_id").alias("orders"),
        *[dsum(m).alias(f"_{m}") for m in _MONEY],
        F.count_if(F.col("paid_ts").isNotNull()).alias("payment_time_orders"),
        F.count_if(F.col("paid_amount") > 0).alias("positive_paid_orders"),
    )
    return g.select(
        "day", F.col("orders").cast("long"), *[money_out(f"_{m}").alias(m) for m in _MONEY],
        F.col("payment_time_orders").cast("long"), F.col("positive_paid_orders").cast("long"),
    )


def export_region(cleaned: DataFrame) -> DataFrame:
    g = cleaned.filter(F.col("province").isNotNull()).groupBy("province").agg(
        F.count("order_id").alias("orders"), *[dsum(m).alias(f"_{m}") for m in _MONEY])
    return g.select("province", F.col("orders").cast("long"), *[money_out(f"_{m}").alias(m) for m in _MONEY])


def top_export_regions(cleaned: DataFrame, top_n: int = 15) -> DataFrame:
    regions = export_region(cleaned)
    order = [F.col("paid_amount").desc(), F.col("orders").desc(), F.col("province").asc()]
    top = regions.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *regions.columns)


def _lags(cleaned: DataFrame) -> DataFrame:
    both = cleaned.filter(F.col("order_ts").isNotNull() & F.col("paid_ts").isNotNull())
    return both.select("line_no", hours_between("order_ts", "paid_ts").alias("lag"))


def _counts(lags: DataFrame) -> DataFrame:
    return lags.agg(
        F.count(F.lit(1)).cast("long").alias("orders_with_both"),
        F.count_if(F.col("lag") < 0).cast("long").alias("negative_lags"),
    )


def exact_quantiles(values: DataFrame, value: str, tie: str, qs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles (position q × (n − 1)) as one row.

    The values are ranked with the distributed ``global_rank``; only the two
    order statistics around each position are kept, so no task holds more
    than its own partition.
    """
    values = checkpoint(values)
    ranked = global_rank(values, [F.col(value).asc(), F.col(tie).asc()], "_rank")
    n = values.agg(F.count(F.lit(1)).alias("_n"))
    cols = []
    for name, q in qs.items():
        pos = (F.col("_n") - 1) * F.lit(q)
        lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
        frac = pos - F.floor(pos)
        v_lo = F.max(F.when(F.col("_rank") == lo, F.col(value)))
        v_hi = F.max(F.when(F.col("_rank") == hi, F.col(value)))
        cols.append((v_lo + (v_hi - v_lo) * F.max(frac)).alias(name))
    picked = ranked.crossJoin(F.broadcast(n)).agg(*cols)
    return picked


def payment_lag(cleaned: DataFrame) -> DataFrame:
    lags = _lags(cleaned)
    q = exact_quantiles(lags.filter(F.col("lag") >= 0), "lag", "line_no", {"_median": 0.5, "_p90": 0.9})
    return _counts(lags).crossJoin(q).select(
        "orders_with_both", "negative_lags",
        F.bround("_median", 2).alias("median_hours"), F.bround("_p90", 2).alias("p90_hours"))


def approx_payment_lag(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and p90 from ``percentile_approx`` (rank error about n / accuracy)."""
    lags = _lags(cleaned)
    q = lags.filter(F.col("lag") >= 0).agg(
        F.percentile_approx("lag", [0.5, 0.9], accuracy).alias("_q"))
    return _counts(lags).crossJoin(q).select(
        "orders_with_both", "negative_lags",
        F.bround(F.col("_q")[0], 2).alias("median_hours"), F.bround(F.col("_q")[1], 2).alias("p90_hours"))


def check_export(cleaned: DataFrame) -> DataFrame:
    """Six checks: unique ids, and daily and regional totals against the cleaned rows."""
    kpi = export_kpi(cleaned).select(F.col("orders").alias("_kpi_orders"))
    daily = export_daily(cleaned).agg(
        F.sum("orders").alias("_d_orders"), F.sum("payment_time_orders").alias("_d_pay"),
        F.sum("order_amount").alias("_d_order_amt"), F.sum("paid_amount").alias("_d_paid_amt"))
    region = export_region(cleaned).agg(F.count(F.lit(1)).alias("_r_rows"), F.sum("orders").alias("_r_orders"))
    dated = F.col("order_ts").isNotNull()
    base = cleaned.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(dated, F.col("order_id"))).alias("_dated_ids"),
        F.count_if(dated & F.col("paid_ts").isNotNull()).alias("_dated_pay"),
        dsum(F.when(dated, F.col("order_amount"))).alias("_dated_order_amt"),
        dsum(F.when(dated, F.col("paid_amount"))).alias("_dated_paid_amt"),
        F.count(F.when(F.col("province").isNotNull(), F.col("order_id"))).alias("_region_ids"),
    )
    row = kpi.crossJoin(daily).crossJoin(region).crossJoin(base)

    def close(a: str, b: str) -> Column:
        return F.abs(F.coalesce(F.col(a), F.lit(0.0)) - money_out(b)) < 0.011

    checks = [
        ("unique_order_ids", F.col("_kpi_orders") == F.col("_rows")),
        ("daily_orders", F.coalesce(F.col("_d_orders"), F.lit(0)) == F.col("_dated_ids")),
        ("daily_payment_times", F.coalesce(F.col("_d_pay"), F.lit(0)) == F.col("_dated_pay")),
        ("daily_order_amount", close("_d_order_amt", "_dated_order_amt")),
        ("daily_paid_amount", close("_d_paid_amt", "_dated_paid_amt")),
        ("region_orders", F.when(F.col("_r_rows") > 0, F.col("_r_orders") == F.col("_region_ids"))),
    ]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), cond.alias("passed")) for name, cond in checks
    ])).alias("c")).select("c.check", "c.passed")


# --- Reference SQL (DuckDB) ----------------------------------------------------------

EXPORT_CTE = f"""
export_trimmed AS (
  SELECT line_no, {blank_to_null_sql('order_no')} AS order_id,
    {', '.join(f"{blank_to_null_sql(m)} AS {m}" for m in _MONEY)},
    {blank_to_null_sql('created_at')} AS created, {blank_to_null_sql('paid_at')} AS paid,
    {blank_to_null_sql('province')} AS province
  FROM platform_exports
),
export_clean AS (
  SELECT order_id, line_no, {money_sql('order_amount')} AS order_amount, {money_sql('paid_amount')} AS paid_amount,
    {parse_timestamp_sql('created')} AS order_ts, province, {parse_timestamp_sql('paid')} AS paid_ts,
    {money_sql('refund_amount')} AS refund_amount
  FROM export_trimmed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
)"""

CLEAN_EXPORT_ORDERS_SQL = f"WITH {EXPORT_CTE} SELECT * FROM export_clean"

EXPORT_CLEANING_LOG_SQL = f"""WITH {EXPORT_CTE}
SELECT r.raw_rows, r.unique_raw_ids, r.raw_rows - c.rows_after_dedup AS duplicates_removed, c.* FROM
  (SELECT count(*) AS raw_rows, count(DISTINCT order_no) AS unique_raw_ids FROM platform_exports) r,
  (SELECT count(*) AS rows_after_dedup, count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
     count(*) FILTER (WHERE order_ts IS NULL) AS null_order_ts, count(*) FILTER (WHERE paid_ts IS NULL) AS null_paid_ts,
     {', '.join(f"count(*) FILTER (WHERE {m} IS NULL) AS null_{m}" for m in _MONEY)},
     {', '.join(f"{money_out_sql(f'coalesce(sum({m}), 0)')} AS {m}_total" for m in _MONEY)}
   FROM export_clean) c"""

EXPORT_KPI_SQL = f"""WITH {EXPORT_CTE},
k AS (
  SELECT count(order_id) AS orders, coalesce(sum(order_amount), 0) AS o, coalesce(sum(paid_amount), 0) AS p,
    count(*) FILTER (WHERE paid_ts IS NOT NULL) AS pto, count(*) FILTER (WHERE paid_amount > 0) AS ppo,
    count(*) FILTER (WHERE refund_amount > 0) AS ro, coalesce(sum(refund_amount), 0) AS r,
    count(refund_amount) AS has_r, min(CAST(order_ts AS DATE)) AS first_day, max(CAST(order_ts AS DATE)) AS last_day
  FROM export_clean
)
SELECT orders, {money_out_sql('o')} AS order_amount, {money_out_sql('p')} AS paid_amount,
  pto AS payment_time_orders, {ratio_sql('pto', 'orders')} AS payment_time_rate,
  ppo AS positive_paid_orders, {ratio_sql('ppo', 'orders')} AS positive_paid_rate,
  {ratio_sql('p', 'ppo', 2)} AS paid_aov,
  CASE WHEN has_r > 0 THEN ro END AS refund_orders,
  CASE WHEN has_r > 0 THEN {money_out_sql('r')} END AS refund_amount,
  CASE WHEN has_r > 0 THEN {ratio_sql('r', 'o')} END AS refund_ratio,
  first_day, last_day
FROM k"""

EXPORT_DAILY_CTE = f"""WITH {EXPORT_CTE},
export_daily AS (
  SELECT CAST(order_ts AS DATE) AS day, count(order_id) AS orders,
    {', '.join(f"{money_out_sql(f'coalesce(sum({m}), 0)')} AS {m}" for m in _MONEY)},
    count(*) FILTER (WHERE paid_ts IS NOT NULL) AS payment_time_orders,
    count(*) FILTER (WHERE paid_amount > 0) AS positive_paid_orders
  FROM export_clean WHERE order_ts IS NOT NULL GROUP BY 1
),
export_region AS (
  SELECT province, count(order_id) AS orders,
    {', '.join(f"{money_out_sql(f'coalesce(sum({m}), 0)')} AS {m}" for m in _MONEY)}
  FROM export_clean WHERE province IS NOT NULL GROUP BY 1
)"""

EXPORT_DAILY_SQL = f"{EXPORT_DAILY_CTE} SELECT * FROM export_daily"
EXPORT_REGION_SQL = f"{EXPORT_DAILY_CTE} SELECT * FROM export_region"

TOP_EXPORT_REGIONS_SQL = f"""{EXPORT_DAILY_CTE}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY paid_amount DESC, orders DESC, province) AS INTEGER) AS rank, *
FROM export_region) WHERE rank <= 15"""

PAYMENT_LAG_SQL = f"""WITH {EXPORT_CTE},
l AS (SELECT {hours_between_sql('order_ts', 'paid_ts')} AS lag FROM export_clean
      WHERE order_ts IS NOT NULL AND paid_ts IS NOT NULL)
SELECT count(*) AS orders_with_both, count(*) FILTER (WHERE lag < 0) AS negative_lags,
  round_even(quantile_cont(lag, 0.5) FILTER (WHERE lag >= 0), 2) AS median_hours,
  round_even(quantile_cont(lag, 0.9) FILTER (WHERE lag >= 0), 2) AS p90_hours
FROM l"""

CHECK_EXPORT_SQL = f"""{EXPORT_DAILY_CTE},
k AS (SELECT count(order_id) AS orders, count(*) AS rows FROM export_clean),
d AS (SELECT sum(orders) AS o, sum(payment_time_orders) AS p, sum(order_amount) AS oa, sum(paid_amount) AS pa FROM export_daily),
b AS (SELECT count(order_id) FILTER (WHERE order_ts IS NOT NULL) AS ids,
        count(*) FILTER (WHERE order_ts IS NOT NULL AND paid_ts IS NOT NULL) AS pay,
        {money_out_sql('coalesce(sum(order_amount) FILTER (WHERE order_ts IS NOT NULL), 0)')} AS oa,
        {money_out_sql('coalesce(sum(paid_amount) FILTER (WHERE order_ts IS NOT NULL), 0)')} AS pa,
        count(order_id) FILTER (WHERE province IS NOT NULL) AS rids FROM export_clean),
r AS (SELECT count(*) AS n, sum(orders) AS o FROM export_region)
SELECT 'unique_order_ids' AS "check", k.orders = k.rows AS passed FROM k
UNION ALL SELECT 'daily_orders', coalesce(d.o, 0) = b.ids FROM d, b
UNION ALL SELECT 'daily_payment_times', coalesce(d.p, 0) = b.pay FROM d, b
UNION ALL SELECT 'daily_order_amount', abs(coalesce(d.oa, 0) - b.oa) < 0.011 FROM d, b
UNION ALL SELECT 'daily_paid_amount', abs(coalesce(d.pa, 0) - b.pa) < 0.011 FROM d, b
UNION ALL SELECT 'region_orders', CASE WHEN r.n > 0 THEN r.o = b.rids END FROM r, b"""
