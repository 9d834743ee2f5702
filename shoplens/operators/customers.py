"""Customer results: totals, repeat purchase, acquisition, concentration and RFM.

Customers are known users (not the unknown label) of the valid rows. The
per-customer aggregate is a hash aggregation with partial combining, so a
heavily shared account (such as a guest login) is pre-summed in every map
task. Ranks over customers (RFM tiers, the top tenth by spend) use the
distributed ``global_rank``; they never sort all customers in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.metrics import floor_days, floor_days_sql, money_out, money_out_sql, ratio, ratio_sql
from ..session import checkpoint
from .cleaning import cleaned_detail_cte
from .ranking import global_rank, tercile, tercile_sql
from .sales import dsum, with_total, zero


def _known(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("user_id") != config.UNKNOWN)


def customer_totals_exact(valid: DataFrame, orders: Column | None = None) -> DataFrame:
    """Per known user: orders, exact spend (decimal) and first order time."""
    return _user_totals(_known(valid), orders)


def _user_totals(valid: DataFrame, orders: Column | None = None) -> DataFrame:
    orders = orders if orders is not None else F.count("order_id")
    return valid.groupBy("user_id").agg(
        orders.alias("orders"),
        dsum("amount").alias("_spend"),
        F.min("order_ts").alias("first_order"),
    )


def customer_totals(valid: DataFrame) -> DataFrame:
    return customer_totals_exact(valid).select(
        "user_id", F.col("orders").cast("long"), money_out("_spend", None).alias("spend"), "first_order",
    )


def repurchase(customers: DataFrame) -> DataFrame:
    row = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
        F.sum("orders").alias("_orders"),
    )
    return row.select(
        F.col("customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        ratio("repeat_customers", "customers").alias("repeat_rate"),
        ratio("_orders", "customers").alias("orders_per_customer"),
    )


_BUCKETS = (("1", 1, 1), ("2", 2, 2), ("3-4", 3, 4), ("5+", 5, None))


def frequency_buckets(customers: DataFrame) -> DataFrame:
    """Exactly four rows, empty buckets included."""
    o = F.col("orders")
    aggs = [F.count(F.lit(1)).alias("_all")]
    for label, lo, hi in _BUCKETS:
        cond = (o >= lo) if hi is None else ((o >= lo) & (o <= hi))
        aggs.append(F.count_if(cond).alias(f"b{lo}"))
    row = customers.agg(*aggs)
    pairs = ", ".join(f"'{label}', b{lo}" for label, lo, _ in _BUCKETS)
    long = row.selectExpr("_all", f"stack({len(_BUCKETS)}, {pairs}) AS (bucket, customers)")
    return long.select("bucket", F.col("customers").cast("long"), ratio("customers", "_all").alias("share"))


def acquisition(customers: DataFrame) -> DataFrame:
    dated = customers.filter(F.col("first_order").isNotNull())
    return dated.groupBy(F.date_format("first_order", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("new_customers"))


def _intervals(valid: DataFrame) -> DataFrame:
    """``user_id`` and whole ``days`` between each two consecutive orders of a known customer.

    Orders are ranked by customer and time over all partitions, and each meets the next rank. So an account that
    holds a large part of all orders is spread over many tasks.
    """
    dated = _known(valid).filter(F.col("order_ts").isNotNull()).select("user_id", "order_ts", "line_no")
    ranked = global_rank(dated, [F.col("user_id"), F.col("order_ts"), F.col("line_no")], "_rank")
    following = ranked.select((F.col("_rank") - 1).alias("_rank"), F.col("user_id").alias("_user"), F.col("order_ts").alias("_next"))
    return ranked.join(following, "_rank").filter(F.col("user_id") == F.col("_user")).select(
        "user_id", floor_days("order_ts", "_next").alias("days"))


def repeat_interval(valid: DataFrame) -> DataFrame:
    """Days between consecutive orders of each known customer with two orders or more."""
    n = F.count(F.lit(1))
    return _intervals(valid).groupBy("user_id").agg(
        (n + 1).alias("orders"), n.alias("intervals"), F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"), F.min("days").alias("shortest_days"), F.max("days").alias("longest_days"))


def repeat_interval_distribution(valid: DataFrame) -> DataFrame:
    """How often each number of days lies between two consecutive orders of a known customer."""
    per_customer = _intervals(valid).groupBy("days", "user_id").agg(F.count(F.lit(1)).alias("n"))
    lengths = per_customer.groupBy("days").agg(F.sum("n").alias("intervals"), F.count(F.lit(1)).alias("customers"))
    # One row for each number of days that occurs, so the windows are short.
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("intervals").over(Window.partitionBy())
    return lengths.select(
        F.col("days").alias("interval_days"), "intervals", "customers", (F.col("intervals") / total).alias("share"),
        (F.sum("intervals").over(so_far) / total).alias("cumulative_share"))


def customer_concentration(valid: DataFrame, fraction: float = config.TOP_CUSTOMER_FRACTION) -> DataFrame:
    """GMV of the top tenth of customers by spend and its share of all valid GMV."""
    everyone = checkpoint(_user_totals(valid))  # orders of unknown users count in the total alone
    customers = _known(everyone)
    n = customers.agg(F.count(F.lit(1)).alias("customer_count"))
    k = F.greatest(F.lit(1), F.bround(F.col("customer_count").cast("decimal(20,0)") * F.lit(fraction).cast("decimal(4,3)"), 0))
    sizes = n.filter(F.col("customer_count") > 0).select("customer_count", k.cast("long").alias("top_customers"))
    ranked = global_rank(customers, [F.col("_spend").desc(), F.col("user_id").asc()], "_rank")
    top = ranked.crossJoin(F.broadcast(sizes)).filter(F.col("_rank") <= F.col("top_customers"))
    summed = top.agg(dsum("_spend").alias("_top"))
    row = sizes.crossJoin(summed).crossJoin(everyone.agg(dsum("_spend").alias("_total")))
    return row.select(
        F.col("customer_count").cast("long"),
        F.col("top_customers").cast("long"),
        money_out("_top").alias("top_gmv"),
        ratio("_top", "_total").alias("top_gmv_share"),
        (F.col("customer_count") < config.SMALL_SAMPLE_CUSTOMERS).alias("small_sample"),
    )


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """First match: high-value, at-risk, potential, else regular."""
    return (
        F.when((r == 3) & (f >= 2) & (m >= 2), F.lit(config.SEG_HIGH_VALUE))
        .when((r == 1) & ((f >= 2) | (m >= 2)), F.lit(config.SEG_AT_RISK))
        .when((r >= 2) & (f == 1), F.lit(config.SEG_POTENTIAL))
        .otherwise(F.lit(config.SEG_REGULAR))
    )


def rfm_score(base: DataFrame,
              recency: Callable[[Column, Column], Column] = floor_days) -> DataFrame:
    """Tiers and labels for a table of (user_id, last_order, frequency, _monetary).

    Recency is measured back from the latest last order of all customers. The
    three tier ranks are exact global ranks with ties broken by user id.
    """
    # One row per customer, written once: the count, the cutoff and all three ranks read it.
    base = checkpoint(base)
    stats = base.agg(F.max("last_order").alias("_cutoff"), F.count(F.lit(1)).alias("_n"))
    scored = base.crossJoin(F.broadcast(stats)).withColumn(
        "recency_days", recency(F.col("last_order"), F.col("_cutoff")))
    uid = F.col("user_id").asc()
    scored = global_rank(scored, [F.col("recency_days").desc(), uid], "_rr")
    scored = global_rank(scored, [F.col("frequency").asc(), uid], "_fr")
    scored = global_rank(scored, [F.col("_monetary").asc(), uid], "_mr")
    n = F.col("_n")
    r, f, m = tercile(F.col("_rr"), n), tercile(F.col("_fr"), n), tercile(F.col("_mr"), n)
    return scored.select(
        "user_id", "last_order", F.col("frequency").cast("long"), "_monetary",
        F.col("recency_days").cast("long"), r.alias("r"), f.alias("f"), m.alias("m"),
    ).withColumn("segment", segment_label(F.col("r"), F.col("f"), F.col("m")))


def rfm_base(valid: DataFrame) -> DataFrame:
    """The RFM population: known users with dated valid rows."""
    dated = _known(valid).filter(F.col("order_ts").isNotNull())
    return dated.groupBy("user_id").agg(
        F.max("order_ts").alias("last_order"),
        F.count("order_id").alias("frequency"),
        dsum("amount").alias("_monetary"),
    )


def rfm_customers_exact(valid: DataFrame) -> DataFrame:
    return rfm_score(rfm_base(valid))


def rfm_customers(valid: DataFrame) -> DataFrame:
    return rfm_customers_exact(valid).select(
        "user_id", "last_order", "frequency", money_out("_monetary", None).alias("monetary"),
        "recency_days", "r", "f", "m", "segment",
    )


def _segment_groups(scored: DataFrame) -> DataFrame:
    g = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        dsum("_monetary").alias("_gmv"),
        F.sum("recency_days").alias("_rec"),
        F.sum("frequency").alias("_freq"),
    )
    totals = g.agg(F.sum("customers").alias("_all"), dsum("_gmv").alias("_gmv_all"))
    return with_total(g, totals)


def rfm_segments(scored: DataFrame) -> DataFrame:
    return _segment_groups(scored).select(
        "segment", F.col("customers").cast("long"), money_out("_gmv", None).alias("gmv"),
        ratio("customers", "_all", None).alias("customer_share"),
        ratio("_gmv", "_gmv_all", None).alias("gmv_share"),
    )


def rfm_profile(scored: DataFrame) -> DataFrame:
    return _segment_groups(scored).select(
        "segment", F.col("customers").cast("long"), money_out("_gmv", None).alias("gmv"),
        ratio("customers", "_all", None).alias("customer_share"),
        ratio("_gmv", "_gmv_all", None).alias("gmv_share"),
        ratio("_rec", "customers", None).alias("mean_recency"),
        ratio("_freq", "customers", None).alias("mean_frequency"),
        ratio("_gmv", "customers", None).alias("mean_monetary"),
    )


def rfm_drilldown(scored: DataFrame, segment: str = "all") -> DataFrame:
    """Customers of one segment (or 'all') by spend descending."""
    rows = scored if segment == "all" else scored.filter(F.col("segment") == segment)
    return rows.select(
        "user_id", F.to_date("last_order").alias("last_order_day"), "recency_days", "frequency",
        money_out("_monetary").alias("spend"), "segment",
    ).orderBy(F.col("spend").desc(), F.col("user_id").asc())


def approx_monthly_customers(valid: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact orders and approximate (HyperLogLog++) distinct customers per month."""
    dated = _known(valid).filter(F.col("order_ts").isNotNull())
    return dated.groupBy(F.date_format("order_ts", "yyyy-MM").alias("month")).agg(
        F.count("order_id").cast("long").alias("orders"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("customers"),
    )


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_W = f"WITH {cleaned_detail_cte()}"

CUSTOMERS_CTE = f"""{_W},
customers AS (
  SELECT user_id, count(order_id) AS orders, sum(amount) AS spend_dec, min(order_ts) AS first_order
  FROM valid WHERE user_id <> '{config.UNKNOWN}' GROUP BY user_id
)"""

CUSTOMER_TOTALS_SQL = f"{CUSTOMERS_CTE} SELECT user_id, orders, CAST(spend_dec AS DOUBLE) AS spend, first_order FROM customers"

REPURCHASE_SQL = f"""{CUSTOMERS_CTE}
SELECT count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
  {ratio_sql('count(*) FILTER (WHERE orders >= 2)', 'count(*)')} AS repeat_rate,
  {ratio_sql('sum(orders)', 'count(*)')} AS orders_per_customer
FROM customers"""

FREQUENCY_BUCKETS_SQL = f"""{CUSTOMERS_CTE},
b AS (SELECT * FROM (VALUES ('1', 1, 1), ('2', 2, 2), ('3-4', 3, 4), ('5+', 5, 1000000000)) t(bucket, lo, hi))
SELECT bucket, count(c.user_id) AS customers,
  {ratio_sql('count(c.user_id)', '(SELECT count(*) FROM customers)')} AS share
FROM b LEFT JOIN customers c ON c.orders BETWEEN b.lo AND b.hi GROUP BY bucket"""

ACQUISITION_SQL = f"""{CUSTOMERS_CTE}
SELECT strftime(first_order, '%Y-%m') AS month, count(*) AS new_customers
FROM customers WHERE first_order IS NOT NULL GROUP BY 1"""

CUSTOMER_CONCENTRATION_SQL = f"""{CUSTOMERS_CTE},
n AS (SELECT count(*) AS customer_count,
             CAST(greatest(1, round_even(count(*) * 0.1, 0)) AS BIGINT) AS top_customers FROM customers),
ranked AS (SELECT *, row_number() OVER (ORDER BY spend_dec DESC, user_id) AS rk FROM customers)
SELECT customer_count, top_customers,
  {money_out_sql('coalesce((SELECT sum(spend_dec) FROM ranked WHERE rk <= top_customers), 0)')} AS top_gmv,
  {ratio_sql('coalesce((SELECT sum(spend_dec) FROM ranked WHERE rk <= top_customers), 0)', '(SELECT coalesce(sum(amount), 0) FROM valid)')} AS top_gmv_share,
  customer_count < 10 AS small_sample
FROM n WHERE customer_count > 0"""


def rfm_cte_sql(valid: str = "valid", recency: Callable[[str, str], str] = floor_days_sql,
                frequency: str = "count(order_id)") -> str:
    """``rfm`` CTE over a ``valid`` relation: tiers and segments per known user."""
    return f"""
rfm_base AS (
  SELECT user_id, max(order_ts) AS last_order, {frequency} AS frequency, sum(amount) AS monetary_dec
  FROM {valid} WHERE user_id <> '{config.UNKNOWN}' AND order_ts IS NOT NULL GROUP BY user_id
),
rfm_rec AS (
  SELECT *, {recency('last_order', '(SELECT max(last_order) FROM rfm_base)')} AS recency_days,
    (SELECT count(*) FROM rfm_base) AS n FROM rfm_base
),
rfm_ranked AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC, user_id) AS rr,
    row_number() OVER (ORDER BY frequency, user_id) AS fr,
    row_number() OVER (ORDER BY monetary_dec, user_id) AS mr FROM rfm_rec
),
rfm_tiers AS (
  SELECT *, {tercile_sql('rr', 'n')} AS r, {tercile_sql('fr', 'n')} AS f, {tercile_sql('mr', 'n')} AS m FROM rfm_ranked
),
rfm AS (
  SELECT *, CASE WHEN r = 3 AND f >= 2 AND m >= 2 THEN '{config.SEG_HIGH_VALUE}'
    WHEN r = 1 AND (f >= 2 OR m >= 2) THEN '{config.SEG_AT_RISK}'
    WHEN r >= 2 AND f = 1 THEN '{config.SEG_POTENTIAL}' ELSE '{config.SEG_REGULAR}' END AS segment
  FROM rfm_tiers
)"""


RFM_CUSTOMERS_SQL = f"""{_W},{rfm_cte_sql()}
SELECT user_id, last_order, frequency, CAST(monetary_dec AS DOUBLE) AS monetary, recency_days, r, f, m, segment FROM rfm"""


def rfm_segments_select_sql(profile: bool = False) -> str:
    extra = ""
    if profile:
        extra = """,
  CAST(sum(recency_days) AS DOUBLE) / count(*) AS mean_recency,
  CAST(sum(frequency) AS DOUBLE) / count(*) AS mean_frequency,
  CAST(sum(monetary_dec) AS DOUBLE) / count(*) AS mean_monetary"""
    return f"""
SELECT segment, count(*) AS customers, CAST(sum(monetary_dec) AS DOUBLE) AS gmv,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM rfm) AS customer_share,
  CAST(sum(monetary_dec) AS DOUBLE) / nullif(CAST((SELECT sum(monetary_dec) FROM rfm) AS DOUBLE), 0) AS gmv_share{extra}
FROM rfm GROUP BY segment"""


RFM_SEGMENTS_SQL = f"{_W},{rfm_cte_sql()}{rfm_segments_select_sql()}"
RFM_PROFILE_SQL = f"{_W},{rfm_cte_sql()}{rfm_segments_select_sql(True)}"

RFM_DRILLDOWN_SQL = f"""{_W},{rfm_cte_sql()}
SELECT user_id, CAST(last_order AS DATE) AS last_order_day, recency_days, frequency,
  {money_out_sql('monetary_dec')} AS spend, segment FROM rfm"""


def cohort_retention(valid: DataFrame) -> DataFrame:
    """Known customers of each first-order month who order again N months later, with their share.

    One aggregation per customer collects the set of months with a valid dated
    order (at most one entry per calendar month, however many orders a shared
    account has); the smallest month is the cohort. The result has one row per
    cohort and month offset, so the cohort sizes come from a window over it.
    """
    dated = _known(valid).filter(F.col("order_ts").isNotNull())
    months = dated.groupBy("user_id").agg(F.collect_set(F.trunc(F.to_date("order_ts"), "month")).alias("_ms"))
    spread_out = months.select(F.array_min("_ms").alias("_cohort"), F.explode("_ms").alias("_m"))
    g = spread_out.groupBy("_cohort", F.months_between("_m", "_cohort").cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("_cohort"))
    return g.select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort"), "months_after",
        F.col("customers").cast("long"), ratio(F.col("customers"), size).alias("share"))


COHORT_RETENTION_SQL = f"""{_W},
active AS (SELECT DISTINCT user_id, date_trunc('month', order_ts)::DATE AS m FROM valid
           WHERE user_id <> '{config.UNKNOWN}' AND order_ts IS NOT NULL),
first AS (SELECT user_id, min(m) AS cohort FROM active GROUP BY user_id),
g AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS months_after, count(*) AS customers
      FROM active a JOIN first f USING (user_id) GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, g.months_after, g.customers,
  {ratio_sql('g.customers', 's.customers')} AS share
FROM g JOIN g s ON s.cohort = g.cohort AND s.months_after = 0"""

_INTERVALS_CTE = f"""WITH {cleaned_detail_cte()},
o AS (SELECT user_id, order_ts, lag(order_ts) OVER (PARTITION BY user_id ORDER BY order_ts, line_no) AS before
      FROM valid WHERE user_id <> '{config.UNKNOWN}' AND order_ts IS NOT NULL),
i AS (SELECT user_id, {floor_days_sql('before', 'order_ts')} AS days FROM o WHERE before IS NOT NULL)"""

REPEAT_INTERVAL_SQL = f"""{_INTERVALS_CTE}
SELECT user_id, count(*) + 1 AS orders, count(*) AS intervals, avg(days) AS mean_days, CAST(median(days) AS DOUBLE) AS median_days,
  min(days) AS shortest_days, max(days) AS longest_days
FROM i GROUP BY user_id"""

REPEAT_INTERVAL_DISTRIBUTION_SQL = f"""{_INTERVALS_CTE},
g AS (SELECT days AS interval_days, count(*) AS intervals, count(DISTINCT user_id) AS customers FROM i GROUP BY 1)
SELECT *, intervals / sum(intervals) OVER () AS share,
  sum(intervals) OVER (ORDER BY interval_days) / sum(intervals) OVER () AS cumulative_share FROM g"""
