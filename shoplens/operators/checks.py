"""Reconciliation checks, the run's validation status, availability and the scorecard.

Each check is one row (check, passed, lhs, rhs); ``passed`` is null when the
check does not apply (for example without a catalog or traffic), and a
not-applicable check never fails a run. Roll-up checks re-sum the result
tables themselves. All inputs are one-row aggregates, so the checks join by
cross-joining single rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from . import catalog, customers, fulfilment, sales, traffic
from .cleaning import CLEAN_DETAIL_ORDERS_SQL, PROFILE_RAW_ORDERS_SQL, VALID_ORDERS_SQL, profile_raw_orders
from .sales import dsum

CHECK_SCHEMA = "check string, passed boolean, lhs double, rhs double"


def _rows(row: DataFrame, checks: list[tuple[str, Column, Column, Column]]) -> DataFrame:
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), p.alias("passed"), lhs.cast("double").alias("lhs"),
                 rhs.cast("double").alias("rhs"))
        for n, p, lhs, rhs in checks
    ])).alias("c")).select("c.check", "c.passed", "c.lhs", "c.rhs")


def _resum(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact sum of a money column of a result table, with its row count."""
    return df.agg(dsum(F.col(col).cast("decimal(28,4)")).alias(name), F.count(F.lit(1)).alias(f"{name}_rows"))


def _close(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= F.lit(config.MONEY_TOLERANCE)


def check_rollups(valid: DataFrame) -> DataFrame:
    dated = F.col("order_ts").isNotNull()
    base = valid.agg(
        dsum("amount").alias("g"),
        dsum((F.col("unit_price") * F.col("quantity"))).alias("recomputed"),
        dsum(F.when(~dated, F.col("amount"))).alias("undated"),
    )
    row = (base.crossJoin(_resum(sales.channel_sales(valid), "gmv", "ch"))
           .crossJoin(_resum(sales.monthly_sales(valid), "gmv", "mo"))
           .crossJoin(_resum(sales.category_sales(valid), "gmv", "ca"))
           .crossJoin(_resum(sales.region_sales(valid), "gmv", "re")))
    g = F.col("g")

    def optional(name: str) -> tuple[Column, Column, Column]:
        present = F.col(f"{name}_rows") > 0
        return (F.when(present, _close(F.col(name), g)), F.when(present, F.col(name)), F.when(present, g))

    ca, re = optional("ca"), optional("re")
    month_total = F.col("mo") + F.col("undated")
    return _rows(row, [
        ("gmv_recomputed", _close(g, F.col("recomputed")), g, F.col("recomputed")),
        ("channel_rollup", _close(F.col("ch"), g), F.col("ch"), g),
        ("monthly_rollup", _close(month_total, g), month_total, g),
        ("category_rollup", *ca),
        ("region_rollup", *re),
    ])


def check_rows(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    recomputed = F.col("unit_price") * F.col("quantity")
    both = F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
    wrong = (
        (both & F.col("amount").isNotNull() & (F.abs(F.col("amount") - recomputed) > config.MONEY_TOLERANCE))
        | (both & F.col("amount").isNull())
        | (~both & F.col("amount").isNotNull())
    )
    c = cleaned.agg(F.count(F.lit(1)).alias("cleaned"), F.count_if(wrong).alias("wrong"))
    row = c.crossJoin(profile_raw_orders(raw).select(F.col("rows").alias("raw"), "unique_orders"))
    return _rows(row, [
        ("raw_rows_retained", F.col("raw") >= F.col("cleaned"), F.col("raw"), F.col("cleaned")),
        ("deduplication", F.col("cleaned") == F.col("unique_orders"), F.col("cleaned"), F.col("unique_orders")),
        ("amount_recomputed", F.col("wrong") == 0, F.col("wrong"), F.lit(0)),
    ])


def check_funnels(cleaned: DataFrame, traffic_rows: DataFrame | None) -> DataFrame:
    spark = cleaned.sparkSession
    funnel = fulfilment.fulfilment_funnel(cleaned).agg(
        F.max(F.when(F.col("step") == 1, F.col("orders"))).alias("placed"),
        F.max(F.when(F.col("step") == 3, F.col("orders"))).alias("delivered"),
        F.bool_and("monotonic").alias("f_ok"),
        F.count(F.lit(1)).alias("f_rows"),
    )
    if traffic_rows is None:
        traffic_rows = spark.createDataFrame([], "day date, channel string, impressions long, visitors long, "
                                                 "carts long, orders long")
    mono = (F.col("impressions") >= F.col("visitors")) & (F.col("visitors") >= F.col("carts")) \
        & (F.col("carts") >= F.col("orders"))
    t = traffic_rows.agg(F.count(F.lit(1)).alias("t_rows"), F.count_if(~mono).alias("violations"))
    cons = traffic.traffic_conservation(traffic_rows, cleaned)
    cons = cons.agg(F.max("traffic_orders").alias("t_orders"), F.max("attributable_orders").alias("a_orders"),
                    F.bool_and("passed").alias("c_ok"))
    row = funnel.crossJoin(t).crossJoin(cons)
    has_t = F.col("t_rows") > 0
    has_f = F.col("f_rows") > 0
    return _rows(row, [
        ("traffic_funnel_monotonic", F.when(has_t, F.col("violations") == 0), F.when(has_t, F.col("violations")),
         F.when(has_t, F.lit(0))),
        ("traffic_conservation", F.when(has_t, F.col("c_ok")), F.when(has_t, F.col("t_orders")),
         F.when(has_t, F.col("a_orders"))),
        ("fulfilment_monotonic", F.when(has_f, F.col("f_ok")), F.when(has_f, F.col("placed")),
         F.when(has_f, F.col("delivered"))),
    ])


def check_balances(cleaned: DataFrame, catalog_raw: DataFrame | None) -> DataFrame:
    valid = cleaned.filter(F.col("is_valid") & F.col("amount").isNotNull())
    split = cleaned.agg(
        dsum(F.abs("amount")).alias("abs_total"),
        dsum(F.when(F.col("status") == config.CANCELLED, F.col("amount"))).alias("cancelled"),
    ).crossJoin(valid.agg(dsum("amount").alias("gmv"))).crossJoin(
        sales.refund_totals(cleaned).select(F.col("refund_amount").cast("decimal(28,4)").alias("refund")))
    rhs = F.col("gmv") + F.col("refund") + F.col("cancelled")
    if catalog_raw is not None:
        # An empty catalog counts as none.
        listed_any = F.broadcast(catalog_raw.agg((F.count(F.lit(1)) > 0).alias("any")))
        st = catalog.sell_through(valid, catalog_raw).crossJoin(listed_any).select(
            *(F.when(F.col("any"), F.col(c)).alias(c) for c in ("sold_skus", "on_sale_skus")))
    else:
        st = cleaned.sparkSession.createDataFrame([(None, None)], "sold_skus long, on_sale_skus long")
    row = split.crossJoin(st)
    sold, listed = F.col("sold_skus"), F.col("on_sale_skus")
    bounds = F.when(listed.isNotNull(), (listed > 0) & (sold >= 0) & (sold <= listed))
    return _rows(row, [
        ("sell_through_bounds", bounds, sold, listed),
        ("refund_cancel_split", _close(F.col("abs_total"), rhs), F.col("abs_total"), rhs),
    ])


def all_checks(raw: DataFrame, cleaned: DataFrame, traffic_rows: DataFrame | None,
               catalog_raw: DataFrame | None) -> DataFrame:
    """Every validation row of a detail run; ``cleaned`` is read several times, so pass it saved."""
    return (check_rollups(cleaned.filter(F.col("is_valid") & F.col("amount").isNotNull()))
            .unionByName(check_rows(raw, cleaned))
            .unionByName(check_funnels(cleaned, traffic_rows))
            .unionByName(check_balances(cleaned, catalog_raw)))


def validation_status(checks: DataFrame) -> DataFrame:
    row = checks.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("passed") == F.lit(False)).alias("failed"),
        F.count_if(F.col("passed").isNull()).alias("not_applicable"),
    )
    return row.select(
        F.col("checks").cast("long"), F.col("failed").cast("long"), F.col("not_applicable").cast("long"),
        F.when(F.col("failed") == 0, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
    )


def availability(cleaned: DataFrame, traffic_rows: DataFrame | None, catalog_raw: DataFrame | None) -> DataFrame:
    """Which analyses a detail run can report; an empty companion counts as absent."""
    spark = cleaned.sparkSession
    valid = cleaned.filter(F.col("is_valid") & F.col("amount").isNotNull())

    def known(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != config.UNKNOWN)

    c = cleaned.agg(
        F.coalesce(F.bool_or(F.col("shipped_ts").isNotNull()), F.lit(False)).alias("fulfilment"),
        F.coalesce(F.bool_or(known("carrier")), F.lit(False)).alias("carrier"),
        F.coalesce(F.bool_or(F.col("refund_reason").isNotNull()), F.lit(False)).alias("refund_reasons"),
    )
    v = valid.agg(
        F.coalesce(F.bool_or(known("category")), F.lit(False)).alias("category"),
        F.coalesce(F.bool_or(known("province")), F.lit(False)).alias("region"),
        F.coalesce(F.bool_or(F.col("user_id") != config.UNKNOWN), F.lit(False)).alias("customers"),
    )
    rfm = customers.rfm_base(valid).agg((F.count(F.lit(1)) > 0).alias("rfm"))
    empty = spark.createDataFrame([(False,)], "flag boolean")
    t = traffic_rows.agg((F.count(F.lit(1)) > 0).alias("traffic")) if traffic_rows is not None \
        else empty.select(F.col("flag").alias("traffic"))
    k = catalog_raw.agg((F.count(F.lit(1)) > 0).alias("catalog")) if catalog_raw is not None \
        else empty.select(F.col("flag").alias("catalog"))
    row = c.crossJoin(v).crossJoin(rfm).crossJoin(t).crossJoin(k).withColumn("sell_through", F.col("catalog"))
    names = ("traffic", "catalog", "sell_through", "fulfilment", "carrier", "category", "region",
             "refund_reasons", "customers", "rfm")
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("analysis"), F.col(n).alias("available")) for n in names
    ])).alias("a")).select("a.analysis", "a.available")


def scorecard(cleaned: DataFrame, traffic_rows: DataFrame | None, catalog_raw: DataFrame | None) -> DataFrame:
    """Five KPIs and five headline rates as (metric, value); unavailable values are null."""
    spark = cleaned.sparkSession
    valid = cleaned.filter(F.col("is_valid") & F.col("amount").isNotNull())
    k = sales.kpi(valid).select("gmv", F.col("orders").cast("double"), "aov",
                                F.col("customers").cast("double"), "items_per_order")
    conv = (traffic.traffic_rates(traffic_rows).select("conversion") if traffic_rows is not None
            else spark.createDataFrame([(None,)], "conversion double"))
    late = fulfilment.late_shipments(cleaned).agg(F.max("late_rate").alias("late_rate"))
    over = fulfilment.overdue_deliveries(cleaned).agg(F.max("overdue_rate").alias("overdue_rate"))
    st = (catalog.sell_through(valid, catalog_raw).select("sell_through_rate") if catalog_raw is not None
          else spark.createDataFrame([(None,)], "sell_through_rate double"))
    rep = customers.repurchase(customers.customer_totals(valid)).select("repeat_rate")
    row = k.crossJoin(conv).crossJoin(late).crossJoin(over).crossJoin(st).crossJoin(rep)
    names = ("gmv", "orders", "aov", "customers", "items_per_order", "conversion", "late_rate",
             "overdue_rate", "sell_through_rate", "repeat_rate")
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
    ])).alias("m")).select("m.metric", "m.value")


# --- Reference SQL (DuckDB) ----------------------------------------------------------

def _with(**parts: str) -> str:
    """Nest whole statements as named CTEs."""
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in parts.items())


def _check_rollups_sql() -> str:
    return _with(v=VALID_ORDERS_SQL, ch=sales.CHANNEL_SALES_SQL, mo=sales.MONTHLY_SALES_SQL,
                 ca=sales.CATEGORY_SALES_SQL, re=sales.REGION_SALES_SQL) + """,
b AS (SELECT coalesce(sum(amount), 0) AS g, coalesce(sum(unit_price * quantity), 0) AS rc,
        coalesce(sum(amount) FILTER (WHERE order_ts IS NULL), 0) AS undated FROM v),
s AS (SELECT (SELECT coalesce(sum(CAST(gmv AS DECIMAL(28,4))), 0) FROM ch) AS ch,
        (SELECT coalesce(sum(CAST(gmv AS DECIMAL(28,4))), 0) FROM mo) AS mo,
        (SELECT sum(CAST(gmv AS DECIMAL(28,4))) FROM ca) AS ca,
        (SELECT sum(CAST(gmv AS DECIMAL(28,4))) FROM re) AS re)
SELECT 'gmv_recomputed' AS "check", abs(g - rc) <= 0.01 AS passed, CAST(g AS DOUBLE) AS lhs, CAST(rc AS DOUBLE) AS rhs FROM b
UNION ALL SELECT 'channel_rollup', abs(ch - g) <= 0.01, CAST(ch AS DOUBLE), CAST(g AS DOUBLE) FROM b, s
UNION ALL SELECT 'monthly_rollup', abs(mo + undated - g) <= 0.01, CAST(mo + undated AS DOUBLE), CAST(g AS DOUBLE) FROM b, s
UNION ALL SELECT 'category_rollup', abs(ca - g) <= 0.01, CAST(ca AS DOUBLE), CASE WHEN ca IS NOT NULL THEN CAST(g AS DOUBLE) END FROM b, s
UNION ALL SELECT 'region_rollup', abs(re - g) <= 0.01, CAST(re AS DOUBLE), CASE WHEN re IS NOT NULL THEN CAST(g AS DOUBLE) END FROM b, s"""


def _check_rows_sql() -> str:
    return _with(c=CLEAN_DETAIL_ORDERS_SQL, p=PROFILE_RAW_ORDERS_SQL) + """,
k AS (SELECT count(*) AS cleaned, count(*) FILTER (WHERE
        (unit_price IS NOT NULL AND quantity IS NOT NULL AND amount IS NOT NULL AND abs(amount - unit_price * quantity) > 0.01)
        OR (unit_price IS NOT NULL AND quantity IS NOT NULL AND amount IS NULL)
        OR (NOT (unit_price IS NOT NULL AND quantity IS NOT NULL) AND amount IS NOT NULL)) AS wrong FROM c),
r AS (SELECT count(*) AS raw FROM order_rows)
SELECT 'raw_rows_retained' AS "check", raw >= cleaned AS passed, CAST(raw AS DOUBLE) AS lhs, CAST(cleaned AS DOUBLE) AS rhs FROM k, r
UNION ALL SELECT 'deduplication', cleaned = unique_orders, CAST(cleaned AS DOUBLE), CAST(unique_orders AS DOUBLE) FROM k, p
UNION ALL SELECT 'amount_recomputed', wrong = 0, CAST(wrong AS DOUBLE), 0.0 FROM k"""


def _check_funnels_sql() -> str:
    return _with(t=traffic.TRAFFIC_INGEST_SQL, tc=traffic.TRAFFIC_CONSERVATION_SQL,
                 ff=fulfilment.FULFILMENT_FUNNEL_SQL) + """,
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT (impressions >= visitors AND visitors >= carts AND carts >= orders)) AS bad FROM t),
f AS (SELECT count(*) AS n, max(orders) FILTER (WHERE step = 1) AS placed, max(orders) FILTER (WHERE step = 3) AS delivered,
        bool_and(monotonic) AS ok FROM ff),
c AS (SELECT max(traffic_orders) AS t_o, max(attributable_orders) AS a_o, bool_and(passed) AS ok FROM tc)
SELECT 'traffic_funnel_monotonic' AS "check", CASE WHEN a.n > 0 THEN a.bad = 0 END AS passed,
  CASE WHEN a.n > 0 THEN CAST(a.bad AS DOUBLE) END AS lhs, CASE WHEN a.n > 0 THEN 0.0 END AS rhs FROM a
UNION ALL SELECT 'traffic_conservation', CASE WHEN a.n > 0 THEN c.ok END, CASE WHEN a.n > 0 THEN CAST(c.t_o AS DOUBLE) END,
  CASE WHEN a.n > 0 THEN CAST(c.a_o AS DOUBLE) END FROM a, c
UNION ALL SELECT 'fulfilment_monotonic', CASE WHEN f.n > 0 THEN f.ok END, CASE WHEN f.n > 0 THEN CAST(f.placed AS DOUBLE) END,
  CASE WHEN f.n > 0 THEN CAST(f.delivered AS DOUBLE) END FROM f"""


def _check_balances_sql() -> str:
    return _with(c=CLEAN_DETAIL_ORDERS_SQL, v=VALID_ORDERS_SQL, rt=sales.REFUND_TOTALS_SQL,
                 st=catalog.SELL_THROUGH_SQL) + f""",
b AS (SELECT coalesce(sum(abs(amount)), 0) AS abs_total,
        coalesce(sum(amount) FILTER (WHERE status = '{config.CANCELLED}'), 0) AS cancelled FROM c),
g AS (SELECT coalesce(sum(amount), 0) AS gmv FROM v),
x AS (SELECT gmv + CAST(rt.refund_amount AS DECIMAL(28,4)) + cancelled AS rhs, abs_total FROM b, g, rt)
SELECT 'sell_through_bounds' AS "check", on_sale_skus > 0 AND sold_skus >= 0 AND sold_skus <= on_sale_skus AS passed,
  CAST(sold_skus AS DOUBLE) AS lhs, CAST(on_sale_skus AS DOUBLE) AS rhs FROM st
UNION ALL SELECT 'refund_cancel_split', abs(abs_total - rhs) <= 0.01, CAST(abs_total AS DOUBLE), CAST(rhs AS DOUBLE) FROM x"""


CHECK_ROLLUPS_SQL = _check_rollups_sql()
CHECK_ROWS_SQL = _check_rows_sql()
CHECK_FUNNELS_SQL = _check_funnels_sql()
CHECK_BALANCES_SQL = _check_balances_sql()

ALL_CHECKS_SQL = (f"SELECT * FROM ({CHECK_ROLLUPS_SQL}) UNION ALL SELECT * FROM ({CHECK_ROWS_SQL}) "
                  f"UNION ALL SELECT * FROM ({CHECK_FUNNELS_SQL}) UNION ALL SELECT * FROM ({CHECK_BALANCES_SQL})")

VALIDATION_STATUS_SQL = f"""{_with(k=ALL_CHECKS_SQL)}
SELECT count(*) AS checks, count(*) FILTER (WHERE passed = false) AS failed,
  count(*) FILTER (WHERE passed IS NULL) AS not_applicable,
  CASE WHEN count(*) FILTER (WHERE passed = false) = 0 THEN 'passed' ELSE 'failed' END AS status
FROM k"""


def _availability_sql() -> str:
    u = config.UNKNOWN
    return _with(c=CLEAN_DETAIL_ORDERS_SQL, v=VALID_ORDERS_SQL, t=traffic.TRAFFIC_INGEST_SQL) + f"""
SELECT 'traffic' AS analysis, (SELECT count(*) > 0 FROM t) AS available
UNION ALL SELECT 'catalog', (SELECT count(*) > 0 FROM product_catalog)
UNION ALL SELECT 'sell_through', (SELECT count(*) > 0 FROM product_catalog)
UNION ALL SELECT 'fulfilment', (SELECT coalesce(bool_or(shipped_ts IS NOT NULL), false) FROM c)
UNION ALL SELECT 'carrier', (SELECT coalesce(bool_or(carrier IS NOT NULL AND carrier <> '{u}'), false) FROM c)
UNION ALL SELECT 'category', (SELECT coalesce(bool_or(category IS NOT NULL AND category <> '{u}'), false) FROM v)
UNION ALL SELECT 'region', (SELECT coalesce(bool_or(province IS NOT NULL AND province <> '{u}'), false) FROM v)
UNION ALL SELECT 'refund_reasons', (SELECT coalesce(bool_or(refund_reason IS NOT NULL), false) FROM c)
UNION ALL SELECT 'customers', (SELECT coalesce(bool_or(user_id <> '{u}'), false) FROM v)
UNION ALL SELECT 'rfm', (SELECT count(*) > 0 FROM v WHERE user_id <> '{u}' AND order_ts IS NOT NULL)"""


AVAILABILITY_SQL = _availability_sql()

SCORECARD_SQL = _with(k=sales.KPI_SQL, tr=traffic.TRAFFIC_RATES_SQL, ls=fulfilment.LATE_SHIPMENTS_SQL,
                      od=fulfilment.OVERDUE_DELIVERIES_SQL, st=catalog.SELL_THROUGH_SQL,
                      rp=customers.REPURCHASE_SQL) + """
SELECT 'gmv' AS metric, CAST(gmv AS DOUBLE) AS value FROM k
UNION ALL SELECT 'orders', CAST(orders AS DOUBLE) FROM k
UNION ALL SELECT 'aov', aov FROM k
UNION ALL SELECT 'customers', CAST(customers AS DOUBLE) FROM k
UNION ALL SELECT 'items_per_order', items_per_order FROM k
UNION ALL SELECT 'conversion', conversion FROM tr
UNION ALL SELECT 'late_rate', (SELECT max(late_rate) FROM ls)
UNION ALL SELECT 'overdue_rate', (SELECT max(overdue_rate) FROM od)
UNION ALL SELECT 'sell_through_rate', sell_through_rate FROM st
UNION ALL SELECT 'repeat_rate', repeat_rate FROM rp"""
