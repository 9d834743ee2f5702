"""Uploaded order lines: many lines per order, as a shop's browser upload holds them.

Unlike detail orders, lines of one order all count. Only lines identical in
every field (after id assignment, number parsing and status normalisation)
merge, keeping the smallest ``line_no``; that merge is a hash aggregation on
all fields, so repeated lines combine map-side. Valid lines exclude refunded,
cancelled and unpaid statuses and lines without an amount. Distinct-order
counts are two-level aggregations: first per order (and group), then per
group, so one shuffle with partial combining replaces a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.metrics import (
    floor_days, floor_days_sql, money_out, money_out_sql, nearest_days, nearest_days_sql, ratio, ratio_sql,
)
from ..functions.parsing import (
    MONEY, lenient_number, lenient_number_sql, parse_timestamp, parse_timestamp_sql, product_key,
    product_key_sql, strip_outer, strip_outer_sql,
)
from .customers import acquisition, customer_concentration, customer_totals_exact, rfm_cte_sql, rfm_score
from .sales import dsum, top_products
from .traffic import channel_funnel

LINE_OUT = ("line_no", "order_id", "order_ts", "channel", "sku", "product_name", "category",
            "unit_price", "quantity", "amount", "user_id", "province", "status", "carrier",
            "ship_sla_days", "delivery_sla_days", "shipped_ts", "delivered_ts", "refund_reason")
_NUMBERS = ("unit_price", "quantity", "amount", "ship_sla_days", "delivery_sla_days")
_TEXT = ("order_date", "channel", "sku", "product_name", "category", "user_id", "province",
         "carrier", "shipped_at", "delivered_at", "refund_reason")

# Status keywords of uploads, matched on lower-cased text in this order.
STATUS_RULES = (
    (config.REFUNDED, "退款|已退|refund"),
    (config.UNPAID, "未付款|未支付|待付款|待支付|等待付款|unpaid|pending payment"),
    (config.CANCELLED, "取消|作废|关闭|cancel|void"),
    (config.COMPLETED, "完成|成功|已付款|已支付|已发货|已签收|complete|success|paid|shipped|delivered"),
)


def _cell(df: DataFrame, name: str) -> Column:
    """Trimmed text; a null cell counts as blank."""
    c = F.col(name) if name in df.columns else F.lit(None).cast("string")
    return F.coalesce(strip_outer(c), F.lit(""))


def normalize_status(trimmed: Column) -> Column:
    low = F.lower(trimmed)
    out = F.when(F.lit(False), F.lit(None))
    for label, pattern in STATUS_RULES[:3]:
        out = out.when(low.rlike(pattern), F.lit(label))
    label, pattern = STATUS_RULES[3]
    return out.when((trimmed == "") | low.rlike(pattern), F.lit(label)).otherwise(trimmed)


def clean_upload_lines_exact(raw: DataFrame) -> DataFrame:
    """Cleaned lines with money kept as exact decimals (internal form)."""
    mapped = raw.select(
        F.col("line_no"),
        F.when(_cell(raw, "order_id") == "", F.concat(F.lit("row-"), F.col("line_no").cast("string")))
        .otherwise(_cell(raw, "order_id")).alias("order_id"),
        *[_cell(raw, c).alias(c) for c in _TEXT],
        *[lenient_number(F.col(c) if c in raw.columns else F.lit(None).cast("string")).alias(c) for c in _NUMBERS],
        normalize_status(_cell(raw, "status")).alias("status"),
    )
    keys = [c for c in mapped.columns if c != "line_no"]
    merged = mapped.groupBy(*keys).agg(F.min("line_no").alias("line_no"))

    def filled(name: str, label: str) -> Column:
        return F.when(F.col(name) == "", F.lit(label)).otherwise(F.col(name))

    resolved = F.coalesce((F.col("unit_price") * F.col("quantity")).try_cast(MONEY), F.col("amount"))
    return merged.select(
        "line_no", "order_id",
        parse_timestamp("order_date", stripped=True).alias("order_ts"),
        filled("channel", config.UNKNOWN).alias("channel"),
        filled("sku", config.UNKNOWN).alias("sku"),
        filled("product_name", config.NO_PRODUCT_NAME).alias("product_name"),
        filled("category", config.NO_CATEGORY).alias("category"),
        "unit_price", "quantity", resolved.alias("amount"),
        filled("user_id", config.UNKNOWN).alias("user_id"),
        "province", "status", "carrier", "ship_sla_days", "delivery_sla_days",
        parse_timestamp("shipped_at", stripped=True).alias("shipped_ts"),
        parse_timestamp("delivered_at", stripped=True).alias("delivered_ts"),
        "refund_reason",
    )


def clean_upload_lines(raw: DataFrame) -> DataFrame:
    exact = clean_upload_lines_exact(raw)
    return exact.select(*[F.col(c).cast("double").alias(c) if c in _NUMBERS else F.col(c) for c in LINE_OUT])


def exact_lines(cleaned: DataFrame) -> DataFrame:
    """The internal form of written cleaned lines: numbers back to exact decimals.

    Every number was parsed as ``decimal(18,4)``, so the double round trip is exact.
    """
    return cleaned.select(*[F.col(c).cast(MONEY).alias(c) if c in _NUMBERS else F.col(c) for c in cleaned.columns])


def require_amounts(cleaned: DataFrame) -> None:
    """Fail when no line yields an amount (from price and quantity or as supplied)."""
    if cleaned.filter(F.col("amount").isNotNull()).limit(1).count() == 0:
        raise ValueError("no uploaded line has a parseable amount, or a price and a quantity")


def _is_valid() -> Column:
    return ~F.col("status").isin(*config.LINES_INVALID_STATUSES) & F.col("amount").isNotNull()


def valid_lines(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(_is_valid())


def profile_upload_lines(raw: DataFrame) -> DataFrame:
    """Thirteen raw-quality counts, each with its share of all rows."""
    order_id = F.when(_cell(raw, "order_id") == "", F.concat(F.lit("row-"), F.col("line_no").cast("string"))) \
        .otherwise(_cell(raw, "order_id"))
    price, qty, amount = (lenient_number(c) for c in ("unit_price", "quantity", "amount"))

    def blank(c: str) -> Column:
        return _cell(raw, c) == ""

    row = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(order_id).alias("unique_ids"),
        F.count_if(parse_timestamp("order_date").isNull()).alias("missing_dates"),
        F.count_if(price.isNull()).alias("missing_prices"),
        F.count_if(qty.isNull()).alias("missing_quantities"),
        F.count_if(qty == 0).alias("zero_quantities"),
        F.count_if(qty < 0).alias("negative_quantities"),
        F.count_if(amount.isNull() & ~(price.isNotNull() & qty.isNotNull())).alias("missing_amounts"),
        F.count_if(F.coalesce(F.abs(amount - price * qty) > 0.01, F.lit(False))).alias("amount_mismatches"),
        F.count_if(blank("channel")).alias("missing_channels"),
        F.count_if(blank("sku")).alias("missing_skus"),
        F.count_if(blank("user_id")).alias("missing_users"),
    )
    merged = clean_upload_lines_exact(raw).agg(F.count(F.lit(1)).alias("_kept"))
    row = row.crossJoin(merged).withColumn("duplicates", F.col("rows") - F.col("_kept"))
    measures = ("rows", "unique_ids", "duplicates", "missing_dates", "missing_prices", "missing_quantities",
                "zero_quantities", "negative_quantities", "missing_amounts", "amount_mismatches",
                "missing_channels", "missing_skus", "missing_users")
    pairs = ", ".join(f"'{m}', CAST({m} AS BIGINT)" for m in measures)
    long = row.selectExpr("rows AS _all", f"stack({len(measures)}, {pairs}) AS (measure, count)")
    return long.select("measure", F.col("count").cast("long"), ratio("count", "_all").alias("share"))


def _per_order(cleaned: DataFrame, *keys: str) -> DataFrame:
    valid = _is_valid()
    refunded = F.col("status") == config.REFUNDED
    return cleaned.groupBy(*keys, "order_id").agg(
        dsum(F.when(valid, F.col("amount"))).alias("_gmv"),
        F.max(valid.cast("int")).alias("_valid"),
        F.max(refunded.cast("int")).alias("_refunded"),
        F.coalesce(F.sum(F.when(valid, F.col("quantity"))), F.lit(0).cast("decimal(28,4)")).alias("_qty"),
        dsum(F.when(refunded, F.abs("amount"))).alias("_refund"),
    )


def lines_kpi(cleaned: DataFrame) -> DataFrame:
    row = _per_order(cleaned).agg(
        dsum("_gmv").alias("_gmv"), F.count(F.lit(1)).alias("orders"),
        F.sum("_valid").alias("valid_orders"), F.sum("_refunded").alias("refund_orders"),
        dsum("_qty").alias("_qty"), dsum("_refund").alias("_refund"),
    )
    return row.select(
        money_out("_gmv").alias("gmv"), F.col("orders").cast("long"),
        F.coalesce(F.col("valid_orders"), F.lit(0)).cast("long").alias("valid_orders"),
        F.coalesce(F.col("refund_orders"), F.lit(0)).cast("long").alias("refund_orders"),
        ratio("_gmv", "valid_orders", 2).alias("aov"), money_out("_qty", None).alias("quantity"),
        money_out("_refund").alias("refund_amount"), ratio("refund_orders", "orders").alias("refund_rate"),
    )


def lines_by_channel(cleaned: DataFrame) -> DataFrame:
    g = _per_order(cleaned, "channel").groupBy("channel").agg(
        dsum("_gmv").alias("_gmv"), F.count(F.lit(1)).alias("orders"),
        F.sum("_refunded").alias("refund_orders"), dsum("_refund").alias("_refund"))
    return g.select(
        "channel", money_out("_gmv").alias("gmv"), F.col("orders").cast("long"),
        F.col("refund_orders").cast("long"), ratio("refund_orders", "orders").alias("refund_rate"),
        money_out("_refund").alias("refund_amount"),
    )


def _breakdown_exact(cleaned: DataFrame) -> DataFrame:
    valid = valid_lines(cleaned)
    month = F.date_format("order_ts", "yyyy-MM")
    keyed = valid.select(
        "amount",
        F.explode(F.array(
            F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("key")),
            F.struct(F.lit("month").alias("dimension"), month.alias("key")),
            F.struct(F.lit("category").alias("dimension"), F.col("category").alias("key")),
        )).alias("d"),
        F.col("order_ts").isNull().alias("_undated"),
    ).filter(~((F.col("d.dimension") == "month") & F.col("_undated")))
    return keyed.groupBy(F.col("d.dimension").alias("dimension"),
                         F.coalesce(F.col("d.key"), F.lit(config.UNKNOWN)).alias("key")).agg(
        dsum("amount").alias("_value"))


def lines_breakdown(cleaned: DataFrame) -> DataFrame:
    return _breakdown_exact(cleaned).select("dimension", "key", money_out("_value", None).alias("value"))


def top_with_other(cleaned: DataFrame, dimension: str = "category", keep: int = 5, limit: int = 6) -> DataFrame:
    """Top groups of one breakdown dimension plus an 'other' group when there are too many.

    The ranking runs over the aggregated groups of one dimension (one row per
    channel, month or category), not over lines.
    """
    rows = _breakdown_exact(cleaned).filter((F.col("dimension") == dimension) & (F.col("_value") > 0))
    w = Window.orderBy(F.col("_value").desc(), F.col("key").asc())
    ranked = rows.select("key", "_value", F.row_number().over(w).alias("_rank"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    many = F.col("_n") > limit
    grouped = ranked.select(
        F.when(many & (F.col("_rank") > keep), F.lit(config.OTHER)).otherwise(F.col("key")).alias("key"),
        "_value",
    ).groupBy("key").agg(dsum("_value").alias("_value"))
    total = grouped.agg(dsum("_value").alias("_total"))
    return grouped.crossJoin(F.broadcast(total)).select(
        "key", money_out("_value", None).alias("value"), ratio("_value", "_total", None).alias("share"))


def _lags(cleaned: DataFrame) -> DataFrame:
    shipped = F.col("order_ts").isNotNull() & F.col("shipped_ts").isNotNull()
    delivered = F.col("shipped_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    ship_lag = F.when(shipped, floor_days("order_ts", "shipped_ts"))
    delivery_lag = F.when(delivered, floor_days("shipped_ts", "delivered_ts"))
    return cleaned.select(
        shipped.alias("_s"), delivered.alias("_d"), ship_lag.alias("_sl"), delivery_lag.alias("_dl"),
        F.coalesce(ship_lag > F.col("ship_sla_days"), F.lit(False)).alias("_late"),
        F.coalesce(delivery_lag > F.col("delivery_sla_days"), F.lit(False)).alias("_over"),
    )


def lines_fulfilment(cleaned: DataFrame) -> DataFrame:
    row = _lags(cleaned).agg(
        F.count_if("_s").alias("shipped_lines"), F.count_if("_late").alias("late_lines"),
        F.sum("_sl").alias("_sls"), F.count_if("_d").alias("delivered_lines"),
        F.count_if("_over").alias("overdue_lines"), F.sum("_dl").alias("_dls"),
    )
    return row.select(
        F.col("shipped_lines").cast("long"), F.col("late_lines").cast("long"),
        ratio("late_lines", "shipped_lines").alias("late_rate"),
        ratio("_sls", "shipped_lines", None).alias("mean_ship_lag"),
        F.col("delivered_lines").cast("long"), F.col("overdue_lines").cast("long"),
        ratio("overdue_lines", "delivered_lines").alias("overdue_rate"),
        ratio("_dls", "delivered_lines", None).alias("mean_delivery_lag"),
    )


def lines_rfm_segments(cleaned: DataFrame) -> DataFrame:
    """RFM segments of uploaded lines; all four segments are listed, empty ones with zeros."""
    dated = valid_lines(cleaned).filter((F.col("user_id") != config.UNKNOWN) & F.col("order_ts").isNotNull())
    per_order = dated.groupBy("user_id", "order_id").agg(
        F.max("order_ts").alias("_last"), dsum("amount").alias("_gmv"))
    base = per_order.groupBy("user_id").agg(
        F.max("_last").alias("last_order"), F.count(F.lit(1)).alias("frequency"), dsum("_gmv").alias("_monetary"))
    scored = rfm_score(base, recency=nearest_days)
    g = scored.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), dsum("_monetary").alias("_gmv"))
    labels = cleaned.sparkSession.createDataFrame([(s,) for s in config.SEGMENTS], "segment string")
    return labels.join(g, "segment", "left").select(
        "segment", F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        money_out(F.coalesce(F.col("_gmv"), F.lit(0).cast("decimal(28,4)")), None).alias("gmv"))


def _product_totals(cleaned: DataFrame) -> DataFrame:
    """Per product name key: the first spelling, exact gmv, orders and quantity."""
    valid = valid_lines(cleaned).withColumn("product_key", product_key("product_name"))
    per_order = valid.groupBy("product_key", "order_id").agg(
        F.min_by("product_name", "line_no").alias("_name"), F.min("line_no").alias("_first"),
        dsum("amount").alias("_gmv"), F.sum("quantity").alias("_qty"))
    return per_order.groupBy("product_key").agg(
        F.min_by("_name", "_first").alias("product_name"), dsum("_gmv").alias("_gmv"),
        F.count(F.lit(1)).alias("orders"), F.sum("_qty").alias("_qty"))


def lines_product_sales(cleaned: DataFrame) -> DataFrame:
    return _product_totals(cleaned).select(
        "product_key", "product_name", money_out("_gmv", None).alias("gmv"), F.col("orders").cast("long"),
        money_out(F.coalesce(F.col("_qty"), F.lit(0).cast("decimal(28,4)")), None).alias("quantity"))


def lines_top_products(cleaned: DataFrame) -> DataFrame:
    """The 15 products with the highest valid GMV and their share of the whole."""
    return top_products(_product_totals(cleaned))


def lines_concentration(cleaned: DataFrame) -> DataFrame:
    """GMV of the top tenth of customers by spend and its share of all valid GMV."""
    return customer_concentration(valid_lines(cleaned)).drop("small_sample")


def lines_acquisition(cleaned: DataFrame) -> DataFrame:
    """New customers per month of their first valid line."""
    return acquisition(customer_totals_exact(valid_lines(cleaned)))


def lines_channel_traffic(cleaned: DataFrame, traffic: DataFrame) -> DataFrame:
    """Traffic funnel and rates per channel beside the valid GMV of its lines."""
    return channel_funnel(traffic, valid_lines(cleaned))


def lines_brand_top(cleaned: DataFrame, catalog_raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Top brands of valid lines; a SKU's brand comes from its first catalog listing."""
    per_sku = valid_lines(cleaned).groupBy("sku").agg(dsum("amount").alias("_gmv"))
    first = catalog_raw.withColumn("_rn", F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.col("line_no").asc()))).filter(F.col("_rn") == 1)
    brands = first.select(F.col("product_id").alias("sku"), "brand")
    joined = per_sku.join(brands, "sku", "left").select(
        F.coalesce(F.col("brand"), F.lit(config.UNKNOWN)).alias("brand"), "_gmv")
    g = joined.groupBy("brand").agg(dsum("_gmv").alias("_gmv"))
    top = g.orderBy(F.col("_gmv").desc(), F.col("brand").asc()).limit(top_n)
    return top.select("brand", money_out("_gmv", None).alias("gmv"))


def lines_sell_through(cleaned: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    on_sale = catalog_raw.filter(F.col("sale_status") == config.ON_SALE)
    sold = valid_lines(cleaned).select(F.col("sku").alias("product_id")).distinct()
    listed = on_sale.agg(F.count(F.lit(1)).alias("on_sale_listings"))
    hit = on_sale.join(sold, "product_id", "left_semi").agg(F.count(F.lit(1)).alias("sold_listings"))
    return listed.crossJoin(hit).select(
        F.col("on_sale_listings").cast("long"), F.col("sold_listings").cast("long"),
        ratio("sold_listings", "on_sale_listings").alias("rate"))


def lines_refund_reasons(cleaned: DataFrame) -> DataFrame:
    refunded = cleaned.filter(F.col("status") == config.REFUNDED)
    reason = F.when(F.coalesce(F.col("refund_reason"), F.lit("")) == "", F.lit(config.UNKNOWN)) \
        .otherwise(F.col("refund_reason"))
    return refunded.groupBy(reason.alias("refund_reason")).agg(F.count(F.lit(1)).cast("long").alias("lines"))


def latest_orders(cleaned: DataFrame, n: int = 500) -> DataFrame:
    """The newest lines, undated last; a bounded top-n, not a full sort."""
    cols = ("line_no", "order_id", "order_ts", "channel", "product_name", "category", "quantity", "amount",
            "user_id", "status")
    return cleaned.orderBy(F.col("order_ts").desc_nulls_last(), F.col("line_no").asc()).limit(n).select(*cols)


# --- Reference SQL (DuckDB) ----------------------------------------------------------

def _cell_sql(name: str) -> str:
    return f"coalesce({strip_outer_sql(name)}, '')"


def _status_sql(t: str) -> str:
    low = f"lower({t})"
    branches = " ".join(f"WHEN regexp_matches({low}, '{p}') THEN '{label}'" for label, p in STATUS_RULES[:3])
    label, p = STATUS_RULES[3]
    return f"(CASE {branches} WHEN {t} = '' OR regexp_matches({low}, '{p}') THEN '{label}' ELSE {t} END)"


LINES_CTE = f"""
lines_mapped AS (
  SELECT line_no,
    CASE WHEN {_cell_sql('order_id')} = '' THEN 'row-' || CAST(line_no AS VARCHAR) ELSE {_cell_sql('order_id')} END AS order_id,
    {', '.join(f"{_cell_sql(c)} AS {c}" for c in _TEXT)},
    {', '.join(f"{lenient_number_sql(c)} AS {c}" for c in _NUMBERS)},
    {_status_sql(_cell_sql('status'))} AS status
  FROM upload_lines
),
lines_merged AS (
  SELECT min(line_no) AS line_no, order_id, {', '.join(_TEXT)}, {', '.join(_NUMBERS)}, status
  FROM lines_mapped GROUP BY ALL
),
lines AS (
  SELECT line_no, order_id, {parse_timestamp_sql('order_date')} AS order_ts,
    CASE WHEN channel = '' THEN '{config.UNKNOWN}' ELSE channel END AS channel,
    CASE WHEN sku = '' THEN '{config.UNKNOWN}' ELSE sku END AS sku,
    CASE WHEN product_name = '' THEN '{config.NO_PRODUCT_NAME}' ELSE product_name END AS product_name,
    CASE WHEN category = '' THEN '{config.NO_CATEGORY}' ELSE category END AS category,
    unit_price, quantity, coalesce(TRY_CAST(unit_price * quantity AS DECIMAL(18,4)), amount) AS amount,
    CASE WHEN user_id = '' THEN '{config.UNKNOWN}' ELSE user_id END AS user_id,
    province, status, carrier, ship_sla_days, delivery_sla_days,
    {parse_timestamp_sql('shipped_at')} AS shipped_ts, {parse_timestamp_sql('delivered_at')} AS delivered_ts,
    refund_reason
  FROM lines_merged
),
lines_valid AS (
  SELECT * FROM lines WHERE status NOT IN ('{config.REFUNDED}', '{config.CANCELLED}', '{config.UNPAID}') AND amount IS NOT NULL
)"""

_LW = f"WITH {LINES_CTE}"

CLEAN_UPLOAD_LINES_SQL = f"""{_LW}
SELECT line_no, order_id, order_ts, channel, sku, product_name, category,
  CAST(unit_price AS DOUBLE) AS unit_price, CAST(quantity AS DOUBLE) AS quantity, CAST(amount AS DOUBLE) AS amount,
  user_id, province, status, carrier, CAST(ship_sla_days AS DOUBLE) AS ship_sla_days,
  CAST(delivery_sla_days AS DOUBLE) AS delivery_sla_days, shipped_ts, delivered_ts, refund_reason
FROM lines"""

_P = lenient_number_sql("unit_price")
_Q = lenient_number_sql("quantity")
_A = lenient_number_sql("amount")
_PROFILE_MEASURES = {
    "rows": "count(*)",
    "unique_ids": f"count(DISTINCT CASE WHEN {_cell_sql('order_id')} = '' THEN 'row-' || CAST(line_no AS VARCHAR) ELSE {_cell_sql('order_id')} END)",
    "duplicates": "count(*) - (SELECT count(*) FROM lines)",
    "missing_dates": f"count(*) FILTER (WHERE {parse_timestamp_sql('order_date')} IS NULL)",
    "missing_prices": f"count(*) FILTER (WHERE {_P} IS NULL)",
    "missing_quantities": f"count(*) FILTER (WHERE {_Q} IS NULL)",
    "zero_quantities": f"count(*) FILTER (WHERE {_Q} = 0)",
    "negative_quantities": f"count(*) FILTER (WHERE {_Q} < 0)",
    "missing_amounts": f"count(*) FILTER (WHERE {_A} IS NULL AND NOT ({_P} IS NOT NULL AND {_Q} IS NOT NULL))",
    "amount_mismatches": f"count(*) FILTER (WHERE abs({_A} - {_P} * {_Q}) > 0.01)",
    "missing_channels": f"count(*) FILTER (WHERE {_cell_sql('channel')} = '')",
    "missing_skus": f"count(*) FILTER (WHERE {_cell_sql('sku')} = '')",
    "missing_users": f"count(*) FILTER (WHERE {_cell_sql('user_id')} = '')",
}

PROFILE_UPLOAD_LINES_SQL = f"""{_LW},
p AS (SELECT {', '.join(f'{v} AS {k}' for k, v in _PROFILE_MEASURES.items())} FROM upload_lines)
{' UNION ALL '.join(f"SELECT '{k}' AS measure, CAST({k} AS BIGINT) AS count, {ratio_sql(k, 'rows')} AS share FROM p" for k in _PROFILE_MEASURES)}"""

_PER_ORDER = f"""
  sum(amount) FILTER (WHERE v) AS gmv, max(CAST(v AS INTEGER)) AS is_valid,
  max(CAST(status = '{config.REFUNDED}' AS INTEGER)) AS is_refunded,
  coalesce(sum(quantity) FILTER (WHERE v), 0) AS qty,
  coalesce(sum(abs(amount)) FILTER (WHERE status = '{config.REFUNDED}'), 0) AS refund"""

_FLAGGED = f"""flagged AS (SELECT *, status NOT IN ('{config.REFUNDED}', '{config.CANCELLED}', '{config.UNPAID}')
  AND amount IS NOT NULL AS v FROM lines)"""

LINES_KPI_SQL = f"""{_LW}, {_FLAGGED},
o AS (SELECT order_id, {_PER_ORDER} FROM flagged GROUP BY order_id)
SELECT {money_out_sql('coalesce(sum(gmv), 0)')} AS gmv, count(*) AS orders,
  CAST(coalesce(sum(is_valid), 0) AS BIGINT) AS valid_orders, CAST(coalesce(sum(is_refunded), 0) AS BIGINT) AS refund_orders,
  {ratio_sql('coalesce(sum(gmv), 0)', 'sum(is_valid)', 2)} AS aov, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS quantity,
  {money_out_sql('coalesce(sum(refund), 0)')} AS refund_amount, {ratio_sql('sum(is_refunded)', 'count(*)')} AS refund_rate
FROM o"""

LINES_BY_CHANNEL_SQL = f"""{_LW}, {_FLAGGED},
o AS (SELECT channel, order_id, {_PER_ORDER} FROM flagged GROUP BY channel, order_id)
SELECT channel, {money_out_sql('coalesce(sum(gmv), 0)')} AS gmv, count(*) AS orders,
  CAST(sum(is_refunded) AS BIGINT) AS refund_orders, {ratio_sql('sum(is_refunded)', 'count(*)')} AS refund_rate,
  {money_out_sql('coalesce(sum(refund), 0)')} AS refund_amount
FROM o GROUP BY channel"""

LINES_BREAKDOWN_CTE = f"""{_LW},
lines_breakdown AS (
  SELECT 'channel' AS dimension, coalesce(channel, '{config.UNKNOWN}') AS key, sum(amount) AS value_dec FROM lines_valid GROUP BY 2
  UNION ALL SELECT 'month', strftime(order_ts, '%Y-%m'), sum(amount) FROM lines_valid WHERE order_ts IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'category', coalesce(category, '{config.UNKNOWN}'), sum(amount) FROM lines_valid GROUP BY 2
)"""

LINES_BREAKDOWN_SQL = f"{LINES_BREAKDOWN_CTE} SELECT dimension, key, CAST(value_dec AS DOUBLE) AS value FROM lines_breakdown"

TOP_WITH_OTHER_SQL = f"""{LINES_BREAKDOWN_CTE},
r AS (SELECT key, value_dec, row_number() OVER (ORDER BY value_dec DESC, key) AS rk, count(*) OVER () AS n
      FROM lines_breakdown WHERE dimension = 'category' AND value_dec > 0),
g AS (SELECT CASE WHEN n > 6 AND rk > 5 THEN '{config.OTHER}' ELSE key END AS key, sum(value_dec) AS v FROM r GROUP BY 1)
SELECT key, CAST(v AS DOUBLE) AS value, CAST(v AS DOUBLE) / CAST((SELECT sum(v) FROM g) AS DOUBLE) AS share FROM g"""

LINES_FULFILMENT_SQL = f"""{_LW},
l AS (SELECT order_ts IS NOT NULL AND shipped_ts IS NOT NULL AS s, shipped_ts IS NOT NULL AND delivered_ts IS NOT NULL AS d,
        CASE WHEN order_ts IS NOT NULL AND shipped_ts IS NOT NULL THEN {floor_days_sql('order_ts', 'shipped_ts')} END AS sl,
        CASE WHEN shipped_ts IS NOT NULL AND delivered_ts IS NOT NULL THEN {floor_days_sql('shipped_ts', 'delivered_ts')} END AS dl,
        ship_sla_days, delivery_sla_days FROM lines),
f AS (SELECT *, coalesce(sl > ship_sla_days, false) AS late, coalesce(dl > delivery_sla_days, false) AS over FROM l)
SELECT count(*) FILTER (WHERE s) AS shipped_lines, count(*) FILTER (WHERE late) AS late_lines,
  {ratio_sql('count(*) FILTER (WHERE late)', 'count(*) FILTER (WHERE s)')} AS late_rate,
  {ratio_sql('sum(sl)', 'count(*) FILTER (WHERE s)', None)} AS mean_ship_lag,
  count(*) FILTER (WHERE d) AS delivered_lines, count(*) FILTER (WHERE over) AS overdue_lines,
  {ratio_sql('count(*) FILTER (WHERE over)', 'count(*) FILTER (WHERE d)')} AS overdue_rate,
  {ratio_sql('sum(dl)', 'count(*) FILTER (WHERE d)', None)} AS mean_delivery_lag
FROM f"""

LINES_RFM_SEGMENTS_SQL = f"""{_LW},{rfm_cte_sql('lines_valid', nearest_days_sql, 'count(DISTINCT order_id)')},
labels AS (SELECT * FROM (VALUES {', '.join(f"('{s}')" for s in config.SEGMENTS)}) t(segment)),
g AS (SELECT segment, count(*) AS customers, sum(monetary_dec) AS gmv FROM rfm GROUP BY segment)
SELECT labels.segment, coalesce(g.customers, 0) AS customers, CAST(coalesce(g.gmv, 0) AS DOUBLE) AS gmv
FROM labels LEFT JOIN g USING (segment)"""

LINES_PRODUCT_SALES_SQL = f"""{_LW},
k AS (SELECT *, {product_key_sql('product_name')} AS product_key FROM lines_valid)
SELECT product_key, arg_min(product_name, line_no) AS product_name, CAST(sum(amount) AS DOUBLE) AS gmv,
  count(DISTINCT order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS quantity
FROM k GROUP BY product_key"""

LINES_BRAND_TOP_SQL = f"""{_LW},
c AS (SELECT product_id, brand FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1),
b AS (SELECT coalesce(c.brand, '{config.UNKNOWN}') AS brand, sum(l.amount) AS gmv
      FROM lines_valid l LEFT JOIN c ON l.sku = c.product_id GROUP BY 1)
SELECT brand, CAST(gmv AS DOUBLE) AS gmv FROM b ORDER BY gmv DESC, brand LIMIT 10"""

LINES_SELL_THROUGH_SQL = f"""{_LW},
s AS (SELECT * FROM product_catalog WHERE sale_status = '{config.ON_SALE}'),
h AS (SELECT count(*) AS n FROM s WHERE product_id IN (SELECT sku FROM lines_valid))
SELECT (SELECT count(*) FROM s) AS on_sale_listings, h.n AS sold_listings,
  {ratio_sql('h.n', '(SELECT count(*) FROM s)')} AS rate FROM h"""

LINES_REFUND_REASONS_SQL = f"""{_LW}
SELECT CASE WHEN coalesce(refund_reason, '') = '' THEN '{config.UNKNOWN}' ELSE refund_reason END AS refund_reason,
  count(*) AS lines
FROM lines WHERE status = '{config.REFUNDED}' GROUP BY 1"""

LATEST_ORDERS_SQL = f"""{_LW}
SELECT line_no, order_id, order_ts, channel, product_name, category, CAST(quantity AS DOUBLE) AS quantity,
  CAST(amount AS DOUBLE) AS amount, user_id, status
FROM lines ORDER BY order_ts DESC NULLS LAST, line_no LIMIT 500"""


def basket_size(cleaned: DataFrame) -> DataFrame:
    """Orders of an upload by how many lines and distinct SKUs they hold.

    One row per order first (a two-level aggregation), then one row per
    (lines, skus) pair with its count and share of all orders.
    """
    per_order = cleaned.groupBy("order_id", "sku").agg(F.count(F.lit(1)).alias("_n")).groupBy("order_id").agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("skus"))
    g = per_order.groupBy("lines", "skus").agg(F.count(F.lit(1)).alias("orders"))
    total = g.agg(F.sum("orders").alias("_all"))
    return g.crossJoin(F.broadcast(total)).select(
        F.col("lines").cast("long"), F.col("skus").cast("long"), F.col("orders").cast("long"),
        ratio("orders", "_all").alias("share"))


BASKET_SIZE_SQL = f"""{_LW},
o AS (SELECT order_id, count(*) AS lines, count(DISTINCT sku) AS skus FROM lines GROUP BY order_id),
g AS (SELECT lines, skus, count(*) AS orders FROM o GROUP BY 1, 2)
SELECT lines, skus, orders, {ratio_sql('orders', '(SELECT sum(orders) FROM g)')} AS share FROM g"""

LINES_TOP_PRODUCTS_SQL = f"""WITH p AS ({LINES_PRODUCT_SALES_SQL}),
r AS (SELECT CAST(row_number() OVER w AS INTEGER) AS rank, *, gmv / nullif(sum(gmv) OVER (), 0) AS gmv_share,
        sum(gmv) OVER w / nullif(sum(gmv) OVER (), 0) AS cumulative_share
      FROM p WINDOW w AS (ORDER BY gmv DESC, product_key))
SELECT rank, product_key, product_name, gmv, orders, quantity, gmv_share, cumulative_share FROM r WHERE rank <= 15"""

_LINE_CUSTOMERS = f"""{_LW},
c AS (SELECT user_id, sum(amount) AS spend, min(order_ts) AS first_order
      FROM lines_valid WHERE user_id <> '{config.UNKNOWN}' GROUP BY 1)"""

LINES_CONCENTRATION_SQL = f"""{_LINE_CUSTOMERS},
n AS (SELECT count(*) AS n, CAST(greatest(1, round_even(count(*) * 0.1, 0)) AS BIGINT) AS k FROM c),
t AS (SELECT sum(spend) AS top FROM (SELECT spend, row_number() OVER (ORDER BY spend DESC, user_id) AS r FROM c), n WHERE r <= k)
SELECT n AS customer_count, k AS top_customers, {money_out_sql('top')} AS top_gmv,
  {ratio_sql('top', '(SELECT sum(amount) FROM lines_valid)')} AS top_gmv_share
FROM n, t WHERE n > 0"""

LINES_ACQUISITION_SQL = f"""{_LINE_CUSTOMERS}
SELECT strftime(first_order, '%Y-%m') AS month, count(*) AS new_customers FROM c WHERE first_order IS NOT NULL GROUP BY 1"""
