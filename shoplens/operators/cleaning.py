"""Profiling and cleaning of detail order rows (one order, one product per row).

Cleaning keeps the first row of each order id in file order (``line_no``),
parses dates and money, recomputes the line amount from price and quantity,
fills unknown dimensions and flags the rows that count towards GMV.

Deduplication is a ``row_number() == 1`` window partitioned by order id. Spark
plans it with a partial group limit before the shuffle, so a hot key (all rows
without an order id form one group) is cut to one row per map task before it
is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.parsing import (
    MONEY, money, money_sql, parse_timestamp, parse_timestamp_sql, plain_decimal,
    plain_decimal_sql, strip_outer,
)

CLEAN_COLUMNS = (
    "order_id", "line_no", "raw_date", "order_ts", "channel", "product_id", "product_name",
    "unit_price", "quantity", "source_amount", "amount", "user_id", "province", "status",
    "category", "ship_sla_days", "carrier", "delivery_sla_days", "shipped_ts", "delivered_ts",
    "refund_reason", "is_valid",
)

_FILLED = ("channel", "product_id", "product_name", "user_id", "province", "category", "carrier")


def keep_first(df: DataFrame, key: str | list[str], order: str = "line_no") -> DataFrame:
    """One row per key (nulls form one group): the row with the smallest ``order``."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def line_amount(price: Column, quantity: Column) -> Column:
    """price × quantity as money; null if either is null (0 for zero quantity)."""
    return (price * quantity).try_cast(MONEY)


def is_valid_status(status: Column, invalid=config.DETAIL_INVALID_STATUSES) -> Column:
    """False exactly for the invalid statuses; a null status is valid."""
    return ~F.coalesce(status.isin(*invalid), F.lit(False))


def _optional(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def clean_detail_orders(raw: DataFrame) -> DataFrame:
    """Deduplicate and type raw detail rows; see the module docstring."""
    first = keep_first(raw, "order_id")
    # Strip the time texts once; the parsers below read each stripped text several times.
    first = first.select(
        "*",
        *[strip_outer(_optional(first, c)).alias(f"_{c}") for c in ("order_date", "shipped_at", "delivered_at")],
    )
    price = money("unit_price")
    quantity = plain_decimal("quantity")
    cols = {
        "order_id": F.col("order_id"),
        "line_no": F.col("line_no"),
        "raw_date": F.col("order_date"),
        "order_ts": parse_timestamp("_order_date", stripped=True),
        "channel": F.col("channel"),
        "product_id": F.col("product_id"),
        "product_name": F.col("product_name"),
        "unit_price": price,
        "quantity": quantity,
        "source_amount": plain_decimal("amount"),
        "amount": line_amount(price, quantity),
        "user_id": F.col("user_id"),
        "province": F.col("province"),
        "status": F.col("status"),
        "category": _optional(first, "category"),
        "ship_sla_days": plain_decimal(_optional(first, "ship_sla_days")),
        "carrier": _optional(first, "carrier"),
        "delivery_sla_days": plain_decimal(_optional(first, "delivery_sla_days")),
        "shipped_ts": parse_timestamp("_shipped_at", stripped=True),
        "delivered_ts": parse_timestamp("_delivered_at", stripped=True),
        "refund_reason": _optional(first, "refund_reason"),
        "is_valid": is_valid_status(F.col("status")),
    }
    for name in _FILLED:
        cols[name] = F.coalesce(cols[name], F.lit(config.UNKNOWN))
    return first.select(*[c.alias(n) for n, c in cols.items()])


def valid_orders(cleaned: DataFrame) -> DataFrame:
    """Rows that count towards GMV: valid status and a known amount."""
    return cleaned.filter(F.col("is_valid") & F.col("amount").isNotNull())


def profile_raw_orders(raw: DataFrame) -> DataFrame:
    """Fourteen data-quality counts over raw rows, before deduplication."""
    price = money("unit_price")
    quantity = plain_decimal("quantity")
    amount = plain_decimal("amount")
    ids = F.count_distinct("order_id") + F.max(F.col("order_id").isNull().cast("int"))
    mismatch = F.abs(amount - price * quantity) > F.lit(config.MONEY_TOLERANCE)
    row = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("unique_orders"),
        (F.count(F.lit(1)) - F.coalesce(ids, F.lit(0))).alias("duplicate_rows"),
        F.count_if(F.col("order_date").isNull()).alias("missing_dates"),
        F.count_if(price.isNull()).alias("bad_prices"),
        F.count_if(quantity.isNull()).alias("missing_quantities"),
        F.count_if(quantity == 0).alias("zero_quantities"),
        F.count_if(quantity < 0).alias("negative_quantities"),
        F.count_if(amount.isNull()).alias("missing_amounts"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("amount_mismatches"),
        F.count_if(F.col("channel").isNull()).alias("missing_channels"),
        F.count_if(F.col("product_id").isNull()).alias("missing_product_ids"),
        F.count_if(F.col("user_id").isNull()).alias("missing_user_ids"),
        F.count_if(F.col("province").isNull()).alias("missing_provinces"),
    )
    return row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in row.columns])


def cleaning_log(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Counts over the cleaned table, beside the duplicates the cleaning removed."""
    supplied = [c for c in config.DETAIL_OPTIONAL if c in raw.columns]
    absent = [c for c in config.DETAIL_OPTIONAL if c not in raw.columns]
    stats = cleaned.agg(
        F.count(F.lit(1)).alias("rows_after_dedup"),
        F.count_if(F.col("order_ts").isNull()).alias("null_dates"),
        F.count_if(F.col("unit_price").isNull()).alias("null_prices"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        F.count_if(F.col("shipped_ts").isNotNull()).alias("rows_with_ship_time"),
        F.count_if(F.col("delivered_ts").isNotNull()).alias("rows_with_delivery_time"),
        F.count_if(F.col("refund_reason").isNotNull()).alias("rows_with_refund_reason"),
    )
    dupes = profile_raw_orders(raw).select("duplicate_rows")
    return stats.crossJoin(dupes).select(
        F.col("rows_after_dedup").cast("long"),
        F.col("duplicate_rows").alias("duplicates_removed"),
        *[F.col(c).cast("long") for c in stats.columns[1:]],
        F.array(*[F.lit(c) for c in supplied]).cast("array<string>").alias("optional_supplied"),
        F.array(*[F.lit(c) for c in absent]).cast("array<string>").alias("optional_absent"),
    )


_AUDIT_DATES = ("order_date", "shipped_at", "delivered_at")
_AUDIT_NUMBERS = ("unit_price", "quantity", "amount")


def _plain_text(dec: Column) -> Column:
    """Decimal as plain text without trailing zeros: 1299.5, -2."""
    s = dec.cast("string")
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)


def raw_value_audit(raw: DataFrame) -> DataFrame:
    """How each distinct raw date and money text parses.

    The raw columns are unpivoted and grouped first, so each distinct text is
    parsed once; hot values are combined map-side by the partial aggregate.
    """
    cols = list(_AUDIT_DATES + _AUDIT_NUMBERS)
    long = raw.select(*cols).unpivot([], cols, "column_name", "raw").filter(F.col("raw").isNotNull())
    counted = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))
    name, text = F.col("column_name"), F.col("raw")
    parsed = (
        F.when(name.isin(*_AUDIT_DATES), F.date_format(parse_timestamp(text), "yyyy-MM-dd HH:mm:ss"))
        .when(name == "unit_price", _plain_text(money(text)))
        .otherwise(_plain_text(plain_decimal(text)))
    )
    return counted.select("column_name", "raw", F.col("rows").cast("long"), parsed.alias("parsed"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

def cleaned_detail_cte(source: str = "order_rows") -> str:
    """``cleaned`` and ``valid`` CTE bodies over the raw detail table."""
    price = money_sql("unit_price")
    qty = plain_decimal_sql("quantity")
    filled = {c: f"coalesce({c}, '{config.UNKNOWN}')" for c in _FILLED}
    return f"""
first_rows AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
),
cleaned AS (
  SELECT order_id, line_no, order_date AS raw_date,
    {parse_timestamp_sql('order_date')} AS order_ts,
    {filled['channel']} AS channel, {filled['product_id']} AS product_id,
    {filled['product_name']} AS product_name,
    {price} AS unit_price, {qty} AS quantity,
    {plain_decimal_sql('amount')} AS source_amount,
    TRY_CAST({price} * {qty} AS DECIMAL(18,4)) AS amount,
    {filled['user_id']} AS user_id, {filled['province']} AS province, status,
    {filled['category']} AS category, {plain_decimal_sql('ship_sla_days')} AS ship_sla_days,
    {filled['carrier']} AS carrier, {plain_decimal_sql('delivery_sla_days')} AS delivery_sla_days,
    {parse_timestamp_sql('shipped_at')} AS shipped_ts,
    {parse_timestamp_sql('delivered_at')} AS delivered_ts,
    refund_reason,
    NOT coalesce(status IN ('{config.REFUNDED}', '{config.CANCELLED}'), false) AS is_valid
  FROM first_rows
),
valid AS (SELECT * FROM cleaned WHERE is_valid AND amount IS NOT NULL)"""


CLEAN_DETAIL_ORDERS_SQL = f"WITH {cleaned_detail_cte()} SELECT * FROM cleaned"

# Empty text and null are the same once written as CSV.
CLEANED_ORDERS_CSV_SQL = f"""WITH {cleaned_detail_cte()}
SELECT order_id, line_no, raw_date, CAST(order_ts AS DATE) AS order_day, * EXCLUDE (order_id, line_no, raw_date, order_ts)
FROM (SELECT * REPLACE ({', '.join(f"nullif({c}, '') AS {c}" for c in ('order_id', 'raw_date', *_FILLED, 'status', 'refund_reason'))}) FROM cleaned)"""

VALID_ORDERS_SQL = f"WITH {cleaned_detail_cte()} SELECT * FROM valid"


def _profile_select_sql() -> str:
    price = money_sql("unit_price")
    qty = plain_decimal_sql("quantity")
    amt = plain_decimal_sql("amount")
    return f"""
SELECT count(*) AS rows,
  count(DISTINCT order_id) AS unique_orders,
  count(*) - count(DISTINCT order_id) - CAST(coalesce(max(CAST(order_id IS NULL AS INTEGER)), 0) AS BIGINT) AS duplicate_rows,
  count(*) FILTER (WHERE order_date IS NULL) AS missing_dates,
  count(*) FILTER (WHERE {price} IS NULL) AS bad_prices,
  count(*) FILTER (WHERE {qty} IS NULL) AS missing_quantities,
  count(*) FILTER (WHERE {qty} = 0) AS zero_quantities,
  count(*) FILTER (WHERE {qty} < 0) AS negative_quantities,
  count(*) FILTER (WHERE {amt} IS NULL) AS missing_amounts,
  count(*) FILTER (WHERE abs({amt} - {price} * {qty}) > 0.01) AS amount_mismatches,
  count(*) FILTER (WHERE channel IS NULL) AS missing_channels,
  count(*) FILTER (WHERE product_id IS NULL) AS missing_product_ids,
  count(*) FILTER (WHERE user_id IS NULL) AS missing_user_ids,
  count(*) FILTER (WHERE province IS NULL) AS missing_provinces
FROM order_rows"""


PROFILE_RAW_ORDERS_SQL = _profile_select_sql()

CLEANING_LOG_SQL = f"""
WITH {cleaned_detail_cte()},
profile AS ({_profile_select_sql()})
SELECT count(*) AS rows_after_dedup,
  any_value(profile.duplicate_rows) AS duplicates_removed,
  count(*) FILTER (WHERE order_ts IS NULL) AS null_dates,
  count(*) FILTER (WHERE unit_price IS NULL) AS null_prices,
  count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
  count(*) FILTER (WHERE is_valid) AS valid_rows,
  count(*) FILTER (WHERE NOT is_valid) AS invalid_rows,
  count(*) FILTER (WHERE shipped_ts IS NOT NULL) AS rows_with_ship_time,
  count(*) FILTER (WHERE delivered_ts IS NOT NULL) AS rows_with_delivery_time,
  count(*) FILTER (WHERE refund_reason IS NOT NULL) AS rows_with_refund_reason,
  ['category', 'ship_sla_days', 'carrier', 'delivery_sla_days', 'shipped_at', 'delivered_at', 'refund_reason'] AS optional_supplied,
  CAST([] AS VARCHAR[]) AS optional_absent
FROM cleaned, profile
"""


def _plain_text_sql(expr: str) -> str:
    s = f"CAST({expr} AS VARCHAR)"
    return f"(CASE WHEN contains({s}, '.') THEN regexp_replace(regexp_replace({s}, '0+$', ''), '\\.$', '') ELSE {s} END)"


RAW_VALUE_AUDIT_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT order_date, shipped_at, delivered_at, unit_price, quantity, amount FROM order_rows)
  ON order_date, shipped_at, delivered_at, unit_price, quantity, amount
  INTO NAME column_name VALUE raw
),
counted AS (
  SELECT column_name, raw, count(*) AS rows FROM long WHERE raw IS NOT NULL GROUP BY ALL
)
SELECT column_name, raw, rows,
  CASE WHEN column_name IN ('order_date', 'shipped_at', 'delivered_at')
         THEN strftime({parse_timestamp_sql('raw')}, '%Y-%m-%d %H:%M:%S')
       WHEN column_name = 'unit_price' THEN {_plain_text_sql(money_sql('raw'))}
       ELSE {_plain_text_sql(plain_decimal_sql('raw'))} END AS parsed
FROM counted
"""
