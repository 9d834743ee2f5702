"""What is wrong in the raw order rows: ids whose rows disagree, and a register of every problem row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.parsing import MONEY, money, money_sql, parse_timestamp, parse_timestamp_sql, plain_decimal, plain_decimal_sql
from .cleaning import is_valid_status, line_amount

_PLACE = ("line_no", "received_at")


def order_revisions(raw: DataFrame) -> DataFrame:
    """Order ids whose rows disagree, what differs, and the effect on GMV of keeping the last row, not the first.

    Two rows disagree if any column besides their place and arrival time does;
    null is a value of its own. ``gmv_effect`` is the amount of the last row less
    that of the first, where a row that does not count towards GMV counts 0.
    Ids with one row drop out after a count, so only repeated ids are compared.
    """
    named = raw.filter(F.col("order_id").isNotNull())
    repeated = named.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("order_id")
    compared = sorted(c for c in raw.columns if c not in (*_PLACE, "order_id"))
    ends = F.struct("status", "unit_price", "quantity")
    groups = named.join(repeated, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min_by(ends, "line_no").alias("first"), F.max_by(ends, "line_no").alias("last"),
        *(F.struct(F.min(c).alias("low"), F.max(c).alias("high"), F.count(c).alias("known")).alias(f"_{c}") for c in compared))

    def differs(c: str) -> Column:
        low, high, known = (F.col(f"_{c}.{part}") for part in ("low", "high", "known"))
        return (known > 0) & ((low != high) | (known < F.col("rows")))

    def amount(row: str) -> Column:
        return line_amount(money(f"{row}.unit_price"), plain_decimal(f"{row}.quantity"))

    def counted(row: str) -> Column:
        return F.when(is_valid_status(F.col(f"{row}.status")), F.coalesce(F.col(f"{row}_amount"), F.lit(0).cast(MONEY))
                      ).otherwise(F.lit(0).cast(MONEY))

    changed = F.filter(F.array(*(F.when(differs(c), F.lit(c)) for c in compared)), lambda c: c.isNotNull())
    return groups.withColumns({"changed": changed, "first_amount": amount("first"), "last_amount": amount("last")}).filter(
        F.size("changed") > 0).select(
        "order_id", "rows", "changed", F.col("first.status").alias("first_status"), F.col("last.status").alias("last_status"),
        "first_amount", "last_amount", (counted("last") - counted("first")).cast(MONEY).alias("gmv_effect"))


def row_issues() -> dict[str, Column]:
    """Each problem that a raw order row can show by itself, and its condition."""
    price, quantity, amount = money("unit_price"), plain_decimal("quantity"), plain_decimal("amount")
    blank = {f"missing_{c}": F.col(c).isNull() for c in ("channel", "product_id", "user_id", "province")}
    return {
        "missing_date": F.col("order_date").isNull(),
        "bad_date": F.col("order_date").isNotNull() & parse_timestamp("order_date").isNull(),
        "bad_price": price.isNull(),
        "missing_quantity": quantity.isNull(),
        "zero_quantity": quantity == 0,
        "negative_quantity": quantity < 0,
        "missing_amount": amount.isNull(),
        "amount_mismatch": F.abs(amount - price * quantity) > F.lit(config.MONEY_TOLERANCE),
    } | blank


def order_issue_register(raw: DataFrame) -> DataFrame:
    """Every raw order row with a problem, and the sorted names of all its problems.

    A row is a duplicate if an earlier row has its order id; rows without an id
    count as one order. Those rows are compared with their first row directly
    and the others meet the repeated ids in a join, where a row without an id
    gets a key of its own. So such rows stay spread over all tasks.
    """
    found = raw.select("line_no", "order_id", *(F.when(test, F.lit(name)).alias(f"_{name}") for name, test in row_issues().items()))
    own = found.select("line_no", "order_id", F.array_compact(F.array(*(c for c in found.columns[2:]))).alias("own"))
    firsts = raw.groupBy("order_id").agg(F.min("line_no").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    unnamed = firsts.filter(F.col("order_id").isNull()).agg(F.min("first").alias("first_unnamed"))
    named = firsts.filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("key"), F.lit(-1).alias("alone"), "first")
    rows = own.withColumns({"key": F.coalesce("order_id", F.lit("")),
                            "alone": F.when(F.col("order_id").isNull(), F.col("line_no")).otherwise(-1)})
    first = F.when(F.col("order_id").isNull(), F.col("first_unnamed")).otherwise(F.col("first"))
    joined = rows.join(named, ["key", "alone"], "left").crossJoin(F.broadcast(unnamed))
    repeated = F.when(F.col("line_no") > first, F.array(F.lit("duplicate"))).otherwise(F.array().cast("array<string>"))
    return joined.select("line_no", "order_id", F.array_sort(F.concat("own", repeated)).alias("issues")).filter(
        F.size("issues") > 0)


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_P, _Q, _A = money_sql("unit_price"), plain_decimal_sql("quantity"), plain_decimal_sql("amount")
_COMPARED = sorted(c for c in (*config.DETAIL_REQUIRED, *config.DETAIL_OPTIONAL) if c != "order_id")
_LINE_AMOUNT = f"TRY_CAST({_P} * {_Q} AS DECIMAL(18,4))"


def _end_sql(name: str, pick: str) -> str:
    counts = f"CASE WHEN coalesce(status IN ('{config.REFUNDED}', '{config.CANCELLED}'), false) THEN 0 ELSE coalesce({_LINE_AMOUNT}, 0) END"
    return (f"{pick}({{'s': status, 'a': {_LINE_AMOUNT}, 'c': CAST({counts} AS DECIMAL(18,4))}}, line_no) AS {name}")


ORDER_REVISIONS_SQL = f"""
WITH g AS (
  SELECT order_id, count(*) AS rows, {_end_sql('f', 'arg_min')}, {_end_sql('l', 'arg_max')},
    [{', '.join(f"CASE WHEN count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) > 1 THEN '{c}' END" for c in _COMPARED)}] AS names
  FROM order_rows WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, rows, list_filter(names, lambda x: x IS NOT NULL) AS changed, f.s AS first_status, l.s AS last_status,
  f.a AS first_amount, l.a AS last_amount, CAST(l.c - f.c AS DECIMAL(18,4)) AS gmv_effect
FROM g WHERE len(list_filter(names, lambda x: x IS NOT NULL)) > 0"""

_ISSUES = {
    "amount_mismatch": f"abs({_A} - {_P} * {_Q}) > {config.MONEY_TOLERANCE}",
    "bad_date": f"order_date IS NOT NULL AND {parse_timestamp_sql('order_date')} IS NULL",
    "bad_price": f"{_P} IS NULL",
    "duplicate": "row_number() OVER (PARTITION BY order_id ORDER BY line_no) > 1",
    "missing_amount": f"{_A} IS NULL", "missing_channel": "channel IS NULL", "missing_date": "order_date IS NULL",
    "missing_product_id": "product_id IS NULL", "missing_province": "province IS NULL",
    "missing_quantity": f"{_Q} IS NULL", "missing_user_id": "user_id IS NULL",
    "negative_quantity": f"{_Q} < 0", "zero_quantity": f"{_Q} = 0",
}

ORDER_ISSUE_REGISTER_SQL = f"""
WITH i AS (
  SELECT line_no, order_id, [{', '.join(f"CASE WHEN {test} THEN '{name}' END" for name, test in _ISSUES.items())}] AS names
  FROM order_rows
)
SELECT line_no, order_id, list_filter(names, lambda x: x IS NOT NULL) AS issues FROM i
WHERE len(list_filter(names, lambda x: x IS NOT NULL)) > 0"""
