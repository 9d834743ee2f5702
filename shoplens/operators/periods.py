"""Sales over time: months as they stood when they closed, and trailing weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import money_out, money_out_sql, ratio, ratio_sql
from ..functions.parsing import money, money_sql, parse_timestamp, parse_timestamp_sql, plain_decimal, plain_decimal_sql
from .. import config
from .cleaning import cleaned_detail_cte, is_valid_status, keep_first, line_amount
from .sales import dsum, zero


def _month_number(time: Column | str) -> Column:
    return F.year(time) * 12 + F.month(time)


def month_close_restatement(raw: DataFrame) -> DataFrame:
    """Each order month's sales as known when it closed, beside the final figures.

    ``raw`` holds order rows with their arrival time, ``received_at``. At any
    time the valid row of an order is the first of the file (``line_no``) among
    those that have arrived, so a row that comes late can take the place of one
    that counted before. All closes are answered together: of each order and
    month of arrival only the first row matters, and such a row stands from its
    month until one with a smaller ``line_no`` arrives. Rows are thinned to one per
    order and month before they are gathered by order, so rows without an order
    id, which count as one order, cannot fill a task.

    Months without a valid row on either side are left out, as are undated rows.
    """
    arrived = keep_first(raw.withColumn("_known", _month_number("received_at")), ["order_id", "_known"])
    order = Window.partitionBy("order_id").orderBy("_known")
    earlier = F.min("line_no").over(order.rowsBetween(Window.unboundedPreceding, -1))
    standing = arrived.withColumn("_earlier", earlier).filter(
        F.col("_earlier").isNull() | (F.col("line_no") < F.col("_earlier"))).withColumn(
        "_until", F.lead("_known").over(order))
    rows = standing.select(
        "order_id", "_known", "_until", parse_timestamp("order_date").alias("order_ts"),
        line_amount(money("unit_price"), plain_decimal("quantity")).alias("amount"), is_valid_status(F.col("status")).alias("ok"),
    ).filter("ok and amount is not null and order_ts is not null")
    month = _month_number("order_ts")
    at_close = (F.col("_known") <= month) & (F.col("_until").isNull() | (F.col("_until") > month))
    final = F.col("_until").isNull()
    sums = rows.filter(at_close | final).groupBy(F.date_format("order_ts", "yyyy-MM").alias("month")).agg(
        F.count(F.when(at_close, F.col("order_id"))).alias("orders_at_close"),
        dsum(F.when(at_close, F.col("amount"))).alias("_close"),
        F.count(F.when(final, F.col("order_id"))).alias("orders_final"),
        dsum(F.when(final, F.col("amount"))).alias("_final"))
    change = F.col("_final") - F.col("_close")
    return sums.select(
        "month", "orders_at_close", money_out("_close").alias("gmv_at_close"), "orders_final",
        money_out("_final").alias("gmv_final"), money_out(change).alias("gmv_change"),
        ratio(change, "_close").alias("change_rate"))


def trailing_week_sales(valid: DataFrame) -> DataFrame:
    """GMV of each channel's day and of the seven days up to it, with the change against the seven days before.

    Days without sales have no row but count as days of a week: the windows
    range over calendar days, not over rows. They run over daily sums.
    """
    daily = valid.filter(F.col("order_ts").isNotNull()).groupBy("channel", F.to_date("order_ts").alias("day")).agg(
        dsum("amount").alias("_gmv"))
    days = Window.partitionBy("channel").orderBy(F.unix_date("day"))
    weeks = daily.withColumns({
        "_week": F.sum("_gmv").over(days.rangeBetween(-6, 0)),
        "_before": F.coalesce(F.sum("_gmv").over(days.rangeBetween(-13, -7)), zero())})
    return weeks.select(
        "channel", "day", money_out("_gmv").alias("gmv"), money_out("_week").alias("gmv_week"),
        money_out("_before").alias("gmv_week_before"),
        ratio(F.col("_week") - F.col("_before"), "_before").alias("change"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_PRICE, _QUANTITY = money_sql("unit_price"), plain_decimal_sql("quantity")

# One pass per month here; the Spark job answers all months together.
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH typed AS (
  SELECT order_id, line_no, received_at, {parse_timestamp_sql('order_date')} AS order_ts,
    TRY_CAST({_PRICE} * {_QUANTITY} AS DECIMAL(18,4)) AS amount,
    NOT coalesce(status IN ('{config.REFUNDED}', '{config.CANCELLED}'), false) AS ok
  FROM order_rows
),
closes AS (
  SELECT DISTINCT date_trunc('month', order_ts) AS month FROM typed WHERE order_ts IS NOT NULL
),
known AS (
  SELECT c.month AS close_month, t.* FROM closes c JOIN typed t ON t.received_at < c.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY c.month, t.order_id ORDER BY t.line_no) = 1
),
last AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1),
a AS (
  SELECT close_month AS month, count(order_id) AS orders, sum(amount) AS gmv FROM known
  WHERE ok AND amount IS NOT NULL AND date_trunc('month', order_ts) = close_month GROUP BY 1
),
b AS (
  SELECT date_trunc('month', order_ts) AS month, count(order_id) AS orders, sum(amount) AS gmv FROM last
  WHERE ok AND amount IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1
),
j AS (
  SELECT strftime(month, '%Y-%m') AS month, coalesce(a.orders, 0) AS oa, coalesce(a.gmv, 0) AS ga,
    coalesce(b.orders, 0) AS ob, coalesce(b.gmv, 0) AS gb
  FROM a FULL JOIN b USING (month)
)
SELECT month, oa AS orders_at_close, {money_out_sql('ga')} AS gmv_at_close, ob AS orders_final,
  {money_out_sql('gb')} AS gmv_final, {money_out_sql('gb - ga')} AS gmv_change, {ratio_sql('(gb - ga)', 'ga')} AS change_rate
FROM j"""

TRAILING_WEEK_SALES_SQL = f"""WITH {cleaned_detail_cte()},
daily AS (SELECT channel, CAST(order_ts AS DATE) AS day, sum(amount) AS g FROM valid WHERE order_ts IS NOT NULL GROUP BY 1, 2),
weeks AS (
  SELECT d.channel, d.day, any_value(d.g) AS g, sum(o.g) FILTER (WHERE o.day > d.day - 7) AS w,
    coalesce(sum(o.g) FILTER (WHERE o.day <= d.day - 7), 0) AS b
  FROM daily d JOIN daily o ON o.channel = d.channel AND o.day BETWEEN d.day - 13 AND d.day GROUP BY d.channel, d.day
)
SELECT channel, day, {money_out_sql('g')} AS gmv, {money_out_sql('w')} AS gmv_week, {money_out_sql('b')} AS gmv_week_before,
  {ratio_sql('(w - b)', 'b')} AS change FROM weeks"""
