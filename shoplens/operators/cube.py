"""Valid sales at every level of subtotal, for dashboards that slice by month, channel and category.

Rows are summed per month, channel, category and customer first. The subtotals
then come from those sums in one grouping-sets aggregation, so the orders are
read and cleaned once. Customers are counted exactly at each level: Spark first
merges equal customers of a group wherever they lie and then counts them, so
the grand total does not gather all customers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.metrics import money_out, money_out_sql
from .cleaning import cleaned_detail_cte
from .sales import dsum

DIMENSIONS = ("month", "channel", "category")


def sales_cube(valid: DataFrame) -> DataFrame:
    """``gmv``, ``orders`` and ``customers`` for every combination of month, channel and category and of their subsets.

    A null dimension means all its values; undated orders count under a month
    label of their own. Customers of finer rows do not add up, since one may buy
    in several. Without valid orders there are no rows.
    """
    month = F.coalesce(F.date_format("order_ts", "yyyy-MM"), F.lit(config.NO_DATE))
    customer = F.when(F.col("user_id") != config.UNKNOWN, F.col("user_id"))
    sums = valid.groupBy(month.alias("month"), "channel", "category", customer.alias("_customer")).agg(
        dsum("amount").alias("_gmv"), F.count("order_id").alias("_orders"))
    return sums.cube(*DIMENSIONS).agg(
        money_out(F.sum("_gmv")).alias("gmv"), F.sum("_orders").alias("orders"),
        F.count_distinct("_customer").alias("customers"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

SALES_CUBE_SQL = f"""WITH {cleaned_detail_cte()}
SELECT month, channel, category, {money_out_sql('sum(amount)')} AS gmv, count(order_id) AS orders,
  count(DISTINCT CASE WHEN user_id <> '{config.UNKNOWN}' THEN user_id END) AS customers
FROM (SELECT *, coalesce(strftime(order_ts, '%Y-%m'), '{config.NO_DATE}') AS month FROM valid)
GROUP BY CUBE (month, channel, category) HAVING count(*) > 0"""
