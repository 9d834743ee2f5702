"""Rules for odd inputs, on literal rows made up for the tests, and how often a result reads its orders."""

import os
import subprocess
import sys

import pytest

from shoplens.operators import checks, cleaning, fulfilment, lines, sales
from shoplens.plans import reports
from shoplens.sources import tables


def test_empty_catalog_counts_as_none(spark, small):
    cleaned = cleaning.clean_detail_orders(tables.read_order_rows(spark, small))
    empty = tables.read_product_catalog(spark, small).limit(0)
    row = checks.check_balances(cleaned, empty).filter("check = 'sell_through_bounds'").first()
    assert row.passed is None


def test_lines_without_any_amount_fail(spark, small):
    from pyspark.sql import functions as F

    raw = tables.read_upload_lines(spark, small).withColumns({c: F.lit("n/a") for c in ("amount", "unit_price")})
    with pytest.raises(ValueError):
        lines.require_amounts(lines.clean_upload_lines(raw))


def test_companion_errors(spark, small, scratch):
    assert tables.read_optional(tables.read_product_catalog, spark, scratch) is None
    spark.range(1).write.parquet(f"{scratch}/product_catalog.parquet")
    assert tables.read_optional(tables.read_product_catalog, spark, scratch) is None
    with pytest.raises(ZeroDivisionError):
        tables.read_optional(lambda s, f: 1 / 0, spark, small)


@pytest.mark.parametrize("result", [
    sales.product_sales, sales.product_pareto, sales.category_sales, sales.region_sales, sales.top_regions,
    fulfilment.ship_lag_stats, fulfilment.ship_lag_histogram, fulfilment.late_shipments, fulfilment.overdue_deliveries,
    fulfilment.carrier_performance, fulfilment.fulfilment_monthly, fulfilment.fulfilment_funnel,
])
def test_orders_are_read_once(spark, small, result):
    raw, reads = counted(tables.read_order_rows(spark, small))
    cleaned = cleaning.clean_detail_orders(raw)
    assert reads(result(cleaning.valid_orders(cleaned) if result.__module__.endswith("sales") else cleaned)) == 1


def counted(table):
    """The table, and a function that runs a result and says how many times it read all rows of the table."""
    seen = table.sparkSession.sparkContext.accumulator(0)
    n = table.count()

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def reads(result):
        result.write.format("noop").mode("overwrite").save()
        return seen.value / n

    return table.mapInArrow(count, table.schema), reads


@pytest.mark.parametrize("name, table, times", [
    ("channel_traffic", "read_order_rows", 1), ("traffic_insight", "read_order_rows", 1),
    ("customer_concentration", "read_order_rows", 1), ("lines_concentration", "read_upload_lines", 1),
    ("check_export", "read_platform_exports", 1),
    # Raw rows are profiled and cleaned: two passes, the first over few columns.
    ("check_rows", "read_order_rows", 2), ("validation_status", "read_order_rows", 2),
])
def test_results_read_their_input_no_more_than_needed(spark, small, monkeypatch, name, table, times):
    raw, reads = counted(getattr(tables, table)(spark, small))
    monkeypatch.setattr(tables, table, lambda *_: raw)
    assert reads(getattr(reports, name)(spark, small)) == times


def test_local_session_needs_no_checkpoint_setting(small):
    code = f"""
from pyspark.sql import SparkSession
from shoplens.plans import reports
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false") \\
    .config("spark.sql.shuffle.partitions", "2").getOrCreate()
for result in (reports.rfm_customers, reports.payment_lag, reports.check_rollups):
    assert result(spark, {small!r}).count()
"""
    env = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=200)
