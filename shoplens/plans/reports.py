"""Named results over a folder of the shop's tables.

Each function takes a SparkSession and the folder holding the input tables and
returns a lazy DataFrame. They read only the tables the result needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    affinity, catalog, checks, cleaning, cube, customers, exports, fulfilment, insights, lines, periods, revisions, sales,
    slicing, traffic,
)
from ..session import checkpoint, checkpoint_dir
from ..sources import tables
from ..sources.sinks import read_csv, write_csv, write_table


def detail_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned detail orders of ``order_rows``."""
    return cleaning.clean_detail_orders(tables.read_order_rows(spark, folder))


def detail_orders_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned detail orders, checkpointed once for results that read them many times."""
    return checkpoint(detail_orders(spark, folder))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_orders(detail_orders(spark, folder))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a cleaned table to a folder of its own under the checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def clean_detail_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned detail orders, written as a table."""
    return _written(detail_orders(spark, folder), "cleaned-orders")


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder)


def profile_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.profile_raw_orders(tables.read_order_rows(spark, folder))


def cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.read_order_rows(spark, folder)
    return cleaning.cleaning_log(raw, cleaning.clean_detail_orders(raw))


def raw_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.raw_value_audit(tables.read_order_rows(spark, folder))


def kpi(spark: SparkSession, folder: str) -> DataFrame:
    return sales.kpi(_valid(spark, folder))


def channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.channel_sales(_valid(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_sales(_valid(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_sales(_valid(spark, folder))


def product_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_pareto(_valid(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_sales(_valid(spark, folder))


def region_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.region_sales(_valid(spark, folder))


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_regions(_valid(spark, folder))


def refund_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.refund_totals(detail_orders(spark, folder))


def refund_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return sales.refund_by_channel(detail_orders(spark, folder))


def refund_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return sales.refund_reasons(detail_orders(spark, folder))


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_totals(_valid(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _customers(spark, folder)


def repurchase(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repurchase(_customers(spark, folder))


def frequency_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return customers.frequency_buckets(_customers(spark, folder))


def acquisition(spark: SparkSession, folder: str) -> DataFrame:
    return customers.acquisition(_customers(spark, folder))


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_concentration(_valid(spark, folder))


def rfm_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_customers(_valid(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segments(customers.rfm_customers_exact(_valid(spark, folder)))


def rfm_profile(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_profile(customers.rfm_customers_exact(_valid(spark, folder)))


def rfm_drilldown(spark: SparkSession, folder: str, segment: str = "all") -> DataFrame:
    return customers.rfm_drilldown(customers.rfm_customers_exact(_valid(spark, folder)), segment)


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.approx_monthly_customers(_valid(spark, folder))


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_ingest(tables.read_product_catalog(spark, folder))


def brand_top(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.brand_top(_valid(spark, folder), tables.read_product_catalog(spark, folder))


def sell_through(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sell_through(_valid(spark, folder), tables.read_product_catalog(spark, folder))


def sku_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sku_gaps(_valid(spark, folder), tables.read_product_catalog(spark, folder))


def _traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_ingest(tables.read_traffic_daily(spark, folder))


def traffic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _traffic(spark, folder)


def traffic_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_funnel(_traffic(spark, folder))


def traffic_rates(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_rates(_traffic(spark, folder))


def traffic_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_monthly(_traffic(spark, folder))


def channel_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.channel_traffic(_traffic(spark, folder), _valid(spark, folder))


def daily_channel_orders(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_channel_orders(tables.read_order_rows(spark, folder))


def traffic_conservation(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_conservation(_traffic(spark, folder), detail_orders(spark, folder))


def ship_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.ship_lag_stats(detail_orders(spark, folder))


def ship_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.ship_lag_histogram(detail_orders(spark, folder))


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.late_shipments(detail_orders(spark, folder))


def overdue_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.overdue_deliveries(detail_orders(spark, folder))


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.carrier_performance(detail_orders(spark, folder))


def fulfilment_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.fulfilment_monthly(detail_orders(spark, folder))


def fulfilment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.fulfilment_funnel(detail_orders(spark, folder))


def export_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order-level export of ``platform_exports``."""
    return exports.clean_export_orders(tables.read_platform_exports(spark, folder))


def clean_export_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned export orders, written as a table."""
    return _written(export_orders(spark, folder), "cleaned-export")


def export_cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.read_platform_exports(spark, folder)
    return exports.export_cleaning_log(raw, exports.clean_export_orders(raw))


def export_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_kpi(export_orders(spark, folder))


def export_daily(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_daily(export_orders(spark, folder))


def export_region(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_region(export_orders(spark, folder))


def top_export_regions(spark: SparkSession, folder: str) -> DataFrame:
    return exports.top_export_regions(export_orders(spark, folder))


def payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    return exports.payment_lag(export_orders(spark, folder))


def approx_payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    return exports.approx_payment_lag(export_orders(spark, folder))


def check_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.check_export(checkpoint(export_orders(spark, folder)))


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines of ``upload_lines`` (money kept as exact decimals)."""
    return lines.clean_upload_lines_exact(tables.read_upload_lines(spark, folder))


def clean_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned lines; fails when none of them has an amount."""
    cleaned = _written(lines.clean_upload_lines(tables.read_upload_lines(spark, folder)), "cleaned-lines")
    lines.require_amounts(cleaned)
    return cleaned


def profile_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.profile_upload_lines(tables.read_upload_lines(spark, folder))


def lines_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_kpi(upload_lines(spark, folder))


def lines_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_by_channel(upload_lines(spark, folder))


def lines_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_breakdown(upload_lines(spark, folder))


def top_with_other(spark: SparkSession, folder: str, dimension: str = "category") -> DataFrame:
    return lines.top_with_other(upload_lines(spark, folder), dimension)


def lines_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_fulfilment(upload_lines(spark, folder))


def lines_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_rfm_segments(upload_lines(spark, folder))


def lines_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_product_sales(upload_lines(spark, folder))


def lines_brand_top(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_brand_top(upload_lines(spark, folder), tables.read_product_catalog(spark, folder))


def lines_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_sell_through(upload_lines(spark, folder), tables.read_product_catalog(spark, folder))


def lines_refund_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_refund_reasons(upload_lines(spark, folder))


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return lines.clean_upload_lines(tables.read_upload_lines(spark, folder)).transform(lines.latest_orders)


def slice_orders(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                 channels: Sequence[str] | None = None) -> DataFrame:
    return slicing.slice_orders(detail_orders(spark, folder), start, end, channels)


def slice_traffic(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                  channels: Sequence[str] | None = None) -> DataFrame:
    applied = slicing.window_applied(detail_orders(spark, folder), start, end)
    return slicing.slice_traffic(_traffic(spark, folder), applied, start, end, channels)


def slice_export(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                 regions: Sequence[str] | None = None) -> DataFrame:
    return slicing.slice_export(export_orders(spark, folder), start, end, regions)


def slice_lines(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                channels: Sequence[str] | None = None) -> DataFrame:
    cleaned = lines.clean_upload_lines(tables.read_upload_lines(spark, folder))
    return slicing.slice_lines(cleaned, start, end, channels).select(
        "line_no", "order_id", "order_ts", "channel", "amount", "status")


def slice_domain(spark: SparkSession, folder: str) -> DataFrame:
    return slicing.slice_domain(detail_orders(spark, folder), export_orders(spark, folder))


def sliced_kpi(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
               channels: Sequence[str] | None = None) -> DataFrame:
    return sales.kpi(slicing.sliced_valid(detail_orders(spark, folder), start, end, channels))


def sliced_rfm_segments(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                        channels: Sequence[str] | None = None) -> DataFrame:
    valid = slicing.sliced_valid(detail_orders(spark, folder), start, end, channels)
    return customers.rfm_segments(customers.rfm_customers_exact(valid))


def trend_insight(spark: SparkSession, folder: str) -> DataFrame:
    return insights.trend_insight(monthly_sales(spark, folder))


def channel_insight(spark: SparkSession, folder: str) -> DataFrame:
    return insights.channel_insight(channel_sales(spark, folder))


def pareto_insight(spark: SparkSession, folder: str) -> DataFrame:
    return insights.pareto_insight(product_pareto(spark, folder))


def rfm_insight(spark: SparkSession, folder: str) -> DataFrame:
    return insights.rfm_insight(rfm_profile(spark, folder))


def traffic_insight(spark: SparkSession, folder: str) -> DataFrame:
    return insights.traffic_insight(channel_traffic(spark, folder))


def category_insight(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_insight(category_sales(spark, folder))


def fulfilment_insight(spark: SparkSession, folder: str) -> DataFrame:
    return insights.fulfilment_insight(fulfilment_monthly(spark, folder))


def check_rollups(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_rollups(cleaning.valid_orders(detail_orders_saved(spark, folder)))


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.read_order_rows(spark, folder)
    return checks.check_rows(raw, cleaning.clean_detail_orders(raw))


def check_funnels(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_funnels(detail_orders_saved(spark, folder), optional_traffic(spark, folder))


def check_balances(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_balances(detail_orders_saved(spark, folder), optional_catalog(spark, folder))


def all_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every validation row of a detail run."""
    raw = tables.read_order_rows(spark, folder)
    return checks.all_checks(raw, checkpoint(cleaning.clean_detail_orders(raw)), optional_traffic(spark, folder),
                             optional_catalog(spark, folder))


def validation_status(spark: SparkSession, folder: str) -> DataFrame:
    return checks.validation_status(all_checks(spark, folder))


def availability(spark: SparkSession, folder: str) -> DataFrame:
    return checks.availability(detail_orders_saved(spark, folder), optional_traffic(spark, folder),
                               optional_catalog(spark, folder))


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return checks.scorecard(detail_orders_saved(spark, folder), optional_traffic(spark, folder),
                            optional_catalog(spark, folder))


def optional_traffic(spark: SparkSession, folder: str) -> DataFrame | None:
    raw = tables.read_optional(tables.read_traffic_daily, spark, folder)
    return traffic.traffic_ingest(raw) if raw is not None else None


def optional_catalog(spark: SparkSession, folder: str) -> DataFrame | None:
    return tables.read_optional(tables.read_product_catalog, spark, folder)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(_valid(spark, folder))


def basket_size(spark: SparkSession, folder: str) -> DataFrame:
    return lines.basket_size(upload_lines(spark, folder))


def repeat_interval(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_interval(_valid(spark, folder))


def repeat_interval_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_interval_distribution(_valid(spark, folder))


def lines_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_top_products(upload_lines(spark, folder))


def lines_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_concentration(upload_lines(spark, folder))


def lines_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_acquisition(upload_lines(spark, folder))


def lines_channel_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_channel_traffic(upload_lines(spark, folder), _traffic(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return cube.sales_cube(_valid(spark, folder))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.product_affinity(upload_lines(spark, folder))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return periods.month_close_restatement(tables.read_order_rows(spark, folder))


def trailing_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    return periods.trailing_week_sales(_valid(spark, folder))


def order_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.order_revisions(tables.read_order_rows(spark, folder))


def sku_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sku_recovery(detail_orders(spark, folder), tables.read_product_catalog(spark, folder))


def order_issue_register(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.order_issue_register(tables.read_order_rows(spark, folder))


def cleaned_orders_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cleaned orders as CSV for spreadsheets and other tools, and return what the files hold.

    ``order_day`` stands in place of the order time; everything else reads back unchanged.
    """
    cleaned = detail_orders(spark, folder)
    rows = cleaned.select(*(F.to_date(c).alias("order_day") if c == "order_ts" else c for c in cleaned.columns))
    path = output or f"{checkpoint_dir(spark).rstrip('/')}/orders-csv-{uuid.uuid4().hex[:12]}"
    return read_csv(spark, write_csv(rows, path), rows.schema)
