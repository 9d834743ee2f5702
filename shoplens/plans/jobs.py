"""End-to-end runs: read, clean, compute every result, write, validate.

A run writes its cleaned table first and reads it back, so every result
starts from persisted rows (the written table also cuts the lineage; a lost
executor recomputes from it, not from the raw files). Then it writes one
dataset per result, the validation rows and the run status. A false check
fails the run only after every output is written.

A run may cover a selection of days, channels or regions. Cleaning and its log
still cover every row; the selected rows are written as a table of their own, and
every result, insight and check of results is computed from them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import (
    catalog, checks, cleaning, customers, exports, fulfilment, insights, lines, sales, slicing, traffic,
)
from ..operators.slicing import Selection
from ..session import checkpoint, checkpoint_dir
from ..sources import tables
from ..sources.sinks import write_results, write_table
from . import reports


class ValidationFailed(RuntimeError):
    """A run finished writing its outputs, but at least one check was false."""


@dataclass
class RunResult:
    output: str
    checks: DataFrame
    status: str
    outputs: dict[str, str] = field(default_factory=dict)


def default_output(spark: SparkSession, job: str) -> str:
    """A fresh folder for a run under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def _persist(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _finish(spark: SparkSession, output: str, check_rows: DataFrame, outputs: dict[str, str],
            fail_on_check: bool) -> RunResult:
    outputs["validation"] = write_table(check_rows, f"{output}/validation")
    written = spark.read.parquet(outputs["validation"])
    status_df = checks.validation_status(written)
    outputs["validation_status"] = write_table(status_df, f"{output}/validation_status")
    status = spark.read.parquet(outputs["validation_status"]).first().status
    result = RunResult(output, written, status, outputs)
    if fail_on_check and status != "passed":
        raise ValidationFailed(f"validation failed; outputs are in {output}")
    return result


def run_detail(spark: SparkSession, raw: DataFrame, output: str, catalog_raw: DataFrame | None = None,
               traffic_raw: DataFrame | None = None, fail_on_check: bool = True,
               selection: Selection = Selection()) -> RunResult:
    """Detail-order run over raw rows, with optional catalog and traffic companions.

    A window that leaves out any day also leaves out undated orders. Traffic follows the same days and channels.
    """
    if selection.regions:
        raise ValueError("regions can only be selected in order-level exports")
    tables.require_columns(raw, ("line_no",) + config.DETAIL_REQUIRED, "orders")
    outputs: dict[str, str] = {}
    cleaned = _persist(cleaning.clean_detail_orders(raw), f"{output}/cleaned_orders")
    outputs["cleaned_orders"] = f"{output}/cleaned_orders"
    outputs.update(write_results({
        "profile_raw_orders": cleaning.profile_raw_orders(raw),
        "cleaning_log": cleaning.cleaning_log(raw, cleaned),
    }, f"{output}/log"))
    traffic_rows = traffic.traffic_ingest(traffic_raw) if traffic_raw is not None else None
    row_checks, selected_raw = checks.check_rows(raw, cleaned), raw
    if selection:
        selection = selection.closed(cleaned)
        if traffic_rows is not None:
            applied = slicing.window_applied(cleaned, selection.start, selection.end)
            traffic_rows = slicing.slice_traffic(traffic_rows, applied, selection.start, selection.end, selection.channels)
        cleaned = _persist(slicing.slice_orders(cleaned, selection.start, selection.end, selection.channels)
                           .drop("window_applied"), f"{output}/selected_orders")
        outputs["selected_orders"] = f"{output}/selected_orders"
        selected_raw = raw.join(cleaned.select("line_no"), "line_no", "left_semi")
    valid = cleaning.valid_orders(cleaned)
    if traffic_rows is not None and traffic_rows.limit(1).count() == 0:
        traffic_rows = None
    if catalog_raw is not None and catalog_raw.limit(1).count() == 0:
        catalog_raw = None

    customer_rows = customers.customer_totals(valid)
    rfm = _persist(customers.rfm_customers_exact(valid), f"{output}/work/rfm")
    results = {
        "kpi": sales.kpi(valid),
        "channel_sales": sales.channel_sales(valid),
        "monthly_sales": sales.monthly_sales(valid),
        "product_sales": sales.product_sales(valid),
        "product_pareto": sales.product_pareto(valid),
        "category_sales": sales.category_sales(valid),
        "region_sales": sales.region_sales(valid),
        "top_regions": sales.top_regions(valid),
        "refund_totals": sales.refund_totals(cleaned),
        "refund_by_channel": sales.refund_by_channel(cleaned),
        "refund_reasons": sales.refund_reasons(cleaned),
        "customer_totals": customer_rows,
        "repurchase": customers.repurchase(customer_rows),
        "frequency_buckets": customers.frequency_buckets(customer_rows),
        "acquisition": customers.acquisition(customer_rows),
        "customer_concentration": customers.customer_concentration(valid),
        "rfm_customers": rfm.select("user_id", "last_order", "frequency",
                                    F.col("_monetary").cast("double").alias("monetary"),
                                    "recency_days", "r", "f", "m", "segment"),
        "rfm_segments": customers.rfm_segments(rfm),
        "rfm_profile": customers.rfm_profile(rfm),
        "daily_channel_orders": traffic.daily_channel_orders(selected_raw),
        "ship_lag_stats": fulfilment.ship_lag_stats(cleaned),
        "ship_lag_histogram": fulfilment.ship_lag_histogram(cleaned),
        "late_shipments": fulfilment.late_shipments(cleaned),
        "overdue_deliveries": fulfilment.overdue_deliveries(cleaned),
        "carrier_performance": fulfilment.carrier_performance(cleaned),
        "fulfilment_monthly": fulfilment.fulfilment_monthly(cleaned),
        "fulfilment_funnel": fulfilment.fulfilment_funnel(cleaned),
        "availability": checks.availability(cleaned, traffic_rows, catalog_raw),
        "scorecard": checks.scorecard(cleaned, traffic_rows, catalog_raw),
    }
    if catalog_raw is not None:
        results.update({
            "brand_top": catalog.brand_top(valid, catalog_raw),
            "sell_through": catalog.sell_through(valid, catalog_raw),
            "sku_gaps": catalog.sku_gaps(valid, catalog_raw),
        })
    if traffic_rows is not None:
        results.update({
            "traffic_funnel": traffic.traffic_funnel(traffic_rows),
            "traffic_rates": traffic.traffic_rates(traffic_rows),
            "traffic_monthly": traffic.traffic_monthly(traffic_rows),
            "channel_traffic": traffic.channel_traffic(traffic_rows, valid),
            "traffic_conservation": traffic.traffic_conservation(traffic_rows, cleaned),
        })
    outputs.update(write_results(results, f"{output}/results"))
    read = {name: spark.read.parquet(path) for name, path in outputs.items() if path.startswith(f"{output}/results/")}
    summaries = {
        "trend_insight": insights.trend_insight(read["monthly_sales"]),
        "channel_insight": insights.channel_insight(read["channel_sales"]),
        "pareto_insight": insights.pareto_insight(read["product_pareto"]),
        "rfm_insight": insights.rfm_insight(read["rfm_profile"]),
        "category_insight": insights.category_insight(read["category_sales"]),
        "fulfilment_insight": insights.fulfilment_insight(read["fulfilment_monthly"]),
    }
    if traffic_rows is not None:
        summaries["traffic_insight"] = insights.traffic_insight(read["channel_traffic"])
    outputs.update(write_results(summaries, f"{output}/insights"))
    check_rows = (checks.check_rollups(valid)
                  .unionByName(row_checks)
                  .unionByName(checks.check_funnels(cleaned, traffic_rows))
                  .unionByName(checks.check_balances(cleaned, catalog_raw)))
    return _finish(spark, output, check_rows, outputs, fail_on_check)


EXPORT_UNAVAILABLE = (
    ("products", "an order-level export has no product columns"),
    ("customers", "an order-level export has no user column"),
    ("rfm", "an order-level export has no user column"),
    ("traffic", "traffic is not joined to order-level exports"),
    ("fulfilment", "an order-level export has no shipping times"),
)


def run_export(spark: SparkSession, raw: DataFrame, output: str, fail_on_check: bool = True,
               selection: Selection = Selection()) -> RunResult:
    """Order-level export run. A window keeps undated orders; selected regions leave out orders without one."""
    if selection.channels:
        raise ValueError("an order-level export has no channels to select")
    tables.require_columns(raw, ("line_no",) + config.EXPORT_REQUIRED, "export")
    outputs: dict[str, str] = {}
    cleaned = _persist(exports.clean_export_orders(raw), f"{output}/cleaned_export")
    outputs["cleaned_export"] = f"{output}/cleaned_export"
    cleaning_log = exports.export_cleaning_log(raw, cleaned)
    if selection:
        selection = selection.closed(cleaned)
        cleaned = _persist(slicing.slice_export(cleaned, selection.start, selection.end, selection.regions or None),
                           f"{output}/selected_export")
        outputs["selected_export"] = f"{output}/selected_export"
    unavailable = spark.createDataFrame(list(EXPORT_UNAVAILABLE), "analysis string, reason string") \
        .withColumn("available", F.lit(False))
    outputs.update(write_results({
        "export_cleaning_log": cleaning_log,
        "export_kpi": exports.export_kpi(cleaned),
        "export_daily": exports.export_daily(cleaned),
        "export_region": exports.export_region(cleaned),
        "top_export_regions": exports.top_export_regions(cleaned),
        "payment_lag": exports.payment_lag(cleaned),
        "availability": unavailable.select("analysis", "available", "reason"),
    }, f"{output}/results"))
    check_rows = exports.check_export(cleaned).select(
        "check", "passed", F.lit(None).cast("double").alias("lhs"), F.lit(None).cast("double").alias("rhs"))
    return _finish(spark, output, check_rows, outputs, fail_on_check)


def run_lines(spark: SparkSession, raw: DataFrame, output: str, catalog_raw: DataFrame | None = None,
              traffic_raw: DataFrame | None = None,
              selection: Selection = Selection()) -> tuple[DataFrame, dict[str, str]]:
    """Uploaded-lines run; returns the written line KPIs and the output paths. A window keeps undated lines."""
    if selection.regions:
        raise ValueError("regions can only be selected in order-level exports")
    if "order_id" not in raw.columns:
        raise tables.MissingColumnsError("upload", ["order_id"])
    outputs: dict[str, str] = {}
    cleaned_out = _persist(lines.clean_upload_lines(raw), f"{output}/cleaned_lines")
    outputs["cleaned_lines"] = f"{output}/cleaned_lines"
    lines.require_amounts(cleaned_out)
    if selection:
        cleaned_out = _persist(slicing.slice_lines(cleaned_out, selection.start, selection.end, selection.channels or None),
                               f"{output}/selected_lines")
        outputs["selected_lines"] = f"{output}/selected_lines"
    cleaned = lines.exact_lines(cleaned_out)
    valid = lines.valid_lines(cleaned)
    customer_rows = customers.customer_totals_exact(valid, F.count_distinct("order_id")).select(
        "user_id", F.col("orders").cast("long"), F.col("_spend").cast("double").alias("spend"), "first_order")
    results = {
        "profile_upload_lines": lines.profile_upload_lines(raw),
        "lines_kpi": lines.lines_kpi(cleaned),
        "lines_by_channel": lines.lines_by_channel(cleaned),
        "lines_breakdown": lines.lines_breakdown(cleaned),
        "lines_fulfilment": lines.lines_fulfilment(cleaned),
        "lines_product_sales": lines.lines_product_sales(cleaned),
        "lines_refund_reasons": lines.lines_refund_reasons(cleaned),
        "lines_top_products": lines.lines_top_products(cleaned),
        "lines_concentration": lines.lines_concentration(cleaned),
        "lines_acquisition": lines.lines_acquisition(cleaned),
        "lines_rfm_segments": lines.lines_rfm_segments(cleaned),
        "latest_orders": lines.latest_orders(cleaned_out),
        "customer_totals": customer_rows,
        "repurchase": customers.repurchase(customer_rows),
        "frequency_buckets": customers.frequency_buckets(customer_rows),
    }
    if catalog_raw is not None:
        results["lines_brand_top"] = lines.lines_brand_top(cleaned, catalog_raw)
        results["lines_sell_through"] = lines.lines_sell_through(cleaned, catalog_raw)
    if traffic_raw is not None:
        traffic_rows = slicing.slice_traffic(
            traffic.traffic_ingest(traffic_raw), True, selection.start, selection.end, selection.channels)
        results["traffic_funnel"] = traffic.traffic_funnel(traffic_rows)
        results["traffic_rates"] = traffic.traffic_rates(traffic_rows)
        results["traffic_monthly"] = traffic.traffic_monthly(traffic_rows)
        results["lines_channel_traffic"] = lines.lines_channel_traffic(cleaned, traffic_rows)
    outputs.update(write_results(results, f"{output}/results"))
    return spark.read.parquet(outputs["lines_kpi"]), outputs


# --- Named runs over a folder of the shop's tables -----------------------------------

def detail_orders_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the detail job on ``order_rows`` with its companions; the validation rows (check, passed)."""
    raw = tables.read_order_rows(spark, folder)
    result = run_detail(
        spark, raw, output or default_output(spark, "detail_orders_job"),
        catalog_raw=tables.read_optional(tables.read_product_catalog, spark, folder),
        traffic_raw=tables.read_optional(tables.read_traffic_daily, spark, folder),
        fail_on_check=False,
    )
    return result.checks.select("check", "passed")


def export_orders_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the export job on ``platform_exports``; the six export checks."""
    raw = tables.read_platform_exports(spark, folder)
    result = run_export(spark, raw, output or default_output(spark, "export_orders_job"), fail_on_check=False)
    return result.checks.select("check", "passed")


def upload_lines_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the uploaded-lines job on ``upload_lines``; the line KPIs."""
    kpi, _ = run_lines(
        spark, tables.read_upload_lines(spark, folder), output or default_output(spark, "upload_lines_job"),
        catalog_raw=tables.read_optional(tables.read_product_catalog, spark, folder),
        traffic_raw=tables.read_optional(tables.read_traffic_daily, spark, folder),
    )
    return kpi


def route_columns(columns: Sequence[str]) -> tuple[str, list[str]]:
    """('detail' | 'export' | 'error', missing detail columns) for a table's columns."""
    present = set(columns)
    missing = sorted(c for c in config.DETAIL_REQUIRED if c not in present)
    if not missing:
        return "detail", []
    has_id = "order_no" in present or "order_id" in present
    if has_id and {"order_amount", "paid_amount", "created_at"} <= present:
        return "export", missing
    return "error", missing


def profile_router(spark: SparkSession, folder: str,
                   names: Sequence[str] = ("order_rows", "upload_lines", "platform_exports")) -> DataFrame:
    """Which profile reads each table, decided from its columns alone."""
    rows = []
    for name in names:
        profile, missing = route_columns(tables.read_table(spark, folder, name).columns)
        rows.append((name, profile, missing))
    return spark.createDataFrame(rows, "table_name string, profile string, missing array<string>")


def summary_document(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                     channels: Sequence[str] | None = None) -> DataFrame:
    """One JSON record: active filters, KPIs, check results and stated limitations.

    The check and availability lists have a fixed, small number of rows (one
    per check, one per analysis), so collecting them into the record is bounded.
    """
    raw = tables.read_order_rows(spark, folder)
    cleaned = checkpoint(cleaning.clean_detail_orders(raw))
    valid = slicing.sliced_valid(cleaned, start, end, channels)
    traffic_rows = reports.optional_traffic(spark, folder)
    catalog_raw = reports.optional_catalog(spark, folder)
    kpi = sales.kpi(valid)
    check_rows = checks.all_checks(raw, cleaned, traffic_rows, catalog_raw).agg(
        F.collect_list(F.struct("check", "passed")).alias("checks"))
    gaps = checks.availability(cleaned, traffic_rows, catalog_raw).filter(~F.col("available")).agg(
        F.collect_list(F.concat(F.lit("unavailable: "), F.col("analysis"))).alias("_gaps"))
    filters = F.struct(
        F.lit(start).cast("string").alias("start"), F.lit(end).cast("string").alias("end"),
        F.array(*[F.lit(c) for c in (channels or [])]).cast("array<string>").alias("channels"),
    )
    limitations = F.concat(
        F.array(F.lit("descriptive analysis only: no profit, ROI or causal effects"),
                F.lit("traffic orders are counted by the platform and need not match the order files")),
        F.col("_gaps"))
    doc = kpi.crossJoin(check_rows).crossJoin(gaps).select(
        F.to_json(F.struct(
            filters.alias("filters"),
            F.struct(*[F.col(c) for c in kpi.columns]).alias("kpi"),
            F.col("checks"),
            limitations.alias("limitations"),
        )).alias("summary"))
    return doc


# --- Reference SQL (DuckDB) ----------------------------------------------------------

def _profile_router_sql() -> str:
    required = ", ".join(f"'{c}'" for c in config.DETAIL_REQUIRED)
    return f"""
WITH t AS (SELECT * FROM (VALUES ('order_rows'), ('upload_lines'), ('platform_exports')) v(table_name)),
req AS (SELECT unnest([{required}]) AS c),
cols AS (SELECT table_name, column_name FROM information_schema.columns),
m AS (
  SELECT t.table_name,
    coalesce(list_sort(list(req.c) FILTER (WHERE cols.column_name IS NULL)), CAST([] AS VARCHAR[])) AS missing
  FROM t CROSS JOIN req LEFT JOIN cols ON cols.table_name = t.table_name AND cols.column_name = req.c
  GROUP BY t.table_name
),
h AS (
  SELECT t.table_name,
    coalesce(bool_or(column_name IN ('order_no', 'order_id')), false) AS has_id,
    coalesce(bool_or(column_name = 'order_amount'), false) AS has_oa,
    coalesce(bool_or(column_name = 'paid_amount'), false) AS has_pa,
    coalesce(bool_or(column_name = 'created_at'), false) AS has_ca
  FROM t LEFT JOIN cols USING (table_name) GROUP BY t.table_name
)
SELECT m.table_name,
  CASE WHEN len(missing) = 0 THEN 'detail' WHEN has_id AND has_oa AND has_pa AND has_ca THEN 'export' ELSE 'error' END AS profile,
  missing
FROM m JOIN h USING (table_name)"""


PROFILE_ROUTER_SQL = _profile_router_sql()

DETAIL_ORDERS_JOB_SQL = f'SELECT "check", passed FROM ({checks.ALL_CHECKS_SQL})'

EXPORT_ORDERS_JOB_SQL = exports.CHECK_EXPORT_SQL

UPLOAD_LINES_JOB_SQL = lines.LINES_KPI_SQL
