"""End-to-end jobs write their outputs and fail only after writing; plans stay in the JVM."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning
from shoplens.operators.slicing import Selection
from shoplens.plans import jobs, reports
from shoplens.sources import tables

from .test_fixtures import FIVE, raw_orders


def test_detail_job_writes_then_fails_on_a_false_check(spark, scratch):
    # A made-up row without an order id makes the deduplication check false.
    rows = FIVE + [(None, "2024-03-06", "天猫", "P1", "甲", "1", "1", "1", "U9", "浙江", "已完成")]
    out = os.path.join(scratch, "run")
    with pytest.raises(jobs.ValidationFailed):
        jobs.run_detail(spark, raw_orders(spark, rows), out)
    for name in ("cleaned_orders", "log/cleaning_log", "results/kpi", "validation", "validation_status"):
        assert os.path.isdir(os.path.join(out, name)), name
    status = spark.read.parquet(os.path.join(out, "validation_status")).first()
    assert status.status == "failed" and status.failed >= 1


def test_detail_job_without_companions_passes_on_clean_input(spark, scratch):
    result = jobs.run_detail(spark, raw_orders(spark, FIVE), os.path.join(scratch, "ok"))
    got = {r.check: r.passed for r in result.checks.collect()}
    assert result.status == "passed"
    assert got["sell_through_bounds"] is None and got["traffic_conservation"] is None


def test_missing_columns_fail_before_output(spark, scratch):
    raw = raw_orders(spark, FIVE).drop("status", "province")
    out = os.path.join(scratch, "never")
    with pytest.raises(tables.MissingColumnsError) as err:
        jobs.run_detail(spark, raw, out)
    assert "province" in str(err.value) and "status" in str(err.value)
    assert not os.path.exists(out)


def test_rerun_gives_identical_outputs(spark, small, scratch):
    a = jobs.detail_orders_job(spark, small, os.path.join(scratch, "a"))
    b = jobs.detail_orders_job(spark, small, os.path.join(scratch, "b"))
    assert sorted(a.collect()) == sorted(b.collect())
    for name in ("results/kpi", "results/rfm_segments", "results/channel_sales"):
        left = spark.read.parquet(os.path.join(scratch, "a", name))
        right = spark.read.parquet(os.path.join(scratch, "b", name))
        assert sorted(left.collect()) == sorted(right.collect())


def test_lines_job_needs_an_amount(spark, scratch):
    raw = spark.createDataFrame([(0, "X", "abc", None, None)],
                                "line_no bigint, order_id string, unit_price string, quantity string, amount string")
    with pytest.raises(ValueError):
        jobs.run_lines(spark, raw, os.path.join(scratch, "lines"))


@pytest.mark.parametrize("name", ["clean_detail_orders", "rfm_customers", "lines_kpi", "payment_lag",
                                  "channel_traffic", "check_rollups", "product_sales"])
def test_plans_have_no_python_udfs(spark, small, name):
    plan = getattr(reports, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keep_first_cuts_hot_keys_before_the_shuffle(spark, small):
    plan = cleaning.clean_detail_orders(tables.read_order_rows(spark, small))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small):
    df = reports.channel_sales(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "refund_reason" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True
    assert df.filter(F.col("gmv") > 0).count() > 0


def test_results_do_not_depend_on_partition_count(spark, small):
    before = sorted(reports.rfm_customers(spark, small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        after = sorted(reports.rfm_customers(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


# Made-up visits per day and channel beside the orders above.
VISITS = [("2024-01-05", "天猫", "100", "50", "10", "1"), ("2024-02-05", "天猫", "200", "60", "20", "1"),
          ("2024-02-06", "抖音", "300", "70", "30", "1"), ("2024-03-05", "天猫", "400", "80", "40", "1")]


def test_detail_run_over_a_selection_equals_a_run_over_those_rows(spark, scratch):
    visits = spark.createDataFrame(
        VISITS, "day string, channel string, impressions string, visitors string, carts string, orders string")
    undated = ("O0006", "soon", "天猫", "P001", "甲", "100", "1", "100", "U001", "浙江", "已完成")
    repeat = ("O0002", "2024-02-07", "天猫", "P001", "甲", "100", "1", "100", "U001", "浙江", "已完成")
    raw = raw_orders(spark, [*FIVE, undated, repeat])
    part = jobs.run_detail(spark, raw, os.path.join(scratch, "part"), traffic_raw=visits, fail_on_check=False,
                           selection=Selection("2024-01-06", "2024-02-29", ("天猫",)))
    alone = jobs.run_detail(spark, raw.filter("order_id = 'O0003'"), os.path.join(scratch, "alone"),
                            traffic_raw=visits.filter("day = '2024-02-05'"), fail_on_check=False)
    assert [r.order_id for r in spark.read.parquet(part.outputs["selected_orders"]).collect()] == ["O0003"]
    assert spark.read.parquet(part.outputs["cleaned_orders"]).count() == 6
    compared = [name for name, path in alone.outputs.items() if "/results/" in path or "/insights/" in path]
    assert len(compared) > 30
    for name in compared:
        left, right = (sorted(map(str, spark.read.parquet(run.outputs[name]).collect())) for run in (part, alone))
        assert left == right, name


def test_open_window_ends_at_the_last_order_day(spark, scratch):
    run = jobs.run_detail(spark, raw_orders(spark, FIVE), os.path.join(scratch, "late"), fail_on_check=False,
                          selection=Selection(start="2024-02-06"))
    kpi = spark.read.parquet(run.outputs["kpi"]).first()
    assert (kpi.gmv, kpi.orders) == (700.0, 2)


def test_lines_and_export_runs_take_a_selection(spark, scratch):
    lines = spark.createDataFrame(
        [(0, "A", "2024-01-01", "天猫", "10"), (1, "B", "2024-01-02", "天猫", "20"), (2, "C", None, "天猫", "40"),
         (3, "D", "2024-01-02", "抖音", "80")],
        "line_no bigint, order_id string, order_date string, channel string, amount string").withColumns(
            {c: F.lit(None).cast("string") for c in ("unit_price", "quantity", "sku", "user_id", "status")})
    kpi, _ = jobs.run_lines(spark, lines, os.path.join(scratch, "lines"), selection=Selection("2024-01-02", None, ("天猫",)))
    assert kpi.first().gmv == 60.0
    rows = [(0, "A", "10", "10", "2024-01-01", "浙江"), (1, "B", "20", "20", "2024-01-02", "浙江"),
            (2, "C", "40", "40", "2024-01-02", "上海"), (3, "D", "80", "80", None, "浙江")]
    export = spark.createDataFrame(rows, "line_no bigint, order_no string, order_amount string, paid_amount string, "
                                         "created_at string, province string")
    run = jobs.run_export(spark, export, os.path.join(scratch, "export"), selection=Selection("2024-01-02", regions=("浙江",)))
    assert spark.read.parquet(run.outputs["export_kpi"]).first().paid_amount == 100.0
    with pytest.raises(ValueError):
        jobs.run_export(spark, export, os.path.join(scratch, "never"), selection=Selection(channels=("天猫",)))


def test_summary_document_holds_the_figures_of_its_slice(spark, scratch):
    raw_orders(spark, FIVE).write.parquet(os.path.join(scratch, "order_rows.parquet"))
    rows = jobs.summary_document(spark, scratch, "2024-02-01", "2024-02-29", ["天猫"]).collect()
    summary = json.loads(rows[0].summary)
    assert summary["filters"] == {"start": "2024-02-01", "end": "2024-02-29", "channels": ["天猫"]}
    assert (summary["kpi"]["gmv"], summary["kpi"]["orders"], summary["kpi"]["customers"]) == (100.0, 1, 1)
    passed = {c["check"]: c.get("passed") for c in summary["checks"]}
    assert passed["deduplication"] and passed["channel_rollup"] and passed["traffic_conservation"] is None
    assert {"unavailable: traffic", "unavailable: catalog"} <= set(summary["limitations"])
