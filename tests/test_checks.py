"""Each reconciliation check passes on clean input and fails on a corrupted one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import checks, cleaning, traffic

from .test_fixtures import FIVE, raw_orders


def _by_name(df):
    return {r.check: r.passed for r in df.collect()}


def test_rollups_pass(spark):
    valid = cleaning.valid_orders(cleaning.clean_detail_orders(raw_orders(spark, FIVE)))
    got = _by_name(checks.check_rollups(valid))
    assert got["gmv_recomputed"] and got["channel_rollup"] and got["monthly_rollup"]
    assert got["category_rollup"] is None and got["region_rollup"]


def test_rows_fail_with_a_null_order_id(spark):
    # A made-up row without an order id breaks the one-row-per-id check.
    rows = FIVE + [(None, "2024-03-06", "天猫", "P1", "甲", "1", "1", "1", "U9", "浙江", "已完成")]
    raw = raw_orders(spark, rows)
    got = _by_name(checks.check_rows(raw, cleaning.clean_detail_orders(raw)))
    assert got["raw_rows_retained"] and got["amount_recomputed"] and got["deduplication"] is False


def test_funnel_check_fails_on_a_non_monotonic_traffic_row(spark):
    cleaned = cleaning.clean_detail_orders(raw_orders(spark, FIVE))
    # Deliberately broken traffic: more carts than visitors.
    rows = [(dt.date(2024, 1, 5), "天猫", 100, 10, 50, 1)]
    t = spark.createDataFrame(rows, "day date, channel string, impressions long, visitors long, carts long, orders long")
    got = _by_name(checks.check_funnels(cleaned, t))
    assert got["traffic_funnel_monotonic"] is False
    assert got["fulfilment_monotonic"] is None
    assert _by_name(checks.check_funnels(cleaned, None))["traffic_conservation"] is None


def test_conservation_passes_only_at_zero(spark):
    cleaned = cleaning.clean_detail_orders(raw_orders(spark, FIVE))
    schema = "day date, channel string, impressions long, visitors long, carts long, orders long"
    exact = spark.createDataFrame([(dt.date(2024, 1, 5), "天猫", 100, 10, 5, 4)], schema)
    off = spark.createDataFrame([(dt.date(2024, 1, 5), "天猫", 100, 10, 5, 5)], schema)
    assert traffic.traffic_conservation(exact, cleaned).first().passed is True
    assert traffic.traffic_conservation(off, cleaned).first().passed is False


def test_balance_split_breaks_on_a_negative_valid_amount(spark):
    ok = cleaning.clean_detail_orders(raw_orders(spark, FIVE))
    assert _by_name(checks.check_balances(ok, None))["refund_cancel_split"] is True
    rows = FIVE + [("O9", "2024-03-06", "天猫", "P1", "甲", "10", "-1", "-10", "U9", "浙江", "已完成")]
    bad = cleaning.clean_detail_orders(raw_orders(spark, rows))
    got = _by_name(checks.check_balances(bad, None))
    assert got["refund_cancel_split"] is False and got["sell_through_bounds"] is None


def test_validation_status_ignores_not_applicable(spark):
    rows = spark.createDataFrame([("a", True), ("b", None)], "check string, passed boolean")
    s = checks.validation_status(rows).first()
    assert (s.checks, s.failed, s.not_applicable, s.status) == (2, 0, 1, "passed")
    failing = rows.union(spark.createDataFrame([("c", False)], "check string, passed boolean"))
    assert checks.validation_status(failing).first().status == "failed"


def test_availability_without_companions(spark):
    cleaned = cleaning.clean_detail_orders(raw_orders(spark, FIVE))
    got = {r.analysis: r.available for r in checks.availability(cleaned, None, None).collect()}
    assert got["traffic"] is False and got["catalog"] is False and got["fulfilment"] is False
    assert got["customers"] and got["rfm"] and got["region"] and not got["category"]
    assert checks.scorecard(cleaned, None, None).filter(F.col("metric") == "conversion").first().value is None
