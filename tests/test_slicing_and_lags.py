"""Slice rules and elapsed-day rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions.metrics import floor_days
from shoplens.operators import cleaning, customers, fulfilment, slicing

from .test_fixtures import FIVE, raw_orders


def test_floor_days_across_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(floor_days("a", "b").alias("f"), floor_days("b", "a").alias("r")).first()
    assert (row.f, row.r) == (0, -1)


def test_late_needs_a_lag_above_the_promise(spark):
    rows = [("A", "2024-01-01 23:00", "c", "p", "n", "1", "1", "1", "u", "x", "已发货", "1", "2024-01-03 01:00"),
            ("B", "2024-01-01 10:00", "c", "p", "n", "1", "1", "1", "u", "x", "已发货", None, "2024-01-09 10:00"),
            ("C", "2024-01-01 10:00", "c", "p", "n", "1", "1", "1", "u", "x", "已发货", "2", "2024-01-04 10:00")]
    schema = ("line_no bigint, order_id string, order_date string, channel string, product_id string, "
              "product_name string, unit_price string, quantity string, amount string, user_id string, "
              "province string, status string, ship_sla_days string, shipped_at string")
    raw = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    late = fulfilment.late_shipments(cleaning.clean_detail_orders(raw)).first()
    assert (late.shipped_orders, late.late_orders) == (3, 1)


def test_detail_slice_window_and_undated_rows(spark):
    rows = FIVE + [("O0006", None, "天猫", "P1", "甲", "10", "1", "10", "U001", "浙江", "已完成")]
    cleaned = cleaning.clean_detail_orders(raw_orders(spark, rows))
    narrow = slicing.slice_orders(cleaned, "2024-01-01", "2024-01-31", [])
    assert sorted(r.order_id for r in narrow.collect()) == ["O0001", "O0002"]
    assert narrow.first().window_applied is True
    full = slicing.slice_orders(cleaned, "2024-01-05", "2024-03-05", ["天猫"])
    assert sorted(r.order_id for r in full.collect()) == ["O0001", "O0003", "O0006"]
    assert full.first().window_applied is False


def test_sliced_rfm_is_relative_to_the_slice(spark):
    cleaned = cleaning.clean_detail_orders(raw_orders(spark, FIVE))
    valid = slicing.sliced_valid(cleaned, "2024-01-01", "2024-02-28", [])
    got = customers.rfm_segments(customers.rfm_customers_exact(valid)).agg(F.sum("customers")).first()[0]
    assert got == 2


def test_export_slice_rules(spark):
    rows = [(0, "A", "2024-01-01", "浙江"), (1, "B", None, None), (2, "C", "2024-02-01", "上海")]
    df = spark.createDataFrame(rows, "line_no bigint, order_id string, d string, province string") \
        .withColumn("order_ts", F.to_timestamp_ntz("d")).drop("d")
    assert slicing.slice_export(df, "2024-01-01", "2024-01-31", []).count() == 0
    kept = slicing.slice_export(df, "2024-01-01", "2024-01-31", ["浙江"]).collect()
    assert [r.order_id for r in kept] == ["A"]
    assert slicing.slice_export(df, "2024-01-01", "2024-01-31").count() == 2


def test_lines_slice_empty_channel_list_keeps_nothing(spark):
    rows = [(0, "A", dt.datetime(2024, 1, 1), "c"), (1, "B", None, "c"), (2, "C", dt.datetime(2024, 2, 1), "d")]
    df = spark.createDataFrame(rows, "line_no bigint, order_id string, order_ts timestamp_ntz, channel string")
    assert slicing.slice_lines(df, channels=[]).count() == 0
    assert sorted(r.order_id for r in slicing.slice_lines(df, end="2024-01-15", channels=["c", "d"]).collect()) == ["A", "B"]
