"""Small literal inputs with exact answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens import config
from shoplens.operators import cleaning, customers, exports, sales, traffic

ORDER_COLUMNS = ("line_no", "order_id", "order_date", "channel", "product_id", "product_name", "unit_price",
                 "quantity", "amount", "user_id", "province", "status")


def raw_orders(spark, rows):
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in ORDER_COLUMNS)
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)


FIVE = [
    ("O0001", "2024-01-05", "天猫", "P001", "甲", "100", "1", "100", "U001", "浙江", "已完成"),
    ("O0002", "2024-01-06", "抖音", "P002", "乙", "200", "2", "400", "U002", "广东", "已退款"),
    ("O0003", "2024-02-05", "天猫", "P001", "甲", "100", "1", "100", "U001", "浙江", "已完成"),
    ("O0004", "2024-02-06", "抖音", "P002", "乙", "200", "2", "400", "U003", "江苏", "已完成"),
    ("O0005", "2024-03-05", None, "P003", "丙", "300", "1", "300", "U004", "广东", "已完成"),
]


@pytest.fixture()
def five(spark):
    return cleaning.clean_detail_orders(raw_orders(spark, FIVE))


def test_five_orders_kpis(five):
    valid = cleaning.valid_orders(five)
    k = sales.kpi(valid).first()
    assert (k.gmv, k.orders, k.aov, k.customers, k.items_per_order) == (900.0, 4, 225.0, 3, 1.25)
    r = sales.refund_totals(five).first()
    assert (r.refund_rate, r.refund_amount) == (0.2, 400.0)
    rep = customers.repurchase(customers.customer_totals(valid)).first()
    assert rep.repeat_rate == 0.3333
    conc = customers.customer_concentration(valid).first()
    assert (conc.top_customers, conc.top_gmv_share, conc.small_sample) == (1, 0.4444, True)


def test_five_orders_optional_columns_are_null(five):
    row = five.filter(F.col("order_id") == "O0001").first()
    assert row.category == config.UNKNOWN
    assert row.shipped_ts is None and row.refund_reason is None
    assert five.filter(F.col("channel") == config.UNKNOWN).count() == 1


def test_five_orders_rfm(five):
    got = {r.user_id: (r.r, r.f, r.m, r.segment)
           for r in customers.rfm_customers(cleaning.valid_orders(five)).collect()}
    assert got == {
        "U001": (1, 3, 1, config.SEG_AT_RISK),
        "U003": (2, 1, 3, config.SEG_POTENTIAL),
        "U004": (3, 2, 2, config.SEG_HIGH_VALUE),
    }


def test_recomputed_amount_and_source_amount(spark):
    rows = [("A", "2024-01-01", "c", "p", "n", "100", "3", "250", "u", "x", "已完成"),
            ("B", "2024-01-01", "c", "p", "n", "100", "0", "0", "u", "x", "已完成")]
    got = {r.order_id: (r.amount, r.source_amount)
           for r in cleaning.clean_detail_orders(raw_orders(spark, rows)).collect()}
    assert float(got["A"][0]) == 300 and float(got["A"][1]) == 250
    assert float(got["B"][0]) == 0


def test_first_row_per_order_wins_and_null_ids_form_one_group(spark):
    # Repeated ids with changed content; the earliest file row must survive.
    rows = [("X", "2024-01-01", "c", "p", "n", "10", "1", "10", "u", "x", "已完成"),
            ("X", "2024-01-02", "c", "p", "n", "99", "1", "99", "u", "x", "已退款"),
            (None, "2024-01-03", "c", "p", "n", "5", "1", "5", "u", "x", "已完成"),
            (None, "2024-01-04", "c", "p", "n", "6", "1", "6", "u", "x", "已完成")]
    out = {r.order_id: r.line_no for r in cleaning.clean_detail_orders(raw_orders(spark, rows)).collect()}
    assert out == {"X": 0, None: 2}


@pytest.mark.parametrize("status", ["已退款", "已取消"])
def test_no_valid_orders_gives_zero_orders_and_null_aov(spark, status):
    rows = [("A", "2024-01-01", "c", "p", "n", "10", "1", "10", "u", "x", status)]
    k = sales.kpi(cleaning.valid_orders(cleaning.clean_detail_orders(raw_orders(spark, rows)))).first()
    assert (k.gmv, k.orders, k.aov, k.items_per_order) == (0.0, 0, None, None)


def test_null_prices_give_zero_orders(spark):
    rows = [("A", "2024-01-01", "c", "p", "n", "abc", "1", "10", "u", "x", "已完成")]
    k = sales.kpi(cleaning.valid_orders(cleaning.clean_detail_orders(raw_orders(spark, rows)))).first()
    assert (k.orders, k.aov) == (0, None)


@pytest.mark.parametrize("users", [1, 2, 6])
def test_rfm_labels_every_known_customer(spark, users):
    # Tied customers: same date, same spend.
    rows = [(f"O{i}", "2024-01-01", "c", "p", "n", "10", "1", "10", f"U{i}", "x", "已完成") for i in range(users)]
    rows.append(("OX", "2024-01-01", "c", "p", "n", "10", "1", "10", None, "x", "已完成"))
    got = customers.rfm_customers(cleaning.valid_orders(cleaning.clean_detail_orders(raw_orders(spark, rows))))
    labelled = got.collect()
    assert len(labelled) == users and all(r.segment in config.SEGMENTS for r in labelled)


def test_export_fixture(spark):
    rows = [(0, "A1", "100.00", "90", "2020/02/01 10:00", "浙江", "2020/02/01 10:05", "0"),
            (1, "A2", "80", "0", "2020/02/01 11:00", "浙江", "2020/02/01 11:02", "0"),
            (2, "A3", "20", "20", "2020/02/02 12:00", "上海", "2020/02/02 12:03", "5")]
    raw = spark.createDataFrame(rows, "line_no bigint, order_no string, order_amount string, paid_amount string, "
                                      "created_at string, province string, paid_at string, refund_amount string")
    cleaned = exports.clean_export_orders(raw)
    k = exports.export_kpi(cleaned).first()
    assert (k.orders, k.payment_time_orders, k.positive_paid_orders, k.paid_amount, k.refund_orders) == \
        (3, 3, 2, 110.0, 1)
    assert (k.order_amount, k.paid_aov, k.refund_ratio) == (200.0, 55.0, 0.025)
    lag = exports.payment_lag(cleaned).first()
    assert (lag.median_hours, lag.p90_hours) == (0.05, 0.08)


def test_export_trims_ids_before_deduplication(spark):
    rows = [(0, " E1 ", "1", "1", "2024-01-01", " 浙江 ", None, None), (1, "E1", "2", "2", "2024-01-01", "", None, None)]
    raw = spark.createDataFrame(rows, "line_no bigint, order_no string, order_amount string, paid_amount string, "
                                      "created_at string, province string, paid_at string, refund_amount string")
    out = exports.clean_export_orders(raw).collect()
    assert [(r.order_id, r.line_no, r.province) for r in out] == [("E1", 0, "浙江")]
    assert exports.export_kpi(exports.clean_export_orders(raw)).first().refund_ratio is None


def test_traffic_ingest_rules(spark):
    rows = [("2024-01-05", "A", "100", "n/a", "5", "1"), ("2024-02-30", "A", "1", "1", "1", "1"),
            ("2024/1/6", None, " 7 ", "", None, "2")]
    raw = spark.createDataFrame(rows, "day string, channel string, impressions string, visitors string, "
                                      "carts string, orders string")
    got = sorted(traffic.traffic_ingest(raw).collect())
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 5), "A", 100, 0, 5, 1),
                                       (dt.date(2024, 1, 6), config.UNKNOWN, 7, 0, 0, 2)]
