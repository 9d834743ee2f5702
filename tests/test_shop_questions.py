"""Hand-worked answers on small order tables, made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens import config
from shoplens.operators import affinity, catalog, cleaning, cube, lines, periods, revisions, sales

from .test_fixtures import ORDER_COLUMNS, raw_orders

GOOD, REFUNDED = "已完成", "已退款"


def order(order_id, date, amount="10", channel="天猫", product="P1", name="甲", user="U1", status=GOOD, quantity="1"):
    return (order_id, date, channel, product, name, amount, quantity, amount, user, "浙江", status)


def cleaned(spark, rows):
    return cleaning.clean_detail_orders(raw_orders(spark, rows))


def test_subtotals_count_each_customer_once(spark):
    rows = [order("A", "2024-01-05"), order("B", "2024-01-06", "20", channel="抖音"), order("C", None, "5", user="U2"),
            order("D", "2024-02-01", "7", user=None), order("E", "2024-02-01", "9", status=REFUNDED)]
    valid = cleaning.valid_orders(cleaned(spark, rows))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube.sales_cube(valid).collect()}
    assert got[None, None, None] == (42.0, 4, 2)
    assert got["2024-01", None, None] == (30.0, 2, 1)
    assert got[None, "天猫", None] == (22.0, 3, 2)
    assert got[config.NO_DATE, None, None] == (5.0, 1, 1)
    assert got["2024-02", "天猫", config.UNKNOWN] == (7.0, 1, 0)
    assert len(got) == 4 + (4 + 3 + 2) + (3 + 2 + 1) + 1  # by three dimensions, two, one and none
    total = sales.kpi(valid).first()
    assert got[None, None, None] == (total.gmv, total.orders, total.customers)
    assert cube.sales_cube(valid.limit(0)).collect() == []


def uploaded(spark, rows):
    table = spark.createDataFrame([(i, o, s, "1") for i, (o, s) in enumerate(rows)],
                                  "line_no long, order_id string, sku string, amount string")
    absent = [c for c in config.LINES_COLUMNS if c not in table.columns]
    return lines.clean_upload_lines_exact(table.select("*", *(F.lit(None).cast("string").alias(c) for c in absent)))


def test_products_bought_together(spark):
    rows = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "a"), ("4", "c"), ("4", "")]
    want = {("a", "b"): (2, 3, 2, 2 / 3, 1.0, 4 / 3), ("a", "c"): (1, 3, 2, 1 / 3, 0.5, 4 / 6), ("b", "c"): (1, 2, 2, 0.5, 0.5, 1.0)}
    for block in (1, 2, 200):  # small blocks deal one order out over several tasks
        got = {(r.sku_a, r.sku_b): tuple(r)[2:] for r in affinity.product_affinity(uploaded(spark, rows), block).collect()}
        assert got.keys() == want.keys()
        assert all(abs(x - y) < 1e-12 for k in want for x, y in zip(got[k], want[k]))


def test_a_large_basket_gives_every_pair_once(spark):
    got = affinity.product_affinity(uploaded(spark, [("1", f"s{i:03}") for i in range(120)]), 10)
    assert got.count() == got.select("sku_a", "sku_b").distinct().count() == 120 * 119 // 2


def test_months_as_known_at_their_close(spark):
    def row(order_id, day, amount, received, status=GOOD):
        return order(order_id, day, amount, status=status), dt.datetime.fromisoformat(received)

    rows = [
        row("A", "2024-01-05", "10", "2024-02-03"),   # 0: the first row of A, but it comes late
        row("A", "2024-01-05", "99", "2024-01-06"),   # 1: stood for A when January closed
        row("B", "2024-01-31", "20", "2024-01-31T23:59:59"),
        row("C", "2024-01-31", "30", "2024-02-01"),   # received at the very close: too late
        row("D", "2024-02-10", "5", "2024-02-11"),
        row("D", "2024-02-10", "6", "2024-02-12"),    # never the first row of D
        row(None, "2024-02-01", "7", "2024-03-09"),   # orders without an id count as one
        row(None, "2024-02-01", "8", "2024-02-02"),
        row("E", "2024-03-01", "4", "2024-03-02", REFUNDED),
        row("E", "2024-03-01", "4", "2024-03-01"),
    ]
    raw = spark.createDataFrame([(i, *r, t) for i, (r, t) in enumerate(rows)],
                                ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in ORDER_COLUMNS)
                                + ", received_at timestamp")
    got = {r.month: tuple(r)[1:] for r in periods.month_close_restatement(raw).collect()}
    assert got == {"2024-01": (2, 119.0, 3, 60.0, -59.0, -0.4958), "2024-02": (1, 13.0, 1, 12.0, -1.0, -0.0769)}


def test_trailing_weeks_range_over_calendar_days(spark):
    rows = [order("A", "2024-01-01", "10"), order("B", "2024-01-07", "20"), order("C", "2024-01-08 23:00", "40"),
            order("D", "2024-01-21", "5"), order("E", "2024-01-08", "1", channel="抖音"), order("F", None, "9")]
    got = {(r.channel, r.day.day): tuple(r)[2:] for r in
           periods.trailing_week_sales(cleaning.valid_orders(cleaned(spark, rows))).collect()}
    assert got == {("天猫", 1): (10.0, 10.0, 0.0, None), ("天猫", 7): (20.0, 30.0, 0.0, None),
                   ("天猫", 8): (40.0, 60.0, 10.0, 5.0), ("天猫", 21): (5.0, 5.0, 40.0, -0.875),
                   ("抖音", 8): (1.0, 1.0, 0.0, None)}


def test_revisions_of_repeated_orders(spark):
    rows = [order("A", "2024-01-01"), order("A", "2024-01-01"), order("B", "2024-01-01", "10"),
            order("B", "2024-01-01", "12", status=REFUNDED), order("C", "2024-01-01", user=None), order("C", "2024-01-01"),
            order("D", "2024-01-01", "x"), order("D", "2024-01-01", "8"), order(None, "1"), order(None, "2")]
    got = {r.order_id: tuple(r)[1:] for r in revisions.order_revisions(raw_orders(spark, rows)).collect()}
    assert got == {
        "B": (2, ["amount", "status", "unit_price"], GOOD, REFUNDED, Decimal(10), Decimal(12), Decimal(-10)),
        "C": (2, ["user_id"], GOOD, GOOD, Decimal(10), Decimal(10), Decimal(0)),
        "D": (2, ["amount", "unit_price"], GOOD, GOOD, None, Decimal(8), Decimal(8)),
    }


def test_register_names_every_problem_of_a_row(spark):
    rows = [order(None, "2024-01-01"), order("A", "2024-02-30"), order("A", None, quantity="0"), order(None, "2024-01-01"),
            order("B", "2024-01-01", "abc", quantity="-1", user=None), order("C", "2024-01-01")]
    raw = raw_orders(spark, rows)
    got = {r.line_no: r.issues for r in revisions.order_issue_register(raw).collect()}
    assert got == {1: ["bad_date"], 2: ["amount_mismatch", "duplicate", "missing_date", "zero_quantity"], 3: ["duplicate"],
                   4: ["bad_price", "missing_amount", "missing_user_id", "negative_quantity"]}
    assert cleaning.profile_raw_orders(raw).first().duplicate_rows == sum("duplicate" in issues for issues in got.values())


def test_lost_products_are_found_by_name(spark):
    listed = [("P1", "Green Tea"), ("P1", "Green Tea"), ("P2", "cup"), ("P3", "CUP "), ("P4", None), ("P5", "old"), ("P5", "new")]
    catalog_raw = spark.createDataFrame([(i, p, n, "c", "b", "1", "在售") for i, (p, n) in enumerate(listed)],
                                        "line_no long, product_id string, product_name string, category string, brand string, "
                                        "list_price string, sale_status string")
    rows = [order(str(i), "2024-01-01", product=None, name=n) for i, n in enumerate(["GREEN　tea", "Cup", "old", None, "new"])]
    rows.append(order("9", "2024-01-01", name="new"))
    got = {r.line_no: (r.candidates, r.found_product_id) for r in catalog.sku_recovery(cleaned(spark, rows), catalog_raw).collect()}
    assert got == {0: (1, "P1"), 1: (2, None), 2: (0, None), 3: (0, None), 4: (1, "P5")}
