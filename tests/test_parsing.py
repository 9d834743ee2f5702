"""Parsing rules for money, numbers, dates, statuses and product keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions import parsing
from shoplens.operators.lines import normalize_status


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("¥5,999", Decimal("5999")), ("5999元", Decimal("5999")), ("¥ 1,299.50", Decimal("1299.5")),
    ("-100", Decimal("-100")), (" 1299.0 ", Decimal("1299")), ("abc", None), ("¥", None), ("", None),
    ("一三九", None), (None, None), ("面议", None),
])
def test_money(spark, text, expected):
    got = _one(spark, parsing.money, text)
    assert (got is None and expected is None) or got == expected


@pytest.mark.parametrize("text,expected", [
    ("2", Decimal("2")), ("2.0", Decimal("2")), ("-1", Decimal("-1")), ("2天", None), ("1,299.00", None),
    ("1e3", None), ("", None),
])
def test_plain_decimal(spark, text, expected):
    got = _one(spark, parsing.plain_decimal, text)
    assert (got is None and expected is None) or got == expected


@pytest.mark.parametrize("text,expected", [
    ("$1,299.00", Decimal("1299")), ("2 件", None), ("3天", Decimal("3")), ("￥ 5 0", Decimal("50")),
    ("n/a", None), ("免费", None), (" 12 元", Decimal("12")),
])
def test_lenient_number(spark, text, expected):
    got = _one(spark, parsing.lenient_number, text)
    assert (got is None and expected is None) or got == expected


@pytest.mark.parametrize("text,expected", [
    ("20240601", dt.datetime(2024, 6, 1)), ("2024/6/1", dt.datetime(2024, 6, 1)),
    ("2024-06-01 00:00:00", dt.datetime(2024, 6, 1)), ("2024/6/1 13:45", dt.datetime(2024, 6, 1, 13, 45)),
    (" 2024-6-1 3:05:09 ", dt.datetime(2024, 6, 1, 3, 5, 9)),
    ("40001", dt.datetime(2009, 7, 7)), ("45000", dt.datetime(2023, 3, 15)), ("59999", dt.datetime(2064, 4, 7)),
    ("", None), ("2024-13-45", None), ("2023-02-30", None), ("1234567", None), ("0", None), ("-5", None),
    ("39999", None), ("40000", None), ("60000", None), ("60001", None), ("N/A", None), ("2024-6/1", None),
    ("2024-06-01 25:00", None),
])
def test_dates(spark, text, expected):
    assert _one(spark, parsing.parse_timestamp, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("交易成功", "已完成"), ("completed", "已完成"), ("PAID", "已完成"), ("shipped", "已完成"),
    ("退款成功", "已退款"), ("Refunded", "已退款"), ("待付款", "待付款"), ("unpaid", "待付款"),
    ("Pending Payment", "待付款"), ("交易关闭", "已取消"), ("VOID", "已取消"), ("部分发货", "部分发货"),
    ("on hold", "on hold"), ("incomplete", "已完成"), ("", "已完成"),
])
def test_status_keywords(spark, text, expected):
    assert _one(spark, normalize_status, text) == expected


def test_product_key_ignores_case_and_all_white_space(spark):
    names = ["Ａb 茶　Cup", "ａB茶cup", " ａb\t茶 cup "]
    keys = {_one(spark, parsing.product_key, n) for n in names}
    assert keys == {"ａb茶cup"}
