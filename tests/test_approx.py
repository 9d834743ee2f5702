"""Approximate results stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.plans import reports


def test_monthly_customers_within_five_percent(spark, small):
    approx = {r.month: (r.orders, r.customers) for r in reports.approx_monthly_customers(spark, small).collect()}
    valid = reports.valid_orders(spark, small).filter((F.col("user_id") != "未知") & F.col("order_ts").isNotNull())
    exact = {r.month: (r.orders, r.customers) for r in valid.groupBy(F.date_format("order_ts", "yyyy-MM").alias("month"))
             .agg(F.count("order_id").alias("orders"), F.count_distinct("user_id").alias("customers")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[m][1] - exact[m][1]) / exact[m][1] for m in exact]
    assert all(approx[m][0] == exact[m][0] for m in exact)
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_payment_lag_quantiles_within_rank_error(spark, small):
    approx = reports.approx_payment_lag(spark, small).first()
    exact = reports.payment_lag(spark, small).first()
    assert (approx.orders_with_both, approx.negative_lags) == (exact.orders_with_both, exact.negative_lags)
    cleaned = reports.clean_export_orders(spark, small)
    lags = sorted(r.lag for r in cleaned.filter(F.col("order_ts").isNotNull() & F.col("paid_ts").isNotNull())
                  .select(((F.unix_micros(F.col("paid_ts").cast("timestamp")) -
                            F.unix_micros(F.col("order_ts").cast("timestamp"))) / 3.6e9).alias("lag"))
                  .filter("lag >= 0").collect())
    n = len(lags)
    for q, got in ((0.5, approx.median_hours), (0.9, approx.p90_hours)):
        ok = [round(v, 2) for i, v in enumerate(lags) if abs((i + 1) - q * n) <= 0.01 * n + 1]
        assert got in ok
