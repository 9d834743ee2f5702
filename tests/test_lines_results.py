"""Customer, product and channel results of uploaded lines, with answers worked out by hand."""

from __future__ import annotations

from shoplens.operators import lines, traffic

# Made-up upload: order 1 has two lines; order 4 is refunded and order 5 has no customer.
LINES = [
    (1, "1", "2024-01-03", "a", "Tea", "10", "2", "u1", "已完成"),
    (2, "1", "2024-01-03", "a", "Cup", "30", "1", "u1", "已完成"),
    (3, "2", "2024-02-01", "a", "tea", "10", "1", "u2", "已完成"),
    (4, "3", "2024-02-05", "b", "Cup", "30", "1", "u1", "已完成"),
    (5, "4", "2024-01-01", "b", "Cup", "30", "9", "u3", "已退款"),
    (6, "5", "2024-03-01", "c", "Pot", "10", "1", None, "已完成"),
]
TRAFFIC = [("2024-01-01", "a", "100", "50", "10", "5"), ("2024-01-02", "a", "100", "50", "10", "0"),
           ("2024-01-01", "d", "10", "0", "0", "0")]


def _cleaned(spark):
    raw = spark.createDataFrame(LINES, "line_no long, order_id string, order_date string, channel string, "
                                       "product_name string, unit_price string, quantity string, user_id string, status string")
    return lines.clean_upload_lines_exact(raw)


def test_customers_of_lines(spark):
    cleaned = _cleaned(spark)
    assert [tuple(r) for r in lines.lines_concentration(cleaned).collect()] == [(2, 1, 80.0, 0.8)]
    assert {tuple(r) for r in lines.lines_acquisition(cleaned).collect()} == {("2024-01", 1), ("2024-02", 1)}


def test_top_products_of_lines(spark):
    assert [tuple(r) for r in lines.lines_top_products(_cleaned(spark)).orderBy("rank").collect()] == [
        (1, "cup", "Cup", 60.0, 2, 2.0, 0.6, 0.6), (2, "tea", "Tea", 30.0, 2, 3.0, 0.3, 0.9),
        (3, "pot", "Pot", 10.0, 1, 1.0, 0.1, 1.0)]


def test_channels_of_lines_with_traffic(spark):
    visits = traffic.traffic_ingest(spark.createDataFrame(
        TRAFFIC, "day string, channel string, impressions string, visitors string, carts string, orders string"))
    assert {tuple(r) for r in lines.lines_channel_traffic(_cleaned(spark), visits).collect()} == {
        ("a", 200, 100, 20, 5, 60.0, 0.5, 0.2, 0.05), ("d", 10, 0, 0, 0, 0.0, 0.0, None, None)}
