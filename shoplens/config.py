"""Vocabulary and thresholds shared by every operator.

The values below are the shop platform's own labels, stated once so that a
deployment with other labels can change them in one place.
"""

from __future__ import annotations

# Filled in for a missing dimension value ("unknown").
UNKNOWN = "未知"

# Order statuses of the detail and export profiles:
# completed, shipped, awaiting shipment, cancelled, refunded.
COMPLETED = "已完成"
SHIPPED = "已发货"
AWAITING_SHIPMENT = "待发货"
CANCELLED = "已取消"
REFUNDED = "已退款"
# Unpaid; appears only in the uploaded-lines profile.
UNPAID = "待付款"

# Statuses that remove a detail row from GMV.
DETAIL_INVALID_STATUSES = (REFUNDED, CANCELLED)
# Statuses that remove an uploaded line from GMV.
LINES_INVALID_STATUSES = (REFUNDED, CANCELLED, UNPAID)

# Catalog sale state meaning "on sale".
ON_SALE = "在售"

# RFM segment labels: high-value, at-risk, potential, regular.
SEG_HIGH_VALUE = "重要价值客户"
SEG_AT_RISK = "重要挽留客户"
SEG_POTENTIAL = "潜力客户"
SEG_REGULAR = "一般客户"
SEGMENTS = (SEG_HIGH_VALUE, SEG_AT_RISK, SEG_POTENTIAL, SEG_REGULAR)

# Labels given to blank product names and categories of uploaded lines:
# "product name not provided", "category not provided".
NO_PRODUCT_NAME = "未提供商品名称"
NO_CATEGORY = "未提供品类"

# Month label of undated orders in tables of subtotals ("no date given").
NO_DATE = "未标注日期"

# Label of the remainder group of a compacted breakdown ("other").
OTHER = "其他"

# Traffic funnel stages in order: impressions, visitors, add-to-cart, orders.
FUNNEL_STAGES = (
    (1, "曝光", "impressions"),
    (2, "访客", "visitors"),
    (3, "加购", "carts"),
    (4, "下单", "orders"),
)

# Fulfilment funnel stages in order: placed, shipped, delivered.
FULFILMENT_STAGES = ((1, "下单"), (2, "发货"), (3, "签收"))

# Trend driver labels: order count, average order value.
DRIVER_ORDERS = "订单量"
DRIVER_AOV = "客单价"

# Thresholds.
LATE_RATE_LINE = 0.04
TOP_CUSTOMER_FRACTION = 0.1
PARETO_TARGET = 0.8
PARETO_TOP_N = 15
SMALL_SAMPLE_SHIPPED = 5
SMALL_SAMPLE_CUSTOMERS = 10
MONEY_TOLERANCE = 0.01

# Raw columns of each input table.
DETAIL_REQUIRED = (
    "order_id", "order_date", "channel", "product_id", "product_name",
    "unit_price", "quantity", "amount", "user_id", "province", "status",
)
DETAIL_OPTIONAL = (
    "category", "ship_sla_days", "carrier", "delivery_sla_days",
    "shipped_at", "delivered_at", "refund_reason",
)
EXPORT_REQUIRED = ("order_no", "order_amount", "paid_amount", "created_at")
EXPORT_OPTIONAL = ("province", "paid_at", "refund_amount")
TRAFFIC_COLUMNS = ("day", "channel", "impressions", "visitors", "carts", "orders")
CATALOG_COLUMNS = ("product_id", "product_name", "category", "brand", "list_price", "sale_status")
LINES_COLUMNS = (
    "order_id", "order_date", "channel", "sku", "product_name", "category",
    "unit_price", "quantity", "amount", "user_id", "province", "status", "carrier",
    "ship_sla_days", "delivery_sla_days", "shipped_at", "delivered_at", "refund_reason",
)
