"""Delimited files as the shop's exports deliver them.

* Detail orders: CSV in UTF-8, else GB18030 (an optional byte-order mark is stripped), or Parquet.
* Platform exports: UTF-8, else GB18030, decided per file from the bytes;
  headers are matched after stripping the byte-order mark and outer spaces.
* Uploaded lines: UTF-8, else GB18030; comma, tab or semicolon picked from
  the header line; headers matched loosely (case, spaces, ``_``, ``-``,
  parentheses and colons are ignored).

* Catalog and traffic: CSV with Chinese or English headers, or Parquet.

Cells in quotes may hold line breaks. A line with an odd number of quotes shows
such a break, and its file is then read whole, in one task; all other files are
split. Finding out costs one more pass over the text, which callers save by
setting ``multi_line`` themselves. Large inputs should come in many files.

Every cell is read as text. Files without a ``line_no`` column get one from
their position in the input (file, then byte offset, then row within the
split). The rows are stored once for this and not shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..session import checkpoint
from .tables import MissingColumnsError, require_columns


class HeaderCollisionError(ValueError):
    """Two input headers map to the same field."""


# Platform export headers: each field and the header texts that name it.
EXPORT_ALIASES: Mapping[str, tuple[str, ...]] = {
    "order_no": ("订单编号", "订单号", "order_no", "order_id"),
    "order_amount": ("总金额", "订单金额", "order_amount"),
    "paid_amount": ("买家实际支付金额", "实付金额", "paid_amount"),
    "province": ("收货地址", "收货省份", "province"),
    "created_at": ("订单创建时间", "下单时间", "created_at"),
    "paid_at": ("订单付款时间", "付款时间", "paid_at"),
    "refund_amount": ("退款金额", "refund_amount"),
}

# Upload headers: each field of the lines table and the header texts that name
# it (compared after ``header_key``). Each field's own name is accepted too.
UPLOAD_ALIASES: Mapping[str, tuple[str, ...]] = {
    "order_id": ("订单号", "订单编号", "订单id", "订单 ID", "平台订单号", "orderid", "order_id", "order no",
                 "order number", "子订单号", "交易订单号"),
    "order_date": ("日期", "下单时间", "下单日期", "下单日期时间", "拍下时间", "订单时间", "订单日期", "创建时间",
                   "订单创建时间", "付款时间", "支付时间", "支付日期", "order date", "order_time", "created at",
                   "created_at"),
    "channel": ("渠道", "销售渠道", "平台", "店铺平台", "店铺名称", "来源渠道", "channel", "platform"),
    "sku": ("商品id", "sku", "skuid", "sku_id", "商品编号", "货号"),
    "product_name": ("商品名称", "产品名称", "宝贝标题", "宝贝名称", "商品标题", "product", "product name",
                     "product_name"),
    "unit_price": ("单价", "商品单价", "商品价格", "成交单价", "销售单价", "price", "unitprice", "unit_price"),
    "quantity": ("数量", "商品数量", "购买数量", "成交数量", "件数", "qty", "quantity"),
    "amount": ("金额", "金额元", "实付金额", "实付金额元", "订单实付金额", "商品实付金额", "实付款", "实付款金额",
               "买家实付款", "支付金额", "支付金额元", "成交金额", "成交总额", "订单金额", "订单金额元", "商品金额",
               "商品总价", "销售额", "销售金额", "付款金额", "实收金额", "总金额", "实际支付金额", "买家实际支付金额",
               "amount", "total", "totalamount", "total_amount", "paymentamount", "payment_amount"),
    "user_id": ("用户id", "客户id", "买家id", "买家昵称", "买家账号", "用户编号", "客户编号", "会员id", "userid",
                "user_id", "customer id", "customer_id"),
    "province": ("收货省份", "省份", "收货地址", "收货地区", "province"),
    "status": ("订单状态", "状态", "交易状态", "订单交易状态", "售后状态", "status", "order status", "order_status"),
    "category": ("商品品类", "品类", "商品分类", "商品类目", "分类", "类目", "category"),
    "shipped_at": ("发货时间", "发货日期", "出库时间", "shipping time", "ship_date"),
    "delivered_at": ("签收时间", "收货时间", "送达时间", "妥投时间", "delivery time", "sign_date"),
    "ship_sla_days": ("承诺发货时效", "发货时效", "承诺发货天数"),
    "delivery_sla_days": ("承诺送达时效", "送达时效", "承诺送达天数"),
    "carrier": ("物流商", "快递公司", "承运商", "快递名称", "物流公司", "carrier"),
    "refund_reason": ("退款原因", "退货退款原因", "售后原因", "refund reason", "refund_reason"),
}

# Detail-order headers as exported in Chinese, and their column names.
DETAIL_HEADERS: Mapping[str, str] = {
    "订单号": "order_id", "日期": "order_date", "渠道": "channel", "商品ID": "product_id",
    "商品名称": "product_name", "单价": "unit_price", "数量": "quantity", "金额": "amount",
    "用户ID": "user_id", "收货省份": "province", "订单状态": "status", "商品品类": "category",
    "承诺发货时效": "ship_sla_days", "物流商": "carrier", "承诺送达时效": "delivery_sla_days",
    "发货时间": "shipped_at", "签收时间": "delivered_at", "退款原因": "refund_reason",
}

# Catalog and traffic headers as exported in Chinese, and their column names.
CATALOG_HEADERS: Mapping[str, str] = {
    "商品ID": "product_id", "商品名称": "product_name", "品类": "category", "品牌": "brand", "单价": "list_price",
    "在售状态": "sale_status",
}
TRAFFIC_HEADERS: Mapping[str, str] = {
    "日期": "day", "渠道": "channel", "曝光数": "impressions", "访客数": "visitors", "加购数": "carts", "下单数": "orders",
}

DELIMITERS = (",", "\t", ";")
_KEY_NOISE = re.compile(r"[\s_\-（）():：]")


def header_key(text: str) -> str:
    """Loose header key: trimmed, lower-cased, without spaces, _, -, parentheses and colons."""
    return _KEY_NOISE.sub("", str(text or "").strip().lower())


def pick_delimiter(header_line: str) -> str:
    """The most frequent of comma, tab and semicolon in the header; ties go in that order."""
    counts = [(header_line.count(d), -i, d) for i, d in enumerate(DELIMITERS)]
    return max(counts)[2]


def strip_header(name: str) -> str:
    return name.replace("\ufeff", "").strip()


def map_headers(columns: Iterable[str], aliases: Mapping[str, tuple[str, ...]], key=strip_header) -> dict[str, str]:
    """Input header -> field; raises HeaderCollisionError when two headers name one field."""
    lookup = {}
    for field, names in aliases.items():
        for name in (*names, field):
            lookup.setdefault(key(name), field)
    mapped: dict[str, str] = {}
    seen: dict[str, str] = {}
    for col in columns:
        field = lookup.get(key(col))
        if field is None:
            continue
        if field in seen:
            raise HeaderCollisionError(f"headers {seen[field]!r} and {col!r} both map to {field}")
        seen[field] = col
        mapped[col] = field
    return mapped


class FileForm(NamedTuple):
    """How one delimited file is written: its encoding, its header line, and whether quoted cells hold line breaks."""

    encoding: str
    header: str
    breaks: bool


def file_forms(spark: SparkSession, path: str) -> dict[str, FileForm]:
    """The form of each input file.

    The encoding is 'UTF-8' when every line is valid UTF-8, else 'GB18030'. Each file is
    reduced to one row, and only those rows reach the driver.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.is_valid_utf8("value").alias("valid"), "value",
        (quotes % 2 == 1).alias("open"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    rows = lines.groupBy("file").agg(
        F.bool_and("valid").alias("valid"), F.min_by(F.col("value").cast("binary"), "place").alias("header"),
        F.bool_or("open").alias("breaks")).collect()
    found = {}
    for row in sorted(rows):
        encoding = "UTF-8" if row.valid else "GB18030"
        found[row.file] = FileForm(encoding, bytes(row.header).decode(encoding, errors="replace").lstrip("\ufeff"), row.breaks)
    return found


def _read_csv(spark: SparkSession, files: list[str], encoding: str, sep: str, multi_line: bool) -> DataFrame:
    if encoding.upper() != "UTF-8":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return _placed(spark.read.option("header", True).option("encoding", encoding).option("sep", sep)
                   .option("escape", '"').option("multiLine", multi_line).csv(files))


def _placed(df: DataFrame) -> DataFrame:
    """Add where each row of a frame stands that was read straight from files."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_row"))


def _with_line_no(df: DataFrame) -> DataFrame:
    if "line_no" in df.columns:
        return df.drop("_file", "_block", "_row").withColumn("line_no", F.col("line_no").cast("long"))
    # A task reads each part of a file from its start, so rows need no sort: only the parts are put in order.
    rows, part = checkpoint(df), ["_file", "_block"]
    before = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).select(
        *part, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return rows.join(F.broadcast(parts), part).withColumn("line_no", F.col("_row") + F.col("_start")).drop(*part, "_row", "_start")


def _read_encoded(spark: SparkSession, path: str, sep: str | None = None, multi_line: bool | None = None) -> DataFrame:
    groups: dict[tuple[str, str, bool], list[str]] = {}
    for file, form in file_forms(spark, path).items():
        whole = form.breaks if multi_line is None else multi_line
        groups.setdefault((form.encoding, sep or pick_delimiter(form.header), whole), []).append(file)
    if not groups:
        raise ValueError(f"no input files at {path}")
    frames = [_read_csv(spark, files, *form) for form, files in groups.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_orders_file(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Detail order rows from CSV or Parquet; Chinese headers are renamed."""
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet"):
        df = _placed(spark.read.parquet(path))
    elif lower.endswith(".csv"):
        df = _read_encoded(spark, path, ",", multi_line)
    else:
        raise ValueError(f"unsupported input type: {path} (expected .csv or .parquet)")
    renamed = df.select(*[F.col(f"`{c}`").alias(DETAIL_HEADERS.get(strip_header(c), strip_header(c)))
                          for c in df.columns])
    require_columns(renamed, config.DETAIL_REQUIRED, path)
    return _with_line_no(renamed)


def read_export_file(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """An order-level platform export in UTF-8 or GB18030 with its header aliases."""
    df = _read_encoded(spark, path, ",", multi_line)
    mapping = map_headers([c for c in df.columns if not c.startswith("_")], EXPORT_ALIASES)
    missing = [c for c in config.EXPORT_REQUIRED if c not in mapping.values()]
    if missing:
        raise MissingColumnsError(path, missing)
    keep = [F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()]
    return _with_line_no(df.select(*keep, "_file", "_block", "_row"))


def read_upload_file(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Uploaded order lines: encoding and delimiter detected, headers matched loosely.

    Fails without an order id, or without an amount or a price and a quantity.
    """
    df = _read_encoded(spark, path, multi_line=multi_line)
    mapping = map_headers([c for c in df.columns if not c.startswith("_")], UPLOAD_ALIASES, key=header_key)
    fields = set(mapping.values())
    if "order_id" not in fields:
        raise MissingColumnsError(path, ["order_id"])
    if "amount" not in fields and not {"unit_price", "quantity"} <= fields:
        raise MissingColumnsError(path, sorted({"amount", "unit_price", "quantity"} - fields))
    keep = [F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()]
    absent = [F.lit(None).cast("string").alias(c) for c in config.LINES_COLUMNS if c not in fields]
    return _with_line_no(df.select(*keep, *absent, "_file", "_block", "_row"))


def _read_companion(spark: SparkSession, path: str, headers: Mapping[str, str], required: Iterable[str],
                    multi_line: bool | None) -> DataFrame:
    if path.lower().rstrip("/").endswith(".parquet"):
        return require_columns(_placed(spark.read.parquet(path)), required, path)
    df = _read_encoded(spark, path, ",", multi_line)
    names = {c: headers.get(strip_header(c), strip_header(c)) for c in df.columns}
    return require_columns(df.withColumnsRenamed(names), required, path)


def read_catalog_file(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """A product catalog; fails without one of its columns."""
    return _with_line_no(_read_companion(spark, path, CATALOG_HEADERS, config.CATALOG_COLUMNS, multi_line))


def read_traffic_file(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Daily channel traffic; fails without one of its columns."""
    return _read_companion(spark, path, TRAFFIC_HEADERS, config.TRAFFIC_COLUMNS, multi_line).select(*config.TRAFFIC_COLUMNS)
