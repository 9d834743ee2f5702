"""Product catalog: current listing per SKU, brand ranking and sell-through.

Order rows are aggregated per SKU before they meet the catalog, so the join
sees one row per SKU on each side; a SKU that carries a large share of all
orders is combined map-side and cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.metrics import money_out, money_out_sql, ratio, ratio_sql
from ..functions.parsing import plain_decimal, plain_decimal_sql, product_key, product_key_sql
from ..session import checkpoint
from .cleaning import cleaned_detail_cte
from .sales import dsum, with_total

CATALOG_OUT = ("product_id", "line_no", "product_name", "category", "brand", "list_price",
               "sale_status", "on_sale")


def _keep_last(df: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("line_no").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def typed_listings(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id", "line_no", "product_name", "category", "brand",
        plain_decimal("list_price").alias("list_price"), "sale_status",
        F.coalesce(F.col("sale_status") == config.ON_SALE, F.lit(False)).alias("on_sale"),
    )


def catalog_ingest(raw: DataFrame) -> DataFrame:
    """One current listing per SKU: the row with the largest line_no."""
    return _keep_last(typed_listings(raw), "product_id").select(*CATALOG_OUT)


def _sku_sales(valid: DataFrame) -> DataFrame:
    return valid.groupBy("product_id").agg(dsum("amount").alias("_gmv"), F.count("order_id").alias("_orders"))


def brand_top(valid: DataFrame, catalog_raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Top brands by valid GMV; the brand of a SKU comes from its last catalog row."""
    brands = catalog_ingest(catalog_raw).filter(F.col("brand").isNotNull()).select("product_id", "brand")
    skus = checkpoint(_sku_sales(valid))
    joined = skus.join(brands, "product_id")
    g = joined.groupBy("brand").agg(dsum("_gmv").alias("_gmv"), F.sum("_orders").alias("orders"))
    top = g.orderBy(F.col("_gmv").desc(), F.col("brand").asc()).limit(top_n)
    return with_total(top, skus.agg(dsum("_gmv").alias("_total"))).select(
        "brand", money_out("_gmv").alias("gmv"), F.col("orders").cast("long"),
        ratio("_gmv", "_total").alias("gmv_share"),
    )


def _sku_sets(valid: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    on_sale = (catalog_raw.filter((F.col("sale_status") == config.ON_SALE) & F.col("product_id").isNotNull())
               .select("product_id").distinct().withColumn("_listed", F.lit(True)))
    sold = (valid.filter(F.col("product_id") != config.UNKNOWN).select("product_id").distinct()
            .withColumn("_sold", F.lit(True)))
    return on_sale.join(sold, "product_id", "full_outer").select(
        "product_id",
        F.coalesce("_listed", F.lit(False)).alias("_listed"),
        F.coalesce("_sold", F.lit(False)).alias("_sold"),
    )


def sell_through(valid: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    row = _sku_sets(valid, catalog_raw).agg(
        F.count_if("_listed").alias("on_sale_skus"),
        F.count_if(F.col("_listed") & F.col("_sold")).alias("sold_skus"),
        F.count_if("_sold").alias("skus_in_orders"),
    )
    return row.select(
        *[F.col(c).cast("long") for c in ("on_sale_skus", "sold_skus", "skus_in_orders")],
        ratio("sold_skus", "on_sale_skus").alias("sell_through_rate"),
    )


def sku_gaps(valid: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    sets = _sku_sets(valid, catalog_raw).filter(F.col("_listed") != F.col("_sold"))
    return sets.select(
        F.when(F.col("_listed"), F.lit("unsold")).otherwise(F.lit("unregistered")).alias("gap"), "product_id")


def sku_recovery(cleaned: DataFrame, catalog_raw: DataFrame, shares: int = 32) -> DataFrame:
    """Cleaned orders without a product id, and the catalog product that their product name points to.

    Names match as in ``product_sales``, without regard to case and white space.
    ``found_product_id`` is null unless exactly one product has the name;
    ``candidates`` tells how many have it. Orders of one name are dealt into
    ``shares``, and each share meets its own copy of the catalog's names, so a
    very common name does not load one task.
    """
    lost = cleaned.filter(F.col("product_id") == config.UNKNOWN).select(
        "line_no", "order_id", "product_name", F.pmod("line_no", F.lit(shares)).alias("_share"),
        F.when(F.col("product_name") != config.UNKNOWN, product_key("product_name")).alias("_key"))
    named = catalog_ingest(catalog_raw).filter(F.col("product_name").isNotNull())
    names = named.groupBy(product_key("product_name").alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("_found")).withColumn(
        "_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    return lost.join(names, ["_key", "_share"], "left").select(
        "line_no", "order_id", "product_name", F.coalesce("_n", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("_n") == 1, F.col("_found")).alias("found_product_id"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

CATALOG_CTE = f"""
catalog AS (
  SELECT product_id, line_no, product_name, category, brand, {plain_decimal_sql('list_price')} AS list_price,
    sale_status, coalesce(sale_status = '{config.ON_SALE}', false) AS on_sale
  FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1
)"""

CATALOG_INGEST_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

BRAND_TOP_SQL = f"""WITH {cleaned_detail_cte()},{CATALOG_CTE},
b AS (SELECT c.brand, sum(v.amount) AS gmv_dec, count(v.order_id) AS orders
      FROM valid v JOIN catalog c ON v.product_id = c.product_id WHERE c.brand IS NOT NULL GROUP BY c.brand)
SELECT brand, {money_out_sql('gmv_dec')} AS gmv, orders,
  {ratio_sql('gmv_dec', '(SELECT coalesce(sum(amount), 0) FROM valid)')} AS gmv_share
FROM b ORDER BY gmv_dec DESC, brand LIMIT 10"""

_SETS_CTE = f"""WITH {cleaned_detail_cte()},
on_sale AS (SELECT DISTINCT product_id FROM product_catalog WHERE sale_status = '{config.ON_SALE}' AND product_id IS NOT NULL),
sold AS (SELECT DISTINCT product_id FROM valid WHERE product_id <> '{config.UNKNOWN}')"""

SELL_THROUGH_SQL = f"""{_SETS_CTE}
SELECT (SELECT count(*) FROM on_sale) AS on_sale_skus,
  (SELECT count(*) FROM on_sale JOIN sold USING (product_id)) AS sold_skus,
  (SELECT count(*) FROM sold) AS skus_in_orders,
  {ratio_sql('(SELECT count(*) FROM on_sale JOIN sold USING (product_id))', '(SELECT count(*) FROM on_sale)')} AS sell_through_rate"""

SKU_GAPS_SQL = f"""{_SETS_CTE}
SELECT 'unsold' AS gap, product_id FROM (SELECT product_id FROM on_sale EXCEPT SELECT product_id FROM sold)
UNION ALL
SELECT 'unregistered' AS gap, product_id FROM (SELECT product_id FROM sold EXCEPT SELECT product_id FROM on_sale)"""

SKU_RECOVERY_SQL = f"""WITH {cleaned_detail_cte()},{CATALOG_CTE},
names AS (
  SELECT {product_key_sql('product_name')} AS key, count(DISTINCT product_id) AS n, min(product_id) AS found
  FROM catalog WHERE product_name IS NOT NULL GROUP BY 1
)
SELECT line_no, order_id, product_name, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN found END AS found_product_id
FROM cleaned LEFT JOIN names ON key = {product_key_sql('product_name')} AND product_name <> '{config.UNKNOWN}'
WHERE product_id = '{config.UNKNOWN}'"""
