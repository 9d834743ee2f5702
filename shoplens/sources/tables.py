"""Reading the shop's tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder. Every business column is
text exactly as exported; the operators parse it. Reads are lazy, so the
projection and filters of a query reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .. import config


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; names every missing one."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.table = table
        self.missing = sorted(missing)
        super().__init__(f"{table} is missing required columns: {', '.join(self.missing)}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def read_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "order_rows")
    return require_columns(df, ("line_no",) + config.DETAIL_REQUIRED, "order_rows")


def read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def read_platform_exports(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "platform_exports")
    return require_columns(df, ("line_no",) + config.EXPORT_REQUIRED, "platform_exports")


def read_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "product_catalog")
    return require_columns(df, ("line_no",) + config.CATALOG_COLUMNS, "product_catalog")


def read_traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "traffic_daily")
    return require_columns(df, config.TRAFFIC_COLUMNS, "traffic_daily")


def read_optional(reader, spark: SparkSession, folder: str) -> DataFrame | None:
    """A companion table, or None when it is absent or lacks required columns.

    Any other error, such as a denied or failing read, is raised.
    """
    try:
        return reader(spark, folder)
    except MissingColumnsError:
        return None
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
