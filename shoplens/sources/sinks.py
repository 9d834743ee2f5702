"""Writing cleaned tables and results.

Results are written one dataset per name (Parquet by default, JSON or CSV on
request). ``write_csv`` hands rows over to spreadsheets and other tools without
loss: a byte-order mark, quotes doubled inside quoted cells, outer white space
and line breaks kept, times to the second. ``read_csv`` reads such files back.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

_CSV = {"header": True, "escape": '"', "nullValue": "", "emptyValue": "", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def write_results(results: Mapping[str, DataFrame], folder: str, fmt: str = "parquet",
                  concurrent: int = 4) -> dict[str, str]:
    """Write every result under ``folder/<name>``; returns the paths.

    The results are independent, so up to ``concurrent`` writes are submitted
    at once; Spark schedules their tasks side by side instead of leaving the
    cluster idle between many small jobs.
    """
    base = folder.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        futures = {name: pool.submit(write_table, df, f"{base}/{name}", fmt) for name, df in results.items()}
        return {name: f.result() for name, f in futures.items()}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """Write flat rows as CSV files that read back unchanged; null and empty text are both an empty cell.

    A file with quoted line breaks is read by one task, so files are kept to ``rows_per_file``.
    """
    cells = []
    for field in df.schema.fields:
        cell = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            cell = F.date_format(cell, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(field.dataType, DateType):
            cell = F.date_format(cell, "yyyy-MM-dd")
        cells.append(cell.cast("string"))
    # The mark stands before the first header, and so at the start of every file.
    names = ["\ufeff" + df.columns[0], *df.columns[1:]]
    df.select(*(c.alias(n) for c, n in zip(cells, names))).write.options(**_CSV).option(
        "maxRecordsPerFile", rows_per_file).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What the files of ``write_csv`` hold, with the types of ``schema``."""
    texts = ", ".join(f"`{name}` string" for name in schema.names)
    cells = spark.read.options(**_CSV).option("multiLine", True).schema(texts).csv(path)
    return cells.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields))
