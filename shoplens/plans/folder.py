"""A run over a folder of CSV files as a shop delivers them.

Each file (or folder of part files) is recognised by its header line, cleaned and
written as a table of its own. A file without one of its required columns is
left out and reported with everything that it lacks; it never fails the run.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import catalog, cleaning, exports, sales, traffic
from ..session import checkpoint_dir
from ..sources import files
from ..sources.sinks import write_table


@dataclass(frozen=True)
class Kind:
    """One kind of file: its required headers, how it is read and cleaned, and its headline figure."""

    required: tuple[str, ...]
    field: Callable[[str], str | None]
    read: Callable[[SparkSession, str], DataFrame]
    clean: Callable[[DataFrame], DataFrame]
    headline: Callable[[DataFrame], DataFrame]

    def missing(self, headers: set[str]) -> list[str]:
        present = {self.field(h) for h in headers}
        return sorted(h for h in self.required if self.field(h) not in present)


def _required(headers: Mapping[str, str], columns: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(h for h, column in headers.items() if column in columns)


def _export_field(header: str) -> str | None:
    return next(iter(files.map_headers([header], files.EXPORT_ALIASES).values()), None)


KINDS: Mapping[str, Kind] = {
    "orders": Kind(
        _required(files.DETAIL_HEADERS, config.DETAIL_REQUIRED), lambda h: files.DETAIL_HEADERS.get(h, h),
        files.read_orders_file, cleaning.clean_detail_orders,
        lambda rows: sales.kpi(cleaning.valid_orders(rows)).select("gmv")),
    "export": Kind(
        ("订单号", "订单金额", "实付金额", "下单时间"), _export_field, files.read_export_file, exports.clean_export_orders,
        lambda rows: exports.export_kpi(rows).select("paid_amount")),
    "catalog": Kind(
        _required(files.CATALOG_HEADERS, config.CATALOG_COLUMNS), lambda h: files.CATALOG_HEADERS.get(h, h),
        files.read_catalog_file, catalog.catalog_ingest, lambda rows: rows.agg(F.count_if("on_sale"))),
    "traffic": Kind(
        _required(files.TRAFFIC_HEADERS, config.TRAFFIC_COLUMNS), lambda h: files.TRAFFIC_HEADERS.get(h, h),
        files.read_traffic_file, traffic.traffic_ingest, lambda rows: rows.agg(F.coalesce(F.sum("orders"), F.lit(0)))),
}


def recognise(headers: set[str]) -> tuple[str, list[str]]:
    """The kind that shares the largest part of its required headers with a file, and those the file lacks."""
    lacks = {name: kind.missing(headers) for name, kind in KINDS.items()}
    name = min(KINDS, key=lambda n: len(lacks[n]) / len(KINDS[n].required))
    return name, lacks[name]


def headers_by_entry(spark: SparkSession, folder: str) -> dict[str, set[str]]:
    """Entries of a folder, each a CSV file or a folder of part files, and the headers that all their parts have."""
    entries: dict[str, set[str]] = {}
    for path, form in files.file_forms(spark, f"{folder.rstrip('/')}/*.csv").items():
        above, name = unquote(path).split("/")[-2:]
        entry = above if above.endswith(".csv") else name
        names = {files.strip_header(h) for h in next(csv.reader([form.header]), [])}
        entries[entry] = entries.get(entry, names) & names
    return entries


def run_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read, clean and write every file of ``folder``; one report row per file.

    ``headline`` is the valid GMV of orders, the amount paid of an export, the
    products on sale of a catalog and the orders of a traffic file. A file that was
    left out has neither rows nor a headline.
    """
    output = output or f"{checkpoint_dir(spark).rstrip('/')}/folder-{uuid.uuid4().hex[:12]}"
    report = []
    for entry, headers in sorted(headers_by_entry(spark, folder).items()):
        name, missing = recognise(headers)
        if missing:
            report.append((entry, False, missing, None, None))
            continue
        kind = KINDS[name]
        raw = kind.read(spark, f"{folder.rstrip('/')}/{entry}")
        cleaned = spark.read.parquet(write_table(kind.clean(raw), f"{output}/{entry.removesuffix('.csv')}"))
        report.append((entry, True, [], raw.count(), float(kind.headline(cleaned).first()[0] or 0)))
    return spark.createDataFrame(report, "file string, accepted boolean, missing array<string>, rows long, headline double")
