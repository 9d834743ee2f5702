"""Command line: route an input file to its profile and run that job.

    spark-submit -m shoplens run orders.csv --output /runs/2024-06-30 \\
        [--catalog product_catalog.csv] [--traffic traffic_daily.csv] [--profile auto|detail|export|lines] [--multi-line] \\
        [--start 2024-06-01] [--end 2024-06-30] [--channel 天猫 --channel 抖音] [--region 浙江]

The profile is decided from the input's columns (header line or Parquet
schema), not from a failed read: a broken detail file reports its own missing
columns. Exit status: 0 when every check passed, 1 when a check was false
(after all outputs were written), 2 when the input cannot be read.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.slicing import Selection
from ..sources import files
from ..sources.tables import MissingColumnsError, read_optional
from . import jobs


def _columns(spark: SparkSession, path: str) -> list[str]:
    if path.lower().rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).columns
    header = next((form.header for form in files.file_forms(spark, path).values()), "")
    names = [h.strip() for h in header.split(files.pick_delimiter(header))]
    detail = [files.DETAIL_HEADERS.get(files.strip_header(n), files.strip_header(n)) for n in names]
    exported = list(files.map_headers(names, files.EXPORT_ALIASES).values())
    return detail + exported


def route(spark: SparkSession, path: str) -> str:
    profile, missing = jobs.route_columns(_columns(spark, path))
    if profile == "error":
        raise MissingColumnsError(path, missing)
    return profile


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    profile = args.profile if args.profile != "auto" else route(spark, args.input)
    multi_line = args.multi_line
    selection = Selection(args.start, args.end, tuple(args.channel), tuple(args.region))

    def companion(read, path: str | None) -> DataFrame | None:
        if not path:
            return None
        found = read_optional(lambda s, p: read(s, p, multi_line), spark, path)
        if found is None:
            print(f"{path} is absent or lacks columns; results that need it are left out", file=sys.stderr)
        return found

    catalog = companion(files.read_catalog_file, args.catalog)
    traffic = companion(files.read_traffic_file, args.traffic)
    try:
        if profile == "detail":
            jobs.run_detail(spark, files.read_orders_file(spark, args.input, multi_line), args.output, catalog, traffic,
                            selection=selection)
        elif profile == "export":
            jobs.run_export(spark, files.read_export_file(spark, args.input, multi_line), args.output, selection=selection)
        else:
            jobs.run_lines(spark, files.read_upload_file(spark, args.input, multi_line), args.output, catalog, traffic,
                           selection=selection)
    except jobs.ValidationFailed as failed:
        print(failed, file=sys.stderr)
        return 1
    print(f"{profile} run written to {args.output}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("run", help="clean, analyse, write and validate one input")
    r.add_argument("input")
    r.add_argument("--output", required=True)
    r.add_argument("--catalog")
    r.add_argument("--traffic")
    r.add_argument("--profile", choices=("auto", "detail", "export", "lines"), default="auto")
    r.add_argument("--start", type=dt.date.fromisoformat, help="first order day of every result")
    r.add_argument("--end", type=dt.date.fromisoformat, help="last order day of every result")
    r.add_argument("--channel", action="append", default=[], help="sales channel to cover; repeat for more than one")
    r.add_argument("--region", action="append", default=[], help="region of an order-level export; repeat for more than one")
    r.add_argument("--multi-line", action="store_true", default=None,
                   help="read every CSV file whole, without first looking for quoted line breaks")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("shoplens").getOrCreate()
    try:
        return run(spark, args)
    except (MissingColumnsError, files.HeaderCollisionError, ValueError) as bad:
        print(bad, file=sys.stderr)
        return 2
