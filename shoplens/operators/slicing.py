"""Slices of cleaned tables by date window and channel or region.

Slices always follow deduplication: a repeat row outside the slice never takes
the place of the first row. The results recomputed on a slice (KPIs, RFM) are
the ordinary operators applied to the sliced rows, so every share, tier and
recency cutoff is relative to the slice. The data's date bounds needed by the
detail rule are one aggregated row, broadcast to the filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import cleaned_detail_cte
from .exports import EXPORT_CTE
from .lines import LINES_CTE

DateLike = str | dt.date | None


@dataclass(frozen=True)
class Selection:
    """The part of the orders that a run covers: days (both included), sales channels and, for exports, regions.

    Whatever is left out is not restricted, and a window may have one end only.
    """

    start: DateLike = None
    end: DateLike = None
    channels: tuple[str, ...] = ()
    regions: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return self != Selection()

    def closed(self, cleaned: DataFrame) -> Selection:
        """The same days with both ends set; an open end is the first or last order day."""
        if (self.start is None) == (self.end is None):
            return self
        row = cleaned.agg(F.min(F.to_date("order_ts")).alias("lo"), F.max(F.to_date("order_ts")).alias("hi")).first()
        return replace(self, start=self.start or row.lo or self.end, end=self.end or row.hi or self.start)


def _date(value: DateLike) -> Column | None:
    return None if value is None else F.lit(str(value)).cast("date")


def slice_orders(cleaned: DataFrame, start: DateLike = None, end: DateLike = None,
                 channels: Sequence[str] | None = None) -> DataFrame:
    """Detail slice: empty channel list means all; window [start, end + 1 day).

    The window counts as applied unless it is absent or equals the earliest
    and latest order dates of the cleaned data; only an unapplied window keeps
    undated rows. ``window_applied`` reports which case held.
    """
    rows = cleaned
    if channels:
        rows = rows.filter(F.col("channel").isin(*channels))
    if start is None or end is None:
        return rows.withColumn("window_applied", F.lit(False))
    bounds = cleaned.agg(F.min(F.to_date("order_ts")).alias("_lo"), F.max(F.to_date("order_ts")).alias("_hi"))
    lo, hi = _date(start), _date(end)
    applied = bounds.select(
        (~F.coalesce((F.col("_lo") == lo) & (F.col("_hi") == hi), F.lit(False))).alias("window_applied"))
    in_window = (F.col("order_ts") >= lo.cast("timestamp_ntz")) & \
        (F.col("order_ts") < F.date_add(hi, 1).cast("timestamp_ntz"))
    keep = F.when(F.col("window_applied"), F.coalesce(in_window, F.lit(False))) \
        .otherwise(F.col("order_ts").isNull() | F.coalesce(in_window, F.lit(False)))
    return rows.crossJoin(F.broadcast(applied)).filter(keep)


def slice_traffic(traffic: DataFrame, window_applied: bool, start: DateLike = None, end: DateLike = None,
                  channels: Sequence[str] | None = None) -> DataFrame:
    """Traffic slice with the order slice's channels; the date part only when the order window applied."""
    rows = traffic
    if channels:
        rows = rows.filter(F.col("channel").isin(*channels))
    if window_applied and start is not None:
        rows = rows.filter(F.col("day") >= _date(start))
    if window_applied and end is not None:
        rows = rows.filter(F.col("day") <= _date(end))
    return rows


def window_applied(cleaned: DataFrame, start: DateLike, end: DateLike) -> bool:
    """Whether ``slice_orders`` applies this window (one aggregated row is read)."""
    if start is None or end is None:
        return False
    row = cleaned.agg(F.min(F.to_date("order_ts")).alias("lo"), F.max(F.to_date("order_ts")).alias("hi")).first()
    as_date = dt.date.fromisoformat
    return not (row.lo == as_date(str(start)) and row.hi == as_date(str(end)))


def slice_export(cleaned: DataFrame, start: DateLike = None, end: DateLike = None,
                 regions: Sequence[str] | None = None) -> DataFrame:
    """Export slice: undated orders stay; an empty region list keeps nothing when regions exist.

    Without a list (None) the regions are not restricted, so orders without a province stay too.
    """
    rows = cleaned
    if start is not None and end is not None:
        lo, hi = _date(start), _date(end)
        rows = rows.filter(F.col("order_ts").isNull() | (
            (F.col("order_ts") >= lo.cast("timestamp_ntz"))
            & (F.col("order_ts") < F.date_add(hi, 1).cast("timestamp_ntz"))))
    if regions is None:
        return rows
    has_regions = cleaned.agg(F.bool_or(F.col("province").isNotNull()).alias("_has"))
    selected = F.col("province").isin(*regions) if regions else F.lit(False)
    keep = F.when(F.coalesce(F.col("_has"), F.lit(False)), F.coalesce(selected, F.lit(False))).otherwise(F.lit(True))
    return rows.crossJoin(F.broadcast(has_regions)).filter(keep).drop("_has")


def slice_lines(cleaned: DataFrame, start: DateLike = None, end: DateLike = None,
                channels: Sequence[str] | None = None) -> DataFrame:
    """Lines slice: inclusive days, open ends allowed, undated lines kept.

    ``channels=None`` keeps every channel; an empty list keeps nothing.
    """
    rows = cleaned
    if channels is not None:
        rows = rows.filter(F.col("channel").isin(*channels)) if channels else rows.filter(F.lit(False))
    day = F.to_date("order_ts")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= _date(start))
    if end is not None:
        cond = cond & (day <= _date(end))
    return rows.filter(F.col("order_ts").isNull() | cond)


def slice_domain(detail: DataFrame, export: DataFrame) -> DataFrame:
    """Filter choices per source: date bounds, sorted channels and sorted regions.

    The channel and region lists hold one entry per distinct value of a
    dimension with a small, fixed domain (sales channels, provinces).
    """
    d = detail.agg(
        F.lit("detail").alias("source"),
        F.min(F.to_date("order_ts")).alias("min_day"), F.max(F.to_date("order_ts")).alias("max_day"),
        F.sort_array(F.collect_set("channel")).alias("channels"),
        F.sort_array(F.collect_set("province")).alias("regions"),
    )
    e = export.agg(
        F.lit("export").alias("source"),
        F.min(F.to_date("order_ts")).alias("min_day"), F.max(F.to_date("order_ts")).alias("max_day"),
        F.lit(None).cast("array<string>").alias("channels"),
        F.sort_array(F.collect_set("province")).alias("regions"),
    )
    return d.unionByName(e)


def sliced_valid(cleaned: DataFrame, start: DateLike = None, end: DateLike = None,
                 channels: Sequence[str] | None = None) -> DataFrame:
    """Valid rows of a detail slice, without the slice flag."""
    sliced = slice_orders(cleaned, start, end, channels).drop("window_applied")
    return sliced.filter(F.col("is_valid") & F.col("amount").isNotNull())


# --- Reference SQL (DuckDB), for the default parameters (no window, every channel) ----------

SLICE_ORDERS_SQL = f"WITH {cleaned_detail_cte()} SELECT *, false AS window_applied FROM cleaned"

SLICE_LINES_SQL = f"""WITH {LINES_CTE}
SELECT line_no, order_id, order_ts, channel, CAST(amount AS DOUBLE) AS amount, status FROM lines"""

SLICE_DOMAIN_SQL = f"""WITH {cleaned_detail_cte()}, {EXPORT_CTE}
SELECT 'detail' AS source, min(CAST(order_ts AS DATE)) AS min_day, max(CAST(order_ts AS DATE)) AS max_day,
  list_sort(list_distinct(list(channel))) AS channels, list_sort(list_distinct(list(province))) AS regions FROM cleaned
UNION ALL
SELECT 'export', min(CAST(order_ts AS DATE)), max(CAST(order_ts AS DATE)), CAST(NULL AS VARCHAR[]),
  list_sort(list_distinct(list(province))) FROM export_clean"""
