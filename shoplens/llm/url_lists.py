"""Filters crawled pages by dated URL lists, as each list stood when the page was fetched.

A list is a history of entries that were added and removed. Each addition becomes
an interval that ends with the entry's next event. A capture is compared with the
entries that can cover its URL: its host, every parent domain, and its host with
every leading part of the path. An entry counts if its interval holds the fetch date.

An entry names a host (``example.com``, which covers its subdomains) or a host with a
path (``example.com/ads``). Case, scheme, port and a trailing slash do not matter, and
an IP address counts only as a whole. Of
several events of an entry on one day a removal counts last. Captures without a URL,
host or fetch date match nothing; events without an entry or date are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _parts(url: Column) -> tuple[Column, Column]:
    """The labels of a URL's host and the steps of its path; an IP address is one label."""
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1))
    path = F.lower(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))
    labels = F.when(host.rlike(r"^\[|^[0-9]+(\.[0-9]+){3}$"), F.array(host)).otherwise(F.split(host, r"\."))
    return tuple(F.filter(parts, lambda x: x != "") for parts in (labels, F.split(path, "/")))


def url_keys(url: Column) -> Column:
    """All entries that would cover a URL; an empty array if it has no host."""
    labels, steps = _parts(url)
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws(
        "/", F.array_join(labels, "."), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(F.size(labels) > 0, F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def entry_key(entry: Column) -> Column:
    """An entry as ``url_keys`` writes it; null without a host."""
    labels, steps = _parts(F.trim(entry))
    return F.when(F.size(labels) > 0, F.array_join(F.concat(F.array(F.array_join(labels, ".")), steps), "/"))


def validity(history: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``valid_from`` and ``valid_to`` (exclusive; null while it still holds).

    ``history`` has ``list``, ``entry``, ``day`` and ``added`` (false for a removal).
    """
    rows = history.select(
        "list", entry_key(F.col("entry")).alias("entry"), "day", "added").filter(
        "entry is not null and day is not null and added is not null")
    events = rows.groupBy("list", "entry", "day").agg(F.min("added").alias("added"))
    later = F.lead("day").over(Window.partitionBy("list", "entry").orderBy("day"))
    return events.withColumn("valid_to", later).filter("added").select(
        "list", "entry", F.col("day").alias("valid_from"), "valid_to")


def match_lists(captures: DataFrame, history: DataFrame, key: str = "page_id", url: str = "url",
                fetched: str = "fetched_on") -> DataFrame:
    """``key``, ``lists`` (sorted names of the lists that held the URL at fetch time) and ``blocked``."""
    rows = captures.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(fetched).alias("fetched"))
    entries = validity(history)
    active = (F.col("fetched") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched") < F.col("valid_to")))
    found = rows.select("id", "fetched", F.explode(url_keys(F.col("url"))).alias("entry")).join(
        entries, "entry").filter(active).groupBy("id").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("lists").isNotNull().alias("blocked"))
