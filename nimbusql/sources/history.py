"""How a crawled table's schema changed, day by day, with every file read once.

Each landed file leaves a summary per column: how many values it has and which
types fit all of them. Summaries of several files combine into that of all, so
a later crawl reads new files only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbusql.functions.time import utc_day
from nimbusql.sources import catalog, landed

log = logging.getLogger(__name__)


def summarize_files(lines: DataFrame, path: str, partition_key: str = "dt", mode: str = "append") -> None:
    """Append one row per file and column to the summaries in ``path``, or replace them.

    ``lines`` are landed records (see ``nimbusql.sources.landed``) of files
    that have no summary yet. Only well-formed records count; a column without
    any value has ``n`` 0. The partition column is text in every file.
    """
    headers = landed.file_headers(lines)
    fields = F.explode(F.arrays_zip("names", "fields")).alias("f")
    values = landed.records(lines, headers).filter("well_formed").select("file_path", "landed_at", fields)
    values = values.select("file_path", "landed_at", F.col("f.names").alias("column_name"), F.nullif("f.fields", F.lit("")).alias("value"))
    # A null for every column of a header keeps those without records.
    every = F.explode(F.array_append("names", F.lit(partition_key))).alias("column_name")
    values = values.unionByName(headers.select("file_path", "landed_at", every, F.lit(None).cast("string").alias("value")))
    checked = values.groupBy("file_path", "landed_at", "column_name").agg(*catalog.type_checks(F.col("value"), ""))
    checked.write.mode(mode).parquet(path)


def schema_history(summaries: DataFrame, known: DataFrame) -> DataFrame:
    """Changes that a crawl after every day with new files finds: ``crawl_day, column_name, change, old_type, new_type``.

    Each crawl covers all files landed until the end of its UTC day and
    compares with the catalog as the one before left it; ``known``
    (``column_name, data_type``) is what the first finds. A column that the
    files lack stays in the catalog, and only the first crawl reports it as
    removed.
    """
    known = known.select(F.lower(F.trim("column_name")).alias("column_name"), F.lower("data_type").alias("known_type"))
    daily = summaries.groupBy(utc_day(F.col("landed_at")).alias("crawl_day"), "column_name").agg(
        F.sum("n#").alias("n#"), *[F.bool_and(f"{c}#").alias(f"{c}#") for c in "idb"]
    )
    # Files stay, so what a crawl finds in a column only changes on days with new files that have it.
    so_far = Window.partitionBy("column_name").orderBy("crawl_day")
    running = daily.select("crawl_day", "column_name", F.sum("n#").over(so_far).alias("n#"), *[F.bool_and(f"{c}#").over(so_far).alias(f"{c}#") for c in "idb"])
    typed = running.select("crawl_day", "column_name", catalog.resolved_type("").alias("new_type")).join(known, "column_name", "left")
    found = typed.withColumn("old_type", F.coalesce(F.lag("new_type").over(so_far), "known_type")).filter("old_type is null or old_type <> new_type")
    change = F.when(F.col("old_type").isNull(), "added").otherwise("type_changed")

    first = summaries.agg(F.min(utc_day(F.col("landed_at"))).alias("crawl_day")).filter("crawl_day is not null")
    there = summaries.join(first, utc_day(F.col("landed_at")) == F.col("crawl_day")).select("column_name")
    removed = known.join(there, "column_name", "left_anti").join(first).select(
        "crawl_day", "column_name", F.lit("removed").alias("change"), F.col("known_type").alias("old_type"), F.lit(None).cast("string").alias("new_type")
    )
    return found.select("crawl_day", "column_name", change.alias("change"), "old_type", "new_type").unionByName(removed)


CHECKS = ("n#", "i#", "d#", "b#")
CATALOG_STATE = "column_name string, `n#` long, `i#` boolean, `d#` boolean, `b#` boolean, data_type string, old_type string, new_type string, change string"


def next_crawl(state: DataFrame, summaries: DataFrame, first: bool) -> DataFrame:
    """The catalog after a crawl that finds new files, in rows of ``CATALOG_STATE``.

    ``state`` is what the crawl before left, or for the ``first`` one the
    known ``column_name, data_type``. It holds what all earlier files say about
    a column, so only ``summaries`` of new files are needed. ``change`` is as in
    :func:`schema_history`, null for columns that stay as they were.
    """
    parts = summaries.select("column_name", *CHECKS)
    if not first:
        parts = parts.unionByName(state.filter("`n#` is not null").select("column_name", *CHECKS))
    found = parts.groupBy("column_name").agg(F.sum("n#").alias("n#"), *(F.bool_and(c).alias(c) for c in CHECKS[1:]))
    known = state.select(F.lower(F.trim("column_name")).alias("column_name"), F.lower("data_type").alias("old_type"))
    both = found.withColumn("new_type", catalog.resolved_type("")).join(known, "column_name", "full")
    change = (
        F.when(F.col("new_type").isNull(), F.when(F.lit(first), "removed"))
        .when(F.col("old_type").isNull(), "added")
        .when(F.col("old_type") != F.col("new_type"), "type_changed")
    )
    return both.select("column_name", *CHECKS, F.coalesce("new_type", "old_type").alias("data_type"), "old_type", "new_type", change.alias("change"))


def catalog_versions(known: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog as every crawl left it, in rows ``column_name, data_type, since``.

    A column's type on a day is that of its latest row until then; ``since``
    is null for what was known at first. Removed columns keep their type.
    """
    first = known.select(F.lower(F.trim("column_name")).alias("column_name"), F.lower("data_type").alias("data_type"), F.lit(None).cast("date").alias("since"))
    return first.union(changes.filter("new_type is not null").select("column_name", "new_type", "crawl_day"))


def log_removed(changes: DataFrame, table: str) -> None:
    """Warn of every column that the files no longer have."""
    for row in changes.filter("change = 'removed'").collect():
        log.warning("column %r of %s is no longer in the data on %s; kept in the catalog", row["column_name"], table, row["crawl_day"])
