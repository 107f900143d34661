"""Jobs over application log records (table ``log_events``)."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusql.functions.time import seconds_between, utc_day
from nimbusql.operators.retention import apply_retention, expire_partitions
from nimbusql.session import work_dir
from nimbusql.sources.tables import read_table

LEVELS = ("INFO", "WARN", "ERROR", "DEBUG")
RETENTION_DAYS = 30
RETENTION_AS_OF = datetime(2026, 3, 31, tzinfo=timezone.utc)
SEARCH_TERM = "Vortex"
LATE_INGEST_S = 3600


def _events(spark: SparkSession, root: str) -> DataFrame:
    """Log records, one per event id (repeats are identical copies)."""
    return read_table(spark, root, "log_events").dropDuplicates(["event_id"])


def level(message: Column) -> Column:
    """The first whitespace-separated word of the message if it is a level."""
    word = F.regexp_extract(message, r"^\s*(\S+)", 1)
    return F.when(word.isin(*LEVELS), word)


def log_volume_by_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily events and bytes per group, stream and level."""
    e = _events(spark, root)
    return e.groupBy("log_group", "log_stream", utc_day(F.col("ts")).alias("day"), level(F.col("message")).alias("level")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.octet_length("message")), F.lit(0)).cast("bigint").alias("bytes"),
    )


def log_ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late records are ingested, per stream."""
    e = _events(spark, root).withColumn("lag", seconds_between(F.col("ingested_at"), F.col("ts")))
    return e.groupBy("log_group", "log_stream").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > LATE_INGEST_S, 1)).alias("late"),
        F.max("lag").alias("max_lag_s"),
        F.avg("lag").alias("avg_lag_s"),
    )


def mentions(message: Column, term: str) -> Column:
    """Case-insensitive (Unicode) containment anywhere in the message."""
    return F.coalesce(message.rlike("(?iu)" + re.escape(term).replace("\\ ", " ")), F.lit(False))


def log_error_search(spark: SparkSession, root: str) -> DataFrame:
    """ERROR records mentioning the search term, with their first line."""
    e = _events(spark, root)
    hits = e.filter((level(F.col("message")) == "ERROR") & mentions(F.col("message"), SEARCH_TERM))
    return hits.select("event_id", "log_stream", "ts", F.substring_index("message", "\n", 1).alias("first_line"))


def log_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the log table partitioned by day, enforce 30-day retention, read it back."""
    table = work_dir(spark, "log-table")
    logs = _events(spark, root).withColumn("day", utc_day(F.col("ts")))
    logs.write.mode("overwrite").partitionBy("day").parquet(table)
    expire_partitions(spark, table, "day", "ts", RETENTION_AS_OF, RETENTION_DAYS, logs.schema)
    kept = spark.read.schema(logs.schema).parquet(table)
    return apply_retention(kept, "ts", "day", RETENTION_AS_OF, RETENTION_DAYS)


# Reference SQL (DuckDB dialect) for the ingest lag report.
INGEST_LAG_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM log_events),
l AS (SELECT log_group, log_stream, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS lag FROM e)
SELECT log_group, log_stream, count(*) AS events, count(*) FILTER (WHERE lag > 3600) AS late,
       max(lag) AS max_lag_s, avg(lag) AS avg_lag_s
FROM l GROUP BY ALL
"""
