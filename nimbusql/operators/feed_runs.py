"""Daily runs over landed CSV files: crawl, set malformed records aside, map, append and log.

Every run owns one numbered folder in each of the outputs under its target and
writes its log record last. A run without that record is repeated and replaces
what it had written, so nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nimbusql.functions.text import parse_text
from nimbusql.functions.time import MICROS_PER_DAY
from nimbusql.operators.mapping import Mapping
from nimbusql.sources import fs, history, landed
from nimbusql.sources.csv_files import write_csv
from nimbusql.streaming import snapshots

RUN_SCHEMA = "run_day date, files long, records long, written long, quarantined long, nulled long, schema_changes long"


def run_day(spark: SparkSession, lines: DataFrame, known: DataFrame, mappings: Sequence[Mapping], folder: str, day: int) -> None:
    """Take in the files that landed on ``day``, a number of days since 1970 in UTC.

    Under ``folder``, ``catalog`` holds the columns after the run, ``target``
    the mapped records as CSV and ``quarantine`` those that don't fit their header.
    """
    # Bounds on the column itself reach the scan.
    midnight = lambda n: F.timestamp_micros(F.lit(n * MICROS_PER_DAY))
    new = lines.filter((F.col("landed_at") >= midnight(day)) & (F.col("landed_at") < midnight(day + 1)))
    path = lambda output: snapshots.batch_path(f"{folder}/{output}", day)

    history.summarize_files(new, path("summaries"), mode="overwrite")
    summaries = spark.read.parquet(path("summaries"))
    before = snapshots.read_latest(spark, f"{folder}/catalog", history.CATALOG_STATE, before=day)
    history.next_crawl(known if before is None else before, summaries, before is None).write.mode("overwrite").parquet(path("catalog"))
    changed = spark.read.schema(history.CATALOG_STATE).parquet(path("catalog")).filter("change is not null")
    history.log_removed(changed.withColumn("crawl_day", F.lit(date(1970, 1, 1) + timedelta(days=day))), folder)

    records = landed.records(new)
    set_aside, written = Observation(), Observation()
    bad = records.filter("not well_formed").select("file_path", "line_no", "expected", "found", "text")
    bad.observe(set_aside, F.count("*").alias("n")).write.mode("overwrite").parquet(path("quarantine"))
    mapped = [(landed.field(m.source), parse_text(landed.field(m.source), m.target_type, trim=False).alias(m.target)) for m in mappings]
    nulled = sum((F.when(text.isNotNull() & value.isNull(), 1).otherwise(0) for text, value in mapped), F.lit(0))
    good = records.filter("well_formed").select(*(value for _, value in mapped), nulled.alias("nulled #"))
    good = good.observe(written, F.count("*").alias("n"), F.coalesce(F.sum("nulled #"), F.lit(0)).alias("nulled")).drop("nulled #")
    write_csv(good, path("target"), mode="overwrite")

    files, n_bad, n_good = summaries.select("file_path").distinct().count(), set_aside.get["n"], written.get["n"]
    run = (date(1970, 1, 1) + timedelta(days=day), files, n_bad + n_good, n_good, n_bad, written.get["nulled"], changed.count())
    snapshots.write_batch(spark.createDataFrame([run], RUN_SCHEMA).coalesce(1), f"{folder}/runs", day)


def run_feed(spark: SparkSession, lines: DataFrame, known: DataFrame, mappings: Sequence[Mapping], folder: str) -> DataFrame:
    """Run every day with new files that has no finished run yet, in order; the log of all runs."""
    day = F.floor(F.unix_micros("landed_at") / F.lit(MICROS_PER_DAY)).alias("day")
    done = fs.numbered_dirs(spark, f"{folder}/runs")
    # One row per calendar day.
    for row in lines.filter("line_no = 1").select(day).distinct().orderBy("day").collect():
        if row["day"] not in done:
            run_day(spark, lines, known, mappings, folder, row["day"])
    paths = [snapshots.batch_path(f"{folder}/runs", n) for n in fs.numbered_dirs(spark, f"{folder}/runs")]
    return spark.read.schema(RUN_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RUN_SCHEMA)
