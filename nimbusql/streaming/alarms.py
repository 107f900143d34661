"""CPU alarms evaluated continuously from a stream of metric samples.

A sample counts only when it arrives (``received_at``) before its period's
end plus the allowed lateness; a period closes once the stream's arrival
clock passes that point, and is then evaluated and emitted exactly once.
Each micro-batch adds its counted samples to the periods that are still open,
evaluates those that closed since the previous batch (with a few earlier
periods as context) and writes both; ``flush`` closes the remaining periods
when the input ends.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbusql.functions.time import shift
from nimbusql.operators import timeseries as ts_ops
from nimbusql.sources import fs
from nimbusql.streaming import snapshots

DIMS = ["namespace", "cluster_name", "service_name"]
PERIOD = 60
LATENESS_S = 600
CONTEXT_PERIODS = 3
PARTIAL_SCHEMA = (
    "namespace string, cluster_name string, service_name string, period_start timestamp, "
    "samples bigint, sum_value double, sum_exact decimal(38,10)"
)
OUTPUT_COLUMNS = [*DIMS, "period_start", "samples", "avg_value", "rule", "state", "action"]
FAR_FUTURE = datetime(9999, 1, 1, tzinfo=timezone.utc)


def counted(samples: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """CPU samples that arrive before their period's end plus the lateness."""
    start = F.window("ts", f"{PERIOD} seconds").start
    cpu = samples.filter(F.col("metric_name") == "CPUUtilization").withColumn("period_start", start)
    return cpu.filter(F.col("received_at") < shift(F.col("period_start"), PERIOD + lateness_s))


def _partials(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*DIMS, "period_start").agg(
        F.count("value").alias("samples"),
        F.sum("value").alias("sum_value"),
        ts_ops.exact_sum(F.col("value")).alias("sum_exact"),
    )


def _clock(spark: SparkSession, out: str, before: int | None = None) -> datetime | None:
    n = snapshots.latest_complete(spark, f"{out}/clock", before)
    if n is None:
        return None
    return spark.read.parquet(snapshots.batch_path(f"{out}/clock", n)).first()["clock"]


def _closing(period_start: F.Column, lateness_s: int) -> F.Column:
    return shift(period_start, PERIOD + lateness_s)


def _merged(parts: DataFrame) -> DataFrame:
    exact = F.when(F.count("sum_exact") == F.count("*"), F.sum("sum_exact")).cast(ts_ops.SUM_DECIMAL)
    return parts.groupBy(*DIMS, "period_start").agg(F.sum("samples").alias("samples"), F.sum("sum_value").alias("sum_value"), exact.alias("sum_exact"))


def _evaluate(spark: SparkSession, out: str, batch_id: int, clock_prev: datetime | None, clock: datetime, lateness_s: int) -> DataFrame:
    periods = spark.read.schema(PARTIAL_SCHEMA).parquet(snapshots.batch_path(f"{out}/periods", batch_id))
    periods = periods.filter(F.col("samples") > 0).withColumn("avg_value", F.col("sum_value") / F.col("samples"))
    closing = _closing(F.col("period_start"), lateness_s)
    closed = periods.filter(closing <= F.lit(clock))
    alarms = ts_ops.threshold_alarms(closed, DIMS, PERIOD, ts_ops.CPU_RULES)
    if clock_prev is not None:
        alarms = alarms.filter(closing > F.lit(clock_prev))
    return alarms.select(*OUTPUT_COLUMNS)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, lateness_s: int = LATENESS_S) -> None:
    """Add a batch to the open periods and emit those that it closes. A batch that runs again replaces its own output."""
    clock_prev = _clock(spark, out, before=batch_id)
    arrived = batch.agg(F.max("received_at").alias("m")).first()["m"]
    clock = max(x for x in (clock_prev, arrived) if x is not None) if (clock_prev or arrived) else None
    parts = _partials(counted(batch, lateness_s))
    known = snapshots.read_latest(spark, f"{out}/periods", PARTIAL_SCHEMA, before=batch_id)
    if clock_prev is not None:
        closing = _closing(F.col("period_start"), lateness_s)
        parts = parts.filter(closing > F.lit(clock_prev))
        known = known.filter(closing >= F.lit(clock_prev - timedelta(seconds=CONTEXT_PERIODS * PERIOD)))
    snapshots.write_batch(_merged(parts if known is None else known.unionByName(parts)), f"{out}/periods", batch_id)
    if clock is not None:
        snapshots.write_batch(_evaluate(spark, out, batch_id, clock_prev, clock, lateness_s), f"{out}/alarms", batch_id)
    snapshots.write_batch(spark.createDataFrame([(clock,)], "clock timestamp"), f"{out}/clock", batch_id)


def start_alarm_stream(spark: SparkSession, samples: DataFrame, out: str, checkpoint: str, lateness_s: int = LATENESS_S) -> StreamingQuery:
    return (
        samples.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, out, lateness_s))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def flush(spark: SparkSession, out: str, lateness_s: int = LATENESS_S) -> None:
    """Close every open period, as when the input has ended."""
    last = snapshots.latest_complete(spark, f"{out}/periods")
    if last is None:
        return
    final = (snapshots.latest_complete(spark, f"{out}/clock") or 0) + 1
    clock_prev = _clock(spark, out)
    snapshots.write_batch(_evaluate(spark, out, last, clock_prev, FAR_FUTURE, lateness_s), f"{out}/alarms", final)
    snapshots.write_batch(spark.createDataFrame([(FAR_FUTURE,)], "clock timestamp"), f"{out}/clock", final)


def emitted(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame:
    """Every alarm row emitted so far, or by one batch."""
    paths = [snapshots.batch_path(f"{out}/alarms", n) for n in fs.numbered_dirs(spark, f"{out}/alarms") if batch_id in (None, n)]
    schema = (
        "namespace string, cluster_name string, service_name string, period_start timestamp, samples bigint, "
        "avg_value double, rule string, state string, action int"
    )
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
