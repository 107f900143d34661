"""Errors logged around each CPU alarm, linked while samples and log records arrive.

One query reads both inputs, and each input has a clock of its own: its latest
arrival. An alarm waits until no error near it can still arrive in time, and is
then written once with what was found. Errors are kept as long as a waiting or
a future alarm may need them. So neither batches nor the input that runs ahead
change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbusql.functions.time import shift
from nimbusql.plans.logs import level
from nimbusql.sources import fs
from nimbusql.streaming import alarms, snapshots

#: How far an error may lie from an alarm (whole periods), and how late a record may arrive.
REACH_S, LATENESS_S = 300, 600
ALARM_SCHEMA = "namespace string, cluster_name string, service_name string, rule string, alarm_at timestamp, action int"
ERROR_SCHEMA = "event_id long, ts timestamp"
LINKED_SCHEMA = f"{ALARM_SCHEMA}, errors long, first_event_id long"
SAMPLE_COLUMNS = ("metric_name", *alarms.DIMS, "ts", "received_at", "value")
EVENT_COLUMNS = ("event_id", "ts", "ingested_at", "message")
_SECOND = 1_000_000


def errors_in_time(events: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """``event_id, ts`` of records with level ERROR that arrived before their lateness ran out."""
    in_time = F.col("ingested_at") < shift(F.col("ts"), lateness_s)
    return events.filter((level(F.col("message")) == "ERROR") & in_time).select("event_id", "ts")


def with_errors(entries: DataFrame, errors: DataFrame) -> DataFrame:
    """Each alarm with its number of ``errors`` and the first one's id.

    Alarms lie on the borders of periods, so errors are summed up by period
    and handed to the borders within reach; alarms and errors never pair up.
    """
    period, reach = alarms.PERIOD * _SECOND, REACH_S // alarms.PERIOD
    micros = F.unix_micros("ts")
    summed = errors.groupBy(F.floor(micros / F.lit(period)).alias("at"), (micros % period == 0).alias("on_border")).agg(
        F.count("*").alias("errors"), F.min(F.struct("ts", "event_id")).alias("first")
    )
    first_border = F.col("at") - reach + F.when(F.col("on_border"), 0).otherwise(1)
    reached = summed.select(F.explode(F.sequence(first_border, F.col("at") + reach)).alias("border"), "errors", "first")
    near = reached.groupBy("border").agg(F.sum("errors").alias("errors"), F.min("first").alias("first"))
    found = entries.withColumn("border", F.floor(F.unix_micros("alarm_at") / F.lit(period))).join(near, "border", "left")
    return found.select(*entries.columns, F.coalesce("errors", F.lit(0)).alias("errors"), F.col("first.event_id").alias("first_event_id"))


def _micros(df: DataFrame, ts: str) -> int | None:
    return df.agg(F.max(F.unix_micros(ts))).head()[0]


def _link(spark: SparkSession, errors: DataFrame, log_clock: int | None, batch_id: int, out: str, ended: bool = False) -> None:
    """Write the alarms whose errors are complete, or all if the input has ended, and keep what later ones need."""
    state = snapshots.read_latest(spark, f"{out}/clock", "log_clock long, needed_from long", before=batch_id)
    clock_before, needed_from = state.head() if state is not None else (None, None)
    log_clock = max((c for c in (clock_before, log_clock) if c is not None), default=None)

    entries = alarms.emitted(spark, f"{out}/cpu", batch_id).filter("action is not null").withColumn("alarm_at", shift(F.col("period_start"), alarms.PERIOD))
    entries = entries.select("namespace", "cluster_name", "service_name", "rule", "alarm_at", "action")
    if state is not None:
        kept = snapshots.read_latest(spark, f"{out}/errors", ERROR_SCHEMA, before=batch_id)
        errors = errors.unionByName(kept if needed_from is None else kept.filter(F.unix_micros("ts") >= needed_from))
        entries = entries.unionByName(snapshots.read_latest(spark, f"{out}/waiting", ALARM_SCHEMA, before=batch_id))
    snapshots.write_batch(errors.dropDuplicates(["event_id"]), f"{out}/errors", batch_id)
    errors = spark.read.schema(ERROR_SCHEMA).parquet(snapshots.batch_path(f"{out}/errors", batch_id))

    complete = F.lit(ended) if ended or log_clock is None else F.unix_micros("alarm_at") + (REACH_S + LATENESS_S) * _SECOND <= log_clock
    snapshots.write_batch(with_errors(entries.filter(complete), errors), f"{out}/linked", batch_id)
    snapshots.write_batch(entries.filter(~complete), f"{out}/waiting", batch_id)

    # Alarms still to come end after the samples' clock less their lateness.
    waiting = spark.read.schema(ALARM_SCHEMA).parquet(snapshots.batch_path(f"{out}/waiting", batch_id))
    oldest = waiting.agg(F.min(F.unix_micros("alarm_at"))).head()[0]
    sample_clock = _micros(snapshots.read_latest(spark, f"{out}/cpu/clock", "clock timestamp", before=batch_id + 1), "clock")
    if sample_clock is not None:
        to_come = sample_clock - alarms.LATENESS_S * _SECOND
        needed_from = (to_come if oldest is None else min(oldest, to_come)) - REACH_S * _SECOND
    snapshots.write_batch(spark.createDataFrame([(log_clock, needed_from)], "log_clock long, needed_from long"), f"{out}/clock", batch_id)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Take in samples and log records, as :func:`combined` gives them. A batch that runs again replaces its own output."""
    alarms.apply_batch(spark, batch.filter("sample is not null").select("sample.*"), batch_id, f"{out}/cpu")
    events = batch.filter("event is not null").select("event.*")
    _link(spark, errors_in_time(events), _micros(events, "ingested_at"), batch_id, out)


def combined(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Both inputs as one, with a ``sample`` or an ``event`` in each row."""
    return samples.select(F.struct(*SAMPLE_COLUMNS).alias("sample")).unionByName(events.select(F.struct(*EVENT_COLUMNS).alias("event")), allowMissingColumns=True)


def start_alarm_error_stream(spark: SparkSession, samples: DataFrame, events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Run over all that has arrived in both streams and stop; the next start goes on from there."""
    return (
        combined(samples, events).writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def flush(spark: SparkSession, out: str) -> None:
    """Close every open period and write every alarm that still waits, as when both inputs have ended."""
    last = snapshots.latest_complete(spark, f"{out}/clock")
    if last is not None:
        alarms.flush(spark, f"{out}/cpu")
        _link(spark, spark.createDataFrame([], ERROR_SCHEMA), None, last + 1, out, ended=True)


def linked(spark: SparkSession, out: str) -> DataFrame:
    """Every alarm written so far, with its errors."""
    paths = [snapshots.batch_path(f"{out}/linked", n) for n in fs.numbered_dirs(spark, f"{out}/linked")]
    return spark.read.schema(LINKED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LINKED_SCHEMA)
