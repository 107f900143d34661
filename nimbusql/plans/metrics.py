"""Jobs over container metric samples (table ``metric_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.functions.time import floor_to, seconds_between, shift, utc_day
from nimbusql.operators import quantiles
from nimbusql.operators import timeseries as ts_ops
from nimbusql.session import work_dir
from nimbusql.sources.tables import read_table

SERIES = ["namespace", "metric_name", "cluster_name", "service_name"]
CPU_SERIES = ["namespace", "cluster_name", "service_name"]
PERIOD = 60
# Samples arriving this long after their period ends are too late to count.
ALLOWED_LATENESS_S = 600
# Silence longer than this ends an activity session.
SESSION_GAP_S = 300
PERCENTILE_ACCURACY = 10_000


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def metric_period_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every series per 60-second period."""
    p = ts_ops.period_aggregates(_samples(spark, root), SERIES, "ts", "value", PERIOD)
    return p.drop("sum_exact")


def cpu_alarm_rows(samples: DataFrame) -> DataFrame:
    """The CPU alarms over 60-second means of CPU samples."""
    cpu = samples.filter(F.col("metric_name") == "CPUUtilization")
    periods = ts_ops.period_aggregates(cpu, CPU_SERIES, "ts", "value", PERIOD)
    alarms = ts_ops.threshold_alarms(periods, CPU_SERIES, PERIOD, ts_ops.CPU_RULES)
    return alarms.select(*CPU_SERIES, "period_start", "samples", "avg_value", "rule", "state", "action")


def cpu_alarm_eval(spark: SparkSession, root: str) -> DataFrame:
    """Scale-out and scale-in alarm states per CPU series and period."""
    return cpu_alarm_rows(_samples(spark, root))


def metric_threshold_alarm_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Both alarm rules over hourly means of every metric series."""
    periods = ts_ops.period_aggregates(_samples(spark, root), SERIES, "ts", "value", 3600)
    alarms = ts_ops.threshold_alarms(periods, SERIES, 3600, ts_ops.CPU_RULES)
    return alarms.select(*SERIES, "period_start", "avg_value", "rule", "state", "action")


def metric_alarm_transitions(spark: SparkSession, root: str) -> DataFrame:
    """State changes of the CPU alarms."""
    t = ts_ops.transitions(cpu_alarm_rows(_samples(spark, root)), CPU_SERIES)
    return t.select(*CPU_SERIES, "rule", "period_start", "old_state", F.col("state").alias("new_state"), "action")


def metric_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts and value statistics per series."""
    s = _samples(spark, root)
    return s.groupBy(*SERIES, utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def metric_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing 60-second periods between present periods of a series."""
    periods = ts_ops.period_aggregates(_samples(spark, root), SERIES, "ts", "value", PERIOD)
    w = Window.partitionBy(*SERIES).orderBy("period_start")
    nxt = periods.withColumn("next_start", F.lead("period_start").over(w))
    gap = (F.unix_micros("next_start") - F.unix_micros("period_start")) / F.lit(PERIOD * 1_000_000)
    return nxt.filter(gap > 1).select(
        *SERIES,
        shift(F.col("period_start"), PERIOD).alias("gap_start"),
        F.col("next_start").alias("gap_end"),
        (gap - 1).cast("bigint").alias("missing_periods"),
    )


def metric_late_samples(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay per service and day."""
    s = _samples(spark, root).withColumn("delay", seconds_between(F.col("received_at"), F.col("ts")))
    return s.groupBy("service_name", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("delay") >= ALLOWED_LATENESS_S, 1)).alias("late"),
        F.max("delay").alias("max_delay_s"),
        F.avg("delay").alias("avg_delay_s"),
    )


def activity_sessions(samples: DataFrame, dims: list[str], gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessions of samples no more than ``gap_s`` apart (inclusive).

    A session ends ``gap_s`` after its last sample. Samples are first joined
    within each hour, so a busy series is spread over many tasks; only these
    parts are then put in order per series.
    """
    hour = floor_to(F.col("ts"), 3600).alias("__hour")
    parts = samples.groupBy(*dims, hour, F.session_window("ts", f"{gap_s} seconds").alias("__part")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    order = Window.partitionBy(*dims).orderBy("first_ts")
    silent = F.col("first_ts") > shift(F.lag("last_ts").over(order), gap_s)
    numbered = parts.withColumn("__new", F.coalesce(silent, F.lit(True)).cast("int")).withColumn("__session", F.sum("__new").over(order))
    return numbered.groupBy(*dims, "__session").agg(
        F.min("first_ts").alias("session_start"), shift(F.max("last_ts"), gap_s).alias("session_end"), F.sum("samples").alias("samples")
    ).drop("__session")


def metric_outage_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per series, split by silences over five minutes."""
    return activity_sessions(_samples(spark, root), SERIES)


def sliding_averages(samples: DataFrame, dims: list[str], length_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Moving windows of ``length_s`` every ``slide_s`` with at least one value."""
    w = F.window("ts", f"{length_s} seconds", f"{slide_s} seconds")
    agg = samples.groupBy(*dims, w.alias("w")).agg(
        F.count("value").alias("samples"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return agg.filter(F.col("samples") > 0).select(
        *dims, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "samples", "avg_value", "min_value", "max_value",
    )


def metric_quantile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and percentiles of every series by minute, hour and day, from stored summaries."""
    store = f"{work_dir(spark, 'metric-quantiles')}/minutes"
    # A run for each day of arrival; done at once here, since a run only adds its own part.
    quantiles.add_samples(_samples(spark, root), SERIES, "ts", "value", utc_day(F.col("received_at")), store)
    return quantiles.rollup(spark.read.parquet(store), SERIES)


def metric_sliding_average(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute moving averages sliding every minute, per series."""
    return sliding_averages(_samples(spark, root), SERIES)


def metric_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly percentiles per metric and service."""
    s = _samples(spark, root).filter(F.col("value").isNotNull())
    pct = F.percentile_approx("value", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return s.groupBy("metric_name", "service_name", floor_to(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("p")
    ).select("metric_name", "service_name", "hour", "n", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
