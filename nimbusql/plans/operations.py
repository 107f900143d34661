"""Jobs relating alarms to capacity changes and to target health."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.functions.time import floor_to, seconds_between, shift, utc_day
from nimbusql.operators import keyed
from nimbusql.plans import logs, metrics, probes
from nimbusql.sources.tables import read_table

SERVICE = ["namespace", "cluster_name", "service_name"]


@dataclass(frozen=True)
class ScalingBounds:
    """Service capacity limits and the pause after an applied change."""

    min_capacity: int = 1
    max_capacity: int = 4
    cooldown_s: int = 60
    initial: int = 1


DECISION_SCHEMA = (
    "namespace string, cluster_name string, service_name string, decided_at timestamp, rule string, "
    "action int, capacity_before int, capacity_after int, applied boolean, reason string"
)


def _decide(bounds: ScalingBounds):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["decided_at", "rule"])
        capacity, last_change = bounds.initial, None
        rows = []
        for r in pdf.itertuples(index=False):
            target = min(bounds.max_capacity, max(bounds.min_capacity, capacity + int(r.action)))
            cooling = last_change is not None and (r.decided_at - last_change).total_seconds() < bounds.cooldown_s
            if cooling:
                reason, after = "cooldown", capacity
            elif target == capacity:
                reason, after = "at_bound", capacity
            else:
                reason, after = "applied", target
            rows.append((r.namespace, r.cluster_name, r.service_name, r.decided_at, r.rule, int(r.action), capacity, after, reason == "applied", reason))
            if reason == "applied":
                capacity, last_change = after, r.decided_at
        return pd.DataFrame(rows, columns=[c.split()[0] for c in DECISION_SCHEMA.split(", ")])

    return run


def scaling_decisions_from(alarms: DataFrame, bounds: ScalingBounds = ScalingBounds()) -> DataFrame:
    """Capacity changes from alarm entries, per service, within bounds and cooldowns.

    Only rows entering ALARM (a non-null action) take part, so each service's
    group holds at most one row per two periods; the sequential rule (clamp,
    then skip while cooling down) runs per service in pandas.
    """
    entries = alarms.filter(F.col("action").isNotNull()).select(
        *SERVICE, shift(F.col("period_start"), metrics.PERIOD).alias("decided_at"), "rule", "action"
    )
    return entries.groupBy(*SERVICE).applyInPandas(_decide(bounds), DECISION_SCHEMA)


def scaling_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Scale-out and scale-in decisions of every service from its CPU alarms."""
    return scaling_decisions_from(metrics.cpu_alarm_rows(read_table(spark, root, "metric_samples")))


def alarm_episodes(alarms: DataFrame, dims: list[str], period_s: int) -> DataFrame:
    """Runs of consecutive ALARM periods per series and rule: [start, end)."""
    on = alarms.filter(F.col("state") == "ALARM").withColumn("idx", F.floor(F.unix_seconds("period_start") / period_s))
    w = Window.partitionBy(*dims, "rule").orderBy("idx")
    islands = on.withColumn("island", F.col("idx") - F.row_number().over(w))
    return islands.groupBy(*dims, "rule", "island").agg(
        F.min("period_start").alias("alarm_start"), shift(F.max("period_start"), period_s).alias("alarm_end"),
    ).drop("island")


def _hours(start: F.Column, end: F.Column) -> F.Column:
    return F.sequence(floor_to(start, 3600), floor_to(shift(end, -1e-6), 3600), F.expr("INTERVAL 1 HOUR"))


def overlapping(left: DataFrame, l_start: str, l_end: str, right: DataFrame, r_start: str, r_end: str) -> DataFrame:
    """Pairs of intervals that overlap, joined through the hours they cover.

    Each interval is expanded to its hour buckets and the sides are
    equi-joined on the bucket, so no pair is formed unless both sides
    share an hour; pairs sharing several hours are kept once.
    """
    lb = left.withColumn("__hour", F.explode(_hours(F.col(l_start), F.col(l_end))))
    rb = right.withColumn("__hour", F.explode(_hours(F.col(r_start), F.col(r_end))))
    joined = lb.join(rb, "__hour").filter((F.col(l_start) < F.col(r_end)) & (F.col(r_start) < F.col(l_end)))
    first_hour = F.greatest(floor_to(F.col(l_start), 3600), floor_to(F.col(r_start), 3600))
    return joined.filter(F.col("__hour") == first_hour).drop("__hour")


def alarm_health_correlation(spark: SparkSession, root: str) -> DataFrame:
    """CPU alarm episodes and the unhealthy target episodes overlapping them.

    An unhealthy episode still open at the last probe runs to that probe.
    """
    alarms = metrics.cpu_alarm_rows(read_table(spark, root, "metric_samples"))
    episodes = alarm_episodes(alarms, metrics.CPU_SERIES, metrics.PERIOD)
    probe_rows = read_table(spark, root, "probe_results")
    unhealthy = probes.unhealthy_episodes(probe_rows)
    last = probe_rows.groupBy(*probes.TARGET).agg(F.max("ts").alias("last_ts"))
    closed = unhealthy.join(last, list(probes.TARGET)).select(
        *probes.TARGET, "started_at", F.coalesce("ended_at", "last_ts").alias("ended_at"), "probes"
    ).filter(F.col("ended_at") > F.col("started_at"))
    pairs = overlapping(episodes, "alarm_start", "alarm_end", closed, "started_at", "ended_at")
    overlap = seconds_between(F.least("alarm_end", "ended_at"), F.greatest("alarm_start", "started_at"))
    return pairs.select(
        *metrics.CPU_SERIES, "rule", "alarm_start", "alarm_end", *probes.TARGET,
        F.col("started_at").alias("unhealthy_start"), F.col("ended_at").alias("unhealthy_end"),
        overlap.alias("overlap_s"),
    )


REPORT = ("requests", "failed_requests", "scale_outs", "scale_ins", "targets", "unhealthy_targets", "events", "errors")


def daily_report(requests: DataFrame, samples: DataFrame, probe_rows: DataFrame, events: DataFrame) -> DataFrame:
    """One row per UTC day with a row in any of the tables; counts are 0 where nothing falls on it.

    Each table is summed up by day on its own, so only a few rows per day meet.
    """
    day = lambda ts: utc_day(F.col(ts)).alias("day")
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    asked = keyed.classify_requests(keyed.distinct_requests(requests)).groupBy(day("received_at")).agg(
        F.countDistinct("seq").alias("requests"), count(F.col("error").isNotNull(), "failed_requests")
    )
    scaled = metrics.cpu_alarm_rows(samples).groupBy(day("period_start")).agg(count(F.col("action") == 1, "scale_outs"), count(F.col("action") == -1, "scale_ins"))
    per_target = probes.health_rows(probe_rows).groupBy(day("ts"), *probes.TARGET).agg(F.max(F.col("state") == "unhealthy").alias("unhealthy"))
    probed = per_target.groupBy("day").agg(F.count("*").alias("targets"), count(F.col("unhealthy"), "unhealthy_targets"))
    is_error = F.coalesce(logs.level(F.col("message")) == "ERROR", F.lit(False)).alias("is_error")
    logged = events.select("event_id", day("ts"), is_error).distinct().groupBy("day").agg(F.count("*").alias("events"), count(F.col("is_error"), "errors"))
    parts = [asked, samples.select(day("ts")).distinct(), scaled, probed, logged]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.filter("day is not null").groupBy("day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in REPORT))


def operations_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """How the service ran, day by day: requests, scaling alarms, unhealthy targets and logged errors."""
    return daily_report(*(read_table(spark, root, t) for t in ("item_requests", "metric_samples", "probe_results", "log_events")))
