"""Jobs over load-balancer health probes (table ``probe_results``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.functions.time import floor_to, shift, utc_day
from nimbusql.operators import health
from nimbusql.operators.scan import last_value_before, max_before
from nimbusql.session import work_dir
from nimbusql.sources.tables import read_table

TARGET = ("target_group", "target")
ORDER = ("ts", "probe_id")
#: Two probe intervals: how long a healthy target counts as up without a new probe.
UP_S = 60


def _probes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "probe_results")


def health_rows(probes: DataFrame) -> DataFrame:
    return health.health_states(probes, TARGET, ORDER)


def target_health_eval(spark: SparkSession, root: str) -> DataFrame:
    """Each target's health state after every probe."""
    return health_rows(_probes(spark, root)).select("probe_id", *TARGET, "ts", "passed", "state")


def _with_changes(spark: SparkSession, root: str) -> DataFrame:
    return health.with_previous_state(health_rows(_probes(spark, root)), TARGET, ORDER)


def target_health_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Probes that changed their target's state."""
    t = _with_changes(spark, root).filter(F.col("state") != F.col("old_state"))
    return t.select(*TARGET, "probe_id", "ts", "old_state", F.col("state").alias("new_state"))


def target_unhealthy_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of unhealthy probes per target.

    Runs begin and end at state changes, so only the (much smaller) table
    of changes is windowed; the probe count comes from probe positions.
    """
    return unhealthy_episodes(_probes(spark, root))


def unhealthy_episodes(probe_rows: DataFrame) -> DataFrame:
    """Maximal runs of unhealthy probes per target from raw probe rows."""
    rows = health.with_previous_state(health_rows(probe_rows), TARGET, ORDER)
    changes = rows.filter(F.col("state") != F.col("old_state")).select(*TARGET, "ts", "pos", "state")
    totals = rows.groupBy(*TARGET).agg(F.max("pos").alias("last_pos"))
    w = Window.partitionBy(*TARGET).orderBy("pos")
    runs = changes.withColumn("end_ts", F.lead("ts").over(w)).withColumn("end_pos", F.lead("pos").over(w))
    unhealthy = runs.filter(F.col("state") == "unhealthy").join(totals, list(TARGET))
    return unhealthy.select(
        *TARGET,
        F.col("ts").alias("started_at"),
        F.col("end_ts").alias("ended_at"),
        (F.coalesce(F.col("end_pos"), F.col("last_pos") + 1) - F.col("pos")).cast("bigint").alias("probes"),
    )


def up_periods(probe_rows: DataFrame) -> DataFrame:
    """``target_group``, ``start`` and ``end`` (exclusive) of the time after each probe that leaves its target healthy."""
    states = health_rows(probe_rows).withColumn("probe", F.struct("ts", "state"))
    followed = last_value_before(states, TARGET, ORDER, "probe", utc_day(F.col("ts")), out="last")
    until_next = followed.filter("last is not null").select("target_group", "last.*", F.col("ts").alias("next"))
    newest = states.groupBy(*TARGET).agg(F.max_by("probe", F.struct(*ORDER)).alias("last")).select("target_group", "last.*", F.lit(None).cast("timestamp").alias("next"))
    healthy = until_next.unionByName(newest).filter(F.col("state") == "healthy")
    return healthy.select("target_group", F.col("ts").alias("start"), F.least("next", shift(F.col("ts"), UP_S)).alias("end")).filter("start < end")


def group_outages(probe_rows: DataFrame) -> DataFrame:
    """Maximal periods from a group's first probe on in which none of its targets is up.

    ``ended_at`` is null if no target comes up again. ``probed_targets`` counts
    those with a probe in the period. A group's periods and probes are gone
    through day by day, so one large group is spread over many tasks.
    """
    probed = probe_rows.groupBy("target_group").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # A period without length stands for the first probe, from which a group is down until a target is up.
    path = f"{work_dir(probe_rows.sparkSession, 'up-periods')}/periods"
    up_periods(probe_rows).unionByName(probed.select("target_group", F.col("first_ts").alias("start"), F.col("first_ts").alias("end"))).write.parquet(path)
    up = probe_rows.sparkSession.read.parquet(path)
    before = max_before(up, ["target_group"], ["start", "end"], "end", utc_day(F.col("start")), "down_from")
    over = before.filter("start > down_from").select("target_group", F.col("down_from").alias("started_at"), F.col("start").alias("ended_at"))
    last = up.groupBy("target_group").agg(F.max("end").alias("started_at")).join(probed, "target_group").filter("started_at <= last_ts")
    outages = over.unionByName(last.select("target_group", "started_at", F.lit(None).cast("timestamp").alias("ended_at")))

    # Each probe belongs to the latest outage that began by then, if it still lasts.
    outage = F.struct("started_at", "ended_at").alias("outage")
    starts = outages.select("target_group", F.col("started_at").alias("ts"), F.lit(None).cast("string").alias("target"), F.lit(0).alias("place"), outage)
    probes = probe_rows.select("target_group", "ts", "target", F.lit(1).alias("place")).distinct()
    placed = last_value_before(starts.unionByName(probes, allowMissingColumns=True), ["target_group"], ["ts", "place"], "outage", utc_day(F.col("ts")), out="current")
    within = (F.col("place") == 1) & (F.col("current.ended_at").isNull() | (F.col("ts") < F.col("current.ended_at")))
    counts = placed.filter(within & F.col("current").isNotNull()).groupBy("target_group", F.col("current.started_at").alias("started_at")).agg(F.countDistinct("target").alias("probed_targets"))
    return outages.join(counts, ["target_group", "started_at"], "left").select("target_group", "started_at", "ended_at", F.coalesce("probed_targets", F.lit(0)).alias("probed_targets"))


def target_group_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a load balancer had no healthy target to send requests to."""
    return group_outages(_probes(spark, root))


def target_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily pass rate, timeouts and latency per target."""
    p = _passed(_probes(spark, root))
    return p.groupBy(*TARGET, utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("probes"),
        F.count(F.when(F.col("passed"), 1)).alias("passed"),
        (F.count(F.when(F.col("passed"), 1)) / F.count(F.lit(1))).alias("pass_rate"),
        F.count(F.when(F.col("status").isNull() | F.col("latency_s").isNull(), 1)).alias("timeouts"),
        F.avg("latency_s").alias("avg_latency_s"),
    )


def _passed(probes: DataFrame) -> DataFrame:
    group = F.col("target_group")
    timeout = health.rule_column(health.PRESETS, group, "timeout_s", health.DEFAULT_RULE)
    matcher = health.rule_column(health.PRESETS, group, "matcher", health.DEFAULT_RULE)
    return probes.withColumn("passed", health.probe_passed(F.col("status"), F.col("latency_s"), timeout, matcher))


def probe_latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per target group and hour."""
    p = _probes(spark, root).filter(F.col("latency_s").isNotNull())
    pct = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], 10_000)
    return p.groupBy("target_group", floor_to(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("p")
    ).select("target_group", "hour", "n", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
