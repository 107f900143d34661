"""Metric series: fixed-period averages and threshold alarms.

Periods are epoch-aligned and half-open; null values are ignored and an
empty period has no row. Alarm rules compare a period's mean with a
threshold exactly, as ``sum(decimal value)`` against ``threshold * count``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbusql.functions.time import shift

# Metric values are compared exactly at this decimal scale; sums with larger ones, as doubles.
VALUE_DECIMAL = "decimal(28,10)"
SUM_DECIMAL = "decimal(38,10)"


@dataclass(frozen=True)
class AlarmRule:
    name: str
    comparison: str  # ">=" or "<="
    threshold: float
    periods: int
    action: int


# The two CPU alarms: scale out at an average of 75 or more for two
# periods, scale in at 25 or less for two periods.
CPU_RULES = (AlarmRule("scale_out", ">=", 75.0, 2, 1), AlarmRule("scale_in", "<=", 25.0, 2, -1))


def exact_sum(value: Column) -> Column:
    """The decimal sum of the values, or null when one of them doesn't fit the decimal type."""
    exact = value.try_cast(VALUE_DECIMAL)
    return F.when(F.count(value) == F.count(exact), F.coalesce(F.sum(exact), F.lit(0))).cast(SUM_DECIMAL)


def period_aggregates(df: DataFrame, dims: Sequence[str], ts: str, value: str, seconds: int) -> DataFrame:
    """Per series and period: samples, sum, mean and the exact decimal sum."""
    window = F.window(F.col(ts), f"{seconds} seconds")
    agg = df.groupBy(*dims, window.alias("w")).agg(
        F.count(value).alias("samples"),
        F.sum(value).alias("sum_value"),
        F.avg(value).alias("avg_value"),
        exact_sum(F.col(value)).alias("sum_exact"),
    )
    return agg.filter(F.col("samples") > 0).select(
        *dims, F.col("w.start").alias("period_start"), "samples", "sum_value", "avg_value", "sum_exact"
    )


def _breach(rule: AlarmRule) -> Column:
    limit = F.lit(rule.threshold).cast("decimal(18,6)") * F.col("samples").cast("decimal(18,0)")
    rough = F.lit(rule.threshold) * F.col("samples")
    exact, total = F.col("sum_exact"), F.col("sum_value")
    if rule.comparison == ">=":
        return F.coalesce(exact >= limit, total >= rough)
    return F.coalesce(exact <= limit, total <= rough)


def threshold_alarms(periods: DataFrame, dims: Sequence[str], seconds: int, rules: Sequence[AlarmRule] = CPU_RULES) -> DataFrame:
    """Alarm state per series, period and rule.

    ``INSUFFICIENT_DATA`` when one of the evaluated periods before this one
    has no row, ``ALARM`` when all evaluated periods breach, else ``OK``.
    ``action`` is set on a row entering ``ALARM`` from another state.
    Windows run per series after aggregation, over one row per period.
    """
    per_rule = [
        periods.select("*", F.lit(r.name).alias("rule"), _breach(r).alias("breach"), F.lit(r.action).alias("rule_action"), F.lit(r.periods).alias("n"))
        for r in rules
    ]
    df = per_rule[0]
    for extra in per_rule[1:]:
        df = df.unionByName(extra)
    w = Window.partitionBy(*dims, "rule").orderBy("period_start")
    checks = []
    for r in rules:
        k = r.periods - 1
        adjacent = F.lit(True) if k == 0 else F.coalesce(F.lag("period_start", k).over(w) == shift(F.col("period_start"), -k * seconds), F.lit(False))
        all_breach = F.col("breach")
        for j in range(1, k + 1):
            all_breach = all_breach & F.coalesce(F.lag("breach", j).over(w), F.lit(False))
        checks.append((r.name, adjacent, all_breach))
    adjacent = F.lit(False)
    breached = F.lit(False)
    for name, adj, allb in checks:
        adjacent = F.when(F.col("rule") == name, adj).otherwise(adjacent)
        breached = F.when(F.col("rule") == name, allb).otherwise(breached)
    state = F.when(~adjacent, "INSUFFICIENT_DATA").when(breached, "ALARM").otherwise("OK")
    with_state = df.withColumn("state", state)
    prev_state = F.lag("state").over(w)
    prev_is_previous_period = F.lag("period_start").over(w) == shift(F.col("period_start"), -seconds)
    entering = (F.col("state") == "ALARM") & ~F.coalesce(prev_is_previous_period & (prev_state == "ALARM"), F.lit(False))
    return with_state.withColumn("action", F.when(entering, F.col("rule_action")).cast("int")).drop("breach", "rule_action", "n")


def transitions(alarms: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Rows whose state differs from the previous row's, per series and rule."""
    w = Window.partitionBy(*dims, "rule").orderBy("period_start")
    prev = alarms.withColumn("old_state", F.lag("state").over(w))
    return prev.filter(F.col("old_state").isNull() | (F.col("old_state") != F.col("state")))
