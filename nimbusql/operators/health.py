"""Load-balancer style health checks over probe results.

A probe passes when its status matches and its latency is within the
timeout (a null in either fails). A target starts ``initial`` and becomes
``healthy`` after a probe completing a run of ``healthy`` consecutive
passes, ``unhealthy`` after one completing ``unhealthy`` consecutive
failures, and otherwise keeps its state. Each target's probe history is
scanned in time chunks, so a busy target is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbusql.operators.scan import last_value_before, running_positions

# Probe history per target is scanned in chunks of this many seconds.
CHUNK_SECONDS = 86_400


@dataclass(frozen=True)
class HealthRule:
    healthy: int
    unhealthy: int
    timeout_s: float
    matcher: int = 200


# Health-check presets per target group: 3 passes, 2 failures and a 3 s
# timeout; and 2 passes, 2 failures and a 5 s timeout.
PRESETS = {"tg-web": HealthRule(3, 2, 3.0), "tg-app": HealthRule(2, 2, 5.0)}
DEFAULT_RULE = HealthRule(3, 2, 3.0)


def rule_column(rules: dict[str, HealthRule], group: Column, attr: str, default: HealthRule) -> Column:
    expr = F.lit(getattr(default, attr))
    for name, rule in rules.items():
        expr = F.when(group == name, F.lit(getattr(rule, attr))).otherwise(expr)
    return expr


def probe_passed(status: Column, latency: Column, timeout_s: Column, matcher: Column) -> Column:
    return F.coalesce((status == matcher) & (latency <= timeout_s), F.lit(False))


def _chunk(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(CHUNK_SECONDS * 1_000_000))


def health_states(
    probes: DataFrame,
    keys: tuple[str, ...] = ("target_group", "target"),
    order: tuple[str, ...] = ("ts", "probe_id"),
    rules: dict[str, HealthRule] | None = None,
    default: HealthRule = DEFAULT_RULE,
    seed: str | None = None,
) -> DataFrame:
    """Add ``passed``, ``pos`` (probe number per target) and ``state``.

    ``seed`` names a column holding a known state for a row (the last probe
    of an earlier run); it overrides what the row's own window gives.
    """
    rules = PRESETS if rules is None else rules
    group = F.col(keys[0])
    df = probes.withColumn(
        "passed",
        probe_passed(
            F.col("status"), F.col("latency_s"),
            rule_column(rules, group, "timeout_s", default), rule_column(rules, group, "matcher", default),
        ),
    ).withColumn("failed", ~F.col("passed"))
    pos = running_positions(df, keys, order, _chunk(F.col("ts")), flags=("passed", "failed"))
    pass_run = F.col("pos") - F.col("last_failed")
    fail_run = F.col("pos") - F.col("last_passed")
    trigger = (
        F.when(F.col("passed") & (pass_run >= rule_column(rules, group, "healthy", default)), F.lit("healthy"))
        .when(F.col("failed") & (fail_run >= rule_column(rules, group, "unhealthy", default)), F.lit("unhealthy"))
    )
    if seed is not None:
        trigger = F.coalesce(F.col(seed), trigger)
    triggered = pos.withColumn("trigger", trigger)
    states = last_value_before(triggered, keys, order, "trigger", _chunk(F.col("ts")), out="state", inclusive=True)
    return states.withColumn("state", F.coalesce("state", F.lit("initial"))).drop(
        "failed", "last_passed", "last_failed", "trigger"
    )


def with_previous_state(states: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Add ``old_state``: the state after the previous probe (``initial`` first)."""
    prev = last_value_before(states, keys, order, "state", _chunk(F.col("ts")), out="old_state")
    return prev.withColumn("old_state", F.coalesce("old_state", F.lit("initial")))
