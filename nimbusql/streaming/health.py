"""Target health tracked continuously from a stream of probe results.

Between micro-batches each target keeps its last few probes (enough for
the longest run any rule needs) and its current state; the next batch is
evaluated after them, so runs spanning batches are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbusql.operators import health
from nimbusql.streaming import snapshots

KEYS = ("target_group", "target")
ORDER = ("ts", "probe_id")
TAIL_SCHEMA = (
    "probe_id bigint, target_group string, target string, ts timestamp, status int, latency_s double, seed_state string"
)


def tail_length(rules: dict[str, health.HealthRule]) -> int:
    return max(max(r.healthy, r.unhealthy) for r in [*rules.values(), health.DEFAULT_RULE])


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    rows = batch.select("probe_id", *KEYS, "ts", "status", "latency_s", F.lit(None).cast("string").alias("seed_state"))
    tail = snapshots.read_latest(spark, f"{out}/tail", TAIL_SCHEMA, before=batch_id)
    if tail is not None:
        rows = tail.unionByName(rows)
    states = health.health_states(rows, KEYS, ORDER, seed="seed_state")
    keep = tail_length(health.PRESETS)
    w = Window.partitionBy(*KEYS).orderBy(*[F.col(c).desc() for c in ORDER])
    recent = states.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= keep)
    new_tail = recent.select(
        "probe_id", *KEYS, "ts", "status", "latency_s", F.when(F.col("__rn") == 1, F.col("state")).alias("seed_state")
    )
    snapshots.write_batch(new_tail, f"{out}/tail", batch_id)


def start_health_stream(spark: SparkSession, probes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    return (
        probes.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_states(spark: SparkSession, out: str) -> DataFrame:
    """Each target's state after its last probe so far."""
    tail = snapshots.read_latest(spark, f"{out}/tail", TAIL_SCHEMA)
    if tail is None:
        return spark.createDataFrame([], "target_group string, target string, last_probe_ts timestamp, state string")
    last = tail.filter(F.col("seed_state").isNotNull())
    return last.select(*KEYS, F.col("ts").alias("last_probe_ts"), F.col("seed_state").alias("state"))
