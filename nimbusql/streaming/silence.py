"""Targets whose probes stop arriving, each silence reported once.

Between micro-batches each target keeps its last few probes, as for its health
(see ``nimbusql.streaming.health``), and whether the silence after the last one
has been reported. Time moves on with the newest probe of any target, so a
silence is reported without waiting for the target to return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbusql.operators import health as rules
from nimbusql.operators.scan import last_value_before
from nimbusql.sources import fs
from nimbusql.streaming import snapshots
from nimbusql.streaming.health import KEYS, ORDER, TAIL_SCHEMA, tail_length

STATE_SCHEMA = f"{TAIL_SCHEMA}, reported boolean"
SILENCE_SCHEMA = "target_group string, target string, silent_since timestamp, state string"
#: Two probe intervals.
SILENCE_S = 60


def _silences(probes: DataFrame, probe: str = "") -> DataFrame:
    return probes.select(*KEYS, F.col(f"{probe}ts").alias("silent_since"), F.col(f"{probe}state").alias("state"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, silence_s: int = SILENCE_S) -> None:
    """Report silences that this batch ends or makes long enough, and keep what the next one needs.

    Probes come in order of time. A batch that runs again replaces its own output.
    """
    columns = ["probe_id", *KEYS, "ts", "status", "latency_s"]
    rows = batch.select(*columns, F.lit(None).cast("string").alias("seed_state"), F.lit(False).alias("reported"), F.lit(True).alias("new"))
    state = snapshots.read_latest(spark, f"{out}/state", STATE_SCHEMA, before=batch_id)
    if state is not None:
        rows = state.withColumn("new", F.lit(False)).unionByName(rows)
    now = rows.agg(F.max(F.unix_micros("ts"))).head()[0]
    longer = lambda later, ts: later - F.unix_micros(ts) > silence_s * 1_000_000

    states = rules.health_states(rows, KEYS, ORDER, seed="seed_state").withColumn("probe", F.struct("ts", "state", "reported"))
    day = F.floor(F.unix_micros("ts") / F.lit(rules.CHUNK_SECONDS * 1_000_000))
    followed = last_value_before(states, KEYS, ORDER, "probe", day, out="last")
    ended = followed.filter(F.col("new") & longer(F.unix_micros("ts"), F.col("last.ts")) & ~F.col("last.reported"))

    newest = Window.partitionBy(*KEYS).orderBy(*[F.col(c).desc() for c in ORDER])
    kept = states.withColumn("place", F.row_number().over(newest)).filter(F.col("place") <= tail_length(rules.PRESETS))
    last = F.col("place") == 1
    overdue = last & longer(F.lit(now), F.col("ts"))
    silences = _silences(ended, "last.").unionByName(_silences(kept.filter(overdue & ~F.col("reported"))))
    snapshots.write_batch(silences, f"{out}/silences", batch_id)
    kept = kept.select(*columns, F.when(last, F.col("state")).alias("seed_state"), overdue.alias("reported"))
    snapshots.write_batch(kept, f"{out}/state", batch_id)


def start_silence_stream(spark: SparkSession, probes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    return (
        probes.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def reported(spark: SparkSession, out: str) -> DataFrame:
    """All silences so far: the last probe before each, and the target's state after it."""
    paths = [snapshots.batch_path(f"{out}/silences", n) for n in fs.numbered_dirs(spark, f"{out}/silences")]
    return spark.read.schema(SILENCE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SILENCE_SCHEMA)
