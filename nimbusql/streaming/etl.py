"""Incremental ETL of landed CSV files: each file processed once.

Landed files arrive as new record batches (see ``nimbusql.sources.landed``).
Every run maps only files whose path no earlier run has seen and appends them
to the target. Paths are recorded per micro-batch after the target write, so a
retried batch rewrites its own output and a restart continues from the
checkpoint. Single lines are only remembered within a run, for files that
come in several micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nimbusql.functions.text import parse_text
from nimbusql.operators.mapping import Mapping
from nimbusql.sources import fs, landed
from nimbusql.sources.csv_files import write_csv
from nimbusql.streaming import snapshots


def map_records(lines: DataFrame, mappings: Sequence[Mapping]) -> DataFrame:
    """Well-formed records of landed files bound by header name and mapped."""
    recs = landed.records(lines).filter("well_formed")
    return recs.select(*[parse_text(landed.field(m.source), m.target_type, trim=False).cast(_spark(m.target_type)).alias(m.target) for m in mappings])


def _spark(t: str) -> str:
    return {"long": "bigint", "integer": "int"}.get(t, t)


PROGRESS = "file_path string, line_no bigint, landed_at timestamp, text string"


PATHS = "file_path string, run long"


def _recorded(spark: SparkSession, folder: str, schema: str, first: int, before: int) -> DataFrame:
    """What batches from ``first`` up to but without ``before`` recorded in ``folder``."""
    done = [n for n in fs.numbered_dirs(spark, folder) if first <= n < before]
    return spark.read.schema(schema).parquet(*[snapshots.batch_path(folder, n) for n in done]) if done else spark.createDataFrame([], schema)


def apply_batch(
    spark: SparkSession, lines: DataFrame, batch_id: int, mappings: Sequence[Mapping], target: str, progress: str, run: int = 0
) -> None:
    """Map the files that no earlier run has seen; ``run`` is the number of this run's first batch.

    Within a run, a file's lines may come over several batches, and lines that
    come before their file's header wait for it. Lines added to a file that an
    earlier run has read are left alone. A retried batch sees what it saw at
    first and replaces its own output.
    """
    columns = ["file_path", "line_no", "landed_at", "text"]
    finished = _recorded(spark, f"{progress}/paths", PATHS, 0, run)
    seen = _recorded(spark, f"{progress}/lines", PROGRESS, run, batch_id)
    fresh = lines.select(columns).join(finished, "file_path", "left_anti").dropDuplicates(["file_path", "line_no"])
    fresh = fresh.join(seen, ["file_path", "line_no"], "left_anti").select(columns)
    new_headers, old_headers = (x.filter("line_no = 1") for x in (fresh, seen))
    waiting = seen.filter("line_no > 1 and text is not null").join(new_headers, "file_path", "left_semi")
    headers = new_headers.unionByName(old_headers.join(fresh, "file_path", "left_semi"))
    records = fresh.filter("line_no > 1").unionByName(waiting)
    write_csv(map_records(headers.unionByName(records), mappings), snapshots.batch_path(target, batch_id), mode="overwrite")
    known = headers.select("file_path", F.lit(True).alias("known"))
    text = F.when((F.col("line_no") == 1) | F.col("known").isNull(), F.col("text"))
    snapshots.write_batch(fresh.join(known, "file_path", "left").select("file_path", "line_no", "landed_at", text.alias("text")), f"{progress}/lines", batch_id)
    snapshots.write_batch(fresh.select("file_path", F.lit(run).cast("long").alias("run")).distinct(), f"{progress}/paths", batch_id)


def _last_run(spark: SparkSession, progress: str) -> int | None:
    done = fs.numbered_dirs(spark, f"{progress}/paths")
    runs = _recorded(spark, f"{progress}/paths", PATHS, 0, done[-1] + 1).agg(F.max("run")).head() if done else [None]
    return runs[0]


def start_incremental_etl(
    spark: SparkSession, lines: DataFrame, mappings: Sequence[Mapping], target: str, checkpoint: str, resume: bool = False
) -> StreamingQuery:
    """Process the landed files not yet seen, then stop (one incremental run).

    A run takes all new files in one micro-batch, unless the stream limits
    them. If such a limited run was broken off between two batches, ``resume``
    continues it, so that files it had read in part are completed.
    """
    progress = f"{checkpoint.rstrip('/')}/files"
    run = _last_run(spark, progress) if resume else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        nonlocal run
        run = batch_id if run is None else run
        apply_batch(spark, batch, batch_id, mappings, target, progress, run)

    return (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
        .trigger(availableNow=True)
        .start()
    )
