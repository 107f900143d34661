"""Time-based retention for a date-partitioned table."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusql.sources import fs


def cutoff_of(as_of: datetime, days: int) -> datetime:
    """Rows at or after the cutoff are kept; ``as_of`` is explicit, never the clock."""
    return as_of - timedelta(days=days)


def apply_retention(df: DataFrame, ts: str, day: str, as_of: datetime, days: int) -> DataFrame:
    """Rows within the retention period; the day bound prunes partitions."""
    cutoff = cutoff_of(as_of, days)
    return df.filter((F.col(day) >= F.lit(cutoff.date())) & (F.col(ts) >= F.lit(cutoff)))


def expire_partitions(
    spark: SparkSession, table_path: str, day_col: str, ts: str, as_of: datetime, days: int, schema
) -> list[date]:
    """Enforce retention on a day-partitioned Parquet table this job wrote.

    Day partitions wholly before the cutoff are deleted; the partition
    holding the cutoff is rewritten without its expired rows (dynamic
    partition overwrite touches only that folder). Returns the dropped days.
    """
    cutoff = cutoff_of(as_of, days)
    dropped = []
    for name in fs.child_dirs(spark, table_path):
        if name.startswith(f"{day_col}="):
            value = date.fromisoformat(name.split("=", 1)[1])
            if value < cutoff.date():
                fs.delete(spark, f"{table_path.rstrip('/')}/{name}")
                dropped.append(value)
    if cutoff.time() != datetime.min.time():
        boundary = spark.read.schema(schema).parquet(table_path).filter(F.col(day_col) == F.lit(cutoff.date()))
        staged = boundary.filter(F.col(ts) >= F.lit(cutoff))
        tmp = f"{table_path.rstrip('/')}/_boundary"
        staged.write.mode("overwrite").parquet(tmp)
        (
            spark.read.parquet(tmp)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col)
            .parquet(table_path)
        )
    return dropped
