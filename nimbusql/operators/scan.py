"""Ordered scans that stay balanced when one key holds most of the rows.

A per-key window sorts all of a key's rows in one task. Here each key's
rows are cut into chunks by a bucket of the order value; a window runs
inside each (key, chunk) and a second, much smaller window over one summary
row per chunk carries values across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def last_value_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str = "prior",
    inclusive: bool = False,
    long: Column | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` strictly before each row, per key.

    Rows are ordered by ``order`` within ``keys``; ``bucket`` must be
    non-decreasing in that order (for example ``floor(seq / chunk)``). With
    ``inclusive`` the row itself counts too. ``long`` tells the keys that have
    many rows; if it is given, only these are cut into chunks, which saves the
    others a summary and a join.
    """
    keys, order = list(keys), list(order)
    if long is not None:
        whole_w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        whole = df.filter(~long).withColumn(out, F.last(value, ignorenulls=True).over(whole_w))
        return whole.unionByName(last_value_before(df.filter(long), keys, order, value, bucket, out, inclusive))
    staged = df.withColumn("__bucket", bucket)
    part = [*keys, "__bucket"]
    ordering = F.struct(*_cols(order))
    summary = staged.groupBy(*part).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), ordering)).alias("__last")
    )
    carry_w = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, F.last("__last", ignorenulls=True).over(carry_w).alias("__carry"))
    within_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return (
        staged.join(carry, part)
        .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(within_w), F.col("__carry")))
        .drop("__bucket", "__carry")
    )


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the rows before each row, per key. Chunked like ``last_value_before``."""
    part = [*keys, "__bucket"]
    staged = df.withColumn("__bucket", bucket)
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summary = staged.groupBy(*part).agg(F.max(value).alias("__max"))
    carry = summary.select(*part, F.max("__max").over(earlier(keys, ["__bucket"])).alias("__carry"))
    within = F.max(value).over(earlier(part, order))
    return staged.join(carry, part).withColumn(out, F.greatest(within, "__carry")).drop("__bucket", "__carry")


def min_after(df: DataFrame, order: str, value: str, bucket_size: int, out: str = "later_min") -> DataFrame:
    """Add ``out``: the minimum of ``value`` over all rows with a greater ``order``.

    The whole table is one sequence; it is cut into ranges of ``bucket_size``
    order values so no task sees more than one range, and a suffix minimum
    over one row per range links them.
    """
    staged = df.withColumn("__bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    per_bucket = staged.groupBy("__bucket").agg(F.min(value).alias("__bucket_min"))
    suffix_w = Window.orderBy(F.col("__bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_bucket.select("__bucket", F.min("__bucket_min").over(suffix_w).alias("__suffix"))
    # A descending running frame; a frame reaching "unbounded following"
    # would be recomputed for every row.
    within_w = Window.partitionBy("__bucket").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    with_suffix = staged.join(suffix, "__bucket")
    later = F.min(value).over(within_w)
    return with_suffix.withColumn(
        out,
        F.when(later.isNull(), F.col("__suffix"))
        .when(F.col("__suffix").isNull(), later)
        .otherwise(F.least(later, F.col("__suffix"))),
    ).drop("__bucket", "__suffix")


def running_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Add ``pos`` (1-based row number per key) and, per boolean column in
    ``flags``, ``last_<flag>``: the position of the latest row at or before
    this one where the flag is true (0 if none). Chunked like
    ``last_value_before``.
    """
    keys, order = list(keys), list(order)
    staged = df.withColumn("__bucket", bucket)
    part = [*keys, "__bucket"]
    local_w = Window.partitionBy(*part).orderBy(*order)
    run_w = local_w.rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("__local", F.row_number().over(local_w))
    for f in flags:
        staged = staged.withColumn(f"__l_{f}", F.max(F.when(F.col(f), F.col("__local"))).over(run_w))
    summary = staged.groupBy(*part).agg(
        F.count(F.lit(1)).alias("__n"), *[F.max(f"__l_{f}").alias(f"__m_{f}") for f in flags]
    )
    before_w = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__offset", F.coalesce(F.sum("__n").over(before_w), F.lit(0)))
    carried = summary.select(
        *part,
        "__offset",
        *[F.coalesce(F.max(F.col("__offset") + F.col(f"__m_{f}")).over(before_w), F.lit(0)).alias(f"__c_{f}") for f in flags],
    )
    out = staged.join(carried, part).withColumn("pos", F.col("__offset") + F.col("__local"))
    for f in flags:
        out = out.withColumn(
            f"last_{f}", F.coalesce(F.col("__offset") + F.col(f"__l_{f}"), F.col(f"__c_{f}"))
        )
    drop = ["__bucket", "__local", "__offset", *[x for f in flags for x in (f"__l_{f}", f"__c_{f}")]]
    return out.drop(*drop)
