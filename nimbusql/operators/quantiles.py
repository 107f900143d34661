"""Percentiles of long periods from stored summaries of short ones.

Every minute of a series keeps a quantile sketch. Sketches merge, so hours come
from minutes and days from hours; raw samples are read once, when they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbusql.functions.time import floor_to

#: Size of the sketches: ranks stay within 0.4 % of the number of values, and up to this many values are kept as they are.
SKETCH_SIZE = 800
RANKS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
LEVELS = {"minute": 60, "hour": 3600, "day": 86400}


def add_samples(samples: DataFrame, series: Sequence[str], ts: str, value: str, run: Column, store: str) -> None:
    """Append one sketch per series, minute and ``run`` to ``store``, which has a folder for each run.

    Null and NaN values are left out. Late samples need no older summary: they
    add one more sketch to their minute.
    """
    sound = samples.filter(F.col(value).isNotNull() & ~F.isnan(value))
    sketch = F.kll_sketch_agg_double(F.col(value), F.lit(SKETCH_SIZE)).alias("sketch")
    minutes = sound.groupBy(*series, run.alias("run"), floor_to(F.col(ts), LEVELS["minute"]).alias("period_start")).agg(sketch)
    minutes.write.mode("append").partitionBy("run").parquet(store)


def rollup(minutes: DataFrame, series: Sequence[str]) -> DataFrame:
    """``level, period_start, n`` and percentiles of each series by minute, hour and day, from stored sketches.

    A percentile is a value of its period, the one at the nearest rank as far as
    the sketch can tell; with up to ``SKETCH_SIZE`` values it is exact.
    """
    below, levels = minutes, []
    for level, seconds in LEVELS.items():
        merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
        below = below.groupBy(*series, floor_to(F.col("period_start"), seconds).alias("period_start")).agg(merged)
        levels.append(below.withColumn("level", F.lit(level)))
    out = levels[0].unionByName(levels[1]).unionByName(levels[2])
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in RANKS.items()]
    return out.select(*series, "level", "period_start", F.kll_sketch_get_n_double("sketch").alias("n"), *found)
