"""CSV files in which two number columns each lie in narrow ranges.

Rows are cut into bands of equal size by the first column, and every band into
bands by the second. So each file spans a small part of either column, and a
manifest of least and greatest values tells a reader which files to open. A
value that fills a whole band alone, or missing values, have files of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nimbusql.sources.csv_files import read_csv, write_csv

#: Bands per column. At most (2 * BANDS + 2) ** 2 files are written, unless adaptive execution splits very large ones.
BANDS = 8
FIRST, SECOND = "band_1", "band_2"


def _cuts(column: str) -> Column:
    return F.percentile_approx(column, F.array(*(F.lit(i / BANDS) for i in range(1, BANDS))), F.lit(10_000))


def _band(column: str, cuts: Column) -> Column:
    """Bands lie between cuts, and each cut is a band of its own; missing values are in band -1."""
    below = F.size(F.filter(cuts, lambda c: c < F.col(column)))
    return F.when(F.col(column).isNull(), -1).otherwise(2 * below + F.array_contains(cuts, F.col(column)).cast("int"))


def _numbers(cuts: list[int] | None) -> Column:
    return F.array(*(F.lit(c) for c in cuts or [])).cast("array<bigint>")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_clustered(df: DataFrame, path: str, first: str, second: str) -> None:
    """Write ``df`` as CSV under ``path/data``, and the manifest under ``path/manifest``.

    Files that span a value of ``first`` or ``second`` hold, besides the rows
    with that value, about an eighth of all rows.
    """
    spark = df.sparkSession
    a, b = _quote(first), _quote(second)
    # A few cuts for the table, then a few for each of its bands.
    banded = df.withColumn(FIRST, _band(a, _numbers(df.agg(_cuts(a)).head()[0])))
    within = {r[FIRST]: r["cuts"] for r in banded.groupBy(FIRST).agg(_cuts(b).alias("cuts")).collect()}
    if within:
        cuts = F.create_map(*(x for band, found in within.items() for x in (F.lit(band), _numbers(found))))
        banded = banded.withColumn(SECOND, _band(b, F.element_at(cuts, F.col(FIRST))))
    else:
        banded = banded.withColumn(SECOND, F.lit(-1))
    write_csv(banded, f"{path}/data", partition_by=[FIRST, SECOND])
    ends = [f(c).alias(f"{name}_{i}") for i, c in ((1, a), (2, b)) for name, f in (("least", F.min), ("greatest", F.max))]
    read_clustered(spark, path, df.schema).groupBy("file").agg(*ends).write.parquet(f"{path}/manifest")


def read_clustered(spark: SparkSession, path: str, schema: StructType, column: int | None = None, value: int | None = None) -> DataFrame:
    """The rows with ``file``, the data file that holds each.

    With ``column`` (1 or 2, in the order they were written by) and ``value``,
    only files that span the value are opened; the result holds their other
    rows too.
    """
    files: str | list[str] = f"{path}/data"
    if column is not None:
        spans = F.lit(value).between(F.col(f"least_{column}"), F.col(f"greatest_{column}"))
        files = [r["file"] for r in spark.read.parquet(f"{path}/manifest").filter(spans).select("file").collect()]
        if not files:
            return spark.createDataFrame([], schema).withColumn("file", F.lit(""))
    return read_csv(spark, files, schema, with_file="file").drop(FIRST, SECOND)
