"""One large CSV file read by many tasks, line breaks within quotes included.

The file is cut at line feeds wherever its blocks end. A line break ends a
record only if the quotes up to it are even in number, so each block counts its
quotes, and a sum over one row per block tells every block whether it starts
within quotes and how many records come before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.functions.text import csv_fields


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Pieces between line feeds with ``block``, their order in it, and the block's quotes up to their end."""
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"))
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    return lines.withColumn("quotes", F.sum(quotes).over(Window.partitionBy("block").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)))


def records(spark: SparkSession, path: str) -> DataFrame:
    """The file's records as ``record_no``, from 0 for the header, and ``text`` without its line end (LF or CRLF).

    ``path`` is one UTF-8 file, or a folder that holds one; quotes within
    fields must be doubled, and fields with quotes or line breaks quoted.
    """
    lines = _lines(spark, path)
    even = F.col("quotes") % 2 == 0
    blocks = lines.groupBy("block").agg(F.max("quotes").alias("held"), F.count_if(even).alias("even"), F.count("*").alias("lines"))
    # A row for each block of the file, which is one for many megabytes of text.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("open", F.coalesce(F.sum("held").over(before), F.lit(0)) % 2)
    ends = F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("lines") - F.col("even"))
    blocks = blocks.withColumn("ends", ends).select("block", "open", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("first"))

    placed = lines.join(blocks, "block").withColumn("closes", (F.col("quotes") + F.col("open")) % 2 == 0)
    within = Window.partitionBy("block").orderBy("row")
    earlier = F.coalesce(F.sum(F.col("closes").cast("long")).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.coalesce(F.lag("closes").over(within), F.col("open") == 0)
    placed = placed.select("block", "row", "text", (F.col("first") + earlier).alias("record_no"), (F.col("closes") & starts).alias("whole"))
    # Only records of several lines have to be put together.
    parts = placed.filter("not whole").groupBy("record_no").agg(F.array_sort(F.collect_list(F.struct("block", "row", "text"))).alias("parts"))
    found = placed.filter("whole").select("record_no", "text").union(parts.select("record_no", F.array_join("parts.text", "\n")))
    return found.withColumn("text", F.regexp_replace("text", r"\r\z", ""))


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """``record_no``, from 1, and one text column for each name in the header.

    Empty and absent fields are null, and all other text stays as it is.
    """
    found = records(spark, path)
    header = found.filter("record_no = 0").select(csv_fields(F.col("text")).alias("names")).head()
    fields = found.filter("record_no > 0").select("record_no", csv_fields(F.col("text")).alias("fields"))
    named = [F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(header["names"] if header else [])]
    return fields.select("record_no", *named)
