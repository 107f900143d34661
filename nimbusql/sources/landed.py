"""Landed CSV files kept as records: one row per physical CSV record.

A landing table has the columns ``file_path, line_no, text, landed_at``:
ordering a file's rows by ``line_no`` and joining ``text`` with CRLF gives the
file, and line 1 is its header. Every record is parsed on its own with
built-in expressions, so a file of any size is spread over many tasks; the
only join is from records to the one-row-per-file header table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbusql.functions.text import column_name, csv_fields

def partition_value(path: F.Column, key: str = "dt") -> F.Column:
    """The value of a ``key=value`` folder in a file path, or null."""
    return F.nullif(F.regexp_extract(path, rf"(?:^|/){key}=([^/]+)/", 1), F.lit(""))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header as landed, parsed names and layout."""
    names = F.transform(csv_fields(F.col("text")), column_name)
    return (
        lines.filter(F.col("line_no") == 1)
        .select(
            "file_path",
            "landed_at",
            F.col("text").alias("header"),
            names.alias("names"),
        )
        .withColumn("layout", F.array_join("names", ","))
        .withColumn("dt", partition_value(F.col("file_path")))
    )


def collect_columns(headers: DataFrame) -> list[str]:
    """Every header name once, in order of first appearance.

    Files count in order of landing, then path. Names that differ only in
    case or outer spaces can't both be columns; a file with such a pair raises.
    """
    clash = F.max(F.size(F.array_distinct("names")) < F.size("names")).alias("clash")
    names = headers.select("landed_at", "file_path", "names", F.posexplode("names").alias("place", "name"))
    firsts = names.groupBy("name").agg(F.min(F.struct("landed_at", "file_path", "place")).alias("first"), clash).orderBy("first").collect()
    if any(r["clash"] for r in firsts):
        raise ValueError("a file's header names the same column twice")
    return [r["name"] for r in firsts]


def records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data records (line_no above 1) with their fields and file header.

    Adds ``fields`` (unquoted field texts), ``names`` (the file's header
    names), ``expected`` and ``found`` field counts and ``well_formed``.
    """
    if headers is None:
        headers = file_headers(lines)
    recs = lines.filter(F.col("line_no") > 1).withColumn("fields", csv_fields(F.col("text")))
    return (
        recs.join(headers.select("file_path", "names"), "file_path")
        .withColumn("expected", F.size("names"))
        .withColumn("found", F.size("fields"))
        .withColumn("well_formed", F.col("expected") == F.col("found"))
    )


def field(name: str) -> F.Column:
    """The text of the field under header ``name``; empty or absent gives null."""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    return F.nullif(F.get(F.col("fields"), pos - F.lit(1)), F.lit(""))


def bind_by_name(recs: DataFrame, columns: list[str], keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """One text column per header name, matched by name rather than position."""
    return recs.select(*keep, *[field(c).alias(c) for c in columns])
