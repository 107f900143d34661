"""Inventory lookups: attribute and tag filters, newest records, lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbusql.functions.text import matches_wildcard


def filter_value(df: DataFrame, name: str, tags: str = "tags") -> Column:
    """A filter's subject: a column, or ``tag:<key>`` looked up in the tag map."""
    if name.startswith("tag:"):
        return F.try_element_at(F.col(tags), F.lit(name[4:]))
    return F.col(name)


def filter_resources(df: DataFrame, filters: Sequence[tuple[str, Sequence[str]]], tags: str = "tags") -> DataFrame:
    """Rows matching every filter; a filter matches when any of its values does.

    Values match the whole text, case-sensitively, with ``*`` standing for
    any run of characters. A null column or an absent tag never matches.
    """
    cond = F.lit(True)
    for name, values in filters:
        subject = filter_value(df, name, tags)
        any_value = F.lit(False)
        for v in values:
            any_value = any_value | matches_wildcard(subject, v)
        cond = cond & any_value
    return df.filter(cond)


def newest_first(ts: str, tiebreak: str) -> list[Column]:
    """Latest ``ts`` first with nulls last, ties to the greatest tiebreak."""
    return [F.col(ts).desc_nulls_last(), F.col(tiebreak).desc()]


def most_recent(df: DataFrame, ts: str, tiebreak: str) -> DataFrame:
    """The single newest row (none for empty input)."""
    return df.orderBy(*newest_first(ts, tiebreak)).limit(1)


def most_recent_per(df: DataFrame, by: Sequence[str], ts: str, tiebreak: str, columns: Sequence[str]) -> DataFrame:
    """The newest row per group, as a map-side-combinable aggregate."""
    rank = F.struct(F.col(ts).isNotNull(), F.col(ts), F.col(tiebreak))
    picked = df.groupBy(*by).agg(F.max_by(F.struct(*columns), rank).alias("r"))
    return picked.select(*by, *[F.col(f"r.{c}").alias(c) for c in columns])


def collect_ordered(df: DataFrame, by: Sequence[str], order: Sequence[Column], values: dict[str, Column]) -> DataFrame:
    """Gather values of each group into lists in ``order`` (nulls kept in place).

    ``order`` entries sort ascending; each group must fit in one row.
    """
    items = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], *[v.alias(n) for n, v in values.items()])
    gathered = df.groupBy(*by).agg(F.array_sort(F.collect_list(items)).alias("items"))
    return gathered.select(*by, *[F.transform("items", _field_of(n)).alias(n) for n in values], F.size("items").alias("size"))


def _field_of(name: str):
    def get(item: Column) -> Column:
        return item[name]

    return get


def enumerate_list(df: DataFrame, array: str, index: str = "idx", element: str = "element") -> DataFrame:
    """One row per list element with its 0-based index; empty or null lists give none."""
    return df.select("*", F.posexplode(array).alias(index, element))


def slot_of(index: Column, slots: Column) -> Column:
    """The slot position for an index, wrapping around; null for no slots."""
    n = F.size(slots)
    return F.when(n > 0, F.pmod(index, n)).cast("int")


def indexes(count: Column) -> Column:
    """The array ``[0, count)``; empty for zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
