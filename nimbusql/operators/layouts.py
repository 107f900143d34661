"""Grouping CSV header layouts whose schemas are compatible."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbusql.functions.text import parse_text, underscored
from nimbusql.sources import landed

NUMERIC = ("bigint", "double")


def _compatible(a: dict[str, str], b: dict[str, str]) -> bool:
    shared = set(a) & set(b)
    if not shared:
        return False
    return all(a[c] == b[c] or {a[c], b[c]} <= set(NUMERIC) for c in shared)


def _widen(types: set[str]) -> str:
    if len(types) == 1:
        return next(iter(types))
    if types <= set(NUMERIC):
        return "double"
    return "string"


@dataclass(frozen=True)
class LayoutGroup:
    """Layouts read as one table, with the union of their columns."""

    name: str
    layouts: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]

    def select(self, recs: DataFrame) -> DataFrame:
        """Typed rows of this group from records carrying ``layout``."""
        typed = [parse_text(landed.field(c), t).cast(t).alias(underscored(c)) for c, t in self.columns]
        return recs.filter(F.col("layout").isin(*self.layouts)).select(
            F.lit(self.name).alias("group"), "file_path", "line_no", *typed
        )


def combine_layouts(schemas: DataFrame, column_order: list[str]) -> list[LayoutGroup]:
    """Join compatible layouts into groups, transitively, in a stable order.

    ``schemas`` has one row per (layout, column) with its inferred type; it
    is schema metadata and small. Groups are named by their smallest layout.
    """
    per_layout: dict[str, dict[str, str]] = {}
    for r in schemas.collect():
        per_layout.setdefault(r["layout"], {})[r["column_name"]] = r["data_type"]
    names = sorted(per_layout)
    parent = {n: n for n in names}

    def find(n: str) -> str:
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if _compatible(per_layout[a], per_layout[b]):
                parent[find(b)] = find(a)
    members: dict[str, list[str]] = {}
    for n in names:
        members.setdefault(find(n), []).append(n)
    order = {c: i for i, c in enumerate(column_order)}
    groups = []
    for layouts in sorted(members.values(), key=min):
        types: dict[str, set[str]] = {}
        for lay in layouts:
            for c, t in per_layout[lay].items():
                types.setdefault(c, set()).add(t)
        cols = sorted(types, key=lambda c: order.get(c, len(order)))
        groups.append(LayoutGroup(min(layouts), tuple(layouts), tuple((c, _widen(types[c])) for c in cols)))
    return groups
