"""Many saved filters answered at once by an index over the filters.

A name pattern can only match names that hold its whole literal parts. Each
filter is filed under the one that the fewest names of its owner have, and a
name only meets the filters filed under its own parts. Resources that share
owner, name and tag meet the same filters, so each such name is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of names are divided by this.
DIVIDER = "-"
#: More than a name has parts.
PLACES = 1 << 31


def like_pattern(pattern: Column) -> Column:
    """A LIKE pattern, with ``!`` to escape, in which only ``*`` is special."""
    return F.translate(F.regexp_replace(pattern, "([!%_])", "!$1"), "*", "%")


def matches(resources: DataFrame, filters: DataFrame) -> DataFrame:
    """Every resource with each filter that it meets: ``resource_id, owner, name_pattern, tag_type``.

    ``resources`` has a unique ``resource_id``, ``owner``, ``name`` and
    ``tag_type``; ``filters`` has distinct rows ``owner, name_pattern,
    tag_type``. Owner and tag must be equal, a null ``tag_type`` of a filter
    asks nothing, and ``*`` stands for any run of characters in a whole name.
    A null name meets no filter.
    """
    # Every name has the empty part, for filters without a literal one.
    parts = lambda text: F.array_union(F.array(F.lit("")), F.split(text, DIVIDER))
    named = resources.filter("name is not null").select("owner", "name", F.col("tag_type").alias("has_type")).distinct().withColumn("part", F.explode(parts(F.col("name"))))
    held = named.groupBy("owner", "part").agg(F.count("*").alias("held_by"))
    literal = F.filter(parts(F.col("name_pattern")), lambda p: ~p.contains("*"))
    filed = filters.select("owner", "name_pattern", "tag_type", F.posexplode(literal).alias("at", "part")).join(held, ["owner", "part"])
    # A part that no name has is not in the join; its filter matches nothing under any other part.
    # The least count and its place share one number, for which Spark needs no sort.
    filed = filed.groupBy("owner", "name_pattern", "tag_type").agg(F.min(F.col("held_by") * PLACES + F.col("at")).alias("rarest"))
    filed = filed.withColumn("part", F.get(literal, (F.col("rarest") % PLACES).cast("int")))
    pattern = F.col("name_pattern")
    literals = F.length(F.translate(pattern, "*", ""))
    filed = filed.select(
        "*", like_pattern(pattern).alias("like"), F.substring_index(pattern, "*", 1).alias("head"), F.substring_index(pattern, "*", -1).alias("tail"),
        literals.alias("literals"), (F.length(pattern) - literals == 1).alias("one_gap"),
    )
    # Both ends of a name are quick to compare, and settle patterns with one gap.
    ends = F.expr("length(name) >= literals and startswith(name, head) and endswith(name, tail)")
    # Names grow many times larger once they are split into parts, so their size on disk must not get them broadcast.
    found = named.hint("merge").join(filed, ["owner", "part"]).filter(F.expr("tag_type is null or tag_type = has_type") & ends & F.expr("one_gap or name like `like` escape '!'"))
    found = found.select("owner", "name", "has_type", "name_pattern", "tag_type")
    holders = resources.select("resource_id", F.col("owner").alias("of"), F.col("name").alias("called"), F.col("tag_type").alias("typed"))
    same = (F.col("of") == F.col("owner")) & (F.col("called") == F.col("name")) & F.col("typed").eqNullSafe(F.col("has_type"))
    return holders.hint("merge").join(found, same).select("resource_id", "owner", "name_pattern", "tag_type")
