"""Jobs over the cloud resource inventory and subnet plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusql.operators import addresses, filter_index
from nimbusql.operators import inventory as inv
from nimbusql.sources.tables import read_table


def _resources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resources")


def _plans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subnet_plans")


# The machine image lookup: a vendor's 64-bit Linux HVM images on EBS.
IMAGE_FILTERS = [
    ("resource_kind", ["image"]),
    ("owner", ["acct-vendor"]),
    ("name", ["base-linux-2-hvm-*-x86_64-gp2"]),
    ("virtualization_type", ["hvm"]),
    ("root_device_type", ["ebs"]),
]

RESOURCE_FILTERS = [
    ("state", ["available"]),
    ("name", ["*-hvm-*", "web-server-*"]),
    ("tag:Type", ["Public", "Private"]),
    ("owner", ["acct-*"]),
]


def image_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The newest image matching owner, name pattern and device filters."""
    matches = inv.filter_resources(_resources(spark, root), IMAGE_FILTERS)
    return inv.most_recent(matches, "created", "resource_id").select("resource_id", "name", "created")


def resource_filter(spark: SparkSession, root: str) -> DataFrame:
    """Resources matching equality, wildcard and tag filters."""
    matches = inv.filter_resources(_resources(spark, root), RESOURCE_FILTERS)
    return matches.select("resource_id", "resource_kind", "owner", "name", "state")


def subnet_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Every planned address block with how many others of its network it overlaps, and the widest that covers it."""
    blocks = _plans(spark, root).select("vpc_id", "plan_id", F.posexplode("cidrs").alias("idx", "cidr"))
    return addresses.overlaps(blocks, "vpc_id", "cidr").select("vpc_id", "plan_id", "idx", "cidr", "overlaps", "widest")


def resource_filter_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each resource with the saved lookups it meets, among those that its kin would be found by.

    Every named resource gives one lookup per hyphen-separated part of its
    name: by owner, by the name with that part left open, and by tag ``Type``.
    """
    resources = _resources(spark, root).select("resource_id", "owner", "name", F.try_element_at("tags", F.lit("Type")).alias("tag_type"))
    parts = F.split("name", "-")
    opened = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat_ws(
        "-", F.slice(parts, F.lit(1), i - 1), F.array(F.lit("*")), F.slice(parts, i + 1, F.size(parts))
    ))
    filters = resources.filter("name is not null").select("owner", F.explode(opened).alias("name_pattern"), "tag_type").distinct()
    return filter_index.matches(resources, filters).select("resource_id", "owner", "name_pattern", "tag_type")


def resource_most_recent(spark: SparkSession, root: str) -> DataFrame:
    """The newest available image of each owner."""
    images = _resources(spark, root).filter((F.col("resource_kind") == "image") & (F.col("state") == "available"))
    return inv.most_recent_per(images, ["owner"], "created", "resource_id", ["resource_id", "name", "created"])


def public_subnet_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Subnets tagged Type=Public, listed per network."""
    subnets = inv.filter_resources(_resources(spark, root), [("resource_kind", ["subnet"]), ("tag:Type", ["Public"])])
    return subnets.groupBy("vpc_id").agg(
        F.sort_array(F.collect_list("resource_id")).alias("subnet_ids"), F.count(F.lit(1)).cast("int").alias("subnets")
    )


def resource_ids_per_vpc(spark: SparkSession, root: str) -> DataFrame:
    """Instance ids and names per network, oldest first."""
    instances = _resources(spark, root).filter(F.col("resource_kind") == "instance")
    order = [F.col("created").isNull(), F.col("created"), F.col("resource_id")]
    out = inv.collect_ordered(instances, ["vpc_id"], order, {"ids": F.col("resource_id"), "names": F.col("name")})
    return out.select("vpc_id", "ids", "names", F.col("size").cast("int").alias("instances"))


def resource_tag_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Resources per kind, tag key and tag value."""
    entries = _resources(spark, root).select("resource_kind", F.explode("tags").alias("tag_key", "tag_value"))
    return entries.groupBy("resource_kind", "tag_key", "tag_value").agg(F.count(F.lit(1)).alias("resources"))


def resource_owner_summary(spark: SparkSession, root: str) -> DataFrame:
    """Resources per owner, kind and state with untagged counts and the newest creation."""
    r = _resources(spark, root)
    return r.groupBy("owner", "resource_kind", "state").agg(
        F.count(F.lit(1)).alias("resources"),
        F.count(F.when(F.col("tags").isNull() | (F.size("tags") == 0), 1)).alias("untagged"),
        F.max("created").alias("newest"),
    )


def subnet_name(index: F.Column, public: F.Column) -> F.Column:
    """``public-subnet-N`` or ``private-subnet-N`` for the 0-based index."""
    prefix = F.when(public, F.lit("public-subnet-")).otherwise(F.lit("private-subnet-"))
    return F.concat(prefix, (index + 1).cast("string"))


def subnet_zone_enumerate(spark: SparkSession, root: str) -> DataFrame:
    """One row per zone of each plan, with index and generated names."""
    rows = inv.enumerate_list(_plans(spark, root), "zones", "idx", "zone")
    return rows.select(
        "plan_id", F.col("idx").cast("int"), "zone", F.size("zones").cast("int").alias("zone_count"),
        subnet_name(F.col("idx"), F.col("map_public_ip")).alias("subnet_name"),
        F.get("cidrs", F.col("idx")).alias("cidr"),
    )


def _instance_name(idx: Column) -> Column:
    return F.concat(F.lit("web-server-"), (idx + 1).cast("string"))


def _instances(plans: DataFrame) -> DataFrame:
    return plans.select("*", F.explode(inv.indexes(F.col("instance_count"))).alias("idx"))


def instance_slot_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each plan's instances spread over its zones, wrapping around."""
    rows = _instances(_plans(spark, root))
    slot = inv.slot_of(F.col("idx"), F.col("zones"))
    return rows.select(
        "plan_id", F.col("idx").cast("int"), _instance_name(F.col("idx")).alias("name"),
        F.get("zones", slot).alias("zone"),
    )


def instance_plan_expand(spark: SparkSession, root: str) -> DataFrame:
    """Instances with their zone slot, subnet and address block, as one job."""
    rows = _instances(_plans(spark, root)).withColumn("slot", inv.slot_of(F.col("idx"), F.col("zones")))
    return rows.select(
        "plan_id", F.col("idx").cast("int"),
        _instance_name(F.col("idx")).alias("name"),
        "slot", F.get("zones", F.col("slot")).alias("zone"),
        F.when(F.col("slot").isNotNull(), subnet_name(F.col("slot"), F.col("map_public_ip"))).alias("subnet_name"),
        F.get("cidrs", F.col("slot")).alias("cidr"),
        F.col("map_public_ip").alias("public"),
    )


def plan_drift(plans: DataFrame, resources: DataFrame) -> DataFrame:
    """Planned against existing instances per network and name.

    Plans of equal size in a network are counted before they are expanded.
    Names are exact; existing instances without one share a row per network.
    """
    none = F.lit(0).cast("long")
    sizes = plans.groupBy("vpc_id", "instance_count").agg(F.count("*").alias("plans"))
    planned = _instances(sizes).select("vpc_id", _instance_name(F.col("idx")).alias("name"), F.col("plans").alias("planned"), none.alias("existing"))
    existing = resources.filter(F.col("resource_kind") == "instance").select("vpc_id", "name", none.alias("planned"), F.lit(1).cast("long").alias("existing"))
    both = planned.unionByName(existing).groupBy("vpc_id", "name").agg(F.sum("planned").alias("planned"), F.sum("existing").alias("existing"))
    return both.select(
        "*", F.greatest(F.col("planned") - F.col("existing"), none).alias("to_create"), F.greatest(F.col("existing") - F.col("planned"), none).alias("to_remove")
    )


def instance_plan_drift(spark: SparkSession, root: str) -> DataFrame:
    """What the inventory lacks of the planned instances, and what no plan asks for."""
    return plan_drift(_plans(spark, root), read_table(spark, root, "resources"))


# Reference SQL (DuckDB dialect, tables as views by name) for jobs whose
# result plain SQL states directly.
OWNER_SUMMARY_SQL = """
SELECT owner, resource_kind, state, count(*) AS resources,
       count(*) FILTER (WHERE tags IS NULL OR cardinality(tags) = 0) AS untagged,
       max(created) AS newest
FROM resources GROUP BY ALL
"""

TAG_INVENTORY_SQL = """
SELECT resource_kind, e.key AS tag_key, e.value AS tag_value, count(*) AS resources
FROM (SELECT resource_kind, unnest(map_entries(tags)) AS e FROM resources WHERE tags IS NOT NULL)
GROUP BY ALL
"""

ZONE_ENUMERATE_SQL = """
SELECT plan_id, CAST(i - 1 AS INTEGER) AS idx, zones[i] AS zone, CAST(len(zones) AS INTEGER) AS zone_count,
       CASE WHEN map_public_ip THEN 'public-subnet-' ELSE 'private-subnet-' END || CAST(i AS VARCHAR) AS subnet_name,
       cidrs[i] AS cidr
FROM (SELECT *, unnest(range(1, len(zones) + 1)) AS i FROM subnet_plans WHERE zones IS NOT NULL)
"""
