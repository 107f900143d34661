"""Inventory filters, newest-record picks, list enumeration and retention."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from nimbusql.operators import inventory as inv
from nimbusql.operators.retention import apply_retention
from nimbusql.plans import resources


def test_wildcard_is_literal_except_star(spark):
    df = spark.createDataFrame([("a_1",), ("ab1",), ("a%1",), (None,)], "name string")
    got = [r.name for r in inv.filter_resources(df, [("name", ["a_*"])]).collect()]
    assert got == ["a_1"]


def test_missing_tag_does_not_match(spark):
    df = spark.createDataFrame([("x", {"Type": "Public"}), ("y", {"type": "Public"}), ("z", None)], "id string, tags map<string,string>")
    got = [r.id for r in inv.filter_resources(df, [("tag:Type", ["Public"])]).collect()]
    assert got == ["x"]


def test_most_recent_ties_and_nulls(spark):
    t = datetime(2026, 3, 1)
    df = spark.createDataFrame([("o", "a", t), ("o", "b", t), ("o", "c", None), ("p", "d", None)], "owner string, id string, created timestamp")
    assert [r.id for r in inv.most_recent(df, "created", "id").collect()] == ["b"]
    per = {r.owner: r.id for r in inv.most_recent_per(df, ["owner"], "created", "id", ["id"]).collect()}
    assert per == {"o": "b", "p": "d"}


def test_slots_wrap_and_empty_lists(spark):
    df = spark.createDataFrame([(1, ["a", "b", "c"]), (2, []), (3, None)], "plan int, zones array<string>")
    slots = df.select("plan", F.get("zones", inv.slot_of(F.lit(4), F.col("zones"))).alias("zone")).orderBy("plan").collect()
    assert [r.zone for r in slots] == ["b", None, None]
    assert inv.enumerate_list(df, "zones").filter(F.col("plan") != 1).count() == 0
    assert df.select(F.size(inv.indexes(F.lit(0))).alias("n")).first().n == 0


def test_collect_ordered_keeps_nulls_in_place(spark):
    t = datetime(2026, 3, 1)
    rows = [("v", "i3", None, t + timedelta(days=2)), ("v", "i1", "n1", t), ("v", "i2", "n2", None)]
    df = spark.createDataFrame(rows, "vpc string, id string, name string, created timestamp")
    order = [F.col("created").isNull(), F.col("created"), F.col("id")]
    r = inv.collect_ordered(df, ["vpc"], order, {"ids": F.col("id"), "names": F.col("name")}).first()
    assert r.ids == ["i1", "i3", "i2"] and r.names == ["n1", None, "n2"]


def test_retention_boundary(spark):
    as_of = datetime(2026, 3, 31, 12)
    cutoff = as_of - timedelta(days=30)
    rows = [(1, cutoff), (2, cutoff - timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, "id int, ts timestamp").withColumn("day", F.to_date("ts"))
    assert [r.id for r in apply_retention(df, "ts", "day", as_of, 30).collect()] == [1]


def test_plan_drift_counts_both_sides(spark):
    plans = spark.createDataFrame([("v", 2), ("v", 2), ("v", 1), ("w", 0), ("w", None)], "vpc_id string, instance_count int")
    have = [("instance", "v", "web-server-2"), ("instance", "w", None), ("instance", "w", None), ("subnet", "v", "web-server-1")]
    got = {tuple(r) for r in resources.plan_drift(plans, spark.createDataFrame(have, "resource_kind string, vpc_id string, name string")).collect()}
    assert got == {("v", "web-server-1", 3, 0, 3, 0), ("v", "web-server-2", 2, 1, 1, 0), ("w", None, 0, 2, 0, 2)}
