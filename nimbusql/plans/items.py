"""Jobs over the stored item table and its request log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.functions.items import PRICE_TYPE, exact_decimal, item_json, plain_decimal_text
from nimbusql.functions.time import floor_to, utc_day
from nimbusql.operators import keyed
from nimbusql.operators.scan import last_value_before, min_after
from nimbusql.session import work_dir
from nimbusql.sources.tables import read_table

ITEMS = "item_table"
REQUESTS = "item_requests"
# Sequence numbers per range in the arrival-order scan.
SEQ_RANGE = 1 << 20


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ITEMS)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REQUESTS)


def _write_report(spark: SparkSession, df: DataFrame, name: str) -> str:
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return path


def item_parse_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid POST requests as typed item changes."""
    return keyed.parse_requests(_requests(spark, root)).drop("received_at")


def item_reject_requests(spark: SparkSession, root: str) -> DataFrame:
    """Invalid requests with their error code, also written to a dead-letter folder."""
    path = _write_report(spark, keyed.reject_requests(_requests(spark, root)), "item-dead-letter")
    return spark.read.parquet(path)


def item_put(spark: SparkSession, root: str) -> DataFrame:
    """The table with every valid put applied; per-put outcomes are written."""
    table, outcomes = keyed.put_items(_items(spark, root), keyed.parse_requests(_requests(spark, root)))
    _write_report(spark, outcomes, "item-put-outcomes")
    return table


def _deletes(requests: DataFrame) -> DataFrame:
    reqs = keyed.distinct_requests(requests, "method", "item_id")
    return reqs.filter((F.col("method") == "DELETE") & (F.col("item_id") != "")).select("seq", "item_id")


def item_delete(spark: SparkSession, root: str) -> DataFrame:
    """The table without deleted keys; per-delete outcomes are written."""
    table, outcomes = keyed.delete_items(_items(spark, root), _deletes(_requests(spark, root)))
    _write_report(spark, outcomes, "item-delete-outcomes")
    return table


def item_write_unconditional(spark: SparkSession, root: str) -> DataFrame:
    """The answer to every put and delete when none asks what is stored; the new table is written."""
    table, responses = keyed.write_items(_items(spark, root), _requests(spark, root))
    _write_report(spark, table, "item-table")
    return responses


def reconcile_items(table: DataFrame, requests: DataFrame) -> DataFrame:
    """What late requests left wrong in a streamed item table, key by key; the corrected table is written."""
    spark = table.sparkSession
    found = spark.read.parquet(_write_report(spark, keyed.find_corrections(table, requests), "item-corrections"))
    _write_report(spark, keyed.correct_items(table, found), "item-table")
    return found


def item_get(spark: SparkSession, root: str) -> DataFrame:
    """Every GET request answered against the stored table."""
    reqs = keyed.distinct_requests(_requests(spark, root), "method", "item_id")
    lookups = reqs.filter((F.col("method") == "GET") & (F.col("item_id") != "")).select("seq", "item_id")
    return keyed.get_items(_items(spark, root), lookups)


def item_export_json(spark: SparkSession, root: str) -> DataFrame:
    """Stored items as JSON documents with prices as plain decimal strings."""
    t = _items(spark, root)
    return t.select("id", item_json(F.col("id"), F.col("name"), F.col("price"), F.col("category")).alias("body"))


def typed_attributes(items: DataFrame) -> DataFrame:
    """Items as type-tagged attributes: ``{S: text}`` or ``{N: number text}``."""
    tags = [("id", "S", F.col("id")), ("name", "S", F.col("name")), ("price", "N", plain_decimal_text(F.col("price"))), ("category", "S", F.col("category"))]
    entries = F.array(*[F.when(v.isNotNull(), F.struct(F.lit(k).alias("key"), F.create_map(F.lit(tag), v).alias("value"))) for k, tag, v in tags])
    attrs = F.map_from_entries(F.filter(entries, lambda e: e.isNotNull()))
    return items.select("id", F.to_json(attrs).alias("attrs"))


def from_typed_attributes(encoded: DataFrame) -> DataFrame:
    """Decode type-tagged attributes; a missing or inexact value gives null."""
    m = F.from_json("attrs", "map<string, map<string, string>>")
    decoded = encoded.select(m.alias("m"))
    return decoded.select(
        F.col("m")["id"]["S"].alias("id"),
        F.col("m")["name"]["S"].alias("name"),
        exact_decimal(F.col("m")["price"]["N"], PRICE_TYPE).alias("price"),
        F.col("m")["category"]["S"].alias("category"),
    )


def item_typed_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Stored items encoded as type-tagged attribute documents."""
    return typed_attributes(_items(spark, root))


def replay(spark: SparkSession, root: str, before: datetime | None = None) -> keyed.Replay:
    """The whole request log (or the part received before ``before``) applied."""
    reqs = _requests(spark, root)
    if before is not None:
        reqs = reqs.filter(F.col("received_at") < F.lit(before))
    return keyed.apply_requests(_items(spark, root), reqs)


def item_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer every request; write the responses and the next snapshot.

    Outputs go to fresh folders, so a rerun of the same batch writes the
    same files again.
    """
    result = replay(spark, root)
    out = work_dir(spark, "item-batch")
    result.snapshot.write.mode("overwrite").parquet(f"{out}/snapshot")
    result.responses.select("seq", "method", "item_id", "status", "body").write.mode("overwrite").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def item_response_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly response counts by method and status."""
    r = replay(spark, root).responses
    return r.groupBy(floor_to(F.col("received_at"), 3600).alias("hour"), "method", "status").agg(
        F.count(F.lit(1)).alias("requests")
    )


AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)


def item_table_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The table as it stood at 2026-03-15T00:00:00Z."""
    return replay(spark, root, before=AS_OF).snapshot


def item_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counts and price statistics per stored category after the log."""
    snap = replay(spark, root).snapshot
    return snap.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").cast("decimal(38,8)").alias("avg_price"),
    )


def daily_stock(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Items, priced items and their mean price per category at every day's end.

    A request counts from the day it arrives, unless one of higher ``seq``
    came before. Each key's last request of a day is compared with those of
    earlier days; what changes is summed per category and carried forward, so
    no day's table is built in full.
    """
    day = utc_day(F.col("received_at"))
    span = requests.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    first, last = (F.lit(span[x]).cast("date") for x in ("first", "last"))
    absent = F.col("kind") == "delete"
    state = lambda seq, gone: F.struct(seq.alias("seq"), gone.alias("gone"), F.col("category"), F.col("price").cast(PRICE_TYPE).alias("price"))
    changes = keyed.classify_once(requests).filter("kind in ('put', 'delete')").select("item_id", day.alias("day"), state(F.col("seq"), absent).alias("state"))
    stored = items.select(F.col("id").alias("item_id"), first.alias("day"), state(F.lit(-1).cast("long"), F.lit(False)).alias("state"))
    daily = stored.unionByName(changes).groupBy("item_id", "day").agg(F.max_by("state", "state.seq").alias("state"))

    days = Window.partitionBy("item_id").orderBy("day")
    upto = lambda end: F.max_by("state", "state.seq").over(days.rowsBetween(Window.unboundedPreceding, end))
    moves = daily.select("day", upto(0).alias("now"), upto(-1).alias("before")).filter(F.col("before").isNull() | (F.col("now.seq") != F.col("before.seq")))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("item")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("item")))
    item = moves.select("day", F.explode(signed).alias("m")).select("day", "m.sign", "m.item.*").filter("not gone")
    sums = item.groupBy("category", "day").agg(
        F.sum("sign").alias("items"), F.sum(F.when(F.col("price").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"), F.sum(F.when(F.col("sign") > 0, F.col("price")).otherwise(-F.col("price"))).alias("total")
    )
    by_day = Window.partitionBy("category").orderBy("day")
    so_far = sums.select("category", "day", F.lead("day").over(by_day).alias("next"), *(F.sum(c).over(by_day).alias(c) for c in ("items", "priced", "total")))
    until = F.coalesce(F.date_sub("next", 1), last)
    mean = F.when(F.col("priced") > 0, F.col("total").cast("decimal(28,4)") / F.nullif(F.col("priced"), F.lit(0)).cast("decimal(20,0)"))
    return so_far.filter("items > 0").select(F.explode(F.sequence("day", until)).alias("day"), "category", "items", "priced", mean.cast("decimal(38,8)").alias("avg_price"))


def item_daily_stock(spark: SparkSession, root: str) -> DataFrame:
    """Number of items and average price per category at the end of every day of the request log."""
    return daily_stock(_items(spark, root), _requests(spark, root))


def item_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows added, removed and changed between the stored table and the next snapshot."""
    old = _items(spark, root).select("id", *[F.col(c).alias(f"old_{c}") for c in ("name", "price", "category")])
    new = replay(spark, root).snapshot.select("id", *[F.col(c).alias(f"new_{c}") for c in ("name", "price", "category")])
    j = old.withColumn("in_old", F.lit(True)).join(new.withColumn("in_new", F.lit(True)), "id", "full_outer")
    same = F.lit(True)
    for c in ("name", "price", "category"):
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("in_new").isNull(), "removed")
        .when(F.col("in_old").isNull(), "added")
        .when(~same, "changed")
    )
    return j.select(
        "id", change.alias("change"),
        "old_name", "new_name", "old_price", "new_price", "old_category", "new_category",
    ).filter(F.col("change").isNotNull())


def item_request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per seq with its copy count and whether it arrived late."""
    reqs = _requests(spark, root)
    per_seq = reqs.groupBy("seq").agg(
        F.first(F.struct("method", "item_id", "body", "received_at")).alias("r"),
        F.count(F.lit(1)).alias("copies"),
    ).select("seq", "r.*", "copies")
    scanned = min_after(per_seq, "seq", "received_at", SEQ_RANGE)
    return scanned.select(
        "seq", "method", "item_id", "body", "received_at", "copies",
        F.coalesce(F.col("later_min") < F.col("received_at"), F.lit(False)).alias("late"),
    )


def _keyed_requests(spark: SparkSession, root: str) -> DataFrame:
    reqs = keyed.distinct_requests(_requests(spark, root), "method", "item_id", "received_at")
    return reqs.filter(F.col("item_id").isNotNull() & (F.col("item_id") != ""))


def item_hot_keys_top(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most requested keys with their method mix."""
    counts = _keyed_requests(spark, root).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count(F.when(F.col("method") == m, 1)).alias(a) for m, a in (("GET", "gets"), ("POST", "posts"), ("DELETE", "deletes"))],
    )
    top = counts.orderBy(F.desc("requests"), F.asc("item_id")).limit(20)
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("item_id"))).cast("int")
    return top.select(rank.alias("rank"), "item_id", "requests", "gets", "posts", "deletes")


# Keys with at least this share of a day's requests are reported; exact
# counts put it safely between the must-report and must-not-report shares.
HEAVY_SHARE = 0.0075


def item_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding a large share of each day's requests."""
    reqs = _keyed_requests(spark, root).withColumn("day", utc_day(F.col("received_at")))
    per_key = reqs.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("est_requests"))
    totals = reqs.groupBy("day").agg(F.count(F.lit(1)).alias("total"))
    return (
        per_key.join(totals, "day")
        .filter(F.col("est_requests") >= F.col("total") * F.lit(HEAVY_SHARE))
        .select("day", "item_id", "est_requests", "total")
    )


def item_distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Requests and an estimate of distinct keys per day and method."""
    reqs = keyed.distinct_requests(_requests(spark, root), "method", "item_id", "received_at")
    return reqs.groupBy(utc_day(F.col("received_at")).alias("day"), "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("item_id", 0.01).alias("approx_keys"),
    )


def item_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every item version produced by the log."""
    items = _items(spark, root)
    result = keyed.apply_requests(items, _requests(spark, root))
    deleted = result.responses.filter((F.col("method") == "DELETE") & (F.col("status") == 200)).select("seq")
    puts = result.changes.filter(F.col("kind") == "put").withColumn("kind", F.lit("post"))
    deletes = result.changes.filter(F.col("kind") == "delete").join(deleted, "seq", "left_semi")
    changes = puts.unionByName(deletes).select("seq", "item_id", "kind", "name", "price", "category")
    stored = items.select(F.lit(-1).cast("bigint").alias("seq"), F.col("id").alias("item_id"), F.lit("stored").alias("kind"), "name", "price", "category")
    events = changes.unionByName(stored).withColumn("neg_seq", -F.col("seq")).withColumn("ender", F.struct("seq", "kind"))
    bucket = F.floor(F.col("neg_seq") / F.lit(keyed.DEFAULT_CHUNK))
    scanned = last_value_before(events, ["item_id"], ["neg_seq"], "ender", bucket, out="next")
    versions = scanned.filter(F.col("kind").isin("post", "stored"))
    return versions.select(
        F.col("item_id").alias("id"),
        F.when(F.col("kind") == "post", F.col("seq")).alias("valid_from_seq"),
        F.col("next.seq").alias("valid_to_seq"),
        "name", "price", "category",
        F.col("next.kind").alias("ended_by"),
    )


# Reference SQL (DuckDB dialect) for the hot key report.
HOT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM item_requests WHERE item_id IS NOT NULL AND item_id <> ''),
c AS (SELECT item_id, count(*) AS requests, count(*) FILTER (WHERE method = 'GET') AS gets,
             count(*) FILTER (WHERE method = 'POST') AS posts, count(*) FILTER (WHERE method = 'DELETE') AS deletes
      FROM r GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, item_id) AS INTEGER) AS rank, item_id, requests, gets, posts, deletes
FROM c ORDER BY requests DESC, item_id LIMIT 20
"""
