"""Ordered scans with some keys cut into chunks."""

import random

from pyspark.sql import functions as F

from nimbusql.operators import keyed
from nimbusql.operators.scan import last_value_before


def test_only_long_keys_need_chunks(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot", "hot", *"abc"]), i, rnd.choice([None, i])) for i in range(200)]
    df, bucket = spark.createDataFrame(rows, "k string, i long, v long"), F.floor(F.col("i") / 7)
    last, want = {}, []
    for k, i, v in rows:
        want.append((k, i, v, last.get(k)))
        last[k] = last.get(k) if v is None else v
    got = last_value_before(df, ["k"], ["i"], "v", bucket, long=F.col("k") == "hot")
    assert {tuple(r) for r in got.collect()} == set(want) and got.count() == len(want)


def test_replay_takes_the_newest_version_of_stored_rows(spark):
    stored = [("a", "old", 0, True), ("a", "new", 2, True), ("b", "gone", 0, True), ("b", None, 1, False), ("c", "kept", 0, True)]
    table = spark.createDataFrame(stored, "id string, name string, version int, present boolean").selectExpr("*", "cast(1 as decimal(18,4)) price", "'x' category")
    gets = spark.createDataFrame([(0, "GET", "a"), (1, "GET", "b")], "seq long, method string, item_id string").selectExpr("*", "cast(null as string) body", "timestamp_seconds(seq) received_at")
    replay = keyed.apply_requests(table, gets)
    assert {r.seq: (r.status, "new" in r.body) for r in replay.responses.collect()} == {0: (200, True), 1: (404, False)}
    assert {(r.id, r.name) for r in replay.snapshot.collect()} == {("a", "new"), ("c", "kept")}
