"""Address blocks, saved filters, quantile summaries and schema history against brute force."""

import ipaddress
import math
import random
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from nimbusql.operators import addresses, filter_index, quantiles
from nimbusql.sources import history


def test_overlaps_equal_brute_force(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice("ab"), i, f"10.0.{rnd.randrange(4)}.{rnd.choice([0, 1, 128, 192])}/{rnd.choice([0, 16, 22, 23, 24, 25, 26, 32])}") for i in range(70)]
    odd = [None, "", "10.0.0.0", "10.0.0.0/33", "256.0.0.0/8", "010.0.0.0/8", "10.0.0.0/08", " 10.0.0.0/8", "10.0.0.0/8\n", "1.2.3.4/٣", "0.0.0.0/0", "255.255.255.255/32", "255.255.255.255/1"]
    rows += [("a", 100 + i, text) for i, text in enumerate(odd)]
    got = {r.i: (r.overlaps, r.widest) for r in addresses.overlaps(spark.createDataFrame(rows, "v string, i long, c string"), "v", "c").collect()}
    valid = {i: (v, ipaddress.ip_network(c, strict=False)) for v, i, c in rows if i < 100 or i >= 110}
    assert len(got) == len(rows)
    for _, i, _ in rows:
        if i not in valid:
            assert got[i] == (None, None)
            continue
        v, net = valid[i]
        near = [n for j, (w, n) in valid.items() if w == v and j != i and n.overlaps(net)]
        cover = min((n for w, n in valid.values() if w == v and net.subnet_of(n)), key=lambda n: n.prefixlen)
        assert got[i] == (len(near), str(cover))


def test_filters_equal_running_all_of_them(spark):
    rnd = random.Random(2)
    bits = ["web", "db", "1", "", "a_b", "50%", "x\\y", "!", "*", "web*", "\n", "é"]
    text = lambda: "-".join(rnd.choice(bits) for _ in range(rnd.randint(1, 4)))
    resources = [(f"r{i}", rnd.choice(["me", "you"]), rnd.choice([None, *[text()] * 9]), rnd.choice([None, "Public", "public"])) for i in range(120)]
    filters = sorted({(rnd.choice(["me", "you", "none"]), text(), rnd.choice([None, None, "Public"])) for _ in range(150)} | {("me", "*", None), ("you", "", None)}, key=repr)
    got = filter_index.matches(
        spark.createDataFrame(resources, "resource_id string, owner string, name string, tag_type string"),
        spark.createDataFrame(filters, "owner string, name_pattern string, tag_type string"),
    )
    met = lambda name, pattern: re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), name, re.S)
    want = [(i, o, p, t) for i, o, name, tag in resources for fo, p, t in filters if fo == o and name is not None and (t is None or t == tag) and met(name, p)]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_equal_names_are_looked_up_once(spark):
    resources = spark.range(3000).selectExpr("concat('r', id) resource_id", "'me' owner", "concat('web-', id % 3) name", "if(id % 2 = 0, 'Public', null) tag_type")
    filters = spark.createDataFrame([("me", "web-*", None), ("me", "*-1", "Public"), ("me", "w*b-*2", None)], "owner string, name_pattern string, tag_type string")
    found = filter_index.matches(resources, filters)
    assert {r.name_pattern: r["count"] for r in found.groupBy("name_pattern").count().collect()} == {"web-*": 3000, "*-1": 500, "w*b-*2": 1000}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    exploded = plan[plan.index("Generate explode"):]
    assert "resource_id" not in exploded.split("\n")[0] and "Aggregate [owner" in exploded


def test_quantiles_of_merged_sketches(spark, tmp_path):
    rnd, start, store = random.Random(3), datetime(2026, 3, 1), f"{tmp_path}/minutes"
    rows = [(s, start + timedelta(seconds=rnd.randrange(3 * 86400)), rnd.choice([None, float("nan"), *[round(rnd.gauss(50, 20), 1)] * 20]), i % 3) for i in range(9000) for s in ("a" if i % 10 else "b",)]
    samples = spark.createDataFrame(rows, "s string, ts timestamp, v double, run int")
    for run in range(3):
        quantiles.add_samples(samples.filter(F.col("run") == run), ["s"], "ts", "v", F.col("run"), store)
    seen = {}
    for s, ts, v, _ in rows:
        if v is not None and not math.isnan(v):
            for level, seconds in quantiles.LEVELS.items():
                at = start + timedelta(seconds=(ts - start).total_seconds() // seconds * seconds)
                seen.setdefault((s, level, at), []).append(v)
    got = {(r.s, r.level, r.period_start): r for r in quantiles.rollup(spark.read.parquet(store), ["s"]).collect()}
    assert got.keys() == seen.keys()
    for key, values in seen.items():
        values.sort()
        n, row = len(values), got[key]
        assert row.n == n and row.p50 <= row.p95 <= row.p99
        for name, q in quantiles.RANKS.items():
            rank, value = math.ceil(q * n), row[name]
            low, high = sum(v < value for v in values) + 1, sum(v <= value for v in values)
            assert value in values and low - n / 100 <= rank <= high + n / 100
            if n < 100:
                assert low <= rank <= high


LINES = "file_path string, line_no bigint, text string, landed_at timestamp"
