"""Keyed-table requests: classification, replay and exports.

Request rows below are made up for the tests.
"""

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import functions as F

from nimbusql.operators import keyed
from nimbusql.plans import items

REQ_SCHEMA = "seq bigint, method string, item_id string, body string, received_at timestamp"
TABLE_SCHEMA = "id string, name string, price decimal(18,4), category string, updated_at timestamp"
T0 = datetime(2026, 3, 1)
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, m, k, b, T0 + timedelta(seconds=i)) for i, (m, k, b) in enumerate(rows)], REQ_SCHEMA
    )


def _empty_table(spark):
    return spark.createDataFrame([], TABLE_SCHEMA)


def test_new_key_sequence(spark):
    body = '{"name": "a", "price": 1.5, "category": "c"}'
    rows = [("GET", "k", None), ("POST", "k", body), ("POST", "k", body), ("GET", "k", None),
            ("DELETE", "k", None), ("DELETE", "k", None), ("GET", "k", None), ("POST", "k", body)]
    out = keyed.apply_requests(_empty_table(spark), _requests(spark, rows), chunk=3)
    got = [r.status for r in out.responses.orderBy("seq").collect()]
    assert got == [404, 201, 200, 200, 200, 404, 404, 201]


def test_price_forms(spark):
    bodies = ['{"name":"a","price":19.90,"category":"c"}', '{"name":"a","price":"19.90","category":"c"}',
              '{"name":"a","price":1e3,"category":"c"}']
    parsed = keyed.parse_requests(_requests(spark, [("POST", str(i), b) for i, b in enumerate(bodies)]))
    table = parsed.select(F.col("item_id").alias("id"), "name", "price", "category")
    from nimbusql.functions.items import item_json

    docs = table.select("id", item_json(F.col("id"), F.col("name"), F.col("price"), F.col("category")).alias("b"))
    prices = {r.id: json.loads(r.b)["price"] for r in docs.collect()}
    assert prices == {"0": "19.9", "1": "19.9", "2": "1000"}


def test_bad_numbers(spark):
    prices = ["true", "null", '"NaN"', "1.00005", "1e20", '"abc"']
    rows = [("POST", str(i), '{"name":"a","price":%s,"category":"c"}' % p) for i, p in enumerate(prices)]
    errs = {r.item_id: r.error for r in keyed.reject_requests(_requests(spark, rows)).collect()}
    assert set(errs.values()) == {"bad_number"} and len(errs) == len(prices)


def test_error_order(spark):
    rows = [("POST", None, "{"), ("post", "1", None), ("POST", "1", "[1]"), ("POST", "1", '{"name":"a","price":1}'),
            ("POST", "1", '{"name":5,"price":1,"category":"c"}'), ("PUT", "", None), ("POST", "1", '{"a":1,"a":2}')]
    errs = [r.error for r in keyed.reject_requests(_requests(spark, rows)).orderBy("seq").collect()]
    assert errs == ["missing_id", "bad_method", "bad_json", "missing_field", "bad_type", "missing_id", "bad_json"]


def _model_error(method, item_id, body):
    if item_id is None or item_id == "":
        return "missing_id", None
    if method not in ("GET", "POST", "DELETE"):
        return "bad_method", None
    if method != "POST":
        return None, None
    if body is None:
        return "bad_json", None

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate")
        return dict(pairs)

    try:
        doc = json.loads(body, object_pairs_hook=no_dupes, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    if not all(k in doc for k in ("name", "price", "category")):
        return "missing_field", None
    p = doc["price"]
    if isinstance(p, bool) or p is None:
        return "bad_number", None
    if isinstance(p, str):
        if not NUMBER.match(p):
            return "bad_number", None
        p = Decimal(p)
    if not isinstance(p, Decimal):
        return "bad_number", None
    try:
        q = p.quantize(Decimal("0.0001"))
    except InvalidOperation:
        return "bad_number", None
    if q != p or abs(q) >= Decimal(10) ** 14:
        return "bad_number", None
    if not isinstance(doc["name"], str) or not isinstance(doc["category"], str):
        return "bad_type", None
    return None, (doc["name"], q, doc["category"])


def test_replay_matches_sequential_model(spark, data_root):
    reqs = pd.read_parquet(f"{data_root}/item_requests.parquet").drop_duplicates("seq").sort_values("seq")
    table = pd.read_parquet(f"{data_root}/item_table.parquet")
    state = {r.id: (r.name, r.price, r.category) for r in table.itertuples()}
    expected = {}
    for r in reqs.itertuples():
        err, item = _model_error(r.method, r.item_id, r.body)
        if err:
            expected[r.seq] = 500
        elif r.method == "POST":
            expected[r.seq] = 200 if r.item_id in state else 201
            state[r.item_id] = item
        elif r.method == "GET":
            expected[r.seq] = 200 if r.item_id in state else 404
        else:
            expected[r.seq] = 200 if state.pop(r.item_id, None) is not None else 404
    result = keyed.apply_requests(
        spark.read.parquet(f"{data_root}/item_table.parquet"), spark.read.parquet(f"{data_root}/item_requests.parquet"), chunk=4096
    )
    got = {r.seq: r.status for r in result.responses.select("seq", "status").collect()}
    assert got == expected
    snap = {r.id: (r.name, r.price, r.category) for r in result.snapshot.collect()}
    assert set(snap) == set(state)
    assert all(snap[k][0] == state[k][0] and snap[k][2] == state[k][2] for k in state)


def test_typed_attribute_round_trip(spark, data_root):
    t = spark.read.parquet(f"{data_root}/item_table.parquet")
    back = items.from_typed_attributes(items.typed_attributes(t))
    base = t.select("id", "name", "price", "category")
    assert back.exceptAll(base).count() == 0 and base.exceptAll(back).count() == 0


def test_unconditional_writes_leave_the_table_of_the_replay(spark, data_root):
    table, requests = (spark.read.parquet(f"{data_root}/{t}.parquet") for t in ("item_table", "item_requests"))
    written, responses = keyed.write_items(table, requests)
    replayed = keyed.apply_requests(table, requests).snapshot
    assert written.exceptAll(replayed).count() == 0 and replayed.exceptAll(written).count() == 0
    assert {tuple(r) for r in responses.select("method", "status").distinct().collect()} == {("POST", 201), ("POST", 500), ("DELETE", 200), ("DELETE", 500)}


def test_daily_stock_follows_arrival_but_keeps_sequence(spark):
    put = lambda price, category: json.dumps({"name": "n", "price": price, "category": category})
    day = timedelta(days=1)
    rows = [
        (5, "POST", "a", put(2, "x"), T0),
        (4, "DELETE", "a", None, T0 + day),  # late: a newer request came first
        (6, "POST", "b", put(1, "x"), T0 + 2 * day),
        (7, "DELETE", "a", None, T0 + 2 * day),
        (8, "DELETE", "b", None, T0 + 4 * day),
    ]
    table = spark.createDataFrame([("c", "n", None, None, T0)], TABLE_SCHEMA)
    got = {(r["day"].day, r["category"], r["items"], r["priced"], r["avg_price"]) for r in items.daily_stock(table, spark.createDataFrame(rows, REQ_SCHEMA)).collect()}
    prices = {1: 2, 2: 2, 3: 1, 4: 1}
    assert got == {(d, None, 1, 0, None) for d in range(1, 6)} | {(d, "x", 1, 1, Decimal(p)) for d, p in prices.items()}


def test_bulk_operations_follow_a_dictionary(spark):
    """Puts, lookups and deletes of many keys at once; all rows are made up."""
    stored = {"1": "one", "2": "two", "01": "other"}
    table = spark.createDataFrame([(k, v, None, None, None) for k, v in stored.items()], "id string, name string, price decimal(18,4), category string, updated_at timestamp")
    puts = [(1, "1", "a"), (2, "3", "b"), (3, "3", "c"), (5, "1", "d"), (4, "1", "e")]
    frame = spark.createDataFrame([(s, k, v, None, None, None) for s, k, v in puts], "seq long, item_id string, name string, price decimal(18,4), category string, received_at timestamp")
    after, outcomes = keyed.put_items(table, frame)
    assert {r.id: r.name for r in after.collect()} == stored | {"1": "d", "3": "c"}
    assert {r.seq: r.status for r in outcomes.collect()} == {1: 200, 2: 201, 3: 200, 4: 200, 5: 200}
    lookups = spark.createDataFrame([(1, "1"), (2, "1"), (3, "001")], "seq long, item_id string")
    assert {r.seq: (r.status, r.name) for r in keyed.get_items(table, lookups).collect()} == {1: (200, "one"), 2: (200, "one"), 3: (404, None)}
    left, outcomes = keyed.delete_items(table, lookups)
    assert {r.id for r in left.collect()} == {"2", "01"}
    assert {r.seq: r.status for r in outcomes.collect()} == {1: 200, 2: 404, 3: 404}


def test_bodies_are_parsed_once(spark, data_root):
    requests = spark.read.parquet(f"{data_root}/item_requests.parquet")
    plan = keyed.parse_requests(requests)._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan
    classified = keyed.classify_requests(keyed.distinct_requests(requests))._jdf.queryExecution().optimizedPlan().toString()
    assert classified.count("parseJson") + classified.count("parse_json") <= 1
