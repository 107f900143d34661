"""Values that must survive parsing, casting, comparing and writing without loss."""

import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nimbusql.functions.items import with_body_checks
from nimbusql.functions.text import csv_fields
from nimbusql.operators import timeseries
from nimbusql.plans.metrics import activity_sessions
from nimbusql.sources import fs, landed

START = datetime(2026, 3, 1)
LINES = "file_path string, line_no bigint, text string, landed_at timestamp"


def _file(path, *texts, first=1):
    return [(path, first + i, text, START) for i, text in enumerate(texts)]


def test_field_with_very_many_quotes(spark):
    field = '"' + '""' * 50_000 + '"'
    fields = spark.range(1).select(csv_fields(F.concat(F.lit("a,"), F.lit(field), F.lit(",b"))).alias("f")).first()["f"]
    assert fields == ["a", '"' * 50_000, "b"]


def test_colliding_header_names_raise(spark):
    headers = landed.file_headers(spark.createDataFrame(_file("x/a.csv", "Name,name,b"), LINES))
    with pytest.raises(ValueError, match="twice"):
        landed.collect_columns(headers)


def test_request_bodies_are_one_object_with_an_exact_price(spark):
    # Made-up request bodies, some deliberately broken.
    body = '{"name": "n", "category": "c", "price": %s}'
    cases = {
        body % "1": None,
        body % "1" + " x": "bad_json",
        body % "1" + body % "2": "bad_json",
        body % "1" + "," + body % "2": "bad_json",
        "[1]": "bad_json",
        body % '"1.00000000000000000000000000000001"': "bad_number",
        body % '"1.50000000000000000000000000000000"': None,
        body % "1.23456": "bad_number",
        body % '"1.5e2"': None,
    }
    got = with_body_checks(spark.createDataFrame([(b,) for b in cases], "body string"))
    assert {r["body"]: r["body_error"] for r in got.collect()} == cases


def test_alarms_compare_exactly_at_any_size(spark):
    values = {"huge": 1e15, "just below": 74.99996, "at": 75.0, "endless": float("inf")}
    rows = [(name, START, value) for name, value in values.items()]
    periods = timeseries.period_aggregates(spark.createDataFrame(rows, "s string, ts timestamp, value double"), ["s"], "ts", "value", 60)
    rule = timeseries.AlarmRule("high", ">=", 75.0, 1, 1)
    states = {r["s"]: r["state"] for r in timeseries.threshold_alarms(periods, ["s"], 60, [rule]).collect()}
    assert states == {"huge": "ALARM", "just below": "OK", "at": "ALARM", "endless": "ALARM"}


def test_sessions_split_just_beyond_the_gap(spark):
    rows = [("at", START), ("at", START + timedelta(seconds=300)), ("over", START), ("over", START + timedelta(seconds=300, microseconds=1))]
    sessions = activity_sessions(spark.createDataFrame(rows, "s string, ts timestamp"), ["s"])
    assert {r["s"]: r["count"] for r in sessions.groupBy("s").count().collect()} == {"at": 1, "over": 2}


def test_short_prices_and_odd_bodies_are_judged_like_all_others(spark):
    """Prices at the edge of what is plainly exact, and bodies without all fields; all are made up."""
    item = '{"name": "n", "category": "c", "price": "%s"}'
    cases = {item % p: (Decimal(v), None) for p, v in (("99999999999999.9999", "99999999999999.9999"), ("-0.5", "-0.5"), ("0007", "7"), ("1.50000", "1.5"), ("+2", "2"))}
    cases |= {item % p: (None, "bad_number") for p in ("100000000000000", "0.00001", "-")}
    cases |= {"{}": (None, "missing_field"), "[]": (None, "bad_json"), "1": (None, "bad_json"), "null": (None, "bad_json")}
    got = with_body_checks(spark.createDataFrame([(b,) for b in cases], "body string"))
    assert {r.body: (r.body_price, r.body_error) for r in got.collect()} == cases
