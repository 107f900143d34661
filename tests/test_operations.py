"""Interval overlap join and scaling decisions on hand-made rows."""

import random
from datetime import datetime, timedelta

from nimbusql.plans import operations

T0 = datetime(2026, 3, 1)


def test_overlap_join_matches_brute_force(spark):
    random.seed(7)

    def intervals(n):
        out = []
        for i in range(n):
            start = T0 + timedelta(minutes=random.randint(0, 600))
            out.append((i, start, start + timedelta(minutes=random.randint(1, 240))))
        return out

    left, right = intervals(40), intervals(40)
    l = spark.createDataFrame(left, "a int, ls timestamp, le timestamp")
    r = spark.createDataFrame(right, "b int, rs timestamp, re timestamp")
    got = sorted((x.a, x.b) for x in operations.overlapping(l, "ls", "le", r, "rs", "re").collect())
    want = sorted((a, b) for a, ls, le in left for b, rs, re in right if ls < re and rs < le)
    assert got == want


def test_scaling_respects_bounds_and_cooldown(spark):
    rows = [("n", "c", "s", T0 + timedelta(seconds=s), "scale_out", 1) for s in (0, 30, 120, 240, 360, 480)]
    alarms = spark.createDataFrame(rows, "namespace string, cluster_name string, service_name string, period_start timestamp, rule string, action int")
    got = [(r.reason, r.capacity_after) for r in operations.scaling_decisions_from(alarms).orderBy("decided_at").collect()]
    assert got == [("applied", 2), ("cooldown", 2), ("applied", 3), ("applied", 4), ("at_bound", 4), ("at_bound", 4)]


def test_daily_report_has_every_day_once(spark):
    day = timedelta(days=1)
    requests = [(1, "GET", "a", None, T0), (1, "GET", "a", None, T0), (2, "PUT", "a", None, T0 + day)]
    samples = [("n", "MemoryUtilization", "c", "s", T0 + 3 * day, 5.0)]
    probe_rows = [(i, "tg-web", "t", T0 + timedelta(seconds=30 * i), 500, 0.1) for i in range(9)]
    events = [(1, T0, "ERROR made up"), (1, T0, "ERROR made up"), (2, T0, None)]
    report = operations.daily_report(
        spark.createDataFrame(requests, "seq long, method string, item_id string, body string, received_at timestamp"),
        spark.createDataFrame(samples, "namespace string, metric_name string, cluster_name string, service_name string, ts timestamp, value double"),
        spark.createDataFrame(probe_rows, "probe_id long, target_group string, target string, ts timestamp, status int, latency_s double"),
        spark.createDataFrame(events, "event_id long, ts timestamp, message string"),
    )
    assert sorted((r["day"].day, *r[1:]) for r in report.collect()) == [(1, 1, 0, 0, 0, 1, 1, 2, 1), (2, 1, 1, 0, 0, 0, 0, 0, 0), (4, 0, 0, 0, 0, 0, 0, 0, 0)]
