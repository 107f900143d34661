"""Alarms and the errors near them, batch by batch, against a pass over all pairs."""

import random
from datetime import datetime, timedelta

import pytest

from nimbusql.plans import metrics
from nimbusql.streaming import alarm_errors, alarms

T0 = datetime(2026, 3, 1, 23, 30)
SAMPLES = "metric_name string, namespace string, cluster_name string, service_name string, ts timestamp, received_at timestamp, value double"
EVENTS = "event_id long, ts timestamp, ingested_at timestamp, message string"


def _inputs():
    rnd = random.Random(3)
    at = lambda s: T0 + timedelta(seconds=s)
    samples, events = [], []
    for service in "ab":
        for s in range(0, 7200, 60):
            value = rnd.choice([10.0, 10.0, 90.0, 90.0, 50.0])
            samples += [("CPUUtilization", "n", "c", service, at(s), at(s + rnd.choice([1, 200, 590, 659, 660, 900])), value) for _ in range(2)]
    for i in range(150):
        s = rnd.choice([rnd.randrange(7500), 60 * rnd.randrange(125)])
        event = (i // 2 * 2 if i % 10 == 1 else i, at(s), at(s + rnd.choice([0, 30, 599, 600, 4000])), rnd.choice(["ERROR made up", "ERROR", "INFO ERROR", None]))
        events.append(event)
    events = list({e[0]: e for e in events}.values())
    return sorted(samples, key=lambda r: r[5]), sorted(events + events[::7], key=lambda r: r[2])


@pytest.mark.parametrize("cuts", [[(480, 999)], [(0, 60), (200, 60), (201, 100), (480, 999)], [(300, 0), (480, 90), (480, 999)]])
def test_alarms_get_the_errors_near_them(spark, tmp_path, cuts):
    samples, events = _inputs()
    out, lo = str(tmp_path), (0, 0)
    for n, hi in enumerate(cuts):
        parts = spark.createDataFrame(samples[lo[0] : hi[0]], SAMPLES), spark.createDataFrame(events[lo[1] : hi[1]], EVENTS)
        for _ in range(1 + n % 2):  # every other batch runs twice
            alarm_errors.apply_batch(spark, alarm_errors.combined(*parts), n, out)
        lo = hi
    alarm_errors.flush(spark, out)

    counted = alarms.counted(spark.createDataFrame(samples, SAMPLES))
    entries = [(r.service_name, r.rule, r.period_start + timedelta(minutes=1)) for r in metrics.cpu_alarm_rows(counted).filter("action is not null").collect()]
    errors = {(e[1], e[0]) for e in events if (e[3] or "").startswith("ERROR") and e[2] - e[1] < timedelta(minutes=10)}
    want = []
    for service, rule, at in entries:
        near = sorted(e for e in errors if abs(e[0] - at) <= timedelta(minutes=5))
        want.append((service, rule, at, len(near), near[0][1] if near else None))
    assert len(want) > 10 and any(w[3] for w in want)
    got = [(r.service_name, r.rule, r.alarm_at, r.errors, r.first_event_id) for r in alarm_errors.linked(spark, out).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
