"""Outages of target groups against a second-by-second count of targets that are up."""

import random
from datetime import datetime, timedelta

from nimbusql.plans import probes

PROBES = "probe_id long, target_group string, target string, ts timestamp, status int, latency_s double"
T0 = datetime(2026, 3, 1, 23, 50)


def _rows():
    rnd, rows = random.Random(5), []
    for group, targets in (("tg-web", "ab"), ("tg-app", "cde"), ("never-up", "f"), ("one-probe", "g")):
        for target in targets:
            at, status = rnd.randrange(40), 200
            for _ in range(60 if group != "one-probe" else 1):
                status = rnd.choice([status] * 4 + [200, 500, None]) if group != "never-up" else 500
                rows.append((group, target, at, status, rnd.choice([0.1, 0.1, 0.1, None])))
                at += rnd.choice([0, 30, 30, 30, 30, 60, 61, 300])
    return [(i, *r) for i, r in enumerate(rows)]


def test_outages_are_the_seconds_without_a_healthy_target(spark):
    rows = _rows()
    frame = spark.createDataFrame([(i, g, t, T0 + timedelta(seconds=at), s, l) for i, g, t, at, s, l in rows], PROBES)
    states = {r.probe_id: r.state for r in probes.health_rows(frame).collect()}
    want = []
    for group in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == group]
        first, last, up = min(r[3] for r in own), max(r[3] for r in own), set()
        for target in {r[2] for r in own}:
            line = sorted((r for r in own if r[2] == target), key=lambda r: (r[3], r[0]))
            for row, after in zip(line, [*(r[3] for r in line[1:]), 10**9], strict=True):
                if states[row[0]] == "healthy":
                    up |= set(range(row[3], min(after, row[3] + 60)))
        start = None
        for second in range(first, last + 62):
            if second not in up and start is None:
                start = second
            if start is not None and (second in up or second == last + 61):
                end = second if second in up else None
                if start <= last:
                    probed = {r[2] for r in own if start <= r[3] and (end is None or r[3] < end)}
                    want.append((group, start, end, len(probed)))
                start = None
    seconds = lambda ts: None if ts is None else int((ts - T0).total_seconds())
    got = [(r.target_group, seconds(r.started_at), seconds(r.ended_at), r.probed_targets) for r in probes.group_outages(frame).collect()]
    assert len(want) > 8 and sorted(got, key=str) == sorted(want, key=str)
    assert probes.group_outages(frame.limit(0)).count() == 0
