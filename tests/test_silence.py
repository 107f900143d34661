"""Silences found batch by batch against a pass over all probes at once."""

import random
from datetime import datetime, timedelta

import pytest

from nimbusql.operators import health
from nimbusql.streaming import silence

PROBES = "probe_id long, target_group string, target string, ts timestamp, status int, latency_s double"


@pytest.mark.parametrize("cuts", [[], [10, 11, 60, 200]])
def test_each_silence_is_reported_once(spark, tmp_path, cuts):
    rnd, start, rows = random.Random(7), datetime(2026, 3, 1, 23, 50), []
    for target in "abcd":
        at = 0
        for _ in range(70 if target != "d" else 2):
            at += rnd.choice([30] * 8 + [60, 61, 400])
            rows.append((target, start + timedelta(seconds=at), rnd.choice([200, 200, 500, None]), rnd.choice([0.1, None, 9.0, 0.2])))
    rows = [(i, "tg-web", *r) for i, r in enumerate(sorted(rows, key=lambda r: r[1]))]
    out = str(tmp_path)
    for n, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, None], strict=True)):
        for _ in range(1 + n % 2):  # every other batch runs twice
            silence.apply_batch(spark, spark.createDataFrame(rows[lo:hi], PROBES), n, out)
    states = {r.probe_id: r.state for r in health.health_states(spark.createDataFrame(rows, PROBES)).collect()}
    latest, want = rows[-1][3], []
    for target in "abcd":
        own = [r for r in rows if r[2] == target]
        for row, after in zip(own, [*(r[3] for r in own[1:]), latest], strict=True):
            if after - row[3] > timedelta(seconds=60):
                want.append(("tg-web", target, row[3], states[row[0]]))
    assert len(want) > 10
    assert sorted(tuple(r) for r in silence.reported(spark, out).collect()) == sorted(want)
