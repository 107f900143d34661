"""Alarm and health-state rules against hand-made rows and sequential models."""

import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from nimbusql.operators import health, timeseries
from nimbusql.plans import metrics, probes
from nimbusql.streaming import alarms

T0 = datetime(2026, 3, 1)
SAMPLE_SCHEMA = "namespace string, cluster_name string, service_name string, metric_name string, ts timestamp, value double, received_at timestamp"


def _alarm_rows(spark, minutes_values):
    rows = [("ns", "c", "s", "CPUUtilization", T0 + timedelta(minutes=m, seconds=5), v, T0 + timedelta(minutes=m, seconds=6)) for m, v in minutes_values]
    return metrics.cpu_alarm_rows(spark.createDataFrame(rows, SAMPLE_SCHEMA))


def test_alarm_enters_once(spark):
    out = _alarm_rows(spark, [(0, 75.0), (1, 75.0), (2, 80.0), (3, 74.0)]).filter(F.col("rule") == "scale_out").orderBy("period_start")
    assert [(r.state, r.action) for r in out.collect()] == [("INSUFFICIENT_DATA", None), ("ALARM", 1), ("ALARM", None), ("OK", None)]


def test_gap_breaks_the_run(spark):
    out = _alarm_rows(spark, [(0, 90.0), (2, 90.0)]).filter(F.col("rule") == "scale_out")
    assert {r.state for r in out.collect()} == {"INSUFFICIENT_DATA"}


def test_health_preset_sequence(spark):
    outcomes = [True, True, True, False, True, False, False]
    rows = [(i, "tg-web", "t", T0 + timedelta(seconds=30 * i), 200 if ok else 500, 0.1) for i, ok in enumerate(outcomes)]
    df = spark.createDataFrame(rows, "probe_id bigint, target_group string, target string, ts timestamp, status int, latency_s double")
    got = [r.state for r in probes.health_rows(df).orderBy("probe_id").collect()]
    assert got == ["initial", "initial", "healthy", "healthy", "healthy", "healthy", "unhealthy"]


def test_health_matches_sequential_model(spark, data_root, monkeypatch):
    monkeypatch.setattr(health, "CHUNK_SECONDS", 3 * 3600)
    pdf = pd.read_parquet(f"{data_root}/probe_results.parquet").sort_values(["target_group", "target", "ts", "probe_id"])
    expected = {}
    for (group, _), g in pdf.groupby(["target_group", "target"]):
        rule = health.PRESETS[group]
        state, run_pass, run_fail = "initial", 0, 0
        for r in g.itertuples():
            ok = r.status == 200 and pd.notna(r.latency_s) and r.latency_s <= rule.timeout_s
            run_pass, run_fail = (run_pass + 1, 0) if ok else (0, run_fail + 1)
            if ok and run_pass >= rule.healthy:
                state = "healthy"
            elif not ok and run_fail >= rule.unhealthy:
                state = "unhealthy"
            expected[r.probe_id] = state
    got = {r.probe_id: r.state for r in probes.target_health_eval(spark, data_root).collect()}
    assert got == expected


def test_stream_alarms_equal_batch_over_counted(spark, data_root):
    samples = spark.read.parquet(f"{data_root}/metric_samples.parquet")
    kept = alarms.counted(samples).drop("period_start")
    batch = metrics.cpu_alarm_rows(kept)
    streamed = _run_alarm_stream(spark, samples)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def _run_alarm_stream(spark, samples):
    import tempfile

    root = tempfile.mkdtemp(prefix="alarm-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    ordered = samples.withColumn("m", F.unix_micros("received_at"))
    mid = ordered.approxQuantile("m", [0.5], 0.001)[0]
    for part in (ordered.filter(F.col("m") <= mid), ordered.filter(F.col("m") > mid)):
        part.drop("m").orderBy("received_at").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(samples.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        alarms.start_alarm_stream(spark, stream, out, ckpt).awaitTermination()
    alarms.flush(spark, out)
    return alarms.emitted(spark, out)


def test_sessions_span_hours_and_end_after_five_silent_minutes(spark):
    rng = random.Random(3)
    at, times = 0, {"a": [], "b": []}
    for _ in range(400):
        at += rng.choice([1_000_000, 200_000_000, 300_000_000, 300_000_001, 4_000_000_000])
        times[rng.choice("ab")].append(at)
    expected = set()
    for name, micros in times.items():
        sessions = []
        for m in micros:
            if sessions and m - sessions[-1][-1] <= 300_000_000:
                sessions[-1].append(m)
            else:
                sessions.append([m])
        expected |= {(name, T0 + timedelta(microseconds=s[0]), T0 + timedelta(microseconds=s[-1] + 300_000_000), len(s)) for s in sessions}
    rows = [(name, T0 + timedelta(microseconds=m)) for name, micros in times.items() for m in micros]
    got = metrics.activity_sessions(spark.createDataFrame(rows, "name string, ts timestamp"), ["name"])
    assert {tuple(r) for r in got.collect()} == expected
