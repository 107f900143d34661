"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from nimbusql.plans import items, logs, resources

CASES = [
    (resources.resource_owner_summary, resources.OWNER_SUMMARY_SQL),
    (resources.resource_tag_inventory, resources.TAG_INVENTORY_SQL),
    (resources.subnet_zone_enumerate, resources.ZONE_ENUMERATE_SQL),
    (logs.log_ingest_lag, logs.INGEST_LAG_SQL),
    (items.item_hot_keys_top, items.HOT_KEYS_SQL),
]
TABLES = ["resources", "subnet_plans", "log_events", "item_requests"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, data_root).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9))
