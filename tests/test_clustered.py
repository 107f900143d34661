"""How much of a clustered table a filter on either column has to open."""

import random

import pytest
from pyspark.sql import functions as F

from nimbusql.sources import clustered

SCHEMA = "id long, `a b` long, c long, t string"


def _values(kind, rnd):
    if kind == "heavy":
        return lambda: (rnd.choice([5, 5, 5, 7, None, rnd.randrange(20)]), rnd.choice([1, 1, rnd.randrange(1000)]))
    if kind == "tied":
        return lambda: (x := rnd.randrange(300), 2 * x)
    return lambda: (rnd.randrange(40), None)


@pytest.mark.parametrize("kind", ["heavy", "tied", "empty column"])
def test_a_value_opens_few_other_rows(spark, tmp_path, kind):
    draw = _values(kind, random.Random(8))
    rows = [(i, *draw(), "\\N" if i % 5 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    clustered.write_clustered(df, str(tmp_path), "a b", "c")
    back = clustered.read_clustered(spark, str(tmp_path), df.schema)
    got = back.collect()
    assert sorted(tuple(r)[:4] for r in got) == rows and len({r.file for r in got}) <= 1000
    for at in (1, 2):
        spans = {}
        for r in got:
            if r[at] is not None:
                low, high = spans.get(r.file, (r[at], r[at]))
                spans[r.file] = (min(low, r[at]), max(high, r[at]))
        for value in {r[at] for r in rows} - {None}:
            opened = {f for f, (low, high) in spans.items() if low <= value <= high}
            assert sum(r.file in opened and r[at] != value for r in got) <= len(rows) / 4
    part = clustered.read_clustered(spark, str(tmp_path), df.schema, 1, 7)
    assert part.filter(F.col("a b") == 7).count() == sum(r[1] == 7 for r in rows) and part.count() < len(rows)


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], SCHEMA)
    clustered.write_clustered(df, str(tmp_path), "a b", "c")
    assert clustered.read_clustered(spark, str(tmp_path), df.schema).count() == 0
