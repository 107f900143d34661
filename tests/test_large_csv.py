"""A CSV file cut anywhere against Python's own reader."""

import csv
import io
import random

import pytest

from nimbusql.sources import large_csv


def _write(path, rows, line_end="\r\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=line_end).writerows(rows)
    path.write_bytes(out.getvalue().encode())
    return list(csv.reader(io.StringIO(out.getvalue(), newline="")))


@pytest.mark.parametrize("block, line_end", [(1 << 27, "\r\n"), (64, "\r\n"), (7, "\n")])
def test_records_equal_pythons(spark, tmp_path, block, line_end):
    rnd = random.Random(block)
    bits = ["a", "é", "\n", "\r", "\r\n", '"', '""', ",", "1", " ", "日本", "\n\n\n"]
    rows = [["id", "first name", "x"]] + [[str(i), "".join(rnd.choice(bits) for _ in range(rnd.randrange(12))), rnd.choice(["", "z"])] for i in range(150)]
    parsed = _write(tmp_path / "one.csv", rows, line_end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        df = large_csv.read_large_csv(spark, str(tmp_path / "one.csv"))
        got = sorted(tuple(r) for r in df.collect())
        assert df.columns == ["record_no", *rows[0]]
        if block < 100:
            assert large_csv._lines(spark, str(tmp_path / "one.csv")).select("block").distinct().count() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i, *(x or None for x in row)) for i, row in enumerate(parsed) if i]


def test_header_alone_and_empty_file(spark, tmp_path):
    (tmp_path / "head.csv").write_text("a,b")
    (tmp_path / "none.csv").write_text("")
    assert large_csv.read_large_csv(spark, str(tmp_path / "head.csv")).columns == ["record_no", "a", "b"]
    assert large_csv.read_large_csv(spark, str(tmp_path / "none.csv")).collect() == []
