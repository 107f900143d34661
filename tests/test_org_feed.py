"""Landed CSV parsing, inference, lossless CSV files and the ETL path.

The CSV records and values below are made up for the tests.
"""

import csv
import io
import tempfile
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from nimbusql.functions.text import csv_fields
from nimbusql.plans import org_feed
from nimbusql.sources import landed


def test_fields_match_python_csv(spark):
    texts = ['a,"b,c","x""y",,"l1\nl2","cr\r\nlf"', "", ",", '""', "plain", ' sp , "q" ']
    got = [r.f for r in spark.createDataFrame([(t,) for t in texts], "t string").select(csv_fields(F.col("t")).alias("f")).collect()]
    want = [next(csv.reader(io.StringIO(t), strict=False)) if t else [""] for t in texts]
    assert got[:5] == want[:5]
    assert got[5] == [" sp ", ' "q" ']


def test_scan_count_matches_python(spark, data_root):
    pdf = pd.read_parquet(f"{data_root}/org_csv_lines.parquet")
    headers = {r.file_path: len(next(csv.reader([r.text]))) for r in pdf[pdf.line_no == 1].itertuples()}
    good = sum(1 for r in pdf[pdf.line_no > 1].itertuples() if len(next(csv.reader(io.StringIO(r.text)))) == headers[r.file_path])
    assert org_feed.org_csv_scan(spark, data_root).count() == good


def _lines(spark, files):
    rows = [(path, i + 1, text, datetime(2026, 3, n)) for n, (path, lines) in enumerate(files.items(), 1) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, text string, landed_at timestamp")


def test_layouts_bind_by_name(spark):
    lines = _lines(spark, {"x/a.csv": ["a,b", "1,2"], "x/b.csv": ["B,A,c", "3,4,5"]})
    headers = landed.file_headers(lines)
    cols = landed.collect_columns(headers)
    rows = landed.bind_by_name(landed.records(lines, headers), cols).orderBy("file_path").collect()
    assert [(r.a, r.b, r.c) for r in rows] == [("1", "2", None), ("4", "3", "5")]


def test_org_records_round_trip(spark, data_root):
    scanned, back = org_feed.org_records_round_trip(spark, data_root)
    assert scanned.exceptAll(back).count() == 0 and back.exceptAll(scanned).count() == 0


def test_crawl_keeps_vanished_columns(spark, data_root):
    result = org_feed.crawl_feed(spark, data_root)
    kept = [c for c in result.columns if c.kept]
    assert [c.column_name for c in kept] == ["parent id"]
    assert ("parent id", "removed", "string", None) in result.changes
    assert spark.table("org_report.org_feed").count() == org_feed.org_csv_scan(spark, data_root).count()


def test_catalog_read_returns_kept_columns_last(spark, data_root):
    df = org_feed.org_catalog_read(spark, data_root)
    assert df.columns[-2:] == ["dt", "parent_id"] and df.filter("parent_id is not null").isEmpty()


def test_etl_equals_mapped_records(spark, data_root):
    etl = org_feed.org_feed_etl(spark, data_root)
    direct = org_feed.mapped_records(spark, data_root).drop("file_path", "line_no", "landed_at")
    assert etl.exceptAll(direct).count() == 0 and direct.exceptAll(etl).count() == 0


def test_column_profile_matches_pandas(spark, data_root):
    scanned = org_feed.org_csv_scan(spark, data_root).toPandas()
    prof = {r.column_name: r for r in org_feed.org_column_profile(spark, data_root).collect()}
    for col in ("name", "founded", "ceo_rating"):
        s = scanned[col]
        nn = s.dropna()
        r = prof[col]
        assert (r.rows, r.nulls, r.distinct_values) == (len(s), int(s.isna().sum()), nn.nunique())
        assert r.numeric == int(nn.str.fullmatch(r"[+-]?[0-9]+").sum())
        if len(nn):
            assert (r.min_len, r.max_len) == (nn.str.len().min(), nn.str.len().max())


def test_folder_of_csv_files_is_read_by_name(spark, tmp_path):
    first, second = tmp_path / "dt=2026-03-01" / "a b+c.csv", tmp_path / "late.csv"
    first.parent.mkdir()
    first.write_bytes(b'Index,Name,Ceo Rating\r\n007,"x, ""y""\r\nz",4.5\r\n\r\n1,too,many,fields\r\n2,last,n/a')
    second.write_bytes(b" name ,INDEX\nb,-3\n")
    rows = org_feed.read_feed_files(spark, str(tmp_path)).collect()
    got = {(r["file_path"], r["line_no"], r["index"], r["name"], r["ceo_rating"], r["dt"]) for r in rows}
    path = "dt=2026-03-01/a b+c.csv"
    assert got == {(path, 2, 7, 'x, "y"\r\nz', 4.5, "2026-03-01"), (path, 5, 2, "last", None, "2026-03-01"), ("late.csv", 2, -3, "b", None, None)}
    typed = dict(spark.table("org_report.org_feed").dtypes)
    assert typed["name"] == "string" and len(rows) == 3


def test_resent_files_name_their_earliest_original(spark):
    files = {"a": "12", "b": "12", "c": "1", "d": "", "e": "13", "f": "12", "g": "3"}
    rows = [(path, i + 1, text, datetime(2026, 3, 1 + n)) for n, (path, records) in enumerate(files.items()) for i, text in enumerate(["id", *records])]
    lines = spark.createDataFrame([*rows, ("z", 1, "other", datetime(2026, 3, 9))], "file_path string, line_no long, text string, landed_at timestamp")
    got = {tuple(r) for r in org_feed.resent_files(lines).collect()}
    assert got == {("b", "a", 2), ("c", "a", 1), ("d", "a", 0), ("f", "a", 2), ("g", "e", 1)}
