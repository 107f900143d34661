"""Jobs over landed organization CSV files (table ``org_csv_lines``).

The crawled location is ``landing/org-feed``; it is registered as the
catalog table ``org_report.org_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from nimbusql.functions.text import parse_text, underscored
from nimbusql.operators import feed_runs
from nimbusql.operators.etl import ORG_MAPPINGS, etl_job, run_mapping_job
from nimbusql.operators.layouts import combine_layouts
from nimbusql.operators.mapping import Mapping, apply_mapping
from nimbusql.session import work_dir
from nimbusql.sources import catalog, clustered, history, landed
from nimbusql.sources.csv_files import read_csv, write_csv
from nimbusql.sources.tables import read_table, table_path

LANDING = "org_csv_lines"
PREFIX = "landing/org-feed"
DATABASE = "org_report"
TABLE = "org_feed"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def scan_records(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Well-formed records bound by header name, as text; crawled names."""
    lines = _lines(spark, root)
    headers = landed.file_headers(lines)
    columns = landed.collect_columns(headers)
    recs = landed.records(lines, headers).filter("well_formed")
    return landed.bind_by_name(recs, columns, keep=("file_path", "line_no", "landed_at")), columns


def org_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Untyped records of every layout, one text column per header name."""
    bound, columns = scan_records(spark, root)
    return bound.select("file_path", "line_no", *[F.col(_quote(c)).alias(underscored(c)) for c in columns])


def org_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column names and inferred types of each header layout."""
    return catalog.infer_layout_schemas(_lines(spark, root))


def org_combine_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Records of compatible layouts read as one typed table per group.

    Groups are separate tables; when there are several, they are stacked by
    column name, with any column typed differently between groups as text.
    """
    lines = _lines(spark, root)
    headers = landed.file_headers(lines)
    columns = landed.collect_columns(headers)
    recs = landed.records(lines, headers).filter("well_formed").withColumn("layout", F.array_join("names", ","))
    groups = combine_layouts(catalog.infer_layout_schemas(lines), columns)
    frames = [g.select(recs) for g in groups]
    out = frames[0]
    for frame in frames[1:]:
        for f in frame.schema.fields:
            if f.name in out.columns and out.schema[f.name].dataType != f.dataType:
                out = out.withColumn(f.name, F.col(f.name).cast("string"))
                frame = frame.withColumn(f.name, F.col(f.name).cast("string"))
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def _known_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_columns")


def crawl_feed(spark: SparkSession, root: str) -> catalog.Crawl:
    """Crawl the landed feed and register ``org_report.org_feed``."""
    return catalog.crawl(
        spark,
        read_table(spark, root, LANDING),
        location=table_path(root, LANDING),
        prefix=PREFIX,
        database=DATABASE,
        table=TABLE,
        catalog=_known_catalog(spark, root),
    )


def org_feed_crawl(spark: SparkSession, root: str) -> DataFrame:
    """The registered table's columns: position, name and type."""
    return crawl_feed(spark, root).columns_frame(spark)


def org_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed and retyped columns of a fresh crawl against the catalog."""
    return crawl_feed(spark, root).changes_frame(spark)


def org_catalog_read(spark: SparkSession, root: str) -> DataFrame:
    """Read the crawled table by name with the catalog's types.

    Columns kept in the catalog after vanishing from the data hold only
    nulls and stand last.
    """
    result = crawl_feed(spark, root)
    return catalog.with_underscored_names(catalog.read_catalog_table(spark, result.database, result.table))


def org_catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """How the feed's columns changed with every day's new files; the catalog after each crawl is written too."""
    folder = work_dir(spark, "org-catalog-history")
    history.summarize_files(_lines(spark, root).filter(F.col("file_path").startswith(f"{PREFIX}/")), f"{folder}/summaries")
    known = _known_catalog(spark, root).filter((F.col("database") == DATABASE) & (F.col("table_name") == TABLE))
    history.schema_history(spark.read.parquet(f"{folder}/summaries"), known).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    history.catalog_versions(known, changes).write.parquet(f"{folder}/catalog")
    history.log_removed(changes, f"{DATABASE}.{TABLE}")
    return changes


def org_feed_nightly(spark: SparkSession, root: str) -> DataFrame:
    """The whole feed run once for every day with new files; one row per run."""
    lines = _lines(spark, root).filter(F.col("file_path").startswith(f"{PREFIX}/"))
    known = _known_catalog(spark, root).filter((F.col("database") == DATABASE) & (F.col("table_name") == TABLE))
    return feed_runs.run_feed(spark, lines, known, ORG_MAPPINGS, work_dir(spark, "org-feed-nightly"))


FILE_COLUMNS = ("index", "organization id", "name", "website", "country", "description", "founded", "industry", "number of employees", "ceo rating", "dt")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl a folder of CSV files, register it as the feed's table and read its records by name.

    ``index`` and ``ceo_rating`` are numbers, null where the field holds none;
    columns that no file has are null.
    """
    result = catalog.crawl_files(spark, folder, DATABASE, TABLE)
    df = catalog.read_catalog_text(spark, result.database, result.table)
    rating = F.when(F.col("ceo rating").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.col("ceo rating").try_cast("double"))
    typed = {"index": parse_text(F.col("index"), "bigint", trim=False), "ceo rating": F.when(F.abs(rating) < float("inf"), rating)}
    df = df.withColumns({c: F.lit(None).cast("string") for c in FILE_COLUMNS if c not in df.columns})
    return df.select("file_path", "line_no", *(typed.get(c, F.col(_quote(c))).alias(underscored(c)) for c in FILE_COLUMNS))


ETL_COLUMNS = [m.target for m in ORG_MAPPINGS]


def etl_schema() -> StructType:
    types = {"long": LongType(), "string": StringType()}
    return StructType([StructField(m.target, types[m.target_type]) for m in ORG_MAPPINGS])


def read_etl_output(spark: SparkSession, target: str, recursive: bool = False, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Read mapped organizations written as CSV, with output column names."""
    opts = {"recursiveFileLookup": "true"} if recursive else {}
    return catalog.with_underscored_names(read_csv(spark, target, etl_schema(), partition_by=partition_by, **opts))


def org_feed_etl(spark: SparkSession, root: str) -> DataFrame:
    """Crawl, read by catalog name, map, write CSV and read the result back."""
    crawl_feed(spark, root)
    target = work_dir(spark, "org-feed-etl")
    etl_job(spark, DATABASE, TABLE, ORG_MAPPINGS, target)
    return read_etl_output(spark, target)


def org_apply_mapping(spark: SparkSession, root: str) -> DataFrame:
    """A renaming and casting mapping over the untyped records."""
    bound, _ = scan_records(spark, root)
    mappings = [
        Mapping("index", "org_index", "bigint"),
        Mapping("organization id", "org_id", "string"),
        Mapping("name", "name", "string"),
        Mapping("founded", "founded_year", "int"),
        Mapping("number of employees", "employees", "bigint"),
        Mapping("ceo rating", "ceo_rating", "double"),
        Mapping("website", "site", "string"),
    ]
    return apply_mapping(bound, mappings)


def mapped_records(spark: SparkSession, root: str) -> DataFrame:
    """The ETL mapping over records, keeping each record's file and line."""
    bound, _ = scan_records(spark, root)
    typed = [parse_text(F.col(_quote(m.source)), m.target_type, trim=False).alias(underscored(m.target)) if m.source in bound.columns else F.lit(None).cast(m.target_type).alias(underscored(m.target)) for m in ORG_MAPPINGS]
    return bound.select("file_path", "line_no", "landed_at", *typed)


def org_records_round_trip(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The scanned records and the same records after a CSV write and read."""
    scanned = org_csv_scan(spark, root)
    target = work_dir(spark, "org-records-csv")
    write_csv(scanned, target, mode="overwrite")
    return scanned, read_csv(spark, target, scanned.schema)


def org_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Log records written as headered CSV and read back with their schema."""
    org_records_round_trip(spark, root)
    logs = read_table(spark, root, "log_events")
    target = work_dir(spark, "log-events-csv")
    write_csv(logs, target, mode="overwrite")
    return read_csv(spark, target, logs.schema)


def org_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """Mapped organizations written with one folder per industry, read back."""
    crawl_feed(spark, root)
    target = work_dir(spark, "org-by-industry")
    run_mapping_job(
        spark, catalog.read_catalog_text(spark, DATABASE, TABLE), ORG_MAPPINGS, target, partition_keys=["industry"]
    )
    return read_etl_output(spark, target, partition_by=("industry",)).select(*[underscored(c) for c in ETL_COLUMNS])


def org_clustered_export(spark: SparkSession, root: str) -> DataFrame:
    """Mapped organizations in files that each span few founding years and few numbers of employees, read back."""
    crawl_feed(spark, root)
    mapped = apply_mapping(catalog.read_catalog_text(spark, DATABASE, TABLE), ORG_MAPPINGS, trim=False)
    target = work_dir(spark, "org-clustered")
    clustered.write_clustered(mapped, target, "founded", "number of employees")
    return catalog.with_underscored_names(clustered.read_clustered(spark, target, etl_schema()))


def org_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose field count differs from their file's header.

    The quarantined records are also written as Parquet beside a fresh
    target folder.
    """
    recs = landed.records(_lines(spark, root))
    bad = recs.filter(~F.col("well_formed")).select(
        "file_path", "line_no", F.col("expected").cast("int"), F.col("found").cast("int"), "text"
    )
    quarantine = work_dir(spark, "org-quarantine")
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def org_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with its layout, record counts, size and partition."""
    lines = _lines(spark, root)
    recs = landed.records(lines)
    sizes = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("text") + 2).cast("bigint").alias("bytes"),
        F.sum(F.when(F.col("line_no") > 1, 1).otherwise(0)).cast("bigint").alias("records"),
    )
    bad = recs.groupBy("file_path").agg(F.sum(F.when(~F.col("well_formed"), 1).otherwise(0)).cast("bigint").alias("bad_records"))
    headers = landed.file_headers(lines).select("file_path", "dt", "landed_at", "header")
    return (
        headers.join(sizes, "file_path", "left")
        .join(bad, "file_path", "left")
        .select(
            "file_path", "dt", "landed_at", "header",
            F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
            "bytes",
        )
    )


def org_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current record per organization id: latest landing wins."""
    rows = mapped_records(spark, root).filter(F.col("organization_id").isNotNull())
    cols = [underscored(c) for c in ETL_COLUMNS if c != "organization id"]
    latest = rows.groupBy("organization_id").agg(
        F.max_by(F.struct(*cols, "landed_at"), F.struct("landed_at", "file_path", "line_no")).alias("r"),
        F.count(F.lit(1)).alias("copies"),
    )
    return latest.select("organization_id", *[F.col(f"r.{c}").alias(c) for c in cols], F.col("r.landed_at").alias("landed_at"), "copies")


def org_distinct_ids_approx(spark: SparkSession, root: str) -> DataFrame:
    """Records and an estimate of distinct organization ids per industry."""
    rows = mapped_records(spark, root)
    return rows.groupBy("industry").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("organization_id", 0.01).alias("approx_ids"),
    )


def org_industry_country_cube(spark: SparkSession, root: str) -> DataFrame:
    """Employee totals for every grouping set of industry and country."""
    rows = mapped_records(spark, root)
    return rows.cube("industry", "country").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("orgs"),
        F.sum("number_of_employees").alias("employees"),
        F.min("founded").alias("founded_min"),
    ).select("industry", "country", "level", "orgs", "employees", "founded_min")


def org_employee_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of employees per industry."""
    rows = mapped_records(spark, root).filter(F.col("number_of_employees").isNotNull())
    pct = F.percentile_approx("number_of_employees", [0.5, 0.9], 10_000)
    return rows.groupBy("industry").agg(F.count(F.lit(1)).alias("n"), pct.alias("p")).select(
        "industry", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90")
    )


def org_resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose every data record repeats those of an earlier same-header file."""
    return resent_files(_lines(spark, root))


def resent_files(lines: DataFrame) -> DataFrame:
    """Each repeating file with the earliest file that holds all of its records.

    Candidates are found through each file's rarest record, and of files with
    equal records only the earliest can be an original; so copies aren't
    paired with one another. Each candidate is then checked exactly. A file
    without data records repeats any earlier one with its header.
    """
    headers = landed.file_headers(lines).select("file_path", "landed_at", "header")
    data = lines.filter(F.col("line_no") > 1).select("file_path", F.sha2("text", 256).alias("h"))
    counts = data.groupBy("file_path").agg(F.count(F.lit(1)).alias("records"))
    sets = data.distinct().join(headers, "file_path")
    freq = sets.groupBy("header", "h").agg(F.count(F.lit(1)).alias("files"))
    sizes = sets.groupBy("file_path").agg(F.count(F.lit(1)).alias("distinct_records"))
    anchors = (
        sets.join(freq, ["header", "h"])
        .groupBy("file_path", "header", "landed_at")
        .agg(F.min_by("h", F.struct("files", "h")).alias("h"))
    )
    digest = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("h")).alias("x"), F.sum(F.crc32(F.col("h").cast("binary"))).alias("y")]
    contents = sets.groupBy("file_path", "header", "landed_at").agg(*digest)
    originals = contents.groupBy("header", "n", "x", "y").agg(F.min_by("file_path", F.struct("landed_at", "file_path")).alias("file_path"))
    others = sets.join(originals.select("file_path"), "file_path", "left_semi").select("header", "h", F.col("file_path").alias("original_path"), F.col("landed_at").alias("original_landed"))
    earlier = (F.col("original_landed") < F.col("landed_at")) | (
        (F.col("original_landed") == F.col("landed_at")) & (F.col("original_path") < F.col("file_path"))
    )
    candidates = anchors.join(others, ["header", "h"]).filter(earlier).select("file_path", "original_path", "original_landed")
    shared = (
        data.distinct()
        .join(candidates, "file_path")
        .join(sets.select(F.col("file_path").alias("original_path"), "h"), ["original_path", "h"], "left_semi")
        .groupBy("file_path", "original_path", "original_landed")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    repeats = shared.join(sizes, "file_path").filter(F.col("shared") == F.col("distinct_records"))
    first = repeats.groupBy("file_path").agg(F.min_by("original_path", F.struct("original_landed", "original_path")).alias("original_path"))
    repeating = first.join(counts, "file_path").select("file_path", "original_path", F.col("records").cast("bigint"))
    earliest = headers.groupBy("header").agg(F.min_by("file_path", F.struct("landed_at", "file_path")).alias("original_path"))
    empty = headers.join(counts, "file_path", "left_anti").join(earliest, "header").filter("file_path <> original_path")
    return repeating.unionByName(empty.select("file_path", "original_path", F.lit(0).cast("bigint").alias("records")))


def org_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fill, distinct values and lengths of every scanned column.

    Columns are unpivoted to (column, value) rows and profiled in one
    grouped aggregation; the exact distinct count deduplicates map-side.
    """
    scanned = org_csv_scan(spark, root)
    columns = [c for c in scanned.columns if c not in ("file_path", "line_no")]
    long = scanned.unpivot([], columns, "column_name", "value")
    value = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(value.isNull(), 1)).alias("nulls"),
        F.countDistinct(value).alias("distinct_values"),
        F.min(F.length(value)).cast("int").alias("min_len"),
        F.max(F.length(value)).cast("int").alias("max_len"),
        F.count(F.when(value.rlike(r"^[+-]?[0-9]+$"), 1)).alias("numeric"),
    )
