"""From raw documents to token pieces: clean, deduplicate, redact, mix, encode.

``STAGES`` lists the steps in order. Each takes the documents that the one
before it left, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusql.llm import mixing, pieces, quality, secrets, similar_texts
from nimbusql.session import work_dir
from nimbusql.sources.tables import read_table


def _resized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much."""
    cleaned = quality.clean_lines(docs).filter("kept")
    return _resized(cleaned.select(*(F.col(c if c in ("doc_id", "text") else f"row.`{c}`") for c in docs.columns)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near-copies.

    Rows are numbered first, so that repeated or missing ids neither keep a
    copy nor lose a text.
    """
    path = f"{work_dir(spark, 'numbered')}/rows"
    docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).write.parquet(path)
    numbered = spark.read.parquet(path)
    first = similar_texts.similar_texts(numbered.select("doc_id", "row.text")).filter("doc_id = class_id").select("doc_id")
    return numbered.join(first, "doc_id", "left_semi").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by the name of their kind; every document stays."""
    return _resized(secrets.redact_secrets(docs, f"{work_dir(spark, 'secrets')}/ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents up to its target, some of them twice."""
    return mixing.take_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts into subword pieces; a text that was taken twice gets two sets of them."""
    return pieces.encode(docs, pieces.model_bytes(), copy=F.monotonically_increasing_id())


STAGES = [
    ("clean lines", keep_good_texts),
    ("near-copies", keep_one_of_each),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, writing what each leaves to the shared work folder."""
    docs, path = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
