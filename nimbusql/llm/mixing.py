"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. The words of each source are summed per range
of hash values; the range in which a source's budget runs out is split again,
and only its documents are summed anew, until it holds a single hash. What
remains is one threshold per source, and the mix is a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.session import work_dir
from nimbusql.sources.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that each pass settles, and the number of passes.
STEP_BITS, STEPS = 12, 4


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of each source: ``source, source_size, target``.

    Sources, ordered by code point with null last, get ``weights`` in turn and
    divide ``share`` times the total size by them. A target stops at ``most``
    times its source's size; the others divide what it leaves by their weights.
    One row per source is all that is sorted here.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    cap = most * F.col("source_size")
    # Sources reach their caps in the order of cap / weight: the level at which
    # the rest share what is left rises with every source that stops.
    rising = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = per_source.withColumn("weight", weight).withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= cap)
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("capped"), cap).otherwise(F.least(cap, shared * F.col("weight"))).alias("target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """The hash below which each source's documents are taken once more than the rest.

    ``sizes`` has ``source, size, hash``. Adds to ``targets`` the columns
    ``rounds`` (times every document is taken) and ``threshold`` (hash values,
    shifted to start at 0, below it are taken once more). Each pass writes its
    few rows to ``folder``, which must be new and shared.
    """
    size = F.greatest(F.col("source_size"), F.lit(1))
    state = targets.withColumn("rounds", F.floor(F.col("target") / size)).select(
        "*", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("threshold")
    )
    for step in range(1, STEPS + 1):
        width = STEP_BITS * (STEPS - step)
        known = state.select(F.col("source").alias("of"), F.col("threshold"))
        inside = sizes.join(known, F.col("source").eqNullSafe(F.col("of")))
        if step > 1:
            inside = inside.filter(F.shiftright("hash", width + STEP_BITS) == F.shiftright("threshold", width + STEP_BITS))
        histogram = inside.groupBy("of", F.shiftright("hash", width).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        sums = histogram.withColumn("upto", upto).join(state.select(F.col("source").alias("for"), "left"), F.col("of").eqNullSafe(F.col("for")))
        # The last step takes its boundary bucket if that ends nearer to the budget.
        fits = F.col("upto") - (F.col("words") / 2 if step == STEPS else 0) <= F.col("left")
        taken = sums.groupBy("of").agg(
            F.coalesce(F.sum(F.when(fits, F.col("words"))), F.lit(0)).alias("words"),
            F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket") + 1).alias("bucket"),
        )
        state = state.join(taken, F.col("source").eqNullSafe(F.col("of")), "left").select(
            *targets.columns,
            "rounds",
            (F.col("left") - F.coalesce("words", F.lit(0))).alias("left"),
            F.coalesce(F.shiftleft("bucket", width), F.col("threshold")).alias("threshold"),
        )
        state.write.parquet(f"{folder}/pass-{step}")
        state = sizes.sparkSession.read.parquet(f"{folder}/pass-{step}")
    return state.drop("left")


def hash_of(doc_id: Column, seed: int) -> Column:
    """The document's place between 0 and 2 ** (STEP_BITS * STEPS)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - STEP_BITS * STEPS)


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source, ``of``, with its ``target`` and what :func:`times_taken` needs."""
    spark, path = sizes.sparkSession, work_dir(sizes.sparkSession, "mix")
    source_targets(sizes, weights, share, most).write.parquet(f"{path}/targets")
    return hash_thresholds(sizes, spark.read.parquet(f"{path}/targets"), path).withColumnRenamed("source", "of")


def times_taken(hash_value: Column) -> Column:
    """How often a mix takes a document, beside the plan's row for its source."""
    return F.col("rounds") + (hash_value < F.col("threshold")).cast("long")


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, hash`` of every document, written once for the passes over them."""
    path = f"{work_dir(docs.sparkSession, 'sizes')}/sizes"
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), hash_of(F.col("doc_id"), seed).alias("hash")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mix_sources(docs: DataFrame, seed: int = 0, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How much the mix takes of each document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words, ``taken`` the words that the mix holds of the
    document, repeats counted. Choices depend on ``seed`` and ``doc_id`` only.
    A null source is a source of its own; null and empty texts have size 0.
    Rows that share a ``doc_id`` are taken together.
    """
    sizes = document_sizes(docs, seed)
    plan = plan_mix(sizes, weights, share, most)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times_taken(F.col("hash"))).alias("taken")
    )


def take_mix(docs: DataFrame, seed: int = 0, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    plan = plan_mix(document_sizes(docs, seed), weights, share, most)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    mixed = rows.join(plan, F.col("row.source").eqNullSafe(F.col("of"))).withColumn("times", times_taken(hash_of(F.col("row.doc_id"), seed)).cast("int"))
    return mixed.filter("times > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken when sources weigh 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, root, "documents"))
