"""Join texts that share most of their word runs, found by MinHash bands.

A text is the set of its runs of five words. Its MinHash signature is cut into
bands of equal length, each hashed into one key, and texts with an equal key
meet. The length is the longest with which a pair at the wanted similarity
meets in some band with the target probability. Texts that meet are then
compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusql.llm import text_arrays as ta
from nimbusql.llm.components import components
from nimbusql.session import work_dir
from nimbusql.sources.tables import read_table

RUN, SIMILARITY, RECALL = 5, 0.8, 0.999
TREES, LABEL = 20, 8
#: Most texts and word runs of a block, on average. Blocks of one group are compared pairwise.
BLOCK_TEXTS, BLOCK_RUNS = 512, 400_000


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, label: int = LABEL) -> int:
    """The longest prefix with which a pair of this similarity meets often enough; 1 at least."""
    length = label
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def word_sets(texts: pa.Array, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word runs, and its bounds among them."""
    data, offsets = ta.utf8(texts)
    starts, ends, bounds = ta.words(data, offsets)
    return ta.word_runs(ta.span_hashes(ta.prefix_hashes(data), starts, ends), bounds, run)


def _sequence_keys(runs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each text's runs in their order; equal for texts of the same words."""
    place = (np.arange(len(runs)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(ta.mix(runs + place * np.uint64(f)))]) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
    return tuple((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)


def signatures(docs: DataFrame, prefix: int, trees: int = TREES, run: int = RUN) -> DataFrame:
    """``doc_id``, keys ``k1, k2`` of its words, the number of ``runs`` and in ``prefixes`` a key per band; keys are null without words."""
    factors = ta.mix(np.arange(1, trees * prefix + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            runs, bounds = word_sets(batch["text"], run)
            filled = np.diff(bounds) > 0
            labels = np.zeros((trees, batch.num_rows), np.uint64)
            for k, factor in enumerate(factors):
                least = np.minimum.reduceat(runs * factor, bounds[:-1][filled]) if filled.any() else np.zeros(0, np.uint64)
                labels[k // prefix, filled] = ta.mix(labels[k // prefix, filled] + least + np.uint64(k))
            k1, k2 = _sequence_keys(runs, bounds)
            keys = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * trees, pa.int32()), pa.array(labels.T.ravel().view(np.int64)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].cast(pa.int64()), "k1": pa.array(k1, mask=~filled), "k2": pa.array(k2, mask=~filled), "runs": np.diff(bounds), "prefixes": keys})

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, k1 long, k2 long, runs long, prefixes array<long>")


def link_texts(runs: np.ndarray, bounds: np.ndarray, copies: np.ndarray, block: np.ndarray | None = None, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Compare every pair of texts exactly: copies linked to each text, and the first text of its group.

    If ``block`` is given, only pairs from different blocks count.
    """
    n = len(bounds) - 1
    distinct, code = np.unique(runs, return_inverse=True)
    pairs = np.unique(np.repeat(np.arange(n), np.diff(bounds)) * len(distinct) + code)
    owner, code = pairs // max(1, len(distinct)), pairs % max(1, len(distinct))
    sizes = np.bincount(owner, minlength=n)
    # From small to large: a partner's set is never larger than the similarity allows.
    order = np.argsort(sizes, kind="stable")
    ends = np.concatenate([[0], np.cumsum(sizes[order])])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    code = code[np.repeat(starts[order] - ends[:-1], sizes[order]) + np.arange(ends[-1])]
    sizes, copies = sizes[order], copies[order]
    side = None if block is None else block[order]
    links, group, marked = np.zeros(n, np.int64), np.arange(n), np.zeros(len(distinct), bool)
    for i in range(n - 1):
        to = int(np.searchsorted(sizes, sizes[i] / similarity + 1e-9, "right"))
        if to <= i + 1:
            continue
        own = code[ends[i] : ends[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[code[ends[i + 1] : ends[to]]], ends[i + 1 : to] - ends[i + 1], dtype=np.int64)
        marked[own] = False
        alike = shared >= similarity * (sizes[i] + sizes[i + 1 : to] - shared) - 1e-9
        if side is not None:
            alike &= side[i + 1 : to] != side[i]
        if len(partners := np.flatnonzero(alike) + i + 1):
            links[i] += copies[partners].sum()
            links[partners] += copies[i]
            joined = np.unique(group[np.append(partners, i)])
            group[np.isin(group, joined)] = joined[0]
    back = np.argsort(order)
    group, first = group[back], np.full(n, n)
    np.minimum.at(first, group, np.arange(n))
    return links[back], first[group]


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id``, its group's smallest id ``class_id``, and ``n_links``: how many other rows are as similar as asked.

    Similarity is the Jaccard index of the sets of word runs; a text of fewer
    words than a run has one run. Texts with the same words are compared once
    and count as often as they occur. Texts without a word, or null, have no
    links and form a group each. ``doc_id`` should be whole numbers.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "similar")
    signatures(docs, prefix_length(similarity, recall)).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    texts = signed.filter(F.col("k1").isNotNull()).groupBy("k1", "k2").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("runs").alias("runs"), F.first("prefixes").alias("prefixes")
    )
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    # Texts that share a prefix hang from the first of them. Each keeps its
    # smallest head; only the few heads that a text ties together go on.
    hung = texts.select("node", F.explode("prefixes").alias("prefix"))
    heads = hung.groupBy("prefix").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1").select("prefix", "head")
    hung.join(heads, "prefix").groupBy("node").agg(F.min("head").alias("head"), F.collect_set("head").alias("heads")).write.parquet(f"{folder}/heads")
    met = spark.read.parquet(f"{folder}/heads")
    ties = components(met.select(F.col("head").alias("a"), F.explode("heads").alias("b")).filter("a <> b").distinct(), f"{folder}/candidates")
    candidates = met.join(ties.select(F.col("node").alias("head"), "root"), "head", "left").select("node", F.coalesce("root", "head").alias("root"))

    sized = candidates.join(texts.select("node", "k1", "k2", "runs", "copies"), "node")
    blocks = sized.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("runs") / BLOCK_RUNS)).cast("int").alias("blocks"))
    placed = sized.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    found = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(placed, "node").withColumn("other", other)
    compared = found.groupBy("root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        runs, bounds = word_sets(pa.array(rows["text"], pa.large_string()))
        k1, k2 = _sequence_keys(runs, bounds)
        # Ids that stand for several texts bring some that are not meant.
        meant = (k1 == rows["k1"]) & (k2 == rows["k2"]) & ~rows.duplicated(["node", "k1", "k2"])
        if not meant.all():
            runs, sizes = runs[np.repeat(meant, np.diff(bounds))], np.diff(bounds)[meant]
            bounds, rows = np.concatenate([[0], np.cumsum(sizes)]), rows[meant]
        _, x, y = key
        links, first = link_texts(runs, bounds, rows["copies"].to_numpy(), rows["block"].to_numpy() if x != y else None, similarity)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "links": links, "first": nodes[first], "whole": rows["blocks"].to_numpy() == 1})

    compared.applyInPandas(compare, "node long, links long, first long, whole boolean").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    # A group of one block is settled; of larger ones, each pair of blocks knows a part.
    classes = components(links.filter("not whole").select(F.col("node").alias("a"), F.col("first").alias("b")), f"{folder}/classes")
    per_node = links.groupBy("node").agg(F.sum("links").alias("links"), F.min("first").alias("first"))
    result = texts.select("k1", "k2", "node", "copies").join(per_node, "node", "left").join(classes, "node", "left")
    return signed.select("doc_id", "k1", "k2").join(result, ["k1", "k2"], "left").select(
        "doc_id", F.coalesce("root", "first", "node", "doc_id").alias("class_id"), (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are near-copies of one another."""
    return similar_texts(read_table(spark, root, "documents"))
