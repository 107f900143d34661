"""Predict the language of texts with sparse multinomial logistic regression.

Features are TF-IDF values of hashed character n-grams. Document frequencies
come from every learnable text; the weights are trained on a bounded sample
with the follow-the-regularised-leader rule, whose L1 part keeps them sparse
and whose L2 part keeps them small. A temperature fitted on texts set aside
turns the scores into probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.llm import text_arrays as ta
from nimbusql.sources.tables import read_table

UNKNOWN = "und"
#: Number of hashed n-grams; n-grams of one to three characters are counted.
FEATURES, ORDERS = 1 << 15, 3
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Texts whose n-grams are marked at once when counting document frequencies.
_MARKED = 256


@dataclass(frozen=True)
class Training:
    """Bounds of the training sample and the learner's settings."""

    per_language: int = 500
    max_texts: int = 4000
    epochs: int = 5
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    set_aside: int = 5
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """``table`` holds each n-gram's weight times its inverse document frequency, by language."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool, sys.maxunicode + 1)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams, one row per order, each text's bounds among their columns, and its number of letters.

    Letters are lower-cased and everything else counts as a gap; n-grams of
    gaps alone are number 0. Gaps follow every text, so none spans two texts.
    """
    lowered = [(t or "").lower() + "\0" * ORDERS for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in lowered], dtype=np.int64)])
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(0))
    grams, joined = np.zeros((ORDERS, len(codes)), np.int32), np.zeros(len(codes), np.uint32)
    for k, factor in enumerate(_FACTORS[:ORDERS]):
        joined[: len(codes) - k] += codes[k:] * np.uint32(factor)
        spread = (joined ^ (joined >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * k)
        grams[k] = np.where(joined == 0, 0, 1 + (spread >> np.uint32(8)) % np.uint32(FEATURES - 1))
    return grams, bounds, ta.totals(letter, bounds)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, np.int64)
    for batch in ta.slices(batches):
        texts = batch["text"].to_pylist()
        for lo in range(0, len(texts), _MARKED):
            grams, bounds, _ = ngrams(texts[lo : lo + _MARKED])
            marks = np.zeros((len(bounds) - 1, FEATURES), bool)
            marks[np.repeat(np.arange(len(marks)), np.diff(bounds)), grams] = True
            seen += marks.sum(0)
    yield pa.RecordBatch.from_pydict({"feature": np.flatnonzero(seen).astype(np.int32), "texts": seen[seen > 0]})


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.slices(batches):
        rows = []
        for text in batch["text"].to_pylist():
            grams, _, _ = ngrams([text])
            features, counts = np.unique(grams[grams > 0], return_counts=True)
            rows.append((features.astype(np.int32), (counts / max(1, grams.shape[1])).astype(np.float32)))
        yield pa.RecordBatch.from_pydict(
            {"lang": batch["lang"].cast(pa.string()), "hash": batch["hash"], "features": pa.array([r[0] for r in rows], pa.list_(pa.int32())), "shares": pa.array([r[1] for r in rows], pa.list_(pa.float32()))}
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(-1, keepdims=True))
    return out / out.sum(-1, keepdims=True)


def fit_weights(examples: list[tuple[int, np.ndarray, np.ndarray]], classes: int, training: Training) -> tuple[np.ndarray, np.ndarray]:
    """Weights by feature and class, and biases, from ``(class, features, values)`` examples."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - training.l1, 0)
        return -shrunk / ((training.beta + np.sqrt(n[at])) / training.alpha + training.l2)

    order = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for i in order.permutation(len(examples)):
            label, features, values = examples[i]
            at, x = np.append(features, FEATURES), np.append(values, 1.0)[:, None]
            w = weights(at)
            error = _softmax((x * w).sum(0))
            error[label] -= 1
            g = x * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / training.alpha * w
            n[at] += g * g
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the true labels likeliest."""
    if not len(labels):
        return 1.0
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(labelled: DataFrame, training: Training = Training()) -> Model:
    """Learn from ``doc_id, text, lang``; rows without a text or language are left out.

    At most ``per_language`` texts of each language and ``max_texts`` in all
    reach the driver, as n-gram counts; which ones depends on hashes of their
    ids. Of rows that repeat an id, one may be taken. Document frequencies
    cover all rows.
    """
    hashed = F.xxhash64(F.lit(training.seed), "doc_id").alias("hash")
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(hashed, "text", F.col("lang").cast("string"))
    frequencies = labelled.select("text").mapInArrow(_document_frequencies, "feature int, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
    idf = np.zeros(FEATURES)
    for row in frequencies.collect():
        idf[row["feature"]] = row["texts"]
    idf = np.log((1 + labelled.count()) / (1 + idf)) + 1

    # Hashes are spread evenly, so the lowest of a large language can be told without sorting it.
    large = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("ids")).filter(F.col("ids") > 2 * training.per_language).collect()
    low = F.lit(True)
    for row in large:
        below = int(2**64 * 2 * training.per_language / row["ids"]) - 2**63
        low = F.when(F.col("lang") == row["lang"], F.col("hash") < below).otherwise(low)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = labelled.select("lang", "hash").filter(low).distinct().withColumn("place", place).filter(F.col("place") <= training.per_language)
    chosen = chosen.orderBy("place", "hash", "lang").limit(training.max_texts).select("lang", "hash")
    sample = labelled.join(chosen, ["lang", "hash"], "left_semi").groupBy("lang", "hash").agg(F.max("text").alias("text"))
    rows = sample.mapInArrow(_counts, "lang string, hash long, features array<int>, shares array<float>").toArrow().sort_by([("lang", "ascending"), ("hash", "ascending")])
    labels = rows["lang"].to_pylist()
    languages = tuple(sorted(set(labels)))
    if not languages:
        return Model((), np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    examples = []
    for lang, features, shares in zip(labels, rows["features"], rows["shares"], strict=True):
        at = features.values.to_numpy().astype(np.int64)
        examples.append((languages.index(lang), at, shares.values.to_numpy() * idf[at]))
    aside, used = examples[:: training.set_aside], [e for i, e in enumerate(examples) if i % training.set_aside]
    weights, bias = fit_weights(used or examples, len(languages), training)
    scores = np.array([(v[:, None] * weights[f]).sum(0) + bias for _, f, v in aside])
    return Model(languages, (weights * idf[:, None]).astype(np.float32), bias, fit_temperature(scores, np.array([e[0] for e in aside])))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, the likeliest language ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learned no language.
    """
    rows = docs.select("doc_id", "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            grams, bounds, letters = ngrams(batch["text"].to_pylist())
            known = (letters > 0) & bool(model.languages)
            best, score = np.zeros(len(known), np.int64), np.zeros(len(known))
            if known.any():
                scores = np.empty((len(known), len(model.languages)))
                for k in range(len(model.languages)):
                    weight = np.ascontiguousarray(model.table[:, k])
                    weight[0] = 0
                    per_place = sum(weight[g] for g in grams)
                    scores[:, k] = np.add.reduceat(per_place, bounds[:-1], dtype=np.float64) / np.diff(bounds) + model.bias[k]
                likely = _softmax(scores / model.temperature)
                best, score = likely.argmax(1), likely.max(1)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": names, "score": np.where(known, score, 0.0)})

    return rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of them is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.filter(~held_out & F.col("doc_id").isNotNull()))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
