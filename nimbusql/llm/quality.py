"""Line-first cleaning: judge every line, drop those that fail, then reject gutted texts.

A line fails when it is a menu or table row, has no punctuated word, is
littered with symbols or exclamation marks, or consists in good part of stock
phrases of web page furniture; prose that mentions one stays. A text is rejected
when its failing lines held more than ``max_removed`` of its words, or when it is
too short or repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbusql.llm import text_arrays as ta
from nimbusql.sources.tables import read_table

#: Stock phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept all cookies", "accept cookies", "add to cart", "all rights reserved", "back to top", "click here to",
    "cookie policy", "cookie settings", "create an account", "enable javascript", "follow us on", "forgot your password",
    "leave a comment", "log in to", "please wait while", "privacy policy", "read more", "share this", "sign up for",
    "skip to content", "subscribe to our", "terms of service", "terms of use", "this site uses cookies", "we use cookies",
)
#: Share of a line's words from which its stock phrases fail it.
STOCK_SHARE = 0.25
_STOCK = re.compile(b"|".join(re.escape(x.encode()) for x in BOILERPLATE))

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BAR = np.zeros(256, bool)
_BAR[list(b"|>")] = True
#: Characters at the end of a sentence or clause, or of a quote or bracket around it.
CLOSING = ".!?:;\"')]}…”’“‘»›؟؛۔،。．！？；：、」』）】।॥។៕၊။։՞՜።፧፨·"
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in CLOSING if c < "\x80"]] = True
_LONG_ENDS = {n: np.array([int.from_bytes(c.encode()) for c in CLOSING if len(c.encode()) == n]) for n in (2, 3)}
#: First two bytes of Thai and Lao letters. These scripts write no marks at the end of a sentence.
_UNMARKED = (0xE0B8, 0xE0BB)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

MEASURES = T.StructType(
    [T.StructField(x, T.LongType()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_lines", "n_removed_words")]
)


def clean_lines(docs: DataFrame, max_removed: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Measure and clean every text; one row per input row.

    Returns ``doc_id``, the cleaned ``text`` (its passing lines joined by line
    feeds), the columns of ``MEASURES``, ``base_failed`` and ``kept``. All
    other input columns travel in the struct ``row``, whatever their names. A
    null text stays null, has no words and is rejected, as an empty one is.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", *([F.struct(*rest).alias("row")] if rest else []))
    measured = rows.mapInArrow(_clean, T.StructType([*rows.schema.fields, *MEASURES.fields]))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return measured.withColumns({"base_failed": failed}).withColumn("kept", ~F.col("base_failed") & (F.col("n_removed_words") <= max_removed * F.col("n_words")))


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.slices(batches):
        text, measures = _judge(batch["text"])
        columns = {name: batch[name] for name in batch.schema.names}
        yield pa.RecordBatch.from_pydict(columns | {"text": text.cast(batch["text"].type)} | measures)


def _closing(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word's last character closes a sentence or clause."""
    out = _ENDS[data[ends - 1]]
    other = np.flatnonzero(data[ends - 1] >= 128)
    at = ends[other]
    two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    three = data[np.maximum(at - 3, 0)].astype(np.int64) << 16 | two
    unmarked = (three >> 8 >= _UNMARKED[0]) & (three >> 8 <= _UNMARKED[1])
    out[other] = np.isin(two, _LONG_ENDS[2]) | np.isin(three, _LONG_ENDS[3]) | unmarked
    return out


def _judge(texts: pa.Array) -> tuple[pa.Array, dict[str, np.ndarray]]:
    data, offsets = ta.utf8(texts)
    starts, ends, bounds = ta.words(data, offsets)
    counts, prefix = np.diff(bounds), ta.prefix_hashes(data)
    doc_of_word = np.repeat(np.arange(len(counts)), counts)

    # Lines: bounds in bytes (the line feed left out), their text, and their words.
    feeds = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    doc_of_line = np.repeat(np.arange(len(counts)), 1 + np.searchsorted(feeds, offsets[1:]) - np.searchsorted(feeds, offsets[:-1]))
    line_end = np.append(line_start[1:], len(data))
    same_doc = np.append(doc_of_line[1:] == doc_of_line[:-1], False)
    line_end = np.where(same_doc, line_end - 1, offsets[1:][doc_of_line])
    lo, hi = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    n = hi - lo

    def per_line(mask: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return sums[line_end] - sums[line_start]

    has_words = n > 0
    stops = np.concatenate([[0], np.cumsum(_closing(data, ends))])
    symbols = _SYMBOL[data]
    shouts = data == 33
    fails = has_words & (
        (stops[hi] == stops[lo])
        | (4 * per_line(_BAR[data]) > n)
        | (4 * per_line(symbols) > n)
        | (4 * per_line(shouts) > n) & (per_line(shouts) > 2)
    )
    # A stock phrase holds no line feed; one that reaches beyond its line lies across two texts.
    found = np.array([x.span() for x in _STOCK.finditer(_LOWER[data].tobytes())], np.int64).reshape(-1, 2)
    line = np.searchsorted(line_start, found[:, 0], "right") - 1
    whole = found[:, 1] <= line_end[line]
    stock = np.bincount(line[whole], np.diff(np.searchsorted(starts, found[whole]))[:, 0], len(fails))
    fails |= has_words & (stock >= STOCK_SHARE * n)

    # Equal lines and equal windows of three words within one text.
    keys = ta.span_hashes(prefix, line_start[has_words], line_end[has_words]) ^ ta.mix(doc_of_line[has_words].astype(np.uint64))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    repeated = np.zeros(len(starts) + 2, bool)
    if len(starts) >= 3:
        h = ta.span_hashes(prefix, starts, ends)
        window = ta.mix(h[:-2] + 3 * ta.mix(h[1:-1]) + 7 * h[2:] + ta.mix(doc_of_word[2:].astype(np.uint64)))
        whole = np.flatnonzero(doc_of_word[:-2] == doc_of_word[2:])
        _, which, times = np.unique(window[whole], return_inverse=True, return_counts=True)
        twice = whole[times[which] > 1]
        for k in range(3):
            repeated[twice + k] = True

    per_doc = lambda where, weight=None: np.bincount(where, weight, len(counts)).astype(np.int64)
    measures = {
        "n_words": counts.astype(np.int64),
        "word_chars": ta.totals(((data & 0xC0) != 0x80) & ta.IN_WORD[data], offsets),
        "n_symbols": ta.totals(symbols, offsets),
        "n_dup_lines": per_doc(doc_of_line[has_words], again),
        "n_repeat_words": ta.totals(repeated[: len(starts)], bounds),
        "n_failed_lines": per_doc(doc_of_line[fails]),
        "n_removed_words": per_doc(doc_of_line, np.where(fails, n, 0)),
    }
    return _without(texts, data, offsets, fails, doc_of_line, line_start, line_end), measures


def _without(texts, data, offsets, fails, doc_of_line, line_start, line_end) -> pa.Array:
    """The texts without the failing lines; the rest stay joined by line feeds."""
    if not fails.any():
        return texts
    at = np.arange(len(fails))
    last = np.full(len(offsets) - 1, -1)
    np.maximum.at(last, doc_of_line[~fails], at[~fails])
    keep = np.ones(len(data) + 1, np.int8)
    edges = np.zeros(len(data) + 2, np.int64)
    np.add.at(edges, line_start[fails], 1)
    np.add.at(edges, line_end[fails], -1)
    keep[np.cumsum(edges[:-1]) > 0] = 0
    followed = np.append(doc_of_line[1:] == doc_of_line[:-1], False)
    keep[line_end[followed & (fails | (at >= last[doc_of_line]))]] = 0
    kept = keep[:-1].astype(bool)
    out = ta.strings(data[kept], np.concatenate([[0], np.cumsum(ta.totals(kept, offsets))]))
    return pa.compute.if_else(texts.is_null(), pa.scalar(None, pa.large_string()), out)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text")
