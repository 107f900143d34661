"""Word pairs and longer phrases that stand together more often than their parts suggest.

Texts are gathered by language into shards of a few million words. Every shard
gets an FM-index over word numbers: suffixes sorted as deep as phrases go, of
which only the word before each suffix is kept. A phrase is an interval of the
sorted suffixes; one step extends all intervals of a shard to the left, and the
intervals it lands in name the phrases without their last word. Counts are
summed over the shards.

A phrase can only be frequent if its parts are, so shards report pairs of
frequent words first, and longer phrases only where all pairs in them are
frequent. Counts travel packed, a row for many phrases that are added up
together. Word numbers are global, so no count rests on a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.llm import text_arrays
from nimbusql.session import work_dir
from nimbusql.sources.tables import read_table

#: Words of all shards that one task builds at a time.
SHARD_WORDS = 1 << 21
#: Words of the whole corpus for each group of phrases that is added up at once.
RANGE_WORDS = 1 << 19
#: Bytes that end a piece of text: . , ; : ! ? and line feed to carriage return.
ENDS = np.zeros(256, bool)
ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~ENDS
IN_WORD[list(b" \t")] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SHARD = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("bwt", pa.binary())])
FOUND = pa.schema([("range", pa.int32()), ("width", pa.int32()), ("shard", pa.int64()), *((x, pa.binary()) for x in ("slots", "phrases", "counts"))])
TOTAL = pa.schema([("shard", pa.int64()), ("slots", pa.binary()), ("phrases", pa.list_(pa.list_(pa.int64()))), ("counts", pa.list_(pa.int64()))])
FOUND_SQL = "range int, width int, shard long, slots binary, phrases binary, counts binary"
TOTAL_SQL = "shard long, slots binary, phrases array<array<long>>, counts array<long>"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, equal places of all numbers side by side."""
    places = np.ascontiguousarray(numbers.astype(np.int64).ravel().view(np.uint8).reshape(-1, 8).T)
    return places.nbytes.to_bytes(8, "little") + pa.compress(places, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    places = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(places.reshape(8, -1).T).view(np.int64).ravel()


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z lower-cased, and whether each is the last of its piece."""
    data, offsets = text_arrays.utf8(texts)
    data = LOWER[data]
    starts, ends, bounds = text_arrays.words(data, offsets, IN_WORD)
    stops = np.flatnonzero(ENDS[data])
    last = np.ones(len(starts), bool)
    last[:-1] = np.searchsorted(stops, ends[:-1]) < np.searchsorted(stops, starts[1:])
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    return text_arrays.strings(data[IN_WORD[data]], np.concatenate([[0], np.cumsum(ends - starts)])), last


def last_column(words: np.ndarray, last: np.ndarray, depth: int) -> np.ndarray:
    """The word before every suffix, in the order of the suffixes' first ``depth`` words.

    Words count from 1; 0 stands behind every piece and ends a suffix.
    """
    text = np.zeros(len(words) + np.count_nonzero(last), np.int64)
    text[np.arange(len(words)) + np.cumsum(last) - last] = words
    stops = np.flatnonzero(text == 0)
    left = stops[np.searchsorted(stops, np.arange(len(text)))] - np.arange(len(text))
    rank, width = text, 1
    while width < depth:
        following = np.zeros(len(text), np.int64)
        whole = np.flatnonzero(left >= width)
        following[whole] = rank[whole + width]
        rank = np.unique(rank * (rank.max() + 1) + following, return_inverse=True)[1]
        width *= 2
    return text[np.argsort(rank, kind="stable") - 1].astype(np.int32)


class Intervals:
    """The phrases of one length in a shard, as intervals of its sorted suffixes."""

    def __init__(self, bwt: np.ndarray, known: np.ndarray):
        """Single words; ``known`` holds the global number of each of the shard's words, or -1 to leave it out."""
        self.to = np.empty(len(bwt), np.int64)
        self.to[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        numbers = np.concatenate([[-1], known])
        kept = np.flatnonzero(numbers >= 0)
        self.phrases = numbers[kept][:, None]
        place = np.full(len(numbers), -1)
        place[kept] = np.arange(len(kept))
        self.rows = np.repeat(place, np.bincount(bwt, minlength=len(numbers)))
        self.counts = np.bincount(self.rows[self.rows >= 0], minlength=len(kept))

    def extend(self) -> None:
        """Put every possible word before each phrase, if what that gives without its last word is kept too."""
        inside = np.flatnonzero(self.rows >= 0)
        source = np.full(len(self.rows), -1)
        source[self.to[inside]] = inside
        at = np.flatnonzero((source >= 0) & (self.rows >= 0))
        left, right = self.rows[at], self.rows[source[at]]
        new = np.ones(len(at), bool)
        new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        heads = np.flatnonzero(new)
        self.rows = np.full(len(self.rows), -1)
        self.rows[at] = np.cumsum(new) - 1
        self.counts = np.diff(np.append(heads, len(at)))
        self.phrases = np.hstack([self.phrases[left[heads], :1], self.phrases[right[heads]]])

    def keep(self, slots: np.ndarray) -> None:
        """Leave only the phrases of these numbers."""
        place = np.full(len(self.phrases) + 1, -1)
        place[slots] = np.arange(len(slots))
        self.rows, self.phrases, self.counts = place[self.rows], self.phrases[slots], self.counts[slots]

    def table(self, shard: int, ranges: int) -> pa.Table:
        """All phrases, packed by the range that a hash of their words falls in."""
        n, width = self.phrases.shape
        mixed = np.zeros(n, np.uint64)
        for column in self.phrases.T:
            mixed = text_arrays.mix(mixed + column.astype(np.uint64) + np.uint64(1))
        dealt = (mixed % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(dealt, kind="stable")
        used, heads = np.unique(dealt[order], return_index=True)
        groups = np.split(order, heads[1:]) if n else []
        packed = ([pack(x[g]) for g in groups] for x in (np.arange(n), self.phrases, self.counts))
        columns = [used, np.full(len(used), width), np.full(len(used), shard), *packed]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(columns, FOUND.types, strict=True)], schema=FOUND)


def _shards(max_words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}
        size: dict[str, int] = {}

        def finish(lang: str) -> pa.RecordBatch:
            words, last = zip(*waiting.pop(lang), strict=True)
            del size[lang]
            coded = pa.chunked_array(words).combine_chunks().dictionary_encode()
            numbers = coded.indices.to_numpy()
            row = [[lang], [coded.dictionary.cast(pa.string())], [np.bincount(numbers)], [last_column(numbers + 1, np.concatenate(last), max_words - 1)]]
            row[3] = [pack(row[3][0])]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, SHARD.types, strict=True)], schema=SHARD)

        for batch in text_arrays.slices(batches):
            langs = batch["lang"].dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                words, last = pieces(batch["text"].filter(pc.equal(langs.indices, number)))
                if len(words):
                    waiting.setdefault(lang, []).append((words, last))
                    size[lang] = size.get(lang, 0) + len(words)
            while sum(size.values()) >= SHARD_WORDS:
                yield finish(max(size, key=size.get))
        while size:
            yield finish(next(iter(size)))

    return build


def _search(ranges: int, max_words: int = 2):
    """Pairs of known words in a shard; with ``max_words``, longer phrases of known pairs instead."""

    def search(index: pa.Table, known: pa.Table) -> pa.Table:
        if not index.num_rows or not known.num_rows:
            return FOUND.empty_table()
        bwt, shard = unpack(index["bwt"][0].as_py()).astype(np.int32), index["shard"][0].as_py()
        words = known.filter(pc.is_valid(known["word_id"]))
        numbers = np.full(int(bwt.max()), -1)
        numbers[words["slot"].to_numpy()] = words["word_id"].to_numpy()
        phrases = Intervals(bwt, numbers)
        phrases.extend()
        if max_words == 2:
            return phrases.table(shard, ranges)
        pairs = [unpack(x) for x in known["slots"].drop_null().to_pylist()]
        phrases.keep(np.sort(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64))
        found = []
        for _ in range(max_words - 2):
            phrases.extend()
            found.append(phrases.table(shard, ranges))
        return pa.concat_tables(found)

    return search


def _add_up(min_count: int):
    """Phrases of one range that are frequent over all shards, and where each shard has them."""

    def add(found: pa.Table) -> pa.Table:
        width = found["width"][0].as_py()
        slots, phrases, counts = ([unpack(x) for x in found[name].to_pylist()] for name in ("slots", "phrases", "counts"))
        sizes = [len(x) for x in slots]
        phrases, counts = np.concatenate(phrases).reshape(-1, width), np.concatenate(counts)
        order = np.lexsort(phrases.T)
        new = np.ones(len(order), bool)
        new[1:] = (phrases[order[1:]] != phrases[order[:-1]]).any(axis=1)
        heads = np.flatnonzero(new)
        sums = np.add.reduceat(counts[order], heads)
        often = np.zeros(len(order), bool)
        often[order] = np.repeat(sums >= min_count, np.diff(np.append(heads, len(order))))
        kept = order[heads[sums >= min_count]]
        rows = [(None, None, phrases[kept].tolist(), sums[sums >= min_count].tolist())]
        for shard, there, held in zip(found["shard"].to_pylist(), slots, np.split(often, np.cumsum(sizes)[:-1]), strict=True):
            if held.any():
                rows.append((shard, pack(there[held]), None, None))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), TOTAL.types, strict=True)], schema=TOTAL)

    return add


def frequent_phrases(docs: DataFrame, folder: str, max_words: int = 5, min_count: int = 100) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times in texts of its language.

    Returns three tables: words (``word_id, lang, word, n``), phrases of two
    words or more (``phrase``, an array of word ids, and ``n``), and the number
    of all words of each language (``lang, n``). ``folder`` must be new and
    shared by all executors.
    """
    spark = docs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    built = texts.mapInArrow(_shards(max_words), "lang string, words array<string>, counts array<long>, bwt binary")
    shards = kept(built.withColumn("shard", F.monotonically_increasing_id()), "shards")
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n"))
    ranges = 1 + (totals.agg(F.sum("n")).head()[0] or 0) // RANGE_WORDS

    # One row for every word of every shard; the first of a word's rows gives its number.
    words = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("slot", "w"))
    words = words.select("shard", "lang", F.col("slot").cast("long"), F.col("w.words").alias("word"), "w.counts", F.monotonically_increasing_id().alias("row"))
    everywhere = Window.partitionBy("lang", "word")
    words = words.withColumn("n", F.sum("counts").over(everywhere)).withColumn("word_id", F.min("row").over(everywhere)).filter(F.col("n") >= min_count)
    words = kept(words.select("shard", "slot", "word_id", "lang", F.when(F.col("row") == F.col("word_id"), F.col("word")).alias("word"), "n"), "words")

    index = shards.select("shard", "bwt").groupBy("shard")
    add = lambda found, name: kept(found.groupBy("range", "width").applyInArrow(_add_up(min_count), TOTAL_SQL), name)
    known = words.select("shard", "slot", "word_id", F.lit(None).cast("binary").alias("slots"))
    pairs = add(index.cogroup(known.groupBy("shard")).applyInArrow(_search(ranges), FOUND_SQL), "pairs")
    known = known.union(pairs.filter("shard is not null").select("shard", F.lit(None), F.lit(None), "slots"))
    totalled = pairs
    if max_words > 2:
        totalled = pairs.union(add(index.cogroup(known.groupBy("shard")).applyInArrow(_search(ranges, max_words), FOUND_SQL), "longer"))
    phrases = totalled.filter("shard is null").select(F.explode(F.arrays_zip("phrases", "counts")).alias("p")).select(F.col("p.phrases").alias("phrase"), F.col("p.counts").alias("n"))
    return words.filter("word is not null").select("word_id", "lang", "word", "n"), phrases, totals


def collocations(docs: DataFrame, folder: str, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by how far they exceed what their parts suggest.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Pieces of
    text end at ``. , ; : ! ?`` and line breaks, words at spaces and tabs, and
    phrases never cross pieces. A phrase is cut in two where that explains it
    best; with ``a``, ``l`` and ``r`` occurrences of the phrase and the parts
    among ``n`` words, its score is ``floor(1000 * a * n / (l * r))``. A phrase
    that only ever occurs inside one longer phrase is left out. Repeated rows
    count each time; an empty table gives no rows. A task's memory follows
    ``SHARD_WORDS`` or the longest text.
    """
    words, phrases, totals = frequent_phrases(docs, folder, max_words, min_count)
    size = F.size("phrase")
    wider = phrases.filter(size > 2).select(F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))).alias("phrase"), "n")
    wider = wider.groupBy("phrase").agg(F.max("n").alias("within"))
    closed = phrases.join(wider, "phrase", "left").filter("within is null or within < n").select("phrase", F.col("n").alias("a"))

    named = closed.select("phrase", F.posexplode("phrase").alias("at", "word_id")).join(words.select("word_id", "lang", "word"), "word_id")
    named = named.groupBy("phrase").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
    named = named.select(F.col("phrase"), "lang", F.array_join("w.word", " ").alias("text"))

    parts = phrases.union(words.select(F.array("word_id"), "n"))
    part = lambda name, n: parts.select(F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = closed.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("first"), F.slice("phrase", F.col("k") + 1, size).alias("rest"))
    cuts = cuts.join(part("first", "l"), "first").join(part("rest", "r"), "rest").join(named, "phrase").join(totals, "lang")
    # Products of two counts fit 38 digits, where 64 bits would not do.
    score = F.expr("(1000 * cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "text", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "text")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in every language of the documents."""
    return collocations(read_table(spark, root, "documents"), work_dir(spark, "phrases"))
