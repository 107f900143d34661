"""Cut passages that occur elsewhere out of texts, by sorting hashes of windows near a difference cover.

Sorting the window of ``length`` bytes at every position of a corpus would move
many times its size. A difference cover avoids that: first only the positions
in it are looked at, and hashes of a shorter stretch behind each are sorted.
Two equal passages, however they lie, have a pair of cover positions at the
same distance from their starts; so only windows near a cover position that
ties with another can be equal. Their 64-bit hashes are dealt into buckets and
each bucket is sorted on its own; equal hashes count as equal windows. A task
holds one chunk of text or one bucket. Of texts that are equal as a whole, only
the first deals its windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusql.llm import text_arrays as ta
from nimbusql.sources.tables import read_table

LENGTH = 200
#: A difference cover: every distance modulo PERIOD lies between two of its members.
PERIOD, COVER = 133, (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
_COVERED = np.isin(np.arange(PERIOD), COVER)
#: Bytes of text of a chunk, and of text for each bucket of the two sorts.
CHUNK, COVER_BUCKET, SUFFIX_BUCKET = 4 << 20, 24 << 20, 8 << 20

#: Numbers of replies that don't come from a bucket; each chunk's own is _KNOWN less its number.
_FIRST, _COPY, _KNOWN = -1, -2, -3

_KEYS = "bucket long, chunk int, keys binary"
_TIES = "chunk int, bucket long, ties binary"


def _documents(chunk: pa.Table) -> pa.Table:
    """A chunk's rows in the same order whenever it is read."""
    return chunk.take(np.argsort(chunk["place"].to_numpy(), kind="stable"))


def _slices(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
    return ta.slices(iter(chunk.combine_chunks().to_batches()))


def _suffixes(chunk: pa.Table, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a chunk: hash sums, each byte's position in its text, and whether ``length`` bytes follow there."""
    for batch in _slices(chunk):
        data, offsets = ta.utf8(batch["text"])
        sizes = np.diff(offsets)
        position = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        yield ta.prefix_hashes(data), position, position + length <= np.repeat(sizes, sizes)


def _cover_keys(chunk: pa.Table, length: int) -> np.ndarray:
    """Hashes of the shared stretch behind each cover position; 0 where there is none."""
    short = length - PERIOD + 1
    parts = [np.zeros(0, np.uint64)]
    for prefix, position, _ in _suffixes(chunk, length):
        at = np.flatnonzero(_COVERED[position % PERIOD])
        keys, fits = np.zeros(len(at), np.uint64), at + short < len(prefix)
        fits[fits] = position[at[fits] + short - 1] == position[at[fits]] + short - 1
        keys[fits] = ta.span_hashes(prefix, at[fits], at[fits] + short) | np.uint64(1)
        parts.append(keys)
    return np.concatenate(parts)


def _near_ties(chunk: pa.Table, ties: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each slice, the positions whose suffix may tie over ``length`` bytes; ``copies`` have none."""
    out, used, row = [], 0, 0
    for _, position, whole in _suffixes(chunk, length):
        cover = np.flatnonzero(_COVERED[position % PERIOD])
        sums = np.zeros(len(position) + 1, np.int32)
        sums[cover[ties[used : used + len(cover)]] + 1] = 1
        used += len(cover)
        np.cumsum(sums, out=sums)
        # The passage has room for a cover position up to PERIOD - 1 bytes on.
        reach = np.minimum(np.arange(len(position)) + PERIOD, len(position))
        out.append(np.flatnonzero(whole & (sums[reach] > sums[:-1])))
    for i, batch in enumerate(_slices(chunk)):
        _, offsets = ta.utf8(batch["text"])
        mine = copies[row : row + batch.num_rows]
        row += batch.num_rows
        if mine.any():
            out[i] = out[i][~np.repeat(mine, np.diff(offsets))[out[i]]]
    return out


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys byte by byte: first bytes of neighbours are alike, so they compress."""
    return keys.view(np.uint8).reshape(len(keys), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def _deal(keys: np.ndarray, buckets: int, chunk: int, kind: type) -> pa.Table:
    """Distinct keys by bucket; a bucket's keys are neighbours in value."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    names, starts = np.unique(bucket, return_index=True)
    ends = np.append(starts[1:], len(keys))
    return pa.table({"bucket": names, "chunk": pa.array([chunk] * len(names), pa.int32()), "keys": pa.array([_packed(keys[s:e].astype(kind)) for s, e in zip(starts, ends, strict=True)], pa.binary())})


def _ties_in(kind: type):
    """Sort one bucket and mark the keys that several chunks sent; rows of negative buckets pass as they are."""

    def sort(bucket: pa.Table) -> pa.Table:
        if bucket["bucket"][0].as_py() < 0:
            return bucket.rename_columns(["bucket", "chunk", "ties"]).select(["chunk", "bucket", "ties"])
        keys = [_unpacked(k, kind) for k in bucket["keys"].to_pylist()]
        together = np.concatenate(keys)
        order = np.argsort(together, kind="stable")
        ranked = together[order]
        same = ranked[1:] == ranked[:-1]
        tied = np.zeros(len(together), bool)
        tied[order[1:][same]] = True
        tied[order[:-1][same]] = True
        ends = np.cumsum([len(k) for k in keys])
        return pa.table({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "ties": pa.array([np.packbits(t).tobytes() for t in np.split(tied, ends[:-1])], pa.binary())})

    return sort


def _answers(keys: np.ndarray, replies: pa.Table, buckets: int) -> np.ndarray:
    """Whether each key ties with another of its chunk or, as the buckets replied, of a different one."""
    distinct, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    tied = times > 1
    for name, ties in zip(replies["bucket"].to_pylist(), replies["ties"].to_pylist(), strict=True):
        if name >= 0:
            lo, hi = np.searchsorted(bucket, [name, name + 1])
            tied[lo:hi] |= np.unpackbits(np.frombuffer(ties, np.uint8), count=hi - lo).astype(bool)
    return tied[which]


def _suffix_keys(chunk: pa.Table, near: list[np.ndarray], length: int) -> np.ndarray:
    parts = [ta.span_hashes(prefix, at, at + length) for (prefix, _, _), at in zip(_suffixes(chunk, length), near, strict=True)]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _placed(chunks: int) -> list[Column]:
    place = F.xxhash64("doc_id", "text")
    return [F.pmod(place, F.lit(chunks)).cast("int").alias("chunk"), place.alias("place")]


def _equal_texts(docs: DataFrame, chunks: int) -> DataFrame:
    """Texts that occur several times: for each chunk, the places of the first of each and of its copies."""
    keys = docs.select(*_placed(chunks), F.xxhash64("text").alias("x"), F.crc32(F.col("text").cast("binary")).alias("y"))
    firsts = keys.groupBy("x", "y").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1 and y is not null")
    kind = F.when(F.col("place") == F.col("first"), _FIRST).otherwise(_COPY).cast("long")
    return keys.join(firsts, ["x", "y"]).select("chunk", kind.alias("bucket"), F.unhex(F.lpad(F.hex("place"), 16, "0")).alias("ties"))


def _places(replies: pa.Table, kinds: tuple[int, ...]) -> np.ndarray:
    names, places = replies["bucket"].to_pylist(), replies["ties"].to_pylist()
    return np.frombuffer(b"".join(p for n, p in zip(names, places, strict=True) if n in kinds), ">i8").astype(np.int64)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text without the bytes that a repeated passage of ``length`` bytes covers.

    Returns ``doc_id``, its size ``n_bytes``, the removed ``spans`` (start and
    end byte, neither touching nor overlapping) and the remaining bytes,
    ``kept``. A passage is repeated if it also starts anywhere else, in the
    same text or another. A null text counts as empty. ``length`` must be at
    least ``PERIOD``.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, covers, suffixes = (max(1, math.ceil(total / size)) for size in (CHUNK, COVER_BUCKET, SUFFIX_BUCKET))
    rows = docs.select(*_placed(chunks), "doc_id", "text")
    by_chunk = rows.groupBy("chunk")

    def cover(chunk: pa.Table) -> pa.Table:
        keys = _cover_keys(_documents(chunk), length)
        return _deal(np.unique(keys[keys > 0]), covers, chunk["chunk"][0].as_py(), np.uint32)

    def suffix(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        docs_, number = _documents(chunk), chunk["chunk"][0].as_py()
        keys = _cover_keys(docs_, length)
        ties = np.zeros(len(keys), bool)
        ties[keys > 0] = _answers(keys[keys > 0], replies, covers)
        twins, copies = (np.isin(docs_["place"].to_numpy(), _places(replies, kinds)) for kinds in ((_FIRST, _COPY), (_COPY,)))
        # The last sort passes on what the chunk knows by now, so that it needn't be found again.
        known = pa.array([np.packbits(np.concatenate([twins, copies, ties])).tobytes()], pa.binary())
        own = pa.table({"bucket": pa.array([_KNOWN - number]), "chunk": pa.array([number], pa.int32()), "keys": known})
        return pa.concat_tables([own, _deal(np.unique(_suffix_keys(docs_, _near_ties(docs_, ties, copies, length), length)), suffixes, number, np.uint64)])

    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        docs_ = _documents(chunk)
        known = next(t for b, t in zip(replies["bucket"].to_pylist(), replies["ties"].to_pylist(), strict=True) if b <= _KNOWN)
        twins, copies, ties = np.split(np.unpackbits(np.frombuffer(known, np.uint8)).astype(bool), [docs_.num_rows, 2 * docs_.num_rows])
        near = _near_ties(docs_, ties, copies, length)
        repeated = _answers(_suffix_keys(docs_, near, length), replies, suffixes)
        used, row, out = 0, 0, []
        for batch, at in zip(_slices(docs_), near, strict=True):
            starts = at[repeated[used : used + len(at)]]
            used += len(at)
            out.append(_without(batch, starts, twins[row : row + batch.num_rows], length))
            row += batch.num_rows
        return pa.Table.from_batches(out)

    ties = by_chunk.applyInArrow(cover, _KEYS).groupBy("bucket").applyInArrow(_ties_in(np.uint32), _TIES)
    again = by_chunk.cogroup(ties.union(_equal_texts(docs, chunks)).groupBy("chunk")).applyInArrow(suffix, _KEYS).groupBy("bucket").applyInArrow(_ties_in(np.uint64), _TIES)
    return by_chunk.cogroup(again.groupBy("chunk")).applyInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def _without(batch: pa.RecordBatch, starts: np.ndarray, twins: np.ndarray, length: int) -> pa.RecordBatch:
    """The texts without the passages that start at these bytes; of ``twins``, any passage is repeated."""
    data, offsets = ta.utf8(batch["text"])
    edges = np.zeros(len(data) + 1, np.int32)
    edges[starts] += 1
    edges[starts + length] -= 1
    gone = (np.cumsum(edges[:-1]) > 0) | np.repeat(twins & (np.diff(offsets) >= length), np.diff(offsets))
    lo, hi, bounds = ta.words(gone.view(np.uint8), offsets, np.arange(256) == 1)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays([pa.array(lo - base), pa.array(hi - base)], ["start", "end"])
    left = np.concatenate([[0], np.cumsum(ta.totals(~gone, offsets))])
    kept = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
    return pa.RecordBatch.from_pydict(
        {"doc_id": batch["doc_id"], "n_bytes": np.diff(offsets), "spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), "kept": kept.cast(pa.binary())}
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and the digest of the rest."""
    cut = repeated_spans(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
