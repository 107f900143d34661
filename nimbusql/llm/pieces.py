"""Encode texts into subword pieces with keyed merge-dropout, and decode them.

Works with a trained SentencePiece model of the merge type. Encoding merges
neighbouring symbols, best score first; every candidate merge is skipped with
probability ``dropout``, decided by a hash keyed by the seed, the document, the
word's place and the candidate's place. Runs therefore agree, every occurrence
of a word has draws of its own, and every segmentation decodes to the same text.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nimbusql.llm import text_arrays as ta
from nimbusql.sources.tables import read_table

#: The model writes spaces as this character.
SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_NEVER = np.iinfo(np.int32).max
_SLICE = 1 << 20
#: Symbols up to which words are merged many at a time; longer ones have an agenda of their own.
_WIDTHS = (8, 16, 32)


class Vocabulary:
    """Lookup tables of one model."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(self.size)]
        names = [sp.id_to_piece(i) for i in range(self.size)]
        ids = {p: i for i, p in enumerate(names) if not special[i]}
        if any(re.search(rf"[^{SPACE}]{SPACE}|\n", p) for p in ids):
            raise ValueError("the model has pieces that span words")
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        #: Symbol of every character; those that the model lacks are bytes, or negative if they take several.
        self.symbols = -np.arange(1, 0x110001, dtype=np.int32)
        self.symbols[:128] = self.byte_ids[:128]
        for piece, i in ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = self.space = ids[SPACE]
        # A merge is known by its two parts. Equal scores share a rank.
        ranks = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in ids.values()}, reverse=True))}
        merges = sorted(
            (ids[p[:k]] * self.size + ids[p[k:]], i, ranks[sp.get_score(i)])
            for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        )
        self.pairs, self.merged, self.ranks = np.array([m[0] for m in merges]), np.array([m[1] for m in merges], np.int32), np.array([m[2] for m in merges], np.int32)
        self.data, self.bounds = _joined([b"" if s and not sp.is_byte(i) else bytes([int(n[3:5], 16)]) if s else n.replace(SPACE, " ").encode() for i, (n, s) in enumerate(zip(names, special, strict=True))])

    def candidates(self, left: np.ndarray, right: np.ndarray, keys: np.ndarray, places: Sequence[np.ndarray], dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; the rank is ``_NEVER`` if it can't merge or is skipped.

        ``places`` are the characters at which the pair starts, is divided and ends.
        """
        pair = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fits = self.pairs[at] == pair
        if dropout:
            fits &= ~_skipped(_place(*places), keys, dropout)
        return np.where(fits, self.ranks[at], _NEVER), self.merged[at]


def _place(start: np.ndarray, divided: np.ndarray, end: np.ndarray) -> np.ndarray:
    return start.astype(np.uint64) | divided.astype(np.uint64) << np.uint64(21) | end.astype(np.uint64) << np.uint64(42)


def _skipped(places: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the candidate merges at these places of the words with these keys are skipped."""
    return ta.mix(ta.mix(places) + keys) >> np.uint64(11) < np.uint64(dropout * 2.0**53)


def _joined(parts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def merge_word(vocab: Vocabulary, symbols: np.ndarray, key: int, dropout: float) -> np.ndarray:
    """The pieces of one word from an agenda of candidate merges, best rank and then leftmost first."""
    n, keys = len(symbols), np.array([key], np.uint64)
    symbols, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def push(ranks: np.ndarray, merged: np.ndarray, at: Sequence[int]) -> None:
        for rank, piece, i in zip(ranks.tolist(), merged.tolist(), at, strict=True):
            if rank != _NEVER:
                heapq.heappush(agenda, (rank, i, after[i], after[after[i]], piece))

    first = np.arange(n - 1)
    push(*vocab.candidates(np.array(symbols[:-1]), np.array(symbols[1:]), keys, (first, first + 1, first + 2), dropout), first.tolist())
    while agenda:
        _, i, j, end, piece = heapq.heappop(agenda)
        if symbols[i] is None or after[i] != j or symbols[j] is None or after[j] != end:
            continue
        symbols[i], symbols[j], after[i] = piece, None, end
        if end < n:
            before[end] = i
        at = [x for x, there in ((before[i], i > 0), (i, end < n)) if there]
        if at:
            places = [np.array(p) for p in zip(*((x, after[x], after[after[x]]) for x in at), strict=True)]
            push(*vocab.candidates(np.array([symbols[x] for x in at]), np.array([symbols[after[x]] for x in at]), keys, places, dropout), at)
    return np.array([s for s in symbols if s is not None], np.int32)


def merge_words(
    vocab: Vocabulary, symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float, steps: list[tuple[np.ndarray, np.ndarray]] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`merge_word` for many short words: one row of ``symbols`` each, of which ``lengths`` count.

    Every pass carries out the best candidate of every word that has one.
    Returns the pieces of all words, end to end, and their number in each. The
    rows and places of the merges carried out are added to ``steps``.
    """
    rows, width = symbols.shape
    # A slot holds the symbol that starts there. One empty slot at the end of each row spares checks.
    slots, alive = np.full((rows, width + 1), np.iinfo(np.int32).min, np.int32), np.zeros((rows, width + 1), bool)
    alive[:, :width] = np.arange(width) < lengths[:, None]
    slots[:, :width] = np.where(alive[:, :width], symbols, slots[:, :width])
    after = np.broadcast_to(np.minimum(np.arange(1, width + 2), width).astype(np.int32), slots.shape).copy()
    before = np.broadcast_to(np.arange(-1, width, dtype=np.int32), slots.shape).copy()
    ranks, merged = np.full(slots.shape, _NEVER, np.int32), np.zeros(slots.shape, np.int32)
    first = np.arange(width - 1)
    ranks[:, : width - 1], merged[:, : width - 1] = vocab.candidates(slots[:, : width - 1], slots[:, 1:width], keys[:, None], (first, first + 1, first + 2), dropout)
    flat, flat_after, flat_before, flat_ranks, flat_merged = (x.reshape(-1) for x in (slots, after, before, ranks, merged))
    row = np.arange(rows)
    while len(row):
        best = ranks[row].argmin(1)
        at = row * (width + 1) + best
        going = flat_ranks[at] != _NEVER
        row, best, at = row[going], best[going], at[going]
        base = at - best
        gone = flat_after[at]
        end = flat_after[base + gone]
        if steps is not None:
            steps.append((row, _place(best, gone, end)))
        flat[at], flat_after[at], flat_before[base + end] = flat_merged[at], end, best
        alive[row, gone], flat_ranks[base + gone] = False, _NEVER
        flat_ranks[at], flat_merged[at] = vocab.candidates(flat[at], flat[base + end], keys[row], (best, end, flat_after[base + end]), dropout)
        left = flat_before[at]
        some = left >= 0
        at, left, best, end, base = at[some], left[some], best[some], end[some], base[some]
        flat_ranks[base + left], flat_merged[base + left] = vocab.candidates(flat[base + left], flat[at], keys[row[some]], (left, best, end), dropout)
    return slots[alive], alive.sum(1)


def _gather(data: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches ``which`` of ``data``, end to end, and where each ends up."""
    sizes = np.diff(bounds)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(bounds[which] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _merge_all(vocab: Vocabulary, flat: np.ndarray, bounds: np.ndarray, keys: np.ndarray, dropout: float, steps: list[tuple[np.ndarray, np.ndarray]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of every word, end to end, and each word's bounds; the words' symbols lie in ``flat``.

    ``steps`` gets the merges of words of up to ``_WIDTHS[-1]`` symbols.
    """
    lengths = np.diff(bounds)
    parts, low = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))], 0
    for width in _WIDTHS:
        at = np.flatnonzero((lengths > low) & (lengths <= width))
        low = width
        if len(at):
            grid, own = flat[np.minimum(bounds[at][:, None] + np.arange(width), len(flat) - 1)], []
            parts.append((at, *merge_words(vocab, grid, lengths[at], keys[at], dropout, None if steps is None else own)))
            if steps is not None:
                steps += [(at[row], places) for row, places in own]
    for i in np.flatnonzero(lengths > low):
        pieces = merge_word(vocab, flat[bounds[i] : bounds[i + 1]], int(keys[i]), dropout)
        parts.append(([i], pieces, [len(pieces)]))
    order, pieces, sizes = (np.concatenate([part[k] for part in parts]) for k in range(3))
    # Back from the order of lengths to that of the words.
    back = np.argsort(order)
    pieces, ends = _gather(pieces, np.concatenate([[0], np.cumsum(sizes)]), back)
    sizes = np.diff(ends)
    # Characters that the model lacks become the pieces of their bytes.
    if len(odd := np.flatnonzero(pieces < 0)):
        parts = [vocab.byte_ids[list(chr(-c - 1).encode())] for c in pieces[odd].tolist()]
        extra, word = np.array([len(p) - 1 for p in parts]), np.repeat(np.arange(len(sizes)), sizes)[odd]
        pieces = np.repeat(pieces, 1 + np.bincount(odd, extra, len(pieces)).astype(np.int64))
        pieces[pieces < 0] = np.concatenate(parts)
        sizes = sizes + np.bincount(word, extra, len(sizes)).astype(np.int64)
    return pieces, np.concatenate([[0], np.cumsum(sizes)])


def encode_texts(vocab: Vocabulary, texts: pa.Array, keys: np.ndarray, dropout: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts, end to end, and each text's bounds.

    ``keys`` has a number for each text. With it and a word's place in the text,
    the word's merges are drawn.
    """
    data, offsets = ta.utf8(texts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    # No piece spans words, so each is encoded alone. A word owns the spaces before it; line feeds stand alone.
    cut = np.zeros(len(data), bool)
    cut[1:] = (data[1:] == 32) & (data[:-1] != 32) | (data[1:] == 10) | (data[:-1] == 10)
    heads = np.unique(offsets[:-1][np.diff(offsets) > 0])
    cut[heads] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    opens = np.isin(starts, heads, assume_unique=True)
    word_keys = ta.mix(keys.astype(np.uint64)[text] + np.arange(len(starts)).astype(np.uint64) - bounds[:-1][text].astype(np.uint64))
    _, first, which = np.unique(ta.mix(ta.span_hashes(ta.prefix_hashes(data), starts, ends) + opens.astype(np.uint64)), return_index=True, return_inverse=True)
    raw = data.tobytes()
    words = [(" " if o else "") + raw[s:e].decode() for o, s, e in zip(opens[first].tolist(), starts[first].tolist(), ends[first].tolist(), strict=True)]
    flat = vocab.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
    at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
    pieces, ends = _merge_words_of_texts(vocab, flat, at, which, word_keys, dropout)
    return pieces, ends[bounds]


def _merge_words_of_texts(vocab: Vocabulary, flat: np.ndarray, bounds: np.ndarray, which: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the distinct words ``which``, each with draws by its own key.

    Words are first merged without draws, once each. That holds wherever none
    of these merges is skipped; everywhere else the word is merged anew.
    """
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    pieces, ends = _merge_all(vocab, flat, bounds, np.zeros(len(bounds) - 1, np.uint64), 0, steps if dropout else None)
    if dropout:
        long = np.diff(bounds) > _WIDTHS[-1]
        rows, places = (np.concatenate([np.zeros(0, t), *(s[k] for s in steps)]) for k, t in ((0, np.int64), (1, np.uint64)))
        order = np.argsort(rows, kind="stable")
        places, at = _gather(places[order], np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(long)))]), which)
        anew = np.flatnonzero(long[which] | (ta.totals(_skipped(places, np.repeat(keys, np.diff(at)), dropout), at) > 0))
        again, again_ends = _merge_all(vocab, *_gather(flat, bounds, which[anew]), keys[anew], dropout)
        which = which.copy()
        which[anew] = len(long) + np.arange(len(anew))
        pieces, ends = np.concatenate([pieces, again]), np.concatenate([ends, ends[-1] + again_ends[1:]])
    return _gather(pieces, ends, which)


def decode_texts(vocab: Vocabulary, pieces: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and each text's bounds; the inverse of :func:`encode_texts`."""
    data, at = _gather(vocab.data, vocab.bounds, pieces)
    offsets = at[bounds]
    filled = np.diff(offsets) > 0
    # Encoding puts a space before every text.
    return np.delete(data, offsets[:-1][filled]), offsets - np.concatenate([[0], np.cumsum(filled)])


def encode(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0, copy: Column | None = None) -> DataFrame:
    """``doc_id, n_pieces, pieces`` and ``lossless``: whether they decode to the very text.

    A null or empty text has no pieces. Rows that share a ``doc_id`` have the
    same merges skipped, unless ``copy`` tells them apart.
    """
    rows = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id", *([] if copy is None else [copy])).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        for batch in ta.slices(batches, size=_SLICE):
            data, offsets = ta.utf8(batch["text"])
            pieces, bounds = encode_texts(vocab, batch["text"], batch["key"].to_numpy(), dropout)
            back, at = decode_texts(vocab, pieces, bounds)
            same = np.diff(at) == np.diff(offsets)
            if same.all():
                same = ta.totals(back != data, offsets) == 0
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_pieces": np.diff(bounds), "pieces": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces, pa.int32())), "lossless": same}
            )

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_pieces long, pieces array<int>, lossless boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` of its ``pieces``; null or no pieces give an empty text."""
    rows = encoded.select("doc_id", F.coalesce("pieces", F.array().cast("array<int>")).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(batch["pieces"]).to_numpy(zero_copy_only=False))]).astype(np.int64)
            text = ta.strings(*decode_texts(vocabulary(model), batch["pieces"].flatten().to_numpy(), bounds))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": text.cast(pa.string())})

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def model_bytes(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as pieces, with a tenth of the candidate merges skipped."""
    return encode(read_table(spark, root, "documents"), model_bytes())
