"""Pieces, languages and top scores: round trips, held-out accuracy and brute force."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nimbusql.llm import language, pieces, top_scores

TEXTS = [None, "", " ", "  two  spaces ", "\n\na\n b", "a▁b", "é ﬁ Ａ 日本語 \U0001f600\t x", "x" * 100 + " " + "ab" * 90, "the quick brown fox and the lazy dog " * 9]


@pytest.fixture(scope="module")
def model():
    return pieces.model_bytes()


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")


def test_without_dropout_pieces_are_the_models_own(model):
    vocab, own = pieces.vocabulary(model), SentencePieceProcessor(model_proto=model)
    texts = [t for t in TEXTS if t and pieces.SPACE not in t]
    got, bounds = pieces.encode_texts(vocab, pa.array(texts), np.arange(len(texts)), dropout=0)
    assert [got[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == own.encode(texts)


def test_dropout_varies_pieces_and_decodes_losslessly(spark, model):
    runs = [pieces.encode(_docs(spark, TEXTS), model, 0.3, seed) for seed in (1, 1, 2)]
    first, again, other = ([r["pieces"] for r in run.orderBy("doc_id").collect()] for run in runs)
    assert first == again != other
    assert {r["doc_id"]: r["text"] for r in pieces.decode(runs[0], model).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert all(r["lossless"] for r in runs[0].collect())


def test_every_occurrence_of_a_word_has_draws_of_its_own(model):
    vocab, n = pieces.vocabulary(model), 2000
    got, bounds = pieces.encode_texts(vocab, pa.array(["international"] * n + [" ".join(["throughout"] * n)]), np.arange(n + 1), 0.3)
    alone = Counter(tuple(got[a:b].tolist()) for a, b in zip(bounds[:n], bounds[1:], strict=False))
    starts = np.flatnonzero([vocab.data[vocab.bounds[i]] == 32 for i in got[bounds[n] :]])
    within = Counter(tuple(x.tolist()) for x in np.split(got[bounds[n] :], starts[1:]))
    assert within.total() == n and len(alone) > 30 and len(within) > 30
    symbols = vocab.symbols[[ord(c) for c in " international"]]
    assert alone.keys() <= {tuple(pieces.merge_word(vocab, symbols, int(k), 0.3).tolist()) for k in pieces.ta.mix(np.arange(n, dtype=np.uint64))}


def test_words_merged_together_and_alone_agree(model):
    vocab, rng = pieces.vocabulary(model), np.random.default_rng(0)
    for word in (" throughout", " international", " a", "éa", " mississippi"):
        for key in rng.integers(1, 1 << 62, 20).astype(np.uint64):
            symbols = vocab.symbols[[ord(c) for c in word]]
            grid = np.zeros((1, 16), np.int32)
            grid[0, : len(symbols)] = symbols
            together, _ = pieces.merge_words(vocab, grid, np.array([len(symbols)]), np.array([key]), 0.3)
            assert together.tolist() == pieces.merge_word(vocab, symbols, int(key), 0.3).tolist()


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(0)
    words = {"aa": "the and with from that this which".split(), "bb": "der die und mit von nicht ein".split(), "cc": "ñandú él año según más está".split()}
    rows = [(i, " ".join(rnd.choices(words[lang], k=30)), lang) for i, lang in enumerate(sorted(words) * 40)]
    odd = [(900, None, "aa"), (901, "123 !?", "aa"), (902, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id % 4 <> 2"))
    out = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    assert all(out[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all((out[i]["lang_pred"], out[i]["score"]) == ("und", 0.0) for i in (900, 901, 902))
    assert 0.9 < out[2]["score"] <= 1 and (model.table == 0).mean() > 0.9
    empty = language.train(docs.filter("false"))
    assert {r["lang_pred"] for r in language.predict(docs, empty).collect()} == {"und"}


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-300, 300, (400, 16))
    matrix[7] = matrix[3]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(900, None), (901, [None] * 16), (902, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_scores.top_scores(vectors, vectors.filter("vec_id % 50 = 0 and vec_id < 400"), 5).collect()
    padded = dict(enumerate(matrix.tolist())) | {902: [0] * 16}
    for q in range(0, 400, 50):
        scores = sorted((-int(np.dot(v, matrix[q])), i) for i, v in padded.items() if i != q)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]


def test_reading_stops_early():
    rng = np.random.default_rng(2)
    matrix = rng.integers(-9, 9, (2000, 8))
    matrix[5], matrix[6] = 500, -500
    queries = np.array([np.full(8, 3), np.full(8, -3), np.full(8, 3)])
    found = top_scores.SortedLists(np.arange(2000), matrix).top(queries, np.array([-1, -1, 5]), 1)
    assert [(ids.tolist(), scores.tolist()) for ids, scores in found[:2]] == [([5], [12000]), ([6], [12000])]
    rest = np.delete(matrix, 5, 0) @ queries[2]
    assert found[2][1].tolist() == [rest.max()]


def test_nearest_embeddings_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (900, 12)))]
    rows[100] = (100, [-0.25, None] + [0.1] * 10)
    rows[7], rows[8], rows[9] = (7, None), (8, [float("nan")] * 12), (9, [float("-inf")] + [0.5] * 11)
    rows[300] = (300, [-0.0001] * 12)
    rows[44] = (44, rows[33][1])
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in stored.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (0, 200, 300, 400, 500, 600, 700, 800):
        best = sorted((-sum(a * b for a, b in zip(v, whole[q], strict=True)), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in top_scores.nearest_embeddings(spark, str(tmp_path)).collect()) == expected


def test_a_text_taken_twice_gets_two_segmentations(spark, model):
    text = "the quick brown fox jumps over the lazy dog and runs away from everyone " * 5
    docs = spark.createDataFrame([(1, text, 0), (1, text, 1), (1, text, 1)], "doc_id long, text string, place int")
    first, second, again = (r["pieces"] for r in pieces.encode(docs, model, 0.2, copy=F.col("place")).collect())
    assert first != second == again
    assert {r["text"] for r in pieces.decode(pieces.encode(docs, model, 0.2, copy=F.col("place")), model).collect()} == {text}


def test_training_sample_is_bounded_by_language_and_id(spark, monkeypatch):
    rows = [(i // 3, f"aa bb {i}", "x") for i in range(3000)] + [(i, f"cc dd {i}", "y") for i in range(30)] + [(7, "cc", "y")] * 500
    seen = []
    monkeypatch.setattr(language, "fit_weights", lambda examples, n, training: seen.extend(examples) or (np.zeros((language.FEATURES, n)), np.zeros(n)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    language.train(docs, language.Training(per_language=40, set_aside=10**6))
    assert sorted(label for label, _, _ in seen) == [0] * 39 + [1] * 30
