"""Near-copies, repeated passages and components against brute force."""

import random
import tempfile
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from nimbusql.llm import repeated_spans, similar_texts
from nimbusql.llm.components import components


def _texts():
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 9)))
    base = [word() for _ in range(150)]
    texts = [None, "", " ", "one two", "one two", "one  two", "one two three"]
    for changes in [0, 0, 1, 1, 2, 3, 3, 6, 12, 40]:
        copy = list(base)
        for _ in range(changes):
            copy[rnd.randrange(150)] = word()
        texts.append(" ".join(copy))
    return texts + [" ".join(word() for _ in range(60)) for _ in range(20)] + [" ".join(base[:60] + base[:60])]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")


@pytest.mark.parametrize("block", [512, 3])
def test_every_similar_pair_is_linked(spark, monkeypatch, block):
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", block)
    texts = _texts()
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    groups = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if linked(sets[i], sets[j]):
                groups = [min(groups[i], groups[j]) if g in (groups[i], groups[j]) else g for g in groups]
    expected = {i: (groups[i], sum(bool(linked(sets[i], s)) for j, s in enumerate(sets) if j != i)) for i in range(len(texts))}
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_texts.similar_texts(_docs(spark, texts)).collect()} == expected
    assert similar_texts.similar_texts(_docs(spark, [])).count() == 0


def test_blocks_of_one_group_find_the_same_links():
    rng = np.random.default_rng(0)
    sets = [rng.choice(40, 30, replace=False).astype(np.uint64) for _ in range(30)]
    runs, bounds = np.concatenate(sets), np.arange(31) * 30
    ones, block = np.ones(30, int), np.arange(30) % 2
    whole, _ = similar_texts.link_texts(runs, bounds, ones, None, 0.6)
    across, _ = similar_texts.link_texts(runs, bounds, ones, block, 0.6)
    within = np.zeros(30, int)
    for b in (0, 1):
        at = np.flatnonzero(block == b)
        within[at] = similar_texts.link_texts(np.concatenate([sets[i] for i in at]), np.arange(16) * 30, ones[at], None, 0.6)[0]
    assert whole.sum() > 0 and (whole == across + within).all()


def test_prefixes_shorten_until_recall_is_met():
    assert similar_texts.prefix_length(0.8, 0.999) < similar_texts.prefix_length(0.95, 0.999)


def test_repeated_passages_are_cut(spark):
    texts, length = _texts() + ["z" * 500, "ab" * 99], 150
    raw = [(t or "").encode() for t in texts]
    times = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    out = {r["doc_id"]: r for r in repeated_spans.repeated_spans(_docs(spark, texts), length).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            gone[k : k + length] |= times[b[k : k + length]] > 1
        assert bytes(out[i]["kept"]) == bytes(np.frombuffer(b, np.uint8)[~gone]), i
        assert sum(s["end"] - s["start"] for s in out[i]["spans"]) == gone.sum() and out[i]["n_bytes"] == len(b)
    assert repeated_spans.repeated_spans(_docs(spark, []), length).count() == 0


def test_cover_holds_every_distance():
    assert {(a - b) % repeated_spans.PERIOD for a in repeated_spans.COVER for b in repeated_spans.COVER} == set(range(repeated_spans.PERIOD))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = components(spark.createDataFrame(edges, "a long, b long"), tempfile.mkdtemp(prefix="nimbusql-tests-") + "/c")
    assert {r["node"]: r["root"] for r in got.collect()} == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_one_of_each_group_stays_whatever_its_id(spark):
    texts = _texts()
    copy, other = texts[7], texts[-2]
    rows = [(1, copy), (1, copy), (1, other), (None, copy), (None, texts[-3]), (2, None), (3, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(r["text"] for r in kept) == {copy: 1, other: 1, texts[-3]: 1, None: 2}
