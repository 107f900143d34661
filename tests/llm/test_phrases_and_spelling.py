"""Collocations and spelling groups against brute force over small made-up texts."""

import random
import re
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from nimbusql.llm import collocations, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts():
    rnd = random.Random(5)
    words = ["the", "The", "a", "São", "É", "new", "york", "city", "hall", "x" * 300]
    said = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b", "\xa0"]) for _ in range(n))
    rows = [(rnd.choice(["en", "en", "de", None]), said(rnd.randint(1, 60)), "x") for _ in range(60)]
    return [*rows, ("en", None, "x"), ("en", "", "x"), ("fr", " ,; ", "x"), ("en", "new york city hall " * 40, "x"), ("en", "new york city hall " * 40, "x"), ("und", said(2000), None)]


def _counts(rows):
    total, found = Counter(), defaultdict(Counter)
    for lang, text, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    found[lang][tuple(words[i : i + size])] += 1
    return total, found


def _expected(rows, min_count, top):
    total, found = _counts(rows)
    out = []
    for lang, count in found.items():
        kept = {p: a for p, a in count.items() if a >= min_count and len(p) > 1}
        inner = {q[i:j] for q, a in kept.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= count[q[i:j]]}
        scored = []
        for p, a in kept.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_words, min_count, top", [(1 << 21, 4, 2000), (200, 6, 7)])
def test_collocations_equal_brute_force(spark, monkeypatch, shard_words, min_count, top):
    rows = _texts()
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    docs = spark.createDataFrame(rows, "lang string, text string, word string").repartition(3)
    got = collocations.collocations(docs, f"{tempfile.mkdtemp()}/new", min_count=min_count, top=top)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, min_count, top)


def test_registered_collocations_use_a_hundred_occurrences(spark, tmp_path):
    rows = [("en", "red panda . " * 99 + "blue whale . " * 100 + "red . blue", None)]
    spark.createDataFrame(rows, "lang string, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in collocations.document_collocations(spark, str(tmp_path)).collect()]
    assert got == _expected(rows, 100, 2000) == [("en", 1, "blue whale", 100, 101, 100, 400, 3960)]


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    words = spark.createDataFrame([(0, "en", "a", big - 1), (1, "en", "b", big - 2)], "word_id long, lang string, word string, n long")
    phrases = spark.createDataFrame([([0, 1], big - 7)], "phrase array<long>, n long")
    totals = spark.createDataFrame([("en", 3 * big + 1)], "lang string, n long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *a: (words, phrases, totals))
    assert collocations.collocations(words, "").head().score == 1000 * (big - 7) * (3 * big + 1) // ((big - 1) * (big - 2))


def test_index_intervals_count_every_phrase():
    """Without any limit, the intervals of one text hold all its phrases and their counts."""
    rnd = random.Random(2)
    text = "".join(rnd.choice(["a ", "b ", "c ", ". "]) for _ in range(400))
    words, last = collocations.pieces(pa.array([text]))
    coded = words.dictionary_encode()
    names = coded.dictionary.to_pylist()
    found = collocations.Intervals(collocations.last_column(coded.indices.to_numpy() + 1, last, 4), pa.array(range(len(names))).to_numpy())
    _, count = _counts([("en", text, None)])
    for size in range(1, 6):
        assert {tuple(names[i] for i in p): n for p, n in zip(found.phrases, found.counts, strict=True)} == {p: n for p, n in count["en"].items() if len(p) == size}
        found.extend()


def test_no_texts_give_no_phrases_and_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.collocations(docs, f"{tempfile.mkdtemp()}/new").count() == 0
    assert spelling.spelling_groups(spelling.letter_runs(docs), f"{tempfile.mkdtemp()}/new").count() == 0


def _spelling_expected(count):
    near = {w: {v for v in count if v != w and _one_apart(v, w)} for w in count}
    form = {w: min(vs, key=lambda v: (-count[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if count[v] >= 5 * count[w]}
    out = []
    for w in count:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, count[w], len(near[w]), count.get(form.get(w))))
    return sorted(out, key=lambda r: r[0])


def _one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_equal_brute_force(spark):
    rnd = random.Random(3)
    count = {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "abababab": 7, "babababa": 9, "ababababa": 40, "é" * 6: 6, "é" * 5 + "à": 30, "z" * 700: 5, "z" * 701: 26}
    for _ in range(60):
        word = "".join(rnd.choice("abcé") for _ in range(rnd.randint(6, 9)))
        for _ in range(5):
            count[word] = rnd.choice([5, 6, 25, 30, 150])
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "a", "b", "cé"]) + word[at + 1 :]
            word = word if len(word) >= 6 else word + "abc"
    rows = [(w, "x") for w, n in count.items() for _ in range(n)] + [(None, "x"), ("", "x"), ("short", "x"), *[("fourtimes", "x")] * 4]
    got = spelling.spelling_groups(spark.createDataFrame(rows, "word string, near string"), f"{tempfile.mkdtemp()}/new")
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == _spelling_expected(count)


def test_letter_runs_are_maximal_and_lower_only_latin_capitals(spark):
    docs = spark.createDataFrame([(1, "Élan ABCDEFg-hijklm ÉCOLES x2abcdefš"), (2, None), (2, "")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["abcdefg", "hijklm", "École".upper().translate(LOWER) + "s", "abcdef"]
