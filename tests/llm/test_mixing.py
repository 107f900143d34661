"""Source mixing against a sequential reading of its rules."""

import pytest
from pyspark.sql import functions as F

from nimbusql.llm import mixing

SCHEMA = "doc_id long, text string, source string, `size` string"


def _targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Give out shares by weight again and again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if shares[s] > most * sizes[s]}
        if not over:
            return capped | shares
        capped |= over


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", "hot", "hot", "hot", None, ""][i % 7], "clash") for i in range(3000)]
    return spark.createDataFrame(rows + [(9001, None, "a", None), (9002, "one", "lonely", None)], SCHEMA)


def test_targets_and_taken_words(docs):
    out = mixing.mix_sources(docs).toPandas()
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    expected = _targets(sizes)
    merged = out.merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    merged["source"] = merged["source"].where(merged["source"].notna(), None)
    assert len(out) == docs.count() and (out["taken"] <= 2 * out["size"]).all()
    for source, rows in merged.groupby("source", dropna=False):
        source = None if source != source else source
        assert rows["target"].iloc[0] == pytest.approx(expected[source])
        assert abs(rows["taken"].sum() - expected[source]) <= rows["size"].max()


def test_reruns_agree_and_the_mix_repeats_rows(docs):
    first, second = (mixing.mix_sources(docs).toPandas().sort_values("doc_id").reset_index(drop=True) for _ in range(2))
    assert first.equals(second)
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == first["taken"].sum()


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
