"""Groups of words that differ by one letter, led by the one that is written most.

One changed, missing or extra letter touches at most one of two letter pairs
that don't overlap, and leaves the word unbroken on one side of the other. So
each word picks two such pairs, the rarest it has, and meets only words that
hold one of them among their own rarest pairs, at the same distance from the
start with everything before it equal, or from the end with everything after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A cost above that of all pairs.
NEVER = 1 << 60


def letter_runs(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters of at least ``min_length``, A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _two_disjoint(pairs: Column) -> Column:
    """Places of the two cheapest pairs that don't overlap, among ``pairs`` (``at`` rising, ``n``).

    ``one`` is the cheapest pair that any later one leaves free, ``held`` the
    pair just passed, ``two`` the best choice so far.
    """
    single = lambda cost, at: F.struct(cost.cast("long").alias("cost"), at.cast("int").alias("at"))
    double = lambda cost, a, b: F.struct(cost.cast("long").alias("cost"), a.cast("int").alias("a"), b.cast("int").alias("b"))
    state = lambda one, held, two: F.struct(one.alias("one"), held.alias("held"), two.alias("two"))
    none = single(F.lit(NEVER), F.lit(-2))

    def step(s: Column, x: Column) -> Column:
        before = F.least(s["one"], s["held"])
        free = F.when(s["held"]["at"] <= x["at"] - 2, before).otherwise(s["one"])
        return state(before, single(x["n"], x["at"]), F.least(s["two"], double(free["cost"] + x["n"], free["at"], x["at"])))

    return F.aggregate(pairs, state(none, none, double(F.lit(NEVER), F.lit(-2), F.lit(-2))), step, lambda s: F.array(s["two"]["a"], s["two"]["b"]))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that differ by exactly one inserted, deleted or replaced code point.

    ``words`` has distinct ``word`` of four code points or more, and ``n``;
    the result ``word, n, near, near_n``.
    """
    length = F.length("word")
    pairs = words.select("word", "n", F.posexplode(F.transform(F.sequence(F.lit(1), length - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("at", "pair"))
    rarity = pairs.groupBy("pair").agg(F.count("*").alias("held_by"))
    ranked = pairs.join(rarity, "pair").groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct(F.col("held_by").alias("n"), "pair", "at"))).alias("pairs"))
    third = F.col("pairs")[2]
    ranked = ranked.withColumn("last", F.struct(third["n"].alias("n"), third["pair"].alias("pair")))
    by_place = F.array_sort(F.transform(F.slice("pairs", 1, 3), lambda x: F.struct(x["at"].alias("at"), x["n"].alias("n"))))
    # Repeated pairs count as one, so that a shift can't push a copy out of the prefix.
    prefix = F.transform(F.filter("pairs", lambda x: F.struct(x["n"].alias("n"), x["pair"].alias("pair")) <= F.col("last")), lambda x: x["at"])

    def unbroken(places: Column) -> DataFrame:
        sides = F.flatten(F.transform(places, lambda at: F.array(
            F.struct(F.lit("start").alias("side"), F.substring("word", F.lit(1), at + 2).alias("part")),
            F.struct(F.lit("end").alias("side"), F.substring("word", at + 1, length).alias("part")),
        )))
        return ranked.select("word", "n", "last", F.explode(sides).alias("key")).select("word", "n", "last", "key.side", "key.part")

    a, b = unbroken(_two_disjoint(by_place)).alias("a"), unbroken(prefix).alias("b")
    close = F.abs(F.length("a.word") - F.length("b.word")) <= 1
    same_key = (F.col("a.side") == F.col("b.side")) & (F.col("a.part") == F.col("b.part"))
    met = a.join(b, same_key & (F.col("a.last") <= F.col("b.last")) & close & (F.levenshtein("a.word", "b.word", 1) == 1))
    ends = lambda x, y: F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
    return met.select(F.explode(F.array(ends("a", "b"), ends("b", "a"))).alias("x")).select("x.*").distinct()


def _roots(links: DataFrame, folder: str) -> DataFrame:
    """The last word reached from each ``word`` through ``form``; every pass doubles the way covered."""
    spark, n = links.sparkSession, 0
    links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/roots-0")
    while not (reached := spark.read.parquet(f"{folder}/roots-{n}")).filter("moved").isEmpty():
        n += 1
        following = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further.write.parquet(f"{folder}/roots-{n}")
    return reached.select("word", "root")


def spelling_groups(occurrences: DataFrame, folder: str, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word written often enough.

    ``occurrences`` has one row with a ``word`` for each time it is written;
    repeated rows count each time and null words don't. Words of fewer than
    ``min_length`` code points (4 at least) or ``min_count`` occurrences take no
    part. ``form`` is the near word with the most occurrences (ties: the smaller
    word), if it has ``factor`` times those of the word; ``root`` is where forms
    lead in the end. ``folder`` must be new and shared by all executors.
    """
    spark = occurrences.sparkSession
    counted = occurrences.filter(F.length("word") >= max(4, min_length)).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    counted.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).write.parquet(f"{folder}/near")
    leads = -F.col("best.less") >= factor * F.col("n")
    near = spark.read.parquet(f"{folder}/near").select(
        "word", "n_near", F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")
    )
    roots = _roots(near.filter("form is not null"), folder)
    out = words.join(near, "word", "left").join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
