"""Conversations as training texts of bounded size, with the parts to learn from.

A running sum of each conversation's tokens deals its turns into spans. Every
span becomes one text: the system turn, a few turns repeated from the span
before, then the span's own turns. Only assistant texts that appear for the
first time are marked for learning, so none is learnt twice.

Each turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside texts get a backslash after their first character, one more if
they have some already, which reading takes away again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers of chat models read as control tokens: those of this template and of other common ones.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Tokens that a turn takes besides its text.
MARKS = 4

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """The text without any control string; :func:`unescape` gives it back exactly."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_TAILS}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_TAILS}))", "$1")


def estimated_tokens(text: Column) -> Column:
    """A token for every four letters or fewer of a word, every digit and every other mark."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,4}|[^\s\p{L}\p{M}]"))


def _spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Number each turn's span. A span holds one turn or fits what the system turn and the history leave.

    Spans close where the running sum passes a multiple of three quarters of
    that room, and around every turn of over one quarter; so no turn has to
    know where earlier spans closed.
    """
    whole, ordered = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("place")
    own = F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))
    system = F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(whole)
    turns = turns.withColumn("room", F.greatest(F.lit(budget - history) - system, F.lit(budget // 4)).cast("long"))
    turns = turns.withColumn("total", F.sum(own).over(whole)).withColumn("passed", F.sum(own).over(ordered))
    large = ~F.col("is_system") & (F.col("tokens") > F.col("room") / 4)
    turns = turns.withColumn("large", large).withColumn("cell", F.floor((F.col("passed") - 1) / F.greatest(F.col("room") * 3 / 4, F.lit(1))))
    before = F.lag(F.struct("cell", "large", "is_system")).over(ordered)
    closed = F.col("large") | before["large"] | (before["cell"] != F.col("cell"))
    opens = F.coalesce((F.col("total") > F.col("room")) & ~before["is_system"] & closed, F.lit(False))
    return turns.withColumn("opens", opens).withColumn("span", F.sum(F.col("opens").cast("long")).over(ordered))


def training_texts(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Conversations as texts of about ``budget`` tokens or fewer: ``conv_id, part, text, n_repeated, learn, tokens``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns
    stay whole: one of over ``budget`` tokens makes a larger text of its own.
    A first turn by ``system`` opens every part of its conversation; after it
    come up to ``history`` tokens of the part before. ``n_repeated`` counts the
    leading turns that an earlier part has too, and ``learn`` lists ``start``
    and ``end`` (code points, end exclusive) of every assistant text that is new.

    Null texts and roles count as empty and null turns come first; rows that
    share a turn number are ordered by role and text, and repeated rows all
    stay. A task's memory follows the size of one part.
    """
    clean = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    clean = clean.withColumn("tokens", (estimated_tokens(F.col("text")) + MARKS).cast("long"))
    placed = clean.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    spans = _spans(placed.withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system")), budget, history)

    ordered = Window.partitionBy("conv_id").orderBy("place")
    last_span = F.max("span").over(Window.partitionBy("conv_id"))
    to_end = F.sum("tokens").over(Window.partitionBy("conv_id", "span").orderBy(F.desc("place")))
    parts = F.when(F.col("is_system"), F.sequence(F.lit(0).cast("long"), last_span)).when(
        (to_end <= history) & (F.col("span") < last_span), F.array(F.col("span"), F.col("span") + 1)
    ).otherwise(F.array("span"))
    written = spans.withColumn("parts", parts).withColumn("part", F.explode("parts")).withColumn(
        "written", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR), escape(F.col("text")), F.lit(END))
    )
    ordered = Window.partitionBy("conv_id", "part").orderBy("place")
    end = F.sum(F.length("written")).over(ordered) - len(END)
    learn = F.when((F.col("role") == "assistant") & (F.col("part") == F.col("span")), F.struct((end - F.length(escape(F.col("text")))).alias("start"), end.alias("end")))
    turn = F.struct("place", "written", "learn", (F.col("part") != F.col("span")).alias("repeated"), "tokens")
    texts = written.withColumn("learn", learn).groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return texts.select(
        "conv_id",
        "part",
        F.array_join("turns.written", "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.filter("turns.learn", lambda s: s.isNotNull()).alias("learn"),
        F.aggregate("turns.tokens", F.lit(0).cast("long"), lambda s, n: s + n).alias("tokens"),
    )


def read_turns(texts: DataFrame) -> DataFrame:
    """The conversations again, from ``text``, ``n_repeated`` and ``learn`` alone.

    One row per part with its new ``turns`` (``role, text``), ``learnt``, the
    texts to learn from, and ``chars``, the length of what was read.
    """
    # Every turn closes with END, which leaves an empty string behind the last one.
    turns = F.split("text", re.escape(END))
    new = F.slice(turns, F.col("n_repeated") + 1, F.size(turns) - 1 - F.col("n_repeated"))
    role = lambda t: F.substring(F.substring_index(t, SEPARATOR, 1), F.lit(len(START) + 1), F.length(t))
    said = lambda t: F.substring_index(t, SEPARATOR, -1)
    return texts.select(
        "conv_id",
        "part",
        F.transform(new, lambda t: F.struct(unescape(role(t)).alias("role"), unescape(said(t)).alias("text"))).alias("turns"),
        F.transform("learn", lambda s: unescape(F.substring("text", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))).alias("learnt"),
        F.length("text").alias("chars"),
    )


def digests(texts: DataFrame) -> DataFrame:
    """What each conversation says and teaches when read back, as counts and digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts to learn from, end to end.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("part", F.size("turns").alias("n"), turns.alias("said"), F.array_join("learnt", "").alias("learnt"), "chars")
    parts = read_turns(texts).groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("p"))
    total = lambda name: F.aggregate(f"p.{name}", F.lit(0).cast("long"), lambda s, n: s + n)
    learnt = F.array_join("p.learnt", "")
    return parts.select(
        "conv_id",
        total("n").alias("n_turns"),
        F.sha2(F.array_join("p.said", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        total("chars").alias("formatted_chars"),
    )
