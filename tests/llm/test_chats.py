"""Training texts of conversations, read back and compared. All turns are made up for the tests."""

import hashlib
import random

import pytest

from nimbusql.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def _talks():
    rnd = random.Random(4)
    bits = [*chats.CONTROL, "<\\|im_end|>", "<\\\\/s>", "\\", "<", "[", "\n", "word ", "été ", "1234 ", "👍", "im_end|>"]
    rows = []
    for conv in range(30):
        for turn in range(rnd.randint(1, 14)):
            role = "system" if turn == 0 and conv % 3 else rnd.choice(["user", "assistant", "assistant", "<s>", "system"])
            rows.append((conv, turn, role, "".join(rnd.choice(bits) for _ in range(rnd.choice([0, 3, 20, 90]))), "x"))
    rows += [(50, 0, None, None, None), (50, None, "assistant", "first", None), (50, 0, "user", "", None)]
    return [*rows, (51, 1, "assistant", "twice", "x"), (51, 1, "assistant", "twice", "x"), (52, 0, "system", "long " * 900, "x"), (52, 1, "assistant", "ok", "x")]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(rows):
    talks = {}
    for conv, turn, role, text, _ in rows:
        talks.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    out = []
    for conv, turns in talks.items():
        turns.sort(key=lambda t: (t[0], t[1].encode(), t[2].encode()))
        learnt = "".join(t for _, r, t in turns if r == "assistant")
        out.append((conv, len(turns), _digest("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learnt), _digest(learnt)))
    return sorted(out)


@pytest.mark.parametrize("budget, history", [(2048, 256), (120, 40), (40, 0), (8, 4)])
def test_every_turn_comes_back_and_is_learnt_once(spark, budget, history):
    rows = _talks()
    texts = chats.training_texts(spark.createDataFrame(rows, SCHEMA), budget, history)
    got = chats.digests(texts).collect()
    assert sorted(tuple(r)[:5] for r in got) == _expected(rows)


def test_parts_keep_to_the_budget_and_repeat_little(spark):
    rows = [(1, 0, "system", "be kind", "x")] + [(1, i, ("assistant", "user")[i % 2], "one two three " * (1 + i % 5), "x") for i in range(1, 60)]
    parts = chats.training_texts(spark.createDataFrame(rows, SCHEMA), 100, 30).orderBy("part").collect()
    assert len(parts) > 5
    for n, part in enumerate(parts):
        assert part.part == n and part.tokens <= 100
        assert part.text.startswith("<|im_start|>system<|im_sep|>be kind<|im_end|>")
        assert part.n_repeated >= 1 if n else part.n_repeated == 0
        for span in part.learn:
            assert part.text[: span.start].endswith("<|im_start|>assistant<|im_sep|>") and part.text[span.end :].startswith("<|im_end|>")
    assert sum(p.tokens for p in parts) < 2 * sum(3 * (1 + i % 5) + 4 for i in range(60)) * 1.5


def test_no_control_string_of_a_text_survives(spark):
    rows = [(1, i, "user", c + "\\" + c, "x") for i, c in enumerate(chats.CONTROL)]
    text = chats.training_texts(spark.createDataFrame(rows, SCHEMA)).head().text
    for control in chats.CONTROL:
        assert text.count(control) == (len(rows) if control in (chats.START, chats.SEPARATOR, chats.END) else 0)


def test_formatting_needs_no_python_workers(spark):
    texts = chats.training_texts(spark.createDataFrame(_talks(), SCHEMA))
    plan = chats.digests(texts)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_no_conversations_give_no_texts(spark):
    assert chats.digests(chats.training_texts(spark.createDataFrame([], SCHEMA))).count() == 0
