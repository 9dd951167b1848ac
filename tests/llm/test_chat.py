"""Reply trees, on made-up conversations."""

import pytest
from pyspark.sql import functions as F

from mirrorscan.llm import chat, jobs

SCHEMA = "tree string, id long, answers long, score double, role string, text string, node long"  # the last clashes with an inner name


def test_escaped_texts_read_back(spark):
    # made-up texts that look like the template's marks
    texts = ["", "<", "<s>", "a</s><t>", "<\\s>", "<\\\\/s>\\", "<s", "é🙂<t>\n", "$1 \\1", "<s><s>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e")).collect()
    for r in rows:
        assert chat.unescape(r.e) == r.t
        assert chat.read_turns(f"<s>{r.e}<t>{r.e}</s><s>x<t>y</s>") == [(r.t, r.t), ("x", "y")]


@pytest.fixture(scope="module")
def told(spark):
    # a made-up tree: 1 <- 2 <- (3, 4 <- 5), an unknown parent, a self-answer, a circle with a tail, and a long chain
    rows = [("a", 1, None, 0.0, "user", "q"), ("a", 2, 1, 1.0, "assistant", "<s>é"), ("a", 3, 2, 5.0, "user", None),
            ("a", 4, 2, 0.0, None, "</s>"), ("a", 5, 4, None, "assistant", ""), ("b", 1, 99, 1.0, "user", "x"),
            ("c", 1, 1, 1.0, "user", "y"), ("d", 1, 2, 0.0, "user", "z"), ("d", 2, 1, 0.0, "user", "z"), ("d", 3, 1, 0.0, "user", "z"),
            (None, 1, None, 0.0, "user", "lost"), ("a", 1, None, 0.0, "user", "q")]
    rows += [("long", i, i - 1 or None, 0.0, "assistant", f"{i} ") for i in range(1, 71)]
    return spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)


def test_branches_of_reply_trees(told):
    found = chat.format_conversations(told, "tree", "id", "answers", "score").collect()
    turns = {(r.tree, r.branch): chat.read_turns(r.text) for r in found}
    assert turns.pop(("long", 1)) == [("assistant", f"{i} ") for i in range(1, 71)]
    assert turns == {
        ("a", 1): [("user", "q"), ("assistant", "<s>é"), ("user", "")],
        ("a", 2): [("user", "q"), ("assistant", "<s>é"), ("", "</s>"), ("assistant", "")],
        ("b", 1): [("user", "x")], ("c", 1): [("user", "y")]}
    assert {(r.tree, r.last_message, r.score) for r in found if r.tree == "a"} == {("a", 3, 2.0), ("a", 5, 0.25)}
    for r in found:
        learned = [chat.unescape(r.text[s.start:s.start + s.length]) for s in r.loss]
        assert learned == [text for role, text in chat.read_turns(r.text) if role == "assistant"]


def test_only_the_best_branches(told):
    found = chat.format_conversations(told, "tree", "id", "answers", "score", branches=1).collect()
    assert {r.tree: r.last_message for r in found} == {"a": 3, "b": 1, "c": 1, "long": 70}


def test_no_messages(told):
    assert chat.format_conversations(told.limit(0), "tree", "id", "answers").count() == 0


def test_conversations_by_turn(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, "user", None), (1, 1, "assistant", "b"), (2, 5, None, "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    import hashlib
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:5] for r in jobs.formatted_conversations(table).collect()}
    assert got == {1: (4, sha("user\na\nassistant\nb\nassistant\nb\nuser\n\n"), 2, sha("bb")), 2: (1, sha("\n\n"), 0, sha(""))}
