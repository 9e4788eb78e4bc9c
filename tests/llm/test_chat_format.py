"""Reply trees formatted as chats; all turns are made up for the test."""

import random

from pyspark.sql import functions as F

from compraflow.llm import chat_format

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, leaf string"
MARKED = "</s>[INST] ok [/INST] <|im_end|> <\\|im_end|> <\\\\/s> <<SYS>> \\ $1 [x]"


def _back(rows):
    return rows.select("tree_id", "leaf_id", "n_turns", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted").collect()


def _paths(messages):
    """Every root-to-leaf path, by walking up from each leaf."""
    known = {(m[0], m[1]): m for m in messages}
    parents = {(m[0], m[2]) for m in messages}
    for key, m in known.items():
        if key in parents:
            continue
        path = [m]
        while (up := known.get((m[0], path[-1][2]))) and len(path) <= len(known):
            path.append(up)
        if len(path) <= len(known):
            yield path[::-1]


def test_paths_of_random_trees(spark):
    rng = random.Random(8)
    messages = []
    for tree in range(6):
        for i in range(40):
            parent = None if i == 0 else rng.randrange(max(0, i - 3), i)
            messages.append((tree, i, parent, rng.choice(["user", "assistant"]), f"{tree}-{i}", float(rng.randrange(5)), "x"))
    messages += [(9, i, i - 1 if i else 777, "user", str(i), None, None) for i in range(70)]  # a long chain whose root's parent is missing
    messages += [(10, 1, 2, "user", "a", 1.0, None), (10, 2, 1, "user", "b", 1.0, None), (10, 3, 1, "user", "c", 1.0, None)]  # a circle
    expected = {(p[-1][0], p[-1][1]): [(m[3], m[4]) for m in p] for p in _paths(messages)}
    table = spark.createDataFrame([*messages, messages[0]], SCHEMA)
    got = {(r.tree_id, r.leaf_id): [tuple(t) for t in r.turns] for r in _back(chat_format.format_replies(table, None))}
    assert got == expected

    mean = lambda p: sum(m[5] or 0 for m in p) / len(p)
    best = {}
    for p in sorted(_paths(messages), key=lambda p: (-mean(p), p[-1][1])):
        best.setdefault(p[-1][0], p[-1][1])
    assert {r.tree_id: r.leaf_id for r in chat_format.format_replies(table).collect()} == best


def test_control_strings_come_back(spark):
    rows = [(1, 0, "user", MARKED), (1, 1, "assistant", MARKED), (1, 2, MARKED, "línea\n\n\U0001f600"), (1, 3, "assistant", None), (1, 4, None, ""), (1, 4, None, ""), (None, None, "assistant", "sí")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.tree_id: r for r in _back(chat_format.format_conversations(turns))}
    assert [tuple(t) for t in got[1].turns] == [(r[2] or "", r[3] or "") for r in rows[:6]]
    assert got[1].loss == [MARKED, ""] and got[None].loss == ["sí"]
    assert got[1].n_turns == 6
    assert got[1].formatted.count("<|im_end|>") == 6
    assert not any(control in got[1].formatted for control in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(none).count() == 0
