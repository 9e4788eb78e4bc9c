"""Chat training texts from reply trees.

Messages point at the message they reply to. Every path from a root to a leaf is a
possible conversation; a tree's paths are ranked by the mean score of their messages, and each
chosen path becomes one text with marked turns and a loss mask over what the assistant says.

Paths are found by joining the table of ancestors with itself: each join doubles the
distance that it spans, so their number grows with the logarithm of the longest path. Only
ids take part; the texts are fetched for the chosen paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compraflow.llm.storage import stored

TURN, CONTENT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ASSISTANT = "assistant"
# Control strings of common chat templates, without their first character. In a text each gets a
# backslash after that character, beside those that it already has there, so removing one restores it.
CONTROL = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>"
FORMATTED = ["tree_id", "leaf_id", "n_turns", "formatted", "loss_spans"]


def escape(text: Column) -> Column:
    """The text without any control string; unescape gives it back."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that escape was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The messages of each tree's leading paths: tree, leaf, distance from the leaf, message and rank.

    messages has a struct column tree, message, parent and score (null counts as 0), each (tree,
    message) once. A parent that is null or missing makes a message a root. Paths are ranked by falling
    mean score, ties by leaf; branches=None keeps all. Messages that reply to each other in a
    circle have no root and lie on no path.
    """
    ids = stored(messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total")), "replies")
    known = ids.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    parents = ids.select("tree", "parent").where("parent is not null").distinct()
    nodes = ids.join(known, ["tree", "parent"], "left").select("tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"), "total", F.lit(1).cast("long").alias("n"))
    # The k-th table holds the ancestor 2^k steps up, if there is one, of each message that had one half as far up,
    # and the score of the messages before it. A message without such an ancestor has its whole path's score.
    tables, most = [stored(nodes, "ancestors")], ids.count()
    settled = tables[0].where("up is null")
    while 2 ** len(tables) <= 2 * most and not (near := tables[-1].where("up is not null")).isEmpty():
        far = near.unionByName(settled).select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("n").alias("steps"))
        joined = near.join(far, ["tree", "up"])
        tables.append(stored(joined.select("tree", "message", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("n") + F.col("steps")).alias("n")), "ancestors"))
        settled = settled.unionByName(tables[-1].where("up is null"))
    leaves = settled.join(parents.withColumnRenamed("parent", "message"), ["tree", "message"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("n")), "message")
    ranked = leaves.select("tree", F.col("message").alias("leaf"), F.row_number().over(order).alias("rank"))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    paths = stored(ranked.select("tree", "leaf", "rank", F.col("leaf").alias("message"), F.lit(0).cast("long").alias("distance")), "paths")
    for k, table in reversed(list(enumerate(tables))):
        ups = table.where("up is not null").select("tree", "message", "up")
        higher = paths.join(ups, ["tree", "message"]).select("tree", "leaf", "rank", F.col("up").alias("message"), (F.col("distance") + 2**k).alias("distance"))
        paths = paths.unionByName(stored(higher, "paths"))
    return paths


def _formatted(turns: Column) -> list[Column]:
    """The text of ordered turns and the spans (start, end exclusive, in characters) of what the assistant says."""
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(CONTENT))
    parts = F.transform(turns, lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("text"), (t["role"] == ASSISTANT).alias("loss")))
    text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        first = state["at"] + F.char_length(p["head"])
        last = first + F.char_length(p["text"])
        span = F.struct(first.alias("start"), last.alias("end"))
        return F.struct((last + len(END)).alias("at"), F.when(p["loss"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return [text.alias("formatted"), F.aggregate(parts, start, add, lambda s: s["spans"]).alias("loss_spans")]


def format_replies(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One training text for each tree's leading paths.

    messages: tree_id, message_id, parent_id, role, text, score. Returns FORMATTED: the text of the path
    that ends at leaf_id, from its root on, and the spans of the text that the loss covers. Null
    roles and texts are empty. Of rows that repeat a message the least one counts. Messages without a
    tree_id form one tree; those without a message_id are left out. Other columns are ignored.
    """
    value = F.struct("parent_id", "score", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    once = messages.where("message_id is not null").groupBy(F.struct("tree_id").alias("tree"), F.col("message_id").alias("message")).agg(F.min(value).alias("m"))
    return _format_paths(once.select("tree", "message", F.col("m.parent_id").alias("parent"), "m.score", "m.role", "m.text"), branches)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each conversation of turns (conv_id, turn, role, text), each turn a reply to the one before.

    Every row is a turn, repeated ones too; rows of equal turn are ordered by role and text. See format_replies.
    """
    filled = turns.select(F.struct(F.col("conv_id").alias("tree_id")).alias("tree"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    number = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text"))
    messages = filled.select("tree", number.alias("message"), F.when(number > 1, number - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")
    return _format_paths(messages, 1)


def _format_paths(messages: DataFrame, branches: int | None) -> DataFrame:
    said = reply_paths(messages, branches).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
    turn = F.struct((-F.col("distance")).alias("place"), "role", "text")
    texts = said.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return texts.select(F.col("tree.tree_id").alias("tree_id"), F.col("leaf").alias("leaf_id"), F.size("turns").cast("long").alias("n_turns"), *_formatted(F.col("turns")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    part = lambda t, end, n: unescape(F.regexp_extract(t, rf"(?s)\A(.*?)<\|im_sep\|>(.*){end}\z", n))
    return F.transform(turns, lambda t: F.struct(part(t, r"<\|im_end\|>", 1).alias("role"), part(t, r"<\|im_end\|>", 2).alias("text")))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
