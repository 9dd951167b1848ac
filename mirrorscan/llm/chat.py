"""Turn reply trees into conversations, formatted as training text with a loss mask.

Every message answers at most one other, so messages form trees. Each way from a first message to one that
nobody answered is a branch. Branches are found by joining the reply links with themselves: each join doubles
the reach of a link, so a conversation of 1,000 messages takes ten joins. Branches of a tree are ranked by
the mean score of their messages, and each chosen one becomes one text.

A turn reads ``<s>role<t>text</s>``. Where a text or role holds one of these three marks, a backslash goes behind
the mark's first sign (and one more, if it has some already), so what is a mark and what is text stays certain and
``read_turns`` gives back every text exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IN_TEXT, ESCAPED = r"<(\\*)(s|t|/s)>", r"<\\(\\*)(s|t|/s)>"
TURN = re.compile(r"<s>(.*?)<t>(.*?)</s>", re.DOTALL)


def escape(text: Column) -> Column:
    """The text with its marks made harmless; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), IN_TEXT, r"<\\$1$2>")


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"<\1\2>", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _doubled(links: DataFrame, messages: int) -> tuple[list[DataFrame], DataFrame]:
    """Links over 1, 2, 4 ... replies, and the links that are left once those have more steps than there are messages."""
    reach = []
    while not links.isEmpty() and 1 << len(reach) <= messages:
        reach.append(links)
        onward = links.select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("up_score").alias("top_score"))
        links = links.join(onward, ["tree", "up"]).select(
            "tree", "node", F.col("top").alias("up"), F.col("top_score").alias("up_score")).checkpoint()
    return reach, links


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, height, score): the messages of every branch, ``height`` replies above its last one.

    ``messages`` has (tree, node, parent, score), one row per (tree, node).
    """
    known = messages.select("tree", F.col("node").alias("up"), F.col("score").alias("up_score"))
    links = (messages.filter("parent <> node").select("tree", "node", F.col("parent").alias("up"))
             .join(known, ["tree", "up"]).select("tree", "node", "up", "up_score").checkpoint())
    reach, circling = _doubled(links, messages.count())
    leaves = messages.join(links.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    leaves = leaves.join(circling, ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height"), "score").checkpoint()
    for k, links in enumerate(reach):
        above = paths.join(links, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("height") + (1 << k)).alias("height"), F.col("up_score").alias("score"))
        paths = paths.union(above.checkpoint())
    return paths


def format_conversations(messages: DataFrame, tree_col: str, id_col: str, parent_col: str, score_col: str | None = None,
                         role_col: str = "role", text_col: str = "text", learn_role: str = "assistant",
                         branches: int | None = None) -> DataFrame:
    """One row per branch of a reply tree: (tree, branch, last_message, score, n_turns, text, loss).

    ``branch`` ranks the branches of a tree from 1, best mean score first, ties by smaller last message; only the first
    ``branches`` are formatted if that is given. ``loss`` lists the (start, length) in code points of the texts of
    ``learn_role`` inside ``text``.

    A message is a first one if its parent is null, itself or unknown. Null roles and texts are empty, null scores 0.
    Rows without a tree or id are left out; of rows that share both, the one with the smallest content counts. Messages
    below a circle of replies have no first message and are left out.
    """
    score = F.col(score_col).cast("double") if score_col else F.lit(0.0)
    rows = (messages.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("node"), F.struct(
        F.col(parent_col).alias("parent"), F.coalesce(score, F.lit(0.0)).alias("score"),
        F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("told"))
        .filter("tree is not null and node is not null"))
    links = rows.groupBy("tree", "node").agg(F.min(F.struct("told.parent", "told.score")).alias("link")).select("tree", "node", "link.*")
    paths = reply_paths(links.checkpoint())
    ranked = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    best = paths.groupBy("tree", "leaf").agg(F.avg("score").alias("score")).withColumn("branch", F.row_number().over(ranked))
    if branches is not None:
        best = best.filter(F.col("branch") <= branches)
    turn = rows.groupBy("tree", "node").agg(F.min("told").alias("told")).select(
        "tree", "node", F.coalesce(F.col("told.role") == learn_role, F.lit(False)).alias("learned"),
        F.concat(F.lit("<s>"), escape(F.col("told.role")), F.lit("<t>")).alias("head"), escape(F.col("told.text")).alias("body"))
    placed = paths.drop("score").join(best, ["tree", "leaf"]).join(turn, ["tree", "node"])
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len("</s>")
    placed = placed.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    told = placed.groupBy("tree", "leaf").agg(
        F.first("branch").alias("branch"), F.first("score").alias("score"),
        F.sort_array(F.collect_list(F.struct("start", "learned", "head", "body"))).alias("turns"))
    learned = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
        t["start"].alias("start"), F.length(t["body"]).cast("long").alias("length")))
    return told.select(
        F.col("tree").alias(tree_col), "branch", F.col("leaf").alias("last_message"), "score", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))), "").alias("text"),
        learned.alias("loss"))
