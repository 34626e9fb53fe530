"""Formats conversations for training: one text per path of a reply tree.

A turn is written as ``### role: text</turn>`` and a line end. In roles and
texts a backslash stands before every backslash and before every character that
would start a control string, so the turns can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import materialize

LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_ROLE_CONTROL = re.compile(r"\\|:|#(?=##)|<(?=/turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def format_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the spans (start, end) of it that a model should learn to write."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = f"### {_ROLE_CONTROL.sub(r'\\\g<0>', role)}: "
        body = _CONTROL.sub(r"\\\g<0>", text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}</turn>\n")
        at += len(out[-1])
    return "".join(out), spans


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation; raises ValueError if it isn't one."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on every path from a root to a leaf: tree, leaf, message, height (0 at the leaf).

    ``messages`` has tree, message (unique in its tree) and parent; a parent that
    is null or not in the tree makes a root. Each round joins the paths with
    links twice as long, so a path of n messages takes log2(n) rounds. A message
    whose ancestors form a circle is on no path.
    """
    ids = messages.select("tree", "message", "parent")
    known = ids.select("tree", F.col("message").alias("parent"))
    links = materialize(ids.join(known, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("above")), "chat")
    parents = links.select("tree", F.col("above").alias("message"))
    leaves = ids.join(parents, ["tree", "message"], "left_anti").select("tree", F.col("message").alias("leaf"))
    paths = leaves.select("tree", "leaf", F.col("leaf").alias("message"), F.lit(0).cast("long").alias("height"))
    step, most = 1, links.count()
    while not links.isEmpty():
        if step > most:
            endless = links.select("tree", F.col("message").alias("leaf"))
            return paths.join(endless, ["tree", "leaf"], "left_anti")
        higher = paths.join(links, ["tree", "message"])
        higher = higher.select("tree", "leaf", F.col("above").alias("message"), (F.col("height") + step).alias("height"))
        paths = materialize(paths.union(higher), "chat")
        onward = links.select("tree", F.col("message").alias("above"), F.col("above").alias("next"))
        links = materialize(links.join(onward, ["tree", "above"]).select("tree", "message", F.col("next").alias("above")), "chat")
        step *= 2
    return paths


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One conversation per path of each reply tree, best first.

    ``messages`` has tree, message, parent, role, text and score; null roles and
    texts are empty, null scores 0. A path's score is the mean of its messages';
    ``branches`` keeps that many paths of each tree (all if None), ties going to
    the smaller leaf. Returns tree, leaf, branch (from 1), score, formatted and
    learned, the spans of ``formatted`` that hold the assistant's texts. An empty
    table gives an empty one.
    """
    paths = reply_paths(messages)
    scored = paths.join(messages.select("tree", "message", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "message"])
    ranked = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ranked = ranked.withColumn("branch", F.row_number().over(order))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)

    @F.pandas_udf("formatted string, learned array<struct<start: long, end: long>>")
    def write(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = [format_turns(zip(r, t)) for r, t in zip(roles, texts)]
        return pd.DataFrame({"formatted": [o[0] for o in out], "learned": [[{"start": a, "end": b} for a, b in o[1]] for o in out]})

    text = F.struct((-F.col("height")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.join(ranked, ["tree", "leaf"]).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
    turns = turns.groupBy("tree", "leaf", "branch", "score").agg(F.array_sort(F.collect_list(text)).alias("turns"))
    written = turns.withColumn("written", write("turns.role", "turns.text"))
    return written.select("tree", "leaf", "branch", "score", "written.formatted", "written.learned")


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees, each turn answering the one before.

    Turns with the same number keep an order by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree"), place.alias("message"), "role", "text")
    rows = rows.withColumns({"parent": F.col("message") - 1, "score": F.lit(0.0)})
    return materialize(rows, "chat")
