"""Conversations from reply trees, formatted for training.

Messages form trees: each names the message that it answers. Every path from a
root to a leaf is one possible conversation. The best-scored paths of each tree
are written out with a template that marks the turns; strings of the template
that occur inside a message are escaped, so the turns can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeprep.llm.tables import stored

TURN = "<|turn|>"
END = "<|end|>"
# Control strings of this template and of common others, which trainers may look for.
CONTROL = ("<|turn|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_HIDE = re.compile("|".join(rf"({re.escape(c[0])}\\*)({re.escape(c[1:])})" for c in CONTROL))
_SHOW = re.compile("|".join(rf"({re.escape(c[0])}\\*)\\({re.escape(c[1:])})" for c in CONTROL))
_READ = re.compile(rf"{re.escape(TURN)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FORMATTED = pa.schema([("tree_id", pa.int64()), ("branch", pa.int32()), ("score", pa.float64()), ("n_turns", pa.int64()), ("text", pa.string()), ("loss_spans", _SPANS)])


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, also of escaped ones."""
    return _HIDE.sub(lambda m: "\\".join(x for x in m.groups() if x is not None), text)


def unescape(text: str) -> str:
    return _SHOW.sub(lambda m: "".join(x for x in m.groups() if x is not None), text)


def format_turns(turns: Iterable[tuple[str | None, str | None]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One text of all turns, and where in it the texts of role ``learned`` stand."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{TURN}{escape((role or '').replace('%', '%25').replace('\n', '%0A'))}\n"
        body = escape(text or "")
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that ``format_turns`` wrote."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(body)) for role, body in _READ.findall(text)]


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree.

    ``messages``: ``tree_id``, ``message_id`` (unique in its tree),
    ``parent_id`` (null for a root) and ``score`` (null counts as 0). A path's
    score is the mean of its messages' scores; ties go to the smaller leaf. Each
    self-join doubles the reach of the paths, so a chain of n messages takes
    log2(n) joins. A message whose parent is missing starts a path of its own. Messages that
    answer each other in a circle, and those below them, have no root and are left out.
    Returns ``tree_id``, ``branch`` (from 1), ``score``, ``path`` (message ids from
    the root).
    """
    known = messages.selectExpr("tree_id", "message_id AS parent_id", "true AS known")
    steps = messages.join(known, ["tree_id", "parent_id"], "left").selectExpr("tree_id", "message_id", "if(known, parent_id, NULL) AS up", "array(message_id) AS path", "coalesce(score, 0D) AS total")
    steps = stored(steps, "paths")
    rising = steps.where("up IS NOT NULL")
    while not rising.isEmpty():
        higher = steps.selectExpr("tree_id", "message_id AS up", "up AS next", "path AS start", "total AS more")
        risen = stored(
            rising.join(higher, ["tree_id", "up"]).selectExpr("tree_id", "message_id", "next AS up", "concat(start, path) AS path", "total + more AS total"),
            "paths",
        )
        risen = risen.where("up IS NULL OR NOT array_contains(path, up)")
        # Paths that have reached their root stay as they are.
        steps = steps.where("up IS NULL").unionByName(risen)
        rising = risen.where("up IS NOT NULL")
    leaves = steps.join(messages.selectExpr("tree_id", "parent_id AS message_id"), ["tree_id", "message_id"], "left_anti")
    leaves = leaves.selectExpr("tree_id", "message_id", "total / size(path) AS score", "path")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id"))
    return leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree_id", "branch", "score", "path")


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path in batch.to_pylist():
            turns = path.pop("turns")
            text, spans = format_turns((turn["role"], turn["text"]) for turn in turns)
            rows.append(path | {"n_turns": len(turns), "text": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
        yield pa.RecordBatch.from_pylist(rows, schema=FORMATTED)


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best paths of each tree of ``messages`` as conversations.

    Besides the columns of ``best_paths``, messages have ``role`` and ``text``;
    nulls are empty. Messages without a tree_id belong to no conversation and are
    left out. Returns per path ``tree_id``, ``branch``, ``score``, ``n_turns``,
    ``text`` and ``loss_spans``, the character ranges of the assistant's texts.
    """
    paths = best_paths(messages.select("tree_id", "message_id", "parent_id", "score"), branches)
    turns = paths.select("tree_id", "branch", "score", F.posexplode("path").alias("position", "message_id"))
    said = turns.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    # A path is one text in the end, so its turns fit in one row.
    whole = said.groupBy("tree_id", "branch", "score").agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))
    return whole.mapInArrow(_write_out, from_arrow_schema(FORMATTED))


def chain(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations, in which each turn answers the one before.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``. Turns that share a number
    are ordered by role and text; a null number comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("message_id", F.row_number().over(order).cast("long"))
    return numbered.selectExpr("conv_id AS tree_id", "message_id", "nullif(message_id - 1, 0) AS parent_id", "0D AS score", "role", "text")
