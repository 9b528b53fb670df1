"""A manifest of a dataset: one digest that vouches for every row.

Each row has a digest. Runs of consecutive digests of a group are digested again,
level by level, until the group has one; the groups' digests are then treated
likewise and give the root. Who holds the root can check a single row with the
few digests beside its way up, without the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.numbering import numbered
from lakeprep.llm.tables import stored

FANOUT = 3
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<left: binary, right: binary>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field's length in bytes and its text, so that no two rows spell the same; ``-`` is a null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _or_nothing(digests: Column) -> Column:
    return F.coalesce(digests, F.lit(b""))


def _climb(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees of all groups at once.

    ``leaves``: ``tree``, ``n`` (place in the tree from 0), ``digest`` and other
    columns. Returns the leaves with ``path``, the digests to the left and right of
    each step up, and the top ``digest`` of each tree. A level is a third of
    the one below it, and joins each node with the computed places of its siblings.
    """
    most = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    slot = F.col("n") % fanout
    up = F.floor(F.col("n") / fanout).cast("long")
    alone = (F.col("n") == 0) & (F.octet_length("right") == 0)
    nodes, levels, tops = leaves, [], []
    while most > 1:
        beside = nodes
        for shift in range(1, fanout):
            other = nodes.select("tree", F.col("n").alias("sibling"), F.col("digest").alias(f"shift{shift}"))
            beside = beside.withColumn("sibling", up * fanout + (slot + shift) % fanout).join(other, ["tree", "sibling"], "left").drop("sibling")
        right = F.concat(*[_or_nothing(F.when(slot + shift < fanout, F.col(f"shift{shift}"))) for shift in range(1, fanout)])
        left = F.concat(*[_or_nothing(F.when(slot + shift >= fanout, F.col(f"shift{shift}"))) for shift in range(1, fanout)])
        level = stored(beside.select(*nodes.columns, left.alias("left"), right.alias("right")), "tree-level")
        levels.append(level)
        tops.append(level.where(alone).select("tree", "digest"))
        # The first node of each run stands for the run on the next level.
        parent = F.unhex(F.sha2(F.concat(_hex(F.col("digest")), _hex(F.col("right"))), 256))
        nodes = level.where((slot == 0) & ~alone).select("tree", up.alias("n"), parent.alias("digest"))
        most = -(-most // fanout)
    top = nodes.select("tree", "digest")
    for finished in tops:
        top = top.unionByName(finished)
    above = nodes.withColumn("path", F.array().cast(STEP))
    for level in reversed(levels):
        higher = above.select("tree", F.col("n").alias("up"), F.col("path").alias("rest"))
        step = F.when(alone, F.array().cast(STEP)).otherwise(F.array(F.struct("left", "right")).cast(STEP))
        joined = level.withColumn("up", up).join(higher, ["tree", "up"], "left")
        above = joined.withColumn("path", F.concat(step, F.coalesce(F.col("rest"), F.array().cast(STEP)))).drop("up", "rest", "left", "right")
    return above, top


def manifest(rows: DataFrame, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``path`` to ``rows``.

    ``rows`` has ``leaf``, the row's digest in hexadecimal (see ``row_digest``),
    which must not be null. Groups are ordered by the bytes of their text, a null
    group first; rows in a group by ``order``, nulls first and ties by digest, so repeated
    rows each keep a place. An empty table gives no rows. Other columns stay.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.unhex("leaf").alias("digest"), F.struct("*").alias("row"))
    leaves, subroots = _climb(numbered(packed, ["tree"], ["order", "digest"]).drop("order"), fanout)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups, roots = _climb(stored(numbered(groups, ["tree"], ["name"]), "subroots"), fanout)
    tops = groups.join(roots.select("tree", F.col("digest").alias("root")), "tree")
    tops = tops.select(F.col("name").alias("tree"), _hex(F.col("digest")).alias("subroot"), _hex(F.col("root")).alias("root"), F.col("path").alias("rest"))
    return leaves.join(tops, "tree").select("row.*", "subroot", "root", F.concat("path", "rest").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to along ``path``; a changed row leads elsewhere."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(_hex(step["left"]), below, _hex(step["right"])), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of the digests that ``path`` holds, from the row's level up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: _hex(F.concat(step["left"], step["right"]))), ""), 256)
