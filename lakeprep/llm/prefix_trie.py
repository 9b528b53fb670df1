"""What conversations share: a trie of their turns.

Many conversations begin alike. The trie has one node for each distinct sequence of
first turns. It is built compacted, as a z-fast trie: an edge spells all turns up to the next
place where conversations part or end. Nodes are found by a hash of the sequence at one
depth, the handle: of the depths on the node's edge, the one that the most powers of two divide.
A binary search over such depths leads a conversation to the edge where it leaves the trie in as many lookups
as its length has bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.numbering import numbered
from lakeprep.llm.tables import empty, stored

# A sequence of turns: 128 bits that name it, and the bytes of its texts.
PREFIX = "struct<a: bigint, b: bigint, bytes: bigint>"
NODE = f"owner bigint, top bigint, above {PREFIX}, label array<{PREFIX}>"
CHUNK = 1_000
NO_IDS = hashlib.sha256(b"").hexdigest()


def _root() -> Column:
    return F.struct(F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("bytes")).cast(PREFIX)


def _fattest(above: Column, to: Column) -> Column:
    """Of the numbers in (``above``, ``to``], the one that the most powers of two divide."""
    return to.bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(above.bitwiseXOR(to))) - 1))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as ``path``, the sequences of its first 1, 2, ... turns.

    A sequence is named by the exclusive or of its turns' hashes, which include their places.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = said.select("conv_id", F.row_number().over(order).alias("depth"), "role", "text")
    hashes = [F.xxhash64(F.lit(half), "depth", "role", "text").alias(half) for half in ("a", "b")]
    hashed = placed.select("conv_id", "depth", *hashes, F.octet_length("text").cast("long").alias("bytes"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    prefix = F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"), F.sum("bytes").over(so_far).alias("bytes"))
    steps = hashed.select("conv_id", "depth", prefix.cast(PREFIX).alias("prefix"))
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "prefix")))["prefix"].alias("path"))
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(paths, "conv_id", "left_anti")
        paths = paths.unionByName(silent.select("conv_id", F.array().cast(f"array<{PREFIX}>").alias("path")))
    return paths


def _leave(pending: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Lead each pending conversation to its exit node.

    Adds ``owner`` and ``top`` of the node (null if the conversation hangs below a node
    without sharing the first turn of an edge), its ``label``, and ``depth``, how far they agree.
    """
    end = F.col("top") + F.size("label")
    handle = _fattest(F.col("top"), end)
    handles = stored(nodes.select(F.get("label", (handle - F.col("top") - 1).cast("int")).alias("handle"), F.col("top").alias("node_top"), end.alias("node_end"), F.element_at("label", -1).alias("extent")), "handles")
    search = pending.selectExpr("*", "depth AS low", "length AS high", "depth AS hit_top", "depth AS hit_end", f"CAST(NULL AS {PREFIX}) AS hit")
    for _ in range(longest.bit_length()):
        open_still = F.col("low") < F.col("high")
        at = F.when(open_still, _fattest(F.col("low"), F.col("high")))
        # A finished search looks up its own id, so that finished ones do not meet in one task.
        asked = F.coalesce(F.get("path", (at - 1).cast("int")), F.struct("conv_id", F.lit(0), F.lit(-1)).cast(PREFIX))
        found = search.withColumn("at", at).withColumn("handle", asked).join(handles, "handle", "left")
        hit = F.col("node_end").isNotNull()
        search = found.select(
            *pending.columns,
            F.when(hit, F.col("node_end")).otherwise(F.col("low")).alias("low"),
            F.when(open_still & ~hit, F.col("at") - 1).otherwise(F.col("high")).alias("high"),
            *[F.when(hit, F.col(new)).otherwise(F.col(old)).alias(old) for new, old in (("node_top", "hit_top"), ("node_end", "hit_end"), ("extent", "hit"))],
        )
    # The last node found is passed if the conversation holds its whole sequence; then one of its children may go on.
    passed = F.col("hit").isNull() | F.coalesce(F.get("path", (F.col("hit_end") - 1).cast("int")) == F.col("hit"), F.lit(False))
    searched = search.withColumn("depth", F.when(passed, F.col("hit_end")).otherwise(F.col("hit_top")))
    first = F.coalesce(F.get("path", F.col("depth").cast("int")), F.struct("conv_id", F.lit(0), F.lit(-1)).cast(PREFIX))
    edges = nodes.select(F.get("label", F.lit(0)).alias("first"), "owner", "top", "label")
    left = searched.select(*pending.columns).withColumn("first", first).join(edges, "first", "left")
    agree = F.size(F.array_intersect("label", "path"))
    return left.withColumn("depth", F.col("depth") + F.when(F.col("top").isNull(), 0).otherwise(agree))


def _split(nodes: DataFrame, left: DataFrame) -> DataFrame:
    """Cut edges where conversations left them or ended."""
    inside = F.col("depth") < F.col("top") + F.size("label")
    cuts = left.where(F.col("top").isNotNull() & inside).groupBy("owner", "top").agg(F.collect_set("depth").alias("cuts"))
    ends = F.sort_array(F.concat(F.coalesce("cuts", F.array().cast("array<bigint>")), F.array(F.col("top") + F.size("label"))))
    pieces = nodes.join(cuts, ["owner", "top"], "left").withColumn("ends", ends).select("*", F.posexplode("ends").alias("piece", "end"))
    start = F.when(F.col("piece") == 0, F.col("top")).otherwise(F.get("ends", F.col("piece") - 1))
    above = F.when(F.col("piece") == 0, F.col("above")).otherwise(F.get("label", (start - F.col("top") - 1).cast("int")))
    label = F.slice("label", (start - F.col("top") + 1).cast("int"), (F.col("end") - start).cast("int"))
    return pieces.select("owner", start.alias("top"), above.alias("above"), label.alias("label"))


def build_trie(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert distinct ``paths`` in batches.

    Returns the compacted nodes and ``conv_id``, ``born``: the depth below which
    a conversation's turns came into the trie with it. Of the conversations that leave the trie
    with the same next turn, a batch inserts one, chosen by hash, and cuts all edges where others
    part; the rest go on from there in the next batch. Their number falls at least by half
    in expectation, so batches grow with the logarithm of the conversations.
    """
    spark = paths.sparkSession
    longest = paths.agg(F.max(F.size("path"))).first()[0] or 0
    nodes = empty(spark, NODE)
    pending = paths.select("conv_id", "path", F.size("path").cast("long").alias("length"), F.lit(0).cast("long").alias("depth"))
    born = None
    while True:
        left = stored(_leave(pending, nodes, longest), "exits")
        going = left.where("depth < length").withColumn("next", F.get("path", F.col("depth").cast("int")))
        chosen = going.groupBy("next").agg(F.min(F.struct(F.xxhash64("conv_id"), "conv_id"))["conv_id"].alias("conv_id")).select("conv_id", F.lit(True).alias("chosen"))
        going = stored(going.join(chosen, "conv_id", "left").select("conv_id", "path", "length", "depth", "chosen"), "going")
        new = going.where("chosen")
        settled = left.where("depth = length").select("conv_id", F.col("length").alias("born")).unionByName(new.select("conv_id", F.col("depth").alias("born")))
        born = settled if born is None else born.unionByName(settled)
        above = F.when(F.col("depth") == 0, _root()).otherwise(F.get("path", (F.col("depth") - 1).cast("int")))
        label = F.slice("path", (F.col("depth") + 1).cast("int"), F.size("path"))
        leaves = new.select(F.col("conv_id").alias("owner"), F.col("depth").alias("top"), above.alias("above"), label.alias("label"))
        nodes = stored(_split(nodes, left).unionByName(leaves), "trie")
        pending = going.where("chosen IS NULL").drop("chosen")
        if pending.isEmpty():
            return nodes, born


def _joined_ids(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids that share an ``end``, ascending and joined by commas.

    The ids of one end may be a large share of all. They are put in order in
    chunks over many tasks; only their text then runs through one digest, chunk by chunk.
    """
    chunk = F.floor(F.col("n") / CHUNK).alias("chunk")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    ordered = numbered(members, ["end"], ["conv_id"]).groupBy("end", chunk).agg(ids).repartition("end").sortWithinPartitions("end", "chunk")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, sha = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if sha:
                        done.append((end, sha.hexdigest()))
                    end, sha = row["end"], hashlib.sha256(row["ids"].encode())
                else:
                    sha.update(f",{row['ids']}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([e for e, _ in done], batch["end"].type), pa.array([d for _, d in done], pa.string())], ["end", "ends_sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([end], batch["end"].type), pa.array([sha.hexdigest()])], ["end", "ends_sha256"])

    return ordered.mapInArrow(digests, f"end {PREFIX}, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; null roles and texts are empty, a null
    turn comes first, turns that share a number are ordered by role and text, and rows without a
    conv_id are left out. ``conversations`` (``conv_id``) may name conversations without
    turns. No conversations give no rows. A conversation's hashes, 24 bytes a turn, must fit in one row.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` below it or itself, ``saved_tokens``
    (bytes of text that need not be processed again if each shared turn is processed once, here and
    below) and ``ends_sha256`` of the conversations that end here.
    """
    known = None if conversations is None else conversations.where("conv_id IS NOT NULL")
    paths = stored(conversation_paths(turns.where("conv_id IS NOT NULL"), known), "paths")
    end = F.coalesce(F.element_at(F.when(F.size("path") > 0, F.col("path")), -1), _root())
    members = paths.select("conv_id", end.alias("end"))
    copies = members.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(copies.join(paths, "conv_id"), "distinct-paths")
    nodes, born = build_trie(distinct)
    children = nodes.groupBy(F.col("above").alias("extent")).agg(F.count(F.lit(1)).alias("n_children"))
    leafless = distinct.join(born, "conv_id").join(children.withColumnRenamed("extent", "end"), "end", "left")
    born_bytes = F.when(F.col("born") == 0, F.lit(0)).otherwise(F.get("path", (F.col("born") - 1).cast("int"))["bytes"])
    walks = leafless.select("conv_id", "copies", "path", "born", F.col("end.bytes").alias("all_bytes"), (F.col("end.bytes") - born_bytes).alias("own_bytes"), F.col("n_children").isNull().cast("long").alias("leaf"))
    steps = F.transform("path", lambda step, i: F.struct((i + 1).cast("long").alias("depth"), step.alias("extent")))
    start = F.array(F.struct(F.lit(0).cast("long").alias("depth"), _root().alias("extent")))
    places = walks.withColumn("at", F.explode(F.concat(start, steps))).drop("path").select("*", "at.*")
    root = distinct.limit(1).select(F.lit(None).cast("long").alias("owner"), F.lit(-1).cast("long").alias("top"), F.lit(None).cast(PREFIX).alias("above"), F.array(_root()).alias("label"))
    edges = stored(nodes.unionByName(root).withColumn("extent", F.element_at("label", -1)), "edges")
    # Each turn was first brought by one conversation; the others need not process it again.
    brought = F.when(F.col("born") < F.col("depth"), F.col("all_bytes")).otherwise(F.col("own_bytes"))
    counts = places.groupBy("extent").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("copies").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("copies") * F.col("all_bytes") - brought).alias("saved"),
    )
    whole = stored(edges.join(counts, "extent").join(children, "extent", "left").join(_joined_ids(members).withColumnRenamed("end", "extent"), "extent", "left"), "edge-counts")
    parents = whole.select(F.col("extent").alias("above"), F.col("conv_id").alias("upper"))
    spelled = whole.join(parents, "above", "left").select("*", F.posexplode("label").alias("place", "prefix"))
    last = F.col("place") == F.size("label") - 1
    before = F.coalesce(F.when(F.col("place") == 0, F.col("above")).otherwise(F.get("label", F.col("place") - 1))["bytes"], F.lit(0))
    return spelled.select(
        "conv_id",
        (F.col("top") + F.col("place") + 1).alias("depth"),
        F.when(F.col("place") == 0, F.col("upper")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.coalesce("n_children", F.lit(0))).otherwise(1).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * before).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", F.lit(NO_IDS))).otherwise(NO_IDS).alias("ends_sha256"),
    )
