"""Prefix trie of conversations: which of them begin with the same turns, and what sharing those turns saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4  # turns that are digested at once
ROOT = bytes(16)
ROWS = 10_000  # per batch that goes back to Spark

PATH = "conv_id long, before binary, node binary, depth long, turns array<binary>, lengths array<long>, last boolean"
STEP = "node binary, parent binary, depth long, length long, n_convs long, conv_id long"


class PrefixTrie(NamedTuple):
    """`nodes`: one row per distinct sequence of first turns; `ends`: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def step(before: bytes, turns: list[bytes]) -> bytes:
    """Digest of the turns up to `before` followed by `turns`, which are at most a block."""
    return hashlib.blake2b(before + b"".join(turns), digest_size=16).digest()


def in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; `schema` is a DDL string of the types used here."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    names, types = [name for name, _ in fields], [kinds[kind] for _, kind in fields]
    held = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), types)], names)

    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield batch()
            held = []
    if held:
        yield batch()


def as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def cut_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of BLOCK turns, from rows (conv_id, turn digest, length) in the order of the turns; one block is held at a time."""

    def blocks() -> Iterator[tuple]:
        conv, before, depth, turns, lengths = None, ROOT, 0, [], []
        for row_conv, turn, length in as_rows(batches):
            if turns and (row_conv != conv or len(turns) == BLOCK):
                node = step(before, turns)
                yield conv, before, node, depth, turns, lengths, row_conv != conv
                before, depth = node, depth + len(turns)
                turns, lengths = [], []
            if row_conv != conv:
                conv, before, depth = row_conv, ROOT, 0
            turns.append(turn)
            lengths.append(length)
        if turns:
            yield conv, before, step(before, turns), depth, turns, lengths, True

    return in_batches(blocks(), PATH)


def cut_into_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of each block, with the node at which it ends and that node's parent."""

    def turns_of_blocks() -> Iterator[tuple]:
        for before, depth, turns, lengths, n_convs, conv in as_rows(batches):
            parent = before
            for i, length in enumerate(lengths, 1):
                node = step(before, turns[:i])
                yield node, parent, depth + i, length, n_convs, conv
                parent = node

    return in_batches(turns_of_blocks(), STEP)


def above_own_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, the nodes above depth `own`, each with what the conversation's own nodes add to it."""

    def nodes() -> Iterator[tuple]:
        for before, depth, turns, own, saved, leaf in as_rows(batches):
            if depth == 0 and own > 0:
                yield ROOT, saved, leaf
            for i in range(1, min(len(turns), own - 1 - depth) + 1):
                yield step(before, turns[:i]), saved, leaf

    return in_batches(nodes(), "node binary, saved long, leaves long")


def shared_turns(paths: DataFrame) -> DataFrame:
    """All nodes below the root, with members counted per block first and per turn only where blocks part.

    A block that is the only one to follow its parent has the same members at each of its turns.
    Only blocks with siblings are grouped again, turn by turn.
    """
    blocks = paths.groupBy("node").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first(F.struct("before", "depth", "turns", "lengths")).alias("block"))
    blocks = blocks.select("node", "block.*", "n_convs", "conv_id").checkpoint()
    only = blocks.groupBy("before").agg(F.count("*").alias("siblings"), F.min("node").alias("node")).where("siblings = 1").select("node", F.lit(True).alias("only"))
    marked = blocks.join(only, "node", "left").checkpoint()
    columns = ["before", "depth", "turns", "lengths", "n_convs", "conv_id"]
    alone = marked.where("only").select(*columns).mapInArrow(cut_into_turns, STEP)
    parted = marked.where("only is null").select(*columns).mapInArrow(cut_into_turns, STEP)
    parted = parted.groupBy("node", "parent", "depth", "length").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return alone.unionByName(parted)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations, from rows (conv_id, turn, role, text).

    Turns go by `turn`, null first, rows of equal `turn` by a digest of their content; a null role
    or text is empty. Each distinct sequence of a conversation's first turns is a node, and
    conversations that start with it are its members. `conversations` (conv_id) may name further
    ones that have no turns; they are members of the root, at depth 0. Rows without a conv_id
    belong to no conversation. Without any conversation there is no node.

    `nodes` has `node` and `parent` (digests), `depth`, `conv_id` and `parent_conv_id` (smallest member
    of the node and of its parent), `n_convs`, `n_children`, `n_leaves` (childless nodes in the
    subtree) and `saved_tokens`: characters of last turns that members beyond the first repeat,
    over the subtree.

    Sums over subtrees need no walk through the levels. The smallest member of a node is also the
    smallest of all nodes below on its own path, so each conversation owns the last part of its
    path. It adds its part to every node above once, and own nodes get sums along the part.
    """
    named = turns.where(F.col("conv_id").isNotNull())
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    digests = named.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), F.length(text).cast("long").alias("length"))
    ordered = digests.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "content")
    paths = ordered.select("conv_id", "content", "length").mapInArrow(cut_into_blocks, PATH).checkpoint()

    ids = named.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    ids = ids.distinct().checkpoint()
    ends = ids.join(paths.where("last").select("conv_id", "node"), "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("length"), "n_convs", "conv_id")
    nodes = root.unionByName(shared_turns(paths)).checkpoint()

    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumn("saved", (F.col("n_convs") - 1) * F.col("length"))
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("own"), F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaf"))
    above = paths.join(owned, "conv_id").where("depth < own").select("before", "depth", "turns", "own", "saved", "leaf").mapInArrow(above_own_nodes, "node binary, saved long, leaves long")
    above = above.groupBy("node").agg(F.sum("saved").alias("saved_above"), F.sum("leaves").alias("leaves_above"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = nodes.withColumn("saved", F.sum("saved").over(below)).withColumn("leaves", F.sum((F.col("n_children") == 0).cast("long")).over(below))
    nodes = nodes.join(above, "node", "left")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    total = lambda own, others: (F.col(own) + F.coalesce(others, F.lit(0))).cast("long")
    nodes = nodes.join(parents, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        total("leaves", "leaves_above").alias("n_leaves"), total("saved", "saved_above").alias("saved_tokens"))
    return PrefixTrie(nodes, ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hex) of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids stream through the task in order, so a node at which very many conversations end needs no more memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            node, state = None, None
            for row_node, conv in as_rows(batches):
                if row_node == node:
                    state.update(b",%d" % conv)
                    continue
                if state is not None:
                    yield node, state.hexdigest()
                node, state = row_node, hashlib.sha256(b"%d" % conv)
            if state is not None:
                yield node, state.hexdigest()

        return in_batches(nodes(), "node binary, ends_sha256 string")

    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")
