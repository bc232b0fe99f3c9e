"""Conversations as a trie of their beginnings.

Each distinct sequence of first turns is a node.  The trie shows which
conversations share context, and how much text a cache of shared beginnings
saves.

A node is known by a 128-bit digest of its turns.  Counting conversations by
digest gives the nodes themselves; each belongs to its smallest conversation.
What a node contributes to the nodes above it is added up in tables: a task
takes some conversations at a time, gives each distinct digest among their
beginnings a slot by a minimal perfect hash, and adds up from the deepest turn
to the first through an array of parent slots.  The partial sums of all tables
are then added by digest, so neither a first turn that very many conversations
share nor a very long conversation has to fit into one table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import mix
from tarmac.session import materialize

TABLE_ROWS = 200_000  # beginnings per table
_IDS_PER_PIECE = 50_000  # at most, of the ids that are hashed together


class SlotTable:
    """A minimal perfect hash: one slot for each distinct key, none left over.

    Keys are pairs of uint64.  Those alone at their place of a level get its
    next slots, the others go on to another level.  Each slot keeps its key, and
    looking a key up compares it.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        keys = np.unique(np.stack([high, low], axis=1), axis=0)
        self.levels, stored, slots = [], [], 0
        while len(keys):
            size = 2 * len(keys)
            place = self._place(keys[:, 0], keys[:, 1], len(self.levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            slot_at = np.full(size, -1)
            slot_at[place[alone]] = slots + np.arange(alone.sum())
            self.levels.append(slot_at)
            stored.append(keys[alone])
            slots += alone.sum()
            keys = keys[~alone]
        self.keys = np.concatenate(stored) if stored else np.empty((0, 2), np.uint64)

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(high ^ mix(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that have none."""
        found = np.full(len(high), -1)
        left = np.arange(len(high))
        for level, slot_at in enumerate(self.levels):
            slots = slot_at[self._place(high[left], low[left], level, len(slot_at))]
            same = (slots >= 0) & (self.keys[slots, 0] == high[left]) & (self.keys[slots, 1] == low[left])
            found[left[same]] = slots[same]
            left = left[slots < 0]
        return found


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation cut before the first turn and after each one.

    Columns: conv_id, depth (number of turns), high and low (digest of all
    turns), up_high and up_low (of all but the last), size (length of the last
    turn's text) and last (whether the conversation ends there).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("first"), F.xxhash64(text, role).alias("second"), F.length(text).alias("size")
    )
    ids = hashed.select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(True).alias("last")))
    ids = ids.groupBy("conv_id").agg(F.min("last").alias("last"))

    order = Window.partitionBy("conv_id").orderBy("turn", "first", "second")
    placed = hashed.select("conv_id", "first", "second", "size", F.row_number().over(order).alias("depth"), F.lead("size").over(order).isNull().alias("last"))
    # A turn is hashed together with its place, so the XOR over the turns is a digest of their sequence.
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    own = {"high": F.xxhash64("first", "depth", "second"), "low": F.xxhash64("second", "first", "depth")}
    cut = placed.select("conv_id", "depth", "size", "last", *[part.alias(f"own_{name}") for name, part in own.items()])
    cut = cut.select("*", *[F.bit_xor(f"own_{name}").over(so_far).alias(name) for name in own])
    up = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(f"up_{name}") for name in own]
    cut = cut.select("conv_id", "depth", "high", "low", *up, "size", "last")
    start = ids.selectExpr("conv_id", "0 AS depth", "0L AS high", "0L AS low", "null AS up_high", "null AS up_low", "0 AS size", "last")
    return start.unionByName(cut)


def _add_up(batches: Iterator[pa.RecordBatch], table_rows: int) -> Iterator[pa.RecordBatch]:
    """Partial sums by digest from paths and nodes, sorted by conversation and falling depth."""
    waiting, rows, cut = [], 0, None
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= table_rows:
            sums, cut = _sum_table(pa.Table.from_batches(waiting), cut)
            waiting, rows = [], 0
            yield sums
    if rows:
        yield _sum_table(pa.Table.from_batches(waiting), cut)[0]


def _sum_table(rows: pa.Table, cut: tuple | None) -> tuple[pa.RecordBatch, tuple]:
    """(sums by digest, cut) of one table.

    ``cut`` says where the table ends: conversation and depth of its last row,
    and the children, leaves and savings that this row's node has yet to add to
    the node above it.
    """
    column = {name: rows[name].to_numpy() for name in rows.column_names}
    conversation, depth = column["conv_id"], column["depth"]
    high, low = column["high"].view(np.uint64), column["low"].view(np.uint64)
    table = SlotTable(high, low)
    slot, n = table.find(high, low), len(table.keys)
    sums = np.zeros((3, n), np.int64)  # children, leaves, savings
    own = np.zeros(n, np.int64)
    np.add.at(own, slot, column["node"])
    np.add.at(sums[1], slot, column["leaf"])
    np.add.at(sums[2], slot, column["saved"])
    waiting = np.zeros(3, np.int64)
    if cut is not None and conversation[0] == cut[0]:
        above = np.flatnonzero((conversation[:2] == cut[0]) & (depth[:2] == cut[1] - 1))
        if len(above):
            sums[:, slot[above[0]]] += cut[2]
        elif len(depth) == 1 and depth[0] == cut[1]:
            waiting = cut[2]  # the same node again: the one above it is still to come

    parent, level = np.full(n, -1), np.zeros(n, np.int64)
    level[slot] = depth
    step = np.flatnonzero((conversation[1:] == conversation[:-1]) & (depth[1:] < depth[:-1]))
    parent[slot[step]] = slot[step + 1]
    by_level = np.argsort(-level, kind="stable")
    by_level = by_level[parent[by_level] >= 0]
    np.add.at(sums[0], parent[by_level], own[by_level])
    for nodes in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1):
        np.add.at(sums[1], parent[nodes], sums[1, nodes])
        np.add.at(sums[2], parent[nodes], sums[2, nodes])

    # Another conversation may have shown what is above the last node; then nothing is left to add.
    top = slot[-1]
    left = np.array([own[top], *sums[1:, top]]) if parent[top] < 0 else np.zeros(3, np.int64)
    some = np.flatnonzero(sums.any(axis=0))
    keys = table.keys[some].view(np.int64)
    out = pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (keys[:, 0], keys[:, 1], *sums[:, some])], ["high", "low", "n_children", "n_leaves", "saved_tokens"]
    )
    return out, (conversation[-1], depth[-1], left + waiting)


def _digest_ids(ends: DataFrame) -> DataFrame:
    """(high, low, ends_sha256): digest of the ids of all conversations that end at a node.

    Ids are joined in pieces first, and one task then reads the pieces of a
    node one after the other, so a node may have any number of them.
    """
    pieces = ends.groupBy("high", "low", F.floor(F.col("conv_id") / _IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches):
        node, sha = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids")), strict=True):
                if (high, low) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if sha is not None:
                    done.append((*node, sha.hexdigest()))
                node, sha = (high, low), hashlib.sha256(ids.encode())
            yield _digests(done)
        if sha is not None:
            yield _digests([(*node, sha.hexdigest())])

    ordered = pieces.repartition("high", "low").sortWithinPartitions("high", "low", "piece")
    return ordered.select("high", "low", "ids").mapInArrow(digest, "high long, low long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    high, low, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(digests, pa.string())], ["high", "low", "ends_sha256"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, table_rows: int = TABLE_ROWS) -> DataFrame:
    """One row per node, the root (no turns) included.

    Columns: conv_id (smallest conversation that begins so), depth,
    parent_conv_id (conv_id of the node above, null for the root), n_convs,
    n_children, n_leaves (childless nodes from here on), saved_tokens (code
    points that needn't be processed again from here on, if shared turns are
    processed once) and ends_sha256 (digest of the comma-joined ids of the
    conversations that end here).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns go by number, null first; repeated numbers are turns of their own, in
    an order that depends on role and text only.  Null roles and texts count as
    empty; turns without conv_id are left out.  ``conversations`` lists
    conv_ids that count even if they have no turns.  Without any conversation
    there are no nodes.
    """
    paths = materialize(beginnings(turns, conversations), "beginnings")
    nodes = paths.groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("up_high").alias("up_high"),
        F.min("up_low").alias("up_low"),
        F.count("*").alias("n_convs"),
        F.every("last").cast("long").alias("leaf"),
        ((F.count("*") - 1) * F.min("size")).alias("saved"),
    )
    nodes = materialize(nodes, "nodes")
    place = ["conv_id", "depth", "high", "low"]
    listed = nodes.select(*place, F.lit(1).cast("long").alias("node"), "leaf", "saved").unionByName(
        paths.selectExpr(*place, "0L AS node", "0L AS leaf", "0L AS saved")
    )
    ordered = listed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"), F.desc("node"))
    partial = ordered.mapInArrow(
        lambda batches: _add_up(batches, table_rows), "high long, low long, n_children long, n_leaves long, saved_tokens long"
    )
    sums = partial.groupBy("high", "low").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    above = nodes.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(sums, ["high", "low"]).join(_digest_ids(paths.where("last")), ["high", "low"], "left")
    return whole.join(above, ["up_high", "up_low"], "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
