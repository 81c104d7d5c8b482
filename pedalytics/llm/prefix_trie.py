"""The prefix trie of a conversation corpus: what conversations share from their first turn on.

Each distinct sequence of first turns is a node. Training on the trie instead of
on single conversations saves the tokens of every repeated prefix; the node
table says how many, and where conversations branch.

Conversations, as rows of turn ids, are dealt into shards by the order of their
sequences, so those with common prefixes lie together. Within a shard they form
a padded matrix, sorted with ``lexsort``. A column change mask, OR-accumulated
along the turns, marks where nodes start, and ``reduceat`` sums up every depth.
Only prefixes of a shard's first and last conversation can go on in another
shard. These boundary nodes are put together afterwards: each is charged to one
boundary path, and running sums along the paths give the totals below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.storage import saved

#: Turns in a shard, on average: about 100 MB of a task's memory.
SHARD_TURNS = 1 << 20
#: Columns of the padded matrix that are held at a time.
COLUMNS = 16

_PART = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("path", pa.int64()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()), ("end_of", pa.int64())])
_PART_SQL = ("key binary, parent_key binary, path long, depth long, conv_id long, parent_conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, words long, end_of long")


class PrefixTrie(NamedTuple):
    """``nodes``: a row per node, named by its smallest member ``conv_id`` and its ``depth``.
    ``ends``: for each conversation ``end_of`` the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


class _Shard:
    """Conversations in the order of their sequences, then ids."""

    def __init__(self, table: pa.Table):
        turns = table.column("turns").combine_chunks()
        if isinstance(turns, pa.ChunkedArray):
            turns = turns.chunk(0)
        flat = turns.flatten()
        self.ids = np.stack([flat.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b")], 1)
        self.words = flat.field("words").to_numpy(zero_copy_only=False)
        self.conv = table.column("conv_id").to_numpy()
        offsets = turns.offsets.to_numpy()
        self.start, self.length = (offsets[:-1] - offsets[0]).astype(np.int64), np.diff(offsets).astype(np.int64)
        self.code = self._codes()
        order = self._order()
        self.conv, self.start, self.length = self.conv[order], self.start[order], self.length[order]

    def _codes(self) -> np.ndarray:
        """Small numbers from 1 for the turn ids, in their order."""
        code = np.zeros(len(self.ids), np.int64)
        if len(code):
            order = np.lexsort((self.ids[:, 1], self.ids[:, 0]))
            ids = self.ids[order]
            code[order] = np.cumsum(np.r_[True, (ids[1:] != ids[:-1]).any(1)])
        return code

    def columns(self, rows: np.ndarray, first: int) -> np.ndarray:
        """The next turns of ``rows`` after ``first``, as a matrix padded with 0."""
        place = np.arange(first, first + COLUMNS)
        inside = place < self.length[rows, None]
        return np.where(inside, self.code[np.where(inside, self.start[rows, None] + place, 0)], 0)

    def _order(self) -> np.ndarray:
        """Sort from the last columns to the first, each time only rows that reach so far."""
        rank = np.empty(len(self.conv), np.int64)
        rank[np.argsort(self.conv, kind="stable")] = np.arange(len(rank))
        longest = int(self.length.max())
        for first in range((longest - 1) // COLUMNS * COLUMNS, -1, -COLUMNS) if longest else ():
            rows = np.flatnonzero(self.length > first)
            order = np.lexsort((rank[rows], *self.columns(rows, first).T[::-1]))
            rank[rows[order]] = len(rank) + np.arange(len(rows))
        return np.argsort(rank)

    def nodes(self) -> tuple[dict[str, np.ndarray], list[slice], np.ndarray]:
        """Columns of all nodes from the root down, the slice of each depth, and each row's last node."""
        n = len(self.conv)
        last = np.zeros(n, np.int64)
        levels = [{"conv_id": [self.conv.min()], "n_convs": [n], "parent": [-1], "words": [0], "depth": [0]}]
        slices = [slice(0, 1)]
        new = np.zeros(n, bool)
        new[0] = True
        for first in range(0, int(self.length.max()), COLUMNS):
            rows = np.flatnonzero(self.length > first)
            matrix = self.columns(rows, first)
            change = np.ones(matrix.shape, bool)
            change[1:] = matrix[1:] != matrix[:-1]
            change[1:][np.diff(rows) > 1] = True
            change = np.logical_or.accumulate(np.c_[new[rows], change], axis=1)[:, 1:]
            new[rows] = change[:, -1]
            for column in range(COLUMNS):
                depth = first + column + 1
                reach = self.length[rows] >= depth
                if not reach.any():
                    break
                members, starts = rows[reach], np.flatnonzero(change[reach, column])
                top, count = members[starts], np.diff(np.r_[starts, len(members)])
                base = slices[-1].stop
                levels.append({"conv_id": np.minimum.reduceat(self.conv[members], starts), "n_convs": count,
                               "parent": last[top], "words": self.words[self.start[top] + depth - 1],
                               "depth": np.full(len(top), depth)})
                slices.append(slice(base, base + len(top)))
                last[members] = np.repeat(np.arange(base, base + len(top)), count)
        return {c: np.concatenate([level[c] for level in levels]).astype(np.int64) for c in levels[0]}, slices, last

    def keys(self, row: int) -> list[bytes]:
        """A name for each prefix of a row, the same in every shard."""
        digest = hashlib.blake2b(digest_size=16)
        out = [digest.digest()]
        for turn in self.ids[self.start[row]:self.start[row] + self.length[row]]:
            digest.update(turn.tobytes())
            out.append(digest.digest())
        return out


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a shard, its share of boundary nodes, and where its conversations end."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    shard = _Shard(pa.Table.from_batches(batches))
    node, slices, last = shard.nodes()
    parent, size = node["parent"], len(node["parent"])
    key = np.full(size, None, object)
    paths = []
    for row in (0, len(last) - 1):
        path, at = [], last[row]
        while at >= 0:
            path.append(at)
            at = parent[at]
        paths.append(path[::-1])
        key[path[::-1]] = shard.keys(row)
    inner = np.array([k is None for k in key])

    children = np.bincount(parent[1:], minlength=size)
    leaves = np.where(inner & (children == 0), 1, 0)
    tokens = np.where(inner, (node["n_convs"] - 1) * node["words"], 0)
    for level in slices[:0:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(tokens, parent[level], tokens[level])
    node |= {"n_leaves": leaves, "saved_tokens": tokens, "n_children": np.bincount(parent[1:][inner[1:]], minlength=size)}

    def rows(at: np.ndarray, **more) -> pa.RecordBatch:
        held = {c: node[c][at] for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")}
        held |= {"key": key[at], "parent_key": [key[p] if p >= 0 else None for p in parent[at]]} | more
        return pa.RecordBatch.from_arrays(
            [pa.array(held[f.name], f.type) if f.name in held else pa.nulls(len(at), f.type) for f in _PART], schema=_PART)

    done = np.flatnonzero(inner)
    yield rows(done, parent_conv_id=node["conv_id"][parent[done]])
    number = TaskContext.get().partitionId() * 2
    for side, path in enumerate(paths):
        path = np.array(path)
        again = np.isin(path, paths[0]) if side else np.zeros(len(path), bool)
        yield rows(path, path=np.full(len(path), number + side),
                   **{c: np.where(again, 0, node[c][path]) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")})
    yield pa.RecordBatch.from_arrays(
        [pa.array({"key": key[last], "depth": node["depth"][last], "conv_id": node["conv_id"][last],
                   "end_of": shard.conv}[f.name], f.type)
         if f.name in ("key", "depth", "conv_id", "end_of") else pa.nulls(len(last), f.type) for f in _PART], schema=_PART)


def _joined(parts: DataFrame) -> DataFrame:
    """Boundary nodes with the totals of all shards."""
    merged = parts.groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("words").alias("words"), F.min("path").alias("charged"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    more = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    merged = (merged.join(more, "key", "left").withColumn("n_children", F.expr("n_children + coalesce(more, 0)"))
              .select("*", F.expr("int(n_children = 0)").alias("leaf"), F.expr("(n_convs - 1) * words").alias("tokens")))
    below = Window.partitionBy("path").orderBy(F.desc("depth"))
    charges = (parts.select("path", "key").join(merged.select("key", "depth", "charged", "leaf", "tokens"), "key")
               .select("key", *(F.sum(F.expr(f"if(path = charged, {c}, 0)")).over(below).alias(c) for c in ("leaf", "tokens")))
               .groupBy("key").agg(F.sum("leaf").alias("leaves_below"), F.sum("tokens").alias("tokens_below")))
    return merged.join(charges, "key").select(
        "key", "parent_key", "depth", "conv_id", "n_convs", "n_children",
        F.expr("n_leaves + leaves_below").alias("n_leaves"), F.expr("saved_tokens + tokens_below").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The prefix trie of conversations given as rows ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns go by number, nulls first; equal numbers by role, then by a hash of the
    text. A null role or text is an empty one. Repeated rows are turns of their
    own; rows without ``conv_id`` and other columns are ignored. ``conversations``
    may list further ``conv_id``, so that those without a turn are members of
    the root. Without any conversation there is no node.

    Node columns: ``conv_id`` (smallest member) and ``depth`` (turns from the
    root, 0) name a node; ``parent_conv_id`` with the depth above names its
    parent; ``n_convs`` members, ``n_children``; ``n_leaves`` childless nodes and
    ``saved_tokens`` over its subtree, itself included: for every node the words
    of its last text times the members beyond the first.

    A task holds the turn ids of one shard. A conversation is never split, so
    its turns, at 24 bytes each, must fit in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), True)
    sequences = saved(rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                      .select("conv_id", F.expr("transform(turns, t -> struct(t.a, t.b, t.words))").alias("turns")), "sequences")
    total = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    parts = saved(sequences.repartitionByRange(total // SHARD_TURNS + 1, "turns", "conv_id")
                  .mapInArrow(_parts, _PART_SQL), "trie")

    nodes = parts.where("end_of is null")
    boundary = saved(_joined(nodes.where("path is not null")), "boundary")
    names = boundary.select("key", F.col("conv_id").alias("known"))
    above = names.withColumnRenamed("key", "parent_key")
    shown = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = (nodes.where("path is null").unionByName(boundary, True).join(above, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("known", "parent_conv_id")).select(shown))
    ends = (parts.where("end_of is not null").join(names, "key", "left")
            .select("end_of", F.coalesce("known", "conv_id").alias("conv_id"), "depth"))
    return PrefixTrie(nodes, ends)
