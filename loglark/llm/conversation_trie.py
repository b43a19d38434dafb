"""Prefix trie of conversations: which ones begin alike, and what sharing their beginnings saves.

Conversations become sequences of turn codes, which are sorted and cut into
range shards of bounded size. Each shard numbers its turns by a dictionary and
inserts its sequences into a ternary search tree, the middle one first, so that
the siblings under a node form a balanced binary tree. Going over the nodes
from the last to the first adds up members, leaves and savings.

A node whose sequence begins conversations in several shards lies on the edge
of each of them. As the shards are sorted, it is enough to know how many turns
the last sequence of a shard shares with the first one of the next. Each shard
counts such a node only if no earlier shard has it, and the counts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglark.operators.links import stored

WIDTH = 20  # bytes of a turn's code: a 16-byte digest of role and text, then the text's size
TURNS_PER_SHARD = 500_000  # about 300 MB while a shard's tree is built

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = (
    "shard int, owner int, depth long, parent_owner int, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>, ends_sha256 string"
)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has the columns ``conv_id`` (long), ``turn``, ``role`` and
    ``text``; others are ignored. A conversation's turns are ordered by
    ``turn``, NULL first; turns of equal number by a digest of their content.
    NULL in ``role`` or ``text`` counts as empty, and rows without ``conv_id``
    are left out. ``conversations`` may name further ones, which have no turns.

    The node of the first ``depth`` turns has as ``conv_id`` its smallest
    member, so these two columns name it and lead to its text. ``n_convs``
    counts its members, ``n_children`` the nodes one turn longer that continue
    it, and ``n_leaves`` the nodes in its subtree that nothing continues.
    ``saved_tokens`` sums over its subtree the bytes of each node's last text
    that need not be repeated, once for each member but the first.
    ``ends_sha256`` is the digest of the members that end there: their ids in
    ascending order, joined by commas. An empty input gives no rows.

    The turns of one conversation, 20 bytes each, are held by one task.
    """
    sequences = stored(_sequences(turns, conversations))
    size = sequences.agg(F.sum(F.length("turns"))).first()[0] or 0
    shards = 1 + size // (WIDTH * TURNS_PER_SHARD)
    ordered = sequences.repartitionByRange(shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    ordered = stored(ordered.withColumn("shard", F.spark_partition_id()))
    edges = _edges(ordered)
    nodes = stored(ordered.mapInArrow(lambda batches: _shard_nodes(batches, edges), NODES))
    return _merged(nodes)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and the codes of its turns, joined in order."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    code = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    coded = turns.filter("conv_id IS NOT NULL").select("conv_id", F.struct("turn", code.alias("code")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.filter("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda x: F.hex(x["code"])), "")
    return coded.groupBy("conv_id").agg(F.unhex(joined).alias("turns"))


class Edge(NamedTuple):
    """How a shard continues the one before."""

    shard: int
    shared: int  # turns that its first sequence shares with the last one before; -1 if there is none before
    within: int  # turns that all its sequences share
    continues: bool  # whether its first sequence begins with the whole last one before


def _edges(ordered: DataFrame) -> list[Edge]:
    """An entry of three small numbers for each shard that has rows, in order."""
    limits = ordered.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    before = limits.withColumn("before", F.lag("last").over(Window.orderBy("shard")))

    @F.arrow_udf("int")
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([-1 if x is None else _shared(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int32())

    found = before.select("shard", shared("before", "first"), shared("first", "last"), F.length("before"))
    return [Edge(k, n, within, n * WIDTH == size) for k, n, within, size in sorted(map(tuple, found.collect()))]


def _shared(a: bytes, b: bytes) -> int:
    """The number of turns with which both sequences begin."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return int(differ[0] if len(differ) else size) // WIDTH


class SearchTree:
    """Ternary search tree over sequences of turn numbers.

    Node 0 stands for the empty sequence. ``below`` is the root of the binary
    tree of a node's continuations, ``lower`` and ``higher`` its branches, and
    ``parent`` the sequence without its last turn. A node comes after its parent.
    """

    def __init__(self, sequences: list[list[int]]):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.below, self.lower, self.higher = [-1], [-1], [-1]
        self.node = [0] * len(sequences)  # where each sequence ends
        spans = [(0, len(sequences))]
        while spans:
            start, end = spans.pop()
            if start < end:
                middle = (start + end) // 2
                self.node[middle] = self._insert(sequences[middle])
                spans += [(start, middle), (middle + 1, end)]

    def _insert(self, sequence: list[int]) -> int:
        at = 0
        for turn in sequence:
            branch, place = self.below, at
            while (child := branch[place]) >= 0 and self.turn[child] != turn:
                branch, place = self.lower if turn < self.turn[child] else self.higher, child
            if child < 0:
                child = branch[place] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                for links in (self.below, self.lower, self.higher):
                    links.append(-1)
            at = child
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the empty sequence to this one."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def _shard_nodes(batches: Iterator[pa.RecordBatch], edges: list[Edge]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard. Those that other shards have too carry an ``owner``, the first shard that has them."""
    sequences, members, shard = [], [], None
    for batch in batches:
        for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
            if not sequences or sequences[-1] != turns:
                sequences.append(turns)
                members.append([])
            members[-1].append(conv_id)
        shard = batch["shard"][0].as_py() if batch.num_rows else shard
    if shard is None:
        return
    codes = np.frombuffer(b"".join(sequences), f"S{WIDTH}")
    dictionary, numbers = np.unique(codes, return_inverse=True)
    sizes = [int.from_bytes(x.ljust(WIDTH, b"\0")[-4:], "big") for x in dictionary.tolist()]
    ends = np.cumsum([len(x) // WIDTH for x in sequences]).tolist()
    numbers = numbers.tolist()
    tree = SearchTree([numbers[a:b] for a, b in zip([0, *ends], ends)])

    place = [x.shard for x in edges].index(shard)
    after = edges[place + 1] if place + 1 < len(edges) else Edge(-1, -1, -1, False)
    first, last = tree.path(tree.node[0]), tree.path(tree.node[-1])
    owner: dict[int, int] = {node: shard for node in last[: after.shared + 1]}
    known = first[: edges[place].shared + 1]
    start = place - 1
    for node in reversed(known):
        while min(edges[start].shared, edges[start].within) >= tree.depth[node]:
            start -= 1
        owner[node] = edges[start].shard

    count = len(tree.turn)
    is_new = [1] * count
    for node in known:
        is_new[node] = 0
    convs, least, own = [0] * count, [None] * count, [[]] * count
    for node, ids in zip(tree.node, members):
        convs[node], least[node], own[node] = len(ids), ids[0], ids
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):
        if tree.below[node] < 0 and not (after.continues and node == last[-1]):
            leaves[node] = 1
        if node:
            saved[node] += (convs[node] - is_new[node]) * sizes[tree.turn[node]]
            up = tree.parent[node]
            convs[up] += convs[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += is_new[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    for start in range(0, count, 10_000):
        part = range(start, min(count, start + 10_000))
        up = [tree.parent[k] for k in part]
        columns = [
            [shard] * len(part),
            [owner.get(k) for k in part],
            [tree.depth[k] for k in part],
            [owner.get(k) for k in up],
            [least[k] for k in part],
            [None if k < 0 else least[k] for k in up],
            *([x[k] for k in part] for x in (convs, children, leaves, saved)),
            [own[k] if k in owner else None for k in part],
            [None if k in owner else hashlib.sha256(",".join(map(str, own[k])).encode()).hexdigest() for k in part],
        ]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, _TYPES)], _NAMES)


_NAMES = [x.split(" ")[0] for x in NODES.split(", ")]
_TYPES = [
    {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}[x.split(" ")[1]]
    for x in NODES.split(", ")
]


def _merged(nodes: DataFrame) -> DataFrame:
    """Add up the nodes that several shards have, and give all nodes their parent's smallest member."""
    edge = nodes.filter("owner IS NOT NULL")
    ends = (
        edge.select("owner", "depth", "shard", "ends")
        .repartition("owner", "depth")
        .sortWithinPartitions("owner", "depth", "shard")
        .mapInArrow(_digests, "owner int, depth long, ends_sha256 string")
    )
    sums = [F.sum(x).alias(x) for x in COUNTS]
    whole = edge.groupBy("owner", "depth").agg(
        F.max("parent_owner").alias("parent_owner"), F.min("conv_id").alias("conv_id"), *sums
    )
    whole = stored(whole.join(ends, ["owner", "depth"]))
    parents = whole.select(
        F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")
    )
    # Each shard gets its own copy of the parents it refers to, as one of them may have most of all nodes as children.
    copies = edge.select("shard", F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth")).join(
        parents, ["parent_owner", "depth"]
    )
    inner = nodes.filter("owner IS NULL")
    under_edge = inner.filter("parent_owner IS NOT NULL").drop("parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    return (
        inner.filter("parent_owner IS NULL").select(columns)
        .union(under_edge.join(copies, ["shard", "parent_owner", "depth"]).select(columns))
        .union(whole.join(parents, ["parent_owner", "depth"], "left").select(columns))
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the ids that end at each node; they arrive in order, a part from each shard."""
    node, digest, empty = None, hashlib.sha256(), True
    result = lambda: pa.record_batch(
        [pa.array([node[0]], pa.int32()), pa.array([node[1]], pa.int64()), pa.array([digest.hexdigest()])],
        ["owner", "depth", "ends_sha256"],
    )
    for batch in batches:
        for owner, depth, ids in zip(*(batch[x] for x in ("owner", "depth", "ends"))):
            if node != (owner.as_py(), depth.as_py()):
                if node:
                    yield result()
                node, digest, empty = (owner.as_py(), depth.as_py()), hashlib.sha256(), True
            if len(ids):
                digest.update(("," * (not empty) + ",".join(map(str, ids.as_py()))).encode())
                empty = False
    if node:
        yield result()
