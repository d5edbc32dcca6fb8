"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A conversation is the sequence of its turns. Sorted by that sequence, conversations with a common
beginning stand together, and the trie follows from how many turns each one shares with its
neighbour. Blocks of sorted conversations are worked on apart: a union-find takes the edges between
neighbours from the deepest up, and every two components that it merges meet in a branching node.
Nodes that also hold conversations of another block are few. They leave the block's forest under a
name of their own with partial figures, and are merged with their other parts across all blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.shared import stored

KEY_BYTES = 16
BLOCK_TURNS = 1 << 18  # turns and conversations in a block, about
LISTED_TOGETHER = 250  # conversation ids in one piece of a list to be hashed
NO_ENDS = hashlib.sha256().hexdigest()

BLOCKS = "part int, block long, ids binary, lengths binary, keys binary, sizes binary, first_path binary, last_path binary"
NODES = (
    "block long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node binary, parent_node binary, ends array<string>"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): the keys of a conversation's turns in order, joined, and the sizes of their texts."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    grouped = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda one: F.hex(one.key)), "")).alias("path")
    return grouped.select("conv_id", path, F.transform("turns", lambda one: one.size).alias("sizes"))


def pack_blocks(paths: DataFrame) -> DataFrame:
    """Blocks of conversations in the order of their paths, then ids; blocks follow each other by number."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        held, size = [], 0

        def block() -> pd.DataFrame:
            ids, keys, sizes = zip(*held, strict=True)
            lengths = np.array([len(one) // KEY_BYTES for one in keys], np.int64)
            row = (part, (part << 32) + number, np.array(ids, np.int64).tobytes(), lengths.tobytes(), b"".join(keys),
                   np.concatenate(sizes).astype(np.int64).tobytes(), keys[0], keys[-1])
            return pd.DataFrame([row], columns=["part", "block", "ids", "lengths", "keys", "sizes", "first_path", "last_path"])

        for batch in batches:
            for row in zip(batch["conv_id"], batch["path"], batch["sizes"], strict=True):
                held.append(row)
                size += len(row[2]) + 1
                if size >= BLOCK_TURNS:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    return stored(paths.orderBy("path", "conv_id").mapInPandas(packed, BLOCKS), "conversation-blocks")


def shared_turns(one: bytes, other: bytes) -> int:
    """How many leading turns two paths have in common."""
    size = min(len(one), len(other))
    differs = np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)
    return int(differs.argmax() if differs.any() else size) // KEY_BYTES


def block_edges(blocks: DataFrame) -> DataFrame:
    """(block, shared_left, shared_right): turns that a block's first and last conversation share with their
    neighbours in other blocks; -1 where there is no neighbour."""
    spark = blocks.sparkSession
    # A row for each partition of the sort, which has as many as the session's settings allow.
    parts = sorted(blocks.groupBy("part").agg(F.max("block")).collect())
    jumps = [(last, following << 32) for (_, last), (following, _) in pairwise(parts)]
    jumps = spark.createDataFrame([*jumps, *((last, None) for _, last in parts[-1:])], "block long, jump long")
    following = F.when(F.col("last"), F.col("jump")).otherwise(F.col("block") + 1).alias("next")
    ends = blocks.select("block", "last_path").join(F.broadcast(jumps.withColumn("last", F.lit(True))), "block", "left")

    @F.pandas_udf("long")
    def shared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([shared_turns(*pair) for pair in zip(left, right, strict=True)], dtype="int64")

    pairs = ends.select("block", following, "last_path").join(blocks.select(F.col("block").alias("next"), "first_path"), "next")
    pairs = stored(pairs.select("block", "next", shared("last_path", "first_path").alias("shared")), "block-edges")
    sides = pairs.select("block", F.col("shared").alias("shared_right"), F.lit(None).cast("long").alias("shared_left"))
    sides = sides.union(pairs.select("next", F.lit(None).cast("long"), "shared"))
    return sides.groupBy("block").agg(F.max("shared_left").alias("shared_left"), F.max("shared_right").alias("shared_right"))


def neighbour_lcps(lengths: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many leading turns each conversation of a block shares with the next one."""
    common = np.minimum(lengths[1:], lengths[:-1])
    edge = np.repeat(np.arange(len(common)), common)
    depth = np.arange(len(edge)) - np.repeat(np.cumsum(common) - common, common)
    differs = keys[starts[:-1][edge] + depth] != keys[starts[1:][edge] + depth]
    np.minimum.at(common, edge[differs], depth[differs])
    return common


def prefix_names(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes on a path, from the root down to ``depth``."""
    digest, names = hashlib.md5(), []
    for at in range(depth + 1):
        names.append(digest.copy().digest())
        digest.update(path[at * KEY_BYTES : (at + 1) * KEY_BYTES])
    return names


class Forest:
    """The trie of one block's conversations.

    Every node starts as the end of one conversation. ``bottom`` is its depth; once the node hangs on another
    one, ``top`` is the depth below that, and it stands for the unbranched nodes in between as well. Figures are
    partial where the block's first or last conversation shares turns with another block: a node, child
    or leaf that began in an earlier block isn't counted again.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, sizes: np.ndarray, left: int, right: int) -> None:
        self.ids, self.lengths, self.left, self.right = ids, lengths, left, right
        self.starts = np.cumsum(lengths) - lengths
        self.bytes_to = np.concatenate(([0], np.cumsum(sizes)))
        n = self.n = len(ids)
        self.bottom, self.top, self.parent = lengths.tolist(), [0] * n, [-1] * n
        self.convs, self.least = [1] * n, ids.tolist()
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        self.first, self.last = list(range(n)), list(range(n))
        self.same_as = list(range(n))  # nodes of equal conversations become one
        self._grow(neighbour_lcps(lengths, self.starts, keys))

    def _size(self, member: int, above: int, depth: int) -> int:
        """Bytes of a conversation's texts from below depth ``above`` down to ``depth``."""
        start = self.starts[member]
        return int(self.bytes_to[start + max(depth, above, 0)] - self.bytes_to[start + max(above, 0)])

    def _close(self, node: int, above: int) -> tuple[int, int]:
        """End a node below depth ``above``: whether it counts as a child there, and what its part of the trie saves."""
        self.top[node] = above + 1
        bottom, first = self.bottom[node], self.first[node]
        if not self.children[node] and not self._continues_right(node, bottom) and not self._holds_children(node):
            self.leaves[node] = 1
        saved = self.saved[node] + (self.convs[node] - 1) * self._size(first, above, bottom)
        if first == 0:
            saved += self._size(first, above, min(bottom, self.left))
        return int(not (first == 0 and above + 1 <= self.left)), saved

    def _continues_right(self, node: int, depth: int) -> bool:
        return self.last[node] == self.n - 1 and depth <= self.right

    def _holds_children(self, node: int) -> bool:
        return self.lengths[self.last[node]] > self.bottom[node]

    def _take(self, node: int, child: int) -> None:
        is_new, saved = self._close(child, self.bottom[node])
        self.parent[child] = node
        self.children[node] += is_new
        self.saved[node] += saved
        self._add(node, child)

    def _add(self, node: int, other: int) -> None:
        self.convs[node] += self.convs[other]
        self.least[node] = min(self.least[node], self.least[other])
        self.leaves[node] += self.leaves[other]
        self.first[node] = min(self.first[node], self.first[other])
        self.last[node] = max(self.last[node], self.last[other])

    def _grow(self, shared: np.ndarray) -> None:
        """Merge neighbours from the deepest edge up."""
        component, node_of = list(range(self.n)), list(range(self.n))

        def find(member: int) -> int:
            while component[member] != member:
                component[member] = component[component[member]]
                member = component[member]
            return member

        for edge in np.argsort(-shared, kind="stable").tolist():
            depth, one, other = int(shared[edge]), find(edge), edge + 1  # the right component starts at the edge
            a, b = node_of[one], node_of[other]
            if self.bottom[a] == depth == self.bottom[b]:
                self.same_as[b] = a
                self.children[a] += self.children[b]
                self.saved[a] += self.saved[b]
                self._add(a, b)
            elif self.bottom[a] == depth:
                self._take(a, b)
            elif self.bottom[b] == depth:
                self._take(b, a)
                a = b
            else:
                a = self._branch(depth, edge)
                self._take(a, node_of[one])
                self._take(a, b)
            component[other] = one
            node_of[one] = a
        self._close(node_of[0], -1)

    def _branch(self, depth: int, member: int) -> int:
        for values, value in (
            (self.bottom, depth), (self.top, 0), (self.parent, -1), (self.convs, 0), (self.least, self.least[member]), (self.children, 0),
            (self.leaves, 0), (self.saved, 0), (self.first, member), (self.last, member), (self.same_as, len(self.same_as)),
        ):
            values.append(value)
        return len(self.bottom) - 1

    def _ends(self, names: np.ndarray) -> dict[int, np.ndarray]:
        """For each node at which conversations end: their ids, in order."""
        own = names[: self.n]
        order = np.lexsort((self.ids, own))
        cuts = np.flatnonzero(np.diff(own[order])) + 1
        return {int(own[part[0]]): self.ids[part] for part in np.split(order, cuts)}

    def rows(self, block: int, first_path: bytes, last_path: bytes) -> pd.DataFrame:
        """Every node of the block, unbranched ones included."""
        names = np.array(self.same_as)
        while (names[names] != names).any():
            names = names[names]
        kept = np.flatnonzero(names == np.arange(len(names)))
        bottom, top, convs, least, children, leaves, saved, first, last = (
            np.array(values, np.int64)
            for values in (self.bottom, self.top, self.convs, self.least, self.children, self.leaves, self.saved, self.first, self.last)
        )
        parent = np.array(self.parent)
        parent = np.where(parent >= 0, names[parent], -1)
        spans = (bottom - top + 1)[kept]
        node = np.repeat(kept, spans)
        depth = np.arange(len(node)) - np.repeat(np.cumsum(spans) - spans, spans) + top[node]
        at_bottom, starts_block, ends_block = depth == bottom[node], first[node] == 0, last[node] == self.n - 1

        above, start = np.maximum(depth - 1, 0), self.starts[first[node]]
        below = self.bytes_to[start + bottom[node]] - self.bytes_to[start + above]
        left = max(self.left, 0)
        begun = self.bytes_to[start + np.clip(left, above, np.maximum(bottom[node], above))] - self.bytes_to[start + above]
        upper = np.where(depth > top[node], node, parent[node])  # the parent's node; itself between top and bottom

        open_left, open_right = starts_block & (depth <= self.left), ends_block & (depth <= self.right)
        up_left = (depth > 0) & (first[upper] == 0) & (depth - 1 <= self.left)
        up_right = (depth > 0) & (last[upper] == self.n - 1) & (depth - 1 <= self.right)
        from_left, from_right = prefix_names(first_path, self.left), prefix_names(last_path, self.right)

        def named(at_left: np.ndarray, at_right: np.ndarray, depths: np.ndarray) -> list[bytes | None]:
            found = np.full(len(depths), None, object)
            for at in np.flatnonzero(at_left | at_right):
                found[at] = from_left[depths[at]] if at_left[at] else from_right[depths[at]]
            return found

        is_open, digests, lists = open_left | open_right, np.full(len(node), NO_ENDS, object), np.full(len(node), None, object)
        row_of = {int(node[at]): at for at in np.flatnonzero(at_bottom)}
        for one, members in self._ends(names).items():
            listed = [str(member) for member in members.tolist()]
            if is_open[row_of[one]]:
                lists[row_of[one]] = [",".join(listed[at : at + LISTED_TOGETHER]) for at in range(0, len(listed), LISTED_TOGETHER)]
            else:
                digests[row_of[one]] = hashlib.sha256(",".join(listed).encode()).hexdigest()
        return pd.DataFrame({
            "block": block, "depth": depth, "conv_id": least[node],
            "parent_conv_id": pd.array(np.where(depth > 0, least[upper], 0), "Int64").copy(),
            "n_convs": convs[node],
            "n_children": np.where(at_bottom, children[node], 1 - (starts_block & (depth + 1 <= self.left))),
            "n_leaves": leaves[node], "saved_tokens": saved[node] + (convs[node] - 1) * below + starts_block * begun,
            "ends_sha256": digests, "node": named(open_left, open_right, depth), "parent_node": named(up_left, up_right, depth - 1), "ends": lists,
        }).assign(parent_conv_id=lambda found: found["parent_conv_id"].where(found["depth"] > 0))


def grow_forests(blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """The nodes of every block's trie; those with a ``node`` name go on in other blocks."""

    def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, lengths, sizes = (np.frombuffer(data, np.int64) for data in (row.ids, row.lengths, row.sizes))
                keys = np.frombuffer(row.keys, f"V{KEY_BYTES}")
                forest = Forest(ids, lengths, keys, sizes, int(row.shared_left), int(row.shared_right))
                yield forest.rows(row.block, row.first_path, row.last_path)

    found = blocks.drop("part").join(edges, "block", "left").fillna(-1, ["shared_left", "shared_right"])
    return stored(found.mapInPandas(grown, NODES), "forests")


def hash_ends(parts: DataFrame) -> DataFrame:
    """(node, ends_sha256) from the pieces of each node's list, which one task reads in order without holding them."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for one, piece in zip(batch["node"], batch["piece"], strict=True):
                if one != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = one, hashlib.sha256(piece.encode())
                else:
                    digest.update(b"," + piece.encode())
            if done:
                yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    pieces = parts.select("node", "block", F.posexplode("ends").alias("place", "piece"))
    in_order = pieces.repartition("node").sortWithinPartitions("node", "block", "place").select("node", "piece")
    return in_order.mapInPandas(hashed, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of conversations, one row for each distinct sequence of leading turns.

    ``turns`` holds conv_id, turn, role and text; turns follow their number, null first, and turns that
    repeat a number follow in an order that depends on their role and text alone. Turns are equal if role and text
    are; null counts as empty. ``conversations`` may list further ids, of conversations without a turn.

    A node is named by ``conv_id``, the smallest conversation that begins so, and ``depth``, its number of turns; the
    root has depth 0. ``n_convs`` conversations begin so, ``n_children`` nodes follow at once and ``n_leaves`` nodes
    of its subtree (itself included) have none. ``saved_tokens`` is the size in bytes of all texts in the subtree that
    needn't be repeated when shared turns are stored once. ``ends_sha256`` is the digest of the ids, ascending and joined by
    commas, of the conversations that end here. Rows without an id are ignored, repeated rows are further turns, and
    without conversations there is no node. The keys and sizes of a single conversation's turns (24 bytes each, not the
    texts) must fit into a task.
    """
    blocks = pack_blocks(stored(conversation_paths(turns, conversations), "conversation-paths"))
    nodes = grow_forests(blocks, block_edges(blocks))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]

    parts = nodes.where("node IS NOT NULL")
    merged = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_node").alias("parent_node"),
        *[F.sum(name).alias(name) for name in figures],
    )
    merged = stored(merged.join(hash_ends(parts), "node", "left").fillna(NO_ENDS, ["ends_sha256"]), "merged-nodes")
    upper = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    across = merged.join(upper, "parent_node", "left").select(columns)

    # Children look up merged parents within their block, so that the root's many children don't meet in one task.
    upper = parts.select("block", F.col("node").alias("parent_node")).join(upper, "parent_node")
    inside = nodes.where("node IS NULL")
    below = inside.where("parent_node IS NOT NULL").drop("parent_conv_id").join(upper, ["block", "parent_node"]).select(columns)
    return inside.where("parent_node IS NULL").select(columns).union(below).union(across)
