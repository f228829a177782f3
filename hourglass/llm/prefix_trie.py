"""The prefix trie of a table of conversations: which beginnings they share, and what computing each once would save.

Conversations become paths of turn hashes, equal ones are merged, and the rest
are range-sorted, so that a conversation follows those that it shares most
turns with.  A run of sorted paths is a shard: its trie is written as balanced
parentheses, one pair for each node in depth-first order.  The closing
parenthesis of a node delimits its subtree, so every figure of a subtree is a
difference of running totals.  Neighbouring shards share the nodes on their
common spine; these are added up afterwards, less what both shards counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.tables import settle
from hourglass.session import ship_package

_BLOCK = 64
_SHARD_TURNS = 500_000
_NODE_FIELDS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_characters long, ends_sha256 string")
_NODE_NAMES = [field.split()[0] for field in _NODE_FIELDS.split(", ")]
_IDS_TOGETHER = 1024
_NO_IDS = hashlib.sha256(b"").hexdigest()


class Parentheses:
    """A sequence of balanced parentheses with the lowest excess of every block, of every pair of blocks, and so on."""

    def __init__(self, opens: np.ndarray):
        """``opens`` tells for every position whether a parenthesis opens there."""
        excess = np.cumsum(np.where(opens, 1, -1))
        self.opens = opens
        blocks = 1 << max(0, int(np.ceil(len(excess) / _BLOCK)) - 1).bit_length()
        self.excess = np.full(blocks * _BLOCK, np.iinfo(np.int64).max)
        self.excess[:len(excess)] = excess
        # A binary tree in heap order: the blocks are its leaves.
        self.lowest = np.full(2 * blocks, np.iinfo(np.int64).max)
        self.lowest[blocks:] = self.excess.reshape(-1, _BLOCK).min(axis=1)
        while blocks > 1:
            blocks //= 2
            self.lowest[blocks:2 * blocks] = self.lowest[2 * blocks:4 * blocks].reshape(-1, 2).min(axis=1)

    def _scan(self, place: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first position from ``place`` on, but within its block, where the excess falls to ``goal``, else -1."""
        found, left = np.full(len(place), -1), np.arange(len(place))
        while len(left):
            hit = self.excess[place[left]] <= goal[left]
            found[left[hit]] = place[left[hit]]
            left = left[~hit]
            place[left] += 1
            left = left[place[left] % _BLOCK != 0]
        return found

    def find_close(self, place: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``place`` are closed."""
        goal = self.excess[place] - 1
        found = np.where((place + 1) % _BLOCK == 0, -1, 0)
        near = np.flatnonzero(found == 0)
        found[near] = self._scan(place[near] + 1, goal[near])
        far = np.flatnonzero(found < 0)
        if len(far):
            leaves = len(self.lowest) // 2
            node, goal = leaves + place[far] // _BLOCK, goal[far]
            # Up to the first subtree on the right that goes low enough, then down to its first such block.
            moving = np.arange(len(far))
            while len(moving):
                right = (node[moving] % 2 == 0) & (self.lowest[node[moving] ^ 1] <= goal[moving])
                node[moving[right]] += 1
                moving = moving[~right]
                node[moving] //= 2
            while (node < leaves).any():
                down = np.flatnonzero(node < leaves)
                node[down] = 2 * node[down] + (self.lowest[2 * node[down]] > goal[down])
            found[far] = self._scan((node - leaves) * _BLOCK, goal)
        return found


def _range_minimum(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` between each ``first`` and ``end``, from minima over runs that double in length."""
    size = end - first
    step, length, out = np.frexp(size)[1] - 1, 1, np.empty(len(first), values.dtype)
    for power in range(int(step.max(initial=0)) + 1):
        if power:
            values = np.minimum(values[:-length], values[length:])
            length *= 2
        asked = np.flatnonzero(step == power)
        out[asked] = np.minimum(values[first[asked]], values[end[asked] - length])
    return out


def _spine_keys(path: bytes) -> list[bytes]:
    """A key for each node on a path, from the root down."""
    running, keys = hashlib.md5(), [b""]
    for place in range(0, len(path), 16):
        running.update(path[place:place + 16])
        keys.append(running.digest())
    return keys


def shard_trie(paths: list[bytes], characters: np.ndarray, members: np.ndarray, smallest: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """All nodes of the trie over a run of distinct sorted ``paths`` of 16 bytes a turn.

    ``characters`` holds the text lengths of all turns of all paths in a row.
    Of each path, ``members`` conversations share it, ``smallest`` is the
    smallest of their ids and ``ends`` the hash of all.  Nodes on the first and
    the last path carry a key, as neighbouring shards may hold them too.
    """
    depth = np.array([len(path) // 16 for path in paths])
    first_turn = np.concatenate([[0], np.cumsum(depth)])
    turns = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
    # How many turns each path shares with the one before it.
    both = np.minimum(depth[1:], depth[:-1])
    here = np.repeat(first_turn[1:-1] - np.cumsum(both) + both, both) + np.arange(both.sum())
    there = here - np.repeat(depth[:-1], both)
    differ = np.flatnonzero((turns[here] != turns[there]).any(axis=1))
    begin = np.cumsum(both) - both
    after = np.searchsorted(differ, begin)
    shared = np.minimum(np.concatenate([differ, [len(here)]])[after] - begin, both)

    # Nodes in depth-first order: each path adds those below what it shares; the first one also adds the root.
    skipped = np.concatenate([[-1], shared])
    added = depth - skipped
    node_path = np.repeat(np.arange(len(paths)), added)
    last = np.cumsum(added) - 1
    level = np.arange(len(node_path)) - np.repeat(last - depth, added)
    size = np.where(level > 0, np.concatenate([characters, [0]])[first_turn[node_path] + level - 1], 0)
    closed = np.concatenate([[0], np.cumsum(depth[:-1] - shared)])
    opens = np.zeros(2 * len(level), bool)
    place = np.arange(len(level)) + closed[node_path]
    opens[place] = True

    close = Parentheses(opens).find_close(place)
    node = np.arange(len(level))
    end = node + (close - place + 1) // 2
    at_node = np.zeros(len(level), np.int64)
    at_node[last] = members

    def within(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[first]

    n_convs = within(at_node, node, end)
    leaf_pairs = opens & ~np.concatenate([opens[1:], [False]])
    ids = np.full(len(level), np.iinfo(np.int64).max)
    ids[last] = smallest
    conv_id = _range_minimum(ids, node, end)
    # A node's parent is the last one before it that lies one level higher.
    order = np.lexsort((node, level))
    keys = level[order] * len(level) + order
    parent = order[np.searchsorted(keys, (level - 1) * len(level) + node) - 1]
    parent[0] = 0
    children = np.bincount(parent[1:], minlength=len(level))

    # The first path's nodes come first; the last path has the last node of every level.
    rightmost = order[np.searchsorted(level[order], np.arange(depth[-1] + 1), "right") - 1]
    key, on_spine = np.full(len(level), None, object), np.zeros(len(level), bool)
    for nodes, path in ((node[:depth[0] + 1], paths[0]), (rightmost, paths[-1])):
        key[nodes], on_spine[nodes] = _spine_keys(path), True
    hashes = np.full(len(level), None, object)
    hashes[last] = ends
    root, parent_on_spine = node == 0, on_spine[parent]
    columns = [pa.array(key, pa.binary()), pa.array(key[parent], pa.binary(), mask=root), pa.array(conv_id), pa.array(level),
               pa.array(conv_id[parent], mask=parent_on_spine), pa.array(n_convs), pa.array(children), pa.array(within(leaf_pairs, place, close + 1)),
               pa.array(within((n_convs - 1) * size, node, end)), pa.array(hashes, pa.string())]
    return pa.RecordBatch.from_arrays(columns, _NODE_NAMES)


def shared_spine(before: bytes, after: bytes, characters: list[int]) -> Iterator[tuple]:
    """What two neighbouring shards both counted, for each node that the last path ``before`` and the first one ``after`` share.

    ``characters`` holds the text lengths of the turns of ``after``.  Rows: key,
    n_children, n_leaves, saved_characters, to be added to the sums of both.
    """
    shared = 0
    while before[16 * shared:16 * shared + 16] == after[16 * shared:16 * shared + 16] != b"":
        shared += 1
    # Each shard took one copy of every text off the savings.
    below = np.cumsum([0, *characters[:shared][::-1]])[::-1].tolist()
    for depth, key in enumerate(_spine_keys(after[:16 * shared])):
        yield key, -int(depth < shared), -int(16 * shared == len(before)), below[max(depth - 1, 0)]


def _merged_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Path, text lengths, members, smallest id and hash of all ids of each path; its rows come in order of their ids."""
    path = None
    for batch in batches:
        for new, characters, members, smallest, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if new == path:
                n += members
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                yield path, sizes, n, first, digest.hexdigest()
            path, sizes, n, first, digest = new, characters, members, smallest, hashlib.sha256(ids.encode())
    if path is not None:
        yield path, sizes, n, first, digest.hexdigest()


def _sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Paths with the conversations that share them, up to 1024 neighbouring ids a row: path, characters, members, smallest, ids."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("hash"), F.length(text).alias("characters"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"), F.col("turns.characters").alias("characters"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    near = whole.groupBy("path", F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("near")).agg(
        F.any_value("characters").alias("characters"), F.count("*").alias("members"), F.min("conv_id").alias("smallest"), ids.alias("ids"))
    return near.repartitionByRange("path").sortWithinPartitions("path", "near").drop("near")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = _SHARD_TURNS) -> DataFrame:
    """Every node of the prefix trie of ``turns`` (conv_id, turn, role, text), the textless root included.

    A node is a distinct beginning of conversations and named by the smallest
    conv_id that begins so, with its depth.  Columns: conv_id, depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves in its
    subtree, saved_characters (in its subtree, the text that later
    conversations repeat) and ends_sha256, over the comma-joined ascending ids
    of those that end there.

    Turns are ordered by number, null first, those with one number by a hash.
    Null roles and texts count as empty, repeated rows as turns of their own.
    Rows without conv_id and other columns are ignored.  ``conversations``
    (conv_id) may name conversations that have no turns.  Nothing gives no rows.
    A conversation is held as 20 bytes a turn, never as text; a shard is closed
    after ``shard_turns`` turns.
    """
    border = "shard long, first_path binary, last_path binary, first_characters array<int>"

    def build(batches):
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close():
            paths, sizes, members, smallest, ends = zip(*held)
            nodes = shard_trie(paths, np.concatenate(sizes).astype(np.int64), np.array(members), np.array(smallest), ends)
            edge = [pa.array([(part << 33) + number]), pa.array([paths[0]], pa.binary()), pa.array([paths[-1]], pa.binary()),
                    pa.array([sizes[0]], pa.list_(pa.int32()))]
            names = [field.split()[0] for field in border.split(", ")]
            yield pa.RecordBatch.from_arrays([*nodes.columns, *(pa.nulls(len(nodes), column.type) for column in edge)], [*_NODE_NAMES, *names])
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, column.type) for column in nodes.columns), *edge], [*_NODE_NAMES, *names])

        for path in _merged_copies(batches):
            held.append(path)
            size += len(path[1]) + 1
            if size >= shard_turns:
                yield from close()
                number, held, size = number + 1, [], 0
        if held:
            yield from close()

    def overlap(batches):
        for batch in batches:
            rows = [row for pair in zip(*(column.to_pylist() for column in batch.columns)) for row in shared_spine(*pair)]
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)],
                                             ["key", "n_children", "n_leaves", "saved_characters"])

    ship_package(turns.sparkSession)
    built = settle(_sorted_paths(turns, conversations).mapInArrow(build, f"{_NODE_FIELDS}, {border}"), "trie_shards")
    nodes = built.where("shard is null").select(_NODE_NAMES)
    # One row for each shard.
    edges = built.where("shard is not null").select(
        F.lag("last_path").over(Window.orderBy("shard")).alias("before"), "first_path", "first_characters").where("before is not null")
    twice = edges.mapInArrow(overlap, "key binary, n_children long, n_leaves long, saved_characters long")
    totals = ["n_convs", "n_children", "n_leaves", "saved_characters"]
    spine = settle(nodes.where("key is not null").unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        *(F.max(name).alias(name) for name in ("parent_key", "depth", "ends_sha256")), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in totals)), "trie_spines")
    parents = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("spine_conv_id"))
    names = ["parent_key", "conv_id", "depth", "parent_conv_id", *totals, "ends_sha256"]
    beside = nodes.where("key is null and parent_key is not null").select(names)
    below = beside.union(spine.withColumn("parent_conv_id", F.lit(None).cast("long")).select(names)).join(parents, "parent_key", "left")
    below = below.withColumn("parent_conv_id", F.col("spine_conv_id")).select(names)
    inner = nodes.where("key is null and parent_key is null").select(names)
    return inner.union(below).select("conv_id", "depth", "parent_conv_id", *totals, F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"))
