"""A prefix tree of conversations: which openings they share, and what storing each opening once would save.

Every distinct turn gets a number from a dictionary table, so a conversation is an array
of numbers. The arrays are sorted and dealt into ranges. One task builds the tree of its
range as a ternary search tree: turns that may follow the same opening form a binary search
tree of their own, and the middle conversation of every stretch goes in first, which keeps
those trees balanced. Children come after their parents, so one pass backwards adds up
each subtree without recursion.

Only nodes on the first or last path of a range can go on in another range. Their parts are
merged afterwards by a digest of the path; there are at most two paths a range.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordforge.session import Workspace

RANGE_TURNS = 1 << 20
BATCH_NODES = 1 << 16


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before the rest of it."""
    open_ = [(0, n)]
    while open_:
        low, high = open_.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_ += [(middle + 1, high), (low, middle)]


class TurnTree:
    """A ternary search tree over sequences of turn numbers; node 0 is the root, which has no turn.

    ``down`` leads to the turns that follow a node, ``left`` and ``right`` to smaller and
    larger turns after the same opening.
    """

    def __init__(self) -> None:
        self.turn, self.size, self.parent, self.depth = array("q", [0]), array("q", [0]), array("q", [-1]), array("q", [0])
        self.left, self.right, self.down = array("q", [-1]), array("q", [-1]), array("q", [-1])

    def _child(self, node: int, turn: int, size: int) -> int:
        links, at = self.down, node
        while links[at] >= 0:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.left if turn < self.turn[at] else self.right
        links[at] = new = len(self.turn)
        for column, value in ((self.turn, turn), (self.size, size), (self.parent, node), (self.depth, self.depth[node] + 1),
                              (self.left, -1), (self.right, -1), (self.down, -1)):
            column.append(value)
        return new

    def insert(self, turns: Iterable[int], sizes: Iterable[int]) -> int:
        """Adds a sequence and returns the node where it ends."""
        node = 0
        for turn, size in zip(turns, sizes):
            node = self._child(node, turn, size)
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = []
        while node >= 0:
            nodes.append(node)
            node = self.parent[node]
        return nodes[::-1]


def _range_rows(rows: list[tuple[list[int], list[int], int]], shard: int) -> Iterator[dict]:
    """The nodes of one range of sorted ``(turns, sizes, key)``.

    Nodes on the first and the last path carry the digest of their path. Their sums leave out all
    nodes on these paths, which are only complete after merging. A node on both paths counts on the first.
    """
    starts = [i for i in range(len(rows)) if i == 0 or rows[i][0] != rows[i - 1][0]]
    ends = [*starts[1:], len(rows)]
    tree, last = TurnTree(), {}
    for i in _middle_first(len(starts)):
        last[tree.insert(*rows[starts[i]][:2])] = i
    n = len(tree.turn)
    members, children, leaves, saved = (array("q", [0]) * n for _ in range(4))
    smallest = array("q", [(1 << 63) - 1]) * n
    edges = [tree.path(tree.insert(*row[:2])) for row in (rows[0], rows[-1])]
    on_edge = set(edges[0]) | set(edges[1])
    for node in range(n - 1, -1, -1):
        if node in last:
            i = last[node]
            members[node] += ends[i] - starts[i]
            smallest[node] = min(smallest[node], rows[starts[i]][2])
        if node not in on_edge:
            leaves[node] += children[node] == 0
            saved[node] += (members[node] - 1) * tree.size[node]
        up = tree.parent[node]
        if up >= 0:
            members[up] += members[node]
            smallest[up] = min(smallest[up], smallest[node])
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            children[up] += node not in on_edge
    first, counted = shard << 33, set(edges[0])

    def row(node: int, path: int | None, digest: bytes | None, above: bytes | None) -> dict:
        up = tree.parent[node]
        i = last.get(node)
        full = {"node": first + node, "parent": first + up if up >= 0 else None, "path": path, "digest": digest, "above": above,
                "depth": tree.depth[node], "size": tree.size[node], "key": smallest[node], "n_members": members[node],
                "n_children": children[node], "n_leaves": leaves[node], "saved": saved[node],
                "parent_key": None if up < 0 or up in on_edge else smallest[up],
                "ends": None if i is None else [key for _, _, key in rows[starts[i]:ends[i]]]}
        if path is not None and path % 2 and node in counted:
            full.update(n_members=0, n_children=0, n_leaves=0, saved=0, ends=None)
        return full

    for side, nodes in enumerate(edges):
        running, above = hashlib.sha256(), None
        for node in nodes:
            running.update(tree.turn[node].to_bytes(8, "big", signed=True) if node else b"")
            digest = running.digest()
            yield row(node, 2 * shard + side, digest, above)
            above = digest
    for node in range(n):
        if node not in on_edge:
            yield row(node, None, None, None)


_NODES = pa.schema([*((c, pa.int64()) for c in ("node", "parent", "path")), ("digest", pa.binary()), ("above", pa.binary()),
                    *((c, pa.int64()) for c in ("depth", "size", "key", "n_members", "n_children", "n_leaves", "saved", "parent_key")),
                    ("ends", pa.list_(pa.int64()))])
_NODES_DDL = ("node long, parent long, path long, digest binary, above binary, depth long, size long, key long, n_members long, "
              "n_children long, n_leaves long, saved long, parent_key long, ends array<long>")


def _range_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(array("q", turns or ()), array("q", sizes or ()), key) for batch in batches
            for turns, sizes, key in zip(*(batch[c].to_pylist() for c in ("turns", "sizes", "key")))]
    if rows:
        found = []
        for row in _range_rows(rows, TaskContext.get().partitionId()):
            found.append(row)
            if len(found) == BATCH_NODES:
                yield pa.RecordBatch.from_pylist(found, _NODES)
                found = []
        yield pa.RecordBatch.from_pylist(found, _NODES)


def turn_sequences(turns: DataFrame, keys: DataFrame, work: Workspace, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``key, turns, sizes``: each conversation as the dictionary numbers and text lengths of its turns, in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    rows = turns.select(F.col(key).cast("long").alias("key"), F.col(turn).alias("turn"), F.char_length(text).cast("long").alias("size"),
                        F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"))
    # Written once, so that a number never changes when a lost task runs again.
    dictionary = work.keep(rows.select("content").distinct().withColumn("number", F.monotonically_increasing_id()), "dictionary")
    ordered = (rows.join(dictionary, "content").groupBy("key")
               .agg(F.array_sort(F.collect_list(F.struct("turn", "content", "number", "size"))).alias("t")))
    return (keys.select(F.col(key).cast("long").alias("key")).distinct().join(ordered, "key", "left")
            .select("key", F.coalesce("t.number", F.array().cast("array<long>")).alias("turns"), F.coalesce("t.size", F.array().cast("array<long>")).alias("sizes")))


def _merged(edges: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """The complete nodes on the paths between ranges, and ``node, merged, key`` for each of their parts."""
    sums = [F.sum(c).alias(c) for c in ("n_members", "n_children", "n_leaves", "saved")]
    whole = edges.groupBy("digest").agg(F.min("path").alias("owner"), F.min("node").alias("merged"), F.min("key").alias("key"),
                                        F.first("above").alias("above"), F.first("depth").alias("depth"), F.first("size").alias("size"), *sums)
    below = whole.groupBy(F.col("above").alias("digest")).agg(F.count("*").alias("n_below"))
    whole = work.keep(whole.join(below, "digest", "left").withColumn("n_children", F.col("n_children") + F.coalesce("n_below", F.lit(0))), "merged")

    # Each complete node adds its own leaf and savings to all above it, once: on the path that owns it.
    own = F.col("path") == F.col("owner")
    deeper = Window.partitionBy("path").orderBy(F.desc("depth"))
    steps = edges.select("digest", "path").join(whole.select("digest", "owner", "depth", "size", "n_members", "n_children"), "digest").select(
        "digest", F.sum((own & (F.col("n_children") == 0)).cast("long")).over(deeper).alias("leaves"),
        F.sum(F.when(own, (F.col("n_members") - 1) * F.col("size")).otherwise(0)).over(deeper).alias("savings"))
    above = whole.select(F.col("digest").alias("above"), F.col("key").alias("parent_key"), F.col("merged").alias("parent"))
    whole = work.keep(whole.join(steps.groupBy("digest").agg(F.sum("leaves").alias("leaves"), F.sum("savings").alias("savings")), "digest")
                      .join(above, "above", "left"), "paths")
    nodes = whole.select(F.col("merged").alias("node"), "parent", "depth", "key", "parent_key", "n_members", "n_children",
                         (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"), (F.col("saved") + F.col("savings")).alias("saved"))
    return nodes, edges.select("node", "digest").distinct().join(whole.select("digest", "merged", "key"), "digest").drop("digest")


def conversation_tree(turns: DataFrame, keys: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", range_turns: int = RANGE_TURNS) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of all conversations: its nodes, and the conversations that end at each.

    A node is a distinct sequence of first turns (role and text); the root is the empty one.
    ``turns`` has a row per turn, ordered by ``turn`` with null first; rows that share a turn
    follow each other in an order that depends on their content only. A null role or text is
    empty. ``keys`` (default: those of ``turns``) lists the conversations, also those without turns.

    Nodes: ``node, parent, depth, key, parent_key, n_members, n_children, n_leaves, saved``. ``key`` is
    the smallest conversation that starts with the node and ``n_members`` counts them; ``n_leaves`` and
    ``saved`` belong to the whole subtree, itself included. ``saved`` is the number of characters that
    need no storing if every shared turn is kept once. Ends: ``node, part, keys``, the conversations that
    are complete at a node in ascending order over parts; a part is no larger than one range.
    Without conversations both are empty. Null keys take no part.
    """
    spark = turns.sparkSession
    work = Workspace(spark, "conversations")
    turns = turns.filter(F.col(key).isNotNull())
    sequences = work.keep(turn_sequences(turns, turns if keys is None else keys.filter(F.col(key).isNotNull()), work, key, turn, role, text), "sequences")
    total = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, -(-total // range_turns))
    parts = work.keep(sequences.repartitionByRange(ranges, "turns", "key").sortWithinPartitions("turns", "key").mapInArrow(_range_trees, _NODES_DDL), "parts")

    merged, places = _merged(parts.filter("path IS NOT NULL"), work)
    places = work.keep(places, "places")
    inner = parts.filter("path IS NULL").select("node", "parent", "depth", "key", "parent_key", "n_members", "n_children", "n_leaves", "saved")
    under = inner.filter("parent_key IS NULL").drop("parent_key").join(
        places.select(F.col("node").alias("parent"), "merged", F.col("key").alias("parent_key")), "parent").withColumn("parent", F.col("merged")).drop("merged")
    ends = parts.filter("ends IS NOT NULL").select("node", "path", F.shiftright("node", 33).alias("part"), F.col("ends").alias("keys"))
    edge_ends = ends.filter("path IS NOT NULL").join(places, "node").select(F.col("merged").alias("node"), "part", "keys")
    return (merged.unionByName(inner.filter("parent_key IS NOT NULL")).unionByName(under),
            ends.filter("path IS NULL").select("node", "part", "keys").unionByName(edge_ends))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the comma-joined keys of each node that has any, taken in part by part."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for own, keys in zip(batch["node"].to_pylist(), batch["keys"].to_pylist()):
                text = ",".join(map(str, keys)).encode()
                if own == node:
                    running.update(b"," + text)
                else:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = own, hashlib.sha256(text)
            yield pa.record_batch([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.int64()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digests, "node long, ends_sha256 string")
