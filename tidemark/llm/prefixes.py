"""The tree of shared beginnings of conversations.

A node is a sequence of turns with which at least one conversation starts.
Each task keeps its conversations in a z-fast trie: chains of nodes with the
same members are one compacted node, found by the hash of its path at the
depth in its range that most powers of two divide.  A binary search over such
depths finds where a conversation leaves the trie.  Full tries are expanded
into single nodes, which Spark merges across tasks.

Hashes of 128 bits stand for whole beginnings, so texts never leave the rows
they are in.  Long conversations are cut into pieces, which can be filed
independently because each hash covers everything before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import spread, stored

#: Turns of a conversation that are filed together.
PIECE_TURNS = 1024
#: A task's trie is expanded and begun anew when its conversations hold this many turns.
TRIE_TURNS = 500_000
#: Conversation ids are joined into texts of this many before they are hashed.
JOINED_IDS = 10_000

PIECES = "conv_id long, start long, path array<binary>, sizes array<long>, total long"
NODES = "node binary, parent binary, depth long, size long, before long, n_convs long, n_ends long, conv_id long"


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the turns of ``path`` after its parent's end, up to its own."""

    __slots__ = ("path", "sizes", "before", "parent", "end", "members", "ends", "least")

    def __init__(self, path: list[bytes], sizes: list[int], before: int, parent: Node | None, end: int):
        self.path, self.sizes, self.before, self.parent, self.end = path, sizes, before, parent, end
        self.members, self.ends, self.least = 0, 0, None


class Trie:
    """A z-fast trie over paths; ``path[d]`` is the hash of everything up to depth d, ``path[0]`` of what came before."""

    def __init__(self) -> None:
        self.root = Node([b""], [0], 0, None, 0)
        self.handles: dict[bytes, Node] = {}
        self.first: dict[bytes, Node] = {}
        self.nodes: list[Node] = []

    def last_whole(self, path: list[bytes]) -> Node:
        """The deepest node that lies on ``path`` with its whole chain of turns."""
        node, high = self.root, len(path) - 1
        while node.end < high:
            at = fattest(node.end, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
            elif found.end < len(path) and found.path[found.end] == path[found.end]:
                node = found
            else:
                return found.parent
        return node

    def _file(self, node: Node) -> None:
        self.first[node.path[node.parent.end + 1]] = node
        self.handles[node.path[fattest(node.parent.end, node.end)]] = node

    def _grow(self, path: list[bytes], sizes: list[int], before: int, parent: Node, end: int) -> Node:
        node = Node(path, sizes, before, parent, end)
        self.nodes.append(node)
        self._file(node)
        return node

    def insert(self, path: list[bytes], sizes: list[int], before: int) -> Node:
        """The node that ends with ``path``, made if need be, with the chain that it leaves split in two."""
        node, end = self.last_whole(path), len(path) - 1
        if node.end == end:
            return node
        child = self.first.get(path[node.end + 1])
        if child is not None:
            low, high = node.end + 1, min(child.end, end)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if child.path[middle] == path[middle] else (low, middle - 1)
            del self.handles[child.path[fattest(node.end, child.end)]]
            node = self._grow(child.path, child.sizes, child.before, node, low)
            child.parent = node
            self._file(child)
        return node if node.end == end else self._grow(path, sizes, before, node, end)

    def expanded(self, start: int) -> Iterator[tuple]:
        """Every single node below the root, as a row of ``NODES``; depths count from ``start``."""
        for node in sorted(self.nodes, key=lambda x: -x.end):
            up = node.parent
            up.members += node.members
            up.least = node.least if up.least is None else min(up.least, node.least)
            before = node.before + sum(node.sizes[1:up.end + 1])
            for d in range(up.end + 1, node.end + 1):
                yield (node.path[d], node.path[d - 1], start + d, node.sizes[d], before, node.members, node.ends if d == node.end else 0, node.least)
                before += node.sizes[d]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each conversation from its turns in order; only the last piece has a total."""

    def pieces() -> Iterator[tuple]:
        conv, start, path, sizes, total = None, 0, [b""], [0], 0
        for c, turn, size in _rows(batches):
            if c != conv:
                if conv is not None:
                    yield conv, start, path, sizes, total
                conv, start, path, sizes, total = c, 0, [b""], [0], 0
            if turn is None:
                continue
            if len(path) > PIECE_TURNS:
                yield conv, start, path, sizes, None
                start, path, sizes = start + PIECE_TURNS, path[-1:], [total]
            path.append(blake2b(path[-1] + turn, digest_size=16).digest())
            sizes.append(size)
            total += size
        if conv is not None:
            yield conv, start, path, sizes, total

    yield from _batches(pieces(), pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("path", pa.list_(pa.binary())),
                                             ("sizes", pa.list_(pa.int64())), ("total", pa.int64())]), 1000)


def _file_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a task's conversations, each with its members here."""

    def nodes() -> Iterator[tuple]:
        tries: dict[int, Trie] = {}
        held = 0

        def out() -> Iterator[tuple]:
            for start, trie in tries.items():
                yield from trie.expanded(start)
                if start == 0:
                    yield b"", None, 0, 0, 0, trie.root.members, trie.root.ends, trie.root.least

        for conv, start, path, sizes, total in _rows(batches):
            node = tries.setdefault(start, Trie()).insert(path, sizes, sizes[0])
            node.members += 1
            node.ends += total is not None
            node.least = conv if node.least is None else min(node.least, conv)
            held += len(path)
            if held >= TRIE_TURNS:
                yield from out()
                tries, held = {}, 0
        yield from out()

    kinds = [pa.binary()] * 2 + [pa.int64()] * 6
    yield from _batches(nodes(), pa.schema([(x.split()[0], k) for x, k in zip(NODES.split(", "), kinds, strict=True)]))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each node, in order, joined by commas in texts of bounded length."""

    def texts() -> Iterator[tuple]:
        held, ids = None, []
        for node, conv in _rows(batches):
            if ids and (node != held or len(ids) == JOINED_IDS):
                yield held, ids[0], ",".join(map(str, ids))
                ids = []
            held = node
            ids.append(conv)
        if ids:
            yield held, ids[0], ",".join(map(str, ids))

    yield from _batches(texts(), pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]), 100)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's joined texts, which come in order."""

    def hashes() -> Iterator[tuple]:
        held, state = None, None
        for node, _, ids in _rows(batches):
            if state is not None and node == held:
                state.update(b"," + ids.encode())
                continue
            if state is not None:
                yield held, state.hexdigest()
            held, state = node, sha256(ids.encode())
        if state is not None:
            yield held, state.hexdigest()

    yield from _batches(hashes(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def _ends(pieces: DataFrame) -> DataFrame:
    """node and ends_sha256, the hash of the ids of all conversations that end there.

    A node where very many end has its ids sorted and joined by many tasks;
    only the hash itself, which can't be split, runs in one.
    """
    ends = pieces.where("total is not null").select(F.element_at("path", -1).alias("node"), "conv_id")
    joined = (ends.repartitionByRange(spread(pieces), "node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_joined, "node binary, first long, ids string"))
    return (joined.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(_hashed, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), one row each.

    * conv_id, depth: the smallest conversation that starts so, and the number of turns; together they name the node
    * parent_conv_id: the name of the node one turn shorter; null for the root, which has no turns
    * n_convs, n_children, n_leaves: conversations that start so, nodes one turn longer, and conversations' ends
      below (or here) after which nothing follows
    * saved_bytes: text that need not be stored again, summed over the node and all below it: each node's text
      once for every conversation after the first
    * ends_sha256: SHA-256 of the ids of conversations that end here, ascending and comma-joined

    Turns go by number, null first; equal numbers by a hash of role and text.
    A null role or text counts as empty.  Repeated rows are turns of their own.
    ``conversations`` (conv_id) names those to count even if they have no
    turns.  Rows without a conv_id are left out; other columns are ignored.
    Without conversations there are no nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    whole = F.concat_ws(":", F.length(role).cast("string"), F.concat(role, text)).cast("binary")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("_kind"), F.col("turn").alias("_turn"),
        F.substring(F.unhex(F.sha2(whole, 256)), 1, 16).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        alone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("_kind"))
        rows = rows.unionByName(alone.distinct(), allowMissingColumns=True)
    pieces = stored(rows.repartition("conv_id").sortWithinPartitions("conv_id", "_kind", F.col("_turn").asc_nulls_first(), "hash")
                    .select("conv_id", "hash", "size").mapInArrow(_cut, PIECES), "conversations")

    keys = ["node", "parent", "depth", "size", "before"]
    nodes = stored(pieces.mapInArrow(_file_all, NODES).groupBy(*keys).agg(
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("conv_id").alias("conv_id")), "nodes")

    # A node belongs to its smallest member, and so does all that follows on that member's way.  Each conversation
    # therefore saves the text before its own part, and each end after which nothing follows belongs to one.
    own = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own"), F.min_by("before", "depth").alias("shared"), F.max_by(F.expr("n_ends = n_convs"), "depth").alias("leaf"))
    convs = pieces.where("total is not null").select("conv_id", "total").join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("own", F.lit((1 << 62))).alias("own"), F.coalesce("shared", "total").alias("shared"),
        F.coalesce("leaf", F.lit(False)).cast("long").alias("n_leaves"))
    steps = pieces.join(convs, "conv_id").select(
        "start", "own", "shared", "n_leaves", F.posexplode("path").alias("at", "node")).where("at > 0 or start = 0")
    below = steps.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum(F.expr("if(start + at < own, shared, 0)")).alias("shared"),
                                      F.count_if(F.expr("start + at < own")).alias("n_shared"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Very many nodes may have one parent; Spark splits such a key of a sort-merge join as it runs.
    found = (nodes.join(below, "node").join(children, "node", "left").join(_ends(pieces), "node", "left")
             .join(names.hint("merge"), "parent", "left"))
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("shared") - F.col("n_shared") * F.col("before")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
