"""Which beginnings conversations share: one row for every distinct sequence of first turns.

Each task inserts its conversations into a z-fast trie: a compacted trie whose nodes are hashed at the
two-fattest depth of their edge, the one number in it that the highest power of two divides. A conversation's
exit node is found by fat binary search over its length, in about as many lookups as its length has binary
digits. Conversations come in batches: equal ones go in as one, all exit nodes are located first, and each
insertion goes on from there. Beginnings are compared by 128-bit digests, each made of the one before and the
next turn. A trie that grows large is handed out and a new one begun, so memory is bounded.

Edges are then expanded into one row per depth, and tries merge by grouping these. What a node sums over its
subtree is gathered along conversations: each node belongs to its smallest member, which adds its own nodes up
from the end and reports the sums to all its beginnings. The work is in proportion to the turns, however deep
or wide the trie is.

Turns are taken in order of their number, null first, ties by role and text. Null roles and texts count as
empty; rows without a conv_id belong to no conversation and are left out. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.skewed_joins import dealt, meet
from rowgate.session import new_work_dir

#: Conversations inserted at once, and turns that a trie may hold before it is handed out.
BATCH, MOST_TURNS = 4_096, 1 << 20
#: Ids that are joined to one text before they meet those of other blocks.
ID_BLOCK = 4_096

ROOT = bytes(16)
_ROWS = pa.schema([("kind", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64())])


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class Node:
    """A branching or an end: its edge covers the depths above ``above`` up to ``depth`` of ``path``."""

    __slots__ = ("path", "chars", "depth", "parent", "ends", "least")

    def __init__(self, path: list[bytes], chars: list[int], depth: int, parent: Node | None):
        self.path, self.chars, self.depth, self.parent = path, chars, depth, parent
        self.ends, self.least = 0, None

    @property
    def above(self) -> int:
        return self.parent.depth if self.parent else -1


class Trie:
    """Sequences given as digests of their beginnings, from the empty one to the whole."""

    def __init__(self) -> None:
        self.root = Node([ROOT], [0], 0, None)
        self.handles = {ROOT: self.root}
        #: Nodes by the first step of their edge.
        self.first: dict[bytes, Node] = {}
        self.nodes = [self.root]
        self.turns = 0

    def locate(self, path: list[bytes], known: Node) -> Node:
        """The deepest node whose whole extent begins ``path``, from one that does."""
        low, high = known.depth, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                known, low = found, found.depth
            else:  # the path leaves within this edge
                high = found.above
        return known

    def _hash(self, node: Node) -> None:
        self.handles[node.path[two_fattest(node.above, node.depth)]] = node

    def _add(self, path: list[bytes], chars: list[int], depth: int, parent: Node) -> Node:
        node = Node(path, chars, depth, parent)
        self.first[path[parent.depth + 1]] = node
        self.nodes.append(node)
        return node

    def insert(self, path: list[bytes], chars: list[int], count: int, least: int, known: Node) -> None:
        """Add ``count`` equal conversations below or at ``known``, or within an edge that begins there."""
        node = self.locate(path, known)
        last = len(path) - 1
        if node.depth < last:
            edge = self.first.get(path[node.depth + 1])
            if edge is not None:  # the path leaves or ends within this edge, which is cut there
                low, high = node.depth + 1, min(edge.depth, last)
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if edge.path[middle] == path[middle] else (low, middle - 1)
                node = self._add(edge.path, edge.chars, low, node)
                edge.parent = node
                self.first[edge.path[low + 1]] = edge
                self._hash(node)
                self._hash(edge)
            if node.depth < last:
                node = self._add(path, chars, last, node)
                self._hash(node)
                self.turns += last
        node.ends += count
        node.least = least if node.least is None else min(node.least, least)

    def insert_all(self, batch: list[tuple[list[bytes], list[int], int]]) -> None:
        """Add conversations given as path, characters of each turn, and id."""
        equal: dict[bytes, list] = {}
        for path, chars, conv in batch:
            seen = equal.setdefault(path[-1], [path, chars, 0, conv])
            seen[2:] = seen[2] + 1, min(seen[3], conv)
        located = [(item, self.locate(item[0], self.root)) for item in equal.values()]
        for item, known in located:
            self.insert(*item, known)

    def expanded(self) -> Iterator[tuple]:
        """A row for each depth of each edge, and one for each beginning of each distinct conversation."""
        count = {id(n): n.ends for n in self.nodes}
        least = {id(n): n.least for n in self.nodes}
        for n in sorted(self.nodes, key=lambda n: -n.depth):
            own = least[id(n)]
            for d in range(n.above + 1, n.depth + 1):
                yield "node", n.path[d], n.path[d - 1] if d else None, d, n.chars[d], count[id(n)], own
            if n.parent:
                up = id(n.parent)
                count[up] += count[id(n)]
                least[up] = own if least[up] is None else min(least[up], own)
            if n.ends:
                for d in range(n.depth + 1):
                    yield "path", n.path[d], None, d, None, None, n.least


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def conversations() -> Iterator[tuple[list[bytes], list[int], int]]:
        for conv, turns in groupby(rows(), itemgetter(0)):
            path, chars = [ROOT], [0]
            for _, mark, length in turns:
                if mark is not None:
                    path.append(hashlib.blake2b(path[-1] + mark, digest_size=16).digest())
                    chars.append(length)
            yield path, chars, conv

    def grown() -> Iterator[tuple]:
        trie, batch = Trie(), []
        for item in conversations():
            yield "end", item[0][-1], None, None, None, None, item[2]
            batch.append(item)
            if len(batch) == BATCH or len(item[0]) > BATCH:
                trie.insert_all(batch)
                batch = []
                if trie.turns > MOST_TURNS:
                    yield from trie.expanded()
                    trie = Trie()
        trie.insert_all(batch)
        if trie.root.ends or trie.first:
            yield from trie.expanded()

    held: list[tuple] = []
    for row in grown():
        held.append(row)
        if len(held) == 1 << 14:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), _ROWS, strict=True)], schema=_ROWS)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), _ROWS, strict=True)], schema=_ROWS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts joined by commas, read one at a time."""
    rows = (r for b in batches for r in zip(b.column("node").to_pylist(), b.column("ids").to_pylist(), strict=True))
    for node, texts in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(texts)[1].encode())
        for _, ids in texts:
            digest.update(f",{ids}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    conv_id (smallest member) and depth name the node; parent_conv_id, n_convs (members), n_children, n_leaves
    (childless nodes in the subtree), saved_tokens (characters that members need not repeat, over the subtree)
    and ends_sha256 (of the ids of conversations that end here) describe it. ``conversations`` names further
    conversations by conv_id: those without turns are members of the root only.
    """
    spark = turns.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "conversation-trie")
        df.write.parquet(path)
        return spark.read.parquet(path)

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.char_length(text).cast("long").alias("chars"),
        F.substring(F.unhex(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text).cast("binary"), 256)), 1, 16).alias("mark"))
    if conversations is not None:
        short = short.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = kept(dealt(short, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "mark").select("conv_id", "mark", "chars").mapInArrow(
        _grow, "kind string, node binary, parent binary, depth long, chars long, n_convs long, conv_id long"))

    nodes = rows.where("kind = 'node'").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("chars").alias("chars"), F.sum("n_convs").alias("n_convs"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = kept(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = (rows.where("kind = 'path'").select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left")
            .select("node", F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaf"))
            .groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    listed = rows.where("kind = 'end'").groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = (dealt(listed, "node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string"))

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("size"))
    linked = meet(nodes.where("parent IS NOT NULL"), parents, ["parent"], nodes.count()).drop("size").unionByName(nodes.where("parent IS NULL"), allowMissingColumns=True)
    return linked.join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
