"""Find the beginnings that conversations share: a trie over their turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stored
from tessera.session import bounded_broadcast

WIDTH = 20  # bytes of a turn's id: the length of its text, then a digest of role and text
SHARD = 4 << 20  # bytes of keys whose trie is built in one piece
NOTHING = hashlib.sha256().hexdigest()
PARTS = ("shard long, node binary, parent_node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, ends string")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class Node:
    """A node of an adaptive radix tree: the bytes that lead to it, keys that end here, and children by their next byte.

    The children's layout grows with their number: up to 16 bytes stand beside their children in a
    list, up to 48 children are found through a table of 256 positions, and more have a place each.
    """

    __slots__ = ("edge", "convs", "bytes", "children")

    def __init__(self, edge: bytes):
        self.edge, self.convs, self.bytes, self.children = edge, [], bytearray(), []

    def place(self, byte: int) -> int:
        """Where the child for a byte is, or -1."""
        if self.bytes is None:
            return byte if self.children[byte] else -1
        return self.bytes.find(byte) if len(self.bytes) < 256 else self.bytes[byte] - 1

    def add(self, child: Node) -> None:
        byte, n = child.edge[0], len(self.children)
        if self.bytes is not None and n == 16 and len(self.bytes) == 16:
            table = bytearray(256)
            for i, b in enumerate(self.bytes, 1):
                table[b] = i
            self.bytes = table
        if self.bytes is not None and n == 48:
            full = [None] * 256
            for old in self.children:
                full[old.edge[0]] = old
            self.bytes, self.children = None, full
        if self.bytes is None:
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.bytes) < 256:
            self.bytes.append(byte)
        else:
            self.bytes[byte] = n + 1

    def insert(self, key: bytes, conv: int) -> None:
        """Add a key below this node; an edge is split where the key leaves it."""
        node, at = self, 0
        while at < len(key):
            place = node.place(key[at])
            if place < 0:
                node.add(Node(key[at:]))
                place = node.place(key[at])
            child = node.children[place]
            if not key.startswith(child.edge, at):
                common = shared(child.edge, key[at:at + len(child.edge)])
                middle = Node(child.edge[:common])
                child.edge = child.edge[common:]
                middle.add(child)
                node.children[place] = child = middle
            node, at = child, at + len(child.edge)
        node.convs.append(conv)


def shared(a: bytes, b: bytes) -> int:
    """How many bytes two keys have in common from their beginnings on."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def beginnings(key: bytes, depth: int) -> list[tuple[bytes, bytes]]:
    """(last turn, digest of all turns) of the first beginnings of a key, from no turn to ``depth`` turns."""
    digest, out = hashlib.sha256(), []
    for d in range(depth + 1):
        turn = key[(d - 1) * WIDTH:d * WIDTH] if d else b""
        digest.update(turn)
        out.append((turn, digest.digest()))
    return out


def trie_of_shard(shard: int, convs: list[int], keys: list[bytes], before: int, after: int) -> dict[str, list]:
    """The nodes of one shard's trie, as columns.

    ``before`` and ``after`` tell how many turns the shard's first key shares with the shard
    before it, and its last key with the one after it (-1 without such a shard).  Nodes on
    these paths are open: they go on in other shards, and carry a digest by which their parts
    are summed.  What must be counted once is counted where a node begins, and leaves where it ends.
    """
    root = Node(b"")
    for key, conv in zip(keys, convs, strict=True):
        root.insert(key, conv)
    paths = beginnings(min(keys), before), beginnings(max(keys), after)

    parent, depth, turns, ends, on_path = [-1], [0], [b""], [root.convs], [(before >= 0, after >= 0)]
    waiting = [(child, 0, b"") for child in root.children if child]
    while waiting:
        node, above, rest = waiting.pop()
        path = rest + node.edge
        for at in range(0, len(path) - WIDTH + 1, WIDTH):  # only whole turns make nodes
            turn, d = path[at:at + WIDTH], depth[above] + 1
            open_ = tuple(o and d < len(p) and p[d][0] == turn for o, p in zip(on_path[above], paths, strict=True))
            parent.append(above)
            depth.append(d)
            turns.append(turn)
            ends.append([])
            on_path.append(open_)
            above = len(parent) - 1
        if node.convs:
            ends[above] = node.convs
        waiting += [(child, above, path[len(path) // WIDTH * WIDTH:]) for child in node.children if child]

    n = len(parent)
    convs_in, children, leaves, saved = [len(e) for e in ends], [0] * n, [0] * n, [0] * n
    least, inner = [min(e, default=None) for e in ends], [False] * n
    for i in range(n - 1, -1, -1):
        begins, goes_on = not on_path[i][0], on_path[i][1]
        leaves[i] += not inner[i] and not goes_on
        saved[i] += (convs_in[i] - begins) * int.from_bytes(turns[i][:4], "big")
        if i:
            p = parent[i]
            inner[p] = True
            children[p] += begins
            for total in (convs_in, leaves, saved):
                total[p] += total[i]
            least[p] = least[i] if least[p] is None else min(least[p], least[i])

    name = [next((p[d][1] for o, p in zip(on, paths, strict=True) if o), None) for on, d in zip(on_path, depth, strict=True)]
    listed = [",".join(map(str, sorted(e))) for e in ends]
    return {
        "shard": [shard] * n, "node": name, "parent_node": [name[p] if i else None for i, p in enumerate(parent)],
        "conv_id": least, "depth": depth, "parent_conv_id": [least[p] if i else None for i, p in enumerate(parent)],
        "n_convs": convs_in, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [None if o else hashlib.sha256(t.encode()).hexdigest() for o, t in zip(name, listed, strict=True)],
        "ends": [t if o and t else None for o, t in zip(name, listed, strict=True)],
    }


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn: the bytes of its text as a big-endian number, then a digest of role and text."""
    length = F.unhex(F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    return F.concat(length, F.substring(digest, 1, WIDTH - 4))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key): the ids of every conversation's turns in order, one after the other."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct("turn", turn_id(role, text).alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    nulls_first = F.concat(F.filter("turns", lambda t: t["turn"].isNull()), F.filter("turns", lambda t: t["turn"].isNotNull()))
    return rows.select("conv_id", F.unhex(F.array_join(F.transform(nulls_first, lambda t: F.hex(t["id"])), "")).alias("key"))


def digests_of_ends(parts: DataFrame) -> DataFrame:
    """(node, ends_sha256) of open nodes: the ids listed by all shards, hashed in order without holding them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch["node"].to_pylist(), batch["ends"], strict=True):
                if name == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = name, hashlib.sha256()
                digest.update(text.as_buffer())
            yield rows_of(done)
        yield rows_of([(node, digest.hexdigest())] if digest else [])

    def rows_of(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["node", "ends_sha256"])

    listed = parts.where("ends is not null").select("node", "shard", "ends")
    return listed.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is a sequence of turns with which at least one conversation starts; its members are
    the conversations that do.  The root has no turn.  Columns: ``conv_id``, the smallest member,
    whose first ``depth`` turns are the node's; ``parent_conv_id``, that of the node one turn
    shorter; ``n_convs``, the members; ``n_children``; ``n_leaves``, nodes without children in the
    subtree, the node included; ``saved_tokens``, the bytes of text that the subtree saves if each
    of its turns is processed once; ``ends_sha256``, a digest of the members that end here, as
    ascending ids joined by commas.

    Turns are ordered by ``turn``, null first; turns with equal numbers by their content.  A null
    role or text counts as empty, repeated rows count as further turns, and turns without a
    conv_id are left out.  ``conversations`` may name further ids (conv_id), which count even
    without turns.  No conversations, no rows.  Other columns are ignored.

    Keys are dealt by range, so that each shard holds neighbours; a very common beginning spans
    as many shards as it needs.  Each shard builds an adaptive radix tree, and the few nodes
    that cross the borders of shards are summed from their parts.
    """
    keys = stored(conversation_keys(turns, conversations), "conversation-keys")
    size = keys.agg(F.sum(F.length("key") + WIDTH)).first()[0] or 0
    dealt = keys.repartitionByRange(size // SHARD + 1, "key", "conv_id").withColumn("shard", F.spark_partition_id().cast("long"))
    dealt = stored(dealt, "dealt-conversations")

    def common_turns(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
        return pa.array([-1 if x is None or y is None else shared(x, y) // WIDTH for x, y in pairs], pa.int64())

    common = F.arrow_udf(common_turns, "long")
    ends = dealt.groupBy("shard").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    in_order = Window.orderBy("shard")  # one row a shard
    ends = ends.withColumns({"previous": F.lag("last").over(in_order), "next": F.lead("first").over(in_order)})
    borders = ends.select("shard", common("first", "previous").alias("before"), common("last", "next").alias("after"))
    borders = stored(borders, "shard-borders")

    def build(rows: pa.Table) -> pa.Table:
        values = [rows[c][0].as_py() for c in ("shard", "before", "after")]
        nodes = trie_of_shard(values[0], rows["conv_id"].to_pylist(), rows["key"].to_pylist(), *values[1:])
        kinds = {"node": pa.binary(), "parent_node": pa.binary(), "ends_sha256": pa.string(), "ends": pa.string()}
        return pa.table({c: pa.array(v, kinds.get(c, pa.int64())) for c, v in nodes.items()})

    parts = dealt.join(bounded_broadcast(borders), "shard").groupBy("shard").applyInArrow(build, PARTS)
    parts = stored(parts, "trie-parts")

    crossing = parts.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_node").alias("parent_node"),
        *[F.sum(c).alias(c) for c in SUMS])
    crossing = crossing.join(digests_of_ends(parts), "node", "left").fillna({"ends_sha256": NOTHING})
    crossing = stored(crossing, "crossing-nodes")
    inside = parts.where("node is null").select("parent_node", "parent_conv_id", "conv_id", "depth", *SUMS, "ends_sha256")
    above = crossing.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("__above"))
    nodes = inside.unionByName(crossing.drop("node"), allowMissingColumns=True).join(bounded_broadcast(above), "parent_node", "left")
    return nodes.select("conv_id", "depth", F.coalesce("__above", "parent_conv_id").alias("parent_conv_id"), *SUMS, "ends_sha256")
