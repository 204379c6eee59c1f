"""The tree of conversation openings: which turns conversations share, and what sharing them saves.

Conversations are sorted by their turns, so that those with a common opening stand together, and cut into
shards. Each shard packs its openings into a double array: over turns numbered densely, the node after turn ``c`` of
node ``s`` stands at ``base[s] + c``, and ``check`` there names ``s``. Only openings of a shard's first and last
conversation can go on in another shard; these upper nodes are merged across shards, all others are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwash.session import stage

#: Turns that one double array holds at most, unless a single conversation is longer.
SHARD_TURNS = 200_000
#: Conversation ids whose text is joined at once, before it is hashed as a stream.
ID_BLOCK = 4096
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SHARD_SCHEMA = (
    "path string, node binary, parent binary, depth long, words long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class DoubleArray:
    """Trie over sequences of small numbers; node 0 is the root, and a node's number is its order of creation."""

    def __init__(self) -> None:
        self.base, self.check, self.node = [0], [-1], [0]  # by slot; the root has slot 0
        self.slot, self.parent = [0], [-1]  # by node
        self._free = 1

    def add_children(self, node: int, symbols: list[int]) -> None:
        """Give ``node`` its children, all at once: the first base at which all their slots are free."""
        low, start = min(symbols), self._free
        while any(start - low + c < len(self.check) and self.check[start - low + c] >= 0 for c in symbols):
            # After one miss in the packed part, many children go to the end rather than through all gaps.
            start = start + 1 if len(symbols) < 8 else max(start + 1, len(self.check))
        base = start - low
        grow = base + max(symbols) + 1 - len(self.check)
        if grow > 0:
            self.base += [0] * grow
            self.check += [-1] * grow
            self.node += [-1] * grow
        self.base[self.slot[node]] = base
        for c in symbols:
            self.check[base + c], self.node[base + c] = node, len(self.slot)
            self.slot.append(base + c)
            self.parent.append(node)
        while self._free < len(self.check) and self.check[self._free] >= 0:
            self._free += 1

    def walk(self, symbols: list[int]) -> Iterator[int]:
        """Nodes from the root along ``symbols``, as far as the trie goes."""
        node = 0
        yield node
        for c in symbols:
            at = self.base[self.slot[node]] + c
            if not (0 < at < len(self.check)) or self.check[at] != node:
                return
            node = self.node[at]
            yield node


def build(sequences: list[list[int]]) -> DoubleArray:
    """Double array of sorted sequences: equal openings are neighbours, so children are found by ranges."""
    trie, ranges = DoubleArray(), [(0, len(sequences), 0)]
    for node, (low, high, depth) in enumerate(ranges):  # grows as nodes are added, level by level
        while low < high and len(sequences[low]) == depth:
            low += 1
        starts = [i for i in range(low, high) if i == low or sequences[i][depth] != sequences[i - 1][depth]]
        if starts:
            trie.add_children(node, [sequences[i][depth] for i in starts])
            ranges += [(a, b, depth + 1) for a, b in zip(starts, [*starts[1:], high])]
    return trie


def shard_nodes(shard: str, rows: list[dict]) -> pa.RecordBatch:
    """Nodes of one shard. Rows on its first and last path have ``path`` set, and sums without each other's subtrees."""
    dense: dict[bytes, int] = {}
    sequences = [[dense.setdefault(turn["key"], len(dense)) for turn in row["turns"]] for row in rows]
    trie = build(sequences)
    size = len(trie.slot)
    count, first, words, depth, ends = [0] * size, [None] * size, [0] * size, [0] * size, [NO_ENDS] * size
    keys = [b""] * size
    for row, sequence in zip(rows, sequences):
        for d, node in enumerate(trie.walk(sequence)):
            count[node] += row["n"]
            first[node] = row["first"] if first[node] is None else min(first[node], row["first"])
            if d and not keys[node]:
                turn = row["turns"][d - 1]
                words[node], depth[node] = turn["words"], d
                keys[node] = hashlib.blake2b(keys[trie.parent[node]] + turn["key"], digest_size=16).digest()
        ends[node] = row["ends_sha256"]
    paths = {f"{shard}{name}": list(trie.walk(sequences[i])) for name, i in (("a", 0), ("z", -1))}
    upper = set().union(*paths.values())
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in reversed(range(size)):  # children have larger numbers
        if node in upper:
            continue
        leaves[node] += children[node] == 0
        saved[node] += (count[node] - 1) * words[node]
        parent = trie.parent[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
    out = []
    for node in range(size):
        if node not in upper:
            above = trie.parent[node]
            out.append((None, None, keys[above] if above in upper else None, depth[node], words[node], first[node], first[above],
                        count[node], children[node], leaves[node], saved[node], ends[node]))
    told = set()
    for path, nodes in paths.items():
        for node in nodes:
            sums = (0, 0, 0, 0) if node in told else (count[node], children[node], leaves[node], saved[node])
            told.add(node)
            out.append((path, keys[node], keys[trie.parent[node]] if node else None, depth[node], words[node], first[node], None,
                        *sums, ends[node]))
    names = [field.split()[0] for field in SHARD_SCHEMA.split(", ")]
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    types = [kinds[field.split()[1]] for field in SHARD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if rows and turns + len(row["turns"]) > SHARD_TURNS:
                yield shard_nodes(rows[0]["sequence"], rows)
                rows, turns = [], 0
            rows.append(row)
            turns += len(row["turns"])
    if rows:
        yield shard_nodes(rows[0]["sequence"], rows)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id lists of each sequence, which come as sorted pieces, without holding a whole list."""
    def row():
        return pa.RecordBatch.from_pylist([{"sequence": current, "n": n, "first": first, "ends_sha256": digest.hexdigest()}])

    current = None
    for batch in batches:
        for piece in batch.to_pylist():
            if piece["sequence"] != current:
                if current is not None:
                    yield row()
                current, n, first, digest = piece["sequence"], 0, piece["first"], hashlib.sha256()
            digest.update(("," if n else "").encode() + piece["ids"].encode())
            n += piece["n"]
    if current is not None:
        yield row()


def _merge_upper(nodes: DataFrame) -> DataFrame:
    """Merge the nodes that shards share, and add up their subtrees.

    Each node is counted on one of the paths that it lies on. Running sums from the end of a path
    then give what it adds to each of its nodes, and the sum over all paths is the whole subtree.
    """
    parts = nodes.where("path is not null")
    merged = parts.groupBy("node").agg(
        F.min("path").alias("owner"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
    below = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    merged = stage(merged.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))), "upper-nodes")
    to_end = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = merged.select(
        "node", "owner", (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    counted = F.col("path") == F.col("owner")
    totals = (
        parts.select("path", "node", "depth").join(own, "node")
        .select("node", *[F.sum(F.when(counted, F.col(c)).otherwise(0)).over(to_end).alias(c) for c in ("leaves", "saved")])
        .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    return merged.drop("n_leaves", "saved_tokens").join(totals, "node")


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns follow ``turn`` (NULL first), then role and text; a NULL role or text is read as empty, and a repeated row is a
    turn of its own. Rows without a ``conv_id`` are left out. ``conversations`` names further conversations, which may have no
    turns; they belong to the root only. Without any conversation there is no row.

    A node stands for its ``n_convs`` conversations and is named by ``depth`` and the smallest of them, ``conv_id``.
    ``parent_conv_id`` does so for its parent, ``n_children`` and ``n_leaves`` count the nodes right below and the childless
    ones anywhere below (or itself). ``saved_tokens`` adds up, over the node and all below, the words of the last turn times
    the conversations but one. ``ends_sha256`` digests the ids of the conversations that end here.
    """
    spark = turns.sparkSession
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", text("role").alias("role"), text("text").alias("text"))
    turn = F.struct(
        "turn", "role", F.unhex(F.sha2(F.concat_ws("\0", F.length("role").cast("string"), "role", "text"), 256)).alias("key"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    whole = keyed.groupBy("conv").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv")).distinct()
        whole = whole.join(ids, "conv", "full")
    short = F.coalesce(F.transform("turns", lambda x: F.struct(x["key"].alias("key"), x["words"].alias("words"))),
                       F.expr("cast(array() as array<struct<key:binary,words:bigint>>)"))
    name = F.sha2(F.array_join(F.transform("turns", lambda x: F.hex(x["key"])), ""), 256)
    whole = stage(whole.select("conv", short.alias("turns")).withColumn("sequence", name), "conversations")

    pieces = whole.groupBy("sequence", F.floor(F.col("conv") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("n"), F.min("conv").alias("first"))
    ends = pieces.repartition("sequence").sortWithinPartitions("sequence", "block").mapInArrow(
        _hash_ids, "sequence string, n long, first long, ends_sha256 string")
    distinct = stage(
        whole.select("conv", "turns").join(ends, F.col("conv") == F.col("first")).drop("conv"), "distinct-conversations")
    order = F.transform("turns", lambda x: x["key"])
    shards = max(1, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    nodes = stage(
        distinct.withColumn("order", order).repartitionByRange(shards, "order").sortWithinPartitions("order").drop("order")
        .mapInArrow(_shards, SHARD_SCHEMA), "shard-nodes")

    upper = stage(_merge_upper(nodes), "merged-nodes")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    lower = nodes.where("path is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return lower.select(result).union(upper.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above")).select(result))
