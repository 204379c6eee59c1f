"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (random signs and a fast Hadamard transform, three times) turns each vector, and the axis that
it then lies closest to, with its sign, is its bucket. Every table has a rotation of its own. A query looks into its nearest buckets in
every table and is compared exactly with all that it finds there. How many buckets that takes depends on the
vectors: a sample of queries is compared with every vector first, and the number is set by what finds their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwash.session import stage

TABLES = 4
#: Vectors aimed at per bucket at most, and the most that a task takes of queries and of vectors at once.
BUCKET, BLOCK = 1000, 4096
#: Queries that are compared with all vectors to set the number of buckets, and the share of neighbours aimed at.
SAMPLE, RECALL = 200, 0.96
SEED = 42


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; its length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def widths(n: int, size: int) -> list[int]:
    """Signed axes of each rotation of a table: one rotation, and more while buckets would be too full."""
    full = 2 << max(0, ceil(log2(max(1, size))))
    found = [full]
    while (rest := n / np.prod(found, dtype="float64") / BUCKET) > 1:
        found.append(min(full, 2 ** ceil(log2(rest))))
    return found


def closeness(vectors: np.ndarray, table: int, width: list[int]) -> list[np.ndarray]:
    """For each rotation of a table, how far each vector points along each signed axis, from its best one down (0)."""
    out = []
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    padded = np.zeros((len(unit), width[0] // 2))
    padded[:, : unit.shape[1]] = unit
    for number, axes in enumerate(width):
        signs = np.random.default_rng([SEED, table, number]).choice([-1.0, 1.0], (3, padded.shape[1]))
        turned = padded
        for s in signs:
            turned = hadamard(turned * s)
        turned = turned[:, : axes // 2]
        both = np.concatenate([turned, -turned], 1)
        out.append(both - both.max(1, keepdims=True))
    return out


def nearest_buckets(vectors: np.ndarray, table: int, width: list[int], probes: int) -> np.ndarray:
    """The ``probes`` buckets nearest to each vector, its own first."""
    cost, bucket = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), "int64")
    for part in closeness(vectors, table, width):
        axes = part.shape[1]
        joint = (cost[:, :, None] + part[:, None, :] ** 2).reshape(len(vectors), -1)
        code = (bucket[:, :, None] * axes + np.arange(axes)).reshape(len(vectors), -1)
        best = np.argsort(joint, 1, kind="stable")[:, :probes]
        cost, bucket = np.take_along_axis(joint, best, 1), np.take_along_axis(code, best, 1)
    return bucket


def closest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the places of its ``k`` nearest vectors and their distances; ties go to smaller ids."""
    with np.errstate(over="ignore", invalid="ignore"):
        rough = (queries**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * queries @ vectors.T
        slack = 1e-9 * ((queries**2).sum(1) + (vectors**2).sum(1).max())
        limit = np.partition(rough, min(k, len(vectors)) - 1, 1)[:, min(k, len(vectors)) - 1] + slack
        for query, row, most in zip(queries, rough, limit):
            near = np.flatnonzero(~(row > most))
            distance = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            best = np.lexsort([ids[near], distance])[:k]
            yield near[best], distance[best]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(len(flat), -1)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of batches whose vectors (the column ``embedding``) have one length."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            yield int(length), batch.filter(pa.array(lengths == length))


def _search_block(group: pa.Table, k: int) -> pa.Table:
    asks = group["asks"].to_numpy()
    queries, others = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
    found = []
    if len(queries) and len(others):
        ids = others["first"].to_numpy()
        for query, (near, distance) in zip(queries["first"].to_numpy(), closest(_matrix(queries["embedding"]), _matrix(others["embedding"]), ids, k)):
            found.append((np.full(len(near), query), ids[near], distance))
    query, other, score = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
    return pa.table({"query": pa.array(query, pa.int64()), "first": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})


def _best(found: DataFrame, k: int, other: str) -> DataFrame:
    order = Window.partitionBy("query").orderBy("score", other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _probes_needed(asked: DataFrame, distinct: DataFrame, n: int, k: int) -> int:
    """Buckets to look into in each table, by what finds the true neighbours of sampled queries."""
    sample = asked.orderBy(F.xxhash64("first"), "first").limit(SAMPLE).select("first", "embedding").collect()
    by_length: dict[int, list] = {}
    for row in sample:
        by_length.setdefault(len(row.embedding), []).append(row)
    known = {size: (np.array([r.first for r in rows]), np.array([r.embedding for r in rows], "float64")) for size, rows in by_length.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, part in _by_length(batches):
            if length in known:
                ids, queries = known[length]
                for query, (near, distance) in zip(ids, closest(queries, _matrix(part["embedding"]), part["first"].to_numpy(), k + 1)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([query] * len(near), pa.int64()), part["first"].take(near), pa.array(distance), part["embedding"].take(near)],
                        ["query", "first", "score", "embedding"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    pairs = distinct.select("first", "embedding").mapInArrow(compare, f"query long, first long, score double, embedding {kind}")
    true = _best(pairs.where("query != first"), k, "first").select("query", "embedding").collect()
    own = {row.first: row.embedding for row in sample}
    ends: dict[int, tuple] = {}
    for size in {len(r.embedding) for r in true}:
        found = [(own[r.query], r.embedding) for r in true if len(r.embedding) == size]
        ends[size] = tuple(np.array(side, "float64") for side in zip(*found))

    def hits(size: int, probes: int) -> np.ndarray:
        """Which pairs of a query and a neighbour meet in some table."""
        width, (asking, near) = widths(n, size), ends[size]
        return np.any([(nearest_buckets(asking, t, width, probes) == nearest_buckets(near, t, width, 1)).any(1) for t in range(TABLES)], 0)

    probes, most = 1, max((int(np.prod(widths(n, size))) for size in ends), default=1)
    while probes < most and np.concatenate([hits(size, probes) for size in ends]).mean() < RECALL:
        probes = min(most, probes + max(1, probes // 4))
    return probes


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``k`` nearest rows of ``vectors`` that were found.

    ``queries`` are rows of ``vectors``, and none finds itself. ``score`` is the Euclidean distance in double precision,
    ``rank`` starts at 1, and ties go to the smaller id. About 96 % of the true neighbours are found; each query gets ``k`` rows as long as there
    are so many others. Vectors that are NULL, empty or zero, or have a NULL or non-finite component, take no part, and vectors
    of different lengths are not compared. Equal vectors are compared once. Ids are integers, no two alike; NULL ids take no part.
    """
    def sound(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(finite & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("id"), vector.alias("embedding"))

    # Of equal vectors, the smallest ids are enough: k neighbours, and perhaps the query itself.
    order = Window.partitionBy("embedding").orderBy("id")
    distinct = stage(
        sound(vectors).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
        .groupBy("embedding").agg(F.min("id").alias("first"), F.collect_list("id").alias("ids")), "distinct-vectors")
    asked_rows = stage(sound(queries).join(distinct.select("embedding", "first"), "embedding").select("id", "first"), "query-rows")
    asked = stage(distinct.select("first", "embedding").join(asked_rows.select("first").distinct(), "first", "left_semi"), "queries")
    n = distinct.count()

    def place(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for length, part in _by_length(batches):
                if part.num_rows and length:
                    vectors, width = _matrix(part["embedding"]), widths(n, length)
                    codes = np.stack([nearest_buckets(vectors, t, width, probes) for t in range(TABLES)], 1)
                    lists = pa.array(codes.reshape(len(vectors), -1).tolist(), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([part["first"], part["embedding"], lists], ["first", "embedding", "codes"])
        return run

    kind = distinct.schema["embedding"].dataType.simpleString()
    bucket = ["size", "table", "code"]

    def placed(rows: DataFrame, probes: int) -> DataFrame:
        found = rows.select("first", "embedding").mapInArrow(place(probes), f"first long, embedding {kind}, codes array<long>")
        return found.select("first", "embedding", F.size("codes").alias("n_codes"), F.posexplode("codes").alias("at", "code")).select(
            "first", "embedding", F.size("embedding").alias("size"), F.floor(F.col("at") * TABLES / F.col("n_codes")).cast("int").alias("table"), "code")

    def search(rows: DataFrame, probes: int) -> DataFrame:
        """The k + 1 nearest distinct vectors of each query, itself among them."""
        asking, others = placed(rows, probes), placed(distinct, 1)
        # Full buckets are cut into blocks, and each block of queries meets each block of vectors in a task of its own.
        blocks = lambda side, name: side.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
        sizes = stage(blocks(asking, "ask_blocks").join(blocks(others, "blocks"), bucket), "bucket-sizes")
        own = lambda count: F.pmod(F.xxhash64("first"), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        met = (
            asking.join(sizes, bucket).select("first", "embedding", *bucket, own("ask_blocks").alias("a"), every("blocks").alias("b"), F.lit(True).alias("asks"))
            .union(others.join(sizes, bucket).select("first", "embedding", *bucket, every("ask_blocks").alias("a"), own("blocks").alias("b"), F.lit(False).alias("asks")))
        )
        pairs = met.groupBy(*bucket, "a", "b").applyInArrow(lambda group: _search_block(group, k + 1), "query long, first long, score double")
        return stage(_best(pairs.groupBy("query", "first").agg(F.min("score").alias("score")), k + 1, "first").drop("rank"), "neighbours")

    # Queries that find too few look into more buckets, in the end into all.
    most = max([int(np.prod(widths(n, r[0]))) for r in distinct.select(F.size("embedding")).distinct().collect()], default=1)
    probes, rest, found = _probes_needed(asked, distinct, n, k), asked, None
    while True:
        now = search(rest, min(probes, most))
        full = now.groupBy("query").count().where(F.col("count") > min(k, n - 1)).select(F.col("query").alias("first"))
        part = now if probes >= most else now.join(full.withColumnRenamed("first", "query"), "query", "left_semi")
        found = part if found is None else found.union(part)
        rest = stage(rest.join(full, "first", "left_anti"), "queries-left")
        if probes >= most or rest.isEmpty():
            break
        probes *= 8

    rows = found.join(distinct.select("first", "ids"), "first").select("query", "score", F.explode("ids").alias("other"))
    near = _best(rows, k + 1, "other").drop("rank").withColumnRenamed("query", "first")
    answers = asked_rows.join(near, "first").where("id != other").select(F.col("id").alias("query"), "other", "score")
    return _best(answers, k, "other").select(F.col("query").alias("query_id"), "rank", F.col("other").alias(id_column), "score")
