"""Near-duplicate embeddings by cosine similarity.

Random hyperplanes give each vector a few bits per table; vectors with equal bits in
some table are compared exactly. More vectors take more bits, and the number of tables follows from
the share of pairs at the very threshold that must be found; closer pairs are found more surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwash.llm.components import connected_components
from cardwash.session import stage

#: Vectors aimed at per bucket, and the most that one task takes from either side of a comparison.
BUCKET, BLOCK = 1000, 4096
SEED = 42


def plan_tables(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """``(bits, tables)``: a pair at the threshold meets in some table with probability ``recall``."""
    bits = max(4, round(log2(max(n, 1) / BUCKET)))
    meet = (1 - acos(threshold) / pi) ** bits
    return bits, max(1, ceil(log(1 - recall) / log(1 - meet)))


def signatures(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """A number of ``bits`` bits for each vector and table."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    return (vectors @ planes > 0).reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(len(flat), -1)


def compare_bucket(group: pa.Table, threshold: float) -> pa.Table:
    """Links inside a bucket, or between two blocks of a large one.

    Per vector, ``links`` counts linked rows that no earlier table has brought together. ``other``
    names linked vectors, only as many as are needed to connect what belongs together.
    """
    ids, copies = group["first"].to_numpy(), group["copies"].to_numpy()
    vectors, marks = _matrix(group["embedding"]), _matrix(group["marks"]).astype("int64")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    own = group["own"].to_numpy(), group["low"][0].as_py(), group["high"][0].as_py()
    left = np.flatnonzero(own[0] == own[1])
    right = np.flatnonzero(own[0] == own[2])
    links, label, pairs = np.zeros(len(ids), "int64"), np.arange(len(ids)), []
    earlier = group["place"][0].as_py()
    for start in range(0, len(left), 256):
        rows = left[start : start + 256]
        i, j = np.nonzero(vectors[rows] @ vectors[right].T >= threshold)
        i, j = rows[i], right[j]
        once = i < j if own[1] == own[2] else np.ones(len(i), bool)
        i, j = i[once], j[once]
        new = ~(marks[i, :earlier] == marks[j, :earlier]).any(axis=1)
        i, j = i[new], j[new]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        while len(apart := np.flatnonzero(label[i] != label[j])):
            a, b = i[apart[0]], j[apart[0]]
            pairs.append((ids[a], ids[b]))
            label[label == label[b]] = label[a]
            i, j = i[apart], j[apart]
    a, b = np.array(pairs, "int64").reshape(-1, 2).T
    some = np.flatnonzero(links)
    return pa.table({
        "node": np.concatenate([ids[some], a]),
        "links": np.concatenate([links[some], np.zeros(len(a), "int64")]),
        "other": pa.array([None] * len(some) + b.tolist(), pa.int64()),
    })


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.98, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """``(id_column, n_links, component_id, kept)``, one row per input row.

    Links join vectors with a cosine of ``threshold`` or more, computed in double precision. Equal vectors
    are compared once and count as linked. ``component_id`` is the smallest id within reach, ``kept`` marks the row that
    has it. Vectors that are NULL, empty or zero, or have a NULL or non-finite component, link with
    nothing, and so do vectors of different lengths. Ids are integers, no two alike.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(sound, vector).alias("embedding"))
    distinct = stage(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    bits, tables = plan_tables(distinct.count(), threshold, recall)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                if part.num_rows:
                    found = signatures(_matrix(part.column(0)), bits, tables)
                    lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, tables, "int32"), found.ravel().astype("int64"))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "marks"])

    marked = stage(distinct.mapInArrow(mark, "embedding array<double>, first long, copies long, marks array<long>"), "marked-vectors")
    placed = marked.withColumn("size", F.size("embedding")).select("*", F.posexplode("marks").alias("place", "mark"))
    # A large bucket is cut into blocks, and each pair of blocks is a task of its own.
    bucket = ["size", "place", "mark"]
    blocks = placed.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    paired = placed.join(blocks, bucket).withColumn("own", own).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with"))
    found = stage(
        paired.select("first", "copies", "embedding", "marks", *bucket, "own", "low", "high")
        .groupBy(*bucket, "low", "high")
        .applyInArrow(lambda group: compare_bucket(group, threshold), "node long, links long, other long"), "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select("node", "other"))
    named = (
        distinct.join(counts.withColumnRenamed("node", "first"), "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return rows.join(named, "embedding", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )
