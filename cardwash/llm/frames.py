"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwash.sources.tables import table_path

#: Text handled at once inside a Python task, in bytes.
SLICE_BYTES = 4 << 20


def read_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``SLICE_BYTES`` of text.

    A single text larger than that stays whole, in a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def in_blocks(items: Column) -> Column:
    """An array cut into slices, about as many as each is long.

    Adding to an array copies it. Steps that add within a slice, and then join the slices, copy far less than steps over the whole.
    """
    width = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    return let(width, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), w), lambda start: F.slice(items, start, w)))


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``frame`` has."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def bounded_labels(labels: DataFrame, label: str, max_rows: int, id_column: str = "doc_id") -> DataFrame:
    """``(label_id, label)`` of about ``max_rows`` labelled rows at most, for broadcasting.

    All rows are taken while they fit; beyond that, an even share picked by a hash of
    the id, so the same rows come each time. A repeated id counts once, with its
    largest label; rows without an id or a label are left out.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    share = max_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(share * (1 << 30)))
    return known.groupBy(F.col(id_column).alias("label_id")).agg(F.max(label).alias("label"))
