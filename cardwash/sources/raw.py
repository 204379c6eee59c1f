"""Readers of raw transaction files.

Raw files are CSV with a header line; the nine data columns bind by position
and every cell is read as text. Each row keeps the object key of its file in
``source_file``, taken from the file-source metadata column, so lineage costs
no extra pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwash.schema import SOURCE_FILE, TRANSACTION_SCHEMA, as_struct, text_schema


def read_raw_csv(spark: SparkSession, paths: str | Iterable[str],
                 schema: T.StructType | str = TRANSACTION_SCHEMA,
                 root: str | None = None, line_breaks: bool = False) -> DataFrame:
    """Read raw CSV files (a folder, a glob or a list of files) with every column as text.

    ``source_file`` is the file's path; with ``root`` given it is the key
    relative to that root (``raw/2023-06-01_b000.csv``). An empty list of paths
    gives an empty DataFrame without touching storage.

    An empty cell is NULL and ``""`` the empty text; quotes inside quoted text are doubled. Set
    ``line_breaks`` where quoted text may hold line breaks: each file is then read by one task.
    """
    strings = text_schema(as_struct(schema))
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if not path_list:
        empty = T.StructType(strings.fields + [T.StructField(SOURCE_FILE, T.StringType())])
        return spark.createDataFrame([], empty)
    df = (
        spark.read.schema(strings)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("nullValue", "\0")  # what empty cells are read as on the way to NULL; by default "" would become NULL too
        .option("multiLine", line_breaks)
        .csv(path_list)
    )
    path = F.col("_metadata.file_path")
    if root is not None:
        path = relative_key(path, root)
    return df.select(*[F.col(f.name) for f in strings.fields], path.alias(SOURCE_FILE))


def relative_key(path, root: str):
    """Object key of a file path relative to ``root``, with or without a URI scheme."""
    tail = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root).strip("/")
    return F.regexp_replace(path, r"^([A-Za-z][A-Za-z0-9+.-]*:)?/*" + re.escape(tail) + "/", "")


def raw_cells(df: DataFrame, schema: T.StructType | str = TRANSACTION_SCHEMA) -> DataFrame:
    """Raw rows already held as a table of text cells; checks the columns and
    keeps the nine data columns and ``source_file`` in order."""
    names = [f.name for f in as_struct(schema).fields]
    missing = [c for c in names + [SOURCE_FILE] if c not in df.columns]
    if missing:
        raise ValueError(f"raw table lacks columns {missing}")
    return df.select(*[F.col(c).cast("string") for c in names], F.col(SOURCE_FILE).cast("string"))
