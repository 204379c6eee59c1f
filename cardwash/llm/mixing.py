"""Interleave sources so that every stretch of the corpus holds them in target shares.

Each source is cut into pieces of equal text length. As in proportionate-fair scheduling, piece ``j`` of a source
with share ``p`` may not run before slot ``floor(j / p)`` and must run before ``ceil((j + 1) / p)``; the earliest
deadline among the released pieces goes first. For two sources this needs no simulation: every piece of the larger one
runs on its release, every piece of the smaller one right before its deadline. So the sources form a binary tree. Each
node shares its slots between two halves, and a piece finds its slot by going up from its source to the root, alone.

At a node a half is less than one piece away from its share, and a half that is split further has two thirds of its
node at most. The errors along a path therefore add up to less than 1 / (1 - 2/3) + 1 = 4 pieces, and four pieces make a
block: after any slot, every source is less than one block away from its exact target.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwash.llm.frames import whole_text

#: Text length of a block, in characters.
BLOCK_CHARS = 1 << 16
PIECES = 4
#: A mixture has at most so many sources; their paths through the tree are a small table.
MAX_SOURCES = 20_000
#: Shares are whole numbers that add up to about this.
SHARE_UNITS = 10**15

PATHS = "_source string, _share decimal(17,0), _total decimal(17,0), _path array<struct<part:decimal(17,0),whole:decimal(17,0),larger:boolean>>"


def share_paths(shares: dict[str, float]) -> list[tuple]:
    """``(source, share, sum of all shares, path)``: for each source the halves that hold it, smallest first."""
    if len(shares) > MAX_SOURCES:
        raise ValueError(f"{len(shares)} sources; a mixture takes {MAX_SOURCES} at most")
    scale = SHARE_UNITS / (sum(shares.values()) or 1)
    units = sorted(((max(1, round(v * scale)), k) for k, v in shares.items()), reverse=True)
    total, found = sum(u for u, _ in units), []

    def split(part: list[tuple[int, str]], path: list[tuple]) -> None:
        if len(part) == 1:
            found.append((part[0][1], part[0][0], total, path))
            return
        whole, sums = sum(u for u, _ in part), [part[0][0]]
        for u, _ in part[1:-1]:
            sums.append(sums[-1] + u)
        # A source with a third or more stands alone; otherwise the halves are as equal as the order allows.
        cut = 0 if 3 * sums[0] >= whole else min(range(len(sums)), key=lambda i: abs(2 * sums[i] - whole))
        first = sums[cut]
        split(part[:cut + 1], [(first, whole, 2 * first >= whole), *path])
        split(part[cut + 1:], [(whole - first, whole, 2 * first < whole), *path])

    if units:
        split(units, [])
    return [tuple(map(_decimals, row)) for row in found]


def _decimals(value):
    """Whole numbers as decimals, whose products are exact."""
    if isinstance(value, list):
        return [tuple(map(_decimals, step)) for step in value]
    return Decimal(value) if isinstance(value, int) and not isinstance(value, bool) else value


def slot_of(piece: str, path: str) -> Column:
    """Slot of a source's piece: its place in each half on the way up, the larger half on release, the smaller one at the deadline."""
    return F.expr(f"""aggregate({path}, {piece}, (place, half) -> CASE
        WHEN half.larger THEN (cast(place AS decimal(19,0)) * half.whole) div half.part
        ELSE (cast(place + 1 AS decimal(19,0)) * half.whole - 1) div half.part END)""")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                block_chars: int = BLOCK_CHARS, source_column: str = "source", id_column: str = "doc_id") -> DataFrame:
    """``docs`` with a struct column ``mix``; sorting by ``mix.slot, mix.start`` gives the mixed corpus.

    ``weights`` has the target share of each source (any scale; sources that it lacks get
    the smallest one); by default a source's share is its text length to the power ``temperature``.
    No document is dropped or repeated: when a source runs out, the others go on in
    their proportions. ``mix`` holds ``block`` (of its source), ``slot``, ``start`` (text of the source before the
    document), and ``release`` and ``deadline``: only slots from the one up to the other keep the source within a block of its target. Within a source the
    order is random but fixed. A NULL source is a source of its own; an empty text counts
    as one character; equal rows stay apart. Without rows the result is empty.
    """
    spark = docs.sparkSession
    key = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("-"))
    columns = {c: f"_column{i}" for i, c in enumerate(docs.columns)}  # their own names may be those of the columns added here
    sized = docs.select(
        *[F.col(f"`{c}`").alias(name) for c, name in columns.items()],
        key(F.col(source_column)).alias("_source"), F.xxhash64(F.lit("mix"), F.col(id_column)).alias("_hash"),
        F.greatest(F.length(whole_text()), F.lit(1)).cast("long").alias("_size"))
    totals = {r["_source"]: (r["size"], r["n"]) for r in sized.groupBy("_source").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).collect()}
    if weights is None:
        shares = {k: float(size) ** temperature for k, (size, _) in totals.items()}
    else:
        given = {"-" if k is None else f"={k}": float(v) for k, v in weights.items()}
        shares = {k: given.get(k, min(given.values())) for k in totals}
    paths = F.broadcast(spark.createDataFrame(share_paths(shares), PATHS))  # MAX_SOURCES rows at most

    # A running sum over a source of any size: sums of about sqrt(n) rows each, then a sum over those.
    rows = sum(n for _, n in totals.values())
    parts = ceil(rows / max(256, sqrt(rows))) or 1
    hashed = sized.withColumn("_part", F.pmod("_hash", F.lit(parts)))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        hashed.groupBy("_source", "_part").agg(F.sum("_size").alias("_sum"))
        .select("_source", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_source", "_part").orderBy("_hash", columns[id_column]).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        hashed.join(offsets, ["_source", "_part"])
        .withColumn("_start", F.col("_offset") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
        .withColumn("_piece", F.floor(F.col("_start") * PIECES / block_chars))
    )
    slots_for = lambda pieces: F.greatest(pieces, F.lit(0)) * F.col("_total") / F.col("_share")
    return placed.join(paths, "_source").withColumn("mix", F.struct(
        F.floor(F.col("_start") / block_chars).alias("block"),
        F.floor(slots_for(F.col("_piece") + 1 - PIECES)).cast("long").alias("release"),
        F.ceil(slots_for(F.col("_piece") + PIECES)).cast("long").alias("deadline"),
        slot_of("_piece", "_path").alias("slot"),
        F.col("_start").alias("start"),
    )).select(*[F.col(name).alias(c) for c, name in columns.items() if c != "mix"], "mix")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents sorted as mixed. They keep ``mix``, as stored files are not read back in their order."""
    return mixed.repartitionByRange("mix.slot", "mix.start").sortWithinPartitions("mix.slot", "mix.start")
