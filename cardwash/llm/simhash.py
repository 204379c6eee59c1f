"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits; near copies differ in few.
Pairs within a small distance are found by the pigeonring principle: split both
fingerprints into a ring of segments; if they differ in ``d`` bits in all, then from some segment
on every chain of consecutive segments differs in no more than its proportional
part of ``d``. With more segments than ``d`` the first segment of the chain is equal and the
second differs in one bit at most, which makes a join key; longer chains are checked next, and
the whole distance last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwash.llm.components import connected_components
from cardwash.llm.frames import slices, whole_text
from cardwash.session import stage

BITS, SEED = 64, 42
#: Runs of fingerprints with one key are compared pair by pair up to this length, and beyond it by a search that links each once.
SHORT_RUN = 32


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit ``i`` is set if it is set in over half of the shingles' hashes; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, fingerprint)`` of every whole text, the fingerprint as a signed 64-bit integer.

    A-Z are lower-cased; words are parted by ASCII white space; repeated shingles count each time. A text
    with fewer words than a shingle is one shingle. NULL and empty texts have fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [id_column, "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), whole_text(text_column).alias("text")).mapInArrow(run, f"`{id_column}` {kind}, fingerprint long")


def segments(max_distance: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of one segment more than ``max_distance``, as even as can be."""
    bounds = [round(i * BITS / (max_distance + 1)) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _bits(parts: list[tuple[int, int]]) -> int:
    return sum(((1 << width) - 1) << first for first, width in parts)


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def seed_keys(fp: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints share one if a segment is equal and the next differs in one bit at most.

    There is a key for each segment and each bit of the next one, which the key leaves out.
    """
    ring = segments(max_distance)
    keys = []
    for i, part in enumerate(ring):
        first, width = follower = ring[(i + 1) % len(ring)]
        for bit in range(first, first + width):
            kept = _bits([part, follower]) & ~(1 << bit)
            keys.append(F.struct(F.lit(i * BITS + bit).alias("place"), fp.bitwiseAND(F.lit(signed(kept))).alias("kept")))
    return F.array(*keys)


def near_pairs(x: np.ndarray, start: np.ndarray, max_distance: int) -> np.ndarray:
    """Which XORs of fingerprints are near: chains from segment ``start`` first, then all bits."""
    ring = segments(max_distance)
    good = np.ones(len(x), bool)
    for length in range(3, len(ring)):
        masks = np.array([_bits([ring[(i + k) % len(ring)] for k in range(length)]) for i in range(len(ring))], np.uint64)
        good[good] = np.bitwise_count(x[good] & masks[start[good]]) <= length * max_distance // len(ring)
    good[good] = np.bitwise_count(x[good]) <= max_distance
    return good


def span(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``values`` that near links join, one fewer than each group has members."""
    left, right, rest = [], [], values
    while len(rest):
        waiting, rest = [rest[:1]], rest[1:]
        while waiting and len(rest):
            for value in waiting.pop():
                near = np.bitwise_count(rest ^ value) <= max_distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), value))
                    right.append(found)
                    waiting.append(found)
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def link_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints within ``max_distance`` bits of each other.

    Where many fingerprints lie close together only as many links come out as are needed to
    connect them, so the result grows with the fingerprints and not with their pairs.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "uint64")]

        def links(place, kept, fp):
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (kept[1:] != kept[:-1])])
            sizes = np.diff(np.r_[starts, len(fp)])
            run = np.repeat(np.arange(len(starts)), sizes)
            short = (sizes <= SHORT_RUN)[run]
            left, right = [], []
            for lag in range(1, SHORT_RUN):
                i = np.flatnonzero((run[lag:] == run[:-lag]) & short[lag:])
                if not len(i):
                    break
                i = i[near_pairs(fp[i] ^ fp[i + lag], place[i] // BITS, max_distance)]
                left.append(fp[i])
                right.append(fp[i + lag])
            for r in np.flatnonzero(sizes > SHORT_RUN):
                a, b = span(fp[starts[r] : starts[r] + sizes[r]], max_distance)
                left.append(a)
                right.append(b)
            pairs = [np.concatenate(x).view("int64") if x else np.empty(0, "int64") for x in (left, right)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])

        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            place, kept, fp = (np.concatenate([h, n.astype("int64").view(h.dtype)]) for h, n in zip(held, new))
            if len(fp):  # the last run may go on in the next batch
                whole = np.flatnonzero((place != place[-1]) | (kept != kept[-1]))
                cut = whole[-1] + 1 if len(whole) else 0
                held = [place[cut:], kept[cut:], fp[cut:]]
                if cut:
                    yield links(place[:cut], kept[:cut], fp[:cut])
        if len(held[0]):
            yield links(*held)

    keyed = distinct.select("fingerprint", F.explode(seed_keys(F.col("fingerprint"), max_distance)).alias("k"))
    grouped = keyed.select("k.place", "k.kept", "fingerprint").repartition("place", "kept").sortWithinPartitions("place", "kept")
    return grouped.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, fingerprint, component_id)``, one row per input row.

    ``component_id`` is the smallest id that can be reached over links between fingerprints at most
    ``max_distance`` bits apart. Equal fingerprints are linked once, as one. Texts without words
    all have fingerprint 0 and belong together. NULL ids name no component.
    """
    marked = stage(fingerprints(docs, shingle_words, id_column), "fingerprints")
    distinct = stage(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct, max_distance))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = stage(named, "named-fingerprints")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        F.col(id_column), "fingerprint", "component_id")


def hex_fingerprint(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates. Rows that repeat an id stay
    or go together; rows without an id stay."""
    found = near_duplicates(docs, id_column=id_column, **settings)
    gone = stage(found.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column)), "near-copies")
    return docs.join(gone, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
