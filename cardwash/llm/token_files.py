"""Token ids in compressed binary files from which single documents can be read.

A file is a row of independent zstandard frames. Each frame holds the ids of some
whole documents, little-endian, two or four bytes each. After them comes a
skippable frame with the document index (ids, counts), then the seek table of the
zstandard seekable format: compressed size, plain size and checksum (low half of
XXH64) of every frame. Any zstandard tool can unpack the file; a reader that
wants one document reads the tail and decompresses one frame.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwash.llm.bpe import read_spec
from cardwash.llm.frames import slices, whole_text
from cardwash.llm.word_cache import PieceCache
from cardwash.session import stage

# Numbers of the zstandard seekable format, and a skippable frame for the index.
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80


class TokenFileWriter:
    """Writes documents in the order they come; ``frame_ids`` ids fill a frame."""

    def __init__(self, sink, id_bytes: int = 4, frame_ids: int = 1 << 18, level: int = 3):
        self._sink, self._dtype, self._frame_ids = sink, f"<u{id_bytes}", frame_ids
        self._zstd = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting: list[np.ndarray] = []
        self._size = 0
        self._frames: list[tuple[int, int, int]] = []
        self._docs: list[tuple[int, int, int, int]] = []  # key, number of ids, frame, whether there is a key

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self._docs.append((key or 0, len(ids), len(self._frames), key is not None))
        self._waiting.append(ids.astype(self._dtype))
        self._size += len(ids)
        if self._size >= self._frame_ids:
            self._flush()

    def _flush(self) -> None:
        if self._waiting:
            plain = b"".join(x.tobytes() for x in self._waiting)
            packed = self._zstd.compress(plain)
            self._sink.write(packed)
            self._frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            self._waiting, self._size = [], 0

    def close(self) -> None:
        self._flush()
        dtype = np.dtype(self._dtype).itemsize
        index = self._zstd.compress(struct.pack("<I", dtype) + np.array(self._docs, "<i8").reshape(-1, 4).tobytes())
        self._sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        # The index is a frame of the table too, with no plain bytes, so that sizes add up to the file's.
        frames = [*self._frames, (len(index) + 8, 0, 0)]
        table = b"".join(struct.pack("<III", *x) for x in frames) + FOOTER.pack(len(frames), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._sink.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads a file through its tail; only frames that are asked for are decompressed."""

    def __init__(self, source):
        self._source, self._zstd = source, zstandard.ZstdDecompressor()
        size = source.size()
        count, _, magic = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if magic != FOOTER_MAGIC:
            raise ValueError("not a token file: it has no seek table")
        table = np.frombuffer(self._at(size - FOOTER.size - 12 * count, 12 * count), "<u4").reshape(-1, 3).astype("int64")
        self._frames, self._starts = table, np.concatenate([[0], np.cumsum(table[:, 0])])
        index = self._zstd.decompress(self._at(int(self._starts[-2]) + 8, int(table[-1, 0]) - 8))
        self._dtype = f"<u{struct.unpack_from('<I', index)[0]}"
        #: A row for each document: key, number of ids, frame, whether there is a key.
        self.docs = np.frombuffer(index, "<i8", offset=4).reshape(-1, 4)

    def _at(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return bytes(self._source.read(size))

    def frame(self, number: int) -> np.ndarray:
        packed = self._at(int(self._starts[number]), int(self._frames[number, 0]))
        plain = self._zstd.decompress(packed)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self._frames[number, 2]:
            raise ValueError(f"frame {number} does not match its checksum")
        return np.frombuffer(plain, self._dtype)

    def documents(self, keys: Iterable[int] | None = None) -> Iterator[tuple[int, int | None, np.ndarray]]:
        """(row in the file, key, ids) of all documents, or of those with the given keys."""
        wanted = np.ones(len(self.docs), bool) if keys is None else np.isin(self.docs[:, 0], list(keys)) & (self.docs[:, 3] == 1)
        current, held = -1, None
        ends = np.cumsum(self.docs[:, 1])
        for row in np.flatnonzero(wanted):
            key, size, number, known = self.docs[row].tolist()
            if number != current:
                current, held = number, self.frame(number) if size or self._frames[number, 1] else np.empty(0, self._dtype)
                first = int(np.searchsorted(self.docs[:, 2], number))
                base = int(ends[first - 1]) if first else 0
            start = int(ends[row]) - size - base
            yield int(row), key if known else None, held[start : start + size]


def _open(uri: str):
    return arrow_fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


@lru_cache(maxsize=2)
def _encoder(spec: str) -> PieceCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks fill the cores already; idle threads would only spin
    model = Tokenizer.from_str(spec)
    model.no_truncation()
    model.no_padding()

    def encode(pieces: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<i4").tobytes() for x in model.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceCache(encode, {t.content: i for i, t in model.get_added_tokens_decoder().items()})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise every whole text and write the ids in ascending order of ``id_column``.

    ``folder`` must be reachable from all executors. Each task writes one file under
    a name of its own, so a task that runs again never touches a finished file; the
    returned table lists the finished ones: ``(file, first_key, last_key, n_docs,
    n_tokens, start)``, where ``start`` counts the ids in all files before it. It is
    the only source of truth for readers. ``end_id`` is appended to each document. A NULL
    or empty text gives the end id alone; rows with a NULL key come last, in as many files as they fill; rows with
    equal keys are all written, next to each other. Without rows there are no files.
    """
    spec = read_spec(tokenizer_file)
    id_bytes = 2 if Tokenizer.from_str(spec).get_vocab_size() <= 1 << 16 and (end_id or 0) < 1 << 16 else 4
    tail = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sink, n_docs, n_tokens, first, key = _encoder(spec), None, 0, 0, None, None
        for batch in slices(batches):
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sink is None:
                    store, path = _open(f"{folder}/tokens-{uuid.uuid4().hex}.zst")
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    sink, first = store.open_output_stream(path, compression=None), key
                    writer = TokenFileWriter(sink, id_bytes)
                ids = np.frombuffer(encoder.encode(text) + tail, "<u4")
                writer.add(key, ids)
                n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
        if sink is not None:
            writer.close()
            sink.close()
            row = {"file": [path.rpartition("/")[2]], "first_key": [first], "last_key": [key], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            yield pa.RecordBatch.from_pydict(row)

    by_key = F.col("key").asc_nulls_last()
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("key"), whole_text(text_column).alias("text"))
        .repartitionByRange(by_key, F.when(F.col("key").isNull(), F.xxhash64("text")))
        .sortWithinPartitions(by_key)
    )
    files = stage(ordered.mapInArrow(write, "file string, first_key long, last_key long, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy(F.col("first_key").asc_nulls_last(), F.col("last_key").asc_nulls_last(), "file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, keys: list[int] | None = None, checksums: bool = False) -> DataFrame:
    """Documents of the listed files: ``(doc_id, start, token_ids)``; with ``keys``, only
    those, read without decompressing other frames. ``start`` counts all ids before it.

    With ``checksums`` the ids stay in the tasks, and ``n_tokens`` and ``ids_crc32``
    (of the ids as little-endian 32-bit integers) come in their place.
    """
    describe = _checksums if checksums else _ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(f"{folder}/{row['file']}")
                with store.open_input_file(path) as source:
                    reader = TokenFileReader(source)
                    starts = row["start"] + np.concatenate([[0], np.cumsum(reader.docs[:, 1])])
                    held, size = [], 0
                    for at, key, ids in reader.documents(keys):
                        held.append((key, int(starts[at]), ids))
                        size += len(ids)
                        if size > 1 << 20:
                            yield describe(held)
                            held, size = [], 0
                    if held:
                        yield describe(held)

    if keys is not None:
        wanted = F.lit(False)
        for key in keys:
            wanted = wanted | F.lit(int(key)).between(F.col("first_key"), F.coalesce("last_key", F.lit(2**63 - 1)))
        files = files.where(wanted)
    spread = files.select("file", "start").repartition(max(1, files.count()))  # a task for each file
    kept = "n_tokens long, ids_crc32 long" if checksums else "token_ids array<int>"
    return spread.mapInArrow(read, f"doc_id long, start long, {kept}")


def _checksums(held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    keys, starts, ids = zip(*held)
    sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
    columns = [pa.array(x, pa.int64()) for x in (keys, starts, [len(x) for x in ids], sums)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def _ids(held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    keys, starts, ids = zip(*held)
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("int32")
    tokens = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype("int32"))
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), tokens], ["doc_id", "start", "token_ids"])
