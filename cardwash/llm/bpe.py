"""Byte-pair encoding and decoding of whole documents.

The tokeniser file is read once on the driver and travels with the tasks, so
executors need no copy of it. Each new word is encoded by merging its best-ranked
neighbouring symbols first: candidates wait in a priority queue and the symbols
form a doubly linked list, so a merge is O(log n) and entries that an earlier
merge made stale are skipped. Decoding concatenates the vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from cardwash.llm.frames import slices, whole_text
from cardwash.llm.word_cache import PieceCache

#: Places in a pre-token take this many bits of a queue entry.
PLACE_BITS = 40
PLACE_MASK = (1 << PLACE_BITS) - 1


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the rest follow from U+0100."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairTokenizer:
    """A byte-level BPE model from the JSON text of a tokeniser file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self.vocab: dict[str, int] = parsed["model"]["vocab"]
        self._id_bytes = {token: i.to_bytes(4, "little") for token, i in self.vocab.items()}
        merges = [m.split(" ", 1) if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        alphabet = byte_alphabet()
        self._cache = PieceCache(self._encode_pieces, special)
        size = max([*self.vocab.values(), *special.values()], default=-1) + 1
        self._strings = [b""] * size
        for token, i in (self.vocab | special).items():
            known = all(c in alphabet for c in token)
            self._strings[i] = bytes(alphabet[c] for c in token) if known else token.encode()

    def merge_word(self, word: str) -> bytes:
        """Ids of one pre-token, written in the byte alphabet, as little-endian 32-bit integers."""
        n, rank_of, pop, push = len(word), self.ranks.get, heapq.heappop, heapq.heappush
        # The list ends in an empty place at n, which is also what stands before the first symbol (-1).
        symbols: list[str | None] = [*word, None]
        before, after = [*range(-1, n)], [*range(1, n + 1), n]
        # An entry is a merge's rank and the place of its left symbol: the lowest rank goes first, then the leftmost.
        queue = [rank << PLACE_BITS | i for i, rank in enumerate(map(rank_of, zip(word, word[1:]))) if rank is not None]
        heapq.heapify(queue)
        while queue:
            entry = pop(queue)
            i = entry & PLACE_MASK
            j = after[i]
            if rank_of((symbols[i], symbols[j])) != entry >> PLACE_BITS:
                continue  # an earlier merge changed this pair
            symbols[i] = merged = symbols[i] + symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            before[k] = i
            if (rank := rank_of((merged, symbols[k]))) is not None:
                push(queue, rank << PLACE_BITS | i)
            h = before[i]
            if (rank := rank_of((symbols[h], merged))) is not None:
                push(queue, rank << PLACE_BITS | h)
        return b"".join([self._id_bytes[s] for s in symbols if s is not None])

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [b"".join([self.merge_word(word) for word, _ in self._split.pre_tokenize_str(piece)]) for piece in pieces]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self._cache.encode(text), "<i4")

    def decode(self, ids: list[int]) -> str:
        """Bytes that form no UTF-8 become U+FFFD."""
        return b"".join(map(self._strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> BytePairTokenizer:
    """One model per Python worker, kept between tasks with its word cache."""
    return BytePairTokenizer(spec)


def read_spec(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                     decode: bool = False) -> DataFrame:
    """Token ids of every whole text: ``(id_column, token_ids array<int>)``, one row per input row.

    With ``decode`` a column ``decoded_text`` holds the text restored from the ids.
    A NULL or empty text has no tokens and decodes to the empty text. Repeated rows
    and NULL ids are kept as they are; other columns are ignored.
    """
    spec = read_spec(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(spec)
        for batch in slices(batches):
            ids = [model.encode(text) for text in batch.column(1).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("int32")
            columns = [batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids))]
            if decode:
                columns.append(pa.array([model.decode(x.tolist()) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = [id_column, "token_ids", "decoded_text"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, token_ids array<int>" + ", decoded_text string" * decode
    return docs.select(F.col(id_column), whole_text(text_column).alias("text")).mapInArrow(encode, schema)


def decode_documents(tokens: DataFrame, tokenizer_file: str, id_column: str = "doc_id") -> DataFrame:
    """Text of every row of ``token_ids``: ``(id_column, decoded_text)``. NULL ids give the empty text."""
    spec = read_spec(tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(spec)
        for batch in slices(batches):
            texts = pa.array([model.decode(ids or []) for ids in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], [id_column, "decoded_text"])

    kind = tokens.schema[id_column].dataType.simpleString()
    return tokens.select(F.col(id_column), "token_ids").mapInArrow(decode, f"`{id_column}` {kind}, decoded_text string")
