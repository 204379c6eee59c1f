import io
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwash.llm import bpe, token_files
from cardwash.session import work_dir

PIECES = ["a", "B", " ", "  ", "\n", "\t", " ", "é", "1", "!", "'s", "<|endoftext|>", "日本", "\U0001f600", "\x1c", " the", "don't", "́", "lower", ","]


def test_encoding_and_decoding_match_the_tokenizers_library(tokenizer_file, spec):
    ours, theirs, pick = bpe.BytePairTokenizer(spec), Tokenizer.from_file(tokenizer_file), random.Random(3)
    for _ in range(4000):
        text = "".join(pick.choice(PIECES) for _ in range(pick.randint(0, 9)))
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids, text
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False), text


def test_a_lone_part_of_a_character_decodes_to_the_replacement_character(spec):
    model = bpe.BytePairTokenizer(spec)
    ids = model.encode("\U0001f600").tolist()
    assert "�" in model.decode(ids[:1])


def test_documents_round_trip(odd_docs, no_docs, tokenizer_file):
    encoded = bpe.encode_documents(odd_docs, tokenizer_file, decode=True)
    texts = sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert sorted((r.doc_id, r.decoded_text) for r in encoded.collect()) == texts
    assert sorted(map(tuple, bpe.decode_documents(encoded, tokenizer_file).collect())) == texts
    assert bpe.encode_documents(no_docs, tokenizer_file).count() == 0


def test_token_files_give_back_all_documents_in_order(spark, odd_docs, no_docs, tokenizer_file):
    folder = work_dir(spark, "token-test")
    files = token_files.write_token_files(odd_docs, folder, tokenizer_file, end_id=2)
    rows = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    model, start = Tokenizer.from_file(tokenizer_file), 0
    for row, doc in zip(rows, sorted(odd_docs.collect(), key=lambda r: r.doc_id), strict=True):
        assert (row.doc_id, row.start) == (doc.doc_id, start)
        assert row.token_ids == [*model.encode(doc.text or "", add_special_tokens=False).ids, 2]
        start += len(row.token_ids)
    sums = {(r.start, r.ids_crc32) for r in token_files.read_token_files(files, folder, checksums=True).collect()}
    assert sums == {(r.start, zlib.crc32(np.array(r.token_ids, "<u4").tobytes())) for r in rows}
    assert {r.doc_id for r in token_files.read_token_files(files, folder, keys=[3, 7]).collect()} == {3, 7}
    none = token_files.write_token_files(no_docs, folder, tokenizer_file)
    assert token_files.read_token_files(none, folder).count() == 0


def test_documents_without_an_id_come_last(spark, tokenizer_file):
    docs = spark.createDataFrame([(None, "no id"), (5, "five"), (None, None), (0, "zero"), (9, "nine")], "doc_id long, text string")
    folder = work_dir(spark, "token-test")
    files = token_files.write_token_files(docs, folder, tokenizer_file, end_id=2)
    rows = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [0, 5, 9, None, None]
    assert [r.start for r in rows] == [sum(len(x.token_ids) for x in rows[:i]) for i in range(5)]
    assert [r.doc_id for r in token_files.read_token_files(files, folder, keys=[9, 0]).orderBy("start").collect()] == [0, 9]


class Source(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_readers_decompress_only_wanted_frames_and_notice_damage():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink, frame_ids=10)
    docs = [np.arange(n, dtype="<u4") for n in (7, 0, 5, 12, 0)]
    for key, ids in enumerate(docs):
        writer.add(key, ids)
    writer.close()
    data = bytearray(sink.getvalue())
    reader = token_files.TokenFileReader(Source(data))
    assert [ids.tolist() for _, _, ids in reader.documents()] == [d.tolist() for d in docs]
    data[12] ^= 0xFF  # made-up damage inside the first frame
    damaged = token_files.TokenFileReader(Source(data))
    assert next(damaged.documents([3]))[2].tolist() == docs[3].tolist()
    with pytest.raises(Exception):
        next(damaged.documents([0]))
