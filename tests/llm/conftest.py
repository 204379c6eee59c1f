from __future__ import annotations

import os

import pytest

from cardwash.llm.bpe import read_spec

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def spec(tokenizer_file) -> str:
    return read_spec(tokenizer_file)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and very long texts, repeated rows, and columns named like the operators' own."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, None, "en", "a", None), (2, "", None, None, 0), (3, long, "en", "a", len(long)), (4, long, "en", "b", 1),
        (5, " \n\t ", "en", "b", 4), (6, "one two three", "en", "b", 13), (6, "one two three", "en", "b", 13),
        (7, "日本語 \U0001f600 é", "ja", "c", 8), (8, "password = 'made-up-value-1'", "en", None, 29), (9, "x" * 200_000, None, "c", 1),
    ]
    frame = spark.createDataFrame(rows, DOC_COLUMNS)
    for name in ("label", "fingerprint", "start", "mix", "score", "words", "component_id", "base_spans", "_text", "_random", "_Words", "_lines"):
        frame = frame.selectExpr("*", f"'extra' AS {name}")
    return frame


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
