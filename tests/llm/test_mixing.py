from collections import Counter

import pytest

import corpus_pipeline
from cardwash.llm import mixing
from cardwash.session import stage


UNEVEN = {"hot": 1 / 3, **{f"s{i}": 2 / 3 * i / 44850 for i in range(1, 300)}}


@pytest.mark.parametrize("shares", [
    UNEVEN, {"a": 1.0}, {"a": 7, "b": 7, "c": 6}, {"a": 0.97, "b": 0.02, "c": 0.01}, {f"s{i}": 0.4**i for i in range(20)}, {f"s{i}": 1 for i in range(64)}])
def test_every_source_stays_within_one_block_of_its_exact_share(spark, shares):
    slots, total = 20_000, sum(shares.values())
    paths = spark.createDataFrame(mixing.share_paths(shares), mixing.PATHS)
    pieces = paths.selectExpr("*", f"explode(sequence(0L, cast({slots} * _share / _total + 4 AS long))) AS piece")
    placed = pieces.select("_source", mixing.slot_of("piece", "_path").alias("slot")).where(f"slot < {slots}").orderBy("slot").collect()
    assert [r.slot for r in placed] == list(range(slots))  # each slot has one piece
    ran = Counter()
    for time, row in enumerate(placed, 1):
        ran[row._source] += 1
        checked = shares if time % 97 == 0 else [row._source]
        assert all(abs(ran[s] - time * shares[s] / total) < mixing.PIECES for s in checked)


def test_all_documents_are_placed_in_their_shares(spark, odd_docs, no_docs):
    rows = [(i, "x" * (50 + i % 100), "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"big": 0.25, "small": 0.75}, block_chars=500)
    placed = mixed.collect()
    assert sorted(r.doc_id for r in placed) == list(range(3000))
    assert all(r.mix.release <= r.mix.slot < r.mix.deadline for r in placed)
    early = [r for r in placed if r.mix.slot < 800]
    share = sum(len(r.text) for r in early if r.source == "small") / sum(len(r.text) for r in early)
    assert abs(share - 0.75) < 0.03
    order = mixing.in_mixed_order(mixed).collect()
    assert [r.doc_id for r in order] == [r.doc_id for r in sorted(placed, key=lambda r: (r.mix.slot, r.mix.start))]
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    clashing = docs.selectExpr("*", "'kept' AS _size", "'kept' AS _source", "'kept' AS _hash")
    assert mixing.mix_sources(clashing).where("_size = 'kept' AND _source = 'kept' AND _hash = 'kept'").count() == 3000
    assert mixing.mix_sources(no_docs).count() == 0


def test_tokens_tell_the_order_of_the_mixture_over_several_files(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "tokenizer_file", lambda: tokenizer_file)
    rows = [(i, f"text {i} " * (1 + i % 700), "big" if i % 3 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r.doc_id for r in mixing.mix_sources(docs).orderBy("mix.slot", "mix.start").collect()]
    mixed = corpus_pipeline.mix_to_shares(spark, docs, "")
    stored = stage(mixed.repartitionByRange(8, "mix.slot", "mix.start").sortWithinPartitions("mix.slot", "mix.start"), "mixed-test")
    assert len(stored.inputFiles()) > 1
    tokens = corpus_pipeline.encode_tokens(spark, stored, "").drop("token_ids").collect()
    assert [r.doc_id for r in sorted(tokens, key=lambda r: r.position)] == order
