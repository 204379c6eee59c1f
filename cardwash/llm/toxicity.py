"""Toxic passages and a calibrated toxicity score for whole documents.

Words, and beginnings of words for inflected and compound ones, get log-odds of occurring in toxic against other
documents, smoothed by a Dirichlet prior in proportion to how common they are. Significant ones score
positive and all other words slightly negative, so a linear scan finds every passage that no extension or
cut improves (all maximal scoring segments). How high a passage must score follows from
extreme-value statistics of text without toxicity; the evidence of all significant
passages of a document becomes a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from math import exp, log

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwash.llm.frames import bounded_labels, slices, whole_text
from cardwash.session import stage

WORD = re.compile(r"\w+")
#: Lengths of the beginnings of longer words that are terms too, the longest first. As a term, a beginning ends in ``~``.
BEGINNINGS = (7, 6, 5)
#: Weight of the prior, in documents, and how many standard errors a word's log-odds must be above zero.
PRIOR_DOCUMENTS = 50.0
MIN_Z = 3.0
#: Words whose score a task remembers; later ones are looked up each time.
MAX_KNOWN = 1_000_000


def terms_of(word: str) -> list[str]:
    """The word and its beginnings, the most telling first."""
    return [word, *(word[:n] + "~" for n in BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Term scores, the score of any other word, the two parameters of the extreme-value law and those of the final odds."""

    terms: dict[str, float]
    drift: float = -0.02
    decay: float = 1.0
    rate: float = 1.0
    bias: float = -4.0
    slope: float = 1.0
    known: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def word_score(self, word: str) -> float:
        """Score of the word's most telling term; 0 without one."""
        if (score := self.known.get(word)) is None:
            score = next((self.terms[t] for t in terms_of(word) if t in self.terms), 0.0)
            if len(self.known) < MAX_KNOWN:
                self.known[word] = score
        return score

    def hits(self, text: str) -> tuple[int, list[tuple[int, float]]]:
        """Number of words, and the place and score of each that marks toxic text."""
        words = WORD.findall(text.lower())
        return len(words), [(i, s) for i, s in enumerate(map(self.word_score, words)) if s] if self.terms else []

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """``(first word, end, evidence)`` of each significant passage."""
        n, hits = self.hits(text)
        return [(a, b, e) for a, b, s in maximal_segments(hits, self.drift) if (e := self.evidence(s, n)) > 0]

    def evidence(self, score: float, n_words: int) -> float:
        """Negative log of how many passages so high are expected by chance; 0 where one is."""
        return max(0.0, self.decay * score - log(max(1.0, self.rate * n_words)))

    def total(self, text: str) -> float:
        """Evidence of all significant passages; more than 200 makes no difference."""
        return min(200.0, sum(e for *_, e in self.passages(text)))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-50.0, min(50.0, self.bias + self.slope * evidence))))


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence in which ``hits`` score and other places drift.

    One pass with a list of candidates, each with the running total before it and at
    its end: a new hit joins the nearest candidate that began lower, if the total has since risen.
    Each candidate knows the one before it that began lower, so none is passed over twice.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total at the end, next lower candidate
    total, last = 0.0, 0
    for place, score in hits:
        low = total + drift * (place - last)
        total, last = low + score, place + 1
        start = place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((start, last, low, total, j))
                break
            start, _, low, _, _ = found[j]
            del found[j:]
    return [(start, end, high - low) for start, end, low, high, _ in found]


def one_of_each(rows: DataFrame) -> DataFrame:
    """Ids of rows ``(label_id, text)``, one of each group of near copies.

    Many copies of one text would make all its words look telling. Near copies mostly agree in the smallest hash of three words in a row.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            least = []
            for text in batch.column(1).to_pylist():
                words = WORD.findall(text.lower())
                threes = set(map(" ".join, zip(words, words[1:], words[2:]))) or {" ".join(words)}
                least.append(min(map(xxhash.xxh3_64_intdigest, threes)) >> 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(least, pa.int64())], ["label_id", "least"])

    kind = rows.schema["label_id"].dataType.simpleString()
    return rows.select("label_id", "text").mapInArrow(sign, f"label_id {kind}, least long").groupBy("least").agg(F.min("label_id").alias("label_id")).select("label_id")


def term_scores(rows: DataFrame) -> dict[str, float]:
    """Log-odds of words that mark toxic documents, from ``(text, label)`` rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                seen[int(label == 1)].update({t for w in set(WORD.findall(text.lower())) for t in terms_of(w)})
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_pydict({"word": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})

    sizes = {bool(r["toxic"]): r["n"] for r in rows.groupBy((F.col("label") == 1).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    n1, n0 = float(sizes.get(True, 0)), float(sizes.get(False, 0))
    if not n1 or not n0:
        return {}
    counts = rows.select("text", "label").mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    prior = (F.col("c") + F.col("t") + 1) / (n0 + n1 + 2)
    odds = lambda seen, n: F.log((seen + PRIOR_DOCUMENTS * prior) / (n - seen + PRIOR_DOCUMENTS * (1 - prior)))
    scored = counts.where("t > 1").select(
        "word", (odds(F.col("t"), n1) - odds(F.col("c"), n0)).alias("score"),
        F.sqrt(1 / (F.col("t") + PRIOR_DOCUMENTS * prior) + 1 / (F.col("c") + PRIOR_DOCUMENTS * prior)).alias("error"))
    kept = scored.where(F.col("score") >= F.greatest(F.lit(1.0), MIN_Z * F.col("error")))
    return {r["word"]: r["score"] for r in kept.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labels: int = 200_000) -> ToxicityModel:
    """Fit to documents whose ``label`` is known (1 toxic), ``max_labels`` at most.

    Only text is learned from. Without toxic or without other documents the model knows no
    terms and gives every text the same low score.
    """
    labelled = lambda known: docs.select(F.col("doc_id").alias("label_id"), whole_text().alias("text")).join(F.broadcast(known), "label_id")
    known = stage(bounded_labels(labels, label, max_labels), "labels")
    known = stage(known.join(F.broadcast(one_of_each(labelled(known))), "label_id"), "labels-without-copies")
    rows = labelled(known).select("text", "label")
    terms = term_scores(rows)
    if not terms:
        return ToxicityModel({})

    def counted(measure: Callable[[str], tuple[float, ...]], names: list[str]) -> list[tuple]:
        """How many texts have a label and rounded measures; all that follows needs no more than that."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 0):
                out = Counter((int(y == 1), *measure(text)) for text, y in zip(*(c.to_pylist() for c in batch.columns)))
                columns = zip(*((*k, n) for k, n in out.items()))
                yield pa.RecordBatch.from_pydict(dict(zip(["y", *names, "n"], columns)))

        bins = rows.mapInArrow(count, f"y long, {', '.join(f'{name} double' for name in names)}, n long")
        return [tuple(r) for r in bins.groupBy("y", *names).agg(F.sum("n")).collect()]

    # Any other word scores the log-odds of not being a hit.
    first = ToxicityModel(terms)
    size = lambda n: round(log(n + 1), 1)

    def density(text: str) -> tuple[float, float]:
        n, hits = first.hits(text)
        return size(n), size(len(hits))

    hits, words = [1.0, 1.0], [2.0, 2.0]
    for y, n_words, n_hits, n in counted(density, ["words", "hits"]):
        hits[y] += (exp(n_hits) - 1) * n
        words[y] += (exp(n_words) - 1) * n
    clean_share, toxic_share = (min(0.5, h / w) for h, w in zip(hits, words))
    first = replace(first, drift=min(-1e-4, log((1 - toxic_share) / (1 - clean_share))), known={})

    def best(text: str) -> tuple[float, float]:
        n, hits = first.hits(text)
        return size(n), round(min(200.0, max([0.0, *(s for *_, s in maximal_segments(hits, first.drift))])), 1)

    # Chance law on documents that are not toxic: the decay makes a word's expected gain 1, the rate fits their best passages.
    clean = [(n_words, s, n) for y, n_words, s, n in counted(best, ["words", "best"]) if not y]
    decay = max(0.05, min(1.0, solve_decay(clean_share, sum(terms.values()) / len(terms), first.drift)))
    rate = sum(n for *_, n in clean) / sum(exp(n_words - decay * s) * n for n_words, s, n in clean)
    law = replace(first, decay=decay, rate=rate, known={})
    bias, slope = fit_odds(counted(lambda text: (round(law.total(text), 1),), ["evidence"]))
    return replace(law, bias=bias, slope=slope, known={})


def solve_decay(share: float, score: float, drift: float) -> float:
    """The positive root of ``share * e^(x * score) + (1 - share) * e^(x * drift) = 1``, by halving."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if share * exp(min(700.0, x * score)) + (1 - share) * exp(x * drift) < 1 else (low, x)
    return low


def fit_odds(rows: list[tuple[int, float, int]], passes: int = 50) -> tuple[float, float]:
    """Bias and slope of a logistic curve through ``(label, evidence, count)``, with a weak pull to slope 1."""
    bias, slope = -2.0, 1.0
    for _ in range(passes):
        g0, g1, h00, h01, h11 = 0.0, slope - 1.0, 1e-3, 0.0, 1.0
        for y, x, n in rows:
            p = 1 / (1 + exp(-max(-30.0, min(30.0, bias + slope * x))))
            w = max(n * p * (1 - p), 1e-9)
            g0, g1 = g0 + n * (p - y), g1 + n * (p - y) * x
            h00, h01, h11 = h00 + w, h01 + w * x, h11 + w * x * x
        det = h00 * h11 - h01 * h01
        step0, step1 = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        bias, slope = bias - max(-2.0, min(2.0, step0)), slope - max(-0.5, min(0.5, step1))
    return bias, max(0.0, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(id_column, score, passages)`` of every whole text, one row per input row.

    ``score`` is the probability that the text is toxic. Where it reaches ``threshold``, ``passages`` lists the significant passages as
    ``start, end`` (words, the end excluded) and ``evidence``; elsewhere it is empty. A NULL or empty text has none
    and gets the score of a text without evidence.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, passages = [], []
            for text in batch.column(1).to_pylist():
                found = model.passages(text)
                scores.append(model.probability(min(200.0, sum(e for *_, e in found))))
                passages.append([{"start": a, "end": b, "evidence": e} for a, b, e in found] if scores[-1] >= threshold else [])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)], [id_column, "score", "passages"])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, score double, passages array<struct<start:int,end:int,evidence:double>>"
    return docs.select(F.col(id_column), whole_text(text_column).alias("text")).mapInArrow(score, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed third of the ids, kept from training."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(3)) == 1
