"""Secrets in text: fixed patterns, and strings that look random.

Fixed patterns find assignments to secret names, access keys and long hexadecimal
strings. Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples; a long token with letters and digits is a secret
too if its log-likelihood ratio between them is high. All of it is SQL expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwash.llm.frames import free_name, in_blocks, let, whole_text

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order that breaks ties; fewer characters than these are no key.
KINDS = ["assign", "access", "hex", "random"]
SPANS = "array<struct<start:int,kind:int,end:int>>"
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
MIN_ASSIGNED = 6

#: Characters of tokens lie between these two; the models know the pairs of them.
FIRST_CHAR, LAST_CHAR = "+", "z"
WIDTH = ord(LAST_CHAR) - ord(FIRST_CHAR) + 1
# A whole run of token characters, 20 or more, that has a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Log odds needed: one token in about a million may be taken for random by chance.
MIN_RATIO = log(1e6)


def find_spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of leftmost matches that do not overlap, as ``array<struct<start, kind, end>>``.

    Offsets count code points, the end excluded. The text between matches gives their
    places, so each pattern passes twice over texts that match and once over others.
    """
    empty = F.array().cast(SPANS)

    def step(state: Column, part: Column) -> Column:
        match = F.coalesce(part["match"], F.lit(""))
        start = state["at"] + F.length(part["gap"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(match)).alias("end"))
        found = part["match"].isNotNull() if keep is None else part["match"].isNotNull() & keep(match)
        return F.struct(
            (start + F.length(match)).alias("at"),
            F.when(found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(text.rlike(pattern), fold_blocks(parts, "spans", empty, step)).otherwise(empty)


def fold_blocks(items: Column, name: str, empty: Column, step) -> Column:
    """What ``step(state, item)`` gathers in the array ``name`` of its state, whose other field ``at`` is a place in the text, first 0."""
    def of_block(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), empty.alias(name)), step)
        return let(inner, lambda x: F.struct(x["at"].alias("at"), F.concat(state[name], x[name]).alias(name)))

    start = F.struct(F.lit(0).alias("at"), empty.alias(name))
    return F.aggregate(let(items, in_blocks), start, of_block, lambda state: state[name])


def pair_index(a: Column, b: Column) -> Column:
    return (F.ascii(a) - ord(FIRST_CHAR)) * WIDTH + F.ascii(b) - ord(FIRST_CHAR)


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random against ordinary, from labelled samples.

    ``samples`` has ``value`` and ``is_random``. Entry ``a * WIDTH + b`` is the log of the
    probability that ``b`` follows ``a`` in random strings over that in ordinary ones. The
    driver gets one count per pair and label. Without samples of both kinds all ratios are 0.
    """
    pairs = samples.where(F.length("value") > 1).select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1),
        lambda i: pair_index(F.substring(F.col("value"), i, F.lit(1)), F.substring(F.col("value"), i + 1, F.lit(1))))).alias("pair"))
    counts = pairs.where(F.col("pair").between(0, WIDTH * WIDTH - 1)).groupBy("pair", "is_random").count().collect()
    tables = {True: [0.0] * WIDTH**2, False: [0.0] * WIDTH**2}
    for r in counts:
        tables[bool(r["is_random"])][r["pair"]] = r["count"]
    if not any(tables[True]) or not any(tables[False]):
        return [0.0] * WIDTH**2
    # Marks join the words of an identifier and say nothing about the words.
    alnum = [chr(ord(FIRST_CHAR) + i).isalnum() for i in range(WIDTH)]

    def logs(counts: list[float]) -> list[float]:
        """Log-probability of each pair's second character; rare first characters lean on how common the second is."""
        total = sum(counts) + 0.5 * WIDTH
        share = [(sum(counts[b::WIDTH]) + 0.5) / total for b in range(WIDTH)]
        rows = [counts[a * WIDTH : (a + 1) * WIDTH] for a in range(WIDTH)]
        return [log((n + 5 * share[b]) / (sum(row) + 5)) for row in rows for b, n in enumerate(row)]

    ratios = [x - y for x, y in zip(logs(tables[True]), logs(tables[False]))]
    ratios = [r if alnum[i // WIDTH] and alnum[i % WIDTH] else 0.0 for i, r in enumerate(ratios)]
    return ratios


def labelled_samples(docs: DataFrame, max_docs: int = 4000) -> DataFrame:
    """Samples to train from: words of about ``max_docs`` documents as ordinary identifiers
    (each once), and digests of the same documents, in hexadecimal and base 64, as random strings."""
    share = int(min(1.0, max_docs / max(1, docs.count())) * (1 << 30))
    some = docs.select(whole_text().alias("text"), F.xxhash64("doc_id").alias("h")).where(F.pmod("h", F.lit(1 << 30)) < share)
    tokens = F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))
    words = some.select(F.explode(tokens).alias("value")).distinct().where(~F.col("value").rlike(f"{HEX}|{ACCESS}|^[0-9A-F]{{24,}}$"))
    digest = F.sha2("text", 256)
    random = some.select(F.explode(F.array(digest, F.upper(digest), F.base64(F.unhex(digest)))).alias("value")).distinct()
    return words.withColumn("is_random", F.lit(False)).unionByName(random.withColumn("is_random", F.lit(True)))


def looks_random(ratios: list[float]):
    """Whether a token's log-likelihood ratio reaches ``MIN_RATIO``."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def decide(token: Column) -> Column:
        def total(chars: Column) -> Column:
            pairs = F.zip_with(chars, F.slice(chars, 2, F.size(chars)), lambda a, b: F.get(table, a * WIDTH + b))
            return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
        return let(F.transform(F.split(token, ""), lambda c: F.ascii(c) - ord(FIRST_CHAR)), total) >= MIN_RATIO

    return decide


def scan_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``secret_spans``, both in text order.

    ``secret_spans`` adds random-looking tokens that touch no span of the fixed patterns.
    A NULL or empty text has no spans. All other columns and rows stay as they are.
    """
    text_name, random_name = free_name(docs, "_text"), free_name(docs, "_random")
    text = F.col(text_name)
    assigned = lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= MIN_ASSIGNED
    base = F.array_sort(F.concat(find_spans(text, ASSIGN, "assign", assigned), find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex")))
    return (
        docs.withColumn(text_name, whole_text(text_column))
        .withColumn("base_spans", base)
        .withColumn(random_name, find_spans(text, CANDIDATE, "random", looks_random(ratios)))
        .withColumn("secret_spans", F.array_sort(F.concat("base_spans", apart_from(F.col(random_name), F.col("base_spans")))))
        .drop(text_name, random_name)
    )


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans``, which are in text order, that touch none of ``others``."""
    touch = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def of_block(block: Column) -> Column:
        reach = F.struct(F.get(block, F.lit(0))["start"].alias("start"), F.get(block, F.size(block) - 1)["end"].alias("end"))
        near = let(reach, lambda r: F.filter(others, lambda b: touch(b, r)))
        return let(near, lambda n: F.filter(block, lambda x: ~F.exists(n, lambda b: touch(b, x))))

    return F.flatten(F.transform(in_blocks(spans), of_block))


def span_list(spans: str) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span, or group of overlapping spans, replaced by ``mask``."""
    gap = lambda whole, start, end: F.substring(whole, start + 1, end - start)
    gaps = "array<struct<start:int,end:int>>"

    def step(state: Column, span: Column) -> Column:
        between = F.array(F.struct(state["at"].alias("start"), span["start"].alias("end")))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["gaps"]).otherwise(F.concat(state["gaps"], between)).alias("gaps"))

    def cut(block: Column) -> Column:
        """The text of some gaps, from the one stretch that holds them: finding a place in a text takes longer the further in it is."""
        first, last = F.get(block, F.lit(0))["start"], F.get(block, F.size(block) - 1)["end"]
        return let(F.struct(first.alias("from"), gap(text, first, last).alias("text")), lambda s: F.array_join(
            F.transform(block, lambda g: gap(s["text"], g["start"] - s["from"], g["end"] - s["from"])), mask))

    rest = F.array(F.struct(F.array_max(F.transform(spans, lambda x: x["end"])).alias("start"), F.length(text).alias("end")))
    kept = let(F.concat(fold_blocks(spans, "gaps", F.array().cast(gaps), step), rest), in_blocks)
    return F.when(F.size(spans) > 0, F.array_join(F.transform(kept, cut), mask)).otherwise(text)
