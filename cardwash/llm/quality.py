"""Document statistics and learned quality rules.

The statistics are SQL expressions over the whole text. The rules are a decision
list: sequential covering grows one conjunction of thresholds at a time from
labelled statistics, prunes it on labelled rows it did not see, and sets aside what
it covers. The list is emitted as one conditional expression, so it reads like a
hand-written filter.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwash.llm.frames import bounded_labels, free_name, let, whole_text
from cardwash.session import stage

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
WORD_GAPS = " \t\n\x0b\f\r"
GAP_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
WINDOW_WORDS = 8

#: What the rules may test.
FEATURES = ["n_words", "word_length", "symbol_share", "capital_share", "dup_line_share", "repeat_share", "distinct_share"]
#: Thresholds tried for each feature: this many quantiles of the labelled rows.
CUTS = 24


def repeated_words(hashes: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur twice or more in the text.

    ``hashes`` holds a hash for each word. Only where some window repeats are they
    sorted, so that equal ones stand next to each other; the words they cover are the
    sum of the steps from each such window to the next, a window long at most.
    """
    count = F.size(hashes) - WINDOW_WORDS
    windows = F.when(count >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(count, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]))).otherwise(F.array().cast("array<bigint>"))

    def places(ordered: Column) -> Column:
        beside = lambda x, k: (F.get(ordered, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(ordered, k + 1)["h"].eqNullSafe(x["h"]))
        return F.array_sort(F.transform(F.filter(ordered, beside), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count_repeats(w: Column) -> Column:
        ordered = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            let(let(ordered, places), covered))

    return let(windows, count_repeats)


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality_stats`` of counts over the whole text.

    Lines are parted by a line feed. A NULL or empty text has all counts 0.
    """
    text = whole_text(text_column)
    trimmed = F.btrim(text, F.lit(WORD_GAPS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP_PATTERN))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WORD_GAPS)) != "")

    def of_words(w: Column) -> Column:
        def of_hashes(h: Column) -> Column:
            return F.struct(
                F.size(h).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(h).alias("n_repeat_words"),
                F.size(F.array_distinct(h)).cast("long").alias("n_distinct_words"),
            )
        return let(F.transform(w, lambda x: F.xxhash64(x)), of_hashes)

    chars = F.length(text)
    by_word, by_line = free_name(docs, "_words"), free_name(docs, "_lines")
    return (
        docs.withColumn(by_word, let(words, of_words))
        .withColumn(by_line, let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))))
        .withColumn("quality_stats", F.struct(
            f"{by_word}.*", f"{by_line}.*",
            (chars - F.length(F.regexp_replace(text, SYMBOL_PATTERN, ""))).cast("long").alias("n_symbols"),
            (chars - F.length(F.regexp_replace(text, "[A-Z]+", ""))).cast("long").alias("n_capitals")))
        .drop(by_word, by_line)
    )


def feature(name: str, stats: str = "quality_stats") -> Column:
    """One of ``FEATURES`` from the counts; a share of nothing is 0."""
    s = lambda x: F.col(f"{stats}.{x}")
    share = lambda a, b: F.coalesce(F.try_divide(s(a).cast("double"), s(b)), F.lit(0.0))
    return {
        "n_words": s("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "distinct_share": share("n_distinct_words", "n_words"),
    }[name]


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or else at or below) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a document that meets all conditions of one is rejected by it."""

    rules: list[tuple[Condition, ...]] = field(default_factory=list)

    def verdict(self, stats: str = "quality_stats") -> Column:
        """Number of the first rule that rejects the document, counted from 1; 0 if none does."""
        out = None
        for number, rule in enumerate(self.rules, 1):
            meets = F.lit(True)
            for c in rule:
                meets = meets & c.holds(feature(c.feature, stats))
            out = F.when(meets, number) if out is None else out.when(meets, number)
        return F.lit(0) if out is None else out.otherwise(0)


def midpoints(values: list[float]) -> list[float]:
    """Thresholds half way between values that follow each other, so neither side is cut close."""
    distinct = sorted(set(values))
    return [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, ...]:
    """Add the condition with the largest information gain until no good row is left."""
    rule: tuple[Condition, ...] = ()
    while len(rule) < 3:
        bins = F.explode(F.array(*[
            F.struct(F.lit(i).alias("f"), sum((F.when(F.col(name) > c, 1).otherwise(0) for c in cuts[name]), F.lit(0)).alias("bin"))
            for i, name in enumerate(FEATURES)])).alias("x")
        counts = rows.select("bad", bins).groupBy("x.f", "x.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
        all_bad, all_rows = sum(r["bad"] for r in counts if r["f"] == 0), sum(r["n"] for r in counts if r["f"] == 0)
        if not all_bad or all_bad >= 0.995 * all_rows:
            break
        best, gain = None, 0.0
        for i, name in enumerate(FEATURES):
            by_bin = {r["bin"]: (r["bad"], r["n"]) for r in counts if r["f"] == i}
            for k, cut in enumerate(cuts[name]):
                above = [sum(v[j] for b, v in by_bin.items() if b > k) for j in (0, 1)]
                for up, (bad, n) in ((True, above), (False, (all_bad - above[0], all_rows - above[1]))):
                    g = bad * (log2(bad / n) - log2(all_bad / all_rows)) if bad else 0.0
                    if g > gain + 1e-9:
                        best, gain = Condition(name, up, cut), g
        if best is None:
            break
        rule, rows = (*rule, best), rows.where(best.holds(F.col(best.feature)))
    return rule


def learn_rules(labelled: DataFrame, max_rules: int = 8, min_precision: float = 0.9, min_rows: int = 5) -> DecisionList:
    """Fit a decision list to rows of ``quality_stats`` and ``label`` (1 good, 0 bad).

    Two thirds of the rows grow the rules, the rest prunes them: a rule loses its last
    conditions while that keeps it at least as precise, and is taken only if at least
    ``min_precision`` of the held-back rows it covers are bad, ``min_rows`` of them or more.
    Each step is one small aggregate; the driver sees counts per feature and threshold.
    Without labelled rows the list is empty and rejects nothing.
    """
    rows = stage(labelled.select(
        (F.col("label") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64("quality_stats"), F.lit(3)) == 0).alias("held"),
        *[feature(name).alias(name) for name in FEATURES]), "quality-labels").coalesce(8)
    quantiles = rows.agg(*[F.percentile_approx(name, [k / (CUTS + 1) for k in range(1, CUTS + 1)], 1000).alias(name) for name in FEATURES]).first()
    cuts = {name: midpoints(quantiles[name] or []) for name in FEATURES}
    grow, prune = rows.where(~F.col("held")), rows.where("held")
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules and (rule := _grow(grow, cuts)):
        sums, meets = [], F.lit(True)
        for c in rule:
            meets = meets & c.holds(F.col(c.feature))
            sums += [F.coalesce(F.sum(F.when(meets, F.col("bad"))), F.lit(0)), F.count(F.when(meets, 1))]
        found = list(prune.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first())
        precision = [bad / n if n else 0.0 for bad, n in zip(found[::2], found[1::2])]
        keep = precision.index(max(precision)) + 1
        if precision[keep - 1] < min_precision or found[2 * keep - 2] < min_rows:
            break
        rules.append(rule[:keep])
        covered = F.lit(True)
        for c in rule[:keep]:
            covered = covered & c.holds(F.col(c.feature))
        grow, prune = grow.where(~covered), prune.where(~covered)
    return DecisionList(rules)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labels: int = 200_000) -> DecisionList:
    """Learn rules from documents whose ``label`` is known (1 good, 0 bad), ``max_labels`` at most."""
    known = bounded_labels(labels, label, max_labels)
    labelled = docs.select(F.col("doc_id").alias("label_id"), "text").join(F.broadcast(known), "label_id")
    return learn_rules(with_statistics(labelled))


def judge_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``docs`` with ``quality_stats``, ``base_failed`` (fewer than 20 words, or over 30 % of
    them in repeated windows), ``rejected_by`` (rule number, 0 if none) and ``kept``."""
    s = F.col("quality_stats")
    return (
        with_statistics(docs)
        .withColumn("base_failed", (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"]))
        .withColumn("rejected_by", rules.verdict())
        .withColumn("kept", ~F.col("base_failed") & (F.col("rejected_by") == 0))
    )
