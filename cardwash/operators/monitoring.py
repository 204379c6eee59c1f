"""Model monitoring over the prediction log: labels, weights, losses, curves,
thresholds, business targets, latency, and customer feedback.

Curves and ranks are exact: for every distinct score they take the number of positives and
negatives scoring at least as high from running totals over sorted ranges
(:mod:`cardwash.operators.ranks`), so scores that crowd near 0 spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwash.functions.validity import cents
from cardwash.operators.ranks import with_running_totals
from cardwash.session import stage

# Business targets: false-positive rate at most 5%, at most 2 missed frauds
# per 100 passed transactions, at most 500,000 lost per month.
MAX_FPR = 0.05
MAX_MISS_RATE = 0.02
MONTHLY_LOSS_CAP = 500000
CLIP = 1e-7


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request id.

    Log retries repeat whole rows, so ``distinct`` removes them: a hash
    aggregate on all columns with map-side combining, where keeping the
    first row per id would sort the whole log.
    """
    return log.distinct()


def latest_prediction(log: DataFrame) -> DataFrame:
    """Per transaction, the row with the latest ``scored_at`` (ties: larger request id)."""
    w = Window.partitionBy("transaction_id").orderBy(F.col("scored_at").desc(), F.col("request_id").desc())
    return log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def transaction_labels(clean: DataFrame) -> DataFrame:
    """Per transaction id, its fraud label when all its clean rows agree, and its largest amount."""
    return (
        clean.groupBy("transaction_id")
        .agg(F.min("tx_fraud").alias("_lo"), F.max("tx_fraud").alias("_hi"), F.max("tx_amount").alias("amount"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("transaction_id", F.col("_lo").alias("label"), "amount")
    )


def labeled_predictions(log: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct requests joined with the agreed clean label of their transaction."""
    return distinct_requests(log).join(transaction_labels(clean), "transaction_id", "inner").select(
        "request_id", "transaction_id", "model_version", "scored_at", "score", "threshold", "decision", "label"
    )


def class_weights(labeled: DataFrame) -> DataFrame:
    """Class counts per model version and class-ratio weights (the rarer class weighs more)."""
    counts = labeled.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("negatives"),
    )
    return counts.select(
        "*",
        F.try_divide(F.col("negatives"), F.col("row_count")).alias("alpha_pos"),
        F.try_divide(F.col("positives"), F.col("row_count")).alias("alpha_neg"),
    )


def focal_terms(p: Column, label: Column, gamma: float) -> tuple[Column, Column]:
    """Per row: the unweighted focal term ``-(1 - p_t)^gamma ln p_t`` and ``-ln p_t``."""
    clipped = F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))
    p_t = F.when(label == 1, clipped).otherwise(1 - clipped)
    log_loss = -F.log(p_t)
    return F.pow(1 - p_t, F.lit(gamma)) * log_loss, log_loss


def focal_loss(labeled: DataFrame, gamma: float = 2.0) -> DataFrame:
    """Mean class-weighted focal loss and mean log loss per model version.

    ``alpha_t`` depends only on the label, so the weighted mean is
    ``(alpha_pos * S_pos + alpha_neg * S_neg) / n`` with per-class sums from
    one aggregate; no join back to the class weights is needed.
    """
    focal, log_loss = focal_terms(F.col("score"), F.col("label"), gamma)
    pos = F.col("label") == 1
    sums = labeled.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(pos, 1).otherwise(0)).alias("_p"),
        F.sum(F.when(pos, focal).otherwise(0.0)).alias("_fp"),
        F.sum(F.when(~pos, focal).otherwise(0.0)).alias("_fn"),
        F.avg(log_loss).alias("log_loss"),
    )
    n = F.col("row_count")
    alpha_pos = (n - F.col("_p")) / n
    alpha_neg = F.col("_p") / n
    return sums.select(
        "model_version",
        "row_count",
        ((alpha_pos * F.col("_fp") + alpha_neg * F.col("_fn")) / n).alias("focal_loss"),
        "log_loss",
    )


def score_curve(labeled: DataFrame, group: str = "model_version") -> DataFrame:
    """Per (group, distinct score): its positives and negatives, how many of
    each score at least as high (``tp``, ``fp``), and the group totals."""
    per_score = labeled.groupBy(group, "score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("neg"),
    )
    names = {"pos_upto": "tp", "neg_upto": "fp", "pos_total": "positives", "neg_total": "negatives"}
    ranked = with_running_totals(per_score, [group], "score", ["pos", "neg"], descending=True)
    return ranked.select(group, "score", "pos", "neg", *[F.col(c).cast("bigint").alias(name) for c, name in names.items()])


def auc_metrics(labeled: DataFrame, group: str = "model_version") -> DataFrame:
    """ROC AUC (ties count one half) and PR AUC (trapezoids over descending thresholds)."""
    curve = score_curve(labeled, group)
    p, n = F.col("positives"), F.col("negatives")
    tp, fp = F.col("tp"), F.col("fp")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    recall_step = F.col("pos") / p
    roc_part = F.col("pos") * ((n - fp) + 0.5 * F.col("neg"))
    pr_part = recall_step * (precision + prev_precision) / 2
    sums = curve.groupBy(group).agg(
        F.first("positives").alias("positives"),
        F.first("negatives").alias("negatives"),
        F.sum(roc_part).alias("_roc"),
        F.sum(F.when(p > 0, pr_part)).alias("_pr"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sums.select(
        group,
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("row_count"),
        F.col("positives").cast("bigint").alias("positives"),
        F.when(both, F.col("_roc") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
        F.when(both, F.col("_pr")).alias("pr_auc"),
    )


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def confusion_by_threshold(labeled: DataFrame, max_fpr: float = MAX_FPR,
                           max_miss_rate: float = MAX_MISS_RATE) -> DataFrame:
    """Confusion counts and rates for every distinct score used as threshold."""
    curve = score_curve(labeled)
    tp, fp = F.col("tp"), F.col("fp")
    tn, fn = F.col("negatives") - fp, F.col("positives") - tp
    rows = curve.select(
        "model_version",
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        tn.cast("bigint").alias("tn"),
        fn.cast("bigint").alias("fn"),
    )
    fpr = _rate(F.col("fp"), F.col("fp") + F.col("tn"))
    miss = _rate(F.col("fn"), F.col("fn") + F.col("tn"))
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return rows.select(
        "*",
        fpr.alias("fpr"),
        miss.alias("miss_rate"),
        _rate(100 * F.col("fn"), total).alias("fn_per_100"),
        F.coalesce((fpr <= max_fpr) & (miss <= max_miss_rate), F.lit(False)).alias("meets_targets"),
    )


def select_threshold(confusion: DataFrame) -> DataFrame:
    """Per model, the largest threshold meeting both targets (fewest blocks); a
    model with none gets ``met = false`` and NULLs."""
    w = Window.partitionBy("model_version").orderBy(F.col("threshold").desc())
    best = (
        confusion.where(F.col("meets_targets"))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "meets_targets")
    )
    models = confusion.select("model_version").distinct()
    return models.join(best, "model_version", "left").select(
        "model_version", "threshold", "tp", "fp", "tn", "fn", "fpr", "miss_rate", "fn_per_100",
        F.col("threshold").isNotNull().alias("met"),
    )


def decisions_by_month(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Clean rows with the decision in force for their transaction (rows without one are left out)."""
    return clean.select("transaction_id", "month_year", "tx_fraud", "tx_amount").join(
        latest.select("transaction_id", "decision"), "transaction_id", "inner"
    )


def monthly_fraud_loss(joined: DataFrame, cap: float = MONTHLY_LOSS_CAP) -> DataFrame:
    """Per month: scored rows, frauds, frauds let through and their money."""
    fraud = F.col("tx_fraud") == 1
    missed = fraud & (F.col("decision") == 0)
    out = joined.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("scored_tx"),
        F.sum(F.when(fraud, 1).otherwise(0)).cast("bigint").alias("fraud_tx"),
        F.sum(F.when(missed, 1).otherwise(0)).cast("bigint").alias("missed_tx"),
        F.coalesce(F.sum(F.when(missed, cents(F.col("tx_amount")))), F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("missed_amount"),
    )
    return out.withColumn("over_cap", F.col("missed_amount") > F.lit(cap))


def monthly_targets(joined: DataFrame, max_fpr: float = MAX_FPR, max_miss_rate: float = MAX_MISS_RATE,
                    cap: float = MONTHLY_LOSS_CAP) -> DataFrame:
    """Per month: the deployed decisions against the three business targets."""
    fraud, flagged = F.col("tx_fraud") == 1, F.col("decision") == 1
    missed = fraud & ~flagged

    def rows_where(c):
        return F.sum(F.when(c, 1).otherwise(0))

    counts = joined.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("_n"),
        rows_where(flagged & ~fraud).alias("_fp"),
        rows_where(~flagged & ~fraud).alias("_tn"),
        rows_where(missed).alias("_fn"),
        F.coalesce(F.sum(F.when(missed, cents(F.col("tx_amount")))), F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("missed_amount"),
    )
    fpr = _rate(F.col("_fp"), F.col("_fp") + F.col("_tn"))
    miss = _rate(F.col("_fn"), F.col("_fn") + F.col("_tn"))
    return counts.select(
        "month_year",
        fpr.alias("fpr"),
        miss.alias("miss_rate"),
        _rate(100 * F.col("_fn"), F.col("_n")).alias("fn_per_100"),
        "missed_amount",
        F.coalesce(fpr <= max_fpr, F.lit(True)).alias("fpr_ok"),
        F.coalesce(miss <= max_miss_rate, F.lit(True)).alias("miss_ok"),
        (F.col("missed_amount") <= F.lit(cap)).alias("loss_ok"),
    )


def latency_percentiles(log: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per model version and day: requests, sketch p50/p95/p99 and exact max latency.

    Partial sketches are merged across tasks, and merging loosens the
    per-sketch bound, so the sketch is built ten times finer than the rank
    error it must keep (still a few thousand entries per group).
    """
    accuracy = int(round(10.0 / rank_error))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        distinct_requests(log)
        .groupBy("model_version", F.to_date("scored_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"), F.max("latency_ms").alias("max_ms"))
        .select(
            "model_version",
            "day",
            "requests",
            F.get("_q", 0).cast("int").alias("p50_ms"),
            F.get("_q", 1).cast("int").alias("p95_ms"),
            F.get("_q", 2).cast("int").alias("p99_ms"),
            F.col("max_ms").cast("int"),
        )
    )


# --- comparing models and periods -----------------------------------------------------

DECILES = range(1, 10)


def score_deciles(scores: DataFrame, groups: list[str]) -> DataFrame:
    """``(*groups, decile, score, requests)``: the score at rank ``ceil(decile n / 10)`` of each group's n scores."""
    ranked = with_running_totals(scores.groupBy(*groups, "score").agg(F.count(F.lit(1)).alias("n")), groups, "score", ["n"])
    rank = lambda decile: F.ceil(decile * F.col("n_total") / 10)
    here = F.filter(F.array(*map(F.lit, DECILES)), lambda d: (rank(d) <= F.col("n_upto")) & (rank(d) > F.col("n_upto") - F.col("n")))
    return ranked.select(*groups, F.explode(here).alias("decile"), "score", F.col("n_total").cast("bigint").alias("requests"))


def model_drift(log: DataFrame, train_end: str) -> DataFrame:
    """Per model version and day, the score deciles next to those of the version's requests before ``train_end``.

    ``share_below`` is the share of the day's scores up to the training decile; without drift it is near a tenth of the decile.
    """
    requests = distinct_requests(log).select("model_version", F.to_date("scored_at").alias("day"), "scored_at", "score")
    training = score_deciles(requests.where(F.col("scored_at") < F.to_timestamp(F.lit(train_end))), ["model_version"])
    limits = training.groupBy("model_version").agg(*[F.max(F.when(F.col("decile") == d, F.col("score"))).alias(f"_limit{d}") for d in DECILES])
    below = requests.join(limits, "model_version").groupBy("model_version", "day").agg(*[
        F.avg((F.col("score") <= F.col(f"_limit{d}")).cast("int")).alias(f"_share{d}") for d in DECILES])
    pick = lambda name: F.coalesce(*[F.when(F.col("decile") == d, F.col(f"{name}{d}")) for d in DECILES])
    return score_deciles(requests, ["model_version", "day"]).join(limits, "model_version", "left").join(below, ["model_version", "day"], "left").select(
        "model_version", "day", "decile", "requests", "score", pick("_limit").alias("training_score"), pick("_share").alias("share_below"))


def compare_with_deployed(log: DataFrame, labeled: DataFrame, deployed: str, margin: float = 1e-6) -> DataFrame:
    """One row per other model version: both models' areas over the transactions that both scored, and whether to promote it.

    A version's latest scoring of a transaction counts. ``promote`` asks for both areas to be larger by more than ``margin``.
    """
    w = Window.partitionBy("model_version", "transaction_id").orderBy(F.desc("scored_at"), F.desc("request_id"))
    latest = labeled.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    ours = latest.where(F.col("model_version") == deployed).select("transaction_id", F.col("score").alias("own_score"), F.col("decision").alias("own_decision"))
    shared = stage(latest.where(F.col("model_version") != deployed).join(ours, "transaction_id").select(
        F.col("model_version").alias("candidate"), "label", "score", "decision", "own_score", "own_decision"), "shared-transactions")
    total = lambda flag: F.sum(flag.cast("int")).cast("bigint")
    blocked, own = F.col("decision") == 1, F.col("own_decision") == 1
    counts = shared.groupBy("candidate").agg(
        F.count(F.lit(1)).alias("transactions"), total(F.col("label") == 1).alias("frauds"),
        total(blocked & ~own).alias("newly_blocked"), total(~blocked & own).alias("newly_passed"))
    side = lambda name, score: (F.struct("candidate", F.lit(name).alias("side")).alias("model"), F.col(score).alias("score"))
    both = shared.select(*side("new", "score"), "label").union(shared.select(*side("own", "own_score"), "label"))
    areas = auc_metrics(both, "model").select("model.*", "roc_auc", "pr_auc")
    new = areas.where("side = 'new'").drop("side")
    old = areas.where("side = 'own'").select("candidate", F.col("roc_auc").alias("deployed_roc_auc"), F.col("pr_auc").alias("deployed_pr_auc"))
    better = lambda c: F.coalesce(F.col(c) - F.col(f"deployed_{c}") > margin, F.lit(False))
    names = log.where(F.col("model_version") != deployed).select(F.col("model_version").alias("candidate")).distinct()
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return names.join(counts, "candidate", "left").join(new, "candidate", "left").join(old, "candidate", "left").select(
        "candidate", count("transactions"), count("frauds"), "roc_auc", "deployed_roc_auc", "pr_auc", "deployed_pr_auc",
        count("newly_blocked"), count("newly_passed"), (better("roc_auc") & better("pr_auc")).alias("promote"))


# --- customer feedback ----------------------------------------------------------------

VERDICT_LABELS = {"fraud": 1, "legit": 0}


def verdict_label(verdict: Column) -> Column:
    """1 for fraud, 0 for legit (any case, spaces and tabs around); NULL otherwise."""
    text = F.lower(F.trim(verdict, F.lit(" \t")))
    label = F.lit(None).cast("int")
    for word, value in VERDICT_LABELS.items():
        label = F.when(text == word, F.lit(value)).otherwise(label)
    return label


def latest_verdicts(feedback: DataFrame) -> DataFrame:
    """Per transaction: the winning clear verdict (latest, ties to larger
    feedback id), when it came, and how many clear verdicts there were.
    Re-submitted forms repeat whole rows, so ``distinct`` counts them once."""
    counted = (
        feedback.distinct()
        .select("transaction_id", "feedback_id", "received_at", verdict_label(F.col("verdict")).alias("_label"))
        .where(F.col("_label").isNotNull())
    )
    best = F.max(F.struct("received_at", "feedback_id", "_label"))
    return counted.groupBy("transaction_id").agg(best.alias("_best"), F.count(F.lit(1)).alias("feedback_count")).select(
        "transaction_id",
        F.col("_best._label").alias("feedback_label"),
        F.col("_best.received_at").alias("feedback_at"),
        "feedback_count",
    )


def merge_feedback(clean: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per clean transaction: its label, the winning verdict, and the merged label."""
    txs = clean.groupBy("transaction_id").agg(F.max("tx_fraud").alias("tx_fraud"))
    merged = txs.join(latest_verdicts(feedback), "transaction_id", "left")
    return merged.select(
        "transaction_id",
        "tx_fraud",
        "feedback_label",
        F.coalesce(F.col("feedback_label"), F.col("tx_fraud")).alias("label"),
        "feedback_at",
        F.coalesce(F.col("feedback_count"), F.lit(0)).cast("bigint").alias("feedback_count"),
    )


def feedback_outcomes(clean: DataFrame, merged: DataFrame, latest: DataFrame) -> DataFrame:
    """Per month: blocks confirmed and disputed, passes reported and confirmed."""
    months = clean.groupBy("transaction_id").agg(F.min("month_year").alias("month_year"))
    judged = (
        merged.where(F.col("feedback_label").isNotNull())
        .select("transaction_id", "feedback_label")
        .join(latest.select("transaction_id", "decision"), "transaction_id")
        .join(months, "transaction_id", "left")
    )
    d, lab = F.col("decision"), F.col("feedback_label")

    def rows_where(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return judged.groupBy("month_year").agg(
        rows_where((d == 1) & (lab == 1)).alias("blocked_confirmed"),
        rows_where((d == 1) & (lab == 0)).alias("blocked_disputed"),
        rows_where((d == 0) & (lab == 1)).alias("passed_reported"),
        rows_where((d == 0) & (lab == 0)).alias("passed_confirmed"),
    )
