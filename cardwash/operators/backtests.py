"""Backtests: what a choice made on past months would have done in the month that followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwash.functions.timestamps import month_key
from cardwash.functions.validity import cents, valid_amount, valid_terminal
from cardwash.operators import profiles
from cardwash.operators.monitoring import MAX_FPR, MAX_MISS_RATE, MONTHLY_LOSS_CAP
from cardwash.operators.ranks import with_running_totals
from cardwash.session import stage

MONTH = ["model_version", "month"]


def _rates(fp: Column, tn: Column, fn: Column) -> tuple[Column, Column]:
    """False-positive rate and miss rate; NULL without rows to take them from."""
    return F.when(fp + tn > 0, fp / (fp + tn)), F.when(fn + tn > 0, fn / (fn + tn))


def threshold_backtest(requests: DataFrame, max_fpr: float = MAX_FPR, max_miss_rate: float = MAX_MISS_RATE,
                       cap: float = MONTHLY_LOSS_CAP) -> DataFrame:
    """Per model version and month, the largest threshold that met all targets in every earlier month, and how it did in this one.

    ``requests`` has ``model_version, scored_at, score, label, amount``. The miss rate may rise and fall with the threshold, so
    the thresholds that pass a month form several intervals. Each month is reduced to the scores where passing changes; adding
    up those changes over the earlier months tells how many of them fail at a threshold.
    """
    def passes(fpr: Column, miss: Column, missed: Column) -> Column:
        return F.coalesce(fpr <= max_fpr, F.lit(True)) & F.coalesce(miss <= max_miss_rate, F.lit(True)) & (missed <= F.lit(cap))

    fraud = F.col("label") == 1
    rows = stage(requests.select("model_version", F.date_format("scored_at", "yyyy-MM").alias("month"), "score", fraud.cast("bigint").alias("pos"),
                                 (~fraud).cast("bigint").alias("neg"), F.coalesce(F.when(fraud, cents(F.col("amount"))), F.lit(0)).alias("loss")), "scored-months")
    sums = [F.sum(c).alias(c) for c in ("pos", "neg", "loss")]
    curve = with_running_totals(rows.groupBy(*MONTH, "score").agg(*sums), MONTH, "score", ["pos", "neg", "loss"], descending=True)

    def fails(flagged: dict[str, Column]) -> Column:
        fn, tn = F.col("pos_total") - flagged["pos"], F.col("neg_total") - flagged["neg"]
        return (~passes(*_rates(flagged["neg"], tn, fn), F.col("loss_total") - flagged["loss"])).cast("int")

    here = fails({c: F.col(f"{c}_upto") for c in ("pos", "neg", "loss")})
    above = fails({c: F.col(f"{c}_upto") - F.col(c) for c in ("pos", "neg", "loss")})  # thresholds just above this score
    top = F.col("pos_upto") + F.col("neg_upto") == F.col("pos") + F.col("neg")
    change = F.struct("score", (here - above).alias("change"))
    none = F.struct(F.lit(float("inf")).alias("score"), above.alias("change"))  # a threshold that flags nothing
    changes = curve.where(top | (here != above)).select(
        "model_version", F.col("month").alias("earlier"), F.inline(F.when(top, F.array(change, none)).otherwise(F.array(change))))

    months = rows.select(*MONTH).distinct()
    failing = with_running_totals(
        changes.join(months, "model_version").where("earlier < month").groupBy(*MONTH, "score").agg(F.sum("change").alias("change")),
        MONTH, "score", ["change"], descending=True)
    chosen = failing.where((F.col("change_upto") == 0) & (F.col("score") < float("inf"))).groupBy(*MONTH).agg(F.max("score").alias("threshold"))

    flagged = F.col("score") >= F.col("threshold")
    rows_where = lambda flag, c: F.sum(F.when(flag, F.col(c)).otherwise(0))
    found = rows.join(chosen, MONTH, "left").groupBy(*MONTH, "threshold").agg(
        F.count(F.lit(1)).alias("requests"), rows_where(flagged, "neg").alias("fp"), rows_where(~flagged, "neg").alias("tn"),
        rows_where(~flagged, "pos").alias("fn"), rows_where(~flagged, "loss").alias("missed"))
    fpr, miss = _rates(F.col("fp"), F.col("tn"), F.col("fn"))
    known = lambda c: F.when(F.col("threshold").isNotNull(), c)
    return found.select(
        *MONTH, "requests", "threshold", known(fpr).alias("fpr"), known(miss).alias("miss_rate"),
        known(F.col("missed").cast("decimal(18,2)")).alias("missed_amount"), known(passes(fpr, miss, F.col("missed"))).alias("held"))


def fill_backtest(rows: DataFrame) -> DataFrame:
    """Per month but the first, how well fill profiles of all earlier months guess its known terminals and amounts.

    ``rows`` are unfilled training rows. A row counts in the profiles of every later month, so one pass fits them all; the rows
    that this adds are narrow and are counted per value before they are shuffled.
    """
    timed = stage(rows.where("tx_datetime IS NOT NULL").select(
        month_key(F.col("tx_datetime")).alias("month_year"), "customer_id", "terminal_id", "tx_amount"), "known-values")
    months = sorted(r["month_year"] for r in timed.select("month_year").distinct().collect())  # as many as the calendar has
    later = F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda m: m > F.col("month_year"))
    known = timed.select(F.explode(later).alias("month_year"), "customer_id", "terminal_id", "tx_amount")

    own = profiles.customer_profile(known.withColumn("customer_id", F.struct("month_year", "customer_id"))).select(
        "customer_id.*", F.col("terminal_id").alias("own_terminal"), F.col("median_amount").alias("own_amount"))
    # What all customers share is counted per month before the counts, not the rows, go to every later month.
    def counted(rows: DataFrame, value: str) -> DataFrame:
        in_month = rows.groupBy("month_year", value).agg(F.count(F.lit(1)).alias("_n"))
        return in_month.select(F.explode(later).alias("month_year"), value, "_n").groupBy("month_year", value).agg(F.sum("_n").alias("_n"))

    terminals = counted(timed.where(valid_terminal(F.col("terminal_id"))), "terminal_id")
    shared_terminal = terminals.groupBy("month_year").agg(F.max_by("terminal_id", F.struct("_n", -F.col("terminal_id"))).alias("global_terminal"))
    shared_amount = profiles.quantile_of_counts(counted(profiles.valid_amounts(timed, ["month_year"]), "tx_amount"), ["month_year"], "tx_amount").select(
        "month_year", F.col("quantile").alias("global_amount"))
    overall = shared_terminal.join(shared_amount, "month_year", "full")

    judged = timed.where(F.col("month_year") > F.lit(months[0] if months else None)).join(own, ["month_year", "customer_id"], "left").join(
        F.broadcast(overall), "month_year", "left")  # a row for each month
    terminal, amount = F.col("terminal_id"), F.col("tx_amount")
    hits = lambda guess: F.count(F.when(valid_terminal(terminal) & (terminal == guess), 1))
    error = lambda guess: F.avg(F.when(valid_amount(amount), F.abs(amount - guess)))
    return judged.groupBy("month_year").agg(
        F.count(F.when(valid_terminal(terminal), 1)).alias("terminals"),
        hits(F.coalesce("own_terminal", "global_terminal")).alias("terminal_hits"), hits(F.col("global_terminal")).alias("global_hits"),
        F.count(F.when(valid_amount(amount), 1)).alias("amounts"),
        error(F.coalesce("own_amount", "global_amount")).alias("mean_error"), error(F.col("global_amount")).alias("global_mean_error"))
