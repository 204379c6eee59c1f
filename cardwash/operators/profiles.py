"""Fill profiles: per-customer and global statistics of valid terminals and amounts.

All statistics start from map-side combined aggregates: counts per
(customer, terminal) and per (customer, amount). A customer with a third of
all rows therefore costs one row per distinct terminal or amount after the
first aggregation, never its raw rows.

Exact lower medians are found in two levels from the counts per distinct
amount: running counts over log-scale buckets locate the bucket that holds
rank ``ceil(n/2)``, and running counts inside that bucket alone give the
value. Approximate medians use Spark's quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwash.functions.validity import valid_amount, valid_terminal

CUSTOMER = "customer_id"
TERMINAL = "terminal_id"
AMOUNT = "tx_amount"

# Accuracy of the per-customer approximate median (one part in ten thousand)
# and the rank error of the global approximate median (one percent).
CUSTOMER_MEDIAN_ACCURACY = 10000
GLOBAL_MEDIAN_RELATIVE_ERROR = 0.01


def valid_amounts(rows: DataFrame, keys: list[str]) -> DataFrame:
    cond = valid_amount(F.col(AMOUNT))
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond).select(*keys, AMOUNT)


def customer_terminal_counts(rows: DataFrame) -> DataFrame:
    """Rows per (customer, valid terminal); NULL customers and invalid terminals skipped."""
    return (
        rows.where(F.col(CUSTOMER).isNotNull() & valid_terminal(F.col(TERMINAL)))
        .groupBy(CUSTOMER, TERMINAL)
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )


def customer_modal_terminal(counts: DataFrame) -> DataFrame:
    """Each customer's most used terminal, kept only when used more than once.

    Ties go to the smallest terminal id. ``row_number() == 1`` lets Spark run a
    partial top-1 before the shuffle, so each customer sends one row per task.
    """
    w = Window.partitionBy(CUSTOMER).orderBy(F.col("tx_count").desc(), F.col(TERMINAL).asc())
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where((F.col("_rank") == 1) & (F.col("tx_count") > 1))
        .select(CUSTOMER, TERMINAL, "tx_count")
    )


def global_modal_terminal(rows: DataFrame) -> DataFrame:
    """One row: the valid terminal with the most rows (ties to the smallest id)
    and its count; NULL and 0 when there is no valid terminal."""
    per_terminal = (
        rows.where(valid_terminal(F.col(TERMINAL)))
        .groupBy(TERMINAL)
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    best = F.max_by(F.col(TERMINAL), F.struct(F.col("tx_count"), -F.col(TERMINAL)))
    return per_terminal.agg(
        best.alias("most_freq_terminal"),
        F.coalesce(F.max("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
    )


# Buckets per doubling of the value in the first level of the exact median:
# a bucket spans about 1% of its value, and a group has at most a few
# thousand buckets however many rows or distinct values it holds.
BUCKETS_PER_OCTAVE = 64


def _bucket(value: str) -> Column:
    return F.floor(F.log2(F.col(value)) * F.lit(BUCKETS_PER_OCTAVE)).cast("int")


def _cumulative(df: DataFrame, keys: list[str], order: str, count: str) -> DataFrame:
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = group.orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "*",
        F.sum(count).over(running).alias("_upto"),
        (F.sum(count).over(running) - F.col(count)).alias("_before"),
    )


def quantile_with_mean(values: DataFrame, keys: list[str], value: str, q: float = 0.5) -> DataFrame:
    """Exact lower quantile (the value at 1-based rank ``ceil(q*n)``) and the
    mean of positive ``value`` per group, in two levels.

    Values are counted per (group, value) once, with map-side combining. The
    first level sums those counts per (group, log-scale bucket) and finds, by a
    running sum over the buckets, the bucket holding the target rank; the
    second ranks only the distinct values inside that bucket. No task ever
    orders all distinct values of a group, so a group holding a third of all
    rows costs a few thousand bucket rows plus one narrow bucket.
    """
    return quantile_of_counts(values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")), keys, value, q)


def quantile_of_counts(counts: DataFrame, keys: list[str], value: str, q: float = 0.5) -> DataFrame:
    """As :func:`quantile_with_mean`, from the number ``_n`` of rows per (group, value); groups and values are not NULL."""
    counts = counts.withColumn("_b", _bucket(value))
    # The join below asks for this anyway; said here, both levels read the same counts, which Spark then shuffles once.
    for c in (*keys, "_b"):
        counts = counts.where(F.col(c).isNotNull())
    per_bucket = counts.groupBy(*keys, "_b").agg(
        F.sum("_n").alias("_bn"), F.sum(F.col(value) * F.col("_n")).alias("_bs")
    )
    everything = Window.partitionBy(*keys) if keys else Window.partitionBy()
    ranked = _cumulative(per_bucket, keys, "_b", "_bn").select(
        "*",
        F.ceil(F.sum("_bn").over(everything) * F.lit(q)).alias("_target"),
        (F.sum("_bs").over(everything) / F.sum("_bn").over(everything)).alias("_mean"),
    )
    target = ranked.where((F.col("_before") < F.col("_target")) & (F.col("_target") <= F.col("_upto"))).select(
        *keys, "_b", (F.col("_target") - F.col("_before")).alias("_rank_in"), "_mean"
    )
    inside = counts.join(F.broadcast(target) if not keys else target, [*keys, "_b"], "inner")
    picked = _cumulative(inside, keys, value, "_n").where(
        (F.col("_before") < F.col("_rank_in")) & (F.col("_rank_in") <= F.col("_upto"))
    )
    return picked.select(*keys, F.col(value).alias("quantile"), F.col("_mean").alias("mean"))


def lower_quantile(values: DataFrame, keys: list[str], value: str, q: float = 0.5,
                   out: str = "quantile") -> DataFrame:
    """Exact lower quantile per group of positive values (see :func:`quantile_with_mean`)."""
    return quantile_with_mean(values, keys, value, q).select(*keys, F.col("quantile").alias(out))


def mean_and_lower_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean and exact lower median per group of positive values."""
    return quantile_with_mean(values, keys, value, 0.5).select(
        *keys, F.col("mean").alias("average_amount"), F.col("quantile").alias("median_amount")
    )


def customer_amount_stats(rows: DataFrame, accuracy: int = CUSTOMER_MEDIAN_ACCURACY) -> DataFrame:
    """Per customer: mean and sketch median of valid amounts, and their number."""
    return (
        valid_amounts(rows, [CUSTOMER])
        .groupBy(CUSTOMER)
        .agg(
            F.avg(AMOUNT).alias("average_amount"),
            F.percentile_approx(AMOUNT, 0.5, accuracy).alias("median_amount"),
            F.count(F.lit(1)).alias("valid_count"),
        )
    )


def global_amount_stats(rows: DataFrame, relative_error: float = GLOBAL_MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """One row: mean and sketch median of all valid amounts and their number.

    The sketch is built ten times finer than the rank error it must keep, as
    merging partial sketches across tasks loosens the per-sketch bound.
    """
    accuracy = int(round(10.0 / relative_error))
    return valid_amounts(rows, []).agg(
        F.avg(AMOUNT).alias("average_amount"),
        F.percentile_approx(AMOUNT, 0.5, accuracy).alias("median_amount"),
        F.count(F.lit(1)).alias("valid_count"),
    )


def customer_profile(rows: DataFrame) -> DataFrame:
    """Per customer: mean and exact lower median of valid amounts, and the
    modal terminal. A customer appears when it has either half."""
    stats = mean_and_lower_median(valid_amounts(rows, [CUSTOMER]), [CUSTOMER], AMOUNT)
    modal = customer_modal_terminal(customer_terminal_counts(rows)).select(CUSTOMER, TERMINAL)
    return (
        stats.join(modal, CUSTOMER, "full")
        .select(CUSTOMER, "average_amount", "median_amount", TERMINAL)
    )


def global_profile(rows: DataFrame) -> DataFrame:
    """One row: modal valid terminal, mean and exact lower median of valid amounts.

    The three statistics come from separate aggregates; they are stacked with
    a union and folded by one global aggregate, so the row exists even when
    an input is empty.
    """
    amounts = valid_amounts(rows, [])
    null_double = F.lit(None).cast("double")
    null_long = F.lit(None).cast("bigint")
    parts = (
        global_modal_terminal(rows).select(
            F.col("most_freq_terminal"), null_double.alias("average_amount"), null_double.alias("median_amount")
        )
        .unionByName(amounts.agg(F.avg(AMOUNT).alias("average_amount")).select(
            null_long.alias("most_freq_terminal"), "average_amount", null_double.alias("median_amount")))
        .unionByName(lower_quantile(amounts, [], AMOUNT, 0.5, "median_amount").select(
            null_long.alias("most_freq_terminal"), null_double.alias("average_amount"), "median_amount"))
    )
    return parts.agg(
        F.max("most_freq_terminal").alias("most_freq_terminal"),
        F.max("average_amount").alias("average_amount"),
        F.max("median_amount").alias("median_amount"),
    )
