"""The cleaning chains: training (fit profiles, fill) and incremental (fill from
the batch and then from stored profiles, or from stored profiles only)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwash.functions.timestamps import month_key
from cardwash.operators.impute import FillSource, customer_source, fill_invalid, fill_stored, global_source
from cardwash.operators.profiles import customer_profile, global_profile
from cardwash.operators.quality import cast_to_schema, dedup_rows, training_rows, with_repaired_time
from cardwash.schema import CLEAN_COLUMNS, MONTH_COLUMN, SOURCE_FILE

BATCH_FIRST = "batch_first"
HISTORY_ONLY = "history_only"


def profile_rows(raw: DataFrame) -> DataFrame:
    """Training rows before filling: cast, deduplicated, filtered, time repaired."""
    return with_repaired_time(training_rows(dedup_rows(cast_to_schema(raw))))


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, month_key(F.col("tx_datetime")))


@dataclass(frozen=True)
class TrainingClean:
    """Lazy results of a training clean: filled rows and the fitted profiles."""

    rows: DataFrame
    customer_profile: DataFrame
    global_profile: DataFrame


def clean_training(raw: DataFrame, with_sources: bool = False,
                   profile_input: DataFrame | None = None, fit_before: str | None = None) -> TrainingClean:
    """Fit both profiles on the unfilled training rows and fill from them.

    ``profile_input`` may be a materialised copy of :func:`profile_rows`
    (a job stages it once so the profiles and the fill share one scan and one
    deduplication). With ``fit_before`` the profiles see only rows timed before it,
    so a model judged on later rows learns nothing from them.
    """
    rows = profile_input if profile_input is not None else profile_rows(raw)
    known = rows if fit_before is None else rows.where(F.col("tx_datetime") < F.to_timestamp(F.lit(fit_before)))
    customers = customer_profile(known)
    overall = global_profile(known)
    filled = fill_stored(
        rows,
        [customer_source("customer", customers), global_source("global", overall)],
        with_sources=with_sources,
    )
    extra = ["terminal_source", "amount_source"] if with_sources else []
    return TrainingClean(with_month(filled).select(*CLEAN_COLUMNS, *extra), customers, overall)


def incremental_rows(raw: DataFrame) -> DataFrame:
    """Rows of an incremental batch: cast and time repaired; nothing dropped."""
    return with_repaired_time(cast_to_schema(raw))


def clean_incremental(raw: DataFrame, history_customers: DataFrame, history_global: DataFrame,
                      mode: str = BATCH_FIRST, with_sources: bool = False,
                      rows_input: DataFrame | None = None) -> DataFrame:
    """Fill an incremental batch.

    ``batch_first``: own value, batch customer, batch global, stored customer,
    stored global. ``history_only``: own value, stored customer, stored
    global; each output row then depends only on its input row, so any split
    of the files into batches gives the same rows. ``rows_input`` may be a
    materialised copy of :func:`incremental_rows`.
    """
    rows = rows_input if rows_input is not None else incremental_rows(raw)
    sources: list[FillSource] = []
    if mode == BATCH_FIRST:
        sources += [customer_source("batch_customer", customer_profile(rows)),
                    global_source("batch_global", global_profile(rows))]
    elif mode != HISTORY_ONLY:
        raise ValueError(f"unknown fill mode {mode!r}")
    sources += [customer_source("history_customer", history_customers),
                global_source("history_global", history_global)]
    filled = fill_stored(rows, sources, with_sources=with_sources)
    extra = ["terminal_source", "amount_source"] if with_sources else []
    return with_month(filled).select(*CLEAN_COLUMNS, SOURCE_FILE, *extra)


__all__ = [
    "BATCH_FIRST",
    "HISTORY_ONLY",
    "TrainingClean",
    "clean_incremental",
    "clean_training",
    "fill_invalid",
    "incremental_rows",
    "profile_rows",
    "with_month",
]
