"""Reports on compromised terminals, runs of fraud, and on what shared transactions would give away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwash.operators import episodes, exposure
from cardwash.plans.cleaning import clean_rows
from cardwash.sources.tables import FEEDBACK, PREDICTION_LOG, read_table


def common_purchase_points(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Terminals where customers paid shortly before their first fraud, and who else paid there."""
    return exposure.common_purchase_points(clean_rows(spark, data_dir), days)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers one known purchase would single out, by how exactly its time is given."""
    return exposure.reidentification_risk(clean_rows(spark, data_dir))


def fraud_episodes(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Each customer's runs of fraud: who noticed first, what was lost, and what stopping the card then would have saved."""
    log, feedback = read_table(spark, data_dir, PREDICTION_LOG), read_table(spark, data_dir, FEEDBACK)
    return episodes.fraud_episodes(clean_rows(spark, data_dir), log, feedback, days)
