"""Validation of extracts against their tables' declared constraints."""

from pyspark.sql import DataFrame, SparkSession

from instep.jobs.datasets import MESSAGES, Landed
from instep.operators.constraints import count_constraint_violations
from instep.sources.feed import inserts


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating a primary-key, unique or not-null constraint, per run and table."""
    landing_zone = Landed(spark, data_dir)
    records_df = inserts(landing_zone.spread_table(MESSAGES).rows)
    return count_constraint_violations(
        records_df, landing_zone.declared_tables(), within=["run_id"]
    )
