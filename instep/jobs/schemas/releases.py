"""Jobs that analyze how connector releases affect destination table schemas."""

from pyspark.sql import DataFrame, SparkSession

from instep.jobs.datasets import CATALOG, Landed
from instep.operators import catalog
from instep.operators.conform import NameProfile

NAME_PROFILES = {
    "short": NameProfile(max_bytes=63),
    "plain": NameProfile(max_bytes=63, leading_underscores=False),
    "upper": NameProfile(upper_case=True),
}


def migrate_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether upgrading to each release creates, alters or rebuilds each table."""
    return catalog.plan_migrations(Landed(spark, data_dir).rows(CATALOG))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List schema changes between consecutive releases and flag breaking changes."""
    return catalog.detect_schema_changes(Landed(spark, data_dir).rows(CATALOG))


def conform_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize column names for each sink naming profile and detect collisions."""
    return catalog.detect_name_collisions(
        Landed(spark, data_dir).spread_table(CATALOG).rows, NAME_PROFILES
    )
