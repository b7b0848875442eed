"""Reports on sync run metrics."""

from pyspark.sql import DataFrame, SparkSession

from instep.frames import join_lookup
from instep.jobs.datasets import METRICS, Landed
from instep.operators import metrics


def table_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, errors, panics and duration per run, table and client, plus table duration."""
    metrics_df = Landed(spark, data_dir).rows(METRICS)
    durations_df = metrics.table_durations(metrics_df).withColumnRenamed(
        "duration_ms", "table_duration_ms"
    )
    return join_lookup(
        metrics.client_metrics(metrics_df), durations_df, metrics.TABLE_RUN, "left"
    )


def table_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles per table to identify sync bottlenecks."""
    return metrics.duration_percentiles(Landed(spark, data_dir).rows(METRICS))
