"""DataFrame utilities shared by the operators."""

import hashlib
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from instep.datatypes import quote
from instep.filesystem import HadoopDirectory
from instep.session import new_scratch_path, get_shared_dir

MAX_METADATA_ROWS = 100_000


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.col(quote(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory.

    Unlike a checkpoint, this allows column and partition pruning, and gives Spark accurate size
    statistics for deciding whether to use a broadcast join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class RoutedRows(NamedTuple):
    """Output of `route`: rows by name (`shares`), unmatched (`others`) and all (`everything`)."""

    shares: dict[str, DataFrame]
    others: DataFrame
    everything: DataFrame


def route(rows: DataFrame, route_key: Column, names: Sequence[str]) -> RoutedRows:
    """Partition rows by `route_key` in one pass, so that each reader scans only its partition.

    Rebalance by the routing key first, or every task writes a file to every partition.
    Empty partitions are known to be empty at planning time, so reading them triggers no job.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "route")
    partition_col = F.when(route_key.isin(*names), F.sha1(route_key)).otherwise(
        "others"
    )
    routed_df = rows.withColumn("_route", partition_col)
    routed_df.write.partitionBy("_route").parquet(path)
    staged_df = spark.read.schema(routed_df.schema).parquet(path)
    dir_names = HadoopDirectory(spark, path).names()

    def read_partition(value: str) -> DataFrame:
        predicate = f"_route = '{value}'" if f"_route={value}" in dir_names else "false"
        return staged_df.where(predicate).drop("_route")

    partitions = {
        name: read_partition(hashlib.sha1(name.encode()).hexdigest()) for name in names
    }
    return RoutedRows(partitions, read_partition("others"), staged_df.drop("_route"))


def escape_partition_values(
    rows: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Escape empty strings in partition columns, which Spark would write to the null partition.

    Appends an underscore to strings that are empty or consist only of underscores.
    """
    return _replace_in_string_columns(rows, partition_cols, r"\A(_*)\z", "$1_")


def unescape_partition_values(
    rows: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Reverse `escape_partition_values`. Filters on these columns still prune partitions."""
    return _replace_in_string_columns(rows, partition_cols, r"\A(_*)_\z", "$1")


def _replace_in_string_columns(
    rows: DataFrame, col_names: Sequence[str], pattern: str, replacement: str
) -> DataFrame:
    string_cols = [name for name in col_names if (name, "string") in rows.dtypes]
    exprs = {
        name: F.regexp_replace(column(name), pattern, replacement)
        for name in string_cols
    }
    return rows.withColumns(exprs) if exprs else rows


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions than that.

    Spark's file split settings cannot do this, since they never split a Parquet row group.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a potentially skewed DataFrame to a smaller lookup, which may be an aggregate.

    Spark's skew join optimization applies only if both sides come directly from a shuffle. An
    aggregate on the join key does not, so the lookup is rebalanced to force a new shuffle.
    """
    return rows.join(lookup_df.hint("rebalance"), list(on), how)


def with_columns_evaluated_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns that downstream filters and lambdas can use without recomputation.

    Spark inlines an ordinary column's expression into every filter that references it, but does
    not inline the output of a generator.
    """
    fields = F.struct(*(value.alias(name) for name, value in values.items()))
    return rows.select("*", F.inline(F.array(fields)))


def collect_metadata(
    rows: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect planning metadata to the driver, raising ValueError if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}; select fewer for one job")
    return collected


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from planning metadata."""
    schema = ddl_to_arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
