"""Document table conventions and DataFrame helpers shared by the operators.

A document table has an integer `doc_id` and a `text` column; other columns may have any name.
Row-wise operators keep every row. Operators that compare documents need an id to tell them apart:
their reports exclude rows with a null id, and their filters pass those rows through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from instep.session import new_scratch_path

MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 2 MiB, unless a size is already configured.

    Spark's default is 64 MiB. Both the JVM and the Python workers tend to retain the off-heap
    memory of their largest batch. Results are unaffected, and a longer text is still sent whole.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss.

    The upstream shuffle files are no longer needed, so Spark may clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_rows_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id. Null text becomes an empty string."""
    df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return df.where("doc_id IS NOT NULL")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Like `select_rows_with_id`, but return one row per id, keeping the maximum `text`."""
    df = select_rows_with_id(docs)
    return (
        df.groupBy("doc_id").agg(F.max("text").alias("text"))
        if has_duplicate_ids(df)
        else df
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Check for duplicate non-null ids using only `doc_id`, to avoid shuffling text needlessly."""
    counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    return not counts.where("count > 1").isEmpty()


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join `docs` to `excluded_ids` on `doc_id`, preserving all columns and their order."""
    key_col = unique_column_name(docs, "dropped_id")
    return docs.join(
        prepare_ids_for_join(excluded_ids, key_col),
        F.col("doc_id") == F.col(key_col),
        "left_anti",
    )


def prepare_ids_for_join(
    df: DataFrame, key_col: str, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Materialize `doc_id` as `key_col` and add a join hint based on the row count.

    Up to `max_broadcast` ids are broadcast to avoid shuffling text; more use a sort-merge join.
    """
    ids = materialize(df.select(F.col("doc_id").cast("long").alias(key_col)))
    return ids.hint("broadcast" if ids.count() <= max_broadcast else "merge")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def draw_training_sample(
    df: DataFrame, key: str, limit: int, group_cols: Sequence[str]
) -> DataFrame:
    """Sample at most `limit` rows with distinct keys from each group, for model training.

    Groups are downsampled map-side to about twice the limit, so no large group is shuffled.
    """
    fractions = df.groupBy(*group_cols).agg(
        (2 * limit / F.approx_count_distinct(key)).alias("chance")
    )
    sampled = df.join(materialize(fractions), list(group_cols)).where(
        deterministic_uniform(key) < F.col("chance")
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(deterministic_uniform(key))
    )
    ranked = sampled.dropDuplicates([*group_cols, key]).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= limit).select(*df.columns)
