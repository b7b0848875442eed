"""Stream Parquet files from a landing directory."""

from pyspark.sql import SparkSession

from instep.model import Table, TableSpec

# Process a backlog in micro-batches of about this size so progress is checkpointed regularly.
DEFAULT_BATCH_BYTES = 256 << 30


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Table:
    """Stream files from a directory and its subdirectories using the declared schema."""
    reader = spark.readStream.schema(spec.ddl)
    reader = reader.options(recursiveFileLookup="true", maxBytesPerTrigger=batch_bytes)
    return Table(spec, reader.parquet(landing_dir))
