"""Pack records into batches that fit the size limits of a delivery stream."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.functions import json_text

_BATCH_SCHEMA = (
    "seq bigint, table_name string, record string, record_bytes bigint, batch_id string"
)


@dataclass(frozen=True)
class DeliveryLimits:
    """Record and batch limits for a delivery stream. Defaults match typical hosted quotas."""

    record_bytes: int = 1_024_000
    batch_records: int = 500
    batch_bytes: int = 4_194_000

    def __post_init__(self) -> None:
        if self.batch_records < 1 or self.record_bytes > self.batch_bytes:
            raise ValueError("a batch must be able to hold the largest record")


def pack_batches(records_df: DataFrame, limits: DeliveryLimits) -> DataFrame:
    """Serialize and batch records, adding `record`, `record_bytes`, `batch_id` and `rejected`.

    `record` is the compact JSON payload with `_table_name` appended. Oversized records are rejected
    and get a null `batch_id`. Each partition is packed greedily in `seq` order to avoid a shuffle.
    Batch ids are derived from the first `seq` in the batch, so task retries are deterministic.
    """

    def assign_batch_ids(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_id = None
        remaining_records = 0
        remaining_bytes = 0
        for arrow_batch in arrow_batches:
            batch_ids = []
            for seq, size in zip(
                arrow_batch["seq"].to_pylist(), arrow_batch["record_bytes"].to_pylist()
            ):
                if size > limits.record_bytes:
                    batch_ids.append(None)
                    continue
                if remaining_records == 0 or size > remaining_bytes:
                    batch_id = f"batch-{seq}"
                    remaining_records = limits.batch_records
                    remaining_bytes = limits.batch_bytes
                remaining_records -= 1
                remaining_bytes -= size
                batch_ids.append(batch_id)
            yield arrow_batch.append_column(
                "batch_id", pa.array(batch_ids, pa.string())
            )

    metadata_json = json_text.object_from_values({"_table_name": F.col("table_name")})
    record_json = json_text.concat_objects(
        json_text.compact(F.col("payload")), metadata_json
    )
    return (
        records_df.sortWithinPartitions("seq")
        .select("seq", "table_name", record_json.alias("record"))
        .withColumn("record_bytes", F.octet_length("record").cast("bigint"))
        .mapInArrow(assign_batch_ids, _BATCH_SCHEMA)
        .withColumn("rejected", F.col("batch_id").isNull())
    )


def write_batches(batched_df: DataFrame, output_dir: str) -> DataFrame:
    """Write batches under `rejected=false` and rejects under `rejected=true`, and read both."""
    sorted_df = batched_df.sortWithinPartitions("rejected", "seq")
    sorted_df.write.mode("append").partitionBy("rejected").parquet(output_dir)
    return batched_df.sparkSession.read.schema(batched_df.schema).parquet(output_dir)
