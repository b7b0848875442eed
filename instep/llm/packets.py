"""Shuffle large numbers of small integer records as a few compressed rows.

One Spark row per token or text position costs many times the size of the text itself, so records
with the same destination are packed into a single binary value (a packet).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from instep.llm.arrays import mix64, runs, iter_batch_slices, stable_argsort

PACKET_SCHEMA = "route long, records long, packet binary"
_RECORDS_PER_HOP = 1 << 20


def compress_records(records: np.ndarray) -> bytes:
    """Compress an integer matrix that has one row per field.

    Each field is split into byte planes, least significant first. The higher bytes are mostly
    identical, so they compress well.
    """
    record_bytes = (
        np.ascontiguousarray(records, "<i8").view(np.uint8).reshape(len(records), -1, 8)
    )
    return bytes([len(records)]) + pa.compress(
        record_bytes.mT.copy(), "zstd", asbytes=True
    )


def unpack(packet: bytes, records: int) -> np.ndarray:
    n_fields = packet[0]
    byte_planes = np.frombuffer(
        pa.decompress(packet[1:], 8 * n_fields * records, "zstd"), np.uint8
    )
    record_bytes = np.empty((n_fields, records, 8), np.uint8)
    for byte_index, plane in enumerate(
        byte_planes.reshape(n_fields, 8, records).swapaxes(0, 1)
    ):
        record_bytes[..., byte_index] = plane
    return record_bytes.view("<i8")[..., 0]


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to numbered shards, each small enough to fit in one task's memory.

    Each send produces at most `fan_out` packets. Higher shard counts use additional shuffle
    stages, so packets stay large regardless of corpus size.
    """

    count: int
    fan_out: int = 2048

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key by hash partitioning, so equal keys are co-located."""
        return (mix64(keys) % np.uint64(self.count)).view(np.int64)

    def send(self, shard_ids: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        """Pack records by destination shard into rows matching `PACKET_SCHEMA`."""
        return _encode_packets([shard_ids, *fields], self._strides()[0])

    def grouped(self, packets: DataFrame) -> GroupedData:
        """Group packets by shard. Use `read_shard_records` to decode each group."""
        for stride in self._strides()[1:]:
            repartitioned = packets.hint("rebalance", "route").sortWithinPartitions(
                "route"
            )
            packets = repartitioned.mapInArrow(
                partial(_forward_packets, stride), PACKET_SCHEMA
            )
        return packets.groupBy("route")

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def read_shard_records(packets: pa.Table) -> np.ndarray:
    """Decode a shard's records into one row per field. Records sent together keep their order."""
    return _decode_packets(packets)[1:]


def _decode_packets(packets: pa.Table | pa.RecordBatch) -> np.ndarray:
    chunks = map(unpack, packets["packet"].to_pylist(), packets["records"].to_pylist())
    return np.concatenate(list(chunks), axis=1)


def _encode_packets(
    fields: list[np.ndarray] | np.ndarray, stride: int
) -> pa.RecordBatch:
    sort_order = stable_argsort(fields[0] // stride)
    records = np.stack(
        [field[sort_order].astype(np.int64, copy=False) for field in fields]
    )
    routes = records[0] // stride
    starts, sizes = runs(routes)
    payloads = [
        compress_records(records[:, start:stop])
        for start, stop in zip(starts, starts + sizes)
    ]
    return pa.record_batch(
        {
            "route": routes[starts],
            "records": sizes,
            "packet": pa.array(payloads, pa.binary()),
        }
    )


def _forward_packets(
    stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(
            batch["records"].to_numpy(), _RECORDS_PER_HOP
        ):
            yield _encode_packets(_decode_packets(batch[batch_slice]), stride)
