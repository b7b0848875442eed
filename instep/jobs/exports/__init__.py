"""Exports to files, databases, brokers, search indexes and graphs."""

from instep.jobs.exports.documents import (
    index_search_documents,
    index_uuid_documents,
    load_graph_vertices,
    store_nested_documents,
)
from instep.jobs.exports.files import (
    expire_partitions,
    export_csv,
    export_json_lines,
    export_parquet_lake,
    write_clustered,
    write_time_partitioned,
)
from instep.jobs.exports.messages import (
    pack_delivery_batches,
    publish_csv_messages,
    publish_messages,
    read_messages,
)

__all__ = [
    "expire_partitions",
    "export_csv",
    "export_json_lines",
    "export_parquet_lake",
    "index_search_documents",
    "index_uuid_documents",
    "load_graph_vertices",
    "pack_delivery_batches",
    "publish_csv_messages",
    "publish_messages",
    "read_messages",
    "store_nested_documents",
    "write_clustered",
    "write_time_partitioned",
]
