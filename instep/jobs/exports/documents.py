"""Jobs that load data into search indexes, document stores and graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions import json_values
from instep.jobs.datasets import MESSAGES, RESPONSES, Landed, open_warehouse
from instep.operators.merge import get_latest_rows
from instep.session import map_concurrently
from instep.sinks.documents import (
    DOC_ID,
    build_nested_documents,
    build_search_documents,
    build_uuid_documents,
)
from instep.sinks.graph import to_vertices
from instep.sources.feed import inserts


def index_search_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert instances into a search index, keyed by a 64-bit hash of account, region and ID."""
    warehouse = open_warehouse(spark, output_dir)
    key = ["account_id", "region", "instance_id"]
    body_columns = [*key, "arn", "state_name", "security_groups", "placement", "tags"]
    instances = (
        Landed(spark, data_dir)
        .stamped_instances()
        .select("seq", *body_columns)
        .declare(key=key)
    )
    warehouse.upsert(
        build_search_documents(get_latest_rows(instances), body_columns, keep=key)
    )
    return warehouse.read(instances.name).select(
        DOC_ID, "index_name", "seq", *key, "body"
    )


def index_uuid_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert responses by a UUID of their composite key, for stores with a single ID column."""
    warehouse = open_warehouse(spark, output_dir)
    warehouse.upsert(build_uuid_documents(Landed(spark, data_dir).table(RESPONSES)))
    stored_df = warehouse.read(RESPONSES.name)
    return stored_df.select(
        *RESPONSES.key, DOC_ID, "submitted_at", "visible_at", "answers"
    )


def store_nested_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert responses as documents, storing JSON columns as queryable nested values.

    Rows with invalid JSON are quarantined. Returns the documents with `platform` and `answer_count`.
    """
    warehouse = open_warehouse(spark, output_dir)
    responses = Landed(spark, data_dir).table(RESPONSES)
    document_columns = [*RESPONSES.key, "metadata", "answers", "hidden"]
    map_concurrently(
        spark, warehouse.upsert, build_nested_documents(responses, document_columns)
    )

    stored_df = warehouse.read(RESPONSES.name)
    parsed = F.col("parsed")
    return stored_df.withColumn(
        "parsed", json_values.members(F.col("document"))
    ).select(
        *stored_df.columns,
        json_values.read(parsed["metadata"], ["platform"]).alias("platform"),
        F.array_size(json_values.elements(parsed["answers"])).alias("answer_count"),
    )


def load_graph_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rows of all declared tables as labelled vertices, using each table's primary key."""
    landing = Landed(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    inserts_df = inserts(landing.spread_table(MESSAGES).rows)
    vertices, rejected = to_vertices(inserts_df, landing.declared_tables())
    map_concurrently(spark, warehouse.upsert, [vertices, rejected])
    return warehouse.read(vertices.name).drop("id")
