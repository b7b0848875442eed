"""Convert rows to documents for search indexes and document stores.

Each function returns a table with the same key as the target store, so it can be written to any
keyed store or forwarded unchanged by a connector. Sync metadata columns are kept alongside each
document so that a sync can delete stale ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.frames import column, create_metadata_df
from instep.functions import json_text, json_values
from instep.functions.identifiers import fnv1a_64, name_uuid
from instep.functions.text_forms import format_as_text
from instep.functions.times import format_period_column
from instep.model import SOURCE_NAME, SYNC_TIME, ColumnSpec, Table, TableSpec
from instep.operators.lineage import with_random_id
from instep.operators.quarantine import split_rejects_materialized
from instep.operators.records import row_to_json

DOC_ID = "doc_id"

# Placeholder for null key values when hashing a key into a document id.
NULL_KEY_TEXT = "(null)"


def build_search_documents(
    table: Table, body_columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> Table:
    """Build documents with a `doc_id`, an `index_name`, a JSON `body` and the `keep` columns.

    The id is the 64-bit FNV-1a hash of the key. Rows of a table without a key get a null id and are
    appended to a daily index. JSON columns remain strings in the body, because their varying
    schemas would conflict with the index's field mappings.
    """
    if table.spec.key:
        doc_id = fnv1a_64(F.concat_ws("-", *_format_key_values(table).values()))
        index_name = F.lit(table.name)
    else:
        doc_id = F.lit(None).cast("string")
        index_name = F.concat_ws(
            "-", F.lit(table.name), format_period_column(F.col(SYNC_TIME), "day")
        )
    body = json_text.object_from_values(
        {name: column(name) for name in body_columns or table.spec.names}
    )
    doc_columns = {DOC_ID: doc_id, "index_name": index_name, "body": body}
    passthrough_columns = [
        name
        for name in dict.fromkeys([*keep, *_get_metadata_columns(table)])
        if name not in doc_columns
    ]
    documents = table.with_columns(
        [(ColumnSpec(name), value) for name, value in doc_columns.items()]
    )
    return documents.select(*doc_columns, *passthrough_columns).declare(
        key=[DOC_ID] if table.spec.key else []
    )


def build_uuid_documents(table: Table) -> Table:
    """Add a surrogate `doc_id` column for stores that do not support composite keys.

    The id is a name-based UUID of the key's column names and values, or random if there is no key.
    """
    if not table.spec.key:
        return with_random_id(table, DOC_ID).declare(key=[DOC_ID])
    key_parts = (
        part
        for name, text in _format_key_values(table).items()
        for part in (F.lit(name), text)
    )
    doc_id = name_uuid(F.unhex(F.sha2(F.concat(*key_parts), 256)))
    return table.with_column(ColumnSpec(DOC_ID, "uuid", not_null=True), doc_id)


def build_nested_documents(
    table: Table, columns: Sequence[str] | None = None
) -> tuple[Table, Table]:
    """Serialize columns into a single `document`, embedding JSON columns as nested values.

    Returns the documents with their key and version columns, and the rows quarantined for having
    a non-null, malformed value in a JSON column.
    """
    columns = columns or table.spec.names
    reject_conditions = {
        f"{name} is not valid JSON": column(name).isNotNull()
        & ~json_values.is_json(column(name))
        for name in columns
        if table.spec[name].data_type == "json"
    }
    valid, rejected = split_rejects_materialized(table, reject_conditions)
    documents = valid.with_column(
        ColumnSpec("document", "json"), row_to_json(valid, columns)
    )
    passthrough_columns = dict.fromkeys(
        [*table.spec.key, *_get_metadata_columns(table)]
    )
    return documents.select(*passthrough_columns, "document"), rejected


def as_documents(collection: Table) -> Table:
    """Convert the `fields` of a `FeedCollection` to a JSON `body` with nested values and nulls."""
    body = json_text.object_from_members(F.col("fields"))
    documents = collection.with_column(ColumnSpec("fields", "json"), body)
    return documents.rename({"fields": "body"})


def as_search_entries(collection: Table, declared: Sequence[TableSpec]) -> Table:
    """Like `as_documents`, but encode the values of JSON columns as strings."""
    json_columns = [
        (s.name, [c.name for c in s.columns if c.data_type == "json"]) for s in declared
    ]
    spark = collection.rows.sparkSession
    schema = "table_name string, _nested array<string>"
    joined_df = collection.rows.join(
        create_metadata_df(spark, json_columns, schema), "table_name"
    )

    def stringify_json(name: Column, value: Column) -> Column:
        return F.when(
            F.array_contains("_nested", name), json_text.quoted(value)
        ).otherwise(value)

    entries = collection.with_rows(joined_df).with_values(
        {"fields": F.transform_values("fields", stringify_json)}
    )
    return as_documents(entries.select(*collection.spec.names))


def _get_metadata_columns(table: Table) -> list[str]:
    return [
        *table.spec.version,
        *(name for name in (SOURCE_NAME, SYNC_TIME) if name in table.spec),
    ]


def _format_key_values(table: Table) -> dict[str, Column]:
    null_placeholder = F.lit(NULL_KEY_TEXT)
    return {
        name: F.coalesce(format_as_text(table.spec[name]), null_placeholder)
        for name in table.spec.key
    }
