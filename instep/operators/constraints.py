"""Report constraint violations. Databases enforce constraints, but file sinks cannot."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import with_columns_evaluated_once, create_metadata_df
from instep.functions import json_values
from instep.model import TableSpec

_RULES_SCHEMA = (
    "table_name string, rules array<struct<rule:string,names:array<string>>>"
)


def count_constraint_violations(
    records: DataFrame, specs: Iterable[TableSpec], within: Sequence[str] = ()
) -> DataFrame:
    """Count the records that violate each not-null, unique and primary key constraint, per table.

    All tables and constraints share one scan, and only the checked values are shuffled.

    Args:
        records: `table_name`, `seq` and `payload`. Duplicates of a `seq` count once, and payloads
            that are not JSON objects are skipped.
        within: grouping columns, such as a run id. Each group is checked separately.

    Returns:
        The `within` columns, `table_name`, `rule`, `column_names` and `bad_rows`.
    """
    rules = [(spec.name, list(_iter_constraint_rules(spec))) for spec in specs]
    members = json_values.parse_object(F.col("payload"))

    def get_canonical_value(name: Column) -> Column:
        return json_values.canonicalize(F.try_element_at("members", name))

    def extract_rule_values(rule: Column) -> Column:
        return F.struct(
            rule["rule"].alias("rule"),
            F.array_join(rule["names"], ",").alias("column_names"),
            F.transform(rule["names"], get_canonical_value).alias("found"),
        )

    is_not_null_rule = F.col("rule") == "not_null"
    group_columns = [*within, "table_name", "rule", "column_names"]
    return (
        with_columns_evaluated_once(records, members=members)
        .where(F.col("members").isNotNull())
        .join(
            create_metadata_df(records.sparkSession, rules, _RULES_SCHEMA), "table_name"
        )
        .select(
            *within,
            "table_name",
            "seq",
            F.inline(F.transform("rules", extract_rule_values))
        )
        .where(F.exists("found", lambda value: value.isNull()) == is_not_null_rule)
        .groupBy(*group_columns, "found")
        .agg(F.count_distinct("seq").alias("sharing"))
        .where(is_not_null_rule | (F.col("sharing") > 1))
        .groupBy(group_columns)
        .agg(F.sum("sharing").alias("bad_rows"))
    )


def _iter_constraint_rules(spec: TableSpec) -> Iterator[tuple[str, list[str]]]:
    if spec.key:
        yield "primary_key", list(spec.key)
    for column in spec.columns:
        if column.not_null or column.name in spec.key:
            yield "not_null", [column.name]
        if column.unique:
            yield "unique", [column.name]
