"""Apply a log of predicate deletes, which may be as large as the target tables.

Testing every row against every delete for its table would be quadratic. So would joining on
individual terms, because of skew: one account can match a third of all rows and of all deletes.
Instead, each predicate is expanded to disjunctive normal form (DNF), where each alternative is a
conjunction of equalities. Alternatives are deduplicated, keeping the latest delete, and each row
is looked up once per *shape*, the list of columns that an alternative tests. The number of shapes
is bounded by the schema, not the data volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import with_columns_evaluated_once, join_lookup, stage
from instep.functions import json_values

# Limit on the DNF expansion of a predicate. Clauses that would exceed it stay unexpanded and
# are applied as a residual filter to the rows matched by the join.
MAX_ALTERNATIVES = 256

_TERMS_SCHEMA = "array<struct<column_name:string,match_text:string>>"


def apply_delete_log(
    records: DataFrame, deletes: DataFrame, max_alternatives: int = MAX_ALTERNATIVES
) -> DataFrame:
    """Remove the records matched by a later delete on the same table."""
    deleted_df = find_deleted_records(records, deletes, max_alternatives)
    return records.join(deleted_df, deleted_df.columns, "left_anti").select(
        records.columns
    )


def find_deleted_records(
    records: DataFrame, deletes: DataFrame, max_alternatives: int = MAX_ALTERNATIVES
) -> DataFrame:
    """Return `table_name` and `seq` of records matched by a later delete. May contain duplicates.

    Args:
        records: `table_name`, a unique `seq` and a JSON object `payload`.
        deletes: `table_name`, `seq` and `where_groups`, a list of `joiner` and `terms`. Each term
            has a `column_name` and the `match_text` that this string field must equal.
    """
    alternatives_df = stage(_expand_alternatives(deletes, max_alternatives))
    predicate_columns_df = alternatives_df.select(
        "table_name", F.explode_outer("shape").alias("name")
    )
    predicate_columns_df = predicate_columns_df.groupBy("table_name").agg(
        F.collect_set("name").alias("tested")
    )
    joined_df = join_lookup(records, predicate_columns_df, ["table_name"], "inner")
    string_fields = _extract_string_fields(F.col("payload"), F.col("tested")).alias(
        "texts"
    )
    candidates_df = stage(joined_df.select("table_name", "seq", string_fields))
    shapes_df = _find_matchable_shapes(alternatives_df, candidates_df)

    def get_field(name: Column) -> Column:
        return F.try_element_at("texts", name)

    def matches_any_term(terms: Column) -> Column:
        return F.exists(
            terms, lambda term: get_field(term["column_name"]) == term["match_text"]
        )

    return (
        join_lookup(candidates_df, shapes_df, ["table_name"], "inner")
        .withColumn("wanted", F.transform("shape", get_field))
        .where(F.forall("wanted", lambda value: value.isNotNull()))
        .join(alternatives_df, ["table_name", "shape", "wanted"])
        .where(
            (F.col("deleted_at") > F.col("seq"))
            & F.forall("other_clauses", matches_any_term)
        )
        .select("table_name", "seq")
    )


def _extract_string_fields(payload: Column, names: Column) -> Column:
    fields = F.map_filter(
        json_values.members(payload), lambda key, _: F.array_contains(names, key)
    )
    return F.transform_values(fields, lambda _, value: json_values.read(value))


def _to_cnf_clauses(groups: Column) -> Column:
    """Convert groups to conjunctive normal form (an AND of OR clauses), shortest clause first."""

    def to_clauses(group: Column) -> Column:
        unit_clauses = F.transform(group["terms"], lambda term: F.array(term))
        return F.when(group["joiner"] == "OR", F.array(group["terms"])).otherwise(
            unit_clauses
        )

    def can_match(term: Column) -> Column:
        return term["column_name"].isNotNull() & term["match_text"].isNotNull()

    non_empty_groups = F.filter(groups, lambda group: F.size(group["terms"]) > 0)
    clauses = F.transform(
        F.flatten(F.transform(non_empty_groups, to_clauses)),
        lambda terms: F.array_distinct(F.filter(terms, can_match)),
    )
    sorted_clauses = F.array_sort(clauses, lambda a, b: F.size(a) - F.size(b))
    return F.coalesce(sorted_clauses, F.array())


def _expand_alternatives(deletes: DataFrame, max_alternatives: int) -> DataFrame:
    def distribute_clause(acc: Column, clause: Column) -> Column:
        alternatives = acc["ways"]
        residual = acc["others"]
        product = F.flatten(
            F.transform(
                alternatives,
                lambda alt: F.transform(clause, lambda t: F.array_append(alt, t)),
            )
        )
        can_expand = (F.size(alternatives) <= 1) | (
            F.size(clause) <= max_alternatives / F.size(alternatives)
        )
        return F.struct(
            F.when(can_expand, product).otherwise(alternatives).alias("ways"),
            F.when(can_expand, residual)
            .otherwise(F.array_append(residual, clause))
            .alias("others"),
        )

    match_all = F.struct(
        F.array(F.array()).cast(f"array<{_TERMS_SCHEMA}>").alias("ways"),
        F.array().cast(f"array<{_TERMS_SCHEMA}>").alias("others"),
    )
    expanded = F.aggregate(
        _to_cnf_clauses(F.col("where_groups")), match_all, distribute_clause
    )
    terms = F.sort_array(F.array_distinct("way"))
    return (
        with_columns_evaluated_once(deletes, expanded=expanded)
        .withColumn("way", F.explode("expanded.ways"))
        .groupBy(
            "table_name",
            terms["column_name"].alias("shape"),
            terms["match_text"].alias("wanted"),
            F.col("expanded.others").alias("other_clauses"),
        )
        .agg(F.max("seq").alias("deleted_at"))
    )


def _find_matchable_shapes(
    alternatives_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the shapes whose columns are all distinct and each present in at least one row."""
    known_columns_df = candidates_df.select(
        "table_name", F.explode(F.map_keys("texts")).alias("name")
    )
    shapes_df = alternatives_df.select("table_name", "shape").distinct()
    unmatchable_df = shapes_df.withColumn("name", F.explode("shape")).join(
        known_columns_df.distinct(), ["table_name", "name"], "left_anti"
    )
    return shapes_df.where(F.size("shape") == F.size(F.array_distinct("shape"))).join(
        unmatchable_df, ["table_name", "shape"], "left_anti"
    )
