"""Helpers for common queries over synced tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.frames import column, stage
from instep.functions import json_values
from instep.functions.text import contains_term
from instep.model import Table
from instep.operators.merge import latest


def top(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows by `order_by`, with a 1-based `place` column prepended.

    Each task keeps only its local top rows, which avoids a full sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def filter_latest_rows(
    table: Table, condition: Column, output_columns: Sequence[str]
) -> DataFrame:
    """Return the key and `output_columns` of rows whose latest version matches a condition.

    Filtering before deduplication could return an old version when the latest no longer matches.
    All versions are therefore deduplicated, but non-matching ones are shuffled without values.
    """
    key, version = table.spec.key, table.spec.version
    values = F.when(condition, F.struct(*map(column, output_columns))).alias("_values")
    latest_df = latest(
        table.rows.select(*map(column, [*key, *version]), values), key, version
    )
    return latest_df.where("_values IS NOT NULL").select(*map(column, key), "_values.*")


def term_mentions(
    table: Table, columns: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """For each term, count the rows whose latest version contains it in any of the columns.

    All terms are matched in one scan, and one flag per term is shuffled instead of the text.
    """
    key, version = table.spec.key, table.spec.version
    flag_columns = {term: f"_found_{index}" for index, term in enumerate(terms)}

    def build_match_flag(term: str) -> Column:
        matches = (contains_term(column(name), term) for name in columns)
        return F.greatest(F.lit(False), *matches).alias(flag_columns[term])

    def count_mentions(term: str) -> Column:
        return F.struct(
            F.lit(term).alias("term"), F.count_if(flag_columns[term]).alias("mentions")
        )

    flagged_df = table.rows.select(
        *map(column, [*key, *version]), *map(build_match_flag, flag_columns)
    )
    counts_df = latest(flagged_df, key, version).agg(
        F.array(*map(count_mentions, flag_columns)).alias("terms")
    )
    return counts_df.select(F.inline("terms"))


def filter_empty_arrays(df: DataFrame, column_name: str) -> DataFrame:
    """Keep rows whose JSON column is an empty array. Nulls do not count as empty."""
    return df.where(F.json_array_length(column(column_name)) == 0)


def extract_array_field(df: DataFrame, column_name: str, field_name: str) -> DataFrame:
    """Explode a JSON array column and extract a string field from each element (null if absent)."""
    elements = F.explode(json_values.elements(json_values.parse(column(column_name))))
    value = json_values.read(F.col("element"), [field_name])
    return df.select(elements.alias("element")).select(value.alias(field_name))


def filter_not_in(
    df: DataFrame, column_name: str, values_df: DataFrame, null_aware: bool = True
) -> DataFrame:
    """Keep rows whose column value is not in `values_df`, a single-column DataFrame.

    By default, nulls follow SQL NOT IN semantics: any null in `values_df` gives an empty result,
    and a row with a null is kept only if `values_df` is empty. Spark's NOT IN would broadcast the
    values regardless of size, so both null cases are handled up front, followed by an anti join.
    """
    values_df = stage(values_df.toDF("_match").distinct())
    if null_aware:
        total_count, non_null_count = values_df.agg(
            F.count("*"), F.count("_match")
        ).first()
        if non_null_count < total_count:
            return df.limit(0)
        if total_count > 0:
            df = df.where(column(column_name).isNotNull())
    return df.join(values_df, column(column_name) == F.col("_match"), "left_anti")
