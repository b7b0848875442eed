"""Query resources from multiple tables as a single inventory."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import column, with_columns_evaluated_once, union_all
from instep.functions import json_values
from instep.functions.text import matches_glob
from instep.functions.times import format_period_column
from instep.model import ROW_ID, SOURCE_NAME, SYNC_TIME, Table, TableSpec

# Each theta sketch retains 2^14 hashes, which keeps its standard error below 1%.
SKETCH_SIZE_LOG2 = 14

_LINEAGE = [ROW_ID, SOURCE_NAME, SYNC_TIME]

# Types of the standard view columns, regardless of what individual tables declare.
_VIEW_TYPES = {"account_id": "utf8", "arn": "utf8", "region": "utf8", "tags": "json"}


@dataclass(frozen=True)
class ResourceView:
    """A view that unions all tables that match a glob and declare the `required` columns.

    Attributes:
        optional: additional columns, mapped to the default value for tables that lack them.
        extra_columns: additional columns that default to null for tables that lack them.
    """

    name: str
    tables: Sequence[str]
    required: Sequence[str] = ("account_id", "arn")
    optional: Mapping[str, str] = field(
        default_factory=lambda: {"region": "unavailable", "tags": "{}"}
    )
    extra_columns: Sequence[str] = ()

    def choose(self, specs: Iterable[TableSpec]) -> list[TableSpec]:
        """Return the specs that match a glob and have the required columns. Raise if none do."""
        matching_specs = [
            spec
            for spec in specs
            if matches_glob(spec.name, self.tables)
            and all(c in spec for c in self.required)
        ]
        if not matching_specs:
            raise ValueError(
                f"no table like {self.tables} has {', '.join(self.required)}"
            )
        return matching_specs

    def create(self, tables: Sequence[Table]) -> DataFrame:
        """Create or replace the view over typed tables."""
        matching_specs = self.choose(table.spec for table in tables)

        def select_view_columns(table: Table) -> DataFrame:
            view_columns = [
                column(name) if name in table.spec else F.lit(default).alias(name)
                for name, default in self._defaults().items()
            ]
            return table.rows.select(
                F.lit(table.name).alias("table_name"), *_LINEAGE, *view_columns
            )

        return self._publish(
            union_all(
                select_view_columns(t) for t in tables if t.spec in matching_specs
            )
        )

    def create_from_records(
        self, records_df: DataFrame, specs: Iterable[TableSpec]
    ) -> DataFrame:
        """Create or replace the view over mixed-table records, with one scan for all tables."""
        matching_specs = self.choose(specs)
        table_name = F.col("table_name")

        def extract_column(name: str, default: str | None) -> Column:
            types_by_table = {
                spec.name: spec[name].data_type
                for spec in matching_specs
                if name in spec
            }
            common_type = (
                next(iter(types_by_table.values()))
                if len(set(types_by_table.values())) == 1
                else "json"
            )
            value = json_values.read(
                F.col("_record")[name], (), _VIEW_TYPES.get(name, common_type)
            )
            return (
                F.when(table_name.isin(*types_by_table), value)
                .otherwise(default)
                .alias(name)
            )

        df = records_df.where(table_name.isin([spec.name for spec in matching_specs]))
        df = df.withColumnRenamed("row_id", ROW_ID)
        df = with_columns_evaluated_once(
            df, _record=json_values.members(F.col("payload"))
        )
        view_columns = [
            extract_column(name, default) for name, default in self._defaults().items()
        ]
        return self._publish(df.select("table_name", *_LINEAGE, *view_columns))

    def _defaults(self) -> dict[str, str | None]:
        return dict.fromkeys([*self.required, *self.extra_columns]) | dict(
            self.optional
        )

    def _publish(self, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(self.name)
        return df.sparkSession.table(self.name)


def count_tag_usage(records_df: DataFrame) -> DataFrame:
    """Count resources, tables and accounts for each string-valued tag in the payload's `tags`."""
    tags = json_values.members(F.col("payload"), ["tags"])
    return (
        records_df.select(
            "table_name", "client_id", F.explode(tags).alias("tag_key", "value")
        )
        .withColumn("tag_value", json_values.read(F.col("value")))
        .where(F.col("tag_value").isNotNull())
        .groupBy("tag_key", "tag_value")
        .agg(
            F.count("*").alias("resources"),
            F.count_distinct("table_name").alias("table_count"),
            F.count_distinct("client_id").alias("accounts"),
        )
    )


def estimate_resource_counts(records_df: DataFrame) -> DataFrame:
    """Estimate each table's distinct `row_id` count per day and overall (period `all`).

    Only fixed-size theta sketches are shuffled. The overall estimate merges the daily sketches, so
    the input is scanned once. Sketches are unaffected by row order or duplicate IDs.
    """
    daily_sketch = F.theta_sketch_agg(F.xxhash64("row_id"), SKETCH_SIZE_LOG2)
    merged_sketch = F.theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    return (
        records_df.groupBy(
            "table_name", format_period_column(F.col(SYNC_TIME), "day").alias("day")
        )
        .agg(F.count("*").alias("inserts"), daily_sketch.alias("sketch"))
        .withColumn("period", F.explode(F.array("day", F.lit("all"))))
        .groupBy("table_name", "period")
        .agg(
            F.sum("inserts").alias("inserts"),
            F.theta_sketch_estimate(merged_sketch).alias("resources"),
        )
    )
