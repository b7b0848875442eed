"""Tests for table specs, type mapping and the shared staging directory."""

import json
from types import SimpleNamespace

import pytest

from instep.frames import collect_metadata, stage
from instep.model import ColumnSpec, Table, TableSpec
from instep.session import get_shared_dir


@pytest.mark.parametrize(
    ("declared", "held_as"),
    [
        ("uint32", "bigint"),
        ("timestamp[ns, tz=UTC]", "timestamp"),
        ("time32[ms]", "bigint"),
        ("list<list<large_utf8>>", "array<array<string>>"),
        ("decimal(38,2)", "decimal(38,2)"),
        ("decimal(39,2)", "string"),
        ("month_interval", "interval year to month"),
    ],
)
def test_declared_types_map_to_spark_types(spark, declared, held_as):
    empty_table = Table.empty(spark, TableSpec("t", [ColumnSpec("a.`b`", declared)]))

    assert empty_table.rows.dtypes == [("a.`b`", held_as)]


def test_table_spec_round_trips_through_json():
    columns = [
        ColumnSpec("id", not_null=True),
        ColumnSpec("doc", "json", members={"a": "utf8"}),
    ]
    spec = TableSpec("t", columns, key=["id"], parent="p", sensitive=["doc.a"])

    assert TableSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_metadata_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="more than 2 tables"):
        collect_metadata(spark.range(3), "tables", limit=2)
