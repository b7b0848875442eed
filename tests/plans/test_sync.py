"""Tests for full syncs and incremental loads, including recovery from partial failures."""

from dataclasses import replace

import pytest

from instep.filesystem import VersionedState
from instep.functions.times import utc
from instep.model import SOURCE_NAME, SYNC_TIME, ColumnSpec, TableSpec
from instep.operators.columns import add_primary_keys, change_table_name, drop_rows
from instep.operators.embeddings import VectorIndex
from instep.operators.lineage import SyncRun
from instep.operators.masking import obfuscate_columns
from instep.operators.migration import MigrationAction
from instep.operators.models import create_hash_model
from instep.plans.destination import Destination, WriteMode
from instep.plans.selection import Selection
from instep.plans.steps import Step
from instep.plans.sync import migrate, sync
from instep.sinks.files import FileLake
from instep.sinks.warehouse import Warehouse
from instep.sources.id_api import ATTEMPT_SCHEMA, make_replay_fetcher
from instep.sources.incremental import (
    IdCursorSource,
    TimeCursorSource,
    make_incremental_replay_fetcher,
)
from instep.sources.shards import Shard, ShardedSource
from instep.sources.source import TableSource
from tests.support import assert_same_rows, frame, records, table

T1, T2, T3 = (utc(2024, 1, day) for day in (1, 2, 3))


def make_source(spark, source_name, sync_time, keys):
    input_table = table(spark, {"k": "utf8"}, zip(keys), key=["k"])
    return TableSource.of_run(SyncRun(source_name, sync_time), [input_table])


class UnreadableSource:
    specs = [TableSpec("t", [ColumnSpec("k")], key=["k"])]

    def extract(self, names):
        raise AssertionError("the source was read")


class FailingStore:
    def check(self, specs):
        pass

    def append(self, table):
        raise OSError("made-up failure")


def test_dependent_tables_are_selected_only_when_requested():
    parents = {"a": None, "a_child": "a", "a_grandchild": "a_child", "b": None}
    specs = [
        TableSpec(name, [ColumnSpec("k")], parent=parent)
        for name, parent in parents.items()
    ]

    def get_selected_names(*args):
        return [spec.name for spec in Selection(*args).pick(specs)]

    assert get_selected_names(["a"]) == ["a"]
    assert get_selected_names(["a"], [], True) == ["a", "a_child", "a_grandchild"]
    assert get_selected_names(["*"], ["a_child"], True) == ["a", "b"]
    with pytest.raises(ValueError, match="no table"):
        get_selected_names(["c"])


def test_step_validation_and_migration_do_not_read_source(spark, warehouse):
    valid_destination = Destination(warehouse, WriteMode.OVERWRITE)
    invalid_destination = Destination(
        warehouse, WriteMode.OVERWRITE, [Step(add_primary_keys, ["nope"])]
    )

    with pytest.raises(ValueError, match="no column nope"):
        sync(spark, [UnreadableSource()], [valid_destination, invalid_destination])

    assert warehouse.names() == []
    assert migrate(spark, [UnreadableSource()], valid_destination) == {
        "t": MigrationAction.CREATE
    }


def test_rejects_conflicting_destination_options(spark, warehouse):
    with pytest.raises(ValueError, match="snapshots"):
        Destination(warehouse, group_template="{{DAY}}")
    with pytest.raises(ValueError, match="only the write mode append"):
        Destination(FileLake(spark, "nowhere"))
    with pytest.raises(ValueError, match="older versions"):
        Destination(warehouse, WriteMode.APPEND, newest_only=True)


@pytest.mark.parametrize("is_screened", [True, False])
def test_shared_deduplication_matches_syncing_each_destination_separately(
    spark, tmp_path, is_screened
):
    column_types = {
        SOURCE_NAME: "utf8",
        SYNC_TIME: "timestamp",
        "k": "utf8",
        "seq": "int64",
        "v": "utf8",
    }
    rows = [
        ("a", T1, key, seq, "old")
        for key in ("stale", "tied", "copy")
        for seq in range(30)
    ]
    rows += [("a", T2, "tied", 1, value) for value in "pqrstu"]
    rows += [("a", T2, "copy", 1, None)] * 2 + [("a", T2, "copy", None, "no version")]
    rows += [] if is_screened else [("a", T1, None, seq, "keyless") for seq in range(2)]
    input_table = table(
        spark, column_types, rows, key=["k"], version=[SYNC_TIME, "seq"]
    )
    non_null_columns = ["k", SOURCE_NAME, SYNC_TIME] if is_screened else []
    source = TableSource(
        [input_table], SyncRun("a", T2).covering(spark, ["t"]), non_null_columns
    )

    def make_destinations(subdir, **options):
        overwrite_store, masked_store = (
            Warehouse(spark, str(tmp_path / subdir / name)) for name in "12"
        )
        masked_destination = Destination(
            masked_store, steps=[Step(obfuscate_columns, ["v"])], **options
        )
        return [
            Destination(overwrite_store, WriteMode.OVERWRITE, **options),
            masked_destination,
        ]

    shared_destinations = make_destinations("sharing", newest_only=True)
    sync(spark, [source], shared_destinations)

    for shared, standalone in zip(
        shared_destinations, make_destinations("alone"), strict=True
    ):
        sync(spark, [source], [standalone])
        for name in standalone.store.names():
            assert_same_rows(shared.store.read(name), standalone.store.read(name))


def test_replaying_old_run_does_not_restore_deleted_rows(spark, warehouse):
    old_source = make_source(spark, "a", T1, ["gone", "kept"])
    new_source = make_source(spark, "a", T2, ["kept"])

    for source in (old_source, new_source, old_source):
        sync(spark, [source], [Destination(warehouse)])

    assert_same_rows(warehouse.read("t"), [(T2, "a", "kept")])


def test_replay_does_not_restore_row_overwritten_and_deleted_by_another_source(
    spark, warehouse
):
    runs = [("b", T1, ["moved"]), ("a", T2, ["moved"]), ("a", T3, ["other"])]
    for run in runs:
        sync(spark, [make_source(spark, *run)], [Destination(warehouse)])

    for run in runs:
        sync(spark, [make_source(spark, *run)], [Destination(warehouse)])
        assert_same_rows(warehouse.read("t"), [(T3, "a", "other")])


@pytest.mark.parametrize("order", [(1, 2, 3, 4), (4, 3, 2, 1)])
def test_result_is_independent_of_shard_order_when_rows_change_shard(
    spark, warehouse, order
):
    column_types = {
        SOURCE_NAME: "utf8",
        SYNC_TIME: "timestamp",
        "k": "utf8",
        "client": "utf8",
    }
    rows = [("b", T1, str(n), f"old{n}") for n in range(12)]
    rows += [("a", T2, str(n), f"new{n}") for n in range(1, 12)]
    completed = SyncRun("a", T3).covering(spark, ["t"])
    unsharded_source = TableSource(
        [table(spark, column_types, rows, key=["k"])], completed, column_types, "client"
    )

    for shard_num in order:
        sync(
            spark,
            [ShardedSource(unsharded_source, Shard(shard_num, 4))],
            [Destination(warehouse)],
        )

    assert_same_rows(warehouse.read("t").drop(SOURCE_NAME), [(T1, "0", "old0")])


def test_empty_incremental_sync_writes_no_table_files(spark, warehouse, tmp_path):
    def sync_and_list_files(sync_time, keys):
        input_table = table(
            spark, {"k": "utf8"}, zip(keys), key=["k"], incremental=True
        )
        sync(
            spark,
            [TableSource.of_run(SyncRun("a", sync_time), [input_table])],
            [Destination(warehouse)],
        )
        return set((tmp_path / "warehouse" / "tables" / "t").rglob("*"))

    assert sync_and_list_files(T1, ["kept"]) == sync_and_list_files(T2, [])
    assert_same_rows(warehouse.read("t"), [(T1, "a", "kept")])


def test_new_snapshot_does_not_rewrite_earlier_snapshots(spark, warehouse):
    daily_destination = Destination(
        warehouse, WriteMode.OVERWRITE, group_template="{{DAY}}"
    )

    for sync_time in (T1, T2):
        sync(spark, [make_source(spark, "a", sync_time, ["x"])], [daily_destination])

    assert (len(warehouse.folders("t")), warehouse.unused_folders("t")) == (2, [])
    assert_same_rows(warehouse.read("t"), [("01", T1, "a", "x"), ("02", T2, "a", "x")])


def test_id_cursor_load_resumes_after_failure_between_write_and_cursor_commit(
    spark, warehouse, monkeypatch
):
    replay_fetcher = make_replay_fetcher(
        frame(spark, ATTEMPT_SCHEMA, [(n, 1, 200, "{}") for n in range(1, 11)])
    )
    requested_ranges = []
    original_save = VersionedState.save

    def fetch(ids):
        requested_ranges.append((ids.first, ids.last))
        return replay_fetcher(ids)

    def failing_save(state, value):
        if value.get("cursor") == 8:
            raise OSError("made-up failure")
        original_save(state, value)

    spec = TableSpec("items", [ColumnSpec("id", "int64")], ["id"])
    source = IdCursorSource(fetch, spec, warehouse, SyncRun("api"), last_id=10)
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="made-up"):
        patcher.setattr(VersionedState, "save", failing_save)
        while source.backlog():
            sync(spark, [replace(source, ids_per_sync=4)], [Destination(warehouse)])
    assert source.backlog() == 6

    for _ in range(2):
        sync(spark, [source], [Destination(warehouse)])

    assert requested_ranges == [(1, 4), (5, 8), (5, 10)]
    assert_same_rows(warehouse.read("items").select("id"), zip(range(1, 11)))


def test_start_time_stops_filtering_once_reached(spark, warehouse):
    epoch_seconds = [0, int(T2.timestamp()), "null", 0, int(T3.timestamp())]
    attempts = [
        (n, 1, 200, f'{{"time":{time}}}')
        for n, time in enumerate(epoch_seconds, start=1)
    ]
    spec = TableSpec(
        "items", [ColumnSpec("id", "int64"), ColumnSpec("time", "unix_time")], ["id"]
    )
    fetch = make_replay_fetcher(frame(spark, ATTEMPT_SCHEMA, attempts))
    source = IdCursorSource(
        fetch, spec, warehouse, SyncRun("api"), 0, time_column="time", start_time=T1
    )

    for last_id in (1, 2, 5):
        sync(spark, [replace(source, last_id=last_id)], [Destination(warehouse)])

    assert_same_rows(warehouse.read("items").select("id"), zip([2, 3, 4, 5]))


def test_time_cursors_are_passed_to_source_and_advance_only_after_all_writes_succeed(
    spark, warehouse, tmp_path
):
    state_store = Warehouse(spark, str(tmp_path / "state"))
    sent_cursors = []

    def load(rows, *extra_destinations):
        api_table = table(
            spark, {"form": "utf8", "id": "int32", "at": "timestamp"}, rows, key=["id"]
        )

        def fetch(cursors):
            sent_cursors.append(dict(map(dict.values, records(cursors))))
            return make_incremental_replay_fetcher(api_table.rows, "form", "at")(
                cursors
            )

        source = TimeCursorSource(
            fetch, api_table.spec, state_store, SyncRun("api"), "form", "at"
        )
        sync(spark, [source], [Destination(warehouse), *extra_destinations])

    initial_rows = [("busy", 1, T3), ("quiet", 2, T1)]
    with pytest.raises(OSError, match="made-up"):
        load(initial_rows, Destination(FailingStore(), WriteMode.APPEND))
    load(initial_rows)
    load([*initial_rows, ("quiet", 3, T2), ("busy", 4, T2)])

    assert sent_cursors == [{}, {}, {"busy": T3, "quiet": T1}]
    assert_same_rows(warehouse.read("t").select("id"), zip([1, 2, 3]))
    assert_same_rows(state_store.read("api.t.cursors"), [("busy", T3), ("quiet", T2)])


def test_forced_migration_also_recreates_quarantine_table(spark, warehouse):
    for data_type, value in (("int32", 1), ("utf8", "one")):
        input_table = table(
            spark,
            {"k": "utf8", "v": data_type},
            [("a", value), (None, value)],
            key=["k"],
        )
        source = TableSource.of_run(SyncRun("a"), [input_table])
        sync(spark, [source], [Destination(warehouse, forced_migration=True)])

    for name in ("t", "t_quarantine"):
        assert_same_rows(warehouse.read(name).select("v"), [("one",)])


def test_embedding_destination_syncs_chunks_and_deletes_stale_rows(spark, warehouse):
    index = VectorIndex(["k"], create_hash_model(), metadata_columns=[SOURCE_NAME])
    destination = Destination(warehouse, steps=[Step(index.embed_nested)])

    for source in (
        make_source(spark, "a", T1, ["gone", "kept"]),
        make_source(spark, "a", T2, ["kept"]),
    ):
        sync(spark, [source], [destination])

    assert_same_rows(
        warehouse.read("t_chunks").select("chunks.chunk_text"), [(["kept"],)]
    )
