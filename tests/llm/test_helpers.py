"""Tests for tokenization, shard routing, sampling and graph helpers against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from instep.llm.arrays import iter_batch_slices, stable_argsort
from instep.llm.corpus import (
    prepare_ids_for_join,
    materialize,
    configure_arrow_batch_size,
    draw_training_sample,
)
from instep.llm.graphs import chain_positions, connected_components
from instep.llm.packets import PACKET_SCHEMA, ShardRouter, read_shard_records
from instep.llm.texts import split_words
from tests.llm.prose import tokenize_words
from tests.support import assert_same_rows, frame, get_physical_plan, records


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("aZ9é日 _\0\n", max_size=30)))
def test_split_words_matches_regex_and_hashes_consistently(texts):
    expected = [tokenize_words(text) for text in texts]

    result = split_words(pa.array(["skipped", *texts], pa.string())[1:])

    actual_words = [word.decode() for word in result.values.to_pylist()]
    assert actual_words == [word for tokens in expected for word in tokens]
    assert result.counts.tolist() == list(map(len, expected))
    hashes = result.hashes().tolist()
    assert (
        len(set(zip(actual_words, hashes, strict=True)))
        == len(set(actual_words))
        == len(set(hashes))
    )


@pytest.mark.parametrize("largest", [5, 1 << 62])
def test_stable_argsort_preserves_order_of_ties(largest):
    keys = np.random.default_rng(0).choice([0, 3, largest], 500)

    assert stable_argsort(keys).tolist() == sorted(range(500), key=keys.__getitem__)


def test_oversized_item_gets_its_own_batch_slice():
    assert list(iter_batch_slices(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@pytest.mark.parametrize("fan_out", [3, 64])
def test_records_are_routed_to_correct_shard_for_any_fan_out(spark, fan_out):
    router = ShardRouter(20, fan_out)

    def route_batches(batches):
        for batch in batches:
            yield router.send(batch["id"].to_numpy() % 20, -batch["id"].to_numpy())

    def collect_shard(packets):
        return pa.table({"numbers": [sorted(-read_shard_records(packets)[0])]})

    packets_df = spark.range(1000, numPartitions=3).mapInArrow(
        route_batches, PACKET_SCHEMA
    )
    shards_df = router.grouped(packets_df).applyInArrow(
        collect_shard, "numbers array<long>"
    )

    assert_same_rows(
        shards_df, [(list(range(shard, 1000, 20)),) for shard in range(20)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))

    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("most", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_up_to_row_count_threshold(spark, most, join):
    ids = prepare_ids_for_join(spark.range(3).toDF("doc_id"), "id", most)

    unmatched_df = spark.range(5).join(ids, "id", "left_anti")

    assert join in get_physical_plan(unmatched_df)
    assert_same_rows(unmatched_df, zip([3, 4]))


def test_training_sample_caps_large_groups_and_keeps_small_groups(spark):
    rows = [("large", str(n)) for n in range(2000)] + [
        ("small", "x"),
        ("small", "y"),
    ] * 900

    sample = draw_training_sample(
        frame(spark, "kind string, key string", rows), "key", 50, ["kind"]
    )

    assert Counter(row["kind"] for row in records(sample)) == {"large": 50, "small": 2}


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, n) for n in range(100, 200)),
        (7, 7),
        (500, 500),
    ]

    roots = connected_components(frame(spark, "a long, b long", edges))

    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 200), 300]
    ]
    assert_same_rows(roots, expected)


def test_chain_positions_returns_head_and_offset(spark):
    chain = random.Random(0).sample(range(21), 21)
    links = [*zip(chain, [None, *chain]), (99, None)]

    positions = chain_positions(frame(spark, "node long, previous long", links))

    assert_same_rows(
        positions, [*((n, chain[0], i) for i, n in enumerate(chain)), (99, 99, 0)]
    )


def test_arrow_batch_size_limit_does_not_split_texts(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    size_expr = "IF(id = 40, 3000000, 100000)"
    texts = session.range(100, numPartitions=1).selectExpr(
        f"repeat('x', {size_expr}) AS text"
    )

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    batch_sizes = [
        row.size for row in texts.mapInArrow(measure_batches, "size long").collect()
    ]
    assert sum(batch_sizes) == 12_900_000
    assert 3_000_000 <= max(batch_sizes) <= 3_000_000 + (2 << 20)


def test_arrow_batch_size_does_not_override_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "16m")
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "16m"
