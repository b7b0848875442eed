"""Tests for text chunking, embedding models and vector tables."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from instep.operators.chunking import FixedSizeChunker, RecursiveChunker
from instep.operators.embeddings import EmbeddingModel, VectorIndex
from instep.operators.models import create_hash_model, create_hosted_model
from instep.sinks.warehouse import Warehouse
from instep.sources.retries import Response, RetryPolicy
from tests.plain import split_recursively
from tests.support import assert_same_rows, evaluate_expression, table


def posts(spark, *rows):
    return table(spark, {"id": "int32", "text": "utf8"}, rows, key=["id"])


def test_fixed_size_chunker_overlaps_and_keeps_short_trailing_chunks(spark):
    chunks = evaluate_expression(
        spark, FixedSizeChunker(4, 1).split, ["abcdefghij", "🙂\n🙂🙂", "", None]
    )

    assert chunks == [["abcd", "defg", "ghij", "j"], ["🙂\n🙂🙂", "🙂"], [], None]


@given(
    st.lists(st.text("ab \n\t🙂", max_size=80), min_size=50),
    st.integers(2, 12),
    st.data(),
)
def test_recursive_chunker_matches_reference_implementation(texts, size, data):
    overlap = data.draw(st.integers(0, size - 1))
    chunker = RecursiveChunker(size, overlap)
    for text in texts:
        assert chunker.split_text(text) == split_recursively(text, size, overlap)


@pytest.mark.parametrize("chunker", [FixedSizeChunker, RecursiveChunker])
def test_overlap_must_be_less_than_chunk_size(chunker):
    with pytest.raises(ValueError, match="overlap"):
        chunker(size=10, overlap=10)


def test_rejects_unknown_columns(spark):
    model = create_hash_model()
    for index in (VectorIndex(["nope"], model), VectorIndex(["text"], model, ["nope"])):
        with pytest.raises(ValueError, match="no column nope"):
            index.embed(posts(spark))


@pytest.mark.parametrize(
    ("answer", "complaint"), [([], "0 vectors"), ([[1.0]], "2 components")]
)
def test_invalid_model_response_fails_job(spark, answer, complaint):
    index = VectorIndex(["text"], EmbeddingModel(lambda _: answer, dimensions=2))

    with pytest.raises(PythonException, match=complaint):
        index.embed(posts(spark, (1, "a"))).rows.collect()


def test_vectors_are_independent_of_request_size_and_nesting(spark):
    posts_table = posts(spark, *((n, "xyz" * n) for n in range(12)), (99, None))
    unbatched_index = VectorIndex(
        ["text"], create_hash_model(request_size=1), chunker=FixedSizeChunker(5, 1)
    )
    batched_index = VectorIndex(
        ["text"], create_hash_model(), chunker=FixedSizeChunker(5, 1)
    )

    nested_df = batched_index.embed_nested(posts_table).rows

    assert nested_df.count() == 13
    assert_same_rows(
        nested_df.selectExpr("id", "inline(chunks)"), unbatched_index.embed(posts_table)
    )


def test_upserting_shorter_or_empty_text_removes_stale_chunks_and_rewrites_one_bucket(
    spark, tmp_path
):
    index = VectorIndex(["text"], create_hash_model(), chunker=FixedSizeChunker(2, 0))
    warehouse = Warehouse(spark, str(tmp_path), 4)
    unchanged_rows = [(n, "dd") for n in range(3, 30)]
    warehouse.upsert(
        index.embed_nested(posts(spark, (1, "aabb"), (2, "cc"), *unchanged_rows))
    )

    for updated_row in [(1, "z"), (2, "")]:
        warehouse.upsert(index.embed_nested(posts(spark, updated_row)))

    chunks_df = warehouse.read("t_chunks").selectExpr(
        "id", "explode(chunks.chunk_text)"
    )
    assert_same_rows(chunks_df, [(1, "z"), *unchanged_rows])
    assert (
        len(warehouse.folders("t_chunks")),
        len(warehouse.unused_folders("t_chunks")),
    ) == (4, 2)


def test_hosted_model_retries_and_returns_vectors_in_input_order():
    requests = []

    def fake_post(url, headers, body):
        requests.append((url, headers, json.loads(body)))
        data = [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]
        return (
            Response(429)
            if len(requests) == 1
            else Response(200, json.dumps({"data": data}))
        )

    def make_model(post):
        return create_hosted_model(
            "https://embed.example", "small", 1, {"A": "b"}, RetryPolicy(2, 0), post
        )

    assert make_model(fake_post).embed(["x", "y"]) == [[1.0], [2.0]]
    expected_body = {"model": "small", "input": ["x", "y"], "dimensions": 1}
    assert requests == [("https://embed.example", {"A": "b"}, expected_body)] * 2
    with pytest.raises(RuntimeError, match="401"):
        make_model(lambda *_: Response(401)).embed(["x"])
