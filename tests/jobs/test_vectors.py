"""Test recursive chunking against pure Python, and the trained model's retrieval accuracy."""

import numpy as np

from instep.jobs import vectors
from instep.jobs.datasets import POSTS, Landed
from instep.jobs.vectors.posts import search_posts
from instep.operators.chunking import concat_text_columns
from instep.operators.models import compute_document_frequencies, load_tfidf_model
from tests.plain import split_recursively
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    require_test_data_dir,
    landed,
    records,
)


def test_chunk_recursive(spark, data_dir):
    expected = [
        (document["doc_id"], *chunk)
        for document in landed(data_dir, "documents")
        for chunk in enumerate(split_recursively(document["text"] or "", 1000, 500))
    ]
    assert_same_rows(vectors.chunk_recursive(spark, data_dir), expected)


def test_trained_embeddings_cover_all_chunks_and_have_unit_norm(spark, data_dir):
    result = vectors.embed_with_hosted_model(spark, data_dir)

    embeddings = np.array([row["embedding"] for row in records(result)])
    assert embeddings.shape[1] == 1536
    assert np.allclose(np.linalg.norm(embeddings, axis=1), 1, atol=1e-5)
    all_chunks_df = vectors.embed_posts(spark, data_dir)
    assert_same_rows(result.drop("embedding"), all_chunks_df.drop("embedding"))


def test_passage_query_retrieves_held_out_source_post(spark):
    data_dir = require_test_data_dir("sf0.01")
    train_df = Landed(spark, data_dir).rows(POSTS).where("post_id % 2 = 0")
    model = load_tfidf_model(
        compute_document_frequencies(
            train_df, concat_text_columns(POSTS, ["title", "body_text"])
        )
    )
    chunks = records(vectors.embed_with_hosted_model(spark, data_dir, model=model))
    held_out = [
        c for c in chunks if c["post_id"] % 2 and len(c["chunk_text"].split()) >= 40
    ]
    passages = [" ".join(chunk["chunk_text"].split()[10:30]) for chunk in held_out]

    query_embeddings = np.array(evaluate_expression(spark, model.vector, passages))
    similarity = query_embeddings @ np.array([c["embedding"] for c in chunks]).T

    retrieved_ids = [chunks[index]["post_id"] for index in similarity.argmax(axis=1)]
    hits = sum(
        post_id == chunk["post_id"] for post_id, chunk in zip(retrieved_ids, held_out)
    )
    assert len(held_out) > 100 and hits >= 0.9 * len(held_out)


def test_new_session_retrieves_post_using_persisted_weights(spark, tmp_path):
    embeddings_df = vectors.embed_with_hosted_model(
        spark, require_test_data_dir("sf0.01"), str(tmp_path)
    )
    (chunk,) = records(
        embeddings_df.where("length(chunk_text) > 500").orderBy("post_id").limit(1)
    )

    results = records(
        search_posts(spark.newSession(), str(tmp_path), chunk["chunk_text"][99:400], 3)
    )

    assert [row["place"] for row in results] == [1, 2, 3]
    assert results[0]["post_id"] == chunk["post_id"]
