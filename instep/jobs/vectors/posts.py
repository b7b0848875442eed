"""Jobs that build and search embedding tables for forum posts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.times import utc
from instep.jobs.datasets import POSTS, Landed, numbered, open_warehouse
from instep.model import Table
from instep.operators.chunking import concat_text_columns
from instep.operators.embeddings import EmbeddingModel, VectorIndex, find_nearest_chunks
from instep.operators.merge import get_latest_rows
from instep.operators.models import (
    create_hash_model,
    compute_document_frequencies,
    load_tfidf_model,
)

STUB_EMBEDDING_MODEL = create_hash_model()

REFRESH_TIME = utc(2022, 7, 1)

WORD_WEIGHTS = "word_weights"

_TEXT_COLUMNS = ("title", "body_text")
_METADATA_COLUMNS = ("post_type", "author")


def embed_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: EmbeddingModel = STUB_EMBEDDING_MODEL,
) -> DataFrame:
    """Write an embedding for every chunk of each post's title and body, with type and author."""
    warehouse = open_warehouse(spark, output_dir)
    posts = (
        Landed(spark, data_dir)
        .table(POSTS)
        .select("post_id", "seq", *_TEXT_COLUMNS, *_METADATA_COLUMNS)
    )
    vectors = VectorIndex(_TEXT_COLUMNS, model, _METADATA_COLUMNS).embed(
        get_latest_rows(posts)
    )
    warehouse.replace(vectors)
    stored_df = warehouse.read(vectors.name)
    return stored_df.select(
        "post_id", "chunk_id", *_METADATA_COLUMNS, "chunk_text", "embedding"
    )


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: EmbeddingModel | None = None,
) -> DataFrame:
    """Embed the posts with a trained model and write the vectors for `search_posts`.

    Pass `instep.operators.models.create_hosted_model(...)` to use an embedding service. Otherwise,
    a 1536-dimensional TF-IDF model is first fitted on the posts and stored with the vectors. It
    needs no network access, but captures lexical rather than semantic similarity.
    """
    warehouse = open_warehouse(spark, output_dir)
    if model is None:
        posts = get_latest_rows(
            Landed(spark, data_dir)
            .table(POSTS)
            .select("post_id", "seq", *_TEXT_COLUMNS)
        )
        frequencies_df = compute_document_frequencies(
            posts.rows, concat_text_columns(posts.spec, _TEXT_COLUMNS)
        )
        warehouse.replace(Table.of(WORD_WEIGHTS, frequencies_df))
        model = load_tfidf_model(warehouse.read(WORD_WEIGHTS))
    return embed_posts(spark, data_dir, warehouse.folder.uri, model)


def search_posts(
    spark: SparkSession,
    output_dir: str,
    query: str,
    top_k: int = 10,
    model: EmbeddingModel | None = None,
) -> DataFrame:
    """Return the `top_k` chunks nearest to `query`, using `model` or the stored TF-IDF model."""
    warehouse = open_warehouse(spark, output_dir)
    model = model or load_tfidf_model(warehouse.read(WORD_WEIGHTS))
    return find_nearest_chunks(
        warehouse.table(f"{POSTS.name}_vectors"), model, query, top_k
    )


def refresh_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: EmbeddingModel = STUB_EMBEDDING_MODEL,
    refresh_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Embed the posts synced before `refresh_time`, then embed and upsert the later ones.

    A re-synced post has all its chunks replaced. `load_no` identifies the load that wrote a chunk.
    """
    warehouse = open_warehouse(spark, output_dir)
    posts = Landed(spark, data_dir).table(POSTS)
    index = VectorIndex(["body_text"], model, ["load_no"])
    is_initial_load = F.col("sync_time") < refresh_time

    for load_number, load_filter in enumerate(
        [is_initial_load, ~is_initial_load], start=1
    ):
        latest_posts = get_latest_rows(
            posts.where(load_filter).select("post_id", "seq", "body_text")
        )
        chunks = index.embed_nested(
            numbered(latest_posts, "load_no", load_number).declare(version=[])
        )
        warehouse.upsert(chunks)
    return warehouse.read(chunks.name).select("post_id", F.inline("chunks"), "load_no")
