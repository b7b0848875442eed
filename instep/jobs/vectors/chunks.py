"""Jobs that split documents into chunks that fit an embedding model's input limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.jobs.datasets import DOCUMENTS, Landed
from instep.operators.chunking import (
    FixedSizeChunker,
    RecursiveChunker,
    chunk_rows,
    concat_text_columns,
)


def chunk_fixed(
    spark: SparkSession, data_dir: str, size: int = 1000, overlap: int = 100
) -> DataFrame:
    """Split each document, prefixed with its source, into overlapping fixed-size chunks."""
    chunker = FixedSizeChunker(size, overlap)
    content = concat_text_columns(DOCUMENTS, ["source", "text"], skip_nulls=False)
    documents_df = Landed(spark, data_dir).spread_table(DOCUMENTS).rows
    return chunk_rows(documents_df, content, chunker, DOCUMENTS.key)


def chunk_recursive(
    spark: SparkSession, data_dir: str, size: int = 1000, overlap: int = 500
) -> DataFrame:
    """Split each document into overlapping chunks at paragraph, line or word boundaries."""
    documents_df = Landed(spark, data_dir).spread_table(DOCUMENTS).rows
    return chunk_rows(
        documents_df, F.col("text"), RecursiveChunker(size, overlap), DOCUMENTS.key
    )
