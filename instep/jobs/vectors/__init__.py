"""Text chunking and embedding jobs for semantic search."""

from instep.jobs.vectors.chunks import chunk_fixed, chunk_recursive
from instep.jobs.vectors.posts import (
    embed_posts,
    embed_with_hosted_model,
    refresh_embeddings,
)

__all__ = [
    "chunk_fixed",
    "chunk_recursive",
    "embed_posts",
    "embed_with_hosted_model",
    "refresh_embeddings",
]
