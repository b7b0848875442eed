"""Embedding models: a hosted API client, a local TF-IDF model and a hash stub for dry runs."""

import hashlib
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.operators.embeddings import EmbeddingModel
from instep.sources.retries import DEFAULT_RETRY_POLICY, OK, Response, RetryPolicy

# Unigrams and bigrams are hashed into this many buckets, which caps the loaded weights at 1 MiB.
NUM_HASH_BUCKETS = 1 << 18

REQUEST_TIMEOUT_SECONDS = 60


def create_hash_model(dimensions: int = 8, request_size: int = 512) -> EmbeddingModel:
    """Return a free, deterministic stub that embeds text as its leading SHA-256 bytes / 256."""

    def embed(texts: list[str]) -> np.ndarray:
        digests = b"".join(
            hashlib.sha256(text.encode()).digest()[:dimensions] for text in texts
        )
        return np.frombuffer(digests, np.uint8).reshape(len(texts), -1) / 256

    return EmbeddingModel(embed, dimensions, request_size)


def post_json(url: str, headers: Mapping[str, str], body: str) -> Response:
    """Send an HTTP POST request with a JSON body."""
    headers = {"Content-Type": "application/json", **headers}
    try:
        request = urllib.request.Request(url, body.encode(), headers)
        with urllib.request.urlopen(
            request, timeout=REQUEST_TIMEOUT_SECONDS
        ) as response:
            return Response(response.status, response.read().decode())
    except urllib.error.HTTPError as error:
        return Response(error.code, error.read().decode(errors="replace"))


def create_hosted_model(
    url: str,
    model_name: str,
    dimensions: int,
    headers: Mapping[str, str] | None = None,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    post: Callable[[str, Mapping[str, str], str], Response] = post_json,
) -> EmbeddingModel:
    """Return a model backed by an HTTP API that accepts `input` texts and returns `data`."""

    def embed(texts: list[str]) -> list[list[float]]:
        body = json.dumps(
            {"model": model_name, "input": texts, "dimensions": dimensions}
        )
        *_, response = retry_policy.attempts(lambda: post(url, headers or {}, body))
        if response.http_status != OK:
            raise RuntimeError(
                f"the embedding service answered with {response.http_status}"
            )
        entries = sorted(
            json.loads(response.body)["data"], key=lambda entry: entry["index"]
        )
        return [entry["embedding"] for entry in entries]

    return EmbeddingModel(embed, dimensions, request_size=256)


def compute_document_frequencies(df: DataFrame, text: Column) -> DataFrame:
    """Compute the document frequency (`texts`) of each term hash bucket (`slot`).

    One extra bucket holds the total document count. Store the result alongside the vectors.
    """
    buckets = F.array_append(F.array_distinct(_hash_terms(text)), NUM_HASH_BUCKETS)
    grouped = df.select(F.explode(buckets).alias("slot")).groupBy("slot")
    return grouped.agg(F.count("*").alias("texts"))


def load_tfidf_model(
    frequencies_df: DataFrame, dimensions: int = 1536
) -> EmbeddingModel:
    """Build a TF-IDF model from the output of `compute_document_frequencies`.

    Use this for search when no hosted model is available. Each vector holds the text's TF-IDF
    weights, reduced to `dimensions` components by signed feature hashing and L2-normalized.
    Texts that share rare terms have similar vectors, but synonyms are not captured.
    """
    arrow_table = frequencies_df.toArrow()
    doc_freqs = np.zeros(NUM_HASH_BUCKETS + 1)
    doc_freqs[arrow_table["slot"].to_numpy()] = arrow_table["texts"].to_numpy()
    idf = np.log((2 + doc_freqs[NUM_HASH_BUCKETS]) / (1 + doc_freqs[:NUM_HASH_BUCKETS]))
    signs = np.where(np.arange(NUM_HASH_BUCKETS) // dimensions % 2, -1, 1)
    weights = (signs * idf).astype(np.float32)

    def embed(hashed_docs: list[list[int]]) -> np.ndarray:
        doc_indices = np.repeat(
            np.arange(len(hashed_docs)), list(map(len, hashed_docs))
        )
        doc_bucket_keys, term_freqs = np.unique(
            doc_indices * NUM_HASH_BUCKETS + np.concatenate(hashed_docs),
            return_counts=True,
        )
        doc_indices, buckets = np.divmod(doc_bucket_keys, NUM_HASH_BUCKETS)
        vectors = np.zeros((len(hashed_docs), dimensions))
        np.add.at(
            vectors,
            (doc_indices, buckets % dimensions),
            weights[buckets] * (1 + np.log(term_freqs)),
        )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(norms, norms, 1)

    return EmbeddingModel(embed, dimensions, prepare=_hash_terms)


def _hash_terms(text: Column) -> Column:
    """Hash unigrams and bigrams into buckets. Text with no tokens is hashed as a single term."""

    def hash_to_buckets(tokens: Column) -> Column:
        left_tokens, right_tokens = (
            F.slice(tokens, start, F.greatest(F.size(tokens) - 1, F.lit(0)))
            for start in (1, 2)
        )
        bigram_hashes = F.zip_with(
            left_tokens, right_tokens, lambda left, right: F.xxhash64(left, right)
        )
        hashes = F.concat(
            F.transform(tokens, lambda token: F.xxhash64(token)), bigram_hashes
        )
        hashes = F.when(F.size(tokens) > 0, hashes).otherwise(F.array(F.xxhash64(text)))
        return F.transform(hashes, lambda value: F.pmod(value, F.lit(NUM_HASH_BUCKETS)))

    return F.transform(
        F.array(F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w+"), 0)),
        hash_to_buckets,
    )[0]
