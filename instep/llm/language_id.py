"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language, so different scripts and styles are not averaged
together. The predicted language is that of the centroid with the highest cosine similarity.

Short texts have low similarity to every centroid. The model therefore learns the typical
similarity for each text size, and rejects a text only if it scores far below that baseline.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import ddl_to_arrow_schema
from instep.llm.arrays import runs
from instep.llm.corpus import materialize, draw_training_sample
from instep.llm.texts import decoded

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 6
_EXCERPT_LENGTHS = (16, 64, 256, 1024)
_NON_LETTERS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_WORD_CHARACTER = re.compile(r"[^\W\d_]")

_PREDICTION_SCHEMA = "lang string, score double, rejected boolean"
_LANGUAGE_SCHEMA = (
    "lang string, centroids array<float>, sizes array<double>, usual array<double>"
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfile:
    """A language's name and baseline cosine similarity (`usual`) by n-gram set size (`sizes`)."""

    name: str
    sizes: np.ndarray
    usual: np.ndarray

    def usual_cosine(self, num_ngrams: int) -> float:
        return np.interp(np.sqrt(num_ngrams), np.sqrt(self.sizes), self.usual)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a centroid matrix with one column per cluster, and each column's language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[LanguageProfile]

    def predict(self, text: Column, min_similarity_ratio: float = 0.25) -> Column:
        """Return a struct of `lang`, `score` (cosine similarity) and a `rejected` flag.

        A text is rejected if its score is below `min_similarity_ratio` times the baseline, but is
        still assigned the nearest language. Ties go to the language name that sorts first. A text
        that is null or has no letters is rejected as `und` with score 0. A model with no languages
        always predicts `und`, but never rejects a text that contains letters.
        """
        prediction_type = pa.struct(ddl_to_arrow_schema(_PREDICTION_SCHEMA))

        def classify(texts: pa.Array) -> pa.Array:
            predictions = [
                self._classify(decoded(value), min_similarity_ratio) for value in texts
            ]
            return pa.array(predictions, prediction_type)

        return F.arrow_udf(classify, f"struct<{_PREDICTION_SCHEMA}>")(text)

    def _classify(
        self, text: str, min_similarity_ratio: float
    ) -> tuple[str, float, bool]:
        if not _has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0, not _has_letter(text)
        features, weights = _tfidf_vector(text, self.idf)
        similarities = weights @ self.centroids.take(features, axis=0)
        language = self.languages[similarities.argmax()]
        score = min(1.0, float(similarities.max()))
        is_rejected = score < min_similarity_ratio * language.usual_cosine(
            len(features)
        )
        return language.name, score, bool(is_rejected)


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    num_clusters: int = 4,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using up to `texts_per_language` distinct full texts each.

    Rows with a null label or no letters are ignored. Each language is clustered in its own task.
    Each centroid takes 256 kB, so more than `max_languages` labels raises a `ValueError`.
    """
    valid_df = (
        labelled_df.select("lang", "text").where(F.col("text").rlike(r"\p{L}")).dropna()
    )
    sample = materialize(
        draw_training_sample(valid_df, "text", texts_per_language, ["lang"])
    )
    n_texts, n_languages = sample.agg(F.count("*"), F.count_distinct("lang")).first()
    if n_languages > max_languages:
        raise ValueError(
            f"found {n_languages} languages; raise max_languages if that is right"
        )

    counts_df = sample.groupBy("lang").applyInArrow(
        _count_document_frequencies, "counts array<long>"
    )
    doc_frequencies = _to_feature_matrix(counts_df.toArrow()["counts"]).sum(axis=0)
    idf = (np.log((1 + n_texts) / (1 + doc_frequencies)) + 1).astype(np.float32)

    profiles = sample.groupBy("lang").applyInArrow(
        lambda group: _fit_language_profile(group, idf, num_clusters), _LANGUAGE_SCHEMA
    )
    profiles = profiles.toArrow().sort_by("lang")
    languages = []
    for name, centroids, sizes, baselines in zip(*profiles.columns, strict=True):
        language = LanguageProfile(
            name.as_py(), sizes.values.to_numpy(), baselines.values.to_numpy()
        )
        languages += [language] * (len(centroids) // _NUM_FEATURES)
    return LanguageModel(
        idf, _to_feature_matrix(profiles["centroids"]).T.copy(), languages
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, overwriting any with the same names.

    Only `text` is read; see `LanguageModel.predict`. Empty input returns no rows.
    """
    prediction = model.predict(F.col("text"))
    return docs.withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "rejected": prediction["rejected"],
        }
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows that the model rejects, preserving all columns."""
    return docs.where(~model.predict(F.col("text"))["rejected"])


def _has_letter(text: str) -> bool:
    return any(match[0].isalpha() for match in _WORD_CHARACTER.finditer(text))


def _to_feature_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _count_ngrams(text: str) -> SparseVector:
    """Count hashed n-grams, ignoring case. Each run of ASCII non-letters collapses to one space."""
    normalised = f" {text.lower()} ".encode().translate(_NON_LETTERS_TO_SPACE).decode()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
    keep_mask = code_points != 32
    keep_mask[1:] |= code_points[:-1] != 32
    keep_mask[0] = True
    code_points = code_points[keep_mask]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    features = np.sort(np.concatenate(hashes) >> (32 - _FEATURE_BITS))
    run_starts, counts = runs(features)
    return features[run_starts].astype(np.intp), counts


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, weights / np.sqrt(weights @ weights)


def _count_document_frequencies(sample: pa.Table) -> pa.Table:
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for text in sample["text"]:
        counts[_count_ngrams(decoded(text))[0]] += 1
    return pa.table({"counts": [counts]})


def _fit_language_profile(
    sample: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Cluster one language's texts and calibrate baseline similarity on excerpts and full texts."""
    texts = sorted(map(decoded, sample["text"]))
    full_text_vectors = [_tfidf_vector(text, idf) for text in texts]
    centroids = _spherical_kmeans(full_text_vectors, num_clusters)

    def compute_calibration_point(vectors: list[SparseVector]) -> tuple[float, float]:
        similarities = [
            (weights @ centroids[features]).max() for features, weights in vectors
        ]
        return np.median([len(features) for features, _ in vectors]), np.median(
            similarities
        )

    points = [(0.0, 0.0), compute_calibration_point(full_text_vectors)]
    for length in _EXCERPT_LENGTHS:
        excerpts = (text[max(0, len(text) - length) // 2 :][:length] for text in texts)
        points.append(
            compute_calibration_point(
                [_tfidf_vector(excerpt, idf) for excerpt in excerpts]
            )
        )
    sizes, baselines = np.array(sorted(points), np.float64).T.copy()
    fields = {
        "centroids": [centroids.T.ravel()],
        "sizes": [sizes],
        "usual": [baselines],
    }
    return pa.table({"lang": sample["lang"][:1], **fields})


def _spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Return a matrix with one unit-length centroid column per non-empty cluster."""
    clusters = [
        [vectors[i]]
        for i in np.random.default_rng(0).permutation(len(vectors))[:num_clusters]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _compute_unit_centroids(clusters)
        clusters = [[] for _ in clusters]
        for features, weights in vectors:
            clusters[(weights @ centroids[features]).argmax()].append(
                (features, weights)
            )
        clusters = list(filter(None, clusters))
    return _compute_unit_centroids(clusters)


def _compute_unit_centroids(clusters: list[list[SparseVector]]) -> np.ndarray:
    sums = np.zeros((len(clusters), _NUM_FEATURES))
    for cluster_sum, cluster in zip(sums, clusters, strict=True):
        for features, weights in cluster:
            cluster_sum[features] += weights
    return np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1), np.float32)
