"""Predefined jobs that run each operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html),
`benchmark` (item_id, text), `labels` (doc_id, quality, toxic) and `conversations` (conv_id, turn,
role, text). Each job reads only the tables that it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.llm.corpus import prepare_ids_for_join, unique_column_name
from instep.llm.cross_entropy import score_cross_entropy
from instep.llm.decontamination import find_contamination
from instep.llm.exact_dedup import DigestIndex, with_group_sizes
from instep.llm.html_extraction import extract_main_text, fit_block_labeller
from instep.llm.jaccard_join import JaccardJoin
from instep.llm.language_id import fit_language_model, identify_languages
from instep.llm.line_dedup import remove_boilerplate_lines
from instep.llm.mixing import (
    FixedShares,
    TemperatureShares,
    sample_to_target_mix,
    classify_topic_by_keywords,
)
from instep.llm.quote_threads import build_conversations
from instep.llm.substring_dedup import remove_repeated_substrings
from instep.session import new_scratch_path

TOPIC_KEYWORDS = {
    "legal": ["copyright", "licence", "license", "licensed", "rights reserved"],
    "computing": ["api", "password", "server", "software", "token"],
}
MIXTURE_FRACTION = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, using a labeller trained on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_block_labeller(pages))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic; lower is more similar."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    target_ids = prepare_ids_for_join(
        positive_labels.select("doc_id").distinct(), "good_id"
    )
    flagged_docs = docs.join(target_ids, F.col("doc_id") == F.col("good_id"), "left")
    return score_cross_entropy(flagged_docs, F.isnotnull("good_id"))


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and report per-document statistics."""
    cleaned = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def dedup_exact(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Report which document to keep from each exact-duplicate group, using the `index_dir` index.

    The table is loaded in two batches, lower ids first, to simulate successive crawls. If
    `index_dir` is not given, a new index is built in the shared scratch directory.
    """
    docs = read_table(spark, data_dir, "documents")
    index = DigestIndex(spark, index_dir or new_scratch_path(spark, "digests"))
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_first_batch = F.col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2
    decisions = index.add(docs.where(in_first_batch)).union(
        index.add(docs.where(~in_first_batch))
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return with_group_sizes(decisions).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in five or more sources from every document."""
    return remove_boilerplate_lines(read_table(spark, data_dir, "documents"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every thread to chat transcripts in reply order, with quoted text removed."""
    return build_conversations(read_table(spark, data_dir, "conversations"))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word 5-grams and a Jaccard threshold of 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes_and_links()


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture from all documents; see `draw_mixture`."""
    return draw_mixture(read_table(spark, data_dir, "documents"))


def draw_mixture(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens, targeting 50% English and downweighting large sources and topics.

    Topics are assigned by keyword and added as a `topic` column, with underscores added to the
    name if that column already exists.
    """
    topic_col = unique_column_name(docs, "topic")
    targets = {
        topic_col: TemperatureShares(0.9),
        "lang": FixedShares({"en": 0.5}),
        "source": TemperatureShares(0.5),
    }
    docs = docs.withColumn(
        topic_col, classify_topic_by_keywords(F.col("text"), TOPIC_KEYWORDS, "general")
    )
    return sample_to_target_mix(docs, targets, MIXTURE_FRACTION)
