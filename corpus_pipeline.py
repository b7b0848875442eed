"""Build a training mixture from raw documents in five sequential filtering stages.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return a subset of their input rows unchanged, preserving any extra columns. Long
texts are never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from instep.llm.corpus import materialize, configure_arrow_batch_size
from instep.llm.decontamination import drop_contaminated
from instep.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from instep.llm.jaccard_join import drop_near_duplicates
from instep.llm.jobs import draw_mixture, read_table
from instep.llm.language_id import drop_unidentified, fit_language_model
from instep.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no labelled language."""
    configure_arrow_batch_size(spark)
    return drop_unidentified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Rows with a null id are kept."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digests"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows with no id or no words are kept."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target proportions by source, language and topic; null is its own category."""
    return draw_mixture(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
