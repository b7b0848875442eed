"""Exact deduplication against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct
digests and sort-merge anti-joined to the index, and the new digests are appended. Only the batch's
digests and ids are shuffled for this, never the index or the text.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.filesystem import HadoopDirectory, VersionedState
from instep.llm.corpus import (
    select_rows_with_id,
    has_duplicate_ids,
    materialize,
    exclude_documents,
)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the text after collapsing each run of ASCII whitespace to one space."""
    # Skip single spaces: they would be most matches of a naive pattern and need no replacement.
    normalized = F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    return F.unhex(F.sha2(normalized, 256))


class DigestIndex:
    """A persistent mapping from the digest of each text seen to the id of the retained document.

    All state is stored under `path`, so any later session can reopen the index; it then uses the
    bucket count it was created with. Choose about one bucket per ten million texts; the default
    is the session's number of shuffle partitions. Concurrent `add` calls are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        index_dir = HadoopDirectory(spark, path)
        layout = VersionedState(index_dir, "layout")
        if layout.value is None:
            layout.save(
                {
                    "buckets": buckets
                    or int(spark.conf.get("spark.sql.shuffle.partitions"))
                }
            )
        self.buckets = layout.value["buckets"]
        index_dir.make("digests")
        location = f"{index_dir.uri if ':' in index_dir.uri else index_dir.absolute_path()}/digests"
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_location}'"
        )

    def entries(self) -> DataFrame:
        """Return `digest` and `keep_id` for every indexed text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return self._merge(df, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return `doc_id`, `digest`, `keep_id` and `kept` for each document.

        An already indexed text keeps its existing `keep_id`; among new duplicates, the smallest
        id is retained. Adding a batch is idempotent, even after a partial failure.

        Null text is treated as empty, duplicate rows count once, and rows with a null id are
        excluded. An empty batch is a no-op. Other columns are not read.
        """
        digest = text_digest(F.col("text")).alias("digest")
        digests = materialize(
            select_rows_with_id(docs).select("doc_id", digest).distinct()
        )
        # Materialize, or Spark would join before aggregating and skew a frequent text to one task.
        min_ids = materialize(
            digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        )
        # Use one task per bucket, so a batch appends one sorted file to each bucket.
        self.unseen(min_ids).repartition(self.buckets, "digest").write.insertInto(
            self._table
        )
        keep_ids = materialize(self._merge(min_ids.select("digest"), "inner"))
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return digests.join(keep_ids, "digest").select(
            "doc_id", "digest", "keep_id", is_kept
        )

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        repartitioned = df.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)


def with_group_sizes(decisions: DataFrame) -> DataFrame:
    """Add `group_size`, the number of documents in `decisions` with the same digest."""
    # Materialize first: aggregating right after the upstream join leaves a hot key in one task.
    decisions = materialize(decisions)
    group_sizes = decisions.groupBy("digest").agg(F.count("*").alias("group_size"))
    return decisions.join(materialize(group_sizes), "digest")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add documents to the index and drop exact duplicates, preserving all columns.

    One row is kept per id. Rows with a null id are passed through.
    """
    decisions = index.add(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    retained_docs = exclude_documents(docs, decisions.where("NOT kept"))
    if not has_duplicate_ids(docs):
        return retained_docs
    docs_with_id = retained_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return docs_with_id.union(retained_docs.where("doc_id IS NULL"))
