"""Remove boilerplate lines, defined as lines that appear on many distinct sites.

Distinct sites per line hash are estimated with HyperLogLog sketches. Sketches support partial
aggregation, so even a line found in a third of all documents shuffles only one small sketch per
task. Exact counts are computed only for estimates too close to the threshold to be conclusive.
Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.frames import column, with_columns_evaluated_once, union_all
from instep.llm.corpus import materialize, text_or_empty

# Minimum distance from the threshold, in standard errors, for an estimate to be trusted.
_SAFE_ERRORS = 8


def remove_boilerplate_lines(
    docs: DataFrame, site_col: str = "source", min_sites: int = 5, precision: int = 12
) -> DataFrame:
    """Remove every line that occurs with at least `min_sites` distinct values of `site_col`.

    Returns `doc_id`, `text`, `n_lines` and `n_removed` for every row. Lines are split on line
    feeds and compared after trimming whitespace; blank lines are always kept.

    Null text is treated as empty and has no lines. Duplicate rows and rows with a null site do
    not increase a line's site count, but are still cleaned, as are rows with a null id. Empty
    input returns no rows. Other columns are not read.
    """
    text = text_or_empty()
    split_docs = docs.select(
        "doc_id",
        column(site_col).cast("string").alias("site"),
        F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("row"),
        F.when(text == "", F.array()).otherwise(F.split(text, "\n")).alias("lines"),
    )
    lines = materialize(_hash_lines(split_docs))
    boilerplate = materialize(find_boilerplate_lines(lines, min_sites, precision))
    lines_to_remove = lines.join(boilerplate, "line_hash", "left_semi")
    removals = lines_to_remove.groupBy("row").agg(
        F.collect_set("place").alias("removed")
    )

    # Avoid a broadcast join: these arrays take 20x their stored size in memory.
    joined_df = split_docs.join(materialize(removals).hint("merge"), "row", "left")
    joined_df = with_columns_evaluated_once(
        joined_df, parts=F.col("lines"), gone=F.coalesce("removed", F.array())
    )
    retained_indices = F.array_except(
        F.transform("parts", lambda _, index: index), "gone"
    )
    return joined_df.select(
        "doc_id",
        F.array_join(
            F.transform(retained_indices, lambda index: F.get("parts", index)), "\n"
        ).alias("text"),
        F.size("parts").cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
    )


def build_site_sketches(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Build an HLL sketch of `site` values per `line_hash`, using 2 ** precision registers."""
    sketch = F.hll_sketch_agg(F.xxhash64("site"), precision).alias("sites")
    return lines.where("site IS NOT NULL").groupBy("line_hash").agg(sketch)


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge `build_site_sketches` outputs from multiple crawls without rescanning their lines."""
    return (
        union_all(sketches)
        .groupBy("line_hash")
        .agg(F.hll_union_agg("sites").alias("sites"))
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return each `line_hash` that has at least `min_sites` distinct `site` values."""
    if min_sites < 2:
        raise ValueError(
            "min_sites must be at least 2, or every line would be boilerplate"
        )
    margin = max(1.0, _SAFE_ERRORS * 1.04 / math.sqrt(1 << precision) * min_sites)
    estimate = F.hll_sketch_estimate("sites").alias("estimate")
    estimates = build_site_sketches(lines, precision).select("line_hash", estimate)
    candidates = materialize(estimates.where(F.col("estimate") >= min_sites - margin))
    is_above_margin = F.col("estimate") > min_sites + margin

    borderline_lines = lines.join(
        candidates.where(~is_above_margin), "line_hash", "left_semi"
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.where(F.col("n_sites") >= min_sites)
    return (
        candidates.where(is_above_margin)
        .select("line_hash")
        .union(confirmed.select("line_hash"))
    )


def line_hash(line: Column) -> Column:
    """Return a 128-bit hash of the whitespace-trimmed line, or null if the line is blank."""
    return F.unhex(F.md5(F.nullif(F.btrim(line, F.lit(" \t\v\f\r")), F.lit(""))))


def _hash_lines(split_docs: DataFrame) -> DataFrame:
    hashes = F.posexplode(F.transform("lines", line_hash)).alias("place", "line_hash")
    return split_docs.select("row", "site", hashes).where("line_hash IS NOT NULL")
