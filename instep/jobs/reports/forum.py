"""Reports on forum posts. Each report uses the latest version of every post."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.functions.text import contains_term
from instep.functions.times import utc
from instep.jobs.datasets import POSTS, Landed
from instep.operators import search


def top_stories_for_site(
    spark: SparkSession,
    data_dir: str,
    site: str = "inkpanel.example",
    year: int = 2022,
    count: int = 5,
) -> DataFrame:
    """Return the highest-scoring posts from `year` that link to `site`."""
    condition = contains_term(F.col("url"), site) & _is_posted_in_year(year)
    posts_df = _get_latest_posts(spark, data_dir, condition, "url", "score")
    return search.top(posts_df, [F.desc_nulls_last("score"), "post_id"], count)


def latest_remote_jobs(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the most recent job posts whose title mentions remote work."""
    condition = (F.col("post_type") == "job") & contains_term(F.col("title"), "remote")
    posts_df = _get_latest_posts(spark, data_dir, condition, "posted_at", "title")
    return search.top(posts_df, [F.desc_nulls_last("posted_at"), "post_id"], count)


def top_commenters(
    spark: SparkSession, data_dir: str, year: int = 2022, count: int = 3
) -> DataFrame:
    """Return the authors with the most comments in `year`."""
    condition = (
        (F.col("post_type") == "comment")
        & (F.col("author") != "")
        & _is_posted_in_year(year)
    )
    comments_df = _get_latest_posts(spark, data_dir, condition, "author")
    counts_df = comments_df.groupBy("author").agg(F.count("*").alias("comments"))
    return search.top(counts_df, [F.desc("comments"), "author"], count)


def term_mentions(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("data engineer", "software engineer"),
) -> DataFrame:
    """Count the posts that mention each term in their title or body."""
    return search.term_mentions(
        Landed(spark, data_dir).table(POSTS), ["title", "body_text"], terms
    )


def _get_latest_posts(
    spark: SparkSession, data_dir: str, condition: Column, *columns: str
) -> DataFrame:
    return search.filter_latest_rows(
        Landed(spark, data_dir).table(POSTS), condition, columns
    )


def _is_posted_in_year(year: int) -> Column:
    """Check that `posted_at` is between 00:00 UTC on January 1 of `year` and the next, inclusive."""
    return F.col("posted_at").between(utc(year, 1, 1), utc(year + 1, 1, 1))
