"""List ranking: computing node positions in linked lists of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.frames import checkpoint, stage
from instep.functions.batched import map_values
from instep.session import map_concurrently

# Lists with up to this many links are traversed in a single task. Longer ones are ranked by joins.
MAX_SEQUENTIAL_LINKS = 100_000


def rank_linked_lists(
    links: DataFrame,
    key_cols: Sequence[str],
    max_sequential_links: int = MAX_SEQUENTIAL_LINKS,
) -> DataFrame:
    """Add each node's zero-based `position` in its list, or null if the node is unreachable.

    A list may end in a dangling token or contain a cycle.

    Args:
        links: one narrow row per list and `token`, with its `next_token` and `is_first`.
        key_cols: the columns that identify a list.
    """
    key_cols = list(key_cols)
    links = checkpoint(links)
    long_lists = (
        links.groupBy(key_cols).count().where(F.col("count") > max_sequential_links)
    )
    if long_lists.isEmpty():
        return _rank_sequentially(links, key_cols)
    long_lists = stage(long_lists.select(key_cols))
    ranked_short_lists = _rank_sequentially(
        links.join(long_lists, key_cols, "left_anti"), key_cols
    )
    return ranked_short_lists.unionByName(
        _rank_by_pointer_jumping(
            links.join(long_lists, key_cols, "left_semi"), key_cols
        )
    )


def _rank_sequentially(links: DataFrame, key_cols: list[str]) -> DataFrame:
    node = F.struct(*(name for name in links.columns if name not in key_cols))
    nodes = F.col("nodes")
    positions = map_values(
        _compute_positions,
        "array<bigint>",
        nodes["token"],
        nodes["next_token"],
        nodes["is_first"],
    )
    return (
        links.groupBy(key_cols)
        .agg(F.collect_list(node).alias("nodes"))
        .withColumn("position", positions)
        .select(*key_cols, F.inline(F.arrays_zip("nodes", "position")))
        .select(*key_cols, "nodes.*", "position")
    )


def _compute_positions(
    tokens: list[str], next_tokens: list[str | None], is_first: list[bool]
) -> list[int | None]:
    index_by_token = {token: index for index, token in enumerate(tokens)}
    positions: list[int | None] = [None] * len(tokens)
    current = is_first.index(True) if True in is_first else None
    for position in range(len(tokens)):
        if current is None or positions[current] is not None:
            break
        positions[current] = position
        current = index_by_token.get(next_tokens[current])
    return positions


def _rank_by_pointer_jumping(links: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rank by pointer jumping: each iteration doubles both the ranked prefix and the stride.

    A list of n nodes takes about log2(n) iterations, each parallelized over all its nodes.
    """
    node_key = [*key_cols, "token"]
    jumps = links.where(F.col("next_token").isNotNull()).select(*node_key, "next_token")
    ranked = links.where("is_first").select(
        *node_key, F.lit(0).cast("bigint").alias("position")
    )
    stride = 1
    while not ranked.where(F.col("position") == stride - 1).isEmpty():
        successors = ranked.join(jumps, node_key).selectExpr(
            *key_cols, "next_token", f"position + {stride}"
        )
        min_positions = (
            ranked.union(successors)
            .groupBy(node_key)
            .agg(F.min("position").alias("position"))
        )
        second_hops = jumps.toDF(*key_cols, "next_token", "beyond")
        doubled_jumps = jumps.join(second_hops, [*key_cols, "next_token"]).selectExpr(
            *node_key, "beyond AS next_token"
        )
        ranked, jumps = map_concurrently(
            links.sparkSession, checkpoint, [min_positions, doubled_jumps]
        )
        stride *= 2
    return links.join(ranked, node_key, "left")
