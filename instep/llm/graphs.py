"""Graph algorithms as DataFrame joins, with an iteration count logarithmic in the path length.

Every iteration is materialized to shared storage, so losing an executor costs at most that
iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.frames import join_lookup, union_all
from instep.llm.corpus import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Roots have no row of their own. Alternates large-star and small-star steps (Kiveris et al.,
    2014); both find a node's minimum neighbour by aggregation, so the adjacency list of a
    high-degree node is never collected.
    """
    edges = materialize(_orient_edges(edges))
    while not _is_star_forest(edges):
        joined = join_lookup(edges, _min_neighbours(edges, "root"), ["root"], "left")
        large_star = materialize(
            _orient_edges(joined.select("node", F.coalesce("smallest", "root")))
        )
        min_neighbours = _min_neighbours(large_star, "node")
        sibling_edges = join_lookup(
            large_star, min_neighbours, ["node"], "inner"
        ).select("root", "smallest")
        edges = materialize(_orient_edges(sibling_edges.union(min_neighbours)))
    return edges


def chain_positions(links: DataFrame) -> DataFrame:
    """Compute each `node`'s chain `head` and its `position` in the chain, using pointer jumping.

    `previous` is null for a head and otherwise references a node in `links`. Links must be acyclic.
    """
    is_head = F.col("previous").isNull()
    pending = links.select(
        "node",
        F.coalesce("previous", "node").alias("head"),
        (~is_head).cast("long").alias("position"),
        is_head.alias("arrived"),
    )
    resolved = []
    while True:
        state = materialize(pending)
        resolved.append(state.where("arrived"))
        unresolved = state.where("NOT arrived")
        if unresolved.isEmpty():
            return union_all(resolved).drop("arrived")
        pointers = union_all([*resolved, unresolved]).toDF(
            "head", "onward", "further", "ends"
        )
        pending = unresolved.join(pointers, "head").selectExpr(
            "node",
            "onward AS head",
            "position + further AS position",
            "ends AS arrived",
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").where("one != other")
    return pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key_col, "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select("node", F.lit(True)).union(
        edges.select("root", F.lit(False))
    )
    by_node = endpoints.toDF("node", "downward").groupBy("node")
    node_flags = by_node.agg(
        (F.bool_or("downward") & (F.count("*") > 1)).alias("is_inner")
    )
    return node_flags.where("is_inner").isEmpty()
