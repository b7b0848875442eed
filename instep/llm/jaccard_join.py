"""Self-join documents on the Jaccard similarity of their word n-gram sets, using MinHash LSH.

1. Compute MinHash band hashes for each document, and deduplicate identical n-gram sets.
2. Shuffle the band hashes into buckets. Sets that share no bucket need no further work.
3. Partition the remaining sets into blocks of bounded size, co-locating likely matches. A large
   cluster of near-duplicates spans many blocks.
4. Two blocks that share a band hash form a tile, which is processed by one task. Each pair in it
   that shares a band is verified on its full sets. Every pair belongs to exactly one tile.

A text is therefore shuffled once per block in which it has candidates, not once per band or per
candidate, and bucket sizes are not capped. Each tile returns match counts and a spanning forest;
pairs are only listed on request.

Counting the matches in a large cluster requires verifying every pair in it. Clustering alone does
not: sets already connected to the cluster's first block are not compared with each other again.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from instep.frames import join_lookup, union_all
from instep.llm.arrays import lengths_to_offsets, parent_indices, runs
from instep.llm.corpus import materialize, deduplicate_by_id, exclude_documents
from instep.llm.graphs import connected_components
from instep.llm.minhash import Banding, NgramSets, build_ngram_sets
from instep.llm.texts import chunks, iter_text_slices

_SIGNATURES_SCHEMA = "doc_id long, digest binary, size long, bands array<long>"
_NGRAMS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by their case-insensitive word n-grams of length `n`.

    Documents match if their Jaccard similarity is at least `threshold`. A pair exactly at the
    threshold is found with probability `recall`, and more similar pairs with higher probability,
    using up to `max_hashes` MinHash values. Pairs below the threshold never match.
    Blocks are limited to roughly `sets_per_block` sets and `ngrams_per_block` n-grams.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    sets_per_block: int = 1024
    ngrams_per_block: int = 1 << 19

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


class JaccardJoin:
    """Similarity self-join of a document table. The constructor eagerly generates candidates.

    A text with fewer than `n` words has one n-gram. Null texts and texts without words match
    nothing. Rows with a null id are dropped, and rows that share an id are deduplicated, keeping
    the maximum text. An empty table yields no rows. Other columns are not read.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._similarity = config
        self._texts = deduplicate_by_id(docs)
        lowercased = self._texts.withColumn("text", F.lower("text"))
        compute_signatures = partial(_signatures, config.n, config.banding)
        self._signatures = materialize(
            lowercased.mapInArrow(compute_signatures, _SIGNATURES_SCHEMA)
        )
        self._sets = materialize(
            self._signatures.groupBy("digest").agg(
                F.min("doc_id").alias("set_id"),
                F.count("*").alias("copies"),
                F.any_value("size").alias("size"),
                F.any_value("bands").alias("bands"),
            )
        )
        self._entries = materialize(_find_shared_buckets(self._sets))
        self._candidates = materialize(
            self._sets.join(_propagate_labels(self._entries), "set_id")
        )

    def members(self) -> DataFrame:
        """Map each `doc_id` that has words to its `set_id` and number of `copies`.

        These are the minimum id and the count of the documents with an identical n-gram set.
        """
        sets = self._sets.select("digest", "set_id", "copies")
        return self._signatures.join(sets, "digest").select(
            "doc_id", "set_id", "copies"
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct sets: `left_id` < `right_id`, and their `jaccard`."""
        config = self._similarity
        schema = "left_id long, right_id long, jaccard double"
        tiles = self._tiles(_assign_partner_blocks(self._entries, self._blocks()))
        return tiles.applyInArrow(
            lambda tile: _find_similar_pairs(config, tile), schema
        )

    def classes(self) -> DataFrame:
        """Map each `doc_id` to its `class_id`, the minimum id in its connected component."""
        blocks, forests = self._blocks(), []
        if not (multi_block_sets := blocks.where("n_blocks > 1")).isEmpty():
            forests.append(self._forest(_assign_first_block_partners(multi_block_sets)))
            blocks = self._blocks(connected_components(forests[0].drop("partners")))
        forests.append(self._forest(_assign_partner_blocks(self._entries, blocks)))
        return self._per_document(union_all(forests)).drop("n_links")

    def classes_and_links(self) -> DataFrame:
        """Like `classes`, but add `n_links`, the number of documents that each one matches."""
        return self._per_document(
            self._forest(_assign_partner_blocks(self._entries, self._blocks()))
        )

    def _blocks(self, components: DataFrame | None = None) -> DataFrame:
        """Hash-partition the sets of each label into as many blocks as their size requires.

        Known components that fill at least one block get dedicated blocks, and their root is
        stored in the `crowd` column.
        """
        min_load = F.lit(1 / self._similarity.sets_per_block)
        total_load = F.sum(
            F.greatest(F.col("size") / self._similarity.ngrams_per_block, min_load)
        )
        sets = self._candidates.withColumn("crowd", F.lit(None).cast("long"))
        if components is not None:
            members = components.union(components.select("root", "root").distinct())
            members = members.toDF("set_id", "crowd")
            sizes = (
                self._candidates.join(members, "set_id")
                .groupBy("crowd")
                .agg(total_load.alias("n"))
            )
            large_components = join_lookup(
                members, sizes.where("n >= 1"), ["crowd"], "left_semi"
            )
            sets = self._candidates.join(
                materialize(large_components), "set_id", "left"
            )
            sets = sets.withColumn(
                "label", F.nvl2("crowd", F.xxhash64("crowd"), "label")
            )
        block_counts = sets.groupBy("label").agg(F.ceil(total_load).alias("n_blocks"))
        block_id = F.xxhash64("label", F.pmod(F.xxhash64("set_id"), "n_blocks"))
        return materialize(
            join_lookup(sets, block_counts, ["label"], "inner").withColumn(
                "block", block_id
            )
        )

    def _forest(self, assignments: DataFrame) -> DataFrame:
        config = self._similarity
        schema = "set_id long, root long, partners long"
        tiles = self._tiles(assignments)
        return materialize(
            tiles.applyInArrow(lambda tile: _forest(config, tile), schema)
        )

    def _tiles(self, assignments: DataFrame) -> GroupedData:
        with_text = self._texts.toDF("set_id", "text").join(
            materialize(assignments), "set_id"
        )
        tile_rows = with_text.withColumn("partner", F.explode("partners")).selectExpr(
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block > partner AS is_high",
            "block = partner AS at_home",
            "set_id",
            "copies",
            "bands",
            "lower(text) AS text",
        )
        return tile_rows.groupBy("low", "high")

    def _per_document(self, forest: DataFrame) -> DataFrame:
        roots = connected_components(forest.select("set_id", "root")).toDF(
            "set_id", "root"
        )
        match_counts = forest.groupBy("set_id").agg(F.sum("partners").alias("partners"))
        matched_sets = materialize(match_counts.join(roots, "set_id", "left"))
        members = self.members().join(matched_sets, "set_id", "left")
        all_docs = self._texts.select("doc_id").join(members, "doc_id", "left")
        return all_docs.selectExpr(
            "doc_id",
            "coalesce(root, set_id, doc_id) AS class_id",
            "zeroifnull(copies - 1) + zeroifnull(partners) AS n_links",
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the minimum id of each cluster, with all columns. Rows with a null id are kept."""
    clusters = JaccardJoin(docs, config).classes()
    return exclude_documents(docs, clusters.where("doc_id != class_id"))


def _signatures(
    n: int, banding: Banding, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sets = build_ngram_sets(chunk["text"], n)
        hashes_per_doc = np.split(sets.hashes, lengths_to_offsets(sets.sizes)[1:-1])
        digests = [
            hashlib.blake2b(hashes, digest_size=16).digest()
            for hashes in hashes_per_doc
            if len(hashes)
        ]
        bands = pa.FixedSizeListArray.from_arrays(
            banding.hashes(sets).ravel(), banding.bands
        )
        columns = {
            "doc_id": chunk["doc_id"].filter(sets.sizes > 0),
            "digest": pa.array(digests, pa.binary()),
            "size": sets.sizes[sets.sizes > 0],
            "bands": bands.cast(pa.list_(pa.int64())),
        }
        yield pa.record_batch(columns)


def _find_shared_buckets(sets: DataFrame) -> DataFrame:
    """Return a row per `set_id` and shared `bucket`, labelled with the bucket's minimum set id."""
    entries = sets.select("set_id", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("set_id").alias("label"), F.count("*").alias("n")
    )
    return join_lookup(entries, buckets.where("n > 1").drop("n"), ["bucket"], "inner")


def _propagate_labels(entries: DataFrame) -> DataFrame:
    """Label each set with the minimum set id within two bucket hops.

    This only reduces shuffle volume; it does not affect the result.
    """
    min_label = F.min("label").alias("label")
    one_hop_labels = entries.groupBy("set_id").agg(min_label)
    edges = entries.drop("label")
    bucket_labels = (
        edges.join(one_hop_labels, "set_id").groupBy("bucket").agg(min_label)
    )
    return (
        join_lookup(edges, bucket_labels, ["bucket"], "inner")
        .groupBy("set_id")
        .agg(min_label)
    )


def _assign_partner_blocks(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add `partners`, the blocks that share a bucket with each set.

    Blocks dedicated to the set's own component (`crowd`) are excluded.
    """
    block_entries = entries.join(blocks.select("set_id", "block", "crowd"), "set_id")
    block_entries = block_entries.withColumn("side", F.struct("bucket", "crowd"))
    bucket_blocks = materialize(
        block_entries.select("bucket", "side", "block").distinct()
    )
    probe_keys = bucket_blocks.selectExpr("bucket", "side AS asking").distinct()
    candidate_blocks = join_lookup(bucket_blocks, probe_keys, ["bucket"], "inner")
    candidate_blocks = candidate_blocks.where(
        "(asking.crowd = side.crowd) IS NOT TRUE"
    ).select("asking", "block")
    set_block_pairs = block_entries.join(
        candidate_blocks.toDF("side", "partner"), "side"
    )
    partners = set_block_pairs.groupBy("set_id").agg(
        F.collect_set("partner").alias("partners")
    )
    return blocks.join(partners, "set_id")


def _assign_first_block_partners(blocks: DataFrame) -> DataFrame:
    """Pair the first block of each label with every block of that label."""
    is_first = F.pmod(F.xxhash64("set_id"), "n_blocks") == 0
    block_indices = F.sequence(
        F.lit(0), F.when(is_first, F.col("n_blocks") - 1).otherwise(0)
    )
    return blocks.withColumn(
        "partners", F.transform(block_indices, lambda n: F.xxhash64("label", n))
    )


def _find_similar_pairs(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    left, right, jaccard = _verify_candidates(config, tile)
    rows, columns = np.nonzero(jaccard)
    left_ids, right_ids = np.sort(
        tile["set_id"].to_numpy()[np.stack([left[rows], right[columns]])], axis=0
    )
    return pa.table(
        {"left_id": left_ids, "right_id": right_ids, "jaccard": jaccard[rows, columns]}
    )


def _forest(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return one row per matched set, with its match count and component root within the tile."""
    tile = tile.sort_by("set_id")
    left, right, jaccard = _verify_candidates(config, tile)
    is_match = jaccard > 0
    directions = (left, right, is_match), (right, left, is_match.T)
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(ids), np.int64)
    for src, dst, adjacency in directions:
        match_counts[src] += adjacency @ copies[dst]

    roots = np.arange(len(ids), dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots, roots = roots, roots[roots]
        for src, dst, adjacency in directions:
            min_adjacent_roots = np.where(adjacency, roots[dst], len(ids)).min(
                axis=1, initial=len(ids)
            )
            roots[src] = np.minimum(roots[src], min_adjacent_roots)
    return pa.table(
        {"set_id": ids, "root": ids[roots], "partners": match_counts}
    ).filter(match_counts > 0)


def _verify_candidates(
    config: SimilarityConfig, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and their Jaccard similarity matrix.

    Entries are 0 for pairs that share no band or fall below the threshold.
    """
    is_high = tile["is_high"].to_numpy()
    left = np.flatnonzero(~is_high)
    right = left if tile["at_home"][0].as_py() else np.flatnonzero(is_high)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    candidates = np.zeros((len(left), len(right)), bool)
    for left_band, right_band in zip(bands[left].T, bands[right].T.copy(), strict=True):
        candidates |= left_band[:, None] == right_band
    candidates = np.triu(candidates, 1) if right is left else candidates

    texts = tile["text"].combine_chunks()
    set_batches = [
        build_ngram_sets(texts[batch], config.n) for batch in iter_text_slices(texts)
    ]
    sets = NgramSets(*map(np.concatenate, zip(*set_batches, strict=True)))
    jaccard = _intersection_sizes(sets, left, right)
    jaccard /= sets.sizes[left, None] + (sets.sizes[right] - jaccard)
    jaccard *= candidates & (jaccard >= config.threshold)
    return left, right, jaccard


def _intersection_sizes(
    sets: NgramSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of two lists of sets by multiplying incidence matrices.

    Only n-grams that occur in at least two sets are included.
    """
    order = np.argsort(sets.hashes)
    _, counts = runs(sets.hashes[order])
    set_indices = parent_indices(sets.sizes)[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(counts)

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(counts), _NGRAMS_PER_PRODUCT):
        batch_counts = counts[start : start + _NGRAMS_PER_PRODUCT]
        incidence = np.zeros((len(sets.sizes), len(batch_counts)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(batch_counts)]],
            parent_indices(batch_counts),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
