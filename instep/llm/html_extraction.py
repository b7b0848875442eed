"""Extract the main text of web pages with a recurrent block labeller.

Each page is a sequence of text blocks. A block's feature vector encodes the tags and class tokens
on its DOM path, a hashed bag of words, and a few size and position features. A bidirectional LSTM
reads the whole sequence and labels each block as article or boilerplate (based on Leonhardt et
al., 2020).

The network has a fixed size and is trained on a bounded sample. Inference then runs within each
partition, without a shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.llm.arrays import lengths_to_offsets, parent_indices, iter_batch_slices
from instep.llm.bilstm import BiLstm
from instep.llm.corpus import deterministic_uniform
from instep.llm.html_blocks import Page, read_page
from instep.llm.html_training import generate_synthetic_page, self_labelled
from instep.llm.texts import decoded, split_words, iter_text_slices

_MAX_MARKERS = 256
_MIN_PAGES_PER_MARKER = 4
_WORD_BUCKETS = 64
_NUM_SHAPE_FEATURES = 16
_MAX_DISTANCE = 4
_BLOCKS_PER_BATCH = 8192
_MAX_SAMPLED_PAGE_BYTES = 256 << 10
# Fallback text for when the sampled pages contain no prose.
_FILLER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor. "
    * 12
)


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and its vocabulary, `marks`, which maps path markers to feature indices."""

    marks: dict[str, int]
    network: BiLstm

    def main_text(self, html: Column) -> Column:
        """Join a page's article blocks with newlines. Null HTML or no article yields empty text."""

        def extract_batch(pages: pa.Array) -> pa.Array:
            results = (
                self.extract(list(map(decoded, pages[batch])))
                for batch in iter_text_slices(pages)
            )
            return pa.array(list(chain.from_iterable(results)), pa.string())

        return F.arrow_udf(extract_batch, "string")(html)

    def extract(self, html_pages: Sequence[str]) -> list[str]:
        pages = list(map(read_page, html_pages))
        lengths = np.array([len(page.texts) for page in pages])
        texts = []
        for batch in iter_batch_slices(lengths, _BLOCKS_PER_BATCH):
            probs = self.network.probabilities(
                _vectors(pages[batch], self.marks), lengths[batch]
            )
            labels = np.split(probs > 0.5, lengths_to_offsets(lengths[batch])[1:-1])
            texts += (
                "\n".join(compress(p.texts, mask))
                for p, mask in zip(pages[batch], labels)
            )
        return texts


def fit_block_labeller(
    pages: DataFrame, sample_pages: int = 128, layouts: int = 2500, updates: int = 1000
) -> BlockLabeller:
    """Train a labeller on sampled pages and on `layouts` synthetic pages built from their text.

    The sample contains at most `sample_pages` pages of up to 256 kB each.
    """
    fraction = 2 * sample_pages / max(1, pages.count())
    small_pages = pages.select("html").where(
        F.octet_length("html") <= _MAX_SAMPLED_PAGE_BYTES
    )
    sample = (
        small_pages.where(deterministic_uniform("html") < fraction)
        .distinct()
        .orderBy(deterministic_uniform("html"))
    )
    parsed_pages = [
        read_page(decoded(html))
        for html in sample.limit(sample_pages).toArrow()["html"]
    ]

    prose = [
        text for page in parsed_pages for text in page.texts if len(text) > 60
    ] or [_FILLER_TEXT]
    synthetic_examples = (
        generate_synthetic_page(prose, seed) for seed in range(layouts)
    )
    examples = [*filter(None, map(self_labelled, parsed_pages)), *synthetic_examples]
    doc_freq = Counter(
        marker for page, _ in examples for marker in sorted(set(chain(*page.marks)))
    )
    top_markers = (
        marker
        for marker, n in doc_freq.most_common(_MAX_MARKERS)
        if n >= _MIN_PAGES_PER_MARKER
    )
    vocabulary = {marker: index for index, marker in enumerate(top_markers)}

    sequences = [
        (_vectors([page], vocabulary), labels)
        for page, labels in examples
        if page.texts
    ]
    network = BiLstm.untrained(
        _MAX_MARKERS + _WORD_BUCKETS + _NUM_SHAPE_FEATURES, width=32, hidden=16
    )
    return BlockLabeller(vocabulary, network.trained(sequences, updates))


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Replace the `html` column with the extracted article in `text`, overwriting it if present.

    Rows are processed independently, so duplicate rows and nulls in other columns are preserved.
    A null or empty page yields empty text, and an empty table no rows. Pages are never truncated.
    """
    return pages.withColumn("text", labeller.main_text(F.col("html"))).drop("html")


def _vectors(pages: Sequence[Page], vocabulary: dict[str, int]) -> np.ndarray:
    """Build the feature matrix for the given pages, with one row per text block."""
    paths = b"".join(
        chain.from_iterable(_encode_path_bitmasks(page, vocabulary) for page in pages)
    )
    paths = np.unpackbits(np.frombuffer(paths, np.uint8), bitorder="little").reshape(
        -1, _MAX_MARKERS
    )
    shape_features = np.array(
        [row for page in pages for row in _compute_shape_features(page)]
    ).reshape(-1, _NUM_SHAPE_FEATURES)

    words = split_words(
        pa.array([text for page in pages for text in page.texts], pa.string())
    )
    flat_indices = parent_indices(words.counts) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).view(np.int64)
    bag_of_words = np.bincount(
        flat_indices, minlength=len(paths) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    return np.concatenate(
        [paths, bag_of_words / (words.counts[:, None] + 4), shape_features],
        1,
        dtype=np.float32,
    )


def _encode_path_bitmasks(page: Page, vocabulary: dict[str, int]) -> list[bytes]:
    """Encode each block's DOM path as a bitmask of the known markers on it.

    Page-wide wrappers are skipped, whatever their markers, as they cannot distinguish blocks.
    """
    wrappers = set()
    if len(page.boxes) > 3:
        common_ancestors = set(_get_ancestors(page, page.boxes[0])) & set(
            _get_ancestors(page, page.boxes[-1])
        )
        wrappers = {e for e in common_ancestors if page.marks[e][0] in ("div", "form")}
    bitmasks = [0]
    for element, markers in enumerate(page.marks[1:], 1):
        bitmask = bitmasks[page.parents[element]]
        if element not in wrappers and markers[0] not in ("html", "body"):
            for marker in markers:
                bitmask |= 1 << vocabulary[marker] if marker in vocabulary else 0
        bitmasks.append(bitmask)
    return [
        bitmasks[enclosing].to_bytes(_MAX_MARKERS // 8, "little")
        for enclosing in page.holders
    ]


def _get_ancestors(page: Page, element: int) -> list[int]:
    ancestors = [element]
    while ancestors[-1]:
        ancestors.append(page.parents[ancestors[-1]])
    return ancestors


def _steps(parents: list[int], source: int, target: int) -> tuple[float, float]:
    """Return the up and down tree distances between two elements, capped and scaled to [0, 1]."""
    up = down = 0
    while source != target and up + down < 4 * _MAX_DISTANCE:
        if source > target:
            source, up = parents[source], up + 1
        else:
            target, down = parents[target], down + 1
    return (
        min(up, _MAX_DISTANCE) / _MAX_DISTANCE,
        min(down, _MAX_DISTANCE) / _MAX_DISTANCE,
    )


def _compute_shape_features(page: Page) -> list[tuple[float, ...]]:
    """Compute size, context and tree distance features for each block.

    Distances are measured from the previous block, the headline, and the element with the most
    non-link text.
    """
    parents, containers = page.parents, page.boxes
    prose_chars, total_chars, local_prose_chars = (
        [0.0] * len(parents) for _ in range(3)
    )
    for text, container, link_density in zip(
        page.texts, containers, page.link_shares, strict=True
    ):
        total_chars[container] += len(text)
        prose_chars[container] += len(text) * (1 - link_density)
        local_prose_chars[
            parents[container] if page.marks[container][0] == "p" else container
        ] += len(text) * (1 - link_density)
    for element in range(len(parents) - 1, 0, -1):
        prose_chars[parents[element]] += prose_chars[element]
        total_chars[parents[element]] += total_chars[element]

    title_mask = [
        2 * len(text) > len(page.title) and text in page.title for text in page.texts
    ]
    headings = (
        container
        for container in reversed(containers)
        if page.marks[container][0] == "h1"
    )
    densest = local_prose_chars.index(max(local_prose_chars))
    headline = next(chain(compress(containers, title_mask), headings), densest)
    blocks = zip(page.texts, containers, [0, *containers], page.link_shares, title_mask)
    return [
        (
            len(text).bit_length() / 8,
            min(len(text) / 200, 1),
            text.endswith((".", "!", "?")),
            link_density,
            is_title,
            prose_chars[container] / (prose_chars[0] + 1),
            prose_chars[parents[container]] / (prose_chars[0] + 1),
            prose_chars[parents[container]] / (total_chars[parents[container]] + 1),
            densest in (container, parents[container]),
            parents[container] == parents[headline],
            *_steps(parents, prev_container, container),
            *_steps(parents, densest, container),
            *_steps(parents, headline, container),
        )
        for text, container, prev_container, link_density, is_title in blocks
    ]
