"""Resample a corpus to match target token shares across multiple dimensions.

Token counts are aggregated into cells, one per combination of dimension values (e.g. source,
language and topic). Iterative proportional fitting (raking) adjusts the cells' sampling rates until
each dimension matches its target marginals. Each document is then sampled at its cell's rate.
Everything runs in the JVM.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.frames import column
from instep.llm.corpus import (
    materialize,
    text_or_empty,
    deterministic_uniform,
    unique_column_name,
)

_CELLS_PER_TASK = 1_000_000
_ITERATIONS_PER_PASS = 5
# Cap the scale factor, which would otherwise grow without bound for an infeasible target.
_MAX_SCALE_FACTOR = 1e30


@dataclass(frozen=True)
class FixedShares:
    """Explicit token shares for selected values, such as `{"en": 0.5}`.

    Unlisted values, including null, split the remainder in their current proportions. A listed
    value with no tokens is ignored, and the remaining shares are normalised to sum to one.
    """

    shares: Mapping[str, float]

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must not be negative or add up to more than 1")

    def weights(self, token_counts: DataFrame) -> DataFrame:
        fixed_share = F.lit(None).cast("double")
        if self.shares:
            map_args = (
                F.lit(x)
                for value, share in self.shares.items()
                for x in (value, share * 1.0)
            )
            fixed_share = F.try_element_at(F.create_map(*map_args), F.col("value"))
        unlisted_tokens = (
            token_counts.where(fixed_share.isNull()).agg(F.sum("tokens")).first()[0]
            or 1
        )
        remaining_share = max(0.0, 1 - sum(self.shares.values()))
        return token_counts.withColumn(
            "weight",
            F.coalesce(
                fixed_share, F.col("tokens") * (remaining_share / unlisted_tokens)
            ),
        )


@dataclass(frozen=True)
class TemperatureShares:
    """Shares proportional to `tokens ** exponent`: 1 keeps the current mix and 0 is uniform."""

    exponent: float

    def weights(self, token_counts: DataFrame) -> DataFrame:
        return token_counts.withColumn("weight", F.pow("tokens", F.lit(self.exponent)))


Targets = Mapping[str, FixedShares | TemperatureShares]


def sample_to_target_mix(
    docs: DataFrame,
    targets: Targets,
    size: float,
    max_rate: float = 1.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample `size` times the corpus's token count, matching the per-column shares in `targets`.

    Returns the sampled rows with all input columns plus `n_tokens`, `sample_rate` and `copy`,
    overwriting any with the same names. If `max_rate` exceeds 1, documents can be upsampled, with
    `copy` as the zero-based copy index. `tokens` defaults to the word count.

    The random draw depends only on the seed, id and text, so duplicate rows are kept or dropped
    together and null ids need no special handling. Null is a separate value in each dimension.
    Null or empty text has no tokens, and cells with no tokens are never sampled. Empty input
    returns no rows.
    """
    token_count = (
        F.regexp_count(text_or_empty(), F.lit(r"\S+")) if tokens is None else tokens
    )
    token_count = F.zeroifnull(token_count).cast("long")
    rates = calibrate_sampling_rates(docs, targets, size, max_rate, token_count)

    cell_col = unique_column_name(docs, "cell")
    rates = rates.select(
        F.col("cell").alias(cell_col), F.col("rate").alias("sample_rate")
    )
    docs_with_rates = (
        docs.drop("sample_rate")
        .join(rates, _build_cell_key(targets) == F.col(cell_col))
        .drop(cell_col)
    )
    n_copies = F.ceil(
        F.col("sample_rate") - deterministic_uniform(F.lit(seed), "doc_id", "text")
    ).cast("int")
    sampled_df = docs_with_rates.where(n_copies > 0).withColumn("n_tokens", token_count)
    return sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(0), n_copies - 1)))


def calibrate_sampling_rates(
    docs: DataFrame,
    targets: Targets,
    size: float,
    max_rate: float,
    tokens: Column,
    tolerance: float = 1e-6,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each `cell` (a struct of the target columns) with its `tokens` and sampling `rate`.

    Raking converges when an iteration reallocates at most a `tolerance` fraction of the tokens.
    Targets that cannot all be met under `max_rate` are approximated as closely as possible, with
    the last target taking precedence.
    """
    if not targets or size <= 0 or max_rate <= 0:
        raise ValueError(
            "mixing needs a target, a positive size and a positive max_rate"
        )
    doc_tokens = docs.select(
        _build_cell_key(targets).alias("cell"), tokens.alias("tokens")
    )
    cell_tokens = doc_tokens.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    nonempty_cells = materialize(cell_tokens.where("tokens > 0"))
    n_cells, total_tokens = nonempty_cells.agg(
        F.count("*"), F.zeroifnull(F.sum("tokens"))
    ).first()

    cells = nonempty_cells.withColumn("factor", F.lit(float(size)))
    dimensions = [F.col("cell").getField(name) for name in targets]
    for index, (dimension, target) in enumerate(
        zip(dimensions, targets.values(), strict=True)
    ):
        target_tokens = _compute_target_tokens(
            nonempty_cells, dimension, target, size * total_tokens
        ).toDF("value", f"goal_{index}")
        cells = cells.join(target_tokens, dimension.eqNullSafe(F.col("value"))).drop(
            "value"
        )
    cells = materialize(cells)

    rate = F.least("factor", F.lit(float(max_rate)))
    for _ in range(math.ceil(max_iterations / _ITERATIONS_PER_PASS)):
        cells = cells.coalesce(n_cells // _CELLS_PER_TASK + 1)
        for _ in range(_ITERATIONS_PER_PASS):
            cells = _run_raking_iteration(
                cells.withColumn("earlier_rate", rate), dimensions, rate
            )
        cells = materialize(cells)
        token_delta = cells.agg(
            F.sum(F.abs(rate - F.col("earlier_rate")) * F.col("tokens"))
        ).first()[0]
        if (token_delta or 0) <= tolerance * total_tokens:
            break
    return cells.select("cell", "tokens", rate.alias("rate"))


def classify_topic_by_keywords(
    text: Column, topics: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a keyword in the text (ignoring ASCII case), or `default`."""

    def contains_any_keyword(keywords: Sequence[str]) -> Column:
        # A lookahead on the first letter rejects most positions faster than a word boundary check.
        initials = re.escape("".join(keyword[0] for keyword in keywords))
        return text.rlike(
            rf"(?i)(?=[{initials}])\b(?:{'|'.join(map(re.escape, keywords))})\b"
        )

    topic_matches = (
        F.when(contains_any_keyword(keywords), topic)
        for topic, keywords in topics.items()
        if keywords
    )
    return F.coalesce(*topic_matches, F.lit(default))


def _build_cell_key(targets: Targets) -> Column:
    return F.struct(*(column(name).cast("string").alias(name) for name in targets))


def _compute_target_tokens(
    cells: DataFrame,
    dimension: Column,
    target: FixedShares | TemperatureShares,
    token_budget: float,
) -> DataFrame:
    """Allocate the token budget across the values of one dimension."""
    token_counts = cells.groupBy(dimension.alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    weights = target.weights(token_counts)
    total_weight = weights.agg(F.sum("weight")).first()[0] or 1.0
    return weights.select("value", F.col("weight") * (token_budget / total_weight))


def _run_raking_iteration(
    cells: DataFrame, dimensions: Sequence[Column], rate: Column
) -> DataFrame:
    """Scale cells to each dimension's targets in turn. Windows run over cells, not documents."""

    def rake_dimension(df: DataFrame, index: int) -> DataFrame:
        expected_tokens = F.sum(rate * F.col("tokens")).over(
            Window.partitionBy(dimensions[index])
        )
        scaled_factor = F.col("factor") * F.zeroifnull(
            F.try_divide(f"goal_{index}", expected_tokens)
        )
        return df.withColumn("factor", F.least(scaled_factor, F.lit(_MAX_SCALE_FACTOR)))

    return reduce(rake_dimension, range(len(dimensions)), cells)
