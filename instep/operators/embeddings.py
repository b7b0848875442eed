"""Embed rows into a vector table and keep it in sync with its source table."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.datatypes import quote
from instep.frames import with_columns_evaluated_once
from instep.model import ColumnSpec, Table, TableSpec
from instep.operators.chunking import (
    Chunker,
    FixedSizeChunker,
    chunk_rows,
    concat_text_columns,
)
from instep.operators.search import top

CHUNK_COLUMNS = (
    ColumnSpec("chunk_id", "int32"),
    ColumnSpec("chunk_text"),
    ColumnSpec("embedding", "list<float32>"),
)


@dataclass(frozen=True)
class EmbeddingModel:
    """An embedding function that executors call with batches of up to `request_size` texts.

    `embed` must return one vector per text. `prepare` optionally preprocesses each text in the
    JVM first, for example to tokenize it.
    """

    embed: Callable[[list], Sequence[Sequence[float]]]
    dimensions: int
    request_size: int = 512
    prepare: Callable[[Column], Column] | None = None

    def vector(self, text: Column) -> Column:
        """Embed a string column."""
        text = self.prepare(text) if self.prepare else text
        return F.arrow_udf(lambda texts: self._vectors(texts), "array<float>")(text)

    def vectors(self, texts: Column) -> Column:
        """Embed a column of string arrays. Requests are batched across rows."""

        def embed_lists(lists: pa.ListArray) -> pa.ListArray:
            offsets = lists.offsets.to_numpy()
            return pa.ListArray.from_arrays(
                offsets - offsets[0], self._vectors(lists.flatten())
            )

        texts = F.transform(texts, self.prepare) if self.prepare else texts
        return F.arrow_udf(lambda lists: embed_lists(lists), "array<array<float>>")(
            texts
        )

    def _vectors(self, texts: pa.Array) -> pa.ListArray:
        matrix = np.empty((len(texts), self.dimensions), np.float32)
        for start in range(0, len(texts), self.request_size):
            batch = texts.slice(start, self.request_size).to_pylist()
            embeddings = self.embed(batch)
            if len(embeddings) != len(batch):
                raise ValueError(
                    f"the model gave {len(embeddings)} vectors for {len(batch)} texts"
                )
            if any(len(vector) != self.dimensions for vector in embeddings):
                raise ValueError(
                    f"the model gave a vector without {self.dimensions} components"
                )
            matrix[start : start + len(batch)] = embeddings
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.dimensions
        return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True)
class VectorIndex:
    """Embedding settings for a keyed table: text columns, model, chunker and metadata columns."""

    text_columns: Sequence[str]
    model: EmbeddingModel
    metadata_columns: Sequence[str] = ()
    chunker: Chunker = FixedSizeChunker()
    skip_nulls: bool = True

    def vector_spec(self, spec: TableSpec) -> TableSpec:
        """Return the spec of `<name>_vectors`, which has one row per chunk."""
        passthrough_columns = [
            spec.without_constraints()[name] for name in self._carried(spec)
        ]
        key = [*spec.key, "chunk_id"]
        return TableSpec(
            f"{spec.name}_vectors", [*passthrough_columns, *CHUNK_COLUMNS], key
        )

    def embed(self, table: Table) -> Table:
        """Build the vector table from a source table that has one row per key."""
        text = self._text(table.spec)
        passthrough_columns = self._carried(table.spec)
        chunks_df = chunk_rows(table.rows, text, self.chunker, passthrough_columns)
        embedded_df = chunks_df.withColumn(
            "embedding", self.model.vector(F.col("chunk_text"))
        )
        return Table(self.vector_spec(table.spec), embedded_df)

    def embed_nested(self, table: Table) -> Table:
        """Build `<name>_chunks`, which nests each source row's chunks in a `chunks` array.

        An upsert then replaces a row's chunks atomically. A row whose text became empty still
        records its version, so an older version cannot restore stale chunks.
        """
        texts = F.coalesce(self.chunker.split(self._text(table.spec)), F.array())
        chunks = F.transform(
            F.arrays_zip("_texts", "_vectors"),
            lambda chunk, index: F.struct(
                index.alias("chunk_id"),
                chunk["_texts"].alias("chunk_text"),
                chunk["_vectors"].alias("embedding"),
            ),
        )
        df = (
            with_columns_evaluated_once(table.rows, _texts=texts)
            .withColumn("_vectors", self.model.vectors(F.col("_texts")))
            .select(*map(quote, self._carried(table.spec)), chunks.alias("chunks"))
        )
        name, spec = f"{table.name}_chunks", table.spec
        return Table.of(name, df, key=spec.key, version=spec.version)

    def _text(self, spec: TableSpec) -> Column:
        return concat_text_columns(spec, self.text_columns, self.skip_nulls)

    def _carried(self, spec: TableSpec) -> list[str]:
        if not spec.key:
            raise ValueError(
                f"table {spec.name} needs a key to tie chunks to their rows"
            )
        spec.require(*self.metadata_columns)
        return list(dict.fromkeys([*spec.key, *spec.version, *self.metadata_columns]))


def find_nearest_chunks(
    vectors: Table, model: EmbeddingModel, query: str, limit: int
) -> DataFrame:
    """Return the top `limit` chunks by `similarity`, the dot product with the query embedding."""
    (query_embedding,) = (
        vectors.rows.sparkSession.range(1).select(model.vector(F.lit(query))).first()
    )
    query_vector = F.from_json(F.lit(json.dumps(query_embedding)), "array<double>")
    products = F.zip_with("embedding", query_vector, lambda x, y: x * y)
    similarity = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    scored_df = vectors.rows.withColumn("similarity", similarity).drop("embedding")
    return top(scored_df, [F.desc("similarity"), *map(quote, vectors.spec.key)], limit)
