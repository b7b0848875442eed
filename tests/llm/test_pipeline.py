"""End-to-end pipeline tests on a corpus with injected bad documents."""

import pytest

import corpus_pipeline
from instep.llm.corpus import materialize
from tests.llm.prose import generate_text, add_conflicting_columns
from tests.support import count_rows, frame, records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = generate_text(1000, 30)
CLEAN_DOCS = [(n, generate_text(n, 80), "en", f"site{n % 3}", None) for n in range(60)]
EDGE_CASE_DOCS = [
    (None, generate_text(70, 80), None, None, None),
    (71, generate_text(71, 100_000), "en", None, 1),
]
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (100, None),
        (101, "404"),
        (102, generate_text(0, 99, ["αβ", "γδ", "εζ", "ηθ"])),
    ],
    "exact_dedup": [
        (103, generate_text(0, 80)),
        (104, generate_text(1, 80).replace(" ", "\n ")),
    ],
    "near_dedup": [(105, generate_text(2, 78)), (106, generate_text(2, 82))],
    "decontamination": [(107, f"{generate_text(107, 80)} {LEAKED_TEXT}")],
}


@pytest.fixture
def tables(spark, tmp_path):
    benchmark = frame(spark, "item_id long, text string", [(1, LEAKED_TEXT)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_exactly_its_injected_bad_documents(spark, tables):
    bad_rows = [
        (*row, None, "site0", 0) for rows in BAD_DOCS_BY_STAGE.values() for row in rows
    ]
    docs = frame(
        spark, DOCUMENT_SCHEMA, CLEAN_DOCS + EDGE_CASE_DOCS + bad_rows + CLEAN_DOCS[5:6]
    )
    docs = add_conflicting_columns(
        docs, "score", "digest", "class_id", "found", "topic", "cell"
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES

    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, tables))
        duplicate_rows = [CLEAN_DOCS[5][:2]] if name == "exact_dedup" else []
        assert filtered_df.columns == docs.columns and not count_rows(
            filtered_df
        ) - count_rows(docs)
        assert (
            sorted(row[:2] for row in count_rows(docs) - count_rows(filtered_df))
            == duplicate_rows + BAD_DOCS_BY_STAGE[name]
        )
        docs = filtered_df

    mixed_df = mix_stage(spark, docs, tables)
    assert mixed_df.columns[: len(docs.columns)] == docs.columns
    assert {row["topic"] for row in records(mixed_df)} == {"mine"}


def test_pipeline_handles_empty_input(spark, tables):
    frame(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tables}/documents.parquet")

    assert corpus_pipeline.run(spark, tables).count() == 0
