from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import replace_random_words, junk, prose, write_corpus
from tidegauge.llm import queries
from tidegauge.llm.workspace import workspace
from tidegauge.sources.tables import read_table


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(0)
    passage = prose(rng, 60)
    benchmark_text = prose(rng, 20)
    clean_texts = {doc_id: prose(rng, rng.randint(100, 200)) for doc_id in range(150)}
    unique_parts = {
        doc_id: (prose(rng, 60) + boundary, boundary + prose(rng, 60))
        for doc_id, boundary in ((300, "a"), (301, "e"))
    }
    cases_by_stage = [
        {doc_id: junk(rng, 100) for doc_id in range(150, 200)},
        {200: clean_texts[0], 201: replace_random_words(rng, clean_texts[1], 1)},
        {
            doc_id: f"{prefix} {passage} {suffix}"
            for doc_id, (prefix, suffix) in unique_parts.items()
        }
        | {302: passage},
        {
            400: f"{prose(rng, 50)} {replace_random_words(rng, benchmark_text, 1)} {prose(rng, 50)}"
        },
    ]
    texts = clean_texts | {
        doc_id: text for cases in cases_by_stage for doc_id, text in cases.items()
    }
    tables = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "west", f"source {doc_id % 9}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id in clean_texts)) for doc_id in range(200)],
        benchmark=[(1, benchmark_text)],
    )

    docs_df = read_table(spark, tables, "documents")
    with workspace(spark, "trial") as save:
        for (_, stage), cases in zip(corpus_pipeline.STAGES, cases_by_stage):
            filtered_df = save(stage(spark, docs_df, tables))
            trimmed_texts = {
                doc_id: "".join(unique_parts[doc_id])
                for doc_id in unique_parts.keys() & cases.keys()
            }
            texts = {
                doc_id: text for doc_id, text in texts.items() if doc_id not in cases
            } | trimmed_texts
            assert filtered_df.dtypes == docs_df.dtypes
            assert_rows_equal(
                filtered_df.select("doc_id", "text", "n_chars"),
                [(*row, len(row[1])) for row in texts.items()],
            )
            docs_df = filtered_df
    packed_df = corpus_pipeline.run(spark, tables).filter("bin_id IS NOT NULL")
    assert_rows_equal(
        packed_df.select("doc_id", "n_tokens"),
        [(doc_id, len(text.split())) for doc_id, text in texts.items()],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.main_texts,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.packed_sequences,
        queries.archived_pages,
        queries.license_scan,
        queries.quality_scores,
        queries.embedding_neighbours,
        queries.document_languages,
        queries.near_duplicate_components,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert_rows_equal(query(spark, write_corpus(tmp_path)), [])


def test_cli_writes_documents_and_placements(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:])
    benchmark_text = prose(random.Random(1), 20)
    tables = write_corpus(
        tmp_path,
        documents=[(1, "two words"), (2, benchmark_text)],
        benchmark=[(1, benchmark_text)],
    )
    corpus_pipeline.main([tables, f"{tmp_path}/out"], spark)
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out", "documents").select("doc_id", "text"),
        [(1, "two words")],
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out", "placements").select("doc_id", "n_tokens"),
        [(1, 2)],
    )
