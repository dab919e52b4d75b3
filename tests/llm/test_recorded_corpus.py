"""Test queries on the recorded corpus against reference SQL, or against the source tables if a query has no SQL."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tidegauge.llm import queries
from tidegauge.sources.tables import read_table


@pytest.mark.parametrize(
    "name", ["repeated_passages", "archived_pages", "near_duplicate_components"]
)
def test_query_matches_reference_sql(spark, recorded_tables, name):
    query = getattr(queries, name)
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(query(spark, recorded_tables), recorded_tables, sql)


def test_main_text_matches_article_element(spark, recorded_tables):
    articles = fetch_sql_rows(
        recorded_tables,
        "SELECT page_id, regexp_extract(html, '(?s)<article>.*</article>') FROM pages",
    )
    expected = [
        (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", text)).split()))
        for page_id, text in articles
    ]
    assert_rows_equal(
        queries.main_texts(spark, recorded_tables).select("page_id", "text"), expected
    )


def test_detects_all_verbatim_benchmark_items(spark, recorded_tables):
    verbatim_sql = "SELECT doc_id, item_id::VARCHAR FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    leaks = (
        queries.benchmark_leaks(spark, recorded_tables).filter("contaminated").collect()
    )
    detected_pairs = {
        (row.doc_id, item_id) for row in leaks for item_id in row["items"].split(",")
    }
    assert set() < set(fetch_sql_rows(recorded_tables, verbatim_sql)) <= detected_pairs


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, recorded_tables, query, table, is_right
):
    evaluation_df = (
        query(spark, recorded_tables)
        .filter("held_out")
        .join(read_table(spark, recorded_tables, table), "doc_id")
    )
    assert evaluation_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= 0.98
