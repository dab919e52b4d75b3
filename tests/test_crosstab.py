from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_sql_rows
from tests.helpers import frame
from tidegauge.operators.crosstab import (
    compute_association,
    crosstab_cells,
    crosstab_wide,
)
from tidegauge.queries.crosstabs import (
    CHANNEL_CELLS_SQL,
    channel_crosstab,
    crosstab_stream,
)


def test_wide_crosstab_matches_builtin_crosstab(spark):
    pairs_df = frame(
        spark,
        "p string, q string",
        [("a", "x"), ("a", None), (None, "x"), ("b", "y.z"), ("b", "q`r")],
    )
    wide_df = crosstab_wide(pairs_df, "p", "q")
    builtin_df = pairs_df.crosstab("p", "q")
    assert wide_df.columns == builtin_df.columns == ["p_q", "null", "qr", "x", "y.z"]
    assert_rows_equal(wide_df, collect_sorted_rows(builtin_df))


def test_labels_that_differ_only_by_case_get_distinct_columns(spark, tmp_path):
    pairs_df = frame(
        spark,
        "p int, q string",
        [(1, "web"), (1, "web"), (1, "Web"), (2, "web_2"), (2, "p_q")],
    )
    wide_df = crosstab_wide(pairs_df, "p", "q")
    assert wide_df.columns == ["p_q", "Web", "p_q_2", "web_3", "web_2"]
    wide_df.write.parquet(str(tmp_path / "wide"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "wide")),
        [("1", 1, 0, 2, 0), ("2", 0, 1, 0, 1)],
    )


def test_wide_and_long_formats_have_same_cells(spark, tables):
    cells = fetch_sql_rows(tables, CHANNEL_CELLS_SQL)
    labels = sorted({label for _, label, _ in cells})
    wide_rows = collect_sorted_rows(channel_crosstab(spark, tables))
    assert_rows_equal(
        [
            (row_label, *cell)
            for row_label, *counts in wide_rows
            for cell in zip(labels, counts, strict=True)
        ],
        cells,
    )


def test_pivoted_streaming_counts_match_batch_crosstab(spark, awkward_tables):
    streamed_df = crosstab_wide(
        crosstab_stream(spark, awkward_tables),
        "country",
        "channel",
        weight="pair_count",
    )
    batch_df = channel_crosstab(spark, awkward_tables)
    assert streamed_df.columns == batch_df.columns
    assert_rows_equal(streamed_df, collect_sorted_rows(batch_df))


def test_long_format_supports_cardinality_above_max_columns(spark):
    pairs_df = spark.range(2500).selectExpr("id % 3 AS p", "id AS q")
    with pytest.raises(ValueError, match="more than 2000"):
        crosstab_wide(pairs_df, "p", "q", max_columns=2000)
    cells_df = crosstab_cells(pairs_df, "p", "q")
    totals_df = cells_df.agg(
        F.count("*"), F.count_distinct("p_q", "column_label"), F.sum("pair_count")
    )
    assert_rows_equal(totals_df, [(7500, 7500, 2500)])


def test_wide_crosstab_has_no_column_limit_by_default(spark):
    wide_df = crosstab_wide(
        spark.range(10_050).selectExpr("id % 2 AS p", "id AS q"), "p", "q"
    )
    assert len(wide_df.columns) == 10_051
    assert_rows_equal(
        wide_df.select("p_q", "10048", "9999"), [("0", 1, 0), ("1", 0, 1)]
    )


def test_association_ranges_from_independence_to_full_dependence(spark):
    rows = [("independent", p, q) for p in "aab" for q in "xyy"]
    rows += (
        [("dependent", p, p) for p in "aabc"]
        + [("one column", p, "x") for p in "ab"]
        + [("nulls", None, "x")]
    )
    assert_rows_equal(
        compute_association(
            frame(spark, "name string, p string, q string", rows), ["name"], "p", "q"
        ),
        [
            ("independent", 9, 2, 2, 0.0, 0.0),
            ("dependent", 4, 3, 3, 8.0, 1.0),
            ("one column", 2, 2, 1, 0.0, None),
        ],
    )
