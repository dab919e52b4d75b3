"""Tests that estimates and forecasts stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_sql_rows
from tests.helpers import at, frame
from tidegauge.functions.windows import Windows
from tidegauge.operators.forecast import forecast_volumes
from tidegauge.operators.sketches import heavy_hitters
from tidegauge.queries import estimates, sql, topic_jobs, trends, windows


def pair_rows_by_key(result_df, expected_rows, key_length):
    """Assert that the keys match and are unique in the result, then return (actual, expected) values per key."""
    rows = collect_sorted_rows(result_df)
    actual, expected = (
        {row[:key_length]: row[key_length:] for row in side}
        for side in (rows, expected_rows)
    )
    assert actual.keys() == expected.keys() and len(actual) == len(rows)
    return [(actual[key], expected[key]) for key in expected]


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= rel_tol * exact + 3 and (estimate == 0) == (
        exact == 0
    )


def test_approx_distinct_accuracy_reports_exact_counts_and_bounded_estimates(
    spark, tables
):
    exact_sql = f"""SELECT window_start, window_end, country, count(DISTINCT id), count(DISTINCT quantity),
                       count(DISTINCT amount) FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL"""
    for actual, expected in pair_rows_by_key(
        estimates.approx_distinct_accuracy(spark, tables),
        fetch_sql_rows(tables, exact_sql),
        3,
    ):
        assert actual[::2] == expected
        assert all(
            is_within_tolerance(estimate, count, 0.25)
            for estimate, count in zip(actual[1::2], expected)
        )


def test_sketch_rollup_deduplicates_across_periods_and_countries(spark, tables):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', window_start, count(id), count(DISTINCT id), count(DISTINCT account_id)
            FROM {sql.windowed(sql.TRANSACTIONS, minutes, minutes)} GROUP BY window_start"""
        for grain, minutes in {"day": 1440, "week": 10080}.items()
    )
    for actual, expected in pair_rows_by_key(
        estimates.approx_distinct_rollup(spark, tables),
        fetch_sql_rows(tables, exact_sql),
        2,
    ):
        assert actual[0] == expected[0]
        assert is_within_tolerance(actual[1], expected[1], 0.1) and is_within_tolerance(
            actual[2], expected[2], 0.1
        )


def test_streaming_percentiles_are_input_values_within_rank_tolerance(spark, tables):
    exact_sql = f"""SELECT window_start, window_end, country,
                       coalesce(list(amount ORDER BY amount) FILTER (isfinite(amount)), [])
                FROM {sql.WINDOWED_TRANSACTIONS} WHERE {sql.is_closed(sql.TRANSACTIONS)} GROUP BY ALL"""
    for actual, (amounts,) in pair_rows_by_key(
        estimates.approx_percentiles_stream(spark, tables),
        fetch_sql_rows(tables, exact_sql),
        3,
    ):
        count, *percentiles, approx_distinct = actual
        assert count == len(amounts) and is_within_tolerance(
            approx_distinct, len(set(amounts)), 0.25
        )
        assert amounts or percentiles == [None] * 3
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles if amounts else ()):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 1 + count / 100
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_accounts_and_exclude_rare_ones(spark, tables):
    exact_sql = f"""SELECT window_start, account_id, count(*), (sum(count(*)) OVER (PARTITION BY window_start))::BIGINT
                FROM {sql.DAILY_TRANSACTIONS} WHERE account_id IS NOT NULL GROUP BY window_start, account_id"""
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_heavy_hitter_accounts(spark, tables)
        )
    }
    for day, account, exact_count, daily_total in fetch_sql_rows(tables, exact_sql):
        if (day, account) in reported:
            estimate, total = reported.pop((day, account))
            assert (
                total == daily_total
                and exact_count >= 0.01 * daily_total
                and abs(estimate - exact_count) <= 0.01 * daily_total
            )
        else:
            assert exact_count < 0.02 * daily_total
    assert not reported


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    accounts_df = spark.range(300_000, numPartitions=6).selectExpr(
        "CASE WHEN id < 100000 THEN -1 WHEN id % 100 < 3 THEN -2 WHEN id % 100 = 3 THEN -3 ELSE id END AS account"
    )
    actual = {
        row.account: row.approx_rows
        for row in heavy_hitters(accounts_df, [], "account", 0.02, 0.01).collect()
    }
    assert actual == pytest.approx({-1: 100_000, -2: 6000}, abs=3000)


@pytest.mark.parametrize(
    ("job", "counted_messages"),
    [
        pytest.param(
            topic_jobs.profile_job, sql.windowed(sql.MESSAGES), id="in one go"
        ),
        pytest.param(
            topic_jobs.profile_job_restart,
            sql.windowed_excluding_late(sql.MESSAGES),
            id="restarted",
        ),
        pytest.param(
            topic_jobs.live_job_rehearsal,
            sql.windowed_excluding_late(sql.MESSAGES),
            id="left running",
        ),
    ],
)
def test_standard_job_returns_exact_counts_and_bounded_estimates(
    spark, tables, job, counted_messages
):
    exact_sql = f"""SELECT window_start, window_end, country, count(id), count(DISTINCT id), count(DISTINCT quantity)
                FROM {counted_messages} WHERE {sql.is_closed(sql.MESSAGES)} GROUP BY ALL"""
    for actual, expected in pair_rows_by_key(
        job(spark, tables), fetch_sql_rows(tables, exact_sql), 3
    ):
        assert actual[0] == expected[0]
        assert all(
            is_within_tolerance(estimate, count, 0.25)
            for estimate, count in zip(actual[1:], expected[1:])
        )


def test_standard_job_backfills_all_windows(spark, tables):
    exact_rows = fetch_sql_rows(tables, windows.TRANSACTION_PROFILE_SQL)
    for actual, expected in pair_rows_by_key(
        topic_jobs.standard_backfill(spark, tables), exact_rows, 3
    ):
        assert actual[0] == expected[0]
        assert is_within_tolerance(
            actual[1], expected[1], 0.25
        ) and is_within_tolerance(actual[2], expected[2], 0.25)


def test_forecast_holdout_error_is_within_tolerance_of_baseline(spark, tables):
    exact_sql = f"""
        WITH placed AS (SELECT country, first_day, floor((epoch(time_field) - epoch(first_day)) / 14400) AS place
                        FROM (SELECT *, max(time_field) OVER ()::DATE - 2 AS first_day FROM {sql.TRANSACTIONS}))
        SELECT first_day + INTERVAL (4 * slot) HOUR, country, count(*) FILTER (place = slot),
               count(*) FILTER (place < 0 AND (place - slot) % 6 = 0) / 14
        FROM (SELECT *, unnest(range(12)) AS slot FROM placed WHERE place BETWEEN -84 AND 11)
        GROUP BY first_day, slot, country HAVING min(place) < 0"""
    rows = collect_sorted_rows(trends.volume_forecast(spark, tables))
    assert_rows_equal([row[:4] for row in rows], fetch_sql_rows(tables, exact_sql))
    model_error = sum((predicted - actual) ** 2 for _, _, actual, _, predicted in rows)
    baseline_error = sum((baseline - actual) ** 2 for _, _, actual, baseline, _ in rows)
    assert model_error <= 1.1 * baseline_error and all(row[4] >= 0 for row in rows)


def test_forecast_predicts_stable_seasonality_exactly_without_data_leakage(spark):
    def get_predictions(test_day_rows):
        rows = [
            (at(24 * day + hour), name)
            for day in range(4)
            for hour, name in [(1, "early")] * 3 + [(13, "late")]
        ]
        rows += [(at(hour), "erratic") for hour in (1, 2, 3, 37)] + [
            (at(97), "erratic")
        ] * test_day_rows
        events_df = frame(
            spark, "time timestamp, name string", [*rows, (at(121), "new")]
        )
        forecast_df = forecast_volumes(
            events_df,
            "time",
            Windows.of("12 hours"),
            ["name"],
            training_days=4,
            test_days=1,
        )
        return collect_sorted_rows(
            forecast_df.select("name", "window_start", "expected_rows")
        )

    predictions = get_predictions(test_day_rows=0)
    expected = [
        ("early", at(96), 3.0),
        ("early", at(108), 0.0),
        ("late", at(96), 0.0),
        ("late", at(108), 1.0),
    ]
    assert_rows_equal([row for row in predictions if row[0] != "erratic"], expected)
    assert get_predictions(test_day_rows=50) == predictions
