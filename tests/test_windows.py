from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.helpers import at, frame
from tests.odd_tables import EPOCH, NAN
from tidegauge import Pivot, Profile, apply_profile
from tidegauge.functions.windows import Windows, parse_duration_micros
from tidegauge.operators.duplicates import count_duplicates
from tidegauge.operators.profile import window_profile
from tidegauge.operators.slices import sliced_profile
from tidegauge.plans.metrics import parse_metrics, uses_distinct

WINDOW_SPECS = [
    ("1 hour", "1 hour"),
    ("3 hours", "1 hour"),
    ("5 hours", "2 hours"),
    ("64 hours", "1 hour"),
    ("7 days", "1 hour"),
]


@pytest.fixture(scope="module")
def scattered():
    """Generate events before and after the epoch, many of them on or just before a window boundary."""
    rng = random.Random(1)
    times = [
        EPOCH
        + timedelta(hours=rng.randrange(-150, 150), microseconds=rng.choice([-1, 0]))
        for _ in range(800)
    ]
    return [
        (
            time if rng.random() < 0.9 else None,
            rng.choice([None, "a", "a", "a", "b"]),
            rng.choice([None, "", *map(str, range(12))]),
            rng.choice([None, 0.0, -0.0, 1.5, -2.25, 8.0] * 30 + [NAN]),
        )
        for time in times
    ]


@pytest.mark.parametrize(
    ("text", "seconds"),
    [
        ("30 minutes", 1800),
        ("1 Week", 604800),
        ("interval 1 hour 30 minutes", 5400),
        (" 1.5 seconds ", 1.5),
    ],
)
def test_parses_durations(text, seconds):
    assert parse_duration_micros(text) == seconds * 1_000_000


def test_supports_windows_spanning_centuries(spark):
    events = frame(spark, "time timestamp", [(at(0),), (EPOCH,)])
    result = apply_profile(
        events, Profile("time", "10000 weeks", aggregations=["count(*) AS n"])
    )
    assert_rows_equal(result, [(EPOCH, EPOCH + timedelta(weeks=10_000), 2)])


@pytest.mark.parametrize(
    "text", ["1 month", "2 years", "1 month 1 day", "soon", "", "12", "-1 hour", None]
)
def test_rejects_invalid_or_variable_length_durations(text):
    with pytest.raises(ValueError):
        parse_duration_micros(text)


@pytest.mark.parametrize(("duration", "slide"), WINDOW_SPECS)
def test_sliced_profile_matches_window_profile(spark, scattered, duration, slide):
    events = frame(
        spark, "time timestamp, kind string, id string, amount double", scattered
    )
    aggregations = [
        "count(*)",
        "count(id)",
        "count(DISTINCT id)",
        "count(DISTINCT amount)",
        "count(DISTINCT kind)",
    ]
    aggregations += ["sum(amount)", "avg(amount)", "min(amount)", "max(id)"]
    aggregations += [
        "stddev(amount)",
        "stddev_pop(amount)",
        "variance(amount)",
        "var_pop(length(id))",
    ]
    windows = Windows.of(duration, slide)
    expected_df = window_profile(
        events, "time", windows, ["kind"], [F.expr(expr) for expr in aggregations]
    )
    sliced_df = sliced_profile(
        events,
        "time",
        windows,
        ["kind"],
        dict(zip(aggregations, parse_metrics(aggregations))),
    )
    assert_rows_equal(sliced_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize(("duration", "slide"), WINDOW_SPECS[:4])
def test_duplicate_counts_match_python_reference(spark, scattered, duration, slide):
    windows = Windows.of(duration, slide)
    length = timedelta(microseconds=windows.duration)
    step = timedelta(microseconds=windows.slide)
    id_counts = defaultdict(Counter)
    for time, kind, event_id, _ in scattered:
        for start in (
            EPOCH + step * window_number for window_number in range(-220, 160)
        ):
            if time and start <= time < start + length:
                id_counts[start, start + length, kind].update(
                    [] if event_id is None else [event_id]
                )
    expected = [
        (
            *key,
            n.total(),
            len(n),
            n.total() - len(n),
            sum(c > 1 for c in n.values()),
            max(n.values(), default=0),
        )
        for key, n in id_counts.items()
    ]
    events = frame(
        spark, "time timestamp, kind string, id string, amount double", scattered
    )
    assert_rows_equal(
        count_duplicates(events, "time", windows, ["kind"], "id"), expected
    )


@pytest.mark.parametrize(
    "text",
    [
        "count(a) + 1",
        "sum(a) / count(b)",
        "count(DISTINCT a, b)",
        "count(DISTINCT *)",
        "sum(DISTINCT a)",
        "median(a)",
    ]
    + [
        "count(a) FILTER (WHERE b)",
        "max(a) - min(f(a, b))",
        "count(a, b)",
        "count(a.*)",
        "max(')') || min('(')",
    ],
)
def test_parse_metrics_returns_none_for_unsupported_aggregates(text):
    assert parse_metrics(["count(*) AS n", text]) is None


def test_high_overlap_uses_slicing_with_conditions_expressions_and_pivots(
    spark, scattered
):
    events = frame(
        spark, "time timestamp, kind string, id string, amount double", scattered
    )
    aggregations = [
        "count_if(amount < 0 OR id = '),') AS a",
        "sum(abs(amount) * 2) AS b",
        "avg(length(id)) AS `c.d`",
    ]
    aggregations += [
        "max(coalesce(id, 'x')) AS e",
        "count(DISTINCT(upper(id))) AS f",
        "sum(decimal(length(id))) AS g",
    ]
    pivot = Pivot("id", ["1"], "max", "amount", others="rest")
    sliced_df = apply_profile(
        events, Profile("time", "7 days", "1 hour", ["kind"], [], aggregations, pivot)
    )
    aggregations += [
        "max(if(id = '1', amount, NULL)) AS `1`",
        "max(if(id <=> '1', NULL, amount)) AS rest",
    ]
    expected_df = window_profile(
        events,
        "time",
        Windows.of("7 days", "1 hour"),
        ["kind"],
        list(map(F.expr, aggregations)),
    )
    assert (
        "_mask" in sliced_df._jdf.queryExecution().optimizedPlan().toString()
        and sliced_df.dtypes == expected_df.dtypes
    )
    assert_rows_equal(sliced_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize(
    ("aggregations", "is_sliced"),
    [
        (
            [
                "max(amount) - min(amount) AS amount",
                "try_divide(count_if(amount < 0), count(amount)) AS `a.b`",
            ],
            True,
        ),
        (
            [
                "count(id)-count(DISTINCT id) copies",
                "if(count(amount) > 1, stddev(amount), -1)",
            ],
            True,
        ),
        (
            [
                "concat('sum(', max(id || ')'), ')') AS a",
                "cast(sum(decimal(length(id))) / count(*) AS string)",
            ],
            True,
        ),
        (["CASE WHEN count(*) > 9 THEN array(min(amount), max(amount))END AS a"], True),
        (["count(*) + median(length(id)) AS a"], False),
        (["count(*) + approx_count_distinct(1) AS a"], False),
        (["count(*) FILTER (WHERE false) + 1 AS a"], False),
        (["avg(decimal(length(id))) + 1 AS a"], False),
    ],
)
def test_compound_expressions_use_slicing_only_with_mergeable_aggregates(
    spark, scattered, aggregations, is_sliced
):
    events = frame(
        spark, "time timestamp, kind string, id string, amount double", scattered
    )
    pivot = Pivot("id", ["1"], "max", "amount")
    result = apply_profile(
        events, Profile("time", "7 days", "1 hour", ["kind"], [], aggregations, pivot)
    )
    agg_exprs = list(
        map(F.expr, [*aggregations, "max(if(id = '1', amount, NULL)) AS `1`"])
    )
    expected_df = window_profile(
        events, "time", Windows.of("7 days", "1 hour"), ["kind"], agg_exprs
    )
    assert (
        "_mask" in result._jdf.queryExecution().optimizedPlan().toString()
    ) == is_sliced
    assert result.dtypes == expected_df.dtypes
    assert_rows_equal(result, collect_sorted_rows(expected_df))


@pytest.mark.parametrize("noise", [1, 0])
def test_sliced_stddev_is_numerically_stable_for_large_values(spark, noise):
    rng = random.Random(0)
    rows = [
        (at(rng.randrange(6)), 1e9 + 0.1 + noise * rng.random()) for _ in range(300)
    ]
    profile = Profile(
        "time", "6 hours", "1 hour", aggregations=["stddev(level) AS spread"]
    )
    result = apply_profile(frame(spark, "time timestamp, level double", rows), profile)
    stddev = result.filter(result.window_start == at(0)).first().spread
    assert stddev == pytest.approx(
        statistics.stdev(level for _, level in rows), rel=1e-6, abs=0
    )


def test_distinct_keyword_is_detected_only_outside_quotes():
    assert uses_distinct(["sum( Distinct a) AS n"])
    assert not uses_distinct(
        [
            "approx_count_distinct(a)",
            "count_if(a = '(distinct b')",
            "count(distinct_id)",
        ]
    )


def test_profile_column_order_is_window_dimensions_keys_metrics(spark):
    events = frame(
        spark,
        "key int, time timestamp, place struct<city: string>",
        [(1, at(1), {"city": "a"})],
    )
    profile = Profile(
        "TIME",
        "8 hours",
        "4 hours",
        ["place.city"],
        ["key"],
        ["count(DISTINCT Key) AS keys"],
    )
    result = apply_profile(events, profile)
    assert result.columns == ["window_start", "window_end", "city", "key", "keys"]
    assert_rows_equal(result, [(at(-4), at(4), "a", 1, 1), (at(0), at(8), "a", 1, 1)])


def test_high_overlap_preserves_decimal_result_types(spark):
    events = frame(
        spark,
        "time timestamp, price decimal(6,2)",
        [(at(0), Decimal("0.10")), (at(0), Decimal("0.25"))],
    )
    profile = Profile(
        "time",
        "10 hours",
        "1 hour",
        aggregations=["sum(price) AS s", "avg(price) AS a"],
    )
    result = apply_profile(events, profile)
    assert_rows_equal(
        result.select("s", "a").distinct(), [(Decimal("0.35"), Decimal("0.175"))]
    )
    assert result.dtypes[2:] == [("s", "decimal(16,2)"), ("a", "decimal(10,6)")]


def test_pivot_supports_custom_aggregate_and_others_column(spark):
    rows = [(at(0), 1, 5.0), (at(0), 1, 7.0), (at(0), 3, 2.0), (at(0), None, 9.0)]
    pivot = Pivot(
        "size",
        [1, 2],
        function="max",
        measure="amount * 2",
        suffix="_top",
        others="rest",
    )
    events = frame(spark, "time timestamp, size int, amount double", rows)
    result = apply_profile(events, Profile("time", "1 day", pivot=pivot))
    assert result.columns[2:] == ["1_top", "2_top", "rest"]
    assert_rows_equal(result, [(at(0), at(24), 14.0, None, 18.0)])
