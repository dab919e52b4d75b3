"""Tests for the trend and field-profile queries using small inputs and hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal
from tests.helpers import at
from tests.odd_tables import EPOCH, NAN, write_tables
from tidegauge.queries import quality, trends


@pytest.fixture
def traffic(tmp_path):
    """Return a factory that writes tables with transactions given as (hour, country, row count) tuples."""

    def write_transactions(*specs):
        rows = [
            {"id": "a", "time_field": at(hours), "country": country}
            for hours, country, count in specs
            for _ in range(count)
        ]
        return write_tables(
            tmp_path, txn_records=[*rows, {"id": "untimed", "country": "A"}]
        )

    return write_transactions


def test_window_change_compares_with_previous_day(spark, traffic):
    changes = trends.window_change(
        spark, traffic((1, None, 4), (25, None, 1), (25, "A", 2))
    )
    assert_rows_equal(
        changes.filter(changes.window_start.isin(at(0), at(24))).drop("window_end"),
        [
            (at(0), None, 4, 0, 4, None),
            (at(24), None, 1, 4, -3, -0.75),
            (at(24), "A", 2, 0, 2, None),
        ],
    )


def test_window_gaps_reports_only_gaps_between_non_empty_windows(spark, traffic):
    tables = traffic(
        (3.9, "A", 1),
        (4, "A", 1),
        (20, "A", 2),
        (9, None, 1),
        (17, None, 1),
        (50, "B", 1),
    )
    assert_rows_equal(
        trends.window_gaps(spark, tables),
        [("A", at(8), at(20), 3), (None, at(12), at(16), 1)],
    )


def test_top_countries_returns_top_five_with_share_of_total(spark, traffic):
    row_counts = {"z": 3, None: 2, "b": 2, "B": 1, "a": 1, "c": 1}
    ranking = trends.top_countries(
        spark, traffic(*((1, country, count) for country, count in row_counts.items()))
    )
    assert_rows_equal(
        ranking.filter(ranking.window_start == at(0)).drop(
            "window_start", "window_end"
        ),
        [
            (1, "z", 3, 0.3),
            (2, "b", 2, 0.2),
            (3, None, 2, 0.2),
            (4, "B", 1, 0.1),
            (5, "a", 1, 0.1),
        ],
    )


def test_volume_anomalies_uses_time_of_day_baseline(spark, traffic):
    tables = traffic(
        (1, "A", 2), (25, "A", 4), (49, "A", 6), (73, "A", 16), (5, "A", 30)
    )
    assert_rows_equal(
        trends.volume_anomalies(spark, tables).drop("country"),
        [
            (at(0), 2, 5.0, 2.0, -1.5, False),
            (at(24), 4, 5.0, 2.0, -0.5, False),
            (at(48), 6, 5.0, 2.0, 0.5, False),
            (at(72), 16, 5.0, 2.0, 5.5, True),
            (at(4), 30, 30.0, 0.0, 0.0, False),
        ],
    )


@pytest.fixture
def four_records(tmp_path):
    columns = ("id", "time_field", "amount", "country", "quantity", "channel")
    rows = [
        ("", at(1), NAN, "Zoë", 5, "web"),
        ("  ", at(2), -0.0, "Zoë", 3, "app"),
        ("null", EPOCH - (at(1) - at(0)), 0.0, " ZOE\u0308", 3, "web"),
        (None, None, 2.5, None, None, "Web"),
    ]
    return write_tables(
        tmp_path,
        txn_records=[
            {"received_at": at(30), **dict(zip(columns, row))} for row in rows
        ],
    )


def test_null_profile_treats_blanks_as_missing_but_not_nan_or_the_string_null(
    spark, four_records
):
    stats_by_field = {
        "id": (1, 2, 0.25),
        "amount": (0, 0, 1.0),
        "channel": (0, 0, 1.0),
        "account_id": (4, 0, 0.0),
    }
    stats_by_field |= dict.fromkeys(["time_field", "country", "quantity"], (1, 0, 0.75))
    expected = [(at(24), field, 4, *stats) for field, stats in stats_by_field.items()]
    assert_rows_equal(quality.null_profile(spark, four_records), expected)


def test_column_profile_reports_cardinality_and_range(spark, four_records):
    assert_rows_equal(
        quality.column_profile(spark, four_records),
        [
            ("id", 1, 3, 3, 1, 0.0, 4.0),
            ("time_field", 1, 3, 3, 1, -1.0, 19723.0),
            ("amount", 0, 4, 3, 2, 0.0, 2.5),
            ("country", 1, 3, 2, 2, 3.0, 5.0),
            ("quantity", 1, 3, 2, 2, 3.0, 5.0),
            ("channel", 0, 4, 3, 2, 3.0, 3.0),
            ("account_id", 4, 0, 0, 0, None, None),
        ],
    )


def test_label_variants_groups_by_normalized_value(spark, four_records):
    assert_rows_equal(
        quality.label_variants(spark, four_records),
        [
            ("country", "Zoë", "ZOË", 2, True),
            ("country", " ZOE\u0308", "ZOË", 1, False),
            ("channel", "web", "WEB", 2, True),
            ("channel", "Web", "WEB", 1, False),
        ],
    )


def test_dominant_values_breaks_ties_by_smallest_value(spark, four_records):
    dominant_df = quality.dominant_values(spark, four_records).drop("window_start")
    assert_rows_equal(
        dominant_df,
        [("Zoë", ["app", "web"], "app", 1, 3), (" ZOE\u0308", ["web"], "web", 1, 3)],
    )


def test_payload_key_profile_counts_top_level_keys_of_valid_objects_by_last_type(
    spark, tmp_path
):
    # The last two payloads are deliberately invalid test data.
    payloads = [
        b'{"id":1,"id":"1","x":{"id":2}}',
        b'{"\\u0069d":"","ID":null}',
        b'[{"id":1}]',
        b'{"id":1}],"x":[1',
    ]
    messages = [
        {"topic": "any", "broker_time": at(5), "msg_value": payload}
        for payload in payloads
    ]
    keys = quality.payload_key_profile(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert_rows_equal(
        keys,
        [
            (at(0), "any", *row)
            for row in [("id", "string", 2), ("x", "object", 1), ("ID", "null", 1)]
        ],
    )


def test_nested_profile_counts_each_basket_once(spark, tmp_path):
    entries = [
        {"sku": "a", "units": 2},
        None,
        {"sku": "A", "units": None},
        {"sku": "a", "units": 3},
    ]
    baskets = [
        {
            "buyer": {"loyal": True},
            "total": Decimal("1.10"),
            "entries": entries,
            "marks": ["gift", "gift"],
        },
        {
            "buyer": None,
            "total": Decimal("-0.20"),
            "entries": entries[:1],
            "marks": ["Gift", None],
        },
        {"buyer": {"device": {"kind": "tv"}}},
    ]
    tables = write_tables(
        tmp_path, basket_records=[{"placed_at": at(1), **basket} for basket in baskets]
    )
    expected = [
        (at(0), None, 2, 1, 1, Decimal("0.90"), 7, 2),
        (at(0), "tv", 1, 0, 0, None, 0, 0),
    ]
    assert_rows_equal(quality.nested_profile(spark, tables), expected)
