from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_sql_rows
from tests.helpers import at, frame
from tests.odd_tables import EPOCH
from tidegauge import RecordType, apply_profile, load_job
from tidegauge.functions.event_time import parse_variant_timestamp
from tidegauge.functions.json_objects import with_json_object
from tidegauge.operators.messages import decode_messages, encode_message, parse_messages
from tidegauge.operators.records import conform_to_schema, flatten
from tidegauge.queries.decoding import encode_documents
from tidegauge.record_types import TRANSACTION
from tidegauge.sources.topics import PAYLOAD, from_kafka

MALFORMED_ROW = (None, None, None, False)

# Synthetic test data: most of these payloads are intentionally malformed.
PAYLOADS = {
    b'{"id":"a","amount":1.5,"quantity":2}': ("a", 1.5, 2, True),
    b' {"quantity" : 2, "other": {"id": "inner"}, "id":"\\u0041\\n"}\n': (
        "A\n",
        None,
        2,
        True,
    ),
    b'{"id":12,"amount":"1.5","quantity":2.0}': ("12", None, None, True),
    b'{"id":[1, true],"amount":{"quantity":9},"quantity":3}': (
        "[1,true]",
        None,
        3,
        True,
    ),
    b'{"quantity":9223372036854775808,"amount":7}': (None, 7.0, None, True),
    b'{"ID":"a","amount":"NaN"}': (None, None, None, True),
    b"{}": (None, None, None, True),
    b'{"id":"a","amount":NaN}': MALFORMED_ROW,
    b'{"id":"a","amount":1.5': MALFORMED_ROW,
    b'{"id":"a",}': MALFORMED_ROW,
    b'{"id":"a\\u1","quantity":2}': MALFORMED_ROW,
    b'{"id":"a\t,"quantity":2}': MALFORMED_ROW,
    b'{"id":"a"} and more': MALFORMED_ROW,
    b'{"id":"a"}}': MALFORMED_ROW,
    b'{"id":"a"},{"id":"b"}': MALFORMED_ROW,
    b'{"id":"a"},"quantity":2': MALFORMED_ROW,
    b'{"id":"a"},"closed":true}': MALFORMED_ROW,
    b'{"id":"a"}],"x":[1': MALFORMED_ROW,
    b'{"id":"a"},{}],"x":[1': MALFORMED_ROW,
    b'],"content":[{"id":"i"}': MALFORMED_ROW,
    b'{"x":[1],"id":"a"}': ("a", None, None, True),
    b'[{"id":"a"}]': MALFORMED_ROW,
    b"{'id':'a'}": MALFORMED_ROW,
    b'{"id":"\xff"}': MALFORMED_ROW,
    b"null": MALFORMED_ROW,
    b"": MALFORMED_ROW,
    None: MALFORMED_ROW,
}


def test_parse_messages_accepts_only_single_complete_json_object(spark):
    messages_df = frame(spark, "payload binary", [(payload,) for payload in PAYLOADS])
    parsed_df = parse_messages(
        messages_df,
        "payload",
        TRANSACTION.only("id", "amount", "quantity"),
        keep=["payload"],
    )
    assert_rows_equal(
        parsed_df.drop("_mistyped"),
        [(payload, *fields) for payload, fields in PAYLOADS.items()],
    )


# Synthetic test data: fragments for building injection payloads that try to escape the JSON wrapper.
JSON_FRAGMENTS = ['{"id":"a"}', '{"id":[1],"amount":"x"}', "{}", *'{}[],:" ', "],"]
JSON_FRAGMENTS += ['"content":[', '"x":[', '"id":', "1", "null"]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_fuzzed_payload_validity_matches_strict_json_parser(spark, rng):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = {
        "".join(
            rng.choices(JSON_FRAGMENTS[:4])
            + rng.choices(JSON_FRAGMENTS, k=rng.randrange(6))
        )
        for _ in range(3000)
    }
    messages_df = frame(
        spark,
        "payload string",
        [(text,) for text in payloads | {text[1:] for text in payloads}],
    )
    for schema in (
        TRANSACTION.only("id", "amount").schema,
        MapType(StringType(), StringType()),
    ):
        parsed_df = with_json_object(messages_df, F.col("payload"), schema).select(
            "payload", F.isnotnull("_object")
        )
        assert [
            text
            for text, is_valid in collect_sorted_rows(parsed_df)
            if is_valid != is_json_object(text)
        ] == []


@pytest.mark.parametrize("digits", ["12.34", "12345678901234567890123.45"])
def test_decimal_decoding_preserves_precision_and_rejects_strings(spark, digits):
    expected = {
        digits: Decimal(digits),
        "7": Decimal(7),
        "15e-1": Decimal("1.5"),
        f'"{digits}"': None,
        "true": None,
    }
    messages_df = frame(
        spark, "payload string", [(f'{{"price":{value}}}',) for value in expected]
    )
    decoded_df = decode_messages(
        messages_df, "payload", RecordType.of(f"price decimal({len(digits)},2)")
    )
    assert_rows_equal(
        decoded_df,
        [(price and price.quantize(Decimal("0.01")),) for price in expected.values()],
    )


def test_kafka_record_is_windowed_by_payload_event_time(spark):
    payload = b'{"id":"t-9","timeField":1704094831000,"amount":-12.5,"country":"ARDEN"}'
    schema = """key binary, value binary, topic string, partition int, offset long, timestamp timestamp,
                 timestampType int"""
    records_df = from_kafka(
        frame(spark, schema, [(None, payload, "models", 0, 5, at(9000), 1)])
    )
    profile_df = apply_profile(
        decode_messages(records_df, PAYLOAD, TRANSACTION), load_job("job1").profile
    )
    assert_rows_equal(
        profile_df,
        [((at(start), at(start + 12)), "ARDEN", 1, 1, 0) for start in (-4, 0, 4)],
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none()
            | st.integers(0, 253_370_764_799_999).map(
                lambda n: EPOCH + timedelta(milliseconds=n)
            ),
            st.none() | st.floats(width=32, allow_nan=False, allow_infinity=False),
            st.none() | st.integers(-(2**63), 2**63 - 1),
        ),
        min_size=20,
    )
)
def test_encode_decode_round_trip_preserves_records(spark, rows):
    record_type = TRANSACTION.only("id", "time_field", "amount", "quantity")
    records_df = frame(
        spark, "id string, time_field timestamp, amount float, quantity bigint", rows
    )
    messages_df = records_df.select(encode_message(record_type).alias("payload"))
    assert_rows_equal(decode_messages(messages_df, "payload", record_type), rows)


@pytest.mark.parametrize(
    ("form", "sent"),
    [
        ("seconds", 1704070800),
        ("micros", 1704070800_000_000),
        ("text", "2024-01-01T01:00:00.000000Z"),
        ("any", "2024-01-01T01:00:00.000000Z"),
    ],
)
def test_nested_timestamps_dates_and_decimals_round_trip_in_declared_format(
    spark, form, sent
):
    schema = """`a.b` array<struct<seen: timestamp, price: decimal(8,2)>>, due map<string, date>,
                 gone struct<at: timestamp>"""
    record_type = RecordType.of(schema, time_form=form)
    nested_records = [{"seen": at(1), "price": Decimal("0.10")}, None]
    records_df = frame(
        spark, schema, [(nested_records, {"x": date(2024, 2, 29)}, None)]
    )
    messages_df = records_df.select(encode_message(record_type).alias("payload"))
    assert json.loads(messages_df.first().payload) == {
        "a.b": [{"seen": sent, "price": 0.1}, None],
        "due": {"x": "2024-02-29T00:00:00+0000"},
        "gone": None,
    }
    assert_rows_equal(
        decode_messages(messages_df, "payload", record_type),
        collect_sorted_rows(records_df),
    )


def test_encoded_documents_include_all_transactions_with_explicit_nulls(spark, tables):
    rows = collect_sorted_rows(encode_documents(spark, tables))
    for document, *decoded_values, key_count in rows:
        payload = json.loads(document)
        amount = payload["amount"] and float(np.float32(payload["amount"]))
        assert [
            payload["id"],
            payload["timeField"],
            amount,
            payload["country"],
        ] == decoded_values
        assert (
            len(payload) == key_count == 4
            and "\n" not in document
            and math.isfinite(amount or 0)
        )
    expected_sql = """SELECT id, floor(epoch_us(time_field) / 1000)::BIGINT, if(isfinite(amount), amount, NULL), country
                  FROM txn_records"""
    assert_rows_equal([row[1:5] for row in rows], fetch_sql_rows(tables, expected_sql))


def test_timestamp_format_is_inferred_from_magnitude_and_type(spark):
    expected = {
        "0": ("seconds", EPOCH),
        "99999999999": ("seconds", EPOCH + timedelta(seconds=10**11 - 1)),
        "100000000000": ("millis", EPOCH + timedelta(seconds=10**8)),
        "100000000000000": ("micros", EPOCH + timedelta(seconds=10**8)),
        '"2024-01-01T03:00:00.5+02:00"': (
            "text",
            datetime(2024, 1, 1, 1, 0, 0, 500000, UTC),
        ),
        **dict.fromkeys(
            ["100000000000000000", "-1", "5.0", "5e3", '"5"', "true", "null", "[5]"],
            (None, None),
        ),
        **dict.fromkeys(
            [
                '"2024-01-01T03:00:00"',
                '"2024-01-01T24:00:00Z"',
                '"2024-01-01T03:00:60Z"',
            ],
            (None, None),
        ),
    }
    input_df = frame(spark, "sent string", [(text,) for text in expected])
    parsed_df = input_df.withColumn(
        "read", parse_variant_timestamp(F.parse_json("sent"))
    ).select("sent", "read.*")
    assert_rows_equal(parsed_df, [(text, *fields) for text, fields in expected.items()])


def test_conform_to_schema_matches_names_case_insensitively_and_counts_cast_failures(
    spark,
):
    input_df = frame(
        spark,
        "extra int, COUNT bigint, Seen string, price string",
        [
            (1, 7, "2024-01-01T01:00:00Z", " 1.25 "),
            (2, 2**40, "yesterday", "1,25"),
            (3, None, None, None),
        ],
    )
    record_type = RecordType.of(
        "seen timestamp, count int, price decimal(6,2), missing string"
    )
    assert_rows_equal(
        conform_to_schema(input_df, record_type, failure_count="failed"),
        [
            (at(1), 7, Decimal("1.25"), None, 0),
            (None, None, None, None, 3),
            (None, None, None, None, 0),
        ],
    )


def test_flatten_names_columns_by_path_and_preserves_arrays(spark):
    rows = [({"b.c": 1, "d": {"e": [2, 3]}},), (None,)]
    nested_df = frame(spark, "a struct<`b.c`: int, d: struct<e: array<int>>>", rows)
    assert flatten(nested_df).columns == ["a_b.c", "a_d_e"]
    assert_rows_equal(flatten(nested_df), [(1, [2, 3]), (None, None)])
