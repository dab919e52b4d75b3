"""Small tables of edge-case values, with the same schemas as the recorded feeds.

All values are synthetic test data, and the malformed payloads are intentionally corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 3, 9, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")

LABELS = [
    *(
        None,
        "",
        " ",
        "null",
        "NULL",
        "ARDEN",
        "Arden",
        " ARDEN ",
        "ÉTOLE",
        "E\u0301TOLE",
        "STRAßE",
        "strasse",
    ),
    *(
        'a"b',
        "a,b",
        "a\\b",
        "a\\",
        '""',
        "#a",
        "a.b",
        "a`b",
        "ab",
        "line\nbreak",
        "line\r\nbreak",
        "\t",
        "～",
        "🌊",
    ),
]
CHANNELS = [
    "web",
    "web",
    "Web",
    "app",
    "store",
    "phone",
    "kiosk",
    "partner.api",
    "we`b",
    "null",
    "",
    " web",
    None,
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    10.0,
    -10.0,
    100.0,
    1000.0,
    -1000.0,
    19.99,
    19.99,
    0.25,
    5e6,
]
QUANTITIES = [None, 0, 1, 1, 2, 3, -4, 5_000_000_000]
IDS = [None, "", "0", "00", " 7", "7", "a", "A"]
DELIVERY_IDS = [-2, 3, 10]

MALFORMED_PAYLOADS = [
    '{"id":"a","timeField":1710900000000}],"x":[1',
    '],"content":[{"id":"i","timeField":1710900000000}',
]
MALFORMED_PAYLOADS += [
    *(
        "",
        " \t",
        "null",
        "42",
        '"text"',
        "plain words",
        "{",
        '{"id":"cut',
        '{"id":"a"',
        "[]",
        "{}",
        "{'id':'a'}",
    ),
    *(
        '[{"id":"a","timeField":1710000000000}]',
        '{"id":"a"} tail',
        '{"id":"a"}}',
        '{"id":"a"}{"id":"b"}',
    ),
]
EDGE_CASE_FIELD_VALUES = {
    "id": [17, True, {"a": [1, 2]}, "a:", 'say: "x"'],
    "amount": ["15.22", "NaN", "", {"cents": 5}, [1], 7, False],
    "quantity": ["3", 2.5, 2.0, True, 2**63, -(2**63), [{"timeField": 5}]],
    "accountId": ["9", 1.5, None],
    "country": [5, ["x"]],
    "ID": ["miscased"],
    "relay": [{"id": "nested", "country": "NESTED"}],
    'odd": key': ["{}", "12", "true", " "],
    "timeField": [
        *(
            None,
            -1,
            0,
            1_710_000_000,
            1_710_000_000_000_000,
            10**17,
            253_370_764_800_000,
            1.5,
            "1710000000000",
        ),
        *(
            "2024-03-10T02:30:00Z",
            "2024-03-10T02:30:00.123456-05:00",
            "2024-02-30T00:00:00Z",
            "2024-03-10T02:30:00",
        ),
    ],
}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MONEY_TYPE = pa.decimal128(12, 2)
_STRING_LIST_TYPE = pa.list_(pa.string())
_DEVICE_TYPE = pa.struct({"kind": pa.string(), "build": pa.string()})
SCHEMAS = {
    "txn_records": {
        "id": pa.string(),
        "time_field": _TIMESTAMP_TYPE,
        "amount": pa.float32(),
        "country": pa.string(),
        "quantity": pa.int64(),
        "channel": pa.string(),
        "account_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "delivery_no": pa.int32(),
    },
    "topic_messages": {
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "msg_offset": pa.int64(),
        "broker_time": _TIMESTAMP_TYPE,
        "timestamp_type": pa.int32(),
        "delivery_no": pa.int32(),
    },
    "txn_file_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "txn_exports": {
        "row_id": pa.int64(),
        "country": pa.string(),
        "id": pa.int64(),
        "amount": pa.string(),
        "quantity": pa.string(),
        "time_field": pa.int64(),
        "date_text": pa.string(),
        "memo": pa.string(),
    },
    "basket_records": {
        "id": pa.string(),
        "placed_at": _TIMESTAMP_TYPE,
        "account_id": pa.int64(),
        "buyer": pa.struct(
            {"country": pa.string(), "loyal": pa.bool_(), "device": _DEVICE_TYPE}
        ),
        "total": _MONEY_TYPE,
        "entries": pa.list_(
            pa.struct({"sku": pa.string(), "units": pa.int32(), "price": _MONEY_TYPE})
        ),
        "marks": _STRING_LIST_TYPE,
    },
    "index_documents": {
        "doc_id": pa.int64(),
        "job_name": pa.string(),
        "window_start": _TIMESTAMP_TYPE,
        "window_end": _TIMESTAMP_TYPE,
        "country": pa.string(),
        **dict.fromkeys(["id_count", "unique_ids", "unique_quantities"], pa.int64()),
        "indexed_at": _TIMESTAMP_TYPE,
    },
    "job_settings": {
        **dict.fromkeys(
            ["job_name", "watermark_field", "watermark_duration"], pa.string()
        ),
        **dict.fromkeys(
            ["window_field", "window_duration", "slide_duration"], pa.string()
        ),
        **dict.fromkeys(
            ["group_by_fields", "group_by_keys", "aggregations"], _STRING_LIST_TYPE
        ),
        **dict.fromkeys(["output_mode", "output_format"], pa.string()),
    },
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
        "props": pa.string(),
    },
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are empty, and missing columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table. The data spans four days, including a daylight saving time transition."""
    rng = random.Random(seed)
    return {
        "txn_records": _random_transactions(rng),
        "topic_messages": _random_messages(rng),
        "txn_file_lines": [
            {
                "file_id": rng.choice([-1, 2, 2, 5_000_000_000]),
                "line_no": line_no,
                "line_text": _random_payload(rng, row),
            }
            for line_no, row in enumerate(_random_transactions(rng))
        ],
        "txn_exports": [_random_export_row(rng, row_id) for row_id in range(150)],
        "basket_records": [_random_basket(rng) for _ in range(150)],
        "index_documents": [
            _random_document(rng, doc_id) for doc_id in rng.sample(range(1000), 300)
        ],
        "job_settings": _make_job_settings(),
        "events": [_random_event(rng) for _ in range(200)],
    }


def make_job_definition(job_name: str, **overrides: object) -> dict:
    """Build a `job_settings` row from valid defaults and the given overrides."""
    defaults = {
        "watermark_field": "time_field",
        "watermark_duration": "30 minutes",
        "window_field": "time_field",
        "window_duration": "12 hours",
        "slide_duration": "4 hours",
        "group_by_fields": ["country"],
        "group_by_keys": [],
        "aggregations": ["count(id) as ids"],
        "output_mode": "append",
        "output_format": "parquet",
    }
    return {"job_name": job_name, **defaults, **overrides}


def _random_country(rng: random.Random) -> str | None:
    return rng.choice(["ARDEN", None, rng.choice(LABELS)])


def _random_transactions(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(600):
        received_at = START + timedelta(minutes=20 * (index // 2))
        lateness = rng.choice(
            [
                0,
                0,
                1,
                999,
                1_800_000_000,
                1_800_000_001,
                -90_000_000,
                rng.randrange(200_000_000_000),
            ]
        )
        edge_case_time = rng.choice(
            [
                None,
                EPOCH,
                EPOCH - timedelta(microseconds=1),
                EPOCH - timedelta(days=400, hours=5),
            ]
        )
        non_finite_amount = rng.choice([NAN, INFINITY, -INFINITY])
        row = {
            "id": rng.choice([rng.choice(IDS), str(index), str(index // 5)]),
            "time_field": (
                edge_case_time
                if rng.random() < 0.08
                else received_at - timedelta(microseconds=lateness)
            ),
            "amount": (
                non_finite_amount
                if rng.random() < 0.03
                else rng.choice([rng.choice(AMOUNTS), rng.uniform(-20, 90)])
            ),
            "country": _random_country(rng),
            "quantity": rng.choice(QUANTITIES),
            "channel": rng.choice(CHANNELS),
            "account_id": rng.choice([7, 7, None, rng.randrange(-3, 300)]),
            "received_at": received_at,
            "delivery_no": DELIVERY_IDS[index // 200],
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    null_time_rows = [
        {**rows[0], "time_field": None, "delivery_no": delivery_no}
        for delivery_no in (-5, 4)
    ]
    return rows + null_time_rows


def _to_epoch_millis(timestamp: datetime | None) -> int | None:
    return (
        None if timestamp is None else (timestamp - EPOCH) // timedelta(milliseconds=1)
    )


def _random_payload(rng: random.Random, row: dict) -> str:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    fields = {name: row[name] for name in ("id", "country", "quantity", "channel")}
    fields |= {
        "timeField": _to_epoch_millis(row["time_field"]),
        "accountId": row["account_id"],
    }
    fields["amount"] = rng.choice([None, round(rng.uniform(-20, 90), 2)])
    if rng.random() < 0.5:
        key = rng.choice([*EDGE_CASE_FIELD_VALUES, "timeField", "timeField"])
        fields[key] = rng.choice(EDGE_CASE_FIELD_VALUES[key])
    sampled_fields = rng.sample(
        list(fields.items()), len(fields) - (rng.random() < 0.2)
    )
    return json.dumps(
        dict(sampled_fields),
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([(",", ":"), (" , ", " : ")]),
    )


def _random_basket_payload(rng: random.Random, row: dict) -> str:
    buyer = {"country": row["country"]}
    basket = {
        "placedAt": _to_epoch_millis(row["time_field"]),
        "buyer": rng.choice([None, "someone", buyer, {"loyal": "yes", **buyer}]),
        "entries": rng.choice(
            [None, [], "none", [None], [{"sku": "K1", "units": "two"}, {"price": 1.25}]]
        ),
        "total": rng.choice(
            [
                None,
                "n/a",
                "12.50",
                7,
                0.1,
                -9_999_999_999.99,
                round(rng.uniform(0, 90), 2),
            ]
        ),
    }
    return json.dumps(basket)


def _random_messages(rng: random.Random) -> list[dict]:
    messages = []
    for index, row in enumerate(_random_transactions(rng)):
        topic = rng.choice(["models", "models", "models", "baskets", "Models"])
        payload = (_random_basket_payload if topic == "baskets" else _random_payload)(
            rng, row
        ).encode()
        edge_case_payload = rng.choice(
            [
                None,
                b"\xff\xfe",
                b'{"id":"\xff"}',
                b"\r\n",
                b'{"memo":1,"memo":"last","x":null}',
            ]
        )
        messages.append(
            {
                "msg_value": edge_case_payload if rng.random() < 0.05 else payload,
                "topic": topic,
                "partition_no": rng.randrange(3),
                "msg_offset": 5_000_000_000 + index,
                "broker_time": row["received_at"],
                "timestamp_type": 1,
                "delivery_no": row["delivery_no"],
            }
        )
    return messages


def _random_export_row(rng: random.Random, row_id: int) -> dict:
    numeric_strings = [
        None,
        "",
        " ",
        "7",
        " +7 ",
        "\t7",
        "7\n",
        "-0",
        "2.5",
        ".5",
        "5.",
        "1e3",
        "1E+39",
        "12,50",
        "1f",
        "0x10",
    ]
    numeric_strings += [
        "NaN",
        "Infinity",
        "٣",
        "9223372036854775807",
        "9223372036854775808",
    ]
    date_strings = [
        *(
            "2024-03-20T02:15:00+0530",
            "2024-03-10T23:59:59-0001",
            "2024-02-29T10:00:00+1800",
        ),
        *(
            "1969-12-31T23:00:00+0000",
            "2024-03-20T10:00:00+1801",
            "2024-02-30T10:00:00+0000",
        ),
        *(
            "2024-03-20T25:00:00+0000",
            "2024-03-20",
            None,
            "2024-03-20T10:00:00Z",
            "2024-03-20 10:00:00+0000",
        ),
        *("2024-03-20T10:00:00+05:30", "2024-03-20T10:00:00+0000\n"),
    ]
    return {
        "row_id": row_id,
        "country": _random_country(rng),
        "id": rng.choice([None, 0, -5, 2**62]),
        "amount": rng.choice(numeric_strings),
        "quantity": rng.choice(numeric_strings),
        "time_field": rng.choice(
            [
                None,
                -1,
                0,
                1_710_000_000_123,
                253_370_764_799_999,
                253_370_764_800_000,
                2**63 - 1,
            ]
        ),
        "date_text": rng.choice(date_strings),
    }


def _random_basket(rng: random.Random) -> dict:
    def random_entry() -> dict | None:
        entry = {
            "sku": rng.choice([None, "", "K1", "k1"]),
            "units": rng.choice([None, 2, 2**31 - 1]),
        }
        return rng.choice([None, entry])

    device = rng.choice(
        [None, {"kind": rng.choice([None, "", "handset"]), "build": "9"}]
    )
    buyer = {
        "country": _random_country(rng),
        "loyal": rng.choice([None, True, False]),
        "device": device,
    }
    return {
        "id": rng.choice(IDS),
        "placed_at": rng.choice(
            [None, START, START + timedelta(hours=rng.randrange(72))]
        ),
        "buyer": rng.choice([None, buyer]),
        "total": rng.choice([None, Decimal("0.10"), Decimal("-9999999999.99")]),
        "entries": rng.choice(
            [None, [random_entry() for _ in range(rng.randrange(4))]]
        ),
        "marks": rng.choice([None, [], [None], ["Gift"], ["gift", None, "gift"]]),
    }


def _random_document(rng: random.Random, doc_id: int) -> dict:
    window_start = rng.choice([START, EPOCH]) + timedelta(
        hours=4 * rng.randrange(-3, 4)
    )
    return {
        "doc_id": doc_id,
        "job_name": rng.choice(["job1", "Job1"]),
        "window_start": window_start,
        "window_end": window_start + timedelta(hours=rng.choice([12, 12, 12, 6])),
        "country": rng.choice([None, "", "null", "ARDEN"]),
        "id_count": rng.choice([None, 3, 3]),
        "unique_ids": rng.choice([None, 2, 2, 2]),
        "unique_quantities": 1,
        "indexed_at": START + timedelta(days=rng.randrange(2)),
    }


def _random_event(rng: random.Random) -> dict:
    event_time = START.replace(tzinfo=None) + timedelta(minutes=30 * rng.randrange(100))
    properties = [
        None,
        '{"k": 1}',
        '{"k": 2}',
        '{"K": 3}',
        '{"k": "4"}',
        '{"k": 5.0}',
        '[{"k": 6}]',
        '{"k": 7',
    ]
    return {
        "event_id": 1,
        "ts": rng.choice(
            [None, event_time, event_time, event_time - timedelta(microseconds=1)]
        ),
        "user_id": rng.choice([None, 1, 2, 3]),
        "event_type": rng.choice([None, "view"]),
        "props": rng.choice(properties),
    }


def _make_job_settings() -> list[dict]:
    return [
        make_job_definition(
            "closed ids/../CSV", output_format="csv", window_field="TIME_FIELD"
        ),
        make_job_definition(
            "running",
            output_mode="update",
            output_format="csv",
            group_by_keys=["Country"],
        ),
        make_job_definition(
            "whole", output_mode="complete", output_format="json", group_by_fields=[]
        ),
        make_job_definition("faulty", aggregations=["count(id) as ids", None]),
    ]
