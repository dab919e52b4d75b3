"""Record types that declare a job's input schema. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql.types import DataType, StructField, StructType

from tidegauge.functions.event_time import TIMESTAMP_CODECS, TimestampCodec


@dataclass(frozen=True)
class RecordType:
    """A schema of named, typed, nullable fields and their JSON serialization.

    `fields` maps each name to a Spark type or DDL string. `json_keys` holds the JSON key of any field whose key
    differs from its name. Dates are serialized as strings like `2024-03-20T09:15:00+0530`, and timestamps use the
    format set by `time_form`:

    - `seconds`, `millis` or `micros`: epoch time; values outside the years 1970 to 9998 are treated as invalid
    - `signed_millis`: epoch milliseconds without the range check
    - `text`: a string like `2024-03-20T09:15:00.25+02:00`
    - `any`: any of the above, for producers with mixed formats; an integer's unit is inferred from its magnitude
    """

    fields: Mapping[str, str | DataType]
    json_keys: Mapping[str, str] = field(default_factory=dict)
    time_form: str = "millis"

    def __post_init__(self) -> None:
        if not self.fields:
            raise ValueError("a record type needs at least one field")
        if self.time_form not in TIMESTAMP_CODECS:
            raise ValueError(
                f"time_form must be one of {', '.join(TIMESTAMP_CODECS)}, not {self.time_form!r}"
            )

    @classmethod
    def of(cls, schema: StructType | str, time_form: str = "millis") -> RecordType:
        """Create a record type from a Spark schema or a DDL string such as `id string, seen timestamp`."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return cls(
            {column.name: column.dataType for column in schema}, time_form=time_form
        )

    @property
    def schema(self) -> StructType:
        """The Spark schema of a decoded record."""
        return StructType(
            [
                StructField(name, _data_type(field_type))
                for name, field_type in self.fields.items()
            ]
        )

    @property
    def times(self) -> TimestampCodec:
        """The codec used to encode and decode timestamps."""
        return TIMESTAMP_CODECS[self.time_form]

    def json_key(self, name: str) -> str:
        """Return the JSON key for a field, defaulting to the field name."""
        return self.json_keys.get(name, name)

    def only(self, *names: str) -> RecordType:
        """Return a copy pruned to the given fields, so a job does not decode or carry unused columns."""
        return replace(self, fields={name: self.fields[name] for name in names})


@cache
def _data_type(kind: str | DataType) -> DataType:
    return DataType.fromDDL(kind) if isinstance(kind, str) else kind


TRANSACTION = RecordType(
    {
        "id": "string",
        "time_field": "timestamp",
        "amount": "float",
        "country": "string",
        "quantity": "bigint",
        "channel": "string",
        "account_id": "bigint",
    },
    json_keys={"time_field": "timeField", "account_id": "accountId"},
)

RECEIVED_TRANSACTION = replace(
    TRANSACTION,
    fields={**TRANSACTION.fields, "received_at": "timestamp", "delivery_no": "int"},
)

BASKET = RecordType(
    {
        "id": "string",
        "placed_at": "timestamp",
        "account_id": "bigint",
        "buyer": "struct<country: string, loyal: boolean, device: struct<kind: string, build: string>>",
        "total": "decimal(12,2)",
        "entries": "array<struct<sku: string, units: int, price: decimal(12,2)>>",
        "marks": "array<string>",
    },
    json_keys={"placed_at": "placedAt", "account_id": "accountId"},
)

RECORD_TYPES = {
    "transaction": TRANSACTION,
    "received_transaction": RECEIVED_TRANSACTION,
    "basket": BASKET,
}
