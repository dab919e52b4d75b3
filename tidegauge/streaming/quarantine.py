"""Land valid messages and quarantine those that windowed aggregations would silently drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.columns import quoted
from tidegauge.operators.messages import parse_messages
from tidegauge.record_types import RecordType
from tidegauge.sinks.files import FileFormat
from tidegauge.sinks.versions import ChangeLogSink
from tidegauge.sources.topics import PAYLOAD
from tidegauge.streaming.runner import Flow, Runner

QUARANTINED_STATUSES = ("empty", "malformed", "no_time")


def classify_messages(
    messages_df: DataFrame,
    record_type: RecordType,
    time_field: str,
    envelope_cols: Sequence[str],
) -> DataFrame:
    """Parse broker records and assign each the first matching `status`.

    `empty` has a missing or blank payload, `malformed` is not a single JSON object, and `no_time` has no valid event
    time. These are flagged as `quarantined` and retain their raw payload. The rest are `mistyped` if a type mismatch
    left a field null, and `ok` otherwise.
    """
    parsed_df = parse_messages(
        messages_df, PAYLOAD, record_type, keep=[*envelope_cols, PAYLOAD]
    )
    has_content = F.col(PAYLOAD).cast("string").rlike(r"[^ \t\r\n]")
    status = (
        F.when(~F.col("_readable"), F.when(has_content, "malformed").otherwise("empty"))
        .when(F.isnull(time_field), "no_time")
        .when(F.col("_mistyped"), "mistyped")
        .otherwise("ok")
    )
    return (
        parsed_df.select(
            *envelope_cols,
            status.alias("status"),
            PAYLOAD,
            *map(quoted, record_type.fields),
        )
        .withColumn("quarantined", F.col("status").isin(*QUARANTINED_STATUSES))
        .withColumn(PAYLOAD, F.when(F.col("quarantined"), F.col(PAYLOAD)))
    )


class LandingZone(ChangeLogSink):
    """Sink for classified messages, parsed and written once and partitioned into typed and quarantined records."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        record_type: RecordType,
    ):
        super().__init__(
            spark, folder, schema, FileFormat(partition_by=["quarantined"])
        )
        self._record_type = record_type

    def records(self, *versions: int) -> DataFrame:
        """Return the typed records from the given batches, or from all batches by default."""
        return (
            (self.batches(*versions) if versions else self.read())
            .filter("NOT quarantined")
            .drop(PAYLOAD)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their raw payloads."""
        return self.read().filter("quarantined").drop(*self._record_type.fields)


def land_messages(
    messages_df: DataFrame,
    record_type: RecordType,
    time_field: str,
    envelope_cols: Sequence[str],
    folder: str,
) -> LandingZone:
    """Classify and land all available broker records, resuming from the checkpoint in `folder`."""
    classified_df = classify_messages(
        messages_df, record_type, time_field, envelope_cols
    )
    landing_zone = LandingZone(
        messages_df.sparkSession,
        f"{folder}/messages",
        classified_df.schema,
        record_type,
    )
    Runner(
        {"landing": Flow(classified_df, landing_zone, f"{folder}/checkpoint")}
    ).run_available()
    return landing_zone
