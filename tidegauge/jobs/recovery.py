"""Reprocess quarantined messages into a persisted profile once they can be decoded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.windows import Windows
from tidegauge.jobs.incremental import IncrementalProfile
from tidegauge.operators.messages import decode_messages
from tidegauge.record_types import RecordType
from tidegauge.sinks.versions import ChangeLogSink
from tidegauge.sources.topics import PAYLOAD
from tidegauge.streaming.quarantine import LandingZone

OFFSET_COLUMNS = ["partition_no", "msg_offset"]

# A landed batch's load id is its version times this value, which reserves the ids in between for replays.
_LOADS_PER_BATCH = 1_000_000


class RecoverableProfile:
    """A persisted profile of a landing zone's messages: `message_count`, `recovered_count` and exact `unique_ids`.

    Recovered records are logged with their partition and offset before they are merged. This makes replays idempotent
    and lets the next run complete a recovery that was interrupted between the two steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing: LandingZone,
        time_field: str,
        windows: Windows,
        group_cols: Sequence[str],
    ):
        self._landing = landing
        self._time_field = time_field
        self._fields = [*OFFSET_COLUMNS, "id", time_field, *group_cols]
        records = landing.records().select(*self._fields)
        self._recovered = ChangeLogSink(spark, f"{folder}/recovered", records.schema)
        sums = {"message_count": F.lit(1), "recovered_count": F.col("_recovered")}
        schema = records.withColumn("_recovered", F.lit(0)).schema
        self._profile = IncrementalProfile(
            spark, folder, schema, time_field, windows, group_cols, sums
        )

    def catch_up(self) -> None:
        """Merge all landed and recovered messages that are not yet in the profile."""
        landed_versions = {
            version * _LOADS_PER_BATCH: version for version in self._landing.versions()
        }
        for load_id in sorted(
            {*landed_versions, *self._recovered.versions()}
            - {*self._profile.loads_done()}
        ):
            records = (
                self._landing.records(landed_versions[load_id])
                if load_id in landed_versions
                else self._recovered.batches(load_id)
            )
            self._profile.merge(
                records.withColumn(
                    "_recovered", F.lit(int(load_id not in landed_versions))
                ),
                load_id,
            )

    def replay(self, record_type: RecordType) -> None:
        """Decode the remaining quarantined messages as `record_type` and merge those with a non-null event time."""
        self.catch_up()
        decoded_df = decode_messages(
            self.quarantine(), PAYLOAD, record_type, keep=OFFSET_COLUMNS
        )
        load_id = max(self._profile.loads_done(), default=0) + 1
        self._recovered.write(
            decoded_df.filter(F.isnotnull(self._time_field)).select(*self._fields),
            load_id,
        )
        self.catch_up()

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages that have not been recovered."""
        return self._landing.quarantine().join(
            self._recovered.read(), OFFSET_COLUMNS, "left_anti"
        )

    def read(self) -> DataFrame:
        """Return the profile, with one row per window and group."""
        return self._profile.read().drop("revisions")
