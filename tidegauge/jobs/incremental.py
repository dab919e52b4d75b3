"""A persisted profile that scheduled batch runs update incrementally, one load at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.columns import empty_dataframe
from tidegauge.functions.windows import WINDOW_COLUMNS, Windows
from tidegauge.operators.lookup import write_lookup
from tidegauge.operators.slices import aggregate_windows, with_window_masks
from tidegauge.sinks.files import FileFormat
from tidegauge.sinks.keyed_table import UpsertTableSink, add_up
from tidegauge.sinks.versions import ChangeLogSink


class IncrementalProfile:
    """Named `sums` and exact distinct id counts per window and group. Windows never close, so late records update them.

    Distinct counts are not additive, so a ledger stored alongside the profile records, for each load and id, the
    windows in which that load was the first to contain the id. A run counts its first occurrences and adds its totals
    to the affected groups. It reads only the ledger partitions for those windows and never rescans an earlier load.

    Both tables are versioned by load id and the profile is written last, so the completed loads are the ledger versions
    up to the latest profile version. An interrupted run can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        time_field: str,
        windows: Windows,
        group_cols: Sequence[str],
        sums: Mapping[str, Column],
        id_field: str = "id",
    ):
        self._time_field = time_field
        self._windows = windows
        self._groups = list(group_cols)
        self._sums = {name: f"_summand_{index}" for index, name in enumerate(sums)}
        self._values = {"_id": F.col(id_field)} | dict(
            zip(self._sums.values(), sums.values())
        )
        empty_df = self._marked(empty_dataframe(spark, schema))
        first_seen_df = self._first_sightings(empty_df, [])
        self._ledger = ChangeLogSink(
            spark,
            f"{folder}/ledger",
            first_seen_df.schema,
            FileFormat(partition_by=["_block"]),
            True,
        )
        self._profile = UpsertTableSink(
            spark,
            f"{folder}/profile",
            self._additions(empty_df, first_seen_df).schema,
            keys=[*WINDOW_COLUMNS, *group_cols],
            rules=dict.fromkeys([*sums, "unique_ids", "revisions"], add_up),
            keep_empty=True,
        )

    def loads_done(self) -> list[int]:
        """Return the ids of the loads merged into the profile, in ascending order."""
        merged_versions = self._profile.versions()
        return [
            load_id
            for load_id in self._ledger.versions()
            if merged_versions and load_id <= merged_versions[-1]
        ]

    def merge(self, records: DataFrame, load_id: int) -> bool:
        """Merge a load and return True, or return False if it was already merged. Load ids must be ascending."""
        completed_loads = self.loads_done()
        if load_id in completed_loads:
            return False
        if completed_loads and load_id < completed_loads[-1]:
            raise ValueError(
                f"load {load_id} comes too late: the profile already holds load {completed_loads[-1]}"
            )
        if incomplete_loads := set(self._ledger.versions()) - {
            *completed_loads,
            load_id,
        }:
            raise ValueError(
                f"load {min(incomplete_loads)} stopped half-way and must be run again first"
            )
        windowed_df = self._marked(records)
        self._ledger.write(self._first_sightings(windowed_df, completed_loads), load_id)
        self._profile.write(
            self._additions(windowed_df, self._ledger.batches(load_id)), load_id
        )
        return True

    def read(self) -> DataFrame:
        """Return the profile: the sums, `unique_ids` and `revisions`, the number of loads that affected each row."""
        return self._profile.read()

    def _marked(self, records: DataFrame) -> DataFrame:
        return with_window_masks(
            records, self._time_field, self._windows, self._groups, self._values
        )

    def _first_sightings(
        self, windowed_df: DataFrame, completed_loads: Sequence[int]
    ) -> DataFrame:
        """Return each id in a load with a bitmask of the windows in which no earlier load contained it."""
        keys = [*self._groups, "_id", "_block"]
        occurrences_df = windowed_df.filter("_id IS NOT NULL").select(
            *keys, "_mask", F.expr("0L AS _seen")
        )
        if completed_loads:
            masks_df = windowed_df.groupBy("_block").agg(
                F.bit_or("_mask").alias("_touched")
            )
            window_lookup = write_lookup(masks_df, ["_block"], "touched_windows")
            ledger_df = window_lookup.pruning(
                self._ledger.batches(*completed_loads), "_block"
            )
            seen_df = window_lookup.join(ledger_df, ["_touched"]).filter(
                "_mask & _touched != 0"
            )
            occurrences_df = occurrences_df.union(
                seen_df.select(*keys, F.expr("0L"), "_mask")
            )
        return (
            occurrences_df.groupBy(*keys)
            .agg(F.expr("bit_or(_mask) & ~bit_or(_seen) AS _mask"))
            .filter("_mask != 0")
        )

    def _additions(self, windowed_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
        """Compute a load's increments for each window and group."""
        sum_cols = {**self._sums, "unique_ids": "_new_id"}
        new_ids_df = first_seen_df.select(
            *self._groups, "_block", "_mask", F.lit(1).alias("_new_id")
        )
        slices_df = (
            windowed_df.withColumn("_new_id", F.lit(0))
            .unionByName(new_ids_df, allowMissingColumns=True)
            .groupBy(*self._groups, "_block", "_mask")
            .agg(*(F.sum(column).alias(column) for column in sum_cols.values()))
        )
        sums = {name: F.sum(column) for name, column in sum_cols.items()}
        return aggregate_windows(
            slices_df, self._windows, self._groups, {**sums, "revisions": F.expr("1L")}
        )
