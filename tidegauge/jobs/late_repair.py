"""Correct a stream's closed windows with a batch recount that includes late-arriving records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidegauge.functions.columns import quoted
from tidegauge.functions.windows import parse_duration_micros
from tidegauge.plans.profile import EVENT_TIME, apply_profile, with_event_time
from tidegauge.settings import Profile
from tidegauge.sinks.base import BatchSink
from tidegauge.sinks.keyed_table import UpsertTableSink, prefer_new


class RepairableMetrics(BatchSink):
    """A table that receives closed windows from a stream and batch recounts between streaming runs.

    For each metric `m`, `streamed_m` holds the value computed by the stream. Regardless of write order or repeated
    writes, the recounted value takes precedence and the streamed value is retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._keys = [quoted(key) for key in keys]
        self._metrics = StructType(
            [StructField(c.name, c.dataType) for c in schema if c.name not in keys]
        )
        table_schema = StructType([schema[key] for key in keys])
        table_schema = table_schema.add("streamed", self._metrics).add(
            "recounted", self._metrics
        )
        self._table = UpsertTableSink(
            spark,
            path,
            table_schema,
            keys,
            rules={"streamed": prefer_new, "recounted": prefer_new},
        )

    def write(self, df: DataFrame, version: int) -> None:
        self._upsert(df, "streamed", "recounted")

    def repair(self, recount_df: DataFrame) -> None:
        """Upsert a recount of closed windows."""
        self._upsert(recount_df, "recounted", "streamed")

    def read(self) -> DataFrame:
        """Return the corrected and streamed metrics with an `outcome` of `inserted`, `updated` or `kept`."""
        corrected = F.coalesce("recounted", "streamed")
        outcome = (
            F.when(F.isnull("streamed"), "inserted")
            .when(corrected.eqNullSafe(F.col("streamed")), "kept")
            .otherwise("updated")
        )
        return self._table.read().select(
            *self._keys,
            *(corrected[name].alias(name) for name in self._metrics.names),
            *(
                F.col("streamed")[name].alias(f"streamed_{name}")
                for name in self._metrics.names
            ),
            outcome.alias("outcome"),
        )

    def _upsert(self, df: DataFrame, target_col: str, null_col: str) -> None:
        metrics = F.struct(*map(quoted, self._metrics.names)).cast(self._metrics)
        updates_df = df.select(
            *self._keys,
            metrics.alias(target_col),
            F.lit(None).cast(self._metrics).alias(null_col),
        )
        self._table.write(updates_df, self._table.next_version())


def recount_closed_windows(events: DataFrame, profile: Profile) -> DataFrame:
    """Recompute the profile, including late records, for windows that a stream of the same events would have closed."""
    max_event_micros = (
        with_event_time(events, profile).agg(F.unix_micros(F.max(EVENT_TIME))).scalar()
    )
    is_closed = F.unix_micros("window_end") <= max_event_micros - parse_duration_micros(
        profile.watermark_duration
    )
    return apply_profile(events, profile).filter(is_closed)
