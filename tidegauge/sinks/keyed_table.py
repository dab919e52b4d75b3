"""A file-backed, merge-on-read table with one current row per key, maintained by upserts."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.columns import quoted
from tidegauge.sinks.files import PARQUET, FileFormat
from tidegauge.sinks.versions import VERSION, VERSION_FIELD, VersionedFolderSink
from tidegauge.storage import SharedPath

BATCHES_BEFORE_COMPACTION = 32

_COMPACTED_SUFFIX = re.compile(r"_since_(-?\d+)$")

# Aggregates a column across all upserts of a key, given the value and batch version columns.
MergeRule = Callable[[Column, Column], Column]


def prefer_stored(value: Column, version: Column) -> Column:
    """Keep the earliest non-null value."""
    return F.min_by(value, F.when(value.isNotNull(), version))


def prefer_new(value: Column, version: Column) -> Column:
    """Keep the latest non-null value, so a null never overwrites the stored value."""
    return F.max_by(value, F.when(value.isNotNull(), version))


def add_up(value: Column, version: Column) -> Column:
    """Sum the values across all upserts."""
    return F.sum(value)


class UpsertTableSink(VersionedFolderSink):
    """Upserts each batch on `keys` with null-safe matching. A batch must contain at most one row per key.

    A new row overwrites the stored one, except in columns that have a merge rule in `rules`.

    An upsert writes only its own rows, which are merged by key on read. Once `compact_after` batches have accumulated,
    the next write compacts the most recent ones, skipping older ones that are larger than all newer ones combined. A
    row is therefore rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        file_format: FileFormat = PARQUET,
        rules: Mapping[str, MergeRule] | None = None,
        keep_empty: bool = False,
        compact_after: int = BATCHES_BEFORE_COMPACTION,
    ):
        super().__init__(spark, path, schema, file_format, keep_empty)
        self._keys = list(keys)
        self._rules = rules or {}
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        paths = self._in_use()
        return (
            self._merged(self._load(paths, VERSION_FIELD))
            if len(paths) > 1
            else self._load(paths)
        )

    def _in_use(self) -> list[str]:
        return list(self._layers().values())

    def _add(self, rows: DataFrame, version: int) -> None:
        updates_df = rows.select(*map(quoted, self._schema.names))
        layers = self._layers()
        if len(layers) < self._compact_after:
            self._commit(updates_df, version)
        else:
            to_compact = self._latest_small(layers)
            combined_df = self._load(list(to_compact.values()), VERSION_FIELD).union(
                updates_df.withColumn(VERSION, F.lit(version))
            )
            self._commit(
                self._merged(combined_df), version, suffix=f"_since_{min(to_compact)}"
            )
        self._release(in_use=layers.values())

    def _merged(self, upserts_df: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            rule = self._rules.get(name, F.max_by)
            return (
                rule(F.col(quoted(name)), F.col(VERSION))
                .cast(self._schema[name].dataType)
                .alias(name)
            )

        agg_exprs = [
            merge_column(name) for name in self._schema.names if name not in self._keys
        ]
        merged_df = upserts_df.groupBy(*map(quoted, self._keys)).agg(
            F.max(VERSION), *agg_exprs
        )
        return merged_df.select(*map(quoted, self._schema.names))

    def _layers(self) -> dict[int, str]:
        """Return the table's active directories, newest first, keyed by the first version each one covers."""
        layers: dict[int, str] = {}
        for version, path in reversed(self._committed().items()):
            if not layers or version < min(layers):
                compacted_match = _COMPACTED_SUFFIX.search(path)
                layers[int(compacted_match[1]) if compacted_match else version] = path
        return layers

    def _latest_small(self, layers: Mapping[int, str]) -> dict[int, str]:
        """Select layers to compact: the newer half, then older ones until one exceeds the total size selected."""
        selected, total_bytes = {}, 0
        for first_version, path in layers.items():
            layer_bytes = SharedPath(self._spark, path).size()
            if 2 * len(selected) >= len(layers) and layer_bytes > total_bytes:
                break
            selected[first_version], total_bytes = path, total_bytes + layer_bytes
        return selected
