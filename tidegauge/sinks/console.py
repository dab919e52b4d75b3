"""Sink that prints each batch to the console."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import quoted
from tidegauge.operators.profile import get_latest_rows
from tidegauge.sinks.base import BatchSink
from tidegauge.sinks.versions import VERSION, VersionedFolderSink

_ROWS_PER_PAGE = 1000


class ConsoleSink(BatchSink):
    """Prints each batch's row count and untruncated rows, newest first, up to an optional `row_limit`.

    Spark's built-in console sink collects the whole batch to the driver. This sink writes the batch to `store` and
    prints it from there one partition at a time.
    """

    def __init__(
        self,
        title: str,
        store: VersionedFolderSink,
        keys: Sequence[str],
        row_limit: int | None = None,
    ):
        self._title = title
        self._store = store
        self._keys = keys
        self._row_limit = row_limit

    def next_version(self) -> int:
        return self._store.next_version()

    def write(self, rows: DataFrame, version: int) -> None:
        self._store.write(rows, version)
        batch_df = self._store.batches(version)
        row_count = batch_df.count()
        if not row_count:
            return
        display_count = (
            row_count if self._row_limit is None else min(row_count, self._row_limit)
        )
        print(f"{self._title}, refresh {version}: {display_count} of {row_count} rows")
        sort_keys = [
            key for key in self._keys if key in batch_df.columns
        ] or batch_df.columns[:1]
        string_columns = (
            F.coalesce(F.col(quoted(name)).cast("string"), F.lit("NULL"))
            for name in batch_df.columns
        )
        row_iterator = (
            get_latest_rows(batch_df, sort_keys, self._row_limit)
            .select(*string_columns)
            .toLocalIterator()
        )
        for page in itertools.batched(row_iterator, _ROWS_PER_PAGE):
            print(_table([batch_df.columns, *page]))

    def read(self) -> DataFrame:
        """Return the batches retained in the store, with the batch version as a leading `refresh` column."""
        return self._store.history().selectExpr(
            f"{VERSION} AS refresh", f"* EXCEPT ({VERSION})"
        )


def _table(rows: Sequence[Sequence[str]]) -> str:
    widths = [max(map(len, column)) for column in zip(*rows)]
    border = "+" + "+".join("-" * width for width in widths) + "+"
    header, *lines = ("|" + "|".join(map(str.ljust, row, widths)) + "|" for row in rows)
    return "\n".join([border, header, border, *lines, border])
