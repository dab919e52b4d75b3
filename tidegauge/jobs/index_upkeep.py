"""Deduplicate a metrics index and upsert recomputed metrics into it. Input documents are never modified."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidegauge.operators.documents import IndexLayout, get_latest_documents
from tidegauge.sinks.keyed_table import UpsertTableSink, prefer_stored
from tidegauge.sinks.versions import SnapshotSink


@dataclass(frozen=True)
class RepairedIndex:
    """The latest document per group and the ids of the superseded documents, both read back from storage."""

    cleaned: DataFrame
    superseded: DataFrame


def repair_index(
    documents: DataFrame, layout: IndexLayout, folder: str
) -> RepairedIndex:
    """Write the latest document per group to `cleaned`, and the ids to delete from the index to `superseded`."""

    def write_snapshot(df: DataFrame, name: str) -> DataFrame:
        sink = SnapshotSink(documents.sparkSession, f"{folder}/{name}", df.schema)
        sink.write(df, sink.next_version())
        return sink.read()

    cleaned_df = write_snapshot(get_latest_documents(documents, layout), "cleaned")
    superseded_df = documents.select(layout.doc_id).join(
        cleaned_df.select(layout.doc_id), layout.doc_id, "left_anti"
    )
    return RepairedIndex(cleaned_df, write_snapshot(superseded_df, "superseded"))


class StoredIndex:
    """A copy of a metrics index with one document per group, tracking each document's first and last upsert version."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, layout: IndexLayout
    ):
        self._columns = [*layout.keys, *layout.figures]
        self._layout = layout
        table_schema = StructType([schema[name] for name in self._columns])
        table_schema = table_schema.add("first_upsert", LongType()).add(
            "last_upsert", LongType()
        )
        self._table = UpsertTableSink(
            spark,
            path,
            table_schema,
            layout.keys,
            rules={"first_upsert": prefer_stored},
        )

    def load(self, documents: DataFrame) -> None:
        """Upsert the latest document per group from an exported index."""
        self.upsert(get_latest_documents(documents, self._layout))

    def upsert(self, metrics_df: DataFrame) -> DataFrame:
        """Upsert the given groups and return the full index, with each group's `outcome` for this upsert."""
        version = self._table.next_version()
        version_col = F.lit(version).cast("bigint")
        self._table.write(
            metrics_df.withColumns(
                {"first_upsert": version_col, "last_upsert": version_col}
            ),
            version,
        )
        outcome = (
            F.when(F.col("first_upsert") == version_col, "inserted")
            .when(F.col("last_upsert") == version_col, "replaced")
            .otherwise("kept")
        )
        return self._table.read().select(*self._columns, outcome.alias("outcome"))
