"""Join a large DataFrame to a lookup table of statistics computed from it in an earlier pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import null_safe_join, quoted
from tidegauge.storage import SharedPath, session_folder

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
SALTS = 64


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with few rows per join key. `is_small` is true if its size permits a broadcast join."""

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    def join(
        self, rows: DataFrame, columns: Sequence[str], weight_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Inner join `rows` to the lookup table, adding `columns`.

        A small table is broadcast to avoid a shuffle. A large one needs a salted shuffle join: rows that differ only in
        `weight_cols` are pre-aggregated, then salted by row hash to spread hot keys over `SALTS` tasks. The lookup
        table is replicated for each salt.
        """
        lookup_df = self.table.select(*self.keys, *columns)
        if self.is_small:
            return null_safe_join(rows, F.broadcast(lookup_df), self.keys)
        group_cols = [quoted(name) for name in rows.columns if name not in weight_cols]
        if weight_cols:
            rows = rows.groupBy(*group_cols).agg(
                *(F.sum(name).alias(name) for name in weight_cols)
            )
        salted_df = rows.withColumn("_salt", F.pmod(F.hash(*group_cols), F.lit(SALTS)))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
        return null_safe_join(salted_df, replicated_df, [*self.keys, "_salt"]).drop(
            "_salt"
        )

    def pruning(self, rows: DataFrame, key: str) -> DataFrame:
        """Enable dynamic partition pruning on the partition column `key` if the lookup table is small."""
        if not self.is_small:
            return rows
        # Dynamic partition pruning requires a plain equi-join and a filter on the small side.
        partition_values = self.table.groupBy(key).count().filter("count > 0")
        return rows.join(F.broadcast(partition_values), key, "left_semi")


def write_lookup(df: DataFrame, keys: Sequence[str], label: str) -> LookupTable:
    """Materialize `df` in shared storage so that it survives executor loss and its size can be measured."""
    spark = df.sparkSession
    path = f"{session_folder(spark, label)}/rows"
    # Disable compression and dictionary encoding so that the file size approximates the in-memory size.
    df.write.options(
        compression="none", **{"parquet.enable.dictionary": "false"}
    ).parquet(path)
    is_small = SharedPath(spark, path).size() <= MAX_BROADCAST_BYTES
    return LookupTable(spark.read.schema(df.schema).parquet(path), keys, is_small)
