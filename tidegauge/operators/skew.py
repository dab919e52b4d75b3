"""Skew-aware aggregation that uses a single shuffle where possible, without sending a hot key to one task.

Multi-stage aggregation spreads a hot key over many tasks and pre-aggregates before each shuffle. With many small keys,
pre-aggregation barely reduces the data and every stage reshuffles it, so those keys are cheaper to shuffle just once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A partition is skewed if its row count exceeds this multiple of the mean partition size after pre-aggregation.
_SKEW_FACTOR = 1.5
# Maps cannot be hashed or sorted, and `hash` distinguishes strings that are equal under their collation.
_GROUP_BY_ONLY_TYPES = re.compile(r"map<|string collate ")


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    in_place: Callable[[DataFrame], DataFrame],
    in_steps: Callable[[DataFrame], DataFrame],
    distinct: Sequence[str] = (),
    fan_out: int = 1,
) -> DataFrame:
    """Aggregate by key, routing each key to one of two equivalent aggregation functions based on skew.

    A first pass counts the rows per shuffle partition. Skewed partitions, which contain a hot key or many duplicates on
    `keys` and `distinct`, go to the multi-stage `in_steps`. The rest are repartitioned by key and go to `in_place`. If
    that expands each row into `fan_out` rows, they use `fan_out` times the session's shuffle partition count.

    Only partition IDs are broadcast. The input is scanned up to three times, so it should be materialized.
    """
    if _GROUP_BY_ONLY_TYPES.search(df.schema.simpleString()):
        return in_steps(df)
    num_partitions = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * fan_out
    )
    tagged_df = df.withColumn(
        "_partition", F.pmod(F.hash(*keys), F.lit(num_partitions))
    )
    partition_sizes = tagged_df.groupBy("_partition").agg(
        F.count("*").alias("_rows"),
        F.approx_count_distinct(F.xxhash64(*keys, *distinct), rsd=0.1).alias("_merged"),
    )
    partition_stats = partition_sizes.selectExpr(
        "*", f"sum(_merged) OVER () / {num_partitions} AS _even_share"
    )
    skewed_partitions = F.broadcast(
        partition_stats.filter(f"_rows > {_SKEW_FACTOR} * _even_share").select(
            "_partition"
        )
    )
    non_skewed_df = tagged_df.join(skewed_partitions, "_partition", "left_anti").drop(
        "_partition"
    )
    skewed_df = tagged_df.join(skewed_partitions, "_partition", "left_semi").drop(
        "_partition"
    )
    return in_place(non_skewed_df.repartition(num_partitions, *keys)).union(
        in_steps(skewed_df)
    )
