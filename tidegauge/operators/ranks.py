"""Exact ranks of values within groups of any size.

Spark's `percentile` and ordered windows both process an entire group in a single task. This module instead splits each
group's values into ordered ranges (bands). A first pass counts the rows per band to get its rank offset in the group,
and oversized bands are split again. Values are then sorted within each band, only for the bands the caller selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.operators.lookup import LookupTable, write_lookup

# Maximum number of values to sort in a single task.
MAX_BAND_ROWS = 1_000_000

# The initial split is logarithmic, with 16 bands per power of two on either side of zero. The offset keeps the band
# index positive for the smallest doubles.
_INITIAL_BAND_EXPR = "if(_value = 0, 0, bigint(signum(_value)) * (floor(log2(abs(_value)) * 16) + 20000))"
# An oversized band is split into this many equal-width sub-bands per multiple of the row limit.
_PARTS_PER_EXCESS = 16


@dataclass(frozen=True)
class Sample:
    """The rows of a group that match `condition`, with columns giving the rank of a value or band among them."""

    name: str
    condition: Column

    @property
    def below(self) -> Column:
        """The number of sample rows with a smaller value."""
        return F.col(f"{self.name}_below")

    @property
    def up_to(self) -> Column:
        """The cumulative number of sample rows up to and including the current value or band."""
        return F.expr(f"{self.name}_below + {self.name}_at")

    @property
    def total(self) -> Column:
        """The total number of sample rows in the group."""
        return F.col(f"{self.name}_total")


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    samples: Sequence[Sample],
    band_filter: Column,
    max_band_rows: int = MAX_BAND_ROWS,
) -> DataFrame:
    """Return one row per group and distinct `_value`, with its rank in each sample and the group maximum `_greatest`.

    `value` must be finite, or null to skip a row. `band_filter` is a predicate on a band's rank columns that selects
    the bands whose values are returned. It may compare a band with others in the same group.
    """
    indicators = {
        f"{sample.name}_at": F.when(sample.condition, 1).otherwise(0)
        for sample in samples
    }
    weight_cols = ["_rows", *indicators]
    rank_cols = [
        *(
            f"{sample.name}_{suffix}"
            for sample in samples
            for suffix in ("below", "total")
        ),
        "_greatest",
    ]
    counts = [F.sum(name).alias(name) for name in indicators]
    band_stats = [
        F.sum("_rows").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]
    needs_split = F.expr(f"_size > {max_band_rows} AND _low < _high")
    sub_band = F.expr(
        f"floor((_value - _low) / (_high - _low) * _size / {max_band_rows} * {_PARTS_PER_EXCESS})"
    )

    values = (
        df.withColumns({"_value": value, "_rows": F.lit(1), **indicators})
        .filter("_value IS NOT NULL")
        .select(
            *keys, "_value", *weight_cols, F.expr(_INITIAL_BAND_EXPR).alias("_band_0")
        )
    )
    group_window = Window.partitionBy(*keys)
    initial_bands = (
        values.groupBy(*keys, "_band_0")
        .agg(*counts, *band_stats)
        .withColumns(
            {"_greatest": F.max("_high").over(group_window)}
            | {
                f"{sample.name}_total": F.sum(f"{sample.name}_at").over(group_window)
                for sample in samples
            }
            | {f"{sample.name}_below": F.lit(0) for sample in samples}
        )
    )
    bands = _select_target_bands(
        initial_bands, [*keys, "_band_0"], samples, band_filter
    )

    while not bands.table.filter(needs_split).isEmpty():
        band_keys = [*bands.keys, f"_band_{len(bands.keys) - len(keys)}"]
        split_df = bands.join(
            values, [*rank_cols, "_size", "_low", "_high"], weight_cols
        )
        split_df = split_df.withColumn(band_keys[-1], F.when(needs_split, sub_band))
        bands = _select_target_bands(
            split_df.groupBy(*band_keys, *rank_cols).agg(*counts, *band_stats),
            band_keys,
            samples,
            band_filter,
        )
        values = split_df.select(*band_keys, "_value", *weight_cols)

    value_counts = (
        bands.join(values, rank_cols, weight_cols)
        .groupBy(*bands.keys, *rank_cols, "_value")
        .agg(*counts)
    )
    return _with_rank_offsets(value_counts, [*bands.keys, "_value"], samples).select(
        *keys, "_value", *indicators, *rank_cols
    )


def _select_target_bands(
    bands: DataFrame,
    keys: Sequence[str],
    samples: Sequence[Sample],
    band_filter: Column,
) -> LookupTable:
    target_bands = (
        _with_rank_offsets(bands, keys, samples)
        .withColumn("_wanted", band_filter)
        .filter("_wanted")
    )
    return write_lookup(target_bands, keys, "rank_bands")


def _with_rank_offsets(
    df: DataFrame, keys: Sequence[str], samples: Sequence[Sample]
) -> DataFrame:
    """Add the cumulative count of preceding bands or values to the parent's rank offset, ordering by the last key."""
    preceding = (
        Window.partitionBy(*keys[:-1])
        .orderBy(keys[-1])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            f"{sample.name}_below": sample.below
            + F.coalesce(F.sum(f"{sample.name}_at").over(preceding), F.lit(0))
            for sample in samples
        }
    )
