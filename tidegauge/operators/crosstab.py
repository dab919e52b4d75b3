"""Contingency tables of two fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import null_safe_join
from tidegauge.storage import materialize

_LABELS_PER_BATCH = 1_000
_NEGLIGIBLE_CHI_SQUARE = 1e-6


def count_pairs(df: DataFrame, row_field: str, col_field: str) -> DataFrame:
    """Return one row per observed value pair with its `pair_count`. This long format also supports streaming input."""
    return df.groupBy(row_field, col_field).agg(F.count("*").alias("pair_count"))


def crosstab_cells(
    df: DataFrame, row_field: str, col_field: str, weight: str | None = None
) -> DataFrame:
    """Return the zero-filled crosstab in long format: `<row_field>_<col_field>`, `column_label` and `pair_count`.

    `weight` names the count column of pre-aggregated input, such as the pair counts of a stream.

    Missing pairs are filled in after aggregation by exploding the list of column labels for each row. If there are too
    many labels for one list, they are split into batches that are joined to the rows in separate tasks.
    """
    cells = _labelled_cells(df, row_field, col_field, weight)
    labels = cells.select("column_label").distinct()
    num_batches = labels.count() // _LABELS_PER_BATCH + 1
    rows = cells.select("line_label").distinct()
    if num_batches == 1:
        rows = rows.withColumn(
            "_labels", labels.agg(F.collect_list("column_label")).scalar()
        )
    else:
        grouped = labels.groupBy(
            F.expr(f"pmod(hash(column_label), {num_batches}) AS _batch")
        )
        batches = grouped.agg(F.collect_list("column_label").alias("_labels"))
        rows = rows.withColumn(
            "_batch", F.expr(f"explode(sequence(0, {num_batches - 1}))")
        ).join(batches, "_batch")
    all_pairs = rows.select("line_label", F.explode("_labels").alias("column_label"))
    return all_pairs.join(cells, ["line_label", "column_label"], "left").select(
        F.col("line_label").alias(f"{row_field}_{col_field}"),
        "column_label",
        F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
    )


def crosstab_wide(
    df: DataFrame,
    row_field: str,
    col_field: str,
    weight: str | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Return the crosstab in wide format, with one count column per column label in ascending order.

    The first column, `<row_field>_<col_field>`, holds the row label. Spark column names are case-insensitive, so a
    label that differs from an earlier one only by case gets a suffix such as `_2`. The number of labels is unlimited
    unless `max_columns` is set, in which case exceeding it raises `ValueError`.
    """
    cells = _labelled_cells(df, row_field, col_field, weight)
    labels = sorted(
        row[0] for row in cells.select("column_label").distinct().toLocalIterator()
    )
    if max_columns is not None and len(labels) > max_columns:
        raise ValueError(
            f"{col_field} has more than {max_columns} values; use crosstab_cells"
        )
    wide_df = cells.groupBy("line_label").agg(
        F.map_from_entries(
            F.collect_list(F.struct("column_label", "pair_count"))
        ).alias("counts")
    )
    label_name, *names = _deduplicate_column_names(
        [f"{row_field}_{col_field}", *labels]
    )
    label_array = F.lit(labels).cast("array<string>")
    ordered_counts = F.transform(
        label_array, lambda label: F.coalesce(F.col("counts")[label], F.lit(0))
    )
    count_exprs = (f"counts[{i}]" for i in range(len(labels)))
    return (
        wide_df.withColumn("counts", ordered_counts)
        .selectExpr("line_label", *count_exprs)
        .toDF(label_name, *names)
    )


def compute_association(
    df: DataFrame, keys: Sequence[str], row_field: str, col_field: str
) -> DataFrame:
    """Compute Pearson's `chi_square` and `cramers_v` per group, excluding rows where either field is null.

    Also returns each contingency table's `row_count` and its distinct counts, `row_values` and `column_values`. An
    empty cell contributes exactly its expected count to the statistic, and the expected counts sum to `row_count`, so
    only non-empty cells are processed.
    """
    grouped = df.filter(F.isnotnull(row_field) & F.isnotnull(col_field)).groupBy(
        *keys, row_field, col_field
    )
    cells = grouped.agg(F.count("*").alias("_observed"))
    with_totals = cells
    for name, cols in {
        "_row_total": [*keys, row_field],
        "_column_total": [*keys, col_field],
        "row_count": keys,
    }.items():
        with_totals = null_safe_join(
            with_totals, cells.groupBy(*cols).agg(F.sum("_observed").alias(name)), cols
        )

    # Use exact decimals, because the contribution of the empty cells is a small difference of large products.
    row_total, column_total, total = (
        F.col(name).cast("decimal(18,0)")
        for name in ("_row_total", "_column_total", "row_count")
    )
    expected = F.col("_row_total") / F.col("row_count") * F.col("_column_total")
    sums = with_totals.groupBy(*keys, "row_count").agg(
        F.count_distinct(row_field).alias("row_values"),
        F.count_distinct(col_field).alias("column_values"),
        F.sum((F.col("_observed") - expected) ** 2 / expected).alias("_occupied"),
        F.sum(row_total * column_total).alias("_covered"),
    )
    statistic = F.col("_occupied") + (total * total - F.col("_covered")).cast(
        "double"
    ) / F.col("row_count")
    return sums.select(
        *keys,
        "row_count",
        "row_values",
        "column_values",
        F.when(statistic < _NEGLIGIBLE_CHI_SQUARE, 0.0)
        .otherwise(statistic)
        .alias("chi_square"),
    ).selectExpr(
        "*",
        "sqrt(try_divide(chi_square, double(row_count) * (least(row_values, column_values) - 1))) AS cramers_v",
    )


def _labelled_cells(
    df: DataFrame, row_field: str, col_field: str, weight: str | None
) -> DataFrame:
    """Return non-empty cells labelled as in `DataFrame.crosstab`: null as 'null', no backticks in column labels."""
    count = F.count("*") if weight is None else F.sum(weight)
    pairs = df.groupBy(
        F.col(row_field).alias("line"), F.col(col_field).alias("label")
    ).agg(count.alias("pair_count"))
    cells = pairs.groupBy(
        F.expr("coalesce(string(line), 'null') AS line_label"),
        F.expr("replace(coalesce(string(label), 'null'), '`', '') AS column_label"),
    ).agg(F.sum("pair_count").alias("pair_count"))
    return materialize(cells, "crosstab_cells")


def _deduplicate_column_names(labels: Sequence[str]) -> list[str]:
    reserved = {label.lower() for label in labels}
    names: dict[str, str] = {}
    for label in labels:
        name, suffix = label, 1
        while name.lower() in names or (suffix > 1 and name.lower() in reserved):
            suffix += 1
            name = f"{label}_{suffix}"
        names[name.lower()] = name
    return list(names.values())
