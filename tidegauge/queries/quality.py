"""Data quality queries: duplicates, missing values, cardinality, spelling variants and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.windows import DAILY_WINDOWS
from tidegauge.operators.duplicates import count_duplicates, find_duplicate_ids
from tidegauge.operators.fields import (
    compute_completeness,
    summarize_fields,
    count_json_keys,
    get_most_frequent_values,
    find_spelling_variants,
)
from tidegauge.operators.profile import with_window_start
from tidegauge.queries import sql
from tidegauge.queries.feeds import (
    STANDARD_WINDOWS,
    read_daily_transactions,
    read_transactions,
)
from tidegauge.record_types import TRANSACTION
from tidegauge.sources.tables import read_table
from tidegauge.sources.topics import PAYLOAD

_FIELDS = list(TRANSACTION.fields)


def duplicate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, distinct and duplicated ids, and the maximum occurrences of any id, per window and country."""
    return count_duplicates(
        read_transactions(spark, sf_dir),
        "time_field",
        STANDARD_WINDOWS,
        ["country"],
        "id",
    )


DUPLICATE_IDS_SQL = f"""
SELECT window_start, window_end, country, sum(copies)::BIGINT AS id_count, count(id) AS unique_ids,
       id_count - unique_ids AS duplicate_count, count(*) FILTER (copies > 1) AS repeated_ids, max(copies) AS max_copies
FROM (SELECT window_start, window_end, country, id, count(id) AS copies FROM {sql.WINDOWED_TRANSACTIONS} GROUP BY ALL)
GROUP BY window_start, window_end, country
"""


def duplicate_id_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate ids, distinguishing exact duplicates from ids reused with different content."""
    content_fields = [field for field in _FIELDS if field != "id"]
    return find_duplicate_ids(
        read_transactions(spark, sf_dir), "id", content_fields, "received_at"
    )


DUPLICATE_ID_REPORT_SQL = f"""
SELECT id, count(*) AS copies, count(DISTINCT (time_field, amount, country, quantity, channel, account_id)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {sql.TRANSACTIONS} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How complete each field is, by day of arrival so that records without an event time are covered too."""
    return compute_completeness(
        read_daily_transactions(spark, sf_dir, "received_at"), ["window_start"], _FIELDS
    )


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT received_at::DATE::TIMESTAMP AS window_start, '{field}' AS field_name, count(*) AS row_count,
               count(*) - count({field}) AS null_count,
               count(*) FILTER (regexp_full_match({field}::VARCHAR, ' *')) AS blank_count,
               (row_count - null_count - blank_count) / row_count AS filled_share
        FROM {sql.TRANSACTIONS} GROUP BY window_start"""
    for field in _FIELDS
)


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the nulls, cardinality, skew and range of each transaction field to help choose dimensions and keys."""
    return summarize_fields(read_transactions(spark, sf_dir), _FIELDS)


_MEASURES = {
    "string": "length(v)",
    "timestamp": "v::DATE - DATE '1970-01-01'",
    "float": "if(isfinite(v), v, NULL)",
    "bigint": "v",
}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field}' AS field_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
               coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS value_count, count(v) AS distinct_count,
               coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
               min({_MEASURES[data_type]})::DOUBLE AS min_measure, max({_MEASURES[data_type]})::DOUBLE AS max_measure
        FROM (SELECT {field} AS v, count(*) AS n FROM {sql.TRANSACTIONS} GROUP BY v)"""
    for field, data_type in TRANSACTION.fields.items()
)


def payload_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count JSON keys and value types per day and topic to detect drift that a fixed schema would hide."""
    messages_df = with_window_start(
        read_table(spark, sf_dir, "topic_messages"), "broker_time", DAILY_WINDOWS
    )
    return count_json_keys(messages_df, ["window_start", "topic"], PAYLOAD)


PAYLOAD_KEY_PROFILE_SQL = f"""
SELECT window_start, topic, key_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                 WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS value_type,
       count(*) AS message_count
FROM (SELECT window_start, topic, partition_no, msg_offset, key_name, arg_max(kind, place) AS kind
      FROM (SELECT make_timestamp(epoch_us(broker_time))::DATE::TIMESTAMP AS window_start, topic, partition_no,
                   msg_offset, unnest(json_keys(document)) AS key_name, unnest(json_type(document, '$.*')) AS kind,
                   unnest(range(len(json_keys(document)))) AS place
            FROM {sql.topic_documents("true")})
      GROUP BY ALL)
GROUP BY ALL
"""


def label_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spelling variants that split a country or channel across groups, and flag the most frequent variant."""
    return find_spelling_variants(
        read_transactions(spark, sf_dir), ["country", "channel"]
    )


LABEL_VARIANTS_SQL = """
SELECT field_name, spelling, upper(trim(nfc_normalize(replace(spelling, 'ß', 'ss')), ' ')) AS normal_form, row_count,
       row_number() OVER (PARTITION BY field_name, normal_form ORDER BY row_count DESC, spelling) = 1 AS is_main
FROM (SELECT field_name, spelling, count(*) AS row_count
      FROM (UNPIVOT txn_records ON country, channel INTO NAME field_name VALUE spelling) GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY field_name, normal_form) > 1
"""


def dominant_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct channels and the most frequent channel and quantity per day and country."""
    group_keys = ["window_start", "country"]
    top_values_df = get_most_frequent_values(
        read_daily_transactions(spark, sf_dir),
        group_keys,
        ["channel", "quantity"],
        listed=["channel"],
    )
    return top_values_df.selectExpr(
        *group_keys,
        "channel_values AS channels",
        "top_channel",
        "top_channel_rows",
        "top_quantity",
    )


DOMINANT_VALUES_SQL = f"""
SELECT window_start, country,
       coalesce(list(DISTINCT channel ORDER BY channel) FILTER (channel IS NOT NULL), []) AS channels,
       first(channel ORDER BY channel_rows DESC, channel) AS top_channel, max(channel_rows) AS top_channel_rows,
       first(quantity ORDER BY quantity_rows DESC, quantity) AS top_quantity
FROM (SELECT *, count(channel) OVER (PARTITION BY window_start, country, channel) AS channel_rows,
             count(quantity) OVER (PARTITION BY window_start, country, quantity) AS quantity_rows
      FROM {sql.DAILY_TRANSACTIONS})
GROUP BY window_start, country
"""


def nested_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate basket counts, totals, units and distinct SKUs per day and device type.

    Entries are exploded to aggregate in a single pass. Basket-level values count only on each basket's first entry.
    """
    baskets_df = with_window_start(
        read_table(spark, sf_dir, "basket_records"), "placed_at", DAILY_WINDOWS
    ).selectExpr(
        "window_start",
        "buyer.device.kind AS device_kind",
        "buyer.loyal",
        "array_contains(marks, 'gift') AS gift",
        "total",
        "arrays_zip(entries.sku, entries.units) AS entries",
    )
    entries_df = baskets_df.selectExpr(
        "*", "posexplode_outer(entries) AS (position, entry)"
    )
    per_sku_df = (
        entries_df.withColumn("leads", F.expr("coalesce(position, 0) = 0"))
        .groupBy("window_start", "device_kind", "entry.sku")
        .agg(
            F.expr("count_if(leads) AS basket_count"),
            F.expr("count_if(leads AND loyal) AS loyal_baskets"),
            F.expr("count_if(leads AND gift) AS gift_baskets"),
            F.expr("sum(if(leads, total, NULL)) AS total_sum"),
            F.expr("sum(coalesce(entry.units, 0)) AS unit_count"),
        )
    )
    return per_sku_df.groupBy("window_start", "device_kind").agg(
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("basket_count", "loyal_baskets", "gift_baskets")
        ),
        F.sum("total_sum")
        .cast(per_sku_df.schema["total_sum"].dataType)
        .alias("total_sum"),
        F.sum("unit_count").alias("unit_count"),
        F.count("sku").alias("unique_skus"),
    )


NESTED_PROFILE_SQL = """
SELECT make_timestamp(epoch_us(placed_at))::DATE::TIMESTAMP AS window_start, buyer.device.kind AS device_kind,
       count(*) AS basket_count, count(*) FILTER (buyer.loyal) AS loyal_baskets,
       count(*) FILTER (list_contains(marks, 'gift')) AS gift_baskets, sum(total)::DECIMAL(22, 2) AS total_sum,
       coalesce(sum(list_sum([entry.units FOR entry IN entries])), 0)::BIGINT AS unit_count,
       list_unique(flatten(list([entry.sku FOR entry IN entries]))) AS unique_skus
FROM basket_records WHERE placed_at IS NOT NULL GROUP BY window_start, device_kind
"""
