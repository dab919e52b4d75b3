"""Subqueries and expressions shared by the `_SQL` statements. All timestamps are timezone-naive UTC."""

from __future__ import annotations

TRANSACTIONS = """(
    SELECT * REPLACE (make_timestamp(epoch_us(time_field)) AS time_field, amount::DOUBLE AS amount,
                      make_timestamp(epoch_us(received_at)) AS received_at)
    FROM txn_records)"""

DAILY_TRANSACTIONS = f"""(
    SELECT *, time_field::DATE::TIMESTAMP AS window_start FROM {TRANSACTIONS} WHERE time_field IS NOT NULL)"""

DAILY_AMOUNTS = f"(SELECT * FROM {DAILY_TRANSACTIONS} WHERE isfinite(amount))"


def json_object(text: str) -> str:
    """Build an expression that returns `text` if it is a single JSON object, or null otherwise."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_integer(document: str, key: str) -> str:
    """Build an expression that returns the 64-bit JSON integer at `key`, or null for any other value."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast({document} ->> '$.{key}' AS BIGINT) END"""


def json_number(document: str, key: str, sql_type: str) -> str:
    """Build an expression that returns the JSON number at `key` as `sql_type`, or null for any other value."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast({document} ->> '$.{key}' AS {sql_type}) END"""


def epoch_millis(millis: str) -> str:
    """Build an expression that converts epoch milliseconds to a timestamp, or null outside the years 1970 to 9998."""
    return f"epoch_ms(CASE WHEN {millis} BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-01-01') - 1 THEN {millis} END)"


def topic_documents(condition: str) -> str:
    """Build a subquery of matching broker messages, with the payload as `document` if it is a single JSON object."""
    return f"(SELECT *, {json_object('try(decode(msg_value))')} AS document FROM topic_messages WHERE {condition})"


def decoded_transactions(relation: str) -> str:
    """Build a subquery that adds the transaction fields parsed from each row's `document`."""
    return f"""(
        SELECT *, document ->> '$.id' AS id, {epoch_millis(json_integer("document", "timeField"))} AS time_field,
               {json_number("document", "amount", "FLOAT")} AS amount, document ->> '$.country' AS country,
               {json_integer("document", "quantity")} AS quantity, document ->> '$.channel' AS channel,
               {json_integer("document", "accountId")} AS account_id
        FROM {relation})"""


def windowed(
    relation: str, window_minutes: int = 12 * 60, slide_minutes: int = 4 * 60
) -> str:
    """Build a subquery that repeats each row per window containing its `time_field`, adding the window bounds."""
    window_us = window_minutes * 60_000_000
    slide_us = slide_minutes * 60_000_000
    return f"""(
        SELECT *, make_timestamp(start_us) AS window_start, make_timestamp(start_us + {window_us}) AS window_end
        FROM (SELECT *, unnest(range(us - (us % {slide_us} + {slide_us}) % {slide_us}, us - {window_us}, -{slide_us})) AS start_us
              FROM (SELECT *, epoch_us(time_field) AS us FROM {relation} WHERE time_field IS NOT NULL)))"""


def is_closed(relation: str, delay: str = "30 minutes") -> str:
    """Build a predicate for windows that end at least `delay` before the maximum event time in `relation`."""
    return (
        f"window_end <= (SELECT max(time_field) FROM {relation}) - INTERVAL '{delay}'"
    )


def watermarks(relation: str) -> str:
    """Build a subquery that computes the watermark before and after each delivery."""
    return f"""(
        SELECT *, lag(watermark_after) OVER (ORDER BY delivery_no) AS watermark_before
        FROM (SELECT delivery_no,
                     max(max(time_field)) OVER (ORDER BY delivery_no) - INTERVAL '30 minutes' AS watermark_after
              FROM {relation} GROUP BY delivery_no))"""


def windowed_excluding_late(
    relation: str, window_minutes: int = 12 * 60, slide_minutes: int = 4 * 60
) -> str:
    """Build a `windowed` subquery that excludes windows already closed when the row's delivery arrived."""
    return f"""(
        SELECT * FROM {windowed(relation, window_minutes, slide_minutes)} JOIN {watermarks(relation)} USING (delivery_no)
        WHERE watermark_before IS NULL OR window_end > watermark_before)"""


MESSAGES = decoded_transactions(topic_documents("topic = 'models'"))
WINDOWED_TRANSACTIONS = windowed(TRANSACTIONS)
