"""Event-time windowing using integer arithmetic.

Window number `n` is the half-open interval that starts `n` slides after the epoch. Window numbers keep grouping keys
small, make adjacent windows easy to look up, and are independent of the session time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.columns import floor_div

WINDOW_COLUMNS = ("window_start", "window_end")

# Microseconds per unit. Months and years are excluded because their length varies.
_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}
# Any longer duration would overflow 64 bits when added to the maximum timestamp (the end of the year 9999).
_MAX_DURATION_MICROS = 2**63 - 1 - 253_402_300_800_000_000
_DURATION_TERM_PATTERN = re.compile(
    rf"([0-9]+(?:\.[0-9]+)?)\s+({'|'.join(_UNIT_MICROS)})s?"
)
_DURATION_PATTERN = re.compile(
    rf"(?:interval\s+)?{_DURATION_TERM_PATTERN.pattern}(?:\s+{_DURATION_TERM_PATTERN.pattern})*"
)


def parse_duration_micros(text: str) -> int:
    """Parse an interval string such as `12 hours` or `1 hour 30 minutes` into microseconds."""
    normalized = str(text).strip().lower()
    if not _DURATION_PATTERN.fullmatch(normalized):
        raise ValueError(
            f"{text!r} is not a fixed duration such as '30 minutes'; the longest unit is the week"
        )
    micros = int(
        sum(
            Decimal(count) * _UNIT_MICROS[unit]
            for count, unit in _DURATION_TERM_PATTERN.findall(normalized)
        )
    )
    if micros > _MAX_DURATION_MICROS:
        raise ValueError(f"{text!r} is too long to add to a timestamp")
    return micros


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned tumbling or sliding windows, with `duration` and `slide` in microseconds."""

    duration: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.duration:
            raise ValueError("the slide must be positive and no longer than the window")

    @classmethod
    def of(cls, duration: str, slide: str | None = None) -> Windows:
        """Create windows from interval strings. Omit `slide` for tumbling windows."""
        return cls(
            parse_duration_micros(duration),
            parse_duration_micros(duration if slide is None else slide),
        )

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain any one timestamp."""
        return -(-self.duration // self.slide)

    def last_number(self, timestamp: Column | str) -> Column:
        """Return the number of the latest window containing `timestamp`."""
        return floor_div(F.unix_micros(timestamp), self.slide)

    def first_number(self, timestamp: Column | str) -> Column:
        """Return the number of the earliest window containing `timestamp`."""
        return floor_div(
            F.unix_micros(timestamp) - (self.duration - self.slide), self.slide
        )

    def each_number(self, timestamp: Column | str) -> Column:
        """Return a window number column that yields one row per window containing `timestamp`."""
        if self.overlap == 1:
            return self.last_number(timestamp)
        return F.explode(
            F.sequence(self.first_number(timestamp), self.last_number(timestamp))
        )

    def last_closed(self, max_event_time: Column | str, delay: int) -> Column:
        """Return the number of the latest window ending at least `delay` microseconds before `max_event_time`."""
        return floor_div(
            F.unix_micros(max_event_time) - (delay + self.duration), self.slide
        )

    def start(self, window_number: Column) -> Column:
        """Return the window's start timestamp (inclusive)."""
        return F.timestamp_micros(window_number * self.slide)

    def end(self, window_number: Column) -> Column:
        """Return the window's end timestamp (exclusive)."""
        return F.timestamp_micros(window_number * self.slide + self.duration)

    def bounds(self, window_number: Column) -> list[Column]:
        """Return the `window_start` and `window_end` columns of a window."""
        return [
            self.start(window_number).alias("window_start"),
            self.end(window_number).alias("window_end"),
        ]


DAILY_WINDOWS = Windows.of("1 day")
WEEKLY_WINDOWS = Windows.of("1 week")
