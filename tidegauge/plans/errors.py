"""Validation errors that identify the invalid setting."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class SettingError(ValueError):
    """Raised when an invalid setting prevents a job from running."""

    def __init__(self, setting: str, reason: str):
        super().__init__(f"{setting}: {reason}")
        self.setting = setting
        self.reason = reason


def require(condition: object, setting: str, reason: str) -> None:
    """Raise `SettingError` for `setting` unless the condition holds."""
    if not condition:
        raise SettingError(setting, reason)


@contextmanager
def blame(setting: str) -> Iterator[None]:
    """Re-raise parsing and analysis errors from the block as a `SettingError` for `setting`."""
    try:
        yield
    except SettingError:
        raise
    except (AnalysisException, ValueError) as error:
        raise SettingError(setting, str(error).strip().splitlines()[0]) from error
