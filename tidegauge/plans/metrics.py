"""Parse and classify SQL expressions to choose an aggregation strategy for a profile."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import functions as F

from tidegauge.operators.profile import pivot_conditions
from tidegauge.operators.slices import Metric
from tidegauge.settings import Pivot

# Spark SQL aggregate aliases, mapped to their canonical names.
_FUNCTION_ALIASES = {
    "mean": "avg",
    "std": "stddev_samp",
    "stddev": "stddev_samp",
    "variance": "var_samp",
}
_MERGEABLE_FUNCTIONS = "|".join(
    [
        "count_if|count|sum|avg|min|max|var_pop|var_samp|stddev_pop|stddev_samp",
        *_FUNCTION_ALIASES,
    ]
)
_MERGEABLE_CALL = re.compile(
    rf"""\s* (?: (?P<distinct> count \s* \( \s* distinct \b) | (?P<function> {_MERGEABLE_FUNCTIONS}) \s* \( )
        (?P<value> .+ ) \) (?: \s* as \s+ (?: \w+ | `[^`]+` ) )? \s*""",
    re.IGNORECASE | re.VERBOSE | re.DOTALL,
)
_CALL_START = re.compile(rf"(?<![\w.])(?:{_MERGEABLE_FUNCTIONS})\s*\(", re.IGNORECASE)
_ALIAS = re.compile(r"\bas\s+(\w+|`[^`]+`)\s*$", re.IGNORECASE)
# Subqueries and OVER/FILTER clauses change a call's input rows, and SQL comments can disable the call.
_UNSUPPORTED_SYNTAX = re.compile(r"\b(select|from|over|filter)\b|--|/\*", re.IGNORECASE)
_INNERMOST_PARENS = re.compile(r"\([^()]*\)")
# Rejected at the top level of an argument: an unmatched parenthesis, a second argument, a wildcard, DISTINCT/ALL
# or a comment.
_UNSUPPORTED_ARGUMENT = re.compile(
    r"[(),]|\*\s*$|^\s*(\*|distinct\b|all\b)|--|/\*", re.IGNORECASE
)
_QUOTED_TEXT = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""")
_DISTINCT_CALL = re.compile(r"\(\s*distinct\b", re.IGNORECASE)
_ANALYTIC_CALL = re.compile(r"\bover\s*\(", re.IGNORECASE)


def parse_metrics(
    aggregations: Sequence[str], pivot: Pivot | None = None
) -> list[Metric] | None:
    """Parse the aggregations and pivot columns into metrics, or return None if any is not mergeable.

    The count, conditional count, distinct count, sum, mean, minimum, maximum, variance and standard deviation of a
    single expression can all be merged from partial aggregates.
    """
    metrics = list(map(_parse_metric, aggregations))
    if pivot is not None:
        base = _parse_metric(f"{pivot.function}({pivot.measure})")
        conditions = pivot_conditions(pivot.field, pivot.values, others=pivot.others)
        metrics += [
            base and Metric(base.function, F.when(condition, base.value))
            for _, condition in conditions
        ]
    return metrics if all(metrics) else None


def extract_mergeable_calls(aggregations: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return the deduplicated mergeable calls with aliases, and the aggregations rewritten to use those aliases.

    `max(a) - min(a) AS a_range` gives the calls `max(a) AS _call_0` and `min(a) AS _call_1`, and `_call_0 - _call_1`.
    """
    aliases: dict[str, str] = {}
    rewritten_exprs = []
    for text in aggregations:
        rewritten, offset = "", 0
        for start, end in _find_call_spans(text):
            rewritten += f" {text[offset:start]} " + aliases.setdefault(
                text[start:end], f"_call_{len(aliases)}"
            )
            offset = end
        rewritten_exprs.append(f"{rewritten} {_ALIAS.sub('', text[offset:])}")
    return [f"{call} AS {alias}" for call, alias in aliases.items()], rewritten_exprs


def _find_call_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of the outermost mergeable calls in a valid SQL expression."""
    masked_sql = _QUOTED_TEXT.sub(lambda match: "_" * len(match[0]), text)
    end = 0
    while not _UNSUPPORTED_SYNTAX.search(masked_sql) and (
        call := _CALL_START.search(masked_sql, end)
    ):
        depth, end = 1, call.end()
        while depth and end < len(masked_sql):
            depth = depth + (masked_sql[end] == "(") - (masked_sql[end] == ")")
            end = end + 1
        yield call.start(), end


def _parse_metric(text: str) -> Metric | None:
    call = _MERGEABLE_CALL.fullmatch(text)
    if not call:
        return None
    function = (call["function"] or "count_distinct").lower()
    argument = (
        "1" if function == "count" and call["value"].strip() == "*" else call["value"]
    )
    top_level_sql = _QUOTED_TEXT.sub("_", argument)
    replaced = True
    while replaced:
        top_level_sql, replaced = _INNERMOST_PARENS.subn("_", top_level_sql)
    if _UNSUPPORTED_ARGUMENT.search(top_level_sql):
        return None
    if function == "count_if":
        return Metric("count", F.when(F.expr(argument).cast("boolean"), 1))
    return Metric(_FUNCTION_ALIASES.get(function, function), F.expr(argument))


def uses_distinct(aggregations: Sequence[str]) -> bool:
    """Return whether any aggregation uses DISTINCT."""
    return any(
        _DISTINCT_CALL.search(_QUOTED_TEXT.sub("", text)) for text in aggregations
    )


def uses_window_functions(expressions: Sequence[str]) -> bool:
    """Return whether any expression has an OVER clause."""
    return any(
        _ANALYTIC_CALL.search(_QUOTED_TEXT.sub("", text)) for text in expressions
    )
