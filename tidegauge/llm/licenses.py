"""Fuzzy matching of short license notices.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A single Aho-Corasick
pass finds the seeds, and each candidate is verified by matching with a bounded edit distance. Texts and notices are
normalized to words joined by single spaces, so case, punctuation and line breaks do not count as edits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column

from tidegauge.llm.texts import tokenize_words, make_row_udf, utf8_bytes

_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

_SCAN_TYPE = """struct<n_words: long, matches: array<struct<
    label: string, phrase: string, edits: int, score: double, word: long, start: long, end: long>>>"""


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies the license `label`, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# The names of the three most common licenses.
LICENSE_NAMES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)

# LICENSE_NAMES plus the names and opening phrases of other common licenses and rights statements.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("public-domain", "into the public domain", 2),
    Notice("proprietary", "all rights reserved", 2),
)


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    edits: int
    notice: int


class NoticeScanner:
    """Finds notices in text using a seed automaton and fuzzy verification patterns."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("at least one notice is needed")
        self._notices = notices
        self._phrases = [
            b" ".join(tokenize_words(notice.phrase.encode())).decode()
            for notice in notices
        ]
        self._seeds = ahocorasick.Automaton()
        self._patterns = []
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            if not 0 <= notice.max_edits < len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} cannot have {notice.max_edits} edits"
                )
            boundaries = [
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, end in itertools.pairwise(boundaries):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
            self._patterns.append(
                [
                    _compile_fuzzy_pattern(phrase, edits)
                    for edits in range(notice.max_edits + 1)
                ]
            )
        self._seeds.make_automaton()

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its matches, ordered by position."""
        words = tokenize_words(data)
        normalized = b" ".join(words).decode(errors="replace")
        candidates = {
            (notice_idx, last_pos + 1 - end)
            for last_pos, entries in self._seeds.iter(normalized)
            for notice_idx, end in entries
        }
        matches = _resolve_overlapping_matches(
            {
                match
                for candidate in candidates
                for match in self._verify(normalized, *candidate)
            }
        )
        return len(words), (
            list(self._report(matches, normalized, data)) if matches else []
        )

    def _verify(
        self, normalized: str, notice_idx: int, expected_start: int
    ) -> Iterator[_NoticeMatch]:
        """Yield word-aligned spans near `expected_start` that are within the notice's maximum edit distance."""
        max_edits = self._notices[notice_idx].max_edits
        length = len(self._phrases[notice_idx])
        window = range(expected_start - max_edits, expected_start + max_edits + 1)
        starts = [
            pos
            for pos in window
            if pos == 0 or 0 < pos < len(normalized) and normalized[pos - 1] == " "
        ]
        ends = [
            pos + length
            for pos in window
            if pos + length == len(normalized)
            or normalized.startswith(" ", max(pos + length, 0))
        ]
        for start, end in itertools.product(starts, ends):
            for edits, pattern in enumerate(self._patterns[notice_idx]):
                if pattern.fullmatch(normalized[start:end]):
                    yield _NoticeMatch(start, end, edits, notice_idx)
                    break

    def _report(
        self, matches: list[_NoticeMatch], normalized: str, data: bytes
    ) -> Iterator[tuple]:
        """Map matches in the normalized text to word indices and spans in the original text."""
        text = data.decode(errors="replace")
        words = _WORD_PATTERN.finditer(text)
        first_word = next(words)
        word_idx = 0
        prev_start = 0
        for match in matches:
            for _ in range(normalized.count(" ", prev_start, match.start)):
                first_word, word_idx = next(words), word_idx + 1
            prev_start = match.start
            *_, last_word = itertools.islice(
                _WORD_PATTERN.finditer(text, first_word.start()),
                normalized.count(" ", match.start, match.end) + 1,
            )
            notice = self._notices[match.notice]
            score = 1 - match.edits / len(self._phrases[match.notice])
            yield notice.label, notice.phrase, match.edits, score, word_idx, first_word.start(), last_word.end()


def _compile_fuzzy_pattern(phrase: str, max_edits: int) -> regex.Pattern:
    return regex.compile(
        f"(?:{regex.escape(phrase)}){{e<={max_edits}}}"
        if max_edits
        else regex.escape(phrase)
    )


def _resolve_overlapping_matches(matches: set[_NoticeMatch]) -> list[_NoticeMatch]:
    """Deduplicate overlapping matches per notice, keeping the one with the fewest edits and all exact matches."""
    matches_by_notice: dict[int, list[_NoticeMatch]] = {}
    for match in sorted(matches):
        accepted = matches_by_notice.setdefault(match.notice, [])
        if (
            not accepted
            or accepted[-1].end <= match.start
            or accepted[-1].edits == match.edits == 0
        ):
            accepted.append(match)
        elif match.edits < accepted[-1].edits:
            accepted[-1] = match
    return sorted(itertools.chain(*matches_by_notice.values()))


def find_license_notices(
    text_col: str = "text", notices: Sequence[Notice] = NOTICES
) -> Column:
    """Return a struct column of the full text's `n_words` and all its `matches`, in order. No shuffle is required.

    Matches are aligned to word boundaries. Each has the notice's `label` and `phrase`, the number of `edits`, a `score`
    (1 - edits / normalized phrase length), the index of its first `word`, and its span [`start`, `end`) in code points
    of the original text. Indices and offsets are zero-based. A null or empty text has no words and no matches.
    """
    return make_row_udf(_SCAN_TYPE, NoticeScanner(notices).scan)(utf8_bytes(text_col))
