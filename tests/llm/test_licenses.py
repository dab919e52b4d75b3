from __future__ import annotations

import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import write_corpus
from tidegauge.llm.licenses import LICENSE_NAMES, NOTICES, Notice, NoticeScanner
from tidegauge.llm.queries import license_scan

# Synthetic test data: words from license notices, some deliberately misspelled.
WORD_FRAGMENTS = "mit MIT License license licence licenses apache apach general public pubic submit é İ 0".split()
SEPARATORS = [" ", " ", "", "_\n", "\xa0"]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([*WORD_FRAGMENTS, "general public"]),
            st.sampled_from(SEPARATORS),
        )
    )
)
def test_exact_matches_agree_with_brute_force_phrase_search(fragments):
    text = "".join(itertools.chain(*fragments))
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    phrases = {notice.label: notice.phrase.split() for notice in LICENSE_NAMES}
    candidates = itertools.product(range(len(tokens)), phrases.items())
    expected = [
        (pos, label)
        for pos, (label, phrase) in candidates
        if tokens[pos : pos + len(phrase)] == phrase
    ]
    count, matches = NoticeScanner(LICENSE_NAMES).scan(text.encode())
    assert (
        count == len(tokens)
        and [(pos, label) for label, _, edits, _, pos, *_ in matches if not edits]
        == expected
    )


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(NOTICES),
    st.lists(
        st.tuples(st.integers(0, 50), st.integers(0, 1), st.text("el ", max_size=1))
    ),
)
def test_notice_matches_iff_a_token_span_is_within_max_edit_distance(notice, edits):
    text = notice.phrase
    for pos, num_deleted, inserted in edits[:6]:
        text = (
            text[: pos % len(text)] + inserted + text[pos % len(text) + num_deleted :]
        )
    tokens = ["a", *text.split(), "b"]
    spans = (
        " ".join(tokens[start:end])
        for start, end in itertools.combinations(range(len(tokens) + 1), 2)
    )
    candidates = (span for span in spans if abs(len(span) - len(notice.phrase)) < 6)
    min_distance = min(
        (edit_distance(span, notice.phrase) for span in candidates), default=6
    )
    _, matches = NoticeScanner([notice]).scan(" ".join(tokens).encode())
    assert [match[2] for match in matches] == (
        [min_distance] if min_distance <= notice.max_edits else []
    )


def test_match_span_covers_notice_in_original_text():
    text = "Éé — see the  GENERAL\n  Pubic-Licence; MIT license."
    _, matches = NoticeScanner(NOTICES).scan(text.encode())
    result = [
        (label, edits, pos, text[start:end])
        for label, _, edits, _, pos, start, end in matches
    ]
    assert result == [
        ("gpl", 2, 4, "GENERAL\n  Pubic-Licence"),
        ("mit", 0, 7, "MIT license"),
    ]


def test_license_scan_reports_exact_names_and_additional_notices(spark, tmp_path):
    long_text = "word " * 300_000 + "Apache License, MIT license. All rights reserved"
    rows = [
        (1, long_text),
        (2, "the MIT licence"),
        (2, "the MIT licence"),
        (None, "submit licenses"),
        (4, None),
        (5, ""),
    ]
    assert_rows_equal(
        license_scan(spark, write_corpus(tmp_path, documents=rows)).drop("matches"),
        [(1, 300_007, 2, 300_000, 300_002, "apache,mit", "apache,mit,proprietary", 1.0)]
        + [(2, 3, 0, None, None, "", "mit", 10 / 11)] * 2
        + [
            (doc_id, count, 0, None, None, "", "", 0.0)
            for doc_id, count in [(None, 2), (4, 0), (5, 0)]
        ],
    )


@pytest.mark.parametrize(
    "notices", [[], [Notice("x", "?", 0)], [Notice("x", "abc", 3)]]
)
def test_rejects_notices_that_match_everything_or_nothing(notices):
    with pytest.raises(ValueError):
        NoticeScanner(notices)
