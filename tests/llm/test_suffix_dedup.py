from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.corpus import documents, replace_random_words, prose, write_corpus
from tidegauge.llm import suffix_dedup
from tidegauge.llm.queries import repeated_passages
from tidegauge.llm.suffix_dedup import remove_repeated_spans, with_repeated_spans
from tidegauge.llm.suffix_sort import WindowShape, multikey_quicksort


def brute_force_spans(texts, min_length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    for data in encoded:
        repeat_mask = np.zeros(len(data) + 2, int)
        for start in range(len(data) - min_length + 1):
            if window_counts[data[start : start + min_length]] > 1:
                repeat_mask[start + 1 : start + min_length + 1] = 1
        yield np.flatnonzero(np.diff(repeat_mask)).reshape(-1, 2).tolist()


def make_texts_with_repeats(seed, min_length):
    """Generate duplicates, near-duplicates, periodic text, and excerpts of one passage sized around `min_length`."""
    rng = random.Random(seed)
    passage = prose(rng, min_length // 2)
    original = prose(rng, min_length, "east")
    texts = [
        None,
        "",
        "é" * min_length,
        "a" * min_length,
        "b" * (min_length + 1),
        "ab " * min_length,
        original,
        original,
    ]
    texts += [replace_random_words(rng, original, 3) for _ in range(4)] + [
        "c" * (min_length - 1)
    ] * 2
    for _ in range(30):
        start = rng.randrange(min_length)
        size = rng.choice([min_length - 1, min_length, min_length + 1, 2 * min_length])
        texts.append(
            prose(rng, rng.randrange(9), "south")
            + passage[start : start + size]
            + prose(rng, 9, "north")
        )
    texts += [
        "".join(rng.choices("\0\0\0\0\0\0\0x", k=4 * min_length)) for _ in range(4)
    ]
    text_to_split = prose(rng, min_length // 2, "north")
    return [
        *texts,
        text_to_split[: min_length // 2],
        text_to_split[min_length // 2 : min_length],
        text_to_split,
    ]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**63, 2**64 - 1])] * 3), max_size=60
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 3)
    assert [rows[index] for index in multikey_quicksort(keys)] == sorted(rows)


def test_each_window_of_long_text_is_in_exactly_one_bundle():
    shape = WindowShape.of_length(200)
    data = random.Random(0).randbytes(1_200_000)
    anchors = shape.anchors(data)
    assert [*anchors.starts, len(data) - 199] == [0, *(anchors.ends - 199)]
    assert (anchors.positions - anchors.starts < shape.width).all()
    assert (anchors.ends - anchors.positions >= shape.leading).all()


@pytest.mark.parametrize(
    ("length", "bucket", "ranges"),
    [(200, 5000, 64), (200, 16, 64), (16, 8, 3), (37, 30, 2)],
)
def test_spans_match_brute_force_regardless_of_suffix_partitioning(
    spark, monkeypatch, length, bucket, ranges
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", ranges)
    texts = make_texts_with_repeats(length + bucket, length)
    spans_df = with_repeated_spans(
        documents(spark, texts), length, bundles_per_bucket=bucket
    )
    assert_rows_equal(
        spans_df.select("doc_id", "spans"), enumerate(brute_force_spans(texts, length))
    )


def test_detects_passage_shared_by_all_documents_without_bucket_overflow(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 1)
    passage = prose(random.Random(1), 7)
    texts = [
        "".join(affix) + passage + "".join(reversed(affix))
        for affix in itertools.product("xyz", repeat=5)
    ]
    spans_df = with_repeated_spans(documents(spark, texts), 40, bundles_per_bucket=8)
    assert_rows_equal(
        spans_df.select("doc_id", "spans"), enumerate(brute_force_spans(texts, 40))
    )


def test_repeated_passages_hashes_remaining_bytes(spark, tmp_path):
    rng = random.Random(2)
    long_text = prose(rng, 90_000)
    texts = [
        *make_texts_with_repeats(3, 200),
        long_text,
        "é" + long_text[524_200:524_500] + "é",
        "è" + long_text[524_200:524_500] + "è",
    ]
    expected = []
    for doc_id, (text, spans) in enumerate(zip(texts, brute_force_spans(texts, 200))):
        data = (text or "").encode()
        boundaries = [0, *itertools.chain(*spans), len(data)]
        remaining = b"".join(
            data[start:end] for start, end in itertools.batched(boundaries, 2)
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_rows_equal(
        repeated_passages(
            spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
        ),
        expected,
    )


def test_span_removal_preserves_character_boundaries_extra_columns_and_non_unique_ids(
    spark,
):
    passage = "0123456789abcdefghij"
    duplicate_text = "a row that is there twice"
    rows = [
        (None, f"one {passage}é!", 1),
        (None, f"two,{passage}è?", 2),
        (7, duplicate_text, 3),
        (7, duplicate_text, 3),
    ]
    rows += [
        (7, "another text under the same id", 4),
        (8, None, 5),
        (9, "", 6),
        (10, f"\n{passage}\t", 7),
    ]
    input_df = frame(spark, "doc_id long, text string, spans int", rows).selectExpr(
        "*", "0 AS owner", "1 AS `a.b`"
    )
    expected = [(None, "one !", 1), (None, "two,?", 2), *rows[4:7]]
    cleaned_df = remove_repeated_spans(input_df, 20)
    assert (
        cleaned_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(cleaned_df, [(*row, 0, 1) for row in expected])
