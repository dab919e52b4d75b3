from __future__ import annotations

import itertools
import random

import pytest

from tests.compare import assert_rows_equal
from tests.helpers import frame
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    random_words,
    write_corpus,
)
from tidegauge.llm import decontamination
from tidegauge.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    with_benchmark_overlaps,
)
from tidegauge.llm.queries import benchmark_leaks
from tidegauge.operators import lookup


def brute_force_overlaps(text, items):
    tokens, overlaps = text.split(), set()
    for item_id, item in enumerate(map(str.split, items)):
        for offset in range(-len(item), len(tokens)):
            matches = [
                pos
                for pos, word in enumerate(item, offset)
                if 0 <= pos < len(tokens) and tokens[pos] == word
            ]
            windows = (
                [pos for pos in matches if start <= pos < start + 13]
                for start in matches
            )
            if overlap_positions := [
                pos for window in windows if len(window) >= 11 for pos in window
            ]:
                overlaps.add((item_id, min(overlap_positions), max(overlap_positions)))
    return sorted(overlaps)


@pytest.mark.parametrize(
    "benchmark_size", ["small", "too large for the filter and for a broadcast"]
)
def test_overlaps_match_brute_force_for_all_substitution_patterns(
    spark, monkeypatch, benchmark_size
):
    if benchmark_size != "small":
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 2)
    rng = random.Random(0)
    items = [prose(rng, 13), prose(rng, 40), " ".join(rng.choices("ab", k=30))]
    texts = [
        " ".join(
            "other" if pos in replaced_positions else word
            for pos, word in enumerate(items[0].split())
        )
        for count in (2, 3)
        for replaced_positions in itertools.combinations(range(13), count)
    ]
    texts += [
        f"{prose(rng, edits)} {replace_random_words(rng, items[1], edits)} {prose(rng, 5)}"
        for edits in range(25)
    ]
    texts += [" ".join(rng.choices("ab", k=25)) for _ in range(20)]
    benchmark_df = frame(spark, "item_id long, text string", enumerate(items))
    result = with_benchmark_overlaps(documents(spark, texts), benchmark_df)
    assert_rows_equal(
        result.select("doc_id", "overlaps"),
        enumerate(brute_force_overlaps(text, items) for text in texts),
    )


def test_detects_overlap_at_end_of_long_text_ignoring_case_and_punctuation(
    spark, tmp_path
):
    rng = random.Random(1)
    item = random_words(rng, 20, "east")
    short_item = random_words(rng, 8)
    phrase = prose(rng, 4)
    benchmark = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, " ".join(short_item)),
        (3, phrase),
        (4, None),
        (5, ""),
    ]
    long_text = f"{prose(rng, 100_000)}\n{', '.join(item).upper()}."
    texts = [
        long_text,
        f"{' '.join(short_item)} {' '.join(item)}",
        " ".join(short_item[1:]),
        phrase,
        None,
        "",
    ]
    result = benchmark_leaks(
        spark,
        write_corpus(tmp_path, documents=list(enumerate(texts)), benchmark=benchmark),
    )
    clean_rows = [(doc_id, False, 0, "", None, None) for doc_id in range(2, 6)]
    assert_rows_equal(
        result,
        [(0, True, 1, "1", 100_000, 100_019), (1, True, 2, "1,2", 0, 27), *clean_rows],
    )


def test_drop_contaminated_filters_rows_independently_and_preserves_columns(spark):
    item = prose(random.Random(2), 15)
    clean_rows = [
        (1, "clean", "x"),
        (1, "clean", "x"),
        (None, "clean too", None),
        (2, None, "y"),
    ]
    df = frame(
        spark,
        "doc_id long, text string, overlaps string",
        [*clean_rows, (1, item, "z"), (None, item, "z")],
    )
    assert_rows_equal(
        drop_contaminated(
            df, frame(spark, "item_id string, text string", [(None, item)])
        ),
        clean_rows,
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"masks": ("1111111",)},
        {"substitutions": 3},
        {"masks": ("0110",)},
        {"window": 60},
    ],
)
def test_rejects_masks_that_could_miss_an_overlap(settings):
    with pytest.raises(ValueError):
        SpacedSeeds(**settings)
