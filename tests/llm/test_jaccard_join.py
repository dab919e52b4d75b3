from __future__ import annotations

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
from tidegauge.llm.jaccard_join import drop_near_duplicates, similarity_components
from tidegauge.llm.partenum import PartEnum
from tidegauge.llm.queries import near_duplicate_components
from tidegauge.llm.set_tiles import _intersection_sizes


def brute_force_components(texts, size, percent):
    tokens = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {
            tuple(row[pos : pos + size])
            for pos in range(max(len(row) - size + 1, 1))
            if row
        }
        for row in tokens
    ]
    components, degrees = list(range(len(texts))), Counter()
    for left, right in itertools.combinations(range(len(texts)), 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= percent * len(
            sets[left] | sets[right]
        ):
            degrees.update((left, right))
            min_id, max_id = sorted((components[left], components[right]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    ]


def make_near_duplicate_texts(seed):
    """Generate groups that straddle the similarity threshold, a chain of edits, shared passages and very short texts."""
    rng = random.Random(seed)
    original = prose(rng, 150)
    passage = prose(rng, 80)
    long_text = prose(rng, 4000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a b c",
        "b a",
    ]
    texts += [long_text, replace_random_words(rng, long_text, 40)]
    texts += [
        replace_random_words(rng, original, rng.randrange(1, 5)) for _ in range(70)
    ] * 2
    texts += [f"{prose(rng, rng.randrange(25))} {passage}" for _ in range(40)]
    texts += itertools.accumulate(
        range(15),
        lambda text, _: replace_random_words(rng, text, 2),
        initial=prose(rng, 150),
    )
    texts += [" ".join(long_text.split()[:count]) for count in range(1, 40)]
    texts += [" ".join(rng.choices("xyz", k=rng.randrange(5, 120))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 400),
    st.sampled_from([50, 80, 90, 100]),
    st.sampled_from([(3, 1), (1, 0), (5, 2)]),
    st.data(),
)
def test_sets_at_similarity_threshold_share_a_signature(overlap, percent, shape, data):
    num_differences = overlap * 100 // percent - overlap
    elements = np.random.default_rng(overlap).integers(
        2**64, size=overlap + num_differences, dtype=np.uint64
    )
    offset = data.draw(st.integers(0, num_differences))
    scheme = PartEnum(percent, *shape)
    assert np.intersect1d(
        scheme.signatures(elements[: overlap + offset]),
        scheme.signatures(elements[offset:]),
    ).size


@pytest.mark.parametrize("cells", [1, 100, 1 << 21])
def test_intersection_sizes_are_exact_for_any_chunk_size(monkeypatch, cells):
    monkeypatch.setattr("tidegauge.llm.set_tiles._CELLS_PER_PRODUCT", cells)
    rng = random.Random(0)
    sets = [rng.sample(range(200), rng.randint(1, 60)) for _ in range(12)]
    probe_indices = np.array([0, 5, 11])
    result = _intersection_sizes(
        np.concatenate(sets), np.array(list(map(len, sets))), probe_indices
    )
    assert result.tolist() == [
        [len(set(sets[i]) & set(other)) for other in sets] for i in probe_indices
    ]


def test_near_duplicate_components_match_brute_force(spark, tmp_path):
    texts = make_near_duplicate_texts(0)
    result = near_duplicate_components(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert_rows_equal(result, [row[:3] for row in brute_force_components(texts, 3, 90)])


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 55)])
def test_components_and_link_counts_match_brute_force_across_many_tiles(
    spark, size, percent
):
    texts = make_near_duplicate_texts(percent)
    result = similarity_components(
        documents(spark, texts),
        size,
        percent,
        count_links=True,
        shingles_per_block=1500,
    )
    assert_rows_equal(result, brute_force_components(texts, size, percent))


def test_deduplication_handles_edge_case_ids_and_preserves_columns(spark):
    rng = random.Random(1)
    text, other = prose(rng, 200), prose(rng, 200)
    expected = [
        (-4, replace_random_words(rng, text, 1), "a"),
        (5, other, "b"),
        (None, text, "c"),
        (8, None, "d"),
        (9, None, "e"),
    ]
    duplicates = [
        (3, text, "f"),
        (5, other, "b"),
        (5, "a shorter text under the same id", "g"),
        (2**62, other, "h"),
    ]
    df = frame(
        spark, "doc_id long, text string, component_id string", duplicates + expected
    )
    assert_rows_equal(drop_near_duplicates(df), expected)
