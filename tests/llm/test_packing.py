from __future__ import annotations

import itertools
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.helpers import frame
from tests.llm.corpus import write_corpus
from tidegauge.llm.packing import best_fit, pack, pack_documents
from tidegauge.llm.queries import packed_sequences

LABELS = st.none() | st.integers(0, 5)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(1, 20), LABELS, LABELS), max_size=60))
def test_best_fit_selects_fullest_compatible_bin(items):
    bins = defaultdict(list)
    for item, placement in zip(items, best_fit(items, 20), strict=True):
        candidates = [
            (bin_id, used)
            for bin_id, bin_items in bins.items()
            if (used := sum(size for size, _, _ in bin_items)) + item[0] <= 20
            and all(
                item[field] is None or item[field] != other[field]
                for other in bin_items
                for field in (1, 2)
            )
        ]
        assert placement == max(
            candidates, key=lambda candidate: candidate[1], default=(len(bins), 0)
        )
        bins[placement[0]].append(item)


def test_pack_assigns_each_token_once_without_conflicts_under_source_skew(spark):
    rng = random.Random(0)
    items = [
        (
            doc_id,
            int(rng.lognormvariate(3.6, 0.9)) + 1,
            rng.choice([0, *rng.sample(range(30), 2)]),
            doc_id % 700,
        )
        for doc_id in range(3000)
    ]
    df = frame(spark, "doc_id long, n_tokens int, source int, cluster int", items)
    pieces = pack(df, 100, pieces_per_shard=500).collect()
    assert sorted(pieces) == sorted(
        pack(df.repartition(5), 100, pieces_per_shard=500).collect()
    )

    expected = [
        (doc_id, start, min(100, size - start))
        for doc_id, size, _, _ in items
        for start in range(0, size, 100)
    ]
    assert (
        sorted((piece.doc_id, piece.first_token, piece.n_tokens) for piece in pieces)
        == expected
    )
    pieces.sort(key=lambda piece: (piece.bin_id, piece.bin_offset))
    bins = [
        list(bin_pieces)
        for _, bin_pieces in itertools.groupby(pieces, lambda piece: piece.bin_id)
    ]
    for bin_pieces in bins:
        *offsets, used = itertools.accumulate(
            (piece.n_tokens for piece in bin_pieces), initial=0
        )
        assert [piece.bin_offset for piece in bin_pieces] == offsets and used <= 100
        assert (
            len({piece.source for piece in bin_pieces})
            == len({piece.cluster for piece in bin_pieces})
            == len(bin_pieces)
        )
    assert sum(piece.n_tokens for piece in pieces) > 0.95 * 100 * len(bins)


def test_duplicates_get_separate_bins_and_empty_documents_get_no_bin(spark, tmp_path):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c", None, None),
        (3, None),
        (4, " "),
    ]
    rows.append((5, "w " * 1025))
    packed_df = packed_sequences(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "n_tokens", "bin_id", "bin_offset"),
        [
            (5, 0, 1024, 0, 0),
            (1, 0, 2, 1, 0),
            (1, 0, 2, 2, 0),
            (5, 1, 1, 1, 2),
            (None, 0, 1, 1, 3),
        ]
        + [(3, 0, 0, None, None), (4, 0, 0, None, None)],
    )


def test_token_counts_come_from_tokenizer_not_input_column(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "vocabulary.json"))
    df = frame(
        spark,
        "doc_id long, text string, source string, n_tokens int, bin_id int",
        [(1, "ababba", "x", 9, 9)],
    )
    assert collect_sorted_rows(
        pack_documents(df, 8, str(tmp_path / "vocabulary.json")).select(
            "n_tokens", "bin_id"
        )
    ) == [(4, 0)]
