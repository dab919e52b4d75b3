from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, prose, write_corpus
from tidegauge.llm.language import LanguageModel, generate_codewords
from tidegauge.llm.queries import document_languages


@pytest.mark.parametrize(
    ("classes", "distance"), [(2, 1), (3, 2), (4, 4), (6, 16), (7, 10), (120, 15)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_columns(
    classes, distance
):
    codewords = generate_codewords(classes)
    assert (
        min(
            (left != right).sum()
            for left, right in itertools.combinations(codewords, 2)
        )
        >= distance
    )
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decode_corrects_single_classifier_errors_and_weights_by_reliability():
    codewords = generate_codewords(4)
    model = LanguageModel(
        "abcd", codewords, np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    for language, codeword in enumerate(codewords):
        assert (
            model.decode(3 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1) == language
        ).all()
    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    midpoint = np.where(
        np.isin(np.arange(7), differing_bits[:2]), codewords[1], codewords[0]
    )[None]
    assert model.decode(midpoint)[0, 0] == pytest.approx(model.decode(midpoint)[0, 1])
    model.reliability[0] = np.where(midpoint == codewords[0], 0.2, 0)
    assert model.decode(midpoint)[0, 0] > 1.5 * model.decode(midpoint)[0, 1]


def test_language_with_two_labels_is_flagged_as_ambiguous():
    rng = random.Random(0)
    language_by_label = {"a": "west", "b": "west", "c": "east"}
    labels = list(language_by_label) * 300
    model = LanguageModel.fit(
        [prose(rng, 200, language_by_label[label]) for label in labels],
        labels,
        steps=60,
    )
    west_pred, east_pred = model.identify(
        [prose(rng, 200, "west").encode(), prose(rng, 200, "east").encode()], 0.5
    )
    assert (
        west_pred[0] in "ab"
        and west_pred[2]
        and east_pred[0] == "c"
        and not east_pred[2]
    )


def test_model_trained_on_one_or_zero_languages_returns_a_prediction():
    assert LanguageModel.fit(["words"], ["only"], steps=2).identify(
        [b"other"], 0.5
    ) == [("only", 1.0, False)]
    assert LanguageModel.fit([], []).identify([b"words"], 0.5) == [("und", 0.0, True)]


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rng = random.Random(1)
    true_languages = rng.choices(list(SYLLABLES), [1, 2, 10, 2], k=600)
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(600)]
    rows = [
        (
            doc_id,
            prose(rng, rng.choice([3, 10, 80]), language),
            "leaked" if held_out[doc_id] else language,
        )
        for doc_id, language in enumerate(true_languages)
    ]
    padded_text = "0123 " * 300_000 + prose(rng, 40, "east").upper()
    rows += [
        (600, padded_text, None),
        (601, None, "west"),
        (602, "", "west"),
        (603, "12 + 3 ≠ 4", "digits"),
        (603, "½", None),
    ]
    result = sorted(
        document_languages(spark, write_corpus(tmp_path, documents=rows)).collect()
    )
    assert [row.held_out for row in result[:600]] == held_out and all(
        0 <= row.score <= 1 for row in result
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in result[:600]
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert [row.lang_pred for row in result[600:]] == [
        "east",
        "und",
        "und",
        "und",
        "und",
    ]
