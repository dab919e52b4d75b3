from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import SYLLABLES, junk, prose
from tidegauge.llm.bilstm import BiLstm
from tidegauge.llm.byte_cnn import ByteCnn
from tidegauge.llm.language import LanguageModel
from tidegauge.llm.model_files import load_model, save_model


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model, model_class=None):
        save_model(spark, model, f"{tmp_path}/model")
        return load_model(spark, model_class or type(model), f"{tmp_path}/model")

    return save_and_load


def test_quality_model_round_trip_preserves_scores(reloaded):
    rng = random.Random(0)
    texts = [make_text(rng, 30).encode() for make_text in (junk, prose) * 5]
    model = ByteCnn.fit(texts, [0, 1] * 5, steps=5)
    assert list(reloaded(model).probabilities(texts)) == list(
        model.probabilities(texts)
    )


def test_block_labeller_round_trip_preserves_probabilities(reloaded):
    blocks = np.random.default_rng(0).normal(size=(4, 6)).astype(np.float32)
    model = BiLstm.fit([blocks], [[False, True, True, False]], steps=3)
    assert np.array_equal(
        reloaded(model).probabilities([blocks])[0], model.probabilities([blocks])[0]
    )


@pytest.mark.parametrize("languages", [list(SYLLABLES), []])
def test_language_model_round_trip_preserves_predictions(reloaded, languages):
    texts = [prose(random.Random(0), 30, language) for language in languages]
    model = LanguageModel.fit(texts, languages, steps=5)
    inputs = [b"kaki vaanen", b""]
    assert reloaded(model).identify(inputs, 0.5) == model.identify(inputs, 0.5)


def test_rejects_wrong_model_class_on_load_and_overwrite_on_save(reloaded):
    with pytest.raises(ValueError, match="holds a ByteCnn"):
        reloaded(ByteCnn.fit([], []), BiLstm)
    with pytest.raises(AnalysisException, match="already exists"):
        reloaded(ByteCnn.fit([], []))
