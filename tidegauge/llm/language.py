"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. One logistic classifier per bit predicts its value from the hashed
byte n-grams of a text. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then selects the nearest codeword,
weighting each bit by its classifier's training accuracy on that language.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.texts import make_batch_udf, utf8_bytes
from tidegauge.llm.training import (
    Adam,
    draw,
    random_snippet,
    sigmoid,
    softmax,
    evenly_spaced_excerpt,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15

_LETTER_PATTERN = regex.compile(r"\p{L}")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEGMENT_BYTES = 1 << 20
_MAX_EXHAUSTIVE_CLASSES = 6
_BATCH_SIZE = 64


def generate_codewords(n_classes: int, seed: int = 0) -> np.ndarray:
    """Return one +1/-1 codeword per class: an exhaustive code for few classes, else the best-separated random code."""
    if n_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = [
            (1, *signs) for signs in itertools.product((-1, 1), repeat=n_classes - 1)
        ]
        return np.array(splits[:-1] or splits, np.float32).T
    rng = np.random.default_rng(seed)
    code_length = math.ceil(10 * math.log2(n_classes))
    balanced_code = np.tile(
        np.resize(np.float32([1, -1]), n_classes)[:, None], code_length
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


def extract_ngram_features(texts: Sequence[str]) -> np.ndarray:
    """Return an L2-normalized binary vector of hashed byte n-grams for each lowercased text."""
    features = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for row, text in zip(features, texts):
        data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
        for start in range(0, len(data), _SEGMENT_BYTES):
            segment = data[start : start + _SEGMENT_BYTES + MAX_NGRAM_LENGTH]
            hashes = np.ones(len(segment) + 1, np.uint32)
            for offset in range(min(MAX_NGRAM_LENGTH, len(segment))):
                hashes = (hashes[:-1] + segment[offset:]) * _HASH_MULTIPLIER
                row[(hashes >> np.uint32(32 - FEATURE_BITS)).astype(np.intp)] = 1
        row *= 1 / math.sqrt(row @ row)
    return features


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC classifier: languages, their codewords, per-bit classifier weights and per-bit decoding weights."""

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[str],
        steps: int = 300,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on random snippets of varying length, so that the model also handles texts of only a few words."""
        if not texts:
            return cls((), np.empty((0, 0)), np.empty((0, 0)), np.empty((0, 0)))
        rng = np.random.default_rng(seed)
        languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
        code = generate_codewords(len(languages), seed)
        weights = np.zeros((1 << FEATURE_BITS, code.shape[1]), np.float32)
        optimiser = Adam({"grams": weights}, 0.15, steps)
        correct_counts = np.ones_like(code)
        for step in range(steps):
            batch_idx = rng.integers(len(texts), size=_BATCH_SIZE)
            features = extract_ngram_features(
                [random_snippet(texts[i], 8, 2048, rng) for i in batch_idx]
            )
            targets = code[class_ids[batch_idx]]
            margins = targets * (features @ weights)
            optimiser.step(
                {"grams": features.T @ (-targets * sigmoid(-margins)) / _BATCH_SIZE}
            )
            if step >= steps // 2:
                np.add.at(correct_counts, class_ids[batch_idx], margins > 0)
        return cls(
            tuple(languages),
            code,
            weights,
            correct_counts / correct_counts.sum(axis=1, keepdims=True),
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert classifier logits to language probabilities using the weighted logistic loss on each codeword."""
        losses = (
            np.logaddexp(0, -logits[:, None, :].astype(np.float64) * self.code)
            * self.reliability
        ).sum(axis=2)
        return softmax(-2 * losses)

    def identify(
        self, texts: Sequence[bytes], min_margin: float
    ) -> list[tuple[str, float, bool]]:
        """Return each text's top language, its probability, and whether the top-two margin is below `min_margin`."""
        decoded = [text.decode(errors="replace") for text in texts]
        valid_idx = [
            i for i, text in enumerate(decoded) if _LETTER_PATTERN.search(text)
        ]
        predictions = [(UNDETERMINED, 0.0, True)] * len(texts)
        if self.languages and valid_idx:
            logits = (
                extract_ngram_features([decoded[i] for i in valid_idx]) @ self.weights
            )
            for i, probs in zip(valid_idx, self.decode(logits)):
                second_best, best = sorted([0.0, *probs])[-2:]
                predictions[i] = (
                    self.languages[probs.argmax()],
                    float(best),
                    bool(best - second_best < min_margin),
                )
        return predictions


def fit_language_model(
    documents: DataFrame, max_rows: int = 6000, max_row_bytes: int = 2048
) -> LanguageModel:
    """Train on documents (`doc_id`, `text`, `lang`), excluding those with a null or `und` language or no letters.

    The training sample has at most `max_rows` documents and is stratified equally by language so that rare languages
    are represented. Each document contributes at most `max_row_bytes`, taken from evenly spaced offsets.
    """
    labelled_df = documents.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER_PATTERN.pattern)
    )
    lang_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_rows)
    )
    if not lang_counts:
        return LanguageModel.fit([], [])
    lang_count_map = F.create_map(
        *(F.lit(value) for pair in lang_counts.items() for value in pair)
    )
    approx_rank = draw("doc_id") * lang_count_map[F.col("lang")]
    sample = (
        labelled_df.filter(approx_rank < max_rows / len(lang_counts))
        .select(
            approx_rank.alias("turn"),
            "lang",
            evenly_spaced_excerpt(utf8_bytes("text"), max_row_bytes).alias("excerpt"),
        )
        .orderBy("turn", "lang", "excerpt")
        .take(max_rows)
    )
    return LanguageModel.fit(
        [row.excerpt.decode(errors="ignore") for row in sample],
        [row.lang for row in sample],
    )


def detect_language(
    model: LanguageModel, text_col: str = "text", min_margin: float = 0.5
) -> Column:
    """Return a struct column of `lang`, its probability `score`, and `ambiguous`, based solely on the full text.

    A text is ambiguous if its top two probabilities differ by less than `min_margin`. Ties are broken alphabetically.
    The result is (`und`, 0, true) if the text is null or has no letters, or if the model had no training data.
    """
    return_type = "struct<lang: string, score: double, ambiguous: boolean>"
    return make_batch_udf(return_type, lambda texts: model.identify(texts, min_margin))(
        utf8_bytes(text_col)
    )
