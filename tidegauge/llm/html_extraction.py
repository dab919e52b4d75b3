"""Extract the main text of web pages with a recurrent block labeller.

Each leaf block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM processes these
vectors in document order, so each block is classified as content or boilerplate in the context of the whole page.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.bilstm import BiLstm
from tidegauge.llm.groups import batch_by_weight
from tidegauge.llm.html_blocks import Block, Element, extract_text_blocks
from tidegauge.llm.html_examples import LayoutSampler, is_furniture, label_by_markup
from tidegauge.llm.texts import make_batch_udf, tokenize_words, utf8_bytes
from tidegauge.llm.training import bounded_sample

_PATH_BUCKETS = 384
_LEAF_BUCKETS = 61
_WORD_BUCKETS = 64
_NUM_DENSE_FEATURES = 5
_BLOCKS_PER_PASS = 4096


def extract_block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature row per block: hashed path tags and names, leaf tag, hashed words and dense features.

    The dense features are text length, link density, whether the block follows a sibling, and the fractions of the
    page's blocks and text that the block and its siblings account for.
    """
    features = np.zeros(
        (
            len(blocks),
            _PATH_BUCKETS + _LEAF_BUCKETS + _WORD_BUCKETS + _NUM_DENSE_FEATURES,
        ),
        np.float16,
    )
    paths, leaves, words, dense = np.hsplit(
        features, np.cumsum([_PATH_BUCKETS, _LEAF_BUCKETS, _WORD_BUCKETS])
    )
    path_cache: dict[Element | None, frozenset[int]] = {None: frozenset()}
    blocks_by_parent = Counter(block.element.parent for block in blocks)
    chars_by_parent = Counter()
    for block in blocks:
        chars_by_parent[block.element.parent] += len(block.text)
    total_chars = chars_by_parent.total()
    for row, block in enumerate(blocks):
        paths[row, list(_hash_path(block.element, path_cache))] = 1
        leaves[row, zlib.crc32(block.element.tag.encode()) % _LEAF_BUCKETS] = 1
        hashes = np.fromiter(
            map(zlib.crc32, tokenize_words(block.text.encode())), np.int64
        )
        words[row] = np.bincount(hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS) / (
            len(hashes) + 3
        )
        parent = block.element.parent
        dense[row] = (
            math.log1p(len(block.text)) / 2 - 2,
            2 * block.link_share,
            row > 0 and blocks[row - 1].element.parent is parent,
            2 * blocks_by_parent[parent] / len(blocks),
            2 * chars_by_parent[parent] / total_chars,
        )
    return features


def _hash_path(
    element: Element, cache: dict[Element | None, frozenset[int]]
) -> frozenset[int]:
    """Hash each tag and name on the path into two buckets to mitigate collisions, memoising results in `cache`.

    All boilerplate elements also share one token, so the model generalises across their many names.
    """
    uncached = []
    while element not in cache:
        uncached.append(element)
        element = element.parent
    buckets = cache[element]
    for element in reversed(uncached):
        tokens = (
            f"<{element.tag}>",
            *element.names,
            *["(furniture)"] * is_furniture(element),
        )
        hashes = [zlib.crc32(token.encode()) for token in tokens]
        buckets = cache[element] = buckets.union(
            bits % _PATH_BUCKETS for crc in hashes for bits in (crc, crc >> 16)
        )
    return buckets


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 100_000,
    num_layouts: int = 2000,
) -> BiLstm:
    """Train on a sample of `pages` (`html`) and `num_layouts` synthetic pages using its words (see `html_examples`).

    The sample is limited to `max_pages` pages of at most `max_page_bytes` each. If `pages` is empty, only synthetic
    pages are used.
    """
    eligible = pages.select(utf8_bytes("html").alias("data")).filter(
        F.length("data").between(1, max_page_bytes)
    )
    sampled_rows = bounded_sample(eligible, max_pages, "data").collect()
    sample = [
        extract_text_blocks(row.data.decode(errors="replace")) for row in sampled_rows
    ]
    sampler = LayoutSampler(
        [word for blocks in sample for block in blocks for word in block.text.split()]
    )
    examples = [(blocks, label_by_markup(blocks)) for blocks in sample] + [
        sampler.example() for _ in range(num_layouts)
    ]
    return BiLstm.fit(
        *zip(
            *(
                (extract_block_features(blocks), labels)
                for blocks, labels in examples
                if any(labels)
            )
        )
    )


def extract_main_texts(model: BiLstm, pages: Sequence[bytes]) -> list[str]:
    """Return each page's main text: the blocks classified as article content, joined by single spaces."""
    texts = []
    parsed_pages = (
        extract_text_blocks(page.decode(errors="replace")) for page in pages
    )
    for batch in batch_by_weight(parsed_pages, len, _BLOCKS_PER_PASS):
        for blocks, probs in zip(
            batch,
            model.probabilities([extract_block_features(blocks) for blocks in batch]),
        ):
            texts.append(
                " ".join(
                    block.text for block, prob in zip(blocks, probs) if prob >= 0.5
                )
            )
    return texts


def extract_main_text(model: BiLstm, html_col: str = "html") -> Column:
    """Return a column with each page's full main text in document order. Rows are independent, so there is no shuffle.

    Null pages, empty pages and pages without an article produce an empty string. Malformed HTML is parsed on a
    best-effort basis, and invalid UTF-8 bytes become replacement characters.
    """
    return make_batch_udf("string", lambda pages: extract_main_texts(model, pages))(
        utf8_bytes(html_col)
    )
