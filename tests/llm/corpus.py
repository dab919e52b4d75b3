"""Generators for small test corpora. All words, pages and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import frame

SYLLABLES = {
    "north": "ka ki ko tuu vaa nen ssa lla yt hä".split(),
    "south": "la do mi ra so que es cio ña be".split(),
    "west": "th er ing ou wh ed st an ly ea".split(),
    "east": "ра но ви ст ко ли за ще бы да".split(),
}

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}


def random_words(rng: random.Random, count: int, language: str = "west") -> list[str]:
    """Generate `count` random words of two to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, language: str = "west") -> str:
    """Generate a text of `count` random words."""
    return " ".join(random_words(rng, count, language))


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: all-caps exclamations, a pipe-delimited list, or a single repeated word."""
    words = random_words(rng, count)
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join([words[0]] * count)]
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    words = text.split()
    for position in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[position] = random_words(rng, 1, "north")[0]
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with `doc_id` numbered from 0."""
    return frame(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def write_corpus(output_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty, and rows may omit trailing columns."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
