"""Utilities for processing text as UTF-8 bytes: Arrow UDF wrappers, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

UDF_BATCH_SIZE = 256

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def utf8_bytes(text_col: str) -> Column:
    """Cast `text_col` to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def make_batch_udf(
    return_type: str, func: Callable[..., Sequence]
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which takes one list per input column and returns one value per row.

    Rows arrive in Arrow batches, and at most `UDF_BATCH_SIZE` of them are converted to Python objects at a time.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                func(
                    *(
                        column.slice(start, UDF_BATCH_SIZE).to_pylist()
                        for column in columns
                    )
                ),
                arrow_type,
            )
            for start in range(0, len(columns[0]), UDF_BATCH_SIZE)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(evaluate, data_type)


def make_row_udf(return_type: str, func: Callable) -> Callable[..., Column]:
    """Like `make_batch_udf`, but call `func` once per row, for logic that doesn't benefit from batching."""
    return make_batch_udf(return_type, lambda *columns: list(map(func, *columns)))


def evaluate_once(column: Column) -> Column:
    """Wrap `column` in a generator expression so that it is evaluated only once.

    Catalyst would otherwise inline it into a downstream filter, which requires a second Python worker.
    """
    return F.explode_outer(F.array(column))


def iter_batch_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Yield the rows of an Arrow batch as tuples, converting `UDF_BATCH_SIZE` rows at a time."""
    for start in range(0, batch.num_rows, UDF_BATCH_SIZE):
        yield from zip(
            *(
                column.to_pylist()
                for column in batch.slice(start, UDF_BATCH_SIZE).columns
            )
        )


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch with the given schema."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def hash_patterns(tokens: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the tokens at the given ascending `offsets` within each full sliding window."""
    n_windows = max(len(tokens) - offsets[-1], 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        hashes = hashes * GOLDEN_RATIO_64 + tokens[offset : offset + n_windows]
    return mix64(hashes)


def eight_byte_grams(data: bytes | np.ndarray) -> np.ndarray:
    """Return a zero-copy view of all overlapping 8-byte n-grams as little-endian uint64 values."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
