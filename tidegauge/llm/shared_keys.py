"""Find the small fraction of hash keys that occur more than once in a corpus.

Most keys are unique and are never materialized as rows: they are shuffled in binary packets, across enough shards for
each to fit in memory. A key that is hot within one batch is already known to be shared. To avoid skew, only one of its
occurrences goes to the key's shard as a marker, and the rest are salted by owner. Shards emit occurrences of hot keys
as they arrive, which bounds the number buffered per key.

A large corpus has more shards than a batch has keys, so a direct shuffle would send one packet per key. The shuffle
therefore uses as many hops as needed to keep packets full. Each hop resolves the next digit of the shard id and keeps
the lower digits of the previous destination (the `stop` column), so every destination handles about one batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tidegauge.llm.groups import batch_by_weight, find_runs, get_shuffle_partitions
from tidegauge.llm.texts import mix64, to_record_batch, iter_batch_rows

KEYS_PER_LOAD = 1 << 19
PACKETS_PER_BATCH = 4096
BATCH_HOT_KEY_THRESHOLD = 8
SHARD_HOT_KEY_THRESHOLD = 256

# Fixed memory overhead of the arrays for one text or packet, even when empty, measured in keys.
_OVERHEAD_KEYS = 16
# Occurrence roles: a key that is not hot in its batch, the marker for a hot key, and that key's salted occurrences.
_RARE, _MESSENGER, _SPREAD = np.arange(3, dtype=np.uint8)
_PACKET_SCHEMA = pa.schema(
    {
        "stop": pa.int64(),
        "keys": pa.binary(),
        "owners": pa.binary(),
        "roles": pa.binary(),
    }
)

_Packet = tuple[int, bytes, bytes, bytes]


def shared_keys(
    texts: DataFrame,
    extract_keys: Callable[[bytes], np.ndarray],
    expected_keys: float,
    packets_per_batch: int = PACKETS_PER_BATCH,
) -> DataFrame:
    """Return the 64-bit keys that occur more than once in `texts` (`owner`, `data`) as (`owner`, `key`, `company`).

    `company` is a group id, and each key has exactly one. Keys with the same owners share it, unless they are hot.
    """
    shards = max(
        4 * get_shuffle_partitions(texts), math.ceil(expected_keys / KEYS_PER_LOAD)
    )
    first_span, *remaining_spans = _plan_hop_spans(shards, packets_per_batch)

    def scatter_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_rows = (
            (owner, extract_keys(data))
            for batch in batches
            for owner, data in iter_batch_rows(batch)
        )
        for key_batch in batch_by_weight(
            keyed_rows, lambda row: len(row[1]) + _OVERHEAD_KEYS, KEYS_PER_LOAD
        ):
            owners, keys = zip(*key_batch)
            packets = _build_initial_packets(
                np.concatenate(keys),
                np.repeat(owners, [len(text_keys) for text_keys in keys]),
                shards,
                first_span,
            )
            yield to_record_batch(list(packets), _PACKET_SCHEMA)

    # Hot key detection depends on row order, so sort to keep routing deterministic across task retries.
    sorted_texts = texts.select("owner", "data").sortWithinPartitions("owner", "data")
    packets_df = sorted_texts.mapInArrow(
        scatter_keys, from_arrow_schema(_PACKET_SCHEMA)
    )
    for span in remaining_spans:
        packets_df = _reshuffle_packets(packets_df, shards, span)
    return packets_df.groupBy("stop").applyInArrow(
        _find_shared_keys_in_shard, "owner long, key long, company long"
    )


def _plan_hop_spans(shards: int, packets_per_batch: int) -> list[int]:
    """Return the number of consecutive shards that a destination covers after each hop. The last span is always 1."""
    if packets_per_batch < 2:
        raise ValueError("a load must go to at least two stops")
    n_hops = max(1, math.ceil(math.log(shards, packets_per_batch)))
    radix = math.ceil(shards ** (1 / n_hops))
    return [radix**exponent for exponent in reversed(range(n_hops))]


def _build_initial_packets(
    keys: np.ndarray, owners: np.ndarray, shards: int, span: int = 1
) -> Iterator[_Packet]:
    """Build the first-hop packets for a batch, using an origin derived only from the batch's content."""
    key_order = np.argsort(keys)
    starts, sizes = find_runs(keys[key_order])
    is_hot = sizes >= BATCH_HOT_KEY_THRESHOLD
    roles = np.empty(len(keys), np.uint8)
    roles[key_order] = np.repeat(np.where(is_hot, _SPREAD, _RARE), sizes)
    roles[key_order[starts[is_hot]]] = _MESSENGER
    origin = int(
        mix64(keys.sum(keepdims=True) + owners.view(np.uint64).sum(keepdims=True))[0]
    )
    return _encode_packets(keys, owners, roles, shards, span, origin)


def _reshuffle_packets(packets_df: DataFrame, shards: int, span: int) -> DataFrame:
    """Run the next shuffle hop. Routing is independent of packet order, so it is deterministic across retries."""

    def route_packets(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for key_batch in _iter_decoded_batches(batches):
            yield to_record_batch(
                list(_encode_packets(*key_batch, shards, span, group_key[0].as_py())),
                _PACKET_SCHEMA,
            )

    return packets_df.groupBy("stop").applyInArrow(
        route_packets, from_arrow_schema(_PACKET_SCHEMA)
    )


def _encode_packets(
    keys: np.ndarray,
    owners: np.ndarray,
    roles: np.ndarray,
    shards: int,
    span: int,
    origin: int,
) -> Iterator[_Packet]:
    shard_ids = mix64(keys + (roles == _SPREAD) * owners.view(np.uint64)) % np.uint64(
        shards
    )
    shard_prefixes = (shard_ids // np.uint64(span)).astype(
        np.min_scalar_type(shards // span)
    )
    order = np.argsort(shard_prefixes, kind="stable")
    for start, size in zip(*find_runs(shard_prefixes[order])):
        rows = order[start : start + size]
        # Owners are ascending, so their deltas are small and compress well when split into byte planes.
        planes = (
            np.diff(owners[rows], prepend=0).view(np.uint8).reshape(-1, 8).tobytes("F")
        )
        yield int(shard_prefixes[rows[0]]) * span + origin % span, keys[
            rows
        ].tobytes(), planes, roles[rows].tobytes()


def _decode_packet(
    keys: bytes, planes: bytes, roles: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    owners = (
        np.frombuffer(planes, np.uint8)
        .reshape(8, -1)
        .ravel("F")
        .view(np.int64)
        .cumsum()
    )
    return np.frombuffer(keys, np.uint64), owners, np.frombuffer(roles, np.uint8)


def _iter_decoded_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Decode a destination's packets and yield (keys, owners, roles) in batches of about `KEYS_PER_LOAD` keys."""
    packets = (
        _decode_packet(*packet)
        for batch in batches
        for _, *packet in iter_batch_rows(batch)
    )
    for packet_batch in batch_by_weight(
        packets, lambda packet: len(packet[0]) + _OVERHEAD_KEYS, KEYS_PER_LOAD
    ):
        yield tuple(map(np.concatenate, zip(*packet_batch)))


def _find_shared_keys_in_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    for keys, owners, roles in _iter_decoded_batches(batches):
        keys, owners, is_hot = map(
            np.concatenate, zip(buffered, (keys.view(np.int64), owners, roles != _RARE))
        )
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        starts, sizes = find_runs(keys)
        is_hot = np.repeat(
            np.logical_or.reduceat(is_hot[order], starts)
            | (sizes >= SHARD_HOT_KEY_THRESHOLD),
            sizes,
        )
        buffer_mask = ~is_hot
        buffer_mask[starts] = True
        yield pa.record_batch(
            {
                "owner": owners[~buffer_mask],
                "key": keys[~buffer_mask],
                "company": keys[~buffer_mask],
            }
        )
        buffered = keys[buffer_mask], owners[buffer_mask], is_hot[buffer_mask]
    keys, owners, is_hot = buffered
    starts, sizes = find_runs(keys)
    owner_signatures = np.repeat(
        np.add.reduceat(mix64(~owners.view(np.uint64)), starts).view(np.int64), sizes
    )
    group_ids = np.where(is_hot, keys, owner_signatures)
    is_shared = is_hot | np.repeat(sizes > 1, sizes)
    yield pa.record_batch(
        {
            "owner": owners[is_shared],
            "key": keys[is_shared],
            "company": group_ids[is_shared],
        }
    )
