"""Compute exact counts of 64-bit keys for texts that produce about one key per word.

Shuffling one row per key would move several times the size of the corpus. Instead, each task pre-aggregates its input
and sends each shard its partial counts as one compressed payload (``parcel``). A hot key takes one entry per payload.

With millions of shards, a payload would shrink to a single key, so each sender is limited to ``FAN_OUT`` receivers.
Beyond that, payloads pass through relay stages, which merge the partial counts and repartition them into more shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.arrays import split_batches, run_starts, splitmix64

KEYS_PER_FLUSH, FAN_OUT = 2**21, 2**13


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[Iterator[pa.Array]], Iterator[np.ndarray]],
    n_shards: int,
    min_count: int = 1,
    fan_out: int = FAN_OUT,
    columns: dict[str, Callable[[np.ndarray], np.ndarray]] | None = None,
) -> DataFrame:
    """Return ``key`` and its count ``n`` for every key that occurs at least ``min_count`` times.

    ``extract_keys`` maps a task's chunks of the ``text`` column to arrays of int64 keys. Each shard is aggregated in
    memory, so ``n_shards`` must scale with the input. Neither ``n_shards`` nor ``fan_out`` affects the result.

    Composite keys are given as the columns of a matrix and are compared by their 64-bit hash. For these, ``columns``
    maps each int64 output column that replaces ``key`` to a function that computes it from the key matrix.
    """
    shards_per_hop, columns = _shards_by_hop(n_shards, fan_out), columns or {
        "key": _key_hashes
    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in concat_in_batches(
            map(
                np.atleast_2d,
                extract_keys(chunk["text"] for chunk in split_batches(batches)),
            )
        ):
            yield _pack_counts_by_shard(*_count_distinct_keys(keys), shards_per_hop[0])

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys, totals = _merge_packed_counts(shard)
        keys, totals = (
            keys.compress(totals >= min_count, axis=1),
            totals[totals >= min_count],
        )
        return pa.table(
            {name: build_column(keys) for name, build_column in columns.items()}
            | {"n": totals}
        )

    packed_counts = texts.select("text").mapInArrow(
        count_partition, "shard bigint, parcel binary"
    )
    packed_counts = packed_counts.withColumn(
        "sender", F.spark_partition_id().cast("bigint")
    )
    for n_current_shards, n_next_shards in pairwise(shards_per_hop):
        packed_counts = _relay(
            packed_counts, shards_per_hop[-1] // n_current_shards, n_next_shards
        )
    schema = ", ".join(f"{name} bigint" for name in (*columns, "n"))
    return (
        packed_counts.drop("sender")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, schema)
    )


def concat_in_batches(
    matrices: Iterable[np.ndarray], n_columns: int = KEYS_PER_FLUSH
) -> Iterator[np.ndarray]:
    """Concatenate matrices horizontally, yielding a batch whenever at least ``n_columns`` columns are buffered."""
    buffer, size = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        size += matrix.shape[1]
        if size >= n_columns:
            batch, buffer, size = np.hstack(buffer), [], 0
            yield batch
    if size:
        yield np.hstack(buffer)


def pack_matrix(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress rows of 64-bit numbers. Small values compress well, as most byte planes are zero."""
    planes = (
        np.ascontiguousarray(numbers)
        .view(np.uint8)
        .reshape(*numbers.shape, 8)
        .transpose(0, 2, 1)
    )
    return len(numbers).to_bytes(2) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack_matrix(payload: bytes) -> np.ndarray:
    """Decompress the output of ``pack_matrix``, reinterpreting the values as int64."""
    planes = np.frombuffer(zstandard.decompress(payload[2:]), np.uint8).reshape(
        int.from_bytes(payload[:2]), 8, -1
    )
    return (
        np.stack(list(planes.transpose(1, 0, 2)), axis=-1)
        .ravel()
        .view(np.int64)
        .reshape(len(planes), -1)
    )


def _shards_by_hop(n_shards: int, fan_out: int) -> list[int]:
    """Return the shard count per hop, as powers of one base so that each hop only subdivides the previous shards."""
    n_hops = next(hops for hops in count(1) if fan_out**hops >= n_shards)
    base = math.ceil(n_shards ** (1 / n_hops))
    return [base**hop for hop in range(1, n_hops + 1)]


def _relay(packed_counts: DataFrame, relays_per_shard: int, n_shards: int) -> DataFrame:
    """Merge and reshard counts. Each sender uses a fixed relay per shard, so task retries deliver the same counts."""

    def merge_and_reshard(key: tuple, group: pa.Table) -> pa.Table:
        resharded = pa.table(
            _pack_counts_by_shard(*_merge_packed_counts(group), n_shards)
        )
        return resharded.append_column("sender", pa.repeat(key[1], len(resharded)))

    relays = packed_counts.withColumn(
        "sender", F.col("sender") % relays_per_shard
    ).groupBy("shard", "sender")
    return relays.applyInArrow(
        merge_and_reshard, "shard bigint, parcel binary, sender bigint"
    )


def _key_hashes(keys: np.ndarray) -> np.ndarray:
    """Hash composite keys to int64. Scalar keys are returned unchanged."""
    hashes, *other_fields = keys.view(np.uint64)
    for field in other_fields:
        hashes = splitmix64(hashes) + field
    return hashes.view(np.int64)


def _count_distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(keys) > 1:
        return _sum_by_key(keys, np.ones(keys.shape[1], np.int64))
    distinct, counts = np.unique(keys, return_counts=True)
    return distinct[None], counts


def _merge_packed_counts(packed_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.hstack(
        [_unpack_counts(payload) for payload in packed_counts["parcel"].to_pylist()]
    )
    return _sum_by_key(matrix[:-1], matrix[-1])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending ``_key_hashes`` order, and their total counts."""
    hashes = _key_hashes(keys)
    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    return keys.take(order[group_starts], axis=1), np.add.reduceat(
        counts[order], group_starts
    )


def _pack_counts_by_shard(
    keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shard_ids = (splitmix64(_key_hashes(keys).view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = run_starts(shard_ids[order])
    payloads = [
        _pack(keys.take(indices, axis=1), counts[indices])
        for indices in np.split(order, shard_starts[1:])
    ]
    return pa.record_batch(
        {"shard": shard_ids[order[shard_starts]].astype(np.int64), "parcel": payloads}
    )


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress keys and counts into a payload. Scalar keys are sorted, so they are delta-encoded to save space."""
    return pack_matrix(
        np.vstack([np.diff(keys, prepend=0) if len(keys) == 1 else keys, counts])
    )


def _unpack_counts(payload: bytes) -> np.ndarray:
    matrix = unpack_matrix(payload)
    return np.stack([np.cumsum(matrix[0]), matrix[1]]) if len(matrix) == 2 else matrix
