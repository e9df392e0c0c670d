"""Shared NumPy and Arrow helpers for chunking texts, flattening them to bytes or words, and hashing n-grams."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**21
CACHE_BLOCK_SIZE = 2**13
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def reduce_runs(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce each run of ``values`` to a scalar, returning 0 for empty runs."""
    result = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = operation.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts. Each slice fits in ``max_bytes``, excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*run_starts(starts // max_bytes).tolist(), len(texts)]
    return list(map(slice, boundaries, boundaries[1:]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to keep intermediate arrays small."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], max_bytes)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run of equal ``key`` values spans batches. Runs must have a bounded length."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_run_start = pc.index(combined[key], combined[key][-1]).as_py()
        pending = [combined[last_run_start:]]
        if last_run_start:
            yield combined[:last_run_start]
    yield from pending


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the text offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values, using the increment and multipliers of SplitMix64."""
    mixed = values + _GOLDEN_GAMMA
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed *= np.uint64(multiplier)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable, dtype: type
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling, in blocks that fit in the CPU cache."""
    result = np.empty(max(len(values) - width + 1, 0), dtype)
    for start in range(0, len(result), CACHE_BLOCK_SIZE):
        block = values[start : start + CACHE_BLOCK_SIZE + width - 1].astype(
            dtype, copy=False
        )
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            block = combine(block[:-step], block[step:])
            current_width = current_width + step
        result[start : start + CACHE_BLOCK_SIZE] = block
    return result


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` unsigned values."""
    if width == 1:
        return splitmix64(values.astype(np.uint64))
    return reduce_windows(
        values,
        width,
        lambda left, right: splitmix64(left * _GOLDEN_GAMMA + right),
        np.uint64,
    )


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace with A-Z lowercased."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        counts = reduce_runs(np.add, is_word, tokens.offsets.to_numpy())
        return cls(codes[is_word], lengths_to_offsets(counts), encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each vocabulary word. Unlike dictionary codes, hashes are stable across tasks."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
