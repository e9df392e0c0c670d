"""Tokens and their n-gram histories, stored as flat arrays that a task can iterate over, count and serialize.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token, which also serves as the first
word's history. Words, contexts and n-grams are all identified by 64-bit hash keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard

from ripplecast.llm.arrays import Words, lengths_to_offsets, ranges, splitmix64

# The end-of-text token uses the hash of the empty string, which never occurs as a word.
END_KEY = np.uint64(xxhash.xxh3_64_intdigest(b"")).view(np.int64)
_PACKED_BYTES = 3


def extend_contexts(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash key of each context extended by one token."""
    return splitmix64((3 * contexts + tokens).view(np.uint64)).view(np.int64)


class KeyedValues:
    """Vectorized lookup table from unique keys to numeric values. Missing keys map to 0."""

    def __init__(self, table: pa.Table) -> None:
        self.keys, values = (column.to_numpy() for column in table.columns)
        self.values, self._order = np.append(values, 0), np.append(
            np.argsort(self.keys), -1
        ).astype(np.int32)
        self._sorted = self.keys[self._order[:-1]]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row index in the table, or -1 if it is missing."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        inverse, unique_keys = pd.factorize(keys, sort=True)
        positions = np.searchsorted(self._sorted, unique_keys)
        return np.where(
            self._sorted.take(positions, mode="clip") == unique_keys,
            self._order[positions],
            -1,
        )[inverse]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.places(keys)]


@dataclass
class ContextStep:
    """The ``contexts`` of length ``depth`` for ``rows``. Set the ``goes_on`` mask to prune rows from later steps."""

    depth: int
    rows: np.ndarray
    contexts: np.ndarray
    goes_on: np.ndarray | bool = True


@dataclass(frozen=True)
class Histories:
    """Dictionary-encoded histories. ``codes`` indexes into ``keys``: row 0 holds the tokens, row k those at lag k."""

    keys: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_depth: int) -> tuple["Histories", np.ndarray]:
        """Tokenize ``texts`` and return their histories in input order, along with each text's token count."""
        words = Words.of(texts)
        keys = np.append(words.vocabulary_hashes().view(np.int64), END_KEY)
        offsets = lengths_to_offsets(words.counts + 1)
        codes = np.full(offsets[-1], len(keys) - 1, np.int32)
        codes[ranges(offsets[:-1], words.counts)] = words.codes
        return (
            cls(keys, np.stack([np.roll(codes, lag) for lag in range(max_depth + 1)])),
            words.counts + 1,
        )

    def __len__(self) -> int:
        return self.codes.shape[1]

    def tokens(self, rows: np.ndarray, lag: int = 0) -> np.ndarray:
        return self.keys[self.codes[lag, rows]]

    def walk(self) -> Iterator[ContextStep]:
        """Yield contexts of increasing length, never extending past the start of a text."""
        rows, contexts = np.arange(len(self)), np.int64(0)
        for depth in range(1, len(self.codes)):
            prev_tokens = self.tokens(rows, depth)
            step = ContextStep(depth, rows, extend_contexts(contexts, prev_tokens))
            yield step
            active = np.flatnonzero((prev_tokens != END_KEY) & step.goes_on)
            rows = rows[active]
            contexts = step.contexts[active]

    def pack(
        self, partitions: Iterable[np.ndarray], vocabulary: KeyedValues
    ) -> Iterator[bytes]:
        """Serialize each partition's rows into one payload.

        Words in ``vocabulary`` are encoded as indices and compressed by byte plane. Other words are stored as raw keys.
        """
        vocab_ids = (vocabulary.places(self.keys) + 1).astype("<i4")
        compressor = zstandard.ZstdCompressor(1)
        for rows in partitions:
            codes, stream = self.codes.take(rows, axis=1), compressor.compressobj()
            token_ids = vocab_ids[codes].ravel()
            planes = token_ids.view(np.uint8).reshape(-1, 4).T[:_PACKED_BYTES]
            oov_keys = self.keys[codes.ravel()[token_ids == 0]]
            blocks = [
                stream.compress(x.tobytes())
                + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for x in planes
            ]
            yield b"".join([*blocks, stream.flush(), oov_keys.tobytes()])

    @classmethod
    def unpack(
        cls, payloads: Iterable[bytes], vocabulary: KeyedValues, max_depth: int
    ) -> "Histories":
        """Deserialize and concatenate payloads. Words in ``vocabulary`` use their index in it as their code."""
        keys = [vocabulary.keys]
        codes = []
        n_keys = len(vocabulary.keys)
        decompressor = zstandard.ZstdDecompressor()
        for payload in payloads:
            stream = decompressor.decompressobj()
            planes = (
                np.frombuffer(stream.decompress(payload), np.uint8)
                .reshape(_PACKED_BYTES, -1)
                .astype(np.int32)
            )
            indices = sum(plane << 8 * byte for byte, plane in enumerate(planes)) - 1
            keys.append(np.frombuffer(stream.unused_data, np.int64))
            indices[indices < 0] = np.arange(n_keys, n_keys := n_keys + len(keys[-1]))
            codes.append(indices.reshape(max_depth + 1, -1))
        return cls(np.concatenate(keys), np.hstack(codes))
