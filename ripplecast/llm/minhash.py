"""b-bit MinHash (Li and König, WWW 2010): word shingle sets, packed signatures and LSH band keys."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED
from ripplecast.llm.arrays import (
    Words,
    split_batches,
    ngram_hashes,
    matrix_to_lists,
    lengths_to_offsets,
    ranges,
    splitmix64,
    sorted_unique,
)
from ripplecast.llm.tables import text_or_empty

SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, signature array<bigint>, bands array<bigint>"
SHINGLES_PER_STEP = 512
MARGIN_STDDEVS = 5


@dataclass(frozen=True)
class BitMinHash:
    """Estimates the Jaccard similarity of documents over shingles of ``shingle_words`` consecutive words.

    A shorter text yields one shingle, and a text with no words yields the empty set. ``min_percent`` is the inclusive
    similarity threshold. The signature keeps the lowest ``n_bits`` of each of ``n_hashes`` MinHash values. LSH bands
    are as long as possible while keeping the false negative rate at the threshold no higher than ``miss_chance``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 256
    n_bits: int = 2
    miss_chance: float = 1e-5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            self.n_hashes % 64
            or not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.n_bits) < 1
        ):
            raise ValueError(
                "Expected a multiple of 64 hashes, 1 to 100 percent, and at least one word and one bit"
            )

    @property
    def band_length(self) -> int:
        def meets_recall_target(length: int) -> bool:
            return (1 - (self.min_percent / 100) ** length) ** (
                self.n_hashes // length
            ) <= self.miss_chance

        return max(filter(meets_recall_target, range(1, self.n_hashes + 1)), default=1)

    @property
    def min_estimate(self) -> float:
        """The cutoff below which a similarity estimate is too far under the threshold to be due to sampling error."""
        mismatch_prob = (1 - self.min_percent / 100) * (1 - 2.0**-self.n_bits)
        stddev = math.sqrt(self.n_hashes * mismatch_prob * (1 - mismatch_prob))
        return self._corrected(self.n_hashes * mismatch_prob + MARGIN_STDDEVS * stddev)

    def sketch(self, documents: DataFrame) -> DataFrame:
        """Compute one ``SIGNATURE_SCHEMA`` row per input row, without a shuffle."""
        texts = documents.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        return texts.mapInArrow(self._sketch_batches, SIGNATURE_SCHEMA)

    def estimate(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity from two signature columns."""
        n_words = self.n_hashes // 64
        mismatch_masks = (
            " | ".join(
                f"({left_col}[{i}] ^ {right_col}[{i}])"
                for i in range(word, self.n_bits * n_words, n_words)
            )
            for word in range(n_words)
        )
        return self._corrected(
            F.expr(" + ".join(f"bit_count({mask})" for mask in mismatch_masks))
        )

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarities between the rows of two signature matrices."""
        planes = (
            (left[:, None] ^ right[None])
            .view(np.uint64)
            .reshape(len(left), len(right), self.n_bits, -1)
        )
        return self._corrected(
            np.bitwise_count(np.bitwise_or.reduce(planes, axis=2)).sum(axis=2)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words, width = Words.of(texts), self.shingle_words
        counts = words.counts
        offsets = lengths_to_offsets(np.maximum(counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ranges(offsets[:-1], counts)] = words.vocabulary_hashes()[words.codes]
        shingles = ngram_hashes(padded, width)
        ends = np.where(counts > 0, offsets[1:] - width + 1, offsets[:-1])
        return [sorted_unique(shingles[start:end]) for start, end in zip(offsets, ends)]

    def _corrected[T](self, n_mismatches: T) -> T:
        """Convert a mismatch count to a similarity, correcting for low-bit collisions (1 in 2 ** ``n_bits``)."""
        return 1 - n_mismatches / (self.n_hashes * (1 - 2.0**-self.n_bits))

    def _sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        salts = np.random.default_rng(self.seed).integers(
            2**64, size=self.n_hashes, dtype=np.uint64
        )
        multipliers = salts.astype(np.uint32) | 1
        band_length = self.band_length
        n_bands = self.n_hashes // band_length
        for chunk in split_batches(batches):
            sets = self.shingle_sets(chunk["text"])
            # Salt and rehash so that values differ by signature position and the products' low bits are random.
            min_hashes = splitmix64(
                np.stack([_min_hashes(shingles, multipliers) for shingles in sets])
                ^ salts
            )
            bands = (
                min_hashes[:, : n_bands * band_length]
                .reshape(len(sets), n_bands, band_length)
                .sum(axis=2)
            )
            planes = np.hstack(
                [(min_hashes >> bit & 1).astype(np.uint8) for bit in range(self.n_bits)]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "signature": matrix_to_lists(
                        np.packbits(planes, axis=1).view(np.int64)
                    ),
                    "bands": matrix_to_lists(bands.view(np.int64)),
                }
            )


def _min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation. An odd multiplier permutes the odd 32-bit integers."""
    values = shingles.astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), SHINGLES_PER_STEP):
        np.minimum(
            min_hashes,
            (values[start : start + SHINGLES_PER_STEP, None] * multipliers).min(axis=0),
            out=min_hashes,
        )
    return min_hashes
