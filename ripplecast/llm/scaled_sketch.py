"""Fingerprints that keep every shingle hash in a fixed fraction of the hash range (FracMinHash; Irber et al., 2022).

A sketch grows with its text, and whether a shingle is kept depends only on that shingle. The sketch of a union is
therefore the union of the sketches, and containment estimates are as accurate for texts of very different sizes,
such as a paragraph and a book, as for texts of equal size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.arrays import (
    chunk_slices,
    flat_bytes,
    ngram_hashes,
    list_array,
    lengths_to_offsets,
    ranges,
    reduce_runs,
)
from ripplecast.llm.tables import write_and_measure, text_or_empty


@dataclass(frozen=True)
class ScaledSketch:
    """Samples about one in ``scale`` distinct shingles of ``shingle_bytes`` UTF-8 bytes, in any writing system."""

    shingle_bytes: int = 12
    scale: int = 32

    def of(self, text: Column | str) -> Column:
        """Return the text's sampled hashes as a sorted ``array<bigint>``. Equal texts have equal sketches.

        A text shorter than a shingle counts as one shingle, and a null or empty text has none. Long texts are not
        truncated. The result depends on no other row or column, so duplicates and empty tables need no special care.
        """
        return self._column(text, or_least=False)

    def fingerprint(self, text: Column | str) -> Column:
        """Return the sketch, or the minimum hash if the sketch is empty. Only null or empty texts give an empty array.

        Use fingerprints for ``jaccard_similarity``, and sketches for merging and ``containment``. The fallback hash is
        above the sampling threshold, so it matches no sketch hash, and ``rescale`` turns a fingerprint into the sketch.
        """
        return self._column(text, or_least=True)

    def rescale(self, sketch: Column | str) -> Column:
        """Downsample a sketch built with the same shingle size and a smaller scale to this scale."""
        return F.filter(sketch, lambda value: value <= self._max_hash)

    @property
    def _max_hash(self) -> int:
        return (2**63 - 1) // self.scale

    def _column(self, text: Column | str, or_least: bool) -> Column:
        @F.arrow_udf("array<bigint>")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._sketch(texts[chunk], or_least) for chunk in chunk_slices(texts)]
            )

        return compute_sketches(text_or_empty(text))

    def _sketch(self, texts: pa.Array, or_least: bool) -> pa.ListArray:
        data, offsets = flat_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.ascii_rpad(texts, self.shingle_bytes)
            )
        )
        hashes = (ngram_hashes(data, self.shingle_bytes) >> 1).view(np.int64)
        positions = np.flatnonzero(hashes <= self._max_hash)
        row_indices = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + self.shingle_bytes <= offsets[row_indices + 1]
        sampled = np.stack([hashes[positions], row_indices])[:, in_bounds]
        if or_least:
            fallback_rows = np.setdiff1d(np.flatnonzero(np.diff(offsets)), sampled[1])
            n_shingles = np.diff(offsets)[fallback_rows] - self.shingle_bytes + 1
            min_hashes = reduce_runs(
                np.minimum,
                hashes[ranges(offsets[fallback_rows], n_shingles)],
                lengths_to_offsets(n_shingles),
            )
            sampled = np.hstack([sampled, np.stack([min_hashes, fallback_rows])])
        sampled = sampled[:, np.lexsort(sampled)]
        values, row_indices = sampled[:, np.diff(sampled, prepend=-1).any(axis=0)]
        return list_array(
            values, np.searchsorted(row_indices, np.arange(len(texts) + 1))
        )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles that are also in ``reference``; null if ``query`` has no hashes."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two fingerprints, from 0 to 1. Equal fingerprints give 1, even if empty."""
    n_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
    )


def merge_sketches(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def to_base64(sketch: Column | str) -> Column:
    """Encode the hashes as big-endian 64-bit integers in Base64, without line breaks."""
    hex_digits = F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
    return F.replace(F.base64(F.unhex(hex_digits)), F.lit("\r\n"))


def containment_in_corpus(
    documents: DataFrame, corpus: DataFrame, sketch: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Return ``doc_id``, ``n_hashes`` and the ``containment`` in the whole ``corpus`` for each row of ``documents``.

    The merged corpus sketch stays a DataFrame, so it can be any size. Containment is null for a text with an empty
    sketch and otherwise 0 for an empty corpus. Null and duplicate ids get a row each, and other columns are ignored.
    """
    corpus_hashes = corpus.select(F.explode(sketch.of("text")).alias("hash")).distinct()
    sketches = documents.select("doc_id", sketch.of("text").alias("hashes"))
    with_row_ids = write_and_measure(
        sketches.withColumn("row", F.monotonically_increasing_id())
    ).rows
    doc_hashes = with_row_ids.select(
        "row", "doc_id", F.explode_outer("hashes").alias("hash")
    )
    joined = write_and_measure(
        corpus_hashes.withColumn("found", F.lit(True))
    ).attach_to(doc_hashes, "hash", "left")
    counts = joined.groupBy("row", "doc_id").agg(
        F.count("hash").alias("n_hashes"), F.count("found").alias("n_found")
    )
    return counts.select(
        "doc_id", "n_hashes", F.try_divide("n_found", "n_hashes").alias("containment")
    )
