"""Split texts into segments so that identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimizer (the minimum hash of its n-grams), so it depends only on the window's content. A
segment is a run of consecutive windows with the same anchor. Every window of a text belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ripplecast.llm.arrays import (
    split_batches,
    flat_bytes,
    reduce_windows,
    ngram_hashes,
    ranges,
)

MAX_WINDOWS = 1024
_SEGMENT_FIELDS = (
    "start int, size int, anchor bigint, anchor_recurs boolean, digest binary"
)


def split_into_segments(
    texts: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Split the bytes in ``text`` into segments and return one row of metadata per segment.

    Each row has the input's ``key`` and ``weight``, the segment's ``start``, ``size`` and ``anchor``, whether the
    anchor n-gram recurs within it, and a 128-bit ``digest`` of its bytes. Texts shorter than a window produce no rows.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _segment_chunk(chunk, window_size, ngram_size)
            for chunk in split_batches(batches)
        )

    schema = StructType(
        texts.select("key", "weight").schema.fields
        + StructType.fromDDL(_SEGMENT_FIELDS).fields
    )
    return texts.select("key", "weight", "text").mapInArrow(segment_batches, schema)


def _segment_chunk(
    chunk: pa.RecordBatch, window_size: int, ngram_size: int
) -> pa.RecordBatch:
    data, offsets = flat_bytes(chunk["text"])
    hashes = ngram_hashes(data, ngram_size).view(np.int64)
    anchors = reduce_windows(hashes, window_size - ngram_size + 1, np.minimum, np.int64)

    # A run ends where the anchor changes, where a new text starts, or after the last full window of a text.
    limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    bounds = np.unique(
        np.concatenate(
            [np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets, limits]
        )
    )
    text_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    n_segments = np.where(
        bounds[:-1] < limits[text_indices], -(-np.diff(bounds) // MAX_WINDOWS), 0
    )
    text_indices = np.repeat(text_indices, n_segments)
    starts = np.repeat(bounds[:-1], n_segments) + MAX_WINDOWS * ranges(
        np.zeros_like(n_segments), n_segments
    )
    last_windows = (
        np.minimum(starts + MAX_WINDOWS, np.repeat(bounds[1:], n_segments)) - 1
    )

    # A segment can contain duplicate windows only if its anchor is unchanged after the anchor n-gram leaves a window.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    view = memoryview(data)
    spans = zip(starts.tolist(), (last_windows + window_size).tolist())
    return pa.record_batch(
        {
            "key": chunk["key"].take(text_indices),
            "weight": chunk["weight"].take(text_indices),
            "start": (starts - offsets[text_indices]).astype(np.int32),
            "size": (last_windows + window_size - starts).astype(np.int32),
            "anchor": anchors[starts],
            "anchor_recurs": np.searchsorted(anchor_exits, starts)
            < np.searchsorted(anchor_exits, last_windows),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(view[start:end]) for start, end in spans],
                pa.binary(),
            ),
        }
    )
