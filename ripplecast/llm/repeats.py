"""Exact substring deduplication: remove all repeated passages using suffix arrays (after Lee et al., ACL 2022).

A suffix array over the whole corpus would not fit on one machine, and arbitrary sharding would miss cross-shard
matches. Texts are therefore split into segments whose anchors send identical windows to the same shard:

1. A segment with a unique anchor cannot match anything, so its bytes are never shuffled.
2. Identical segments are deduplicated into one weighted row.
3. Each shard builds the suffix array of its segments, in which suffixes that share a whole window are adjacent.
4. A skewed anchor with more distinct segments than fit in a shard, such as a line found in a third of all documents,
   is split by re-segmenting with a longer n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.arrays import split_batches, flat_bytes, run_starts
from ripplecast.llm.segments import split_into_segments
from ripplecast.llm.suffix_array import permuted_lcp, suffix_array
from ripplecast.llm.tables import (
    document_key,
    has_duplicate_ids,
    write_and_measure,
    text_or_empty,
)

SHARD_BYTES, BYTES_PER_SPAN = 2**20, 32
# Each re-split of a skewed anchor divides the number of candidate n-grams per window by REFINEMENT.
FIRST_GRAM, REFINEMENT = 64, 20
# Merge overlapping or adjacent spans. Assumes they are sorted by start and that their ends ascend too.
_MERGED_SPANS_SQL = """arrays_zip(
    filter(spans, (span, i) -> i = 0 OR span.start > spans[i - 1].end).start,
    filter(spans, (span, i) -> i = size(spans) - 1 OR span.end < spans[i + 1].start).end)"""


def remove_repeats(
    documents: DataFrame, min_bytes: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes (``kept``) for each row.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs at another position, in the same text
    or another, so no occurrence is kept. Spans are maximal runs of such bytes, each with a ``start`` and an exclusive
    ``end``; they may split a character. Nothing is removed from null, empty or short texts, and long ones are searched
    in full. Duplicate rows count as repeats of each other, null ids are preserved, other columns are ignored, and
    empty input gives empty output. ``shard_bytes`` has no effect on the result.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must have at least two bytes")
    texts = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    if has_duplicate_ids(documents):
        weighted_texts = texts.groupBy("key", "text").agg(F.count("*").alias("weight"))
    else:
        weighted_texts = texts.withColumn("weight", F.lit(1).cast("bigint"))

    search = _RepeatSearch(min_bytes, min(FIRST_GRAM, min_bytes // 2), shard_bytes)
    merged = _collect_spans(search.repeated_spans(weighted_texts)).select(
        "key", F.expr(_MERGED_SPANS_SQL).alias("spans")
    )
    spans = F.coalesce("spans", F.array()).cast("array<struct<start int, end int>>")
    return texts.join(
        write_and_measure(merged, BYTES_PER_SPAN * F.size("spans")).sized, "key", "left"
    ).select(
        "key.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        F.arrow_udf(_remove_spans, "binary")("text", spans).alias("kept"),
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, row_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in row_spans for bound in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        (
            remove_from_text(text.as_py(), row_spans.as_py())
            for text, row_spans in zip(texts, spans)
        ),
        pa.binary(),
    )


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    gram: int
    shard_bytes: int

    def repeated_spans(self, weighted_texts: DataFrame) -> DataFrame:
        """Find runs of repeated windows as ``key``, ``start`` and ``end``. Each ``text`` counts ``weight`` times."""
        segments = write_and_measure(
            split_into_segments(weighted_texts, self.window, self.gram)
        ).rows
        anchor_counts = segments.groupBy("anchor").agg(
            F.expr("sum(weight + int(anchor_recurs)) AS n")
        )
        candidates = write_and_measure(
            write_and_measure(anchor_counts.filter("n > 1").drop("n")).attach_to(
                segments, "anchor"
            )
        ).rows

        grouped = candidates.groupBy("anchor", "digest", "size").agg(
            F.sum("weight").alias("weight"),
            F.min(F.struct("key", "start")).alias("source"),
        )
        distinct_segments = write_and_measure(
            grouped.select("anchor", "digest", "size", "weight", "source.*")
        ).rows
        anchor_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum("size").alias("n_bytes")
        )
        skewed_anchors = write_and_measure(
            anchor_sizes.filter(F.col("n_bytes") > self.shard_bytes).select("anchor")
        )
        contents = weighted_texts.select("key", "text").join(
            distinct_segments.hint("merge"), "key"
        )
        contents = contents.selectExpr(
            "anchor",
            "digest AS key",
            "weight",
            "substring(text, start + 1, size) AS text",
        )

        if skewed_anchors.n_rows and self.gram < self.window:
            contents = write_and_measure(contents).rows
            refined_search = replace(
                self, gram=self.window - (self.window - self.gram) // REFINEMENT
            )
            spans = self._search_shards(
                contents.join(skewed_anchors.sized, "anchor", "anti")
            )
            spans = spans.union(
                refined_search.repeated_spans(
                    contents.join(skewed_anchors.sized, "anchor", "semi")
                )
            )
        else:
            spans = self._search_shards(contents)

        spans_by_digest = write_and_measure(
            _collect_spans(spans).withColumnRenamed("key", "digest"),
            BYTES_PER_SPAN * F.size("spans"),
        )
        joined = spans_by_digest.attach_to(
            candidates.select("key", "start", "digest"), "digest"
        )
        joined = joined.select("key", "start", F.explode("spans").alias("span"))
        return joined.selectExpr(
            "key", "start + span.start AS first", "start + span.end AS end"
        ).toDF(*spans.columns)

    def _search_shards(self, segments: DataFrame) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _find_repeats_in_shard(shard, self.window)
                for shard in _rebatch_by_anchor(batches, self.shard_bytes)
            )

        partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
        return partitioned.mapInArrow(
            search_partition, "key binary, start int, end int"
        )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into batches of about ``shard_bytes``, keeping each anchor in a single batch."""
    buffer = []
    for chunk in split_batches(batches, max(shard_bytes // 8, 1)):
        buffer.append(chunk)
        if sum(batch["text"].nbytes for batch in buffer) >= shard_bytes:
            combined = pa.concat_batches(buffer)
            last_anchor_start = run_starts(combined["anchor"].to_numpy())[-1]
            buffer = [combined[last_anchor_start:]]
            if last_anchor_start:
                yield combined[:last_anchor_start]
    if buffer:
        yield pa.concat_batches(buffer)


def _find_repeats_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find repeated spans in the concatenated segments. Windows crossing a segment end get weight 0 and are ignored."""
    data, offsets = flat_bytes(shard["text"])
    suffix_order = suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp(data, suffix_order) < window)[suffix_order]
    )

    n_windows = np.diff(offsets) - window + 1
    n_copies = np.minimum(shard["weight"].to_numpy(), 2).astype(np.int8)
    run_lengths = np.column_stack([n_windows, np.full_like(n_windows, window - 1)])
    weights = np.repeat(
        np.column_stack([n_copies, np.zeros_like(n_copies)]), run_lengths.ravel()
    )
    is_group_repeated = (
        np.add.reduceat(weights[suffix_order], group_starts, dtype=np.int32) > 1
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_order] = np.repeat(
        is_group_repeated, np.diff(group_starts, append=len(data))
    )

    starts, stops = (
        np.flatnonzero(np.diff(is_repeated & (weights > 0), prepend=False))
        .reshape(-1, 2)
        .T
    )
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "key": shard["key"].take(row_indices),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "end": (stops + window - 1 - offsets[row_indices]).astype(np.int32),
        }
    )
