"""Evaluate many candidate scorers on the same rows without creating a Spark row per score.

Each task scores a block of rows, sums its losses and range-partitions each candidate's sorted scores. Each range of a
block is shuffled as one partial aggregate, which includes the block's row and positive counts above that range. A
range's contribution to the exact average precision therefore depends only on its own partials, so one shuffle is
enough.
"""

import math
from collections.abc import Callable, Iterator
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED
from ripplecast.functions.losses import PROBABILITY_EPSILON
from ripplecast.functions.vectors import to_matrix, to_vectors
from ripplecast.operators.metrics import LOSS_SUM_COLUMNS, with_loss_metrics

ROWS_PER_RANGE, SAMPLES_PER_RANGE = 2**18, 256
SCORES_PER_BLOCK = 2**21
_SUM_COLUMNS = (*LOSS_SUM_COLUMNS, "change_sum")
_SUMS_SCHEMA = (
    "candidate int, n_rows bigint, n_positives bigint, score_sum double, log_loss_sum double, smooth_l1 double,"
    " change_sum double"
)
_RANGE_PARTIAL_SCHEMA = (
    f"{_SUMS_SCHEMA}, range int, rows_above bigint, hits_above bigint,"
    " thresholds array<double>, rows_at array<int>, hits_at array<int>"
)


class CandidateScores(NamedTuple):
    """Matrices with one column per candidate. ``changes`` holds each score's distance from a reference score."""

    scores: np.ndarray
    labels: np.ndarray
    changes: np.ndarray | float = 0.0


def evaluate_candidates(
    rows: DataFrame,
    score_fn: Callable[..., CandidateScores],
    tie_decimals: int | None = None,
) -> DataFrame:
    """Compute the ``evaluate`` metrics and ``change_sum`` for each ``candidate``, numbered from 0.

    ``score_fn`` receives one matrix per array column of ``rows``. The input is scanned up to three times, so it should
    be checkpointed. A single label column is shared by all candidates.
    """
    boundaries = _estimate_range_boundaries(rows, score_fn)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_scored_blocks(batches, score_fn):
            for candidate in range(block[0].scores.shape[1]):
                arrays = (
                    np.concatenate([part[:, candidate] for part in parts])
                    for parts in zip(*block)
                )
                yield _build_range_partials(
                    candidate,
                    CandidateScores(*arrays),
                    boundaries.get(candidate, []),
                    tie_decimals,
                )

    grouped = rows.mapInArrow(compute_partials, _RANGE_PARTIAL_SCHEMA).groupBy(
        "candidate", "range"
    )
    range_sums = grouped.applyInArrow(
        _aggregate_range_partials, f"{_SUMS_SCHEMA}, precision_sum double"
    )
    ap = F.expr("try_divide(sum(precision_sum), sum(n_positives)) AS ap")
    return with_loss_metrics(
        range_sums.groupBy("candidate").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS), ap
        )
    )


def _estimate_range_boundaries(
    rows: DataFrame, score_fn: Callable[..., CandidateScores]
) -> dict[int, np.ndarray]:
    """Estimate each candidate's score quantiles from a sample. They only balance the ranges and don't affect sums."""
    n_rows = rows.count()
    if (n_ranges := math.ceil(n_rows / ROWS_PER_RANGE)) <= 1:
        return {}

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"scores": to_vectors(score_fn(*map(to_matrix, batch.columns)).scores)}
            )

    sample = rows.sample(min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows), DEFAULT_SEED)
    scores = sample.mapInArrow(score_batches, "scores array<double>").select(
        F.posexplode("scores")
    )
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    quantiles = scores.groupBy("pos").agg(
        F.percentile_approx("col", fractions, 16 * n_ranges)
    )
    return {
        candidate: np.unique(boundaries)
        for candidate, boundaries in quantiles.collect()
    }


def _iter_scored_blocks(
    batches: Iterator[pa.RecordBatch], score_fn: Callable[..., CandidateScores]
) -> Iterator[list[CandidateScores]]:
    block = []
    for batch in batches:
        block.append(
            CandidateScores(
                *np.broadcast_arrays(*score_fn(*map(to_matrix, batch.columns)))
            )
        )
        if sum(part.scores.size for part in block) >= SCORES_PER_BLOCK:
            yield block
            block = []
    if block:
        yield block


def _build_range_partials(
    candidate: int,
    block: CandidateScores,
    boundaries: np.ndarray,
    tie_decimals: int | None,
) -> pa.RecordBatch:
    """Build one partial aggregate per range from a candidate's block of scores. The first also holds the block sums."""
    scores, labels, changes = block
    rounded = scores if tie_decimals is None else _round_half_up(scores, tie_decimals)
    thresholds, row_counts = np.unique(rounded, return_counts=True)
    positive_counts = np.bincount(
        thresholds.searchsorted(np.sort(rounded[labels == 1])),
        minlength=len(thresholds),
    )
    offsets = np.concatenate(
        [[0], thresholds.searchsorted(boundaries), [len(thresholds)]]
    ).astype(np.int32)
    range_ids = np.arange(len(offsets) - 1, dtype=np.int32)

    clipped = np.fmin(np.maximum(scores, PROBABILITY_EPSILON), 1 - PROBABILITY_EPSILON)
    log_loss = -np.log(np.where(labels == 1, clipped, 1 - clipped))
    smooth_l1 = (scores - labels) ** 2 / 2
    sums = (
        len(scores),
        *(terms.sum() for terms in (labels, scores, log_loss, smooth_l1, changes)),
    )
    histogram = {
        "thresholds": thresholds,
        "rows_at": row_counts.astype(np.int32),
        "hits_at": positive_counts.astype(np.int32),
    }
    return pa.record_batch(
        {
            "candidate": np.full_like(range_ids, candidate),
            **{
                name: np.where(range_ids == 0, total, 0)
                for name, total in zip(_SUM_COLUMNS, sums)
            },
            "range": range_ids,
            "rows_above": np.append(_reverse_cumsum(row_counts), 0)[offsets[1:]],
            "hits_above": np.append(_reverse_cumsum(positive_counts), 0)[offsets[1:]],
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in histogram.items()
            },
        }
    )


def _aggregate_range_partials(partials: pa.Table) -> pa.Table:
    def flatten(name: str) -> np.ndarray:
        return partials[name].combine_chunks().flatten().to_numpy()

    def sum_column(name: str) -> np.ndarray:
        return np.sort(partials[name].to_numpy()).sum(keepdims=True)

    _, bin_ids = np.unique(flatten("thresholds"), return_inverse=True)
    row_counts = np.bincount(bin_ids, flatten("rows_at"))
    positive_counts = np.bincount(bin_ids, flatten("hits_at"))
    precisions = (sum_column("hits_above") + _reverse_cumsum(positive_counts)) / (
        sum_column("rows_above") + _reverse_cumsum(row_counts)
    )
    sums = {name: sum_column(name) for name in _SUM_COLUMNS} | {
        "precision_sum": [(positive_counts * precisions).sum()]
    }
    return pa.table({"candidate": partials["candidate"][:1], **sums})


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return counts[::-1].cumsum()[::-1]


def _round_half_up(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Round half up based on each score's decimal string representation, matching Spark's ``round``."""
    scaled = scores * 10.0**decimals
    rounded = np.rint(scaled)
    for i in np.flatnonzero(
        np.abs(np.abs(scaled - rounded) - 0.5) <= 4 * np.spacing(np.abs(scaled))
    ):
        rounded[i] = (
            Decimal(str(scores[i])).scaleb(decimals).to_integral_value(ROUND_HALF_UP)
        )
    return rounded / 10.0**decimals
