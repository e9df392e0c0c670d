"""Find words at edit distance 1 using dense, tiled comparison of blocks of words.

Two distinct words are one insertion, deletion or substitution apart if and only if their common prefix and suffix
lengths sum to at least the longer word's length minus one. Each task vectorizes this test over a pair of blocks,
using matrices of code points.

Most block pairs are pruned. The longer word's positions are split into windows, and a pair is assigned to the window
containing its first mismatch. The two words must match outside that window, so candidates are grouped by the prefix
and suffix around it. Oversized groups have their window split recursively. The narrowest window covers one position,
so its group size is bounded by the alphabet size.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.arrays import run_starts, rebatch_by_key
from ripplecast.llm.tables import write_and_measure

WINDOWS_PER_CUT, MAX_GROUP_WORDS = 3, 2_048
CELLS_PER_TILE = 2**17
PADDING = 0x110000
_NEIGHBOUR_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def find_near_words(
    words: DataFrame, max_group_size: int = MAX_GROUP_WORDS
) -> DataFrame:
    """Find the neighbours at edit distance 1 of each distinct ``word`` with count ``n``.

    Adds ``n_near`` (neighbour count), ``best`` (the neighbour with the largest ``n``) and ``best_n`` (its count).
    Ties are broken by ascending code-point order. ``max_group_size`` does not affect the result.
    """
    # Emit each word twice: once as the longer word of a pair and once as the shorter.
    exploded = words.selectExpr(
        "word",
        "n",
        "0 AS start",
        "explode(array(length(word), length(word) + 1)) AS size",
    )
    candidates = _split_into_windows(exploded.withColumn("end", F.col("size")))
    completed_dfs = []
    while True:
        group_sizes = candidates.filter("end - start > 1").groupBy("group").count()
        oversized_groups = write_and_measure(
            group_sizes.filter(F.col("count") > max_group_size)
        )
        if not oversized_groups.n_rows:
            break
        flagged = oversized_groups.attach_to(candidates, "group", "left")
        completed_dfs.append(flagged.filter("count IS NULL").drop("count"))
        candidates = write_and_measure(
            _split_into_windows(flagged.filter("count IS NOT NULL"))
        ).rows

    partitioned = (
        reduce(DataFrame.unionByName, completed_dfs, candidates)
        .repartition("group")
        .sortWithinPartitions("size", "group")
    )
    with_matches = words.unionByName(
        partitioned.mapInArrow(_compare_groups, _NEIGHBOUR_SCHEMA),
        allowMissingColumns=True,
    )
    totals = with_matches.groupBy("word").agg(
        F.expr("max(n) AS n"),
        F.expr("coalesce(sum(n_near), 0) AS n_near"),
        F.expr(
            "min(struct(-best_n AS rank, best)) FILTER (WHERE best IS NOT NULL) AS nearest"
        ),
    )
    return totals.selectExpr(
        "word", "n", "n_near", "nearest.best", "-nearest.rank AS best_n"
    )


def _split_into_windows(candidates: DataFrame) -> DataFrame:
    def boundary_expr(part: str) -> str:
        return f"int(start + bigint(end - start) * ({part}) div {WINDOWS_PER_CUT})"

    parts = candidates.withColumn(
        "part", F.explode(F.lit(list(range(WINDOWS_PER_CUT))))
    )
    windows = parts.selectExpr(
        "word",
        "n",
        "size",
        f"{boundary_expr('part')} AS start",
        f"{boundary_expr('part + 1')} AS end",
    )
    group_key = F.expr(
        "xxhash64(size, start, end, left(word, start), right(word, size - end))"
    )
    return windows.filter("start < end").withColumn("group", group_key)


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "group"):
        group_starts, group_ends = _group_bounds(batch)
        candidates = batch.filter(group_ends - group_starts > 1)
        for start, end in pairwise(
            [*run_starts(candidates["size"].to_numpy()), len(candidates)]
        ):
            yield _compare_blocks(candidates[start:end])


def _group_bounds(candidates: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) offsets of each row's group."""
    bounds = np.append(run_starts(candidates["group"].to_numpy()), len(candidates))
    return bounds[:-1].repeat(np.diff(bounds)), bounds[1:].repeat(np.diff(bounds))


def _compare_blocks(candidates: pa.RecordBatch) -> pa.RecordBatch:
    """Find neighbours among candidates that all have the same ``size``.

    Small groups share a block, and each block is compared only with the rows spanned by its groups.
    """
    size, (group_starts, group_ends) = candidates["size"][0].as_py(), _group_bounds(
        candidates
    )
    forward, backward = _code_points(candidates["word"], size)
    starts = candidates["start"].to_numpy()
    ends = candidates["end"].to_numpy()
    sort_order = pc.sort_indices(
        candidates, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(sort_order)

    n_neighbours = np.zeros(len(candidates), np.int64)
    best_rank = np.full(len(candidates), len(candidates))
    block_size = max(math.isqrt(CELLS_PER_TILE // size), 1)
    for rows in _blocks(0, len(candidates), block_size):
        for columns in _blocks(
            group_starts[rows.start], group_ends[rows.stop - 1], block_size
        ):
            prefix_len = _common_prefix_lengths(forward[:, rows], forward[:, columns])
            suffix_len = _common_prefix_lengths(backward[:, rows], backward[:, columns])
            left, right = np.nonzero(prefix_len + suffix_len >= size - 1)
            edit_pos = prefix_len[left, right]
            left = left + rows.start
            right = right + columns.start
            in_window = (
                (starts[left] == starts[right])
                & (starts[left] <= edit_pos)
                & (edit_pos < ends[left])
            )
            np.add.at(n_neighbours, left[in_window], 1)
            np.minimum.at(best_rank, left[in_window], ranks[right[in_window]])

    has_neighbour = n_neighbours > 0
    best_matches = candidates.take(sort_order[best_rank[has_neighbour]])
    columns = [
        candidates["word"].filter(has_neighbour),
        n_neighbours[has_neighbour],
        best_matches["word"],
        best_matches["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _blocks(start: int, end: int, block_size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + block_size, end))
        for offset in range(start, end, block_size)
    )


def _code_points(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code-point matrices, one column per word. Short words end in ``PADDING`` in both."""
    forward = (
        np.array(words.to_pylist(), f"U{size}")
        .view(np.uint32)
        .reshape(-1, size)
        .T.copy()
    )
    is_short = pc.utf8_length(words).to_numpy() < size
    forward[-1, is_short] = PADDING
    return forward, np.where(
        is_short, np.roll(forward[::-1], -1, axis=0), forward[::-1]
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for every pair of columns from ``left`` and ``right``."""
    size = len(left)
    remaining = np.arange(size, 0, -1).astype(np.min_scalar_type(2 * size))
    return size - (
        (left[:, :, None] != right[:, None, :]) * remaining[:, None, None]
    ).max(axis=0)
