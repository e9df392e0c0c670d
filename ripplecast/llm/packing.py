"""Pack pieces into training sequences using sum-of-squares bin packing (Csirik et al., JACM 2006).

Let N(g) be the number of open sequences with a gap of exactly g free tokens. Each piece is placed to minimise the sum
of N(g) squared. This keeps the gap sizes varied, so later pieces are likely to find an exact fit.
Gaps left at the end are wasted space, so unfilled sequences are repacked with the same algorithm.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.tables import write_and_measure

PIECES_PER_GROUP = 20_000


def pack(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, a ``piece`` and a ``length`` up to ``capacity``.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``, so the groups have similar length
    distributions. Each group is packed independently, longest first, with ties broken by id and piece. Null ids and
    duplicate rows are packed like any other row. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    stored = write_and_measure(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    piece_key = F.xxhash64("row.doc_id", "row.piece").alias("identity")
    duplicate_keys = write_and_measure(
        stored.rows.groupBy(piece_key).count().filter("count > 1")
    )
    # Hash duplicate pieces by row number, or all copies would land in the same group and cause skew.
    partition_hash = F.when(F.col("count").isNull(), F.col("identity")).otherwise(
        F.xxhash64("number")
    )
    n_groups = max(math.ceil(stored.n_rows / pieces_per_group), 1)
    grouped = duplicate_keys.attach_to(
        stored.rows.select("*", piece_key), "identity", "left"
    ).select(
        "row",
        "row.length",
        "row.doc_id",
        "row.piece",
        "number",
        F.pmod(partition_hash, F.lit(n_groups)).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "number")]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        sequences, offsets = pack_and_repack(group["length"].to_numpy(), capacity)
        sequence_ids = sequences * n_groups + group["group"][0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        grouped.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    return (
        grouped.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def pack_and_repack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``pack_sum_of_squares``, then repack unfilled sequences until the sequence count stops decreasing."""
    sequences, offsets = pack_sum_of_squares(lengths, capacity)
    while True:
        repack_mask = np.bincount(sequences, lengths)[sequences] < capacity
        unfilled = np.unique(sequences[repack_mask])
        new_sequences, new_offsets = pack_sum_of_squares(lengths[repack_mask], capacity)
        if len(np.unique(new_sequences)) >= len(unfilled):
            return sequences, offsets
        sequences[repack_mask], offsets[repack_mask] = (
            unfilled[new_sequences],
            new_offsets,
        )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each one's sequence and offset. Ties are broken by best fit."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    # Change in the objective from adding or removing a sequence at each gap size. Full and empty sequences cost 0.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0] = remove_cost[capacity] = 0
    sequences_by_gap = defaultdict(list)
    n_sequences = 0
    placements = []
    for length in lengths.tolist():
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        sequence = sequences_by_gap[gap].pop() if gap < capacity else n_sequences
        n_sequences += gap == capacity
        sequences_by_gap[new_gap].append(sequence)
        placements.append((sequence, capacity - gap))
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            add_cost[changed_gap], remove_cost[changed_gap] = 2 * count + 1, (
                1 - 2 * count if count else np.inf
            )
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)
