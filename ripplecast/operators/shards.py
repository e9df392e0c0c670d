"""Sharded DataFrames for iterative jobs, with tree aggregation to sum per-shard results."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import random_bigint
from ripplecast.functions.vectors import to_matrix
from ripplecast.operators.held import Held, unpickled
from ripplecast.session import checkpoint

Totals = dict[str, np.ndarray]
Batch = list[np.ndarray]

MIN_SHARD_ROWS, FULL_SHARD_ROWS = 2_000, 250_000
SHARD_MULTIPLE = 8
# Tasks stream their shard, so above this count larger shards are cheaper than more shuffle partitions.
MAX_CACHED_SHARDS = 2**15
# Approximate row limit for a task that processes slices from multiple shards.
MAX_TASK_ROWS = 2**18
FAN_IN = 64
# Up to this many partial results are summed on the driver, since they do not justify an extra stage.
MAX_COLLECTED = 2
# Internal column, hidden from tasks. It ascends from 0 within a shard, so cached scans can prune to one slice.
PLACE, N_PLACES = "_place", 2**10
_PARTIAL_SCHEMA = "shard bigint, totals binary"


def choose_shard_count(
    n_rows: int, min_rows: int = MIN_SHARD_ROWS, max_rows: int = FULL_SHARD_ROWS
) -> int:
    """Choose enough shards to keep each within ``max_rows``. Ignores cluster size so that fits are reproducible."""
    if n_rows < SHARD_MULTIPLE * min_rows:
        return max(2, n_rows // min_rows)
    return SHARD_MULTIPLE * math.ceil(n_rows / (SHARD_MULTIPLE * max_rows))


def shuffle_into_shards(
    rows: DataFrame, keys: Sequence[str], count: int, seed: int
) -> DataFrame:
    """Shuffle into ``count`` balanced random partitions, each in a seeded random order with ascending ``PLACE``."""
    keyed_df = rows.withColumn("_draw", random_bigint("shard", seed, *keys))
    bucket = (F.shiftright("_draw", 65 - N_PLACES.bit_length()) + N_PLACES // 2).cast(
        "smallint"
    )
    return (
        keyed_df.repartition(count, "_draw")
        .sortWithinPartitions("_draw")
        .withColumn(PLACE, bucket)
        .drop("_draw")
    )


@dataclass(frozen=True)
class Shards:
    """A DataFrame with ``count`` partitions, which tasks read in batches of one NumPy array per column.

    The output of ``shuffle_into_shards`` can be read in slices, in which case ``n_rows`` is its approximate row count.
    ``packs`` holds the serialised slices cached by ``packed``.
    """

    rows: DataFrame
    count: int
    fan_in: int | None = None
    n_rows: int = 0
    packs: tuple[DataFrame, ...] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        columns: Sequence[Column | str],
        n_rows: int,
        seed: int,
        keys: Sequence[str] = ("row_id",),
    ) -> "Shards":
        """Shard and checkpoint ``columns`` of about ``n_rows`` rows, so that executor loss only costs a re-read."""
        count = min(choose_shard_count(n_rows), MAX_CACHED_SHARDS)
        return cls(
            checkpoint(
                shuffle_into_shards(rows, keys, count, seed).select(*columns, PLACE)
            ),
            count,
            n_rows=n_rows,
        )

    def select(self, *columns: Column | str) -> "Shards":
        selected_df = (
            self.rows.select(*columns, PLACE)
            if self.n_rows
            else self.rows.select(*columns)
        )
        return replace(
            self,
            rows=selected_df,
            packs=self.packs if all(isinstance(col, str) for col in columns) else (),
        )

    def slices(self, max_rows: int) -> list["Shards"]:
        """Split all rows into disjoint, evenly sized slices of at most about ``max_rows`` rows per shard."""
        n_slices = min(math.ceil(self.n_rows / (self.count * max_rows)), N_PLACES)
        if n_slices <= 1:
            return [self if len(self.packs) <= 1 else replace(self, packs=())]
        bounds = pairwise(N_PLACES * i // n_slices for i in range(n_slices + 1))
        slice_dfs = (
            self.rows.filter(F.col(PLACE).between(start, end - 1))
            for start, end in bounds
        )
        packs = self.packs if len(self.packs) == n_slices else ()
        return [
            replace(self, rows=slice_df, n_rows=0, packs=packs[i : i + 1])
            for i, slice_df in enumerate(slice_dfs)
        ]

    @contextmanager
    def cached(self) -> Iterator["Shards"]:
        cached_df = self.rows.persist()
        try:
            yield replace(self, rows=cached_df)
        finally:
            cached_df.unpersist()

    @contextmanager
    def packed(self, max_rows: int) -> Iterator["Shards"]:
        """Cache the ``slices`` as serialised NumPy arrays to avoid per-value conversion in later passes.

        Each task adds driver overhead on every pass, so shards are grouped into fewer tasks when they far outnumber
        the cores. Each shard is still aggregated separately, so results are unchanged.
        """
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        shards_per_task = min(self.count // n_cores, MAX_TASK_ROWS // max_rows)
        packs = (shard_slice._pack() for shard_slice in self.slices(max_rows))
        if shards_per_task > 1:
            n_tasks = n_cores * math.ceil(self.count / (shards_per_task * n_cores))
            packs = (
                pack.repartitionById(n_tasks, F.col("shard").cast("int"))
                for pack in packs
            )
        packs = tuple(pack.persist() for pack in packs)
        try:
            yield replace(self, packs=packs)
        finally:
            for pack in packs:
                pack.unpersist()

    @contextmanager
    def sharing(self, parameters: object) -> Iterator[Broadcast]:
        """Broadcast ``parameters`` for one pass. Capturing them in the closure would leave a copy on disk per pass."""
        broadcast = self.rows.sparkSession.sparkContext.broadcast(parameters)
        try:
            yield broadcast
        finally:
            broadcast.destroy()

    def sum_batches(self, agg_fn: Callable[..., Totals]) -> Totals:
        """Sum ``agg_fn(*columns)`` over all batches. The result is empty if there are no rows."""

        def aggregate_batches(batches: Iterator[Batch], _: int) -> Totals:
            return sum_totals(agg_fn(*batch) for batch in batches)

        if not self.packs:
            return self.sum_shards(aggregate_batches)
        n_packs = len(self.packs)
        reindexed_packs = (
            pack.withColumn("shard", F.col("shard") * n_packs + i)
            for i, pack in enumerate(self.packs)
        )
        partials = self._partials_of_packs(
            reduce(DataFrame.union, reindexed_packs), aggregate_batches
        )
        return _merge_partials(
            replace(self, count=self.count * n_packs)
            ._reduced(partials, MAX_COLLECTED)
            .toArrow()
        )

    def sum_shards(self, agg_fn: Callable[[Iterator[Batch], int], Totals]) -> Totals:
        """Sum ``agg_fn(batches, shard_id)`` over all shards.

        Partial results are tree-reduced on the executors in shard order, so no task receives more than ``fan_in``
        of them (default ``FAN_IN``) and the sum is deterministic.
        """
        return _merge_partials(
            self._reduced(self._partials(agg_fn), MAX_COLLECTED).toArrow()
        )

    def sum_in_turns(
        self, slices: Sequence["Shards"], agg_fn: Callable[..., Totals]
    ) -> Totals:
        """Sum ``agg_fn(step, batches, shard_id, previous_sum)`` over each of ``slices`` sequentially.

        Only the final sum is returned. Earlier sums are passed on as checkpoints; step 0 gets no ``previous_sum``.
        """
        return sum_totals(
            map(unpickled, self.hold_in_turns(slices, agg_fn).row.toArrow()["totals"])
        )

    def hold_in_turns(
        self,
        slices: Sequence["Shards"],
        agg_fn: Callable[..., Totals],
        start: Held | None = None,
    ) -> Held[Totals]:
        """Like ``sum_in_turns``, but keep the final sum on the executors. ``start`` is an optional initial state."""
        for step, shard_slice in enumerate(slices):
            previous = Held(checkpoint(state.row)) if step else start
            state = Held(
                self._reduced(
                    shard_slice._partials_after(previous, partial(agg_fn, step)), 1
                ).select("totals")
            )
        return state

    def _partials_after(
        self, previous: Held | None, agg_fn: Callable[..., Totals]
    ) -> DataFrame:
        if previous is None:
            return (
                self._partials_of_packs(*self.packs, agg_fn)
                if self.packs
                else self._partials(agg_fn)
            )
        # A packed slice has one row per shard, so the previous state is joined to each shard only once.
        joined_df = previous.beside(self._pack())
        read = previous.read
        return self._partials_of_packs(
            joined_df,
            lambda batches, shard, *values: agg_fn(batches, shard, read(*values)),
        )

    @property
    def _names(self) -> list[str]:
        return [name for name in self.rows.columns if name != PLACE]

    def _pack(self) -> DataFrame:
        """Serialise this slice to one row per shard, containing the batches of each column."""
        names = self._names
        return (
            self.packs[0]
            if self.packs
            else self._partials(lambda batches, _: dict(zip(names, zip(*batches))))
        )

    def _partials_of_packs(
        self, packs: DataFrame, agg_fn: Callable[..., Totals]
    ) -> DataFrame:
        names = self._names

        def aggregate_packs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, *payloads in zip(
                    batch["shard"].to_pylist(), *batch.columns[1:]
                ):
                    columns, *previous = map(unpickled, payloads)
                    shard_batches = map(
                        list, zip(*(columns.get(name, ()) for name in names))
                    )
                    yield _serialize_partial(
                        shard, agg_fn(shard_batches, shard, *previous)
                    )

        return packs.mapInArrow(aggregate_packs, _PARTIAL_SCHEMA)

    def _partials(self, agg_fn: Callable[[Iterator[Batch], int], Totals]) -> DataFrame:
        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            yield _serialize_partial(
                shard,
                agg_fn(
                    (list(map(_to_numpy, batch.columns)) for batch in batches), shard
                ),
            )

        return self.rows.drop(PLACE).mapInArrow(aggregate_shard, _PARTIAL_SCHEMA)

    def _reduced(self, partials: DataFrame, max_partials: int) -> DataFrame:
        def merge_group(key: tuple, partials: pa.Table) -> pa.Table:
            return pa.table(
                _serialize_partial(key[0].as_py(), _merge_partials(partials))
            )

        def merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            all_batches = list(batches)
            yield _serialize_partial(
                0,
                (
                    _merge_partials(pa.Table.from_batches(all_batches))
                    if all_batches
                    else {}
                ),
            )

        n_partials = self.count
        fan_in = self.fan_in or FAN_IN
        while n_partials > fan_in:
            partials = partials.groupBy(F.expr(f"shard div {fan_in}")).applyInArrow(
                merge_group, _PARTIAL_SCHEMA
            )
            n_partials = math.ceil(n_partials / fan_in)
        return (
            partials.repartition(1).mapInArrow(merge_all, _PARTIAL_SCHEMA)
            if n_partials > max_partials
            else partials
        )


def sum_totals(partials: Iterable[Totals]) -> Totals:
    result: Totals = {}
    for totals in partials:
        for name, value in totals.items():
            result[name] = result[name] + value if name in result else value
    return result


def _serialize_partial(shard: int, totals: Totals) -> pa.RecordBatch:
    return pa.record_batch({"shard": [shard], "totals": [pickle.dumps(totals)]})


def _merge_partials(partials: pa.Table) -> Totals:
    return sum_totals(map(unpickled, partials.sort_by("shard")["totals"]))


def _to_numpy(column: pa.Array) -> np.ndarray:
    return (
        to_matrix(column)
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )
