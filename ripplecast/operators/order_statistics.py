"""Exact order statistics (k-th smallest values) without sorting or shuffling the data.

The first pass builds a logarithmic histogram to locate the bin containing each requested rank. Each
later pass splits only those bins, until the rank falls on a bin's minimum or maximum. Only histograms
are shuffled, and a heavily repeated value just fills one bin. Each pass narrows a bin by a factor of
``FINE_BINS``, so any 64-bit value is found in at most six passes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.operators.small_tables import collect_bounded

BINS_PER_LOG_UNIT = 256
LOG_LOWER_SENTINEL = -750
FINE_BINS = 2**14
MAX_HISTOGRAM_ROWS = 2**22


@dataclass
class OrderStatistics:
    """The size of a series and its values at the requested zero-based ranks."""

    n_values: int
    at_rank: dict[int, int | float] = field(default_factory=dict)


@dataclass
class _Bracket:
    """A value range of one series that contains requested ranks, with ``n_below`` values below it."""

    series: int
    ranks: list[int]
    n_below: int = 0
    low: int | float | None = None
    high: int | float | None = None


def compute_order_statistics(
    values: DataFrame, ranks_fn: Callable[[int], Iterable[int]]
) -> dict[int, OrderStatistics]:
    """Return the values at ranks ``ranks_fn(n)`` for each series, where n is the series size.

    ``values`` has a low-cardinality integer column ``series``, identifying a feature or class, and an
    integer or floating-point ``value``. Nulls and NaN are ignored, and empty series are omitted.
    """
    values = values.filter("value IS NOT NULL AND NOT isnan(value)")
    magnitude = f"coalesce(ln(abs(double(value))) - {LOG_LOWER_SENTINEL}, 0)"
    coarse_bin = F.expr(f"floor(signum(value) * {magnitude} * {BINS_PER_LOG_UNIT})")
    results, brackets = {}, []
    for series, bins in _collect_histograms(values, "series", coarse_bin).items():
        results[series] = OrderStatistics(int(bins["n"].to_numpy().sum()))
        initial_bracket = _Bracket(
            series, sorted(set(ranks_fn(results[series].n_values)))
        )
        brackets += _narrow_bracket(initial_bracket, bins, results[series])
    while brackets:
        histograms = _split(values, brackets)
        brackets = [
            sub_bracket
            for index, bracket in enumerate(brackets)
            for sub_bracket in _narrow_bracket(
                bracket, histograms[index], results[bracket.series]
            )
        ]
    return results


def _collect_histograms(
    values: DataFrame, key: str, bin_expr: Column
) -> dict[int, pa.Table]:
    """Collect a histogram per ``key``, with the count, min and max of each non-empty bin in ascending order."""
    bins = values.groupBy(key, bin_expr.alias("bin")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    table = collect_bounded(bins, MAX_HISTOGRAM_ROWS, "histogram bins")
    table = table.sort_by([(key, "ascending"), ("bin", "ascending")])
    keys, starts, sizes = np.unique(
        table[key].to_numpy(), return_index=True, return_counts=True
    )
    return {
        int(value): table.slice(start, size)
        for value, start, size in zip(keys, starts, sizes)
    }


def _split(values: DataFrame, brackets: list[_Bracket]) -> dict[int, pa.Table]:
    """Build an equal-width histogram of the values in each bracket, keyed by index in ``brackets``."""
    dtype = values.schema["value"].dataType.simpleString()
    by_series = defaultdict(list)
    for index, bracket in enumerate(brackets):
        by_series[bracket.series].append(
            f"struct({index}, {dtype}('{bracket.low}'), {dtype}('{bracket.high}'))"
        )
    ranges = ", ".join(
        f"{series}, array({', '.join(entries)})"
        for series, entries in by_series.items()
    )
    candidates = values.selectExpr(
        "value",
        f"inline(try_element_at(map({ranges}), series)) AS (bracket, start, end)",
    )
    in_range_df = candidates.filter("value BETWEEN start AND end")
    return _collect_histograms(
        in_range_df,
        "bracket",
        F.expr(f"floor((value - start) / (end - start) * {FINE_BINS})"),
    )


def _narrow_bracket(
    bracket: _Bracket, bins: pa.Table, stats: OrderStatistics
) -> list[_Bracket]:
    """Record the ranks resolved by ``bins`` in ``stats`` and return narrower brackets for the rest."""
    counts = bins["n"].to_numpy()
    cumulative_counts = bracket.n_below + np.cumsum(counts)
    unresolved: dict[int, _Bracket] = {}
    for rank in bracket.ranks:
        index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        first_rank = int(cumulative_counts[index] - counts[index])
        low = bins["low"][index].as_py()
        high = bins["high"][index].as_py()
        if rank == first_rank or low == high:
            stats.at_rank[rank] = low
        elif rank == cumulative_counts[index] - 1:
            stats.at_rank[rank] = high
        else:
            unresolved.setdefault(
                index, _Bracket(bracket.series, [], first_rank, low, high)
            ).ranks.append(rank)
    return list(unresolved.values())
