"""The part of a suffix tree shared by all shards: the root and the contexts too frequent for a single task.

There are few frequent contexts, so their counts and divergence tests run as aggregations, without gathering a
context's occurrences in one place. They are identified from a sample, which only affects where a context is tested
and never changes a score.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.counting import count_keys
from ripplecast.llm.histories import (
    Histories,
    KeyedValues,
    ContextStep,
    extend_contexts,
)
from ripplecast.llm.tables import write_and_measure
from ripplecast.operators.order_statistics import compute_order_statistics

# Applies to words, n-grams and contexts. Each entry takes 28 bytes.
MAX_BROADCAST_ENTRIES = 2**20
SAMPLED_SHARE = 1 / 32


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``min_divergence`` is in nats over all occurrences of a context, per listed next token."""

    max_depth: int = 3
    min_count: int = 2
    min_divergence: float = 1.0
    discount: float = 0.9


@dataclass(frozen=True)
class BroadcastTree:
    """The broadcast part of the tree. A state adds its backoff and the n-gram's lift to a token's log10 probability.

    ``totals`` and ``backoffs`` are aligned with ``crowded``, the frequent context keys. ``backoffs`` is NaN for
    contexts that are not states. ``lifts`` holds the most frequent listed n-grams.
    """

    crowded: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    lifts: KeyedValues


def iter_frequent_context_steps(
    histories: Histories, crowded: np.ndarray
) -> Iterator[tuple[ContextStep, np.ndarray]]:
    """Walk each history up to its first infrequent context, yielding steps and their indices in ``crowded`` (or -1)."""
    context_index = pd.Index(crowded)
    for step in histories.walk():
        indices = context_index.get_indexer(step.contexts)
        step.goes_on = indices >= 0
        yield step, indices


def split_most_frequent(table: DataFrame, value: str) -> tuple[KeyedValues, DataFrame]:
    """Split ``key``/``value`` pairs into a broadcastable lookup of the top rows by descending ``n``, and the rest."""
    counts = table.selectExpr("0 AS series", "n AS value")
    stats = compute_order_statistics(
        counts,
        lambda n: [n - MAX_BROADCAST_ENTRIES - 1] if n > MAX_BROADCAST_ENTRIES else [],
    )
    is_frequent = F.col("n") > max(
        (count for series in stats.values() for count in series.at_rank.values()),
        default=1,
    )
    entries = table.select("key", F.col(value).alias("value"), "n")
    frequent = (
        entries.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending")])
        .drop_columns("n")
    )
    return KeyedValues(frequent), entries.where(~is_frequent).select(
        "key", F.col("value").cast("double")
    )


def find_frequent_contexts(
    texts: DataFrame, max_depth: int, min_occurrences: int, n_shards: int
) -> np.ndarray:
    """Return the keys of contexts estimated to occur at least ``min_occurrences`` times, including their suffixes."""

    def extract_contexts(chunks: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        return (
            step.contexts
            for chunk in chunks
            for step in Histories.of(chunk, max_depth)[0].walk()
        )

    sample = texts.sample(SAMPLED_SHARE, seed=0)
    min_count = int(min_occurrences * SAMPLED_SHARE)
    return split_most_frequent(
        write_and_measure(
            count_keys(sample, extract_contexts, n_shards // 8 + 1, min_count)
        ).rows,
        "n",
    )[0].keys


def build_broadcast_tree(
    texts: DataFrame,
    root: DataFrame,
    vocab_bc: Broadcast,
    crowded: np.ndarray,
    settings: TreeSettings,
    n_shards: int,
) -> tuple[BroadcastTree, DataFrame]:
    """Build the broadcast tree from training ``texts`` and return it with the lifts that are not broadcast.

    ``root`` holds the ``key`` and ``probability`` of each word in ``texts``.
    """
    ngrams = write_and_measure(
        _count_ngrams(texts, vocab_bc, crowded, settings.max_depth, n_shards)
    ).rows
    is_listed = F.col("n") >= settings.min_count
    stats = ngrams.groupBy("depth", "context").agg(
        F.sum("n").alias("total"), F.count_if(is_listed).alias("n_listed")
    )
    stats = write_and_measure(stats).rows
    totals = np.zeros(len(crowded))
    backoffs = np.full(len(crowded), np.nan)
    local_stats = stats.toArrow()
    totals[local_stats["context"].to_numpy()] = local_stats["total"].to_numpy()

    parent_level = root
    levels = [
        texts.sparkSession.range(0).selectExpr("id AS key", "id AS n", "0D AS lift")
    ]
    for depth in sorted(set(local_stats["depth"].to_pylist())):
        listed_df = ngrams.where(is_listed & (F.col("depth") == depth)).join(
            F.broadcast(stats), ["depth", "context"]
        )
        parent_level, states = _evaluate_contexts(listed_df, parent_level, settings)
        backoffs[states["context"].to_numpy()] = np.log10(states["backoff"].to_numpy())
        levels.append(parent_level.where("lift IS NOT NULL").select("key", "n", "lift"))
    lifts, remaining_lifts = split_most_frequent(
        reduce(DataFrame.union, levels), "lift"
    )
    return BroadcastTree(crowded, totals, backoffs, lifts), remaining_lifts


def _count_ngrams(
    texts: DataFrame,
    vocab_bc: Broadcast,
    crowded: np.ndarray,
    max_depth: int,
    n_shards: int,
) -> DataFrame:
    """Count (frequent context, next token) pairs, returning ``depth``, ``context``, ``key``, ``suffix`` and ``n``."""
    # Pack a context's depth, index and suffix index into a single integer for the shuffle.
    shape = max_depth + 1, len(crowded) + 1, len(crowded) + 1

    def extract_ngrams(chunks: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        for chunk in chunks:
            histories, _ = Histories.of(chunk, max_depth)
            ranks = vocab_bc.value.places(histories.keys)
            suffix_indices = np.full(len(histories), -1)
            tokens = np.where(ranks >= 0, ranks, histories.keys)
            for step, indices in iter_frequent_context_steps(histories, crowded):
                rows = step.rows[step.goes_on]
                indices = indices[step.goes_on]
                contexts = np.ravel_multi_index(
                    (step.depth, indices, suffix_indices[rows] + 1), shape
                )
                yield np.stack([contexts, tokens[histories.codes[0, rows]]])
                suffix_indices[rows] = indices

    def compute_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        tokens, is_rank = tokens.copy(), (tokens >= 0) & (
            tokens < len(vocab_bc.value.keys)
        )
        tokens[is_rank] = vocab_bc.value.keys[tokens[is_rank]]
        return np.where(contexts >= 0, extend_contexts(contexts, tokens), tokens)

    columns = {
        "depth": lambda ngram: np.unravel_index(ngram[0], shape)[0],
        "context": lambda ngram: np.unravel_index(ngram[0], shape)[1],
        "key": lambda ngram: compute_keys(
            np.unravel_index(ngram[0], shape)[1], ngram[1]
        ),
        "suffix": lambda ngram: compute_keys(
            np.unravel_index(ngram[0], shape)[2] - 1, ngram[1]
        ),
    }
    return count_keys(texts, extract_ngrams, n_shards, columns=columns)


def _evaluate_contexts(
    ngrams: DataFrame, parent_level: DataFrame, settings: TreeSettings
) -> tuple[DataFrame, pa.Table]:
    """Compute the ``probability`` and ``lift`` of each listed n-gram at one depth, and the ``backoff`` of each state.

    Counts are smoothed by absolute discounting toward the probabilities inherited from the context's suffix.
    A context that fails the Kullback-Leibler test keeps the inherited probabilities unchanged.
    """
    n, total, inherited, smoothed, backoff = map(
        F.col, ("n", "total", "inherited", "smoothed", "backoff")
    )
    total_discount = settings.discount * F.col("n_listed")
    unlisted_mass = F.col("rest")
    df = ngrams.join(
        parent_level.selectExpr("key AS suffix", "probability AS inherited").hint(
            "merge"
        ),
        "suffix",
    )
    df = write_and_measure(df.drop("suffix", "depth")).rows
    df = df.withColumn(
        "smoothed", (n - settings.discount + total_discount * inherited) / total
    )
    contexts = df.groupBy("context", "total", "n_listed").agg(
        (total - F.sum(n)).alias("n_unlisted"),
        # Clamp to epsilon: rounding can leave zero mass for the other tokens when one has probability near 1.
        F.greatest(1 - F.sum(inherited), F.lit(sys.float_info.epsilon)).alias("rest"),
        F.sum(smoothed * F.log(smoothed / inherited)).alias("listed_divergence"),
    )
    divergence = F.col("listed_divergence") + unlisted_mass * backoff * F.log(backoff)
    candidates = contexts.withColumn(
        "backoff", (F.col("n_unlisted") / unlisted_mass + total_discount) / total
    )
    states = candidates.where(
        total * divergence > settings.min_divergence * F.col("n_listed")
    ).select("context", "backoff")
    local_states = states.toArrow()
    level = df.join(
        F.broadcast(df.sparkSession.createDataFrame(local_states, states.schema)),
        "context",
        "left",
    )
    probability = (
        F.when(backoff.isNull(), inherited).otherwise(smoothed).alias("probability")
    )
    return (
        level.select(
            "key",
            "n",
            probability,
            F.log10(smoothed / inherited / backoff).alias("lift"),
        ),
        local_states,
    )
