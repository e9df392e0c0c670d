"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root holds the add-one smoothed unigram distribution, and deeper nodes are increasingly long contexts. A context
retains the tokens that follow it at least ``min_count`` times, regardless of corpus size. It becomes a state if its
next-token distribution diverges enough from that of its suffix. Each token is predicted by the longest state that is
a suffix of its history.

The full tree is several times larger than the corpus, so it is never materialized. Instead, each subtree below the
``BroadcastTree`` is assigned to one shard, and token histories are partitioned by subtree. A shard builds its subtrees
from the training histories, scores all its histories, and emits partial sums per text. This takes one large shuffle
of a few bytes per token. The most frequent words and ``BroadcastTree`` n-grams are broadcast, and shards look up the
rest with a join.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ripplecast.llm.arrays import split_batches, lengths_to_offsets, run_starts
from ripplecast.llm.counting import count_keys, pack_matrix, unpack_matrix
from ripplecast.llm.histories import (
    Histories,
    KeyedValues,
    ContextStep,
    extend_contexts,
)
from ripplecast.llm.tables import write_and_measure, text_or_empty
from ripplecast.llm.tree_trunk import (
    TreeSettings,
    split_most_frequent,
    iter_frequent_context_steps,
    find_frequent_contexts,
    build_broadcast_tree,
)
from ripplecast.session import run_concurrently, shuffle_partitions

TEXT_BYTES_PER_SHARD = 2**23
TEXT_BYTES_PER_BLOCK = 2**22
SLICES_PER_SHARD = 8
# A context is frequent if it occurs once per this many bytes of a shard's text, capped at MAX_SHARE of the corpus.
BYTES_PER_CROWDED_CONTEXT, MAX_SHARE = 16, 1 / 128
_SUM_COLUMNS = ("n_known", "log_counts", "lift", "depths")
# A block of texts emits one row per target shard, with ``histories`` and, in ``numbers``, the texts they belong to.
# A header row holds the block's ``doc_ids`` and initial sums. Shards return their partial sums in ``numbers``, using
# the same schema.
_PAYLOAD_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int32(),
        "histories": pa.binary(),
        "numbers": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def score_texts(
    documents: DataFrame,
    is_training: Column,
    settings: TreeSettings = TreeSettings(),
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Train a tree on the rows matching ``is_training`` and score every row. ``shard_bytes`` does not affect scores.

    ``score`` is the log10 probability of a text's ``n_tokens`` tokens, and ``base_score`` uses only the unigram root.
    ``n_known`` counts the tokens seen among the ``train_tokens`` training tokens; out-of-vocabulary tokens are treated
    as one extra token. ``mean_depth`` is the mean context length of the states used.

    A null or empty text consists of just the end-of-text token, and long texts are not truncated. Duplicate rows are
    all counted, and rows with null or duplicate ids are scored normally. Other columns are ignored. With no training
    rows the tree has only a root, and empty input returns no rows.
    """
    spark = documents.sparkSession
    is_train = F.coalesce(is_training, F.lit(False)).alias("learns")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), is_train
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_shards = max(shuffle_partitions(spark), math.ceil(n_bytes / shard_bytes))
    min_context_count = int(
        n_bytes * min(1 / n_shards, MAX_SHARE) / BYTES_PER_CROWDED_CONTEXT
    )
    vocabulary, frequent_contexts = run_concurrently(
        spark,
        lambda: write_and_measure(
            count_keys(texts.where("learns"), _token_keys, n_shards)
        ),
        lambda: find_frequent_contexts(
            texts, settings.max_depth, min_context_count, n_shards
        ),
    )
    n_tokens = vocabulary.rows.agg(F.sum("n")).first()[0] or 0
    root_total = n_tokens + vocabulary.n_rows + 1
    root = vocabulary.rows.where(F.col("n") >= settings.min_count)
    root = root.withColumn("probability", (F.col("n") + 1) / root_total)
    words, rare_words = split_most_frequent(vocabulary.rows, "n")
    words = spark.sparkContext.broadcast(words)
    broadcast_tree, rare_lifts = build_broadcast_tree(
        texts.where("learns"), root, words, frequent_contexts, settings, n_shards
    )
    tree = _SuffixTree(
        settings,
        words,
        spark.sparkContext.broadcast(broadcast_tree),
        root_total,
        n_shards,
    )

    def group_by_shard(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(shuffle_partitions(spark), "shard").groupBy("shard")

    # Sort so that a retried task produces the same blocks. Both uses of the payloads share one shuffle.
    sorted_texts = texts.sortWithinPartitions("doc_id", "learns", "text")
    schema = from_arrow_schema(_PAYLOAD_SCHEMA)
    payloads = group_by_shard(sorted_texts.mapInArrow(tree.send, schema))
    lookup_table = rare_words.where(F.col("value") >= settings.min_count).union(
        rare_lifts
    )
    lookup_keys = payloads.applyInArrow(
        lambda group: tree.ask(group), "shard int, key bigint"
    )
    # An empty cogroup side would lose its partitioning, causing Spark to reshuffle the payloads.
    placeholder = spark.range(1).selectExpr("0L AS key", "0 AS shard", "0D AS value")
    lookups = group_by_shard(
        lookup_keys.join(lookup_table.hint("merge"), "key").unionByName(placeholder)
    )
    partials = payloads.cogroup(lookups).applyInArrow(
        lambda group, lookup: tree.score(group, lookup), schema
    )
    sums_ddl = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(root_total)
    return (
        partials.groupBy("block")
        .applyInArrow(_sum_by_document, f"doc_id bigint, n_tokens bigint, {sums_ddl}")
        .select(
            "doc_id",
            "n_tokens",
            F.col("n_known").cast("bigint"),
            F.lit(n_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + F.col("lift")).alias("score"),
            F.expr("depths / n_tokens AS mean_depth"),
        )
    )


def _token_keys(texts: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for chunk in texts:
        histories, _ = Histories.of(chunk, max_depth=0)
        yield histories.keys[histories.codes[0]]


@dataclass(frozen=True)
class _SuffixTree:
    """Executor-side partitioning, lookup and scoring logic. ``words`` holds the counts of the most frequent words."""

    settings: TreeSettings
    words: Broadcast
    trunk: Broadcast
    root_total: int
    n_shards: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition histories by their shortest infrequent context. A history without one can go to any shard."""
        words = self.words.value
        first_block = TaskContext.get().partitionId() << 32
        for block, texts in enumerate(
            split_batches(batches, TEXT_BYTES_PER_BLOCK), first_block
        ):
            histories, lengths = Histories.of(texts["text"], self.settings.max_depth)
            text_indices = np.repeat(np.arange(len(texts)), lengths)
            shard_keys = extend_contexts(block, np.arange(len(texts)))[text_indices]
            for step, _ in iter_frequent_context_steps(
                histories, self.trunk.value.crowded
            ):
                shard_keys[step.rows[~step.goes_on]] = step.contexts[~step.goes_on]
            shards = (shard_keys % self.n_shards).astype(
                np.min_scalar_type(self.n_shards)
            )
            order = np.argsort(shards, kind="stable")
            partitions = np.split(order, run_starts(shards[order])[1:])
            is_train = texts["learns"].to_numpy(False)

            counts = words[histories.keys]
            sums = [
                np.bincount(text_indices, term[histories.codes[0]])
                for term in (counts > 0, np.log10(counts + 1))
            ]
            header = {
                "numbers": pack_matrix(np.stack([lengths, *sums])),
                "doc_ids": texts["doc_id"].to_pylist(),
            }
            rows = [header | {"shard": hash((block,)) % self.n_shards}]
            for partition, packed in zip(partitions, histories.pack(partitions, words)):
                unique_indices, sizes = np.unique_counts(text_indices[partition])
                metadata = pack_matrix(
                    np.stack(
                        [
                            np.diff(unique_indices, prepend=0),
                            sizes,
                            is_train[unique_indices],
                        ]
                    )
                )
                rows.append(
                    {
                        "shard": int(shards[partition[0]]),
                        "histories": packed,
                        "numbers": metadata,
                    }
                )
            yield pa.RecordBatch.from_pylist(
                [row | {"block": block} for row in rows], _PAYLOAD_SCHEMA
            )

    def ask(self, payloads: pa.Table) -> pa.Table:
        """Return the non-broadcast keys to look up: ``BroadcastTree`` n-grams and words this shard could retain."""
        lookup_keys = [np.empty(0, np.int64)]
        if histories := self._opened(payloads):
            rare_words, counts = np.unique_counts(
                histories.tokens(histories.codes[0] >= len(self.words.value.keys))
            )
            lookup_keys.append(rare_words[counts >= self.settings.min_count])
            broadcast_tree = self.trunk.value
            for step, node_ids in iter_frequent_context_steps(
                histories, broadcast_tree.crowded
            ):
                in_state = np.isfinite(np.append(broadcast_tree.backoffs, np.nan))[
                    node_ids
                ]
                ngrams = pd.unique(
                    extend_contexts(
                        node_ids[in_state], histories.tokens(step.rows[in_state])
                    )
                )
                lookup_keys.append(ngrams[broadcast_tree.lifts.places(ngrams) < 0])
        keys = np.concatenate(lookup_keys)
        return pa.table(
            {"shard": pa.repeat(payloads["shard"][0], len(keys)), "key": keys}
        )

    def score(self, payloads: pa.Table, lookup_table: pa.Table) -> pa.Table:
        """Replace each payload's histories with per-text partial sums of ``_SUM_COLUMNS``. Headers pass through."""
        is_header = payloads["histories"].is_null()
        headers, payloads = payloads.filter(is_header), payloads.filter(
            payloads["histories"].is_valid()
        ).sort_by("block")
        if not len(payloads):
            return headers
        metadata = [unpack_matrix(packed) for packed in payloads["numbers"].to_pylist()]
        index_deltas, sizes, is_train = np.hstack(metadata)
        histories = self._opened(payloads)
        lookup = KeyedValues(lookup_table.select(["key", "value"]))
        text_indices = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
        sums = np.zeros((1 + len(_SUM_COLUMNS), len(sizes)))
        sums[0] = index_deltas
        # Histories that end in different words share no context, so each slice can be processed independently.
        slice_ids = (histories.keys % SLICES_PER_SHARD).astype(np.int8)[
            histories.codes[1]
        ]
        for rows in (
            np.flatnonzero(slice_ids == slice_id)
            for slice_id in np.flatnonzero(np.bincount(slice_ids))
        ):
            history_slice = Histories(
                histories.keys, histories.codes.take(rows, axis=1)
            )
            terms = _TreeTraversal(
                self, history_slice, is_train[text_indices[rows]], lookup
            ).terms()
            sums[1:] += [
                np.bincount(text_indices[rows], term, len(sizes)) for term in terms
            ]
        offsets = lengths_to_offsets([matrix.shape[1] for matrix in metadata])[1:-1]
        partials = payloads.select(["block"]).append_column(
            "numbers", [list(map(pack_matrix, np.hsplit(sums, offsets)))]
        )
        return pa.concat_tables([headers, partials], promote_options="default")

    def _opened(self, payloads: pa.Table) -> Histories | None:
        packed = payloads["histories"].drop_null().to_pylist()
        return (
            Histories.unpack(packed, self.words.value, self.settings.max_depth)
            if packed
            else None
        )


class _TreeTraversal:
    """Tree traversal for a batch of histories. ``lifts`` accumulates each one's log10 probability ratio to the root."""

    def __init__(
        self,
        tree: _SuffixTree,
        histories: Histories,
        is_train: np.ndarray,
        lookup: KeyedValues,
    ) -> None:
        self.tree = tree
        self.histories = histories
        self.learns = is_train
        self.answers = lookup
        self.lifts = np.zeros(len(histories))
        self.depths = np.zeros(len(histories), np.int16)

    def terms(self) -> tuple[np.ndarray, ...]:
        """Return each history's contribution to ``_SUM_COLUMNS``.

        A word's count equals its count as a one-word context, so rare-word counts are available without a lookup.
        """
        frequent_contexts = pd.Index(self.tree.trunk.value.crowded)
        counts = np.zeros(len(self.histories))
        for step in self.histories.walk():
            node_ids = frequent_contexts.get_indexer(step.contexts)
            in_broadcast = np.flatnonzero(node_ids >= 0)
            in_subtree = np.flatnonzero(node_ids < 0)
            self._follow_trunk(
                step.depth, step.rows[in_broadcast], node_ids[in_broadcast]
            )
            step.goes_on = node_ids >= 0
            totals, step.goes_on[in_subtree] = self._grow(
                ContextStep(
                    step.depth, step.rows[in_subtree], step.contexts[in_subtree]
                )
            )
            if step.depth == 1:
                counts[in_broadcast], counts[in_subtree] = (
                    self.tree.trunk.value.totals[node_ids[in_broadcast]],
                    totals,
                )
        counts[self.histories.codes[1] < len(self.tree.words.value.keys)] = 0
        return counts > 0, np.log10(counts + 1), self.lifts, self.depths

    def _follow_trunk(self, depth: int, rows: np.ndarray, node_ids: np.ndarray) -> None:
        broadcast_tree = self.tree.trunk.value
        in_state = np.isfinite(broadcast_tree.backoffs)[node_ids]
        rows = rows[in_state]
        node_ids = node_ids[in_state]
        ngram_ids, ngrams = pd.factorize(
            extend_contexts(node_ids, self.histories.tokens(rows))
        )
        self.lifts[rows] += (
            broadcast_tree.backoffs[node_ids]
            + (broadcast_tree.lifts[ngrams] + self.answers[ngrams])[ngram_ids]
        )
        self.depths[rows] = depth

    def _grow(self, step: ContextStep) -> tuple[np.ndarray, np.ndarray]:
        """Count, smooth and test contexts for divergence as in ``BroadcastTree``, then apply the states' lifts.

        Returns each history's context count and whether that context retains any token. If it retains none, no longer
        context can either.
        """
        settings = self.tree.settings
        is_train = self.learns[step.rows]
        context_ids, unique_contexts = pd.factorize(step.contexts)
        ngram_ids, _ = pd.factorize(
            3 * step.contexts + self.histories.tokens(step.rows)
        )
        totals = np.bincount(context_ids, is_train)
        counts = np.bincount(ngram_ids, is_train)
        ngram_rows = np.empty(len(counts), np.int64)
        ngram_rows[ngram_ids] = np.arange(len(ngram_ids))
        retained = np.flatnonzero(counts >= settings.min_count)
        ngram_contexts = context_ids[ngram_rows[retained]]
        parent_probs = self._probabilities(step.rows[ngram_rows[retained]])

        def sum_by_context(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(ngram_contexts, values, len(unique_contexts))

        n_retained = sum_by_context()
        residual_mass = np.maximum(
            1 - sum_by_context(parent_probs), sys.float_info.epsilon
        )
        discount_mass = settings.discount * n_retained
        probs = (
            counts[retained]
            - settings.discount
            + discount_mass[ngram_contexts] * parent_probs
        ) / totals[ngram_contexts]
        backoff = np.where(
            n_retained,
            (
                (totals - sum_by_context(counts[retained])) / residual_mass
                + discount_mass
            )
            / np.maximum(totals, 1),
            1,
        )
        divergence = sum_by_context(
            probs * np.log(probs / parent_probs)
        ) + residual_mass * backoff * np.log(backoff)
        in_state = np.flatnonzero(
            (totals * divergence > settings.min_divergence * n_retained)[context_ids]
        )

        ngram_lifts = np.log10(backoff)[context_ids[ngram_rows]]
        ngram_lifts[retained] = np.log10(probs / parent_probs)
        self.lifts[step.rows[in_state]] += ngram_lifts[ngram_ids[in_state]]
        self.depths[step.rows[in_state]] = step.depth
        return totals[context_ids], (n_retained > 0)[context_ids]

    def _probabilities(self, rows: np.ndarray) -> np.ndarray:
        counts = self.tree.words.value.values.take(
            self.histories.codes[0, rows], mode="clip"
        ).astype(float)
        counts[counts == 0] = self.answers[self.histories.tokens(rows[counts == 0])]
        return (counts + 1) / self.tree.root_total * 10 ** self.lifts[rows]


def _sum_by_document(block: pa.Table) -> pa.Table:
    (header,) = block.filter(block["doc_ids"].is_valid()).to_pylist()
    lengths, *initial_sums = unpack_matrix(header["numbers"]).view(np.float64)
    sums = np.vstack(
        [*initial_sums, np.zeros((len(_SUM_COLUMNS) - len(initial_sums), len(lengths)))]
    )
    for packed in sorted(
        block.filter(block["doc_ids"].is_null())["numbers"].to_pylist()
    ):
        index_deltas, *terms = unpack_matrix(packed).view(np.float64)
        sums[:, np.cumsum(index_deltas).astype(int)] += terms
    doc_ids = pa.array(header["doc_ids"], pa.int64())
    return pa.table(
        [doc_ids, lengths.astype(np.int64), *sums],
        ["doc_id", "n_tokens", *_SUM_COLUMNS],
    )
