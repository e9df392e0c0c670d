"""Word vector lookup and per-row pooling.

A token is *known* if it is in the vector table; out-of-vocabulary tokens are skipped. If the table is small
enough to broadcast, such as a word-piece vocabulary, lookups run map-side and the log is not shuffled.
A larger table is joined to the exploded tokens instead, in which case ``keys`` must identify a log row.
Both strategies give the same result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplecast.functions.draws import position_random_values
from ripplecast.functions.tokens import TEXT_COLUMN, list_text, token_array
from ripplecast.functions.vectors import to_matrix, to_vectors, vector_of
from ripplecast.operators.lookup import broadcast_if_small, fits_broadcast, lookup_join
from ripplecast.sources.versions import Version

ROW_KEY = ("row_id",)
DEFAULT_WIDTH = 20
_ENTRY_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class WordVectors:
    """A table ``(token, token_id, vector, bias)`` with one row per token, and its measured size.

    Models built on the vectors record their ``fingerprint``, since they are incompatible with any other vectors.
    """

    table: DataFrame
    width: int
    n_bytes: int
    fingerprint: int

    @classmethod
    def of(cls, table: DataFrame, width_if_empty: int = DEFAULT_WIDTH) -> "WordVectors":
        width, n_bytes, fingerprint = table.selectExpr(
            "max(size(vector))",
            f"sum(octet_length(token) + 8 * size(vector) + {_ENTRY_OVERHEAD_BYTES})",
            "bit_xor(xxhash64(token, vector))",
        ).first()
        return cls(table, width or width_if_empty, n_bytes or 0, fingerprint or 0)

    def save(self, version: Version) -> None:
        version.write("word_vectors", self.table)
        metadata = {
            "width": self.width,
            "n_bytes": self.n_bytes,
            "fingerprint": self.fingerprint,
        }
        version.details["word_vectors"] = metadata

    @classmethod
    def load(cls, version: Version) -> "WordVectors":
        return cls(version.read("word_vectors"), **version.details["word_vectors"])

    @staticmethod
    def fingerprint_in(version: Version) -> int:
        """Return the fingerprint of the vectors saved in ``version``."""
        return version.details["word_vectors"]["fingerprint"]

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.table.sparkSession, self.n_bytes)

    def with_token_ids(
        self, log: DataFrame, keys: Sequence[str] = ROW_KEY
    ) -> DataFrame:
        """Add ``token_ids``: the id of each known token occurrence, in text order."""
        return self._with_known(log, "token_id", "token_ids", keys)

    def with_known_tokens(
        self, log: DataFrame, keys: Sequence[str] = ROW_KEY
    ) -> DataFrame:
        """Add ``known_tokens``: the text with out-of-vocabulary tokens removed."""
        return self._with_known(log, "token", "known_tokens", keys)

    def with_mean(self, log: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
        """Add ``n_known`` and ``text_vector``, the unweighted mean vector over known token occurrences."""
        return self._unweighted.pool(log, keys)

    def slots(self, tokens: Column) -> Column:
        """Map tokens to vocabulary indices, or -1 if unknown (small tables only). Cache these to skip later lookups."""
        broadcast = self._unweighted._shared

        def lookup_indices(token_lists: pa.Array) -> pa.Array:
            vocab_idx = pc.index_in(token_lists.values, value_set=broadcast.value[0])
            return pa.ListArray.from_arrays(
                token_lists.offsets, vocab_idx.fill_null(-1)
            )

        return F.arrow_udf(lookup_indices, "array<int>")(tokens)

    def mean_of_random_slots(
        self, indices: Column | str, seed: Column, fraction: float
    ) -> Column:
        """Average the vectors at the ``indices`` that ``sample_positions`` selects for the given ``position_seed``."""
        broadcast = self._unweighted._shared

        def compute_sampled_means(index_lists: pa.Array, seeds: pa.Array) -> pa.Array:
            row_idx = pc.list_parent_indices(index_lists).to_numpy()
            vocab_idx = index_lists.flatten().to_numpy()
            positions = (
                np.arange(len(row_idx))
                - np.searchsorted(row_idx, np.arange(len(index_lists)))[row_idx]
            )
            mask = (vocab_idx >= 0) & (
                position_random_values(seeds.to_numpy()[row_idx], positions) < fraction
            )
            _, token_weights, embeddings = broadcast.value
            terms = _compute_term_weights(
                row_idx[mask], vocab_idx[mask], token_weights, as_tfidf=False
            )
            return to_vectors(_weighted_means(terms, len(index_lists), embeddings))

        return F.arrow_udf(compute_sampled_means, "array<double>")(indices, seed)

    def weighted(
        self, weights: DataFrame, default: float, as_tfidf: bool = False
    ) -> "WeightedVectors":
        """Join ``weights``, a ``(token, weight)`` table of known tokens, filling missing weights with ``default``."""
        table = self.table.join(
            broadcast_if_small(weights, self.n_bytes), "token", "left"
        ).select(
            "token",
            "vector",
            F.coalesce("weight", F.lit(default)).alias("token_weight"),
        )
        return WeightedVectors(self, table, as_tfidf)

    @cached_property
    def _unweighted(self) -> "WeightedVectors":
        return WeightedVectors(
            self,
            self.table.selectExpr("token", "vector", "1D AS token_weight"),
            as_tfidf=False,
        )

    def _with_known(
        self, log: DataFrame, value_col: str, output_col: str, keys: Sequence[str]
    ) -> DataFrame:
        lookup_df = self.table.select("token", F.col(value_col).alias("item"))
        if not self.is_small:
            occurrences = log.select(
                *keys, F.posexplode(token_array(log)).alias("position", "token")
            )
            items_df = (
                lookup_join(occurrences, lookup_df, "token", self.n_bytes)
                .groupBy(*keys)
                .agg(
                    F.sort_array(F.collect_list(F.struct("position", "item")))[
                        "item"
                    ].alias(output_col)
                )
            )
            return log.join(items_df, list(keys), "left").withColumn(
                output_col, F.coalesce(output_col, F.array())
            )

        broadcast = log.sparkSession.sparkContext.broadcast(lookup_df.toArrow())

        def lookup_items(texts: pa.Array) -> pa.Array:
            row_idx, vocab_idx = _find_tokens(texts, broadcast.value["token"])
            offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, broadcast.value["item"].take(vocab_idx).combine_chunks()
            )

        list_type = f"array<{lookup_df.schema['item'].dataType.simpleString()}>"
        return log.withColumn(
            output_col,
            F.arrow_udf(lookup_items, list_type)(list_text(log, TEXT_COLUMN)),
        )


@dataclass(frozen=True)
class WeightedVectors:
    """Word vectors with per-token weights, as a table ``(token, vector, token_weight)``.

    A token has the same weight in every row unless ``as_tfidf`` is set, in which case the weight is
    multiplied by the token's term frequency and each row's weights are L2-normalised.
    """

    vectors: WordVectors
    table: DataFrame
    as_tfidf: bool

    def terms(self, log: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
        """Return ``keys``, ``token``, its count ``tf``, ``token_weight`` and ``weight`` for each row's known tokens."""
        if not self.vectors.is_small:
            return self._terms_by_join(log, keys)
        broadcast, as_tfidf = self._shared, self.as_tfidf

        def compute_weighted_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, token_weights, _ = broadcast.value
            for batch in batches:
                occurrences = _find_tokens(batch[TEXT_COLUMN], vocabulary)
                row_idx, vocab_idx, tf, weight = _compute_term_weights(
                    *occurrences, token_weights, as_tfidf
                )
                terms = {
                    "token": vocabulary.take(vocab_idx),
                    "tf": tf,
                    "token_weight": token_weights[vocab_idx],
                }
                yield pa.record_batch(
                    {key: batch[key].take(row_idx) for key in keys}
                    | terms
                    | {"weight": weight}
                )

        schema = f"{log.select(*keys).schema.toDDL()}, token string, tf int, token_weight double, weight double"
        return log.select(
            *keys, list_text(log, TEXT_COLUMN).alias(TEXT_COLUMN)
        ).mapInArrow(compute_weighted_terms, schema)

    def pool(self, log: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
        """Add ``n_known`` and ``text_vector``, the mean of weight * vector over known occurrences (zeros if none)."""
        if not self.vectors.is_small:
            return self._pool_by_join(log, keys)
        text = list_text(log, TEXT_COLUMN)
        return log.withColumns(
            {name: udf(text) for name, udf in self._pooling_functions.items()}
        )

    @cached_property
    def _pooling_functions(self) -> dict[str, Callable[[Column], Column]]:
        """Separate count and vector UDFs, so Spark can prune the count and fuse the vector with downstream steps."""
        broadcast, as_tfidf = self._shared, self.as_tfidf

        # Rows for the same tweet are clustered in the log, so dictionary-encode to process each text once per batch.
        def count_known_tokens(batch: pa.Array) -> pa.Array:
            texts = batch.fill_null("").dictionary_encode()
            row_idx, _ = _find_tokens(texts.dictionary, broadcast.value[0])
            return pa.array(
                np.bincount(row_idx, minlength=len(texts.dictionary)), pa.int32()
            ).take(texts.indices)

        def pool_vectors(batch: pa.Array) -> pa.Array:
            texts = batch.fill_null("").dictionary_encode()
            vocabulary, token_weights, embeddings = broadcast.value
            terms = _compute_term_weights(
                *_find_tokens(texts.dictionary, vocabulary), token_weights, as_tfidf
            )
            return to_vectors(
                _weighted_means(terms, len(texts.dictionary), embeddings)[
                    texts.indices.to_numpy()
                ]
            )

        return {
            "n_known": F.arrow_udf(count_known_tokens, "int"),
            "text_vector": F.arrow_udf(pool_vectors, "array<double>"),
        }

    @cached_property
    def _shared(self) -> Broadcast:
        """A broadcast of the sorted tokens, their weights, and the embedding matrix with one row per dimension."""
        arrow_table = self.table.toArrow().sort_by("token")
        embeddings = np.ascontiguousarray(
            to_matrix(arrow_table["vector"]).reshape(-1, self.vectors.width).T
        )
        payload = (
            arrow_table["token"].combine_chunks(),
            arrow_table["token_weight"].to_numpy(),
            embeddings,
        )
        return self.table.sparkSession.sparkContext.broadcast(payload)

    def _joined_terms(self, log: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Repartition before exploding so that the aggregation does not shuffle the larger, exploded table.
        term_counts = (
            log.select(*keys, TEXT_COLUMN)
            .repartition(*keys)
            .select(*keys, F.explode(token_array(log)).alias("token"))
            .groupBy(*keys, "token")
            .agg(F.count("*").cast("int").alias("tf"))
        )
        return lookup_join(term_counts, self.table, "token", self.vectors.n_bytes)

    def _terms_by_join(self, log: DataFrame, keys: Sequence[str]) -> DataFrame:
        weight = F.col("token_weight")
        if self.as_tfidf:
            tfidf = F.col("tf") * weight
            weight = tfidf / F.sqrt(
                F.sum(tfidf * tfidf).over(Window.partitionBy(*keys))
            )
        return self._joined_terms(log, keys).select(
            *keys, "token", "tf", "token_weight", weight.alias("weight")
        )

    def _pool_by_join(self, log: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Normalise after summing so that vectors are aggregated map-side before the shuffle.
        weight = "tf * token_weight" if self.as_tfidf else "token_weight"
        divisor = (
            f"sum(tf) * sqrt(sum(pow({weight}, 2)))" if self.as_tfidf else "sum(tf)"
        )
        means = vector_of(
            f"sum(tf * {weight} * vector[{i}]) / ({divisor})"
            for i in range(self.vectors.width)
        )
        pooled_df = (
            self._joined_terms(log, keys)
            .groupBy(*keys)
            .agg(F.sum("tf").cast("int").alias("n_known"), means.alias("text_vector"))
        )
        return log.join(pooled_df, list(keys), "left").withColumns(
            {
                "n_known": F.coalesce("n_known", F.lit(0)),
                "text_vector": F.coalesce(
                    "text_vector", F.array_repeat(F.lit(0.0), self.vectors.width)
                ),
            }
        )


class _Terms(NamedTuple):
    """Row index, vocabulary index, term frequency and weight for each distinct known token in each text."""

    rows: np.ndarray
    found: np.ndarray
    tf: np.ndarray
    weight: np.ndarray


def _find_tokens(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each known token occurrence, in text order."""
    token_lists = pc.split_pattern(
        pc.replace_substring(texts.fill_null(""), " ", "\t"), "\t"
    )
    vocab_idx = (
        pc.index_in(token_lists.flatten(), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    is_known = vocab_idx >= 0
    return pc.list_parent_indices(token_lists).to_numpy()[is_known], vocab_idx[is_known]


def _compute_term_weights(
    row_idx: np.ndarray,
    vocab_idx: np.ndarray,
    token_weights: np.ndarray,
    as_tfidf: bool,
) -> _Terms:
    """Return each row's weighted terms in vocabulary order, so sums are bitwise identical for any token order."""
    packed_keys, tf = np.unique(row_idx << 32 | vocab_idx, return_counts=True)
    row_idx = packed_keys >> 32
    vocab_idx = packed_keys & 0xFFFFFFFF
    weight = token_weights[vocab_idx]
    if as_tfidf:
        weight = weight * tf
        weight /= np.sqrt(np.bincount(row_idx, weight**2))[row_idx]
    return _Terms(row_idx, vocab_idx, tf.astype(np.int32), weight)


def _weighted_means(terms: _Terms, n_texts: int, embeddings: np.ndarray) -> np.ndarray:
    row_idx, vocab_idx, tf, weight = terms
    coeffs = weight * (tf / np.bincount(row_idx, tf)[row_idx])
    offsets = np.flatnonzero(np.diff(row_idx, prepend=-1))
    means = np.zeros((n_texts, len(embeddings)))
    means[row_idx[offsets]] = np.column_stack(
        [np.add.reduceat(coeffs * values[vocab_idx], offsets) for values in embeddings]
    )
    return means
