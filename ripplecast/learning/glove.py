"""Distributed training of GloVe word vectors (Pennington et al., 2014) for a vocabulary of any size.

The co-occurrence matrix is partitioned once into a 2D grid of shards, which are not reshuffled between epochs. In each
epoch, every shard runs AdaGrad over its pairs on a local replica of its tokens' parameters, and the replicas of each
token are then averaged. If the parameters are small enough, they are broadcast to every shard, combined by tree
aggregation and passed between epochs on the executors. Otherwise they are exchanged through a shuffle.
Each token maps to one row and one column of the grid, so even the most frequent token has only about
2 * sqrt(number of shards) replicas. Both strategies give the same result up to floating-point rounding.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED, random_bigint, uniform
from ripplecast.functions.vectors import to_matrix, to_vectors
from ripplecast.operators.cooccurrence import (
    DEFAULT_WINDOW,
    count_cooccurrences,
    pair_importance,
)
from ripplecast.operators.lookup import broadcast_if_small, fits_broadcast, lookup_join
from ripplecast.operators.shards import (
    Batch,
    Shards,
    Totals,
    sum_totals,
    choose_shard_count,
)
from ripplecast.operators.vocabulary import build_vocabulary
from ripplecast.operators.word_vectors import DEFAULT_WIDTH, WordVectors
from ripplecast.session import checkpoint, run_concurrently

MIN_SHARD_PAIRS = 20_000
FULL_SHARD_PAIRS = 2_000_000
PAIRS_PER_STEP = 8_192
INITIAL_SQUARED_GRADIENT = 0.01
EPOCHS_PER_CHECKPOINT = 5
# Each shard returns all parameters, so keep the fan-in low: results merged together must fit the broadcast limit.
FAN_IN = 8
_BYTES_PER_ID = 32

# `masses` holds each token's total pair importance within the shard, and `slots` holds indices into `token_ids`.
_PACKED_SCHEMA = "shard int, token_ids array<bigint>, masses array<float>, pairs binary"
_PACKED_PAIR = np.dtype([("slots", "<i4", 2), ("importance", "<f4"), ("goal", "<f4")])
# `parameters` holds the vector, the bias, and an AdaGrad squared-gradient accumulator for each of the two.
_REPLICA_SCHEMA = "shard int, token_id bigint, mass float, parameters array<float>"


@dataclass(frozen=True)
class GloveSettings:
    window: int = DEFAULT_WINDOW
    dimensions: int = DEFAULT_WIDTH
    epochs: int = 25
    learning_rate: float = 0.2
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            min(self.window, self.dimensions, self.epochs) < 1
            or self.learning_rate <= 0
            or self.seed < 0
        ):
            raise ValueError(f"Cannot train with {self}")


def fit_word_vectors(
    log_df: DataFrame, settings: GloveSettings = GloveSettings()
) -> WordVectors:
    """Fit a vector and bias per token so that dot(vectors) + biases approximates ln(weight) for each pair.

    Tokens with no co-occurrences keep their small initial vector. The result includes each token's ``n_occurrences``.
    """
    return fit_to_counts(
        partial(build_vocabulary, log_df),
        count_cooccurrences(log_df, settings.window),
        settings,
    )


def fit_to_counts(
    make_vocabulary: Callable[[], DataFrame],
    cooccurrences: DataFrame,
    settings: GloveSettings,
) -> WordVectors:
    """Fit word vectors to a co-occurrence matrix, materialising it concurrently with ``make_vocabulary``."""
    spark = cooccurrences.sparkSession
    dim = settings.dimensions
    vocabulary, pairs = run_concurrently(
        spark,
        lambda: checkpoint(
            make_vocabulary().withColumn("start", _initial_parameters(settings))
        ),
        lambda: checkpoint(cooccurrences.select("token_a", "token_b", "weight")),
    )
    n_tokens, text_bytes = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(octet_length(token)), 0)"
    ).first()
    parameter_bytes = n_tokens * 4 * (dim + 3)
    shards = _shard_pairs(
        pairs, vocabulary, text_bytes + n_tokens * _BYTES_PER_ID, settings.seed
    )

    train = (
        _train_by_broadcast
        if fits_broadcast(spark, parameter_bytes * FAN_IN)
        else _train_by_shuffle
    )
    trained_df = train(
        shards,
        vocabulary.select("token_id", F.col("start").alias("parameters")),
        settings,
    )
    vectors_df = vocabulary.join(
        broadcast_if_small(trained_df, parameter_bytes), "token_id", "left"
    ).selectExpr(
        "token",
        "token_id",
        "n_occurrences",
        f"CAST(slice(coalesce(parameters, start), 1, {dim}) AS ARRAY<DOUBLE>) AS vector",
        f"double(coalesce(parameters, start)[{dim}]) AS bias",
    )
    return WordVectors.of(checkpoint(vectors_df), dim)


def _initial_parameters(settings: GloveSettings) -> Column:
    vector = F.transform(
        F.sequence(F.lit(1), F.lit(settings.dimensions)),
        lambda position: (
            uniform("word vector", settings.seed, "token", position) - 0.5
        )
        / settings.dimensions,
    )
    return F.concat(
        vector, F.lit([0.0, INITIAL_SQUARED_GRADIENT, INITIAL_SQUARED_GRADIENT])
    ).cast("array<float>")


def _repartition_and_group(
    df: DataFrame, partition_col: str, n_partitions: int
) -> GroupedData:
    return df.repartitionById(n_partitions, partition_col).groupBy(partition_col)


def grid_cell(min_cells: int, seed: int) -> tuple[Column, int]:
    """Return each pair's cell index in a nearly square grid, and the total number of cells.

    A seeded random choice decides which token determines the row, so a frequent token's pairs are spread
    across both its row and its column.
    """
    n_rows = math.isqrt(min_cells)
    n_columns = math.ceil(min_cells / n_rows)
    is_swapped = random_bigint("glove turn", seed, "token_a", "token_b") < 0

    def bucket(salt: str, n_buckets: int, default_col: str, swapped_col: str) -> Column:
        return F.pmod(
            random_bigint(
                salt,
                seed,
                F.when(is_swapped, F.col(swapped_col)).otherwise(F.col(default_col)),
            ),
            n_buckets,
        )

    row = bucket("glove row", n_rows, "token_a", "token_b")
    column = bucket("glove column", n_columns, "token_b", "token_a")
    return (row * n_columns + column).cast("int"), n_rows * n_columns


def _shard_pairs(
    pairs: DataFrame, vocabulary: DataFrame, lookup_bytes: int, seed: int
) -> Shards:
    """Partition the pairs into shards, each packed into a single ``_PACKED_SCHEMA`` row."""
    cell, n_shards = grid_cell(
        choose_shard_count(pairs.count(), MIN_SHARD_PAIRS, FULL_SHARD_PAIRS), seed
    )
    for side in "ab":
        id_lookup = vocabulary.selectExpr(
            f"token AS token_{side}", f"token_id AS id_{side}"
        )
        pairs = lookup_join(pairs, id_lookup, f"token_{side}", lookup_bytes)
    importance = pair_importance(F.col("weight")).alias("importance")
    pairs = pairs.select(cell.alias("shard"), "id_a", "id_b", "weight", importance)
    return Shards(
        checkpoint(
            _repartition_and_group(pairs, "shard", n_shards).applyInArrow(
                _pack, _PACKED_SCHEMA
            )
        ),
        n_shards,
        FAN_IN,
    )


def _pack(pairs: pa.Table) -> pa.Table:
    """Pack a shard's pairs into a single row, in deterministic order."""
    token_ids, token_indices = np.unique(
        [pairs["id_a"].to_numpy(), pairs["id_b"].to_numpy()], return_inverse=True
    )
    packed = np.empty(len(pairs), _PACKED_PAIR)
    packed["slots"] = token_indices.T
    packed["importance"], packed["goal"] = pairs["importance"].to_numpy(), np.log(
        pairs["weight"].to_numpy()
    )
    packed = packed[np.lexsort(token_indices)]
    token_weights = np.bincount(
        packed["slots"].ravel(), packed["importance"].repeat(2)
    ).astype(np.float32)
    list_columns = (to_vectors(values[None]) for values in (token_ids, token_weights))
    return pa.table(
        [pairs["shard"][:1], *list_columns, [packed.tobytes()]],
        ["shard", "token_ids", "masses", "pairs"],
    )


def _train_by_broadcast(
    shards: Shards, start: DataFrame, settings: GloveSettings
) -> DataFrame:
    table = start.toArrow().sort_by("token_id")
    initial_params = to_matrix(table["parameters"])

    def train_epoch(
        epoch_index: int,
        batches: Iterator[Batch],
        _: int,
        previous: Totals | None = None,
    ) -> Totals:
        current_params = _mean_parameters(previous, broadcast_params.value)
        return sum_totals(
            _weighted_replica(settings, epoch_index + 1, current_params, *batch)
            for batch in batches
        )

    with shards.packed(FULL_SHARD_PAIRS) as cached_shards, cached_shards.sharing(
        initial_params
    ) as broadcast_params:
        params = _mean_parameters(
            cached_shards.sum_in_turns([cached_shards] * settings.epochs, train_epoch),
            initial_params,
        )
    return start.sparkSession.createDataFrame(
        table.set_column(1, "parameters", to_vectors(params)), start.schema
    )


def _mean_parameters(totals: Totals | None, initial_params: np.ndarray) -> np.ndarray:
    """Return the weighted mean parameters. Tokens with no pairs have zero weight and keep ``initial_params``."""
    if not totals:
        return initial_params
    return np.divide(
        totals["sums"],
        totals["masses"],
        out=initial_params.copy(),
        where=totals["masses"] > 0,
    )


def _weighted_replica(
    settings: GloveSettings, epoch: int, params: np.ndarray, *packed: np.ndarray
) -> Totals:
    """Train one shard and return its weighted parameters and token weights as full-vocabulary arrays."""
    (shard,), (token_ids,), (token_weights,), (pairs,) = packed
    totals = {"sums": np.zeros_like(params), "masses": np.zeros_like(params[:, :1])}
    totals["masses"][token_ids] = token_weights[:, None]
    totals["sums"][token_ids] = token_weights[:, None] * _train_shard(
        settings, epoch, shard, pairs, params[token_ids]
    )
    return totals


def _train_by_shuffle(
    shards: Shards, start: DataFrame, settings: GloveSettings
) -> DataFrame:
    def train_epoch(epoch: int, packed: pa.Table, replicas: pa.Table) -> pa.Table:
        replicas, (shard_row,) = replicas.sort_by("token_id"), packed.to_pylist()
        params = _train_shard(
            settings,
            epoch,
            shard_row["shard"],
            shard_row["pairs"],
            to_matrix(replicas["parameters"]).copy(),
        )
        return replicas.select(["shard", "token_id", "mass"]).append_column(
            "parameters", to_vectors(params)
        )

    replicas = shards.rows.selectExpr("shard", "inline(arrays_zip(token_ids, masses))")
    replicas = replicas.toDF("shard", "token_id", "mass").join(
        start.hint("merge"), "token_id"
    )
    cached_pairs = (
        shards.rows.select("shard", "pairs")
        .repartitionById(shards.count, "shard")
        .sortWithinPartitions("shard")
    )
    try:
        cached_pairs.persist().count()
        for epoch in range(1, settings.epochs + 1):
            cogrouped = cached_pairs.groupBy("shard").cogroup(
                _repartition_and_group(replicas, "shard", shards.count)
            )
            trained_df = cogrouped.applyInArrow(
                partial(train_epoch, epoch), _REPLICA_SCHEMA
            )
            keyed_df = trained_df.withColumn(
                "home", F.pmod("token_id", F.lit(shards.count)).cast("int")
            )
            replicas = _repartition_and_group(
                keyed_df, "home", shards.count
            ).applyInArrow(_average_replicas, _REPLICA_SCHEMA)
            if epoch % EPOCHS_PER_CHECKPOINT == 0 or epoch == settings.epochs:
                replicas = checkpoint(replicas)
    finally:
        cached_pairs.unpersist()
    return replicas.select("token_id", "parameters").dropDuplicates(["token_id"])


def _train_shard(
    settings: GloveSettings, epoch: int, shard: int, packed: bytes, params: np.ndarray
) -> np.ndarray:
    pairs = np.frombuffer(packed, _PACKED_PAIR)
    rng = np.random.default_rng([settings.seed, epoch, shard])
    for batch_indices in np.array_split(
        rng.permutation(len(pairs)), max(1, len(pairs) // PAIRS_PER_STEP)
    ):
        _apply_adagrad_step(params, pairs.take(batch_indices), settings.learning_rate)
    return params


def _apply_adagrad_step(
    params: np.ndarray, pairs: np.ndarray, learning_rate: float
) -> None:
    token_indices = pairs["slots"].T
    dim = params.shape[1] - 3
    params_a, params_b = params.take(token_indices, axis=0)[:, :, : dim + 1]
    predicted = (
        np.einsum("ij,ij->i", params_a[:, :dim], params_b[:, :dim])
        + params_a[:, dim]
        + params_b[:, dim]
    )

    # A token's gradient from one pair is the weighted error times (the other token's vector, 1).
    pair_gradients = np.concatenate([params_b, params_a])
    pair_gradients[:, dim] = 1
    pair_gradients *= np.tile(pairs["importance"] * (predicted - pairs["goal"]), 2)[
        :, None
    ]
    unique_indices, inverse_indices = np.unique(
        token_indices.ravel(), return_inverse=True
    )
    gradients = np.stack(
        [np.bincount(inverse_indices, column) for column in pair_gradients.T], axis=1
    )

    batch_params = params[unique_indices]
    batch_params[:, -2] += (gradients[:, :dim] ** 2).mean(axis=1)
    batch_params[:, -1] += gradients[:, dim] ** 2
    batch_params[:, :dim] -= (
        learning_rate * gradients[:, :dim] / np.sqrt(batch_params[:, -2:-1])
    )
    batch_params[:, dim] -= (
        learning_rate * gradients[:, dim] / np.sqrt(batch_params[:, -1])
    )
    params[unique_indices] = batch_params


def _average_replicas(replicas: pa.Table) -> pa.Table:
    """Replace each token's replicas with their mean, weighted by the token's total pair importance in each shard."""
    replicas = replicas.sort_by("shard")
    token_indices = (
        replicas["token_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    weights = replicas["mass"].to_numpy()
    sums = np.stack(
        [
            np.bincount(token_indices, weights * column)
            for column in to_matrix(replicas["parameters"]).T
        ],
        axis=1,
    )
    means = (sums / np.bincount(token_indices, weights)[:, None]).astype(np.float32)
    return replicas.drop_columns(["parameters", "home"]).append_column(
        "parameters", to_vectors(means[token_indices])
    )
