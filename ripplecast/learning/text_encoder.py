"""Deep averaging network (Iyyer et al., 2015) that predicts one engagement type from text alone."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import position_seed
from ripplecast.functions.labels import label
from ripplecast.functions.tokens import token_array
from ripplecast.functions.vectors import to_float32
from ripplecast.learning.checkpoints import Checkpoints
from ripplecast.learning.epochs import EpochResult, TrainingSchedule, run_epoch
from ripplecast.learning.gradients import (
    Adam,
    State,
    backward,
    forward,
    initial_state,
    build_layers,
    to_network,
)
from ripplecast.learning.selection import Learner, SelectionResult, select_best_epoch
from ripplecast.operators.networks import Network
from ripplecast.operators.sampling import (
    DEFAULT_WORD_KEEP_RATE,
    DEFAULT_TRAIN_RATIO,
    ClassBalancer,
    split_by_class,
    with_dropout_mean,
)
from ripplecast.operators.shards import Shards, shuffle_into_shards
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.session import checkpoint

TEXT_ENCODER_SCHEDULE = TrainingSchedule(
    epochs=10, batch_size=256, learning_rate=0.01, patience=5
)
UNIT_DROPOUT = 0.2
# Likes are frequent enough to train on without resampling.
TARGETS_WITHOUT_REBALANCING = ("like",)
_SAMPLING_KEY = ("row_id", "copy")


def fit_text_encoder(
    log: DataFrame,
    vectors: WordVectors,
    target: str,
    train_ratio: float = DEFAULT_TRAIN_RATIO,
    schedule: TrainingSchedule = TEXT_ENCODER_SCHEDULE,
    checkpoints: Checkpoints | None = None,
) -> SelectionResult:
    """Train on frozen ``vectors`` and select the epoch with the best validation average precision.

    Rebalancing and word dropout apply only to training rows; validation uses full texts and the original class ratio.
    The output bias is corrected for the rebalancing, so probabilities are calibrated to the original log.
    """
    split = split_by_class(log, label(target), train_ratio, schedule.seed)
    labelled = log.withColumn("label", label(target))
    tokens = vectors.slots(token_array(log)) if vectors.is_small else token_array(log)
    train = labelled.filter(split.is_train).select(
        "row_id", "label", tokens.alias("tokens")
    )
    if target in TARGETS_WITHOUT_REBALANCING:
        train = train.withColumn("copy", F.lit(0))
        log_odds_offset = 0.0
    else:
        balancer = ClassBalancer(
            {name: n for name, n in split.class_train_rows.items() if n}
        )
        train = balancer.resample(train, schedule.seed)
        log_odds_offset = balancer.log_odds_added

    validation = None
    if split.n_validation:
        embedded = vectors.with_mean(labelled.filter(~split.is_train))
        validation = checkpoint(embedded.selectExpr("text_vector AS inputs", "label"))
    with Shards.of(
        train, train.columns, split.n_train, schedule.seed, _SAMPLING_KEY
    ).cached() as texts:
        learner = _build_learner(texts, vectors, schedule, log_odds_offset)
        epochs, progress = learner.resume(checkpoints or Checkpoints(), schedule.epochs)
        return select_best_epoch(
            epochs,
            validation,
            ("ap",),
            "log_loss",
            schedule.patience,
            progress=progress,
        )


def _build_learner(
    texts: Shards,
    vectors: WordVectors,
    schedule: TrainingSchedule,
    log_odds_offset: float,
) -> Learner:
    layers = build_layers(
        "layer", [vectors.width] * 3 + [2], "relu", "softmax", dropout=UNIT_DROPOUT
    )
    optimiser = Adam(schedule.learning_rate)
    bias_key = f"{layers[-1].name}.bias"

    def train_step(
        local_state: State,
        rng: np.random.Generator,
        text_vectors: np.ndarray,
        labels: np.ndarray,
    ) -> float:
        probabilities, traces = forward(layers, local_state, text_vectors, rng)
        one_hot = np.eye(2, dtype=np.float32)[labels]
        optimiser.update(
            local_state,
            backward(
                traces,
                local_state,
                probabilities - one_hot,
                from_logits=True,
                to_input=False,
            )[0],
        )
        return -np.log(np.maximum((probabilities * one_hot).sum(axis=1), 1e-30)).sum()

    def train_epoch(state: State, epoch: int) -> EpochResult:
        return run_epoch(
            _noisy_means(texts, vectors, schedule.seed, epoch),
            state,
            train_step,
            schedule,
            epoch,
        )

    def build_calibrated_network(state: State) -> Network:
        return to_network(
            layers, state | {bias_key: state[bias_key] - [0, log_odds_offset]}
        )

    return Learner(
        initial_state(layers, np.random.default_rng(schedule.seed)),
        train_epoch,
        build_calibrated_network,
    )


def _noisy_means(texts: Shards, vectors: WordVectors, seed: int, epoch: int) -> Shards:
    """Average word vectors with word dropout. The mask varies by row copy and epoch, but not by lookup strategy."""
    epoch_seed = seed << 16 | epoch
    if vectors.is_small:
        text_vector = vectors.mean_of_random_slots(
            "tokens", position_seed(epoch_seed, *_SAMPLING_KEY), DEFAULT_WORD_KEEP_RATE
        )
        embedded = texts.rows.withColumn("text_vector", text_vector)
    else:
        embedded = with_dropout_mean(
            texts.rows, "tokens", vectors, seed=epoch_seed, keys=_SAMPLING_KEY
        )
        embedded = shuffle_into_shards(embedded, _SAMPLING_KEY, texts.count, seed)
    return replace(texts, rows=embedded).select(to_float32("text_vector"), "label")
