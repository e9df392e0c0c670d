"""One epoch of data-parallel training.

An epoch consists of one or more rounds, each over a different slice of every shard. In a round, all shards start from
the same state and take local mini-batch steps; the results are averaged, weighted by row count (federated averaging,
McMahan et al., 2017). This costs one Spark job per round rather than one per batch, and bounds drift between shards
regardless of their size. State is passed between rounds on the executors, so the driver collects it once per epoch
regardless of row count. Long runs with large models can also keep the state on the executors between epochs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ripplecast.functions.draws import DEFAULT_SEED
from ripplecast.learning.gradients import State
from ripplecast.operators.held import Held
from ripplecast.operators.shards import Batch, Shards, Totals

LR_HALVING_EPOCHS = 5


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters, independent of dataset size.

    Training runs for up to ``epochs`` epochs and stops early after ``patience`` epochs without improvement. A patience
    of 0 disables early stopping. Shard states are averaged about every ``steps_per_round`` steps and after each epoch.
    """

    epochs: int
    batch_size: int
    learning_rate: float
    patience: int = 0
    seed: int = DEFAULT_SEED
    steps_per_round: int = 128

    def __post_init__(self) -> None:
        can_train = (
            min(self.epochs, self.steps_per_round) >= 1
            and self.batch_size >= 2
            and self.learning_rate > 0
        )
        if not can_train or min(self.patience, self.seed) < 0:
            raise ValueError(f"Cannot train with {self}")

    @property
    def rows_per_round(self) -> int:
        return self.steps_per_round * self.batch_size

    def declining_rate(self, epoch: int) -> float:
        """Return the decayed learning rate for a 1-based epoch. The decay is independent of the total epoch count."""
        return self.learning_rate / (1 + ((epoch - 1) / LR_HALVING_EPOCHS) ** 2)


class EpochResult(NamedTuple):
    """The averaged model state and the training losses summed over ``n_rows`` rows."""

    state: State | Held[State]
    n_rows: int
    losses: np.ndarray

    @property
    def mean_losses(self) -> np.ndarray:
        return self.losses / max(self.n_rows, 1)


def run_epoch(
    shards: Shards,
    state: State,
    step: Callable,
    schedule: TrainingSchedule,
    number: int,
) -> EpochResult:
    """Call ``step(state, rng, *columns)`` on every mini-batch of every shard.

    ``step`` updates the state in place and returns one or more losses summed over the batch. Randomness
    depends only on the seed, epoch, shard and round, so task retries are deterministic.
    """

    def train_shard(
        round_id: int,
        batches: Iterator[Batch],
        shard_id: int,
        previous: Totals | None = None,
    ) -> Totals:
        prior_result = (
            _average_totals(previous)
            if previous
            else EpochResult(shared_state.value, 0, np.float64(0))
        )
        return _run_round(
            batches, prior_result, step, schedule, number, shard_id, round_id
        )

    with shards.sharing(state) as shared_state:
        totals = shards.sum_in_turns(
            shards.slices(schedule.rows_per_round), train_shard
        )
    return _average_totals(totals) if totals else EpochResult(state, 0, np.float64(0))


def run_epoch_on_executors(
    shards: Shards,
    state: Held[State],
    step: Callable,
    schedule: TrainingSchedule,
    number: int,
) -> Held[EpochResult]:
    """Like ``run_epoch``, but keep the input state and the result on the executors. The last round runs lazily."""

    def train_shard(
        round_id: int, batches: Iterator[Batch], shard_id: int, previous: Totals | State
    ) -> Totals:
        prior_result = (
            _average_totals(previous)
            if round_id
            else EpochResult(previous, 0, np.float64(0))
        )
        return _run_round(
            batches, prior_result, step, schedule, number, shard_id, round_id
        )

    return shards.hold_in_turns(
        shards.slices(schedule.rows_per_round), train_shard, state
    ).map(_average_totals)


def _run_round(
    batches: Iterator[Batch],
    prior_result: EpochResult,
    step: Callable,
    schedule: TrainingSchedule,
    number: int,
    shard_id: int,
    round_id: int,
) -> Totals:
    """Train one shard for one round and return its row count, losses and state weighted by row count."""
    local_state = {name: values.copy() for name, values in prior_result.state.items()}
    rng = np.random.default_rng([schedule.seed, number, shard_id, round_id])
    n_rows, losses = 0, np.float64(0)
    for columns in _merge_small_batches(batches, schedule.batch_size):
        size = len(columns[0])
        for indices in np.array_split(
            rng.permutation(size), max(1, round(size / schedule.batch_size))
        ):
            losses = losses + np.asarray(
                step(local_state, rng, *(column[indices] for column in columns)),
                np.float64,
            )
        n_rows += size
    totals = {
        "n_rows": n_rows,
        "losses": losses,
        **{name: values * n_rows for name, values in local_state.items()},
    }
    # Only shard 0 carries forward the result of earlier rounds. Its state is needed only if this round has no rows.
    return (
        totals
        if shard_id
        else totals
        | {"before": tuple(prior_result._replace(state={}) if n_rows else prior_result)}
    )


def _average_totals(totals: Totals) -> EpochResult:
    """Average the weighted state in ``totals`` and return the cumulative epoch result, including this round."""
    prior_result = EpochResult(*totals.pop("before"))
    n_rows = totals.pop("n_rows")
    losses = totals.pop("losses")
    state = (
        {name: values / n_rows for name, values in totals.items()}
        if n_rows
        else prior_result.state
    )
    return EpochResult(
        state, prior_result.n_rows + n_rows, prior_result.losses + losses
    )


def _merge_small_batches(batches: Iterator[Batch], min_rows: int) -> Iterator[Batch]:
    """Merge batches smaller than ``min_rows`` with adjacent ones to avoid noisy batch statistics."""
    pending = next(batches, None)
    for batch in batches:
        if min(len(pending[0]), len(batch[0])) < min_rows:
            pending = [np.concatenate(columns) for columns in zip(pending, batch)]
        else:
            yield pending
            pending = batch
    if pending is not None:
        yield pending
