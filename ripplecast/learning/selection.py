"""Best-epoch model selection and early stopping."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.learning.checkpoints import Checkpoints
from ripplecast.learning.epochs import EpochResult
from ripplecast.learning.gradients import State
from ripplecast.operators.candidates import CandidateScores, evaluate_candidates
from ripplecast.operators.networks import Network
from ripplecast.operators.small_tables import create_small_dataframe

logger = logging.getLogger(__name__)

MAX_EPOCHS_PER_VALIDATION = 12


@dataclass
class EarlyStopping:
    """Track the best epoch and stop after ``patience`` consecutive epochs without improvement.

    The first epoch is the initial best. A later epoch replaces it only if every metric improves by more than
    the relative threshold ``min_gain``.
    """

    patience: int
    min_gain: float = 0.0
    kept_metrics: tuple[float | None, ...] | None = None
    n_misses: int = 0

    def keeps(self, *metrics: float | None) -> bool:
        """Record the next epoch's metrics and return whether it is the new best.

        A metric does not count as improved if either its current or its best value is None.
        """
        is_best = self.kept_metrics is None or all(
            None not in (current, best) and current > best + self.min_gain * abs(best)
            for current, best in zip(metrics, self.kept_metrics, strict=True)
        )
        self.kept_metrics, self.n_misses = (
            (metrics, 0) if is_best else (self.kept_metrics, self.n_misses + 1)
        )
        return is_best

    @property
    def epochs_certain_to_run(self) -> float:
        """Number of epochs remaining before early stopping if none of them improves."""
        if not self.patience:
            return float("inf")
        return self.patience - self.n_misses + (self.kept_metrics is None)

    def batches[Trained](self, epochs: Iterator[Trained]) -> Iterator[list[Trained]]:
        """Yield batches of epochs guaranteed to run, so one job can validate each batch, until patience runs out.

        Call ``keeps`` for every epoch in a batch before requesting the next batch. The result is then identical
        to validating one epoch at a time.
        """
        while batch := list(
            islice(epochs, min(self.epochs_certain_to_run, MAX_EPOCHS_PER_VALIDATION))
        ):
            yield batch


class EpochReport(NamedTuple):
    epoch: int
    train_loss: float
    validation_loss: float | None
    rce: float | None
    ap: float | None
    is_kept: bool
    n_misses: int


class Learner(NamedTuple):
    """A model's initial state, with functions to train a given epoch and to convert a state to a network."""

    start: State
    train: Callable[[State, int], EpochResult]
    network: Callable[[State], Network]

    def resume(
        self, checkpoints: Checkpoints, limit: int
    ) -> tuple[Iterator[tuple[Network, float]], "Progress"]:
        """Resume from checkpoints and return the ``epochs`` and ``progress`` arguments for ``select_best_epoch``."""
        epochs = checkpoints.epochs(self.start, self.train, limit)
        best_state = checkpoints.kept_state()
        history = [EpochReport(**report) for report in checkpoints.reports]
        progress = Progress(
            best_state and self.network(best_state),
            history,
            checkpoints.record,
            checkpoints.expect,
        )
        return (
            (self.network(epoch.state), float(epoch.mean_losses)) for epoch in epochs
        ), progress


class Progress(NamedTuple):
    """The best network and history from previous runs, with checkpoint callbacks.

    ``record`` saves new epoch reports, and ``expect`` receives the total number of epochs expected to run.
    """

    kept: Network | None = None
    history: Sequence[EpochReport] = ()
    record: Callable[[Sequence[EpochReport]], None] = lambda _: None
    expect: Callable[[float], None] = lambda _: None


class SelectionResult(NamedTuple):
    """The best network and the training history."""

    network: Network
    history: list[EpochReport]

    def history_frame(self, spark: SparkSession) -> DataFrame:
        best_epoch = max(report.epoch for report in self.history if report.is_kept)
        return create_small_dataframe(
            spark,
            [(*report, report.epoch == best_epoch) for report in self.history],
            "epoch int, train_loss double, validation_loss double, rce double, ap double,"
            " is_kept boolean, n_misses int, is_selected boolean",
        )


def select_best_epoch(
    epochs: Iterator[tuple[Network, float]],
    validation: DataFrame | None,
    metrics: Sequence[str],
    loss: str,
    patience: int,
    on_new_best: Callable[[SelectionResult], None] | None = None,
    measure_train_losses: Callable[[Sequence[Network]], Sequence[float]] | None = None,
    progress: Progress = Progress(),
) -> SelectionResult:
    """Select the best network, consuming ``epochs`` until it is exhausted or early stopping triggers.

    Networks are compared by ``metrics`` on all ``(inputs, label)`` rows of ``validation``, and the validation
    ``loss`` is also reported; both name output columns of ``evaluate``. Without validation data, every epoch
    counts as the new best, so the last one is selected. If given, ``measure_train_losses`` scores the
    end-of-epoch networks on the training data, replacing the running losses accumulated during training.
    """
    early_stopping = EarlyStopping(patience)
    history = list(progress.history)
    best_network = progress.kept
    for report in history if validation is not None else ():
        early_stopping.keeps(*(getattr(report, metric) for metric in metrics))
    progress.expect(len(history) + early_stopping.epochs_certain_to_run)
    for batch in early_stopping.batches(epochs):
        networks, running_losses = zip(*batch)
        train_losses = (
            measure_train_losses(networks) if measure_train_losses else running_losses
        )
        for network, train_loss, result in zip(
            networks, train_losses, _validate(networks, validation)
        ):
            is_best = validation is None or early_stopping.keeps(
                *map(result.get, metrics)
            )
            validation_metrics = map(result.get, (loss, "rce", "ap"))
            history.append(
                EpochReport(
                    len(history) + 1,
                    train_loss,
                    *validation_metrics,
                    is_best,
                    early_stopping.n_misses,
                )
            )
            logger.info("%s", history[-1])
            if is_best:
                best_network = network
                if on_new_best:
                    on_new_best(SelectionResult(network, history))
        progress.record(history[-len(batch) :])
        progress.expect(len(history) + early_stopping.epochs_certain_to_run)
    return SelectionResult(best_network, history)


def select_best_state[Report](
    epochs: Iterator[EpochResult],
    evaluate_epoch: Callable[[EpochResult, int], Report],
    get_score: Callable[[Report], float],
    history: list[Report],
    early_stopping: EarlyStopping,
    checkpoints: Checkpoints,
    on_epoch: Callable[[State, Report], None] | None = None,
) -> State:
    """Return the best state, evaluating one epoch at a time and comparing reports by ``get_score``.

    ``history`` holds reports from previous runs. New reports are appended with ``is_kept`` and ``n_misses`` set.
    """
    best_state = checkpoints.kept_state()
    for report in history:
        early_stopping.keeps(get_score(report))
    while early_stopping.epochs_certain_to_run and (epoch := next(epochs, None)):
        report = evaluate_epoch(epoch, len(history) + 1)
        history.append(
            report._replace(
                is_kept=early_stopping.keeps(get_score(report)),
                n_misses=early_stopping.n_misses,
            )
        )
        logger.info("%s", history[-1])
        best_state = epoch.state if history[-1].is_kept else best_state
        if on_epoch:
            on_epoch(epoch.state, history[-1])
        checkpoints.record(history[-1:])
        checkpoints.expect(len(history) + early_stopping.epochs_certain_to_run)
    return best_state


def _validate(networks: Sequence[Network], validation: DataFrame | None) -> list[dict]:
    def score_batch(inputs: np.ndarray, labels: np.ndarray) -> CandidateScores:
        return CandidateScores(
            np.column_stack([network(inputs)[:, -1] for network in networks]), labels
        )

    results = {}
    if validation is not None:
        metrics_df = evaluate_candidates(
            validation.select("inputs", F.array("label").alias("labels")), score_batch
        )
        results = {row["candidate"]: row.asDict() for row in metrics_df.collect()}
    return [results.get(candidate, {}) for candidate in range(len(networks))]
