"""Training overlaps with driver-side checkpointing and evaluation, but never runs an epoch speculatively."""

from collections import defaultdict
from threading import Event

import numpy as np
import pytest

from ripplecast.learning.checkpoints import Checkpoints, TrainingStopped
from ripplecast.learning.epochs import EpochResult
from ripplecast.learning.selection import (
    EarlyStopping,
    EpochReport,
    Learner,
    select_best_epoch,
    select_best_state,
)
from ripplecast.sources.versions import VersionedFolder

INITIAL_STATE = {"sum": np.zeros(1)}


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path))


@pytest.fixture
def begun():
    return defaultdict(Event)


@pytest.fixture
def train(begun):
    """Return a stub training function that signals each epoch's start and sums the epoch numbers in its state."""

    def train_epoch(state, epoch):
        begun[epoch].set()
        return EpochResult({"sum": state["sum"] + epoch}, 1, np.float64(0))

    return train_epoch


def test_next_epoch_overlaps_evaluation_without_exceeding_patience(
    folder, begun, train
):
    def evaluate_epoch(_, epoch):
        assert epoch in (1, 5) or begun[epoch + 1].wait(10)
        return EpochReport(epoch, 0.0, None, min(epoch, 2), None, False, 0)

    checkpoints, history = Checkpoints(folder), []
    epochs = checkpoints.epochs(INITIAL_STATE, train, limit=100)
    best_state = select_best_state(
        epochs,
        evaluate_epoch,
        lambda report: report.rce,
        history,
        EarlyStopping(3),
        checkpoints,
    )
    epochs.close()
    assert best_state["sum"] == 1 + 2 and [report.n_misses for report in history] == [
        0,
        0,
        1,
        2,
        3,
    ]
    assert sorted(begun) == [1, 2, 3, 4, 5] and Checkpoints(folder).starts == [1] * 5


def test_training_overlaps_validation_and_stops_at_epoch_limit(folder, begun, train):
    def measure_losses(sums):
        assert begun[13].wait(10)
        return sums

    epochs, progress = Learner(
        INITIAL_STATE, train, lambda state: state["sum"].item()
    ).resume(Checkpoints(folder), limit=14)
    selected = select_best_epoch(
        epochs,
        None,
        (),
        "log_loss",
        30,
        measure_train_losses=measure_losses,
        progress=progress,
    )
    assert [report.train_loss for report in selected.history] == np.arange(
        1, 15
    ).cumsum().tolist()
    assert sorted(begun) == list(range(1, 15))


def test_run_with_stop_callback_does_not_train_ahead(folder, begun, train):
    checkpoints = Checkpoints(
        folder, should_stop=lambda epoch, is_saved: is_saved and epoch == 2
    )
    checkpoints.expect(5)
    with pytest.raises(TrainingStopped):
        list(checkpoints.epochs(INITIAL_STATE, train, limit=5))
    assert sorted(begun) == [1, 2]
