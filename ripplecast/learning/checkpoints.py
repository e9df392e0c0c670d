"""Checkpointing that lets interrupted training resume from its last completed epoch.

The full state is saved after every epoch: weights, normalisation statistics and optimiser moments, along with the
validation reports so far. Randomness depends only on the seed and epoch, so a resumed run produces the same history
and weights as an uninterrupted one. Executor-side state is written directly by the executors.
"""

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target

from ripplecast.learning.epochs import EpochResult
from ripplecast.learning.gradients import State
from ripplecast.operators.held import Held
from ripplecast.sources.versions import VersionedFolder

StopSignal = Callable[[int, bool], bool]
_STATE = "state"
_STATE_SCHEMA = "name string, type string, shape array<bigint>, values binary"


class TrainingStopped(Exception):
    """Raised when a ``StopSignal`` interrupts training. Restarting resumes from the last checkpoint."""


class Checkpoints:
    """Manage the epoch checkpoints and validation ``reports`` of one run. Nothing is persisted without a folder.

    ``inputs`` describes the run's data and settings. Its hash names a subfolder, which isolates runs from each other.
    ``should_stop(epoch, is_saved)`` is called before and after each checkpoint, for example to enforce a time limit.
    """

    def __init__(
        self,
        folder: VersionedFolder | None = None,
        inputs: Mapping | None = None,
        should_stop: StopSignal | None = None,
    ) -> None:
        self._run = folder and folder.child("checkpoints", _hash_inputs(inputs))
        self._should_stop = should_stop
        self._unsaved_reports = []
        self._n_expected = 0
        completed = (
            [version for version in self._run.history() if version.has_whole(_STATE)]
            if self._run
            else []
        )
        self._saved = _contiguous_entries(
            {version.details["epoch"]: version for version in completed}
        )
        saved_reports = (
            report for version in self._saved for report in version.details["reports"]
        )
        self.reports = _contiguous_entries(
            {report["epoch"]: report for report in saved_reports}
        )
        self._start = max(self.starts, default=0) + 1

    @property
    def starts(self) -> list[int]:
        """The 1-based number of the run attempt that trained each checkpointed epoch."""
        return [version.details["start"] for version in self._saved]

    def kept_state(self) -> State | None:
        """Return the state of the latest epoch marked ``is_kept`` in ``reports``, or None if there is none."""
        kept_epochs = [report["epoch"] for report in self.reports if report["is_kept"]]
        return self._read(kept_epochs[-1]).state if kept_epochs else None

    def epochs(
        self,
        initial_state: State,
        train: Callable[[State, int], EpochResult],
        limit: int,
        overlap: bool = True,
    ) -> Iterator[EpochResult]:
        """Yield each epoch that has no report yet, loading its checkpoint or else calling ``train(state, epoch)``.

        With ``overlap``, the next epoch trains in the background while the current one is checkpointed and validated,
        but only if it is guaranteed to be needed.
        """
        state = self._read(len(self.reports)).state if self.reports else initial_state
        future = None
        overlap = overlap and self._run and not self._should_stop
        with ThreadPoolExecutor(1) as pool:
            for epoch in range(len(self.reports) + 1, limit + 1):
                if epoch <= len(self._saved):
                    result = self._read(epoch)
                else:
                    result, future = (
                        future.result() if future else train(state, epoch)
                    ), None
                    if overlap and epoch < min(self._n_expected, limit):
                        future = pool.submit(
                            inheritable_thread_target(self._run.spark)(train),
                            result.state,
                            epoch + 1,
                        )
                    self._stop_if_asked(epoch, is_saved=False)
                    self._save(epoch, result)
                    self._stop_if_asked(epoch, is_saved=True)
                state = result.state
                yield result

    def expect(self, min_epochs: float) -> None:
        """Record the minimum total number of epochs the run will last, subject to its epoch limit."""
        self._n_expected = min_epochs

    def record(self, reports: Sequence[NamedTuple]) -> None:
        """Buffer validation reports for the next checkpoint. Each must have ``epoch`` and ``is_kept`` fields."""
        self._unsaved_reports += [report._asdict() for report in reports]

    def _stop_if_asked(self, epoch: int, is_saved: bool) -> None:
        if self._should_stop and self._should_stop(epoch, is_saved):
            raise TrainingStopped(f"Stopped with {len(self._saved)} epochs saved")

    def _save(self, epoch: int, result: EpochResult) -> None:
        if not self._run:
            return
        metadata = {
            "epoch": epoch,
            "start": self._start,
            "n_rows": result.n_rows,
            "losses": result.losses.tolist(),
        }
        with self._run.new_version(
            **metadata, reports=self._unsaved_reports
        ) as version:
            if isinstance(result.state, Held):
                version.write_small_rows(
                    _STATE, result.state.map(_state_to_table).rows(_STATE_SCHEMA)
                )
            else:
                version.write_small(_STATE, _state_to_table(result.state))
        self._saved.append(version)
        self._unsaved_reports = []

    def _read(self, epoch: int) -> EpochResult:
        version = self._saved[epoch - 1]
        state = {
            row["name"]: np.frombuffer(row["values"], row["type"]).reshape(row["shape"])
            for row in version.read_small(_STATE).to_pylist()
        }
        return EpochResult(
            state, version.details["n_rows"], np.array(version.details["losses"])
        )


def _state_to_table(state: State) -> pa.Table:
    rows = [
        {
            "name": name,
            "type": values.dtype.str,
            "shape": values.shape,
            "values": values.tobytes(),
        }
        for name, values in state.items()
    ]
    return pa.Table.from_pylist(rows)


def _hash_inputs(inputs: Mapping | None) -> str:
    return hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()[:32]


def _contiguous_entries[Entry](by_epoch: Mapping[int, Entry]) -> list[Entry]:
    """Return consecutive entries starting at epoch 1, stopping at the first gap."""
    entries = []
    while len(entries) + 1 in by_epoch:
        entries.append(by_epoch[len(entries) + 1])
    return entries
