"""Synthesizer state is stored, evaluated and saved on executors, so extra epochs collect no state to the driver."""

from pathlib import Path

import numpy as np
import pytest

from ripplecast.learning.checkpoints import Checkpoints
from ripplecast.learning.epochs import (
    EpochResult,
    TrainingSchedule,
    run_epoch,
    run_epoch_on_executors,
)
from ripplecast.learning.synthesizer import AdversarialPair, fit_synthesizer
from ripplecast.operators.held import Held
from ripplecast.sources.versions import VersionedFolder
from tests.test_rounds import FOUR_ROUND_SCHEDULE, make_five_shards


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path))


@pytest.fixture
def positives(spark):
    return spark.range(40).selectExpr(
        "id AS row_id", "array(double(id), sin(id)) AS features"
    )


def test_additional_epochs_collect_only_reports_to_driver(
    folder, positives, collected_bytes
):
    def measure_collected_bytes(n_epochs):
        collected_bytes.clear()
        fit_synthesizer(
            positives,
            40,
            TrainingSchedule(n_epochs, 16, 0.01),
            checkpoints=Checkpoints(folder, {"n": n_epochs}),
        )
        return sum(collected_bytes)

    assert measure_collected_bytes(3) - measure_collected_bytes(1) < 10_000


def test_executor_save_matches_driver_save(folder, positives):
    def save(gan, *_):
        with folder.new_version() as version:
            gan.save(version)

    gan, _ = fit_synthesizer(
        positives, 40, TrainingSchedule(1, 16, 0.01), on_epoch=save
    )
    save(gan)
    executor_version, driver_version = VersionedFolder(
        folder.spark, folder.path
    ).history()
    assert executor_version.details == driver_version.details
    for name in ("synthesizer", "discriminator"):
        assert (
            executor_version.read_small(name).to_pylist()
            == driver_version.read_small(name).to_pylist()
        )
    assert (
        AdversarialPair.load(executor_version).feature_maker.fingerprint
        == gan.feature_maker.fingerprint
    )


def test_multi_round_epoch_on_executors_matches_collected_epoch(spark):
    def step(state, rng, ids):
        state["value"] = np.sqrt(state["value"] + ids.sum() + rng.random())
        return state["value"].item()

    shards = make_five_shards(spark, "id % 40 >= 10 AND id div 40 != 3").select("id")
    state = {"value": np.ones(1)}
    executor_result = run_epoch_on_executors(
        shards, Held.of(spark, state), step, FOUR_ROUND_SCHEDULE, number=1
    )
    assert executor_result.map(tuple).fetch() == run_epoch(
        shards, state, step, FOUR_ROUND_SCHEDULE, number=1
    )


def test_truncated_executor_state_file_is_treated_as_missing(spark, folder):
    def train(state, epoch):
        return EpochResult(
            Held.of(spark, state).map(
                lambda local_state: {"sum": local_state["sum"] + epoch}
            ),
            1,
            np.float64(0),
        )

    initial_state = {"sum": np.zeros((1, 2), np.float32)}
    list(Checkpoints(folder).epochs(initial_state, train, limit=3))
    next(Path(folder.path).rglob("v000003/state.parquet/part-*")).write_text("")
    *_, restored, retrained = Checkpoints(folder).epochs(initial_state, train, limit=3)
    assert (
        restored.state["sum"].tolist() == [[3, 3]]
        and restored.state["sum"].dtype == np.float32
    )
    assert retrained.state.fetch()["sum"].tolist() == [[6, 6]] and Checkpoints(
        folder
    ).starts == [1, 1, 2]


def test_chaining_stored_values_keeps_plan_size_estimate_constant(spark):
    executor_value = Held.of(spark, 1)
    size_estimates = set()
    for _ in range(4):
        executor_value = executor_value.combine(
            executor_value, lambda left, right: left + right
        ).stored()
        size_estimates.add(
            str(
                executor_value.row._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
    assert len(size_estimates) == 1 and executor_value.fetch() == 16
    assert (
        "Broadcast"
        not in executor_value.beside(spark.range(3))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
