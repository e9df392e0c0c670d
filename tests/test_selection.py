"""Tests for training epochs, early stopping and best-epoch selection."""

import numpy as np
import pytest

from ripplecast.learning import selection
from ripplecast.learning.epochs import TrainingSchedule, run_epoch
from ripplecast.learning.selection import EarlyStopping, select_best_epoch
from ripplecast.operators.shards import Shards
from ripplecast.session import configured

HISTORY = [(1, 0.1), (2, 0.2), (3, 0.2), (1, 0.3), (4, 0.4), (0, 0.0)]


@pytest.fixture
def select(monkeypatch):
    """Return a function that selects among stub epochs, where each "network" is just its (RCE, AP) tuple."""
    monkeypatch.setattr(
        selection,
        "_validate",
        lambda networks, _: [{"rce": rce, "ap": ap} for rce, ap in networks],
    )

    def run_selection(patience, validation="rows"):
        epochs = ((metrics, 0.0) for metrics in HISTORY)
        saved_epochs = []
        selected = select_best_epoch(
            epochs,
            validation,
            ("rce", "ap"),
            "log_loss",
            patience,
            lambda best: saved_epochs.append(len(best.history)),
        )
        return selected, saved_epochs, len(HISTORY) - len(list(epochs))

    return run_selection


def test_early_stopping_requires_all_metrics_to_improve_and_trains_no_extra_epochs(
    select,
):
    selected, saved_epochs, n_trained = select(patience=2)
    assert (selected.network, saved_epochs, n_trained) == ((2, 0.2), [1, 2], 4)
    assert [report.n_misses for report in selected.history] == [0, 0, 1, 2]


def test_zero_patience_disables_early_stopping(select):
    selected, saved_epochs, n_trained = select(patience=0)
    assert (selected.network, saved_epochs, n_trained) == ((4, 0.4), [1, 2, 5], 6)


def test_selects_last_epoch_without_validation(select):
    assert select(patience=2, validation=None)[0].network == HISTORY[-1]


@pytest.mark.parametrize(
    ("first", "second"), [((None, 0.1), (5, 0.9)), ((1, 0.1), (None, 0.9))]
)
def test_missing_metric_is_not_an_improvement(first, second):
    stopping = EarlyStopping(patience=1)
    assert stopping.keeps(*first) and not stopping.keeps(*second)
    assert stopping.epochs_certain_to_run == 0


@pytest.mark.parametrize(
    "settings", [(0, 8, 0.1), (1, 1, 0.1), (1, 8, 0.0), (1, 8, 0.1, -1)]
)
def test_invalid_schedules_are_rejected(settings):
    with pytest.raises(ValueError, match="Cannot train"):
        TrainingSchedule(*settings)


def test_gain_below_min_gain_is_not_an_improvement():
    stopping = EarlyStopping(patience=2, min_gain=0.01)
    assert [stopping.keeps(-error) for error in (1, 0.995, 0.98)] == [True, False, True]


def test_learning_rate_decay_is_independent_of_epoch_limit():
    short_rates, long_rates = (
        [TrainingSchedule(limit, 8, 0.1).declining_rate(epoch) for epoch in (1, 6, 250)]
        for limit in (6, 250)
    )
    assert (
        short_rates == long_rates
        and short_rates[:2] == [0.1, 0.05]
        and short_rates[2] > 0
    )


def test_epoch_processes_each_row_once_and_weights_shards_by_size(spark):
    def step(state, _, values):
        assert len(values) > 5
        state["seen"] += len(values)
        return values.sum()

    shards = Shards(spark.range(0, 300, numPartitions=3).filter("id < 141"), 3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        epoch = run_epoch(
            shards, {"seen": np.zeros(1)}, step, TrainingSchedule(1, 10, 0.1), number=1
        )
    assert (epoch.n_rows, epoch.losses) == (141, sum(range(141)))
    assert epoch.state["seen"] == pytest.approx((100 * 100 + 41 * 41) / 141)


def test_rounds_partition_epoch_and_prune_cached_batches(spark):
    def step(state, _, values):
        state["steps"] += 1
        return [values.sum(), (values**2).sum()]

    df = spark.range(40_000).toDF("row_id")
    schedule = TrainingSchedule(1, 100, 0.1, steps_per_round=10)
    with configured(spark, {"spark.sql.inMemoryColumnarStorage.batchSize": 100}):
        with Shards.of(df, ["row_id"], 40_000, seed=0).cached() as shards:
            epoch = run_epoch(shards, {"steps": np.zeros(1)}, step, schedule, number=1)
            first_slice, *other_slices = (
                shard_slice.rows for shard_slice in shards.slices(1_000)
            )
            assert len(
                other_slices
            ) == 4 and first_slice.toArrow().num_rows == pytest.approx(8_000, rel=0.05)
            scan = (
                first_slice._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            assert scan.metrics().apply("numOutputRows").value() < 9_500
    assert (epoch.n_rows, *epoch.losses) == (
        40_000,
        sum(range(40_000)),
        sum(n * n for n in range(40_000)),
    )
    assert epoch.state["steps"] == pytest.approx(50, abs=1)
