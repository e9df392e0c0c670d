"""Tests that model state stays on the executors between training rounds without affecting the result."""

from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripplecast.learning.epochs import TrainingSchedule, run_epoch
from ripplecast.operators.shards import N_PLACES, PLACE, Shards

FOUR_ROUND_SCHEDULE = TrainingSchedule(1, 10, 0.1, steps_per_round=1)


def make_five_shards(spark, condition="true", fan_in=None):
    """Build five shards of 40 consecutive IDs each, filtered by ``condition``."""
    position_expr = f"smallint(id % 40 * {N_PLACES} div 40) AS {PLACE}"
    df = (
        spark.range(200, numPartitions=5)
        .filter(condition)
        .selectExpr("id", "-id AS negated", position_expr)
    )
    return Shards(df, 5, fan_in, n_rows=200)


def test_driver_collects_one_state_per_epoch_across_shards_and_rounds(
    spark, collected_bytes
):
    state = {"weights": np.ones(10_000)}
    assert (
        run_epoch(
            make_five_shards(spark),
            state,
            lambda *_: 0.0,
            FOUR_ROUND_SCHEDULE,
            number=1,
        ).n_rows
        == 200
    )
    assert sum(collected_bytes) == pytest.approx(state["weights"].nbytes, rel=0.05)


def test_driver_collects_one_sum_across_shards(spark, collected_bytes):
    totals = make_five_shards(spark).sum_batches(
        lambda ids, _: {"counts": np.bincount(ids, minlength=10_000)}
    )
    assert totals["counts"].tolist() == [1] * 200 + [0] * 9_800
    assert sum(collected_bytes) == pytest.approx(totals["counts"].nbytes, rel=0.05)


@pytest.mark.parametrize(("is_packed", "fan_in"), [(False, None), (True, 2)])
def test_rounds_match_reference_averaging_with_empty_shards_and_rounds(
    spark, is_packed, fan_in
):
    def step(state, _, ids):
        state["value"] = np.sqrt(state["value"] + ids.sum())
        return state["value"].item()

    value, losses, ids = (
        1.0,
        0.0,
        [i for i in range(15, 200) if i % 40 // 10 != 2 and i // 40 != 3],
    )
    for round_index in (0, 1, 3):
        batches = [
            batch
            for shard in range(5)
            if (batch := [i for i in ids if i // 10 == 4 * shard + round_index])
        ]
        shard_values = [np.sqrt(value + sum(batch)) for batch in batches]
        value, losses = np.average(
            shard_values, weights=list(map(len, batches))
        ), losses + sum(shard_values)

    unpacked = make_five_shards(
        spark, "id >= 15 AND id % 40 div 10 != 2 AND id div 40 != 3", fan_in
    )
    with (
        unpacked.packed(FOUR_ROUND_SCHEDULE.rows_per_round)
        if is_packed
        else nullcontext(unpacked)
    ) as shards:
        epoch = run_epoch(
            shards.select("id"),
            {"value": np.ones(1)},
            step,
            FOUR_ROUND_SCHEDULE,
            number=1,
        )
    assert (epoch.state["value"].item(), epoch.n_rows, epoch.losses) == pytest.approx(
        (value, len(ids), losses), 1e-12
    )


def test_packed_shards_support_projection_expressions_and_reslicing(spark):
    def sum_values(shards):
        return shards.sum_batches(lambda values: {"sum": values.sum()})["sum"]

    with make_five_shards(spark).packed(10) as shards:
        assert sum_values(shards.select("negated")) == -sum(range(200))
        assert sum_values(shards.select(F.expr("2 * id AS id"))) == 2 * sum(range(200))
        for max_rows in (20, 40):
            assert sum(map(sum_values, shards.select("id").slices(max_rows))) == sum(
                range(200)
            )
