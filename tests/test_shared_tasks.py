"""Tests that shards share tasks when they far outnumber the cores, without changing the training result."""

import numpy as np

from ripplecast.learning.epochs import TrainingSchedule, run_epoch
from ripplecast.operators.shards import MAX_TASK_ROWS, N_PLACES, PLACE, Shards

TWO_ROUND_SCHEDULE = TrainingSchedule(1, 10, 0.1, steps_per_round=1)


def make_20_row_shards(spark, n_shards):
    df = spark.range(20 * n_shards, numPartitions=n_shards)
    return Shards(
        df.selectExpr("id", f"smallint(id % 20 * {N_PLACES} div 20) AS {PLACE}"),
        n_shards,
        n_rows=20 * n_shards,
    )


def test_packed_round_uses_one_task_per_core_and_matches_unpacked_state(spark):
    def step(state, rng, ids):
        state["value"] = np.sqrt(state["value"] + ids.sum() + rng.random())
        return state["value"].item()

    n_cores = spark.sparkContext.defaultParallelism
    state = {"value": np.ones(1)}
    unpacked = make_20_row_shards(spark, 3 * n_cores)
    with unpacked.packed(TWO_ROUND_SCHEDULE.rows_per_round) as shards:
        assert [pack.rdd.glom().map(len).collect() for pack in shards.packs] == [
            [3] * n_cores
        ] * 2
        assert shards.sum_batches(lambda ids: {"sum": ids.sum()})["sum"] == sum(
            range(unpacked.n_rows)
        )
        packed_epoch = run_epoch(shards, state, step, TWO_ROUND_SCHEDULE, number=1)
    assert packed_epoch == run_epoch(
        unpacked, state, step, TWO_ROUND_SCHEDULE, number=1
    )


def test_large_slices_use_one_task_per_shard(spark):
    unpacked = make_20_row_shards(spark, 3 * spark.sparkContext.defaultParallelism)
    with unpacked.packed(MAX_TASK_ROWS) as shards:
        assert [pack.rdd.getNumPartitions() for pack in shards.packs] == [
            unpacked.count
        ]
