"""Compare metrics computed from score arrays with those computed from one row per score."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ripplecast.functions.vectors import to_vectors
from ripplecast.learning.gradients import initial_state, build_layers, to_network
from ripplecast.learning.selection import select_best_epoch
from ripplecast.operators import candidates
from ripplecast.operators.candidates import CandidateScores, evaluate_candidates
from ripplecast.operators.importance import evaluate_feature_ablation
from ripplecast.operators.metrics import as_outcomes, evaluate
from ripplecast.session import configured
from tests.support import assert_same_rows, reference_average_precision


def make_random_network(input_dim, seed):
    layers = build_layers("layer", [input_dim, 8, 1], "tanh", "sigmoid")
    return to_network(layers, initial_state(layers, np.random.default_rng(seed)))


@pytest.fixture
def checkpointed_rows(spark, monkeypatch):
    row_counts = []
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return row_counts


@pytest.mark.parametrize(
    ("rows_per_range", "tie_decimals"), [(10**6, None), (150, None), (150, 3)]
)
def test_metrics_are_exact_across_ranges_and_blocks(
    spark, monkeypatch, rows_per_range, tie_decimals
):
    rng, n = np.random.default_rng(0), 1_000
    half_step_scores = rng.integers(0, 2_001, n) / 2_000
    clustered_scores = 0.3 + rng.random(n) * 1e-12
    scores = np.column_stack(
        [
            rng.random(n),
            half_step_scores,
            clustered_scores,
            rng.integers(0, 2, n),
            np.full(n, 0.5),
            rng.random(n),
        ]
    )
    labels = (rng.random(scores.shape) < [0.3, 0.5, 0.01, 0.5, 1, 0]).astype(np.int32)
    df = spark.createDataFrame(
        pa.table({"scores": to_vectors(scores), "labels": to_vectors(labels)})
    ).repartition(3)
    exploded_df = df.select(
        "labels", F.posexplode("scores").alias("candidate", "score")
    )
    expected = evaluate(
        as_outcomes(exploded_df.selectExpr("*", "labels[candidate] AS label")),
        ["candidate"],
        tie_decimals,
    )

    monkeypatch.setattr(candidates, "ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(candidates, "SCORES_PER_BLOCK", 600)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        actual = (
            evaluate_candidates(df, CandidateScores, tie_decimals)
            .drop("change_sum")
            .toArrow()
        )
    assert_same_rows(actual, expected.toArrow())


def test_empty_input_returns_no_metrics(spark):
    empty_df = spark.range(0, numPartitions=2).selectExpr(
        "array(0.5D) AS scores", "array(1) AS labels"
    )
    assert evaluate_candidates(empty_df, CandidateScores).collect() == []


def test_feature_ablation_does_not_checkpoint_one_row_per_score(
    spark, checkpointed_rows
):
    df = spark.range(500).selectExpr(
        "array(sin(id), cos(id), id / 500) AS features", "nullif(id % 3, 0) AS like_ts"
    )
    metrics = evaluate_feature_ablation(
        df, {"like": make_random_network(3, 0)}, {"a": [0], "b": [1], "c": [2]}, 9
    ).collect()
    assert sorted((row.feature_group, row.n_rows) for row in metrics) == [
        ("a", 500),
        ("b", 500),
        ("c", 500),
    ]
    assert sum(checkpointed_rows) <= 500 + len(metrics)


def test_epoch_validation_does_not_checkpoint_scores(spark, checkpointed_rows):
    df = spark.range(500).selectExpr(
        "array(sin(id), id / 500) AS inputs", "int(id % 3 = 0) AS label"
    )
    networks = [make_random_network(2, seed) for seed in range(3)]
    ids = np.arange(500)
    history = select_best_epoch(
        ((network, 0.0) for network in networks), df, ("ap",), "log_loss", patience=0
    ).history
    scores = (
        network(np.column_stack([np.sin(ids), ids / 500]))[:, 0] for network in networks
    )
    expected = [
        reference_average_precision(ids % 3 == 0, epoch_scores)
        for epoch_scores in scores
    ]
    assert [report.ap for report in history] == pytest.approx(expected)
    assert not checkpointed_rows
