"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from ripplecast.operators import order_statistics
from ripplecast.operators.lookup import lookup_join
from ripplecast.operators.sampling import random_split
from ripplecast.operators.small_tables import collect_bounded
from ripplecast.operators.stored_predictions import (
    MAX_MODELS_PER_ROW,
    get_max_scores,
    get_max_scores_by_pair,
)
from ripplecast.queries import clusters, evaluation, features, sampling, text
from ripplecast.queries.prediction import load_stored_predictor
from ripplecast.queries.tables import Tables
from ripplecast.session import configured
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (features.account_features, 0),
        (features.content_features, 0),
        (sampling.stratified_split, 0),
        (sampling.class_weights, 0),
        (text.tfidf_term_weights, 1),
        (features.feature_matrix_tfidf, 1),
        (features.feature_matrix_sif, 1),
        (features.feature_matrix_text_encoder, 1),
        (clusters.soft_cluster_assignments, 1),
        (clusters.assign_clusters, 2),
    ],
)
def test_fitted_transforms_do_not_shuffle(spark, tiny, query, python_steps):
    plan = get_executed_plan(query(spark, tiny))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == python_steps


def test_scoring_scans_and_pools_once_without_reading_labels(spark, tiny):
    tables = Tables(spark, tiny)
    predictor = load_stored_predictor(tables, ["reply", "like"])
    scored_df = predictor.transform(tables.read("test_log")).select(
        "row_id", *predictor.columns
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        plan = get_executed_plan(scored_df)
    assert [
        plan.count(step)
        for step in ("FileScan", "Exchange", "pooled_vector", "known_count")
    ] == [1, 0, 1, 0]
    assert "like_ts" not in plan and "hashtags" not in plan


def test_filters_are_pushed_below_feature_computation(spark, tiny):
    tables = Tables(spark, tiny)
    log_df = tables.read("train_log")
    plan = get_executed_plan(
        features.fit_features(tables)
        .transform(log_df)
        .filter(random_split(log_df).is_train)
    )
    assert plan.index("ArrowEvalPython") < plan.index("xxhash64")
    assert "PushedFilters: [IsNotNull(reply_ts)]" in get_executed_plan(
        features.positive_feature_rows(spark, tiny)
    )


def test_predictions_and_log_are_aggregated_before_join(spark, tiny):
    below_join = get_executed_plan(
        evaluation.relative_cross_entropy(spark, tiny)
    ).split("Join", 1)[1]
    assert "partial_count" in below_join and "partial_max" in below_join


def test_predictions_and_log_are_each_shuffled_once_before_join(spark, tiny):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        below_join = get_executed_plan(
            evaluation.relative_cross_entropy(spark, tiny)
        ).split("Join", 1)[1]
    assert below_join.count("Exchange") == 2


@pytest.mark.parametrize("n_models", [0, 1, MAX_MODELS_PER_ROW, MAX_MODELS_PER_ROW + 1])
def test_max_scores_by_pair_match_max_scores_for_any_model_count(
    spark, awkward, n_models
):
    predictions_df = Tables(spark, awkward).read("past_predictions").drop("model_name")
    numbered_df = predictions_df.selectExpr(
        "*", f"pmod(hash(*), {MAX_MODELS_PER_ROW + 1}) AS number"
    )
    named_df = numbered_df.filter(f"number < {n_models}").selectExpr(
        "*", "string(nullif(number, 0)) AS model_name"
    )
    assert_same_rows(
        get_max_scores_by_pair(named_df).toArrow(), get_max_scores(named_df).toArrow()
    )


def test_measured_table_size_overrides_spark_broadcast_estimate(spark):
    df = spark.range(100).toDF("key")
    lookup_df = spark.range(10).selectExpr("id AS key", "id AS value")
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(df, lookup_df, "key", table_bytes=10**12)
    )
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(df, lookup_df, "key", table_bytes=160)
    )


def test_split_point_selection_does_not_join_or_sort(spark, monkeypatch):
    plans = []

    def collect_spy(df, *args):
        plans.append(get_executed_plan(df))
        return collect_bounded(df, *args)

    monkeypatch.setattr(order_statistics, "collect_bounded", collect_spy)
    random_split(spark.range(50_000).toDF("row_id"))
    assert 2 <= len(plans) <= 3 and not re.search("Join|Sort", "".join(plans))


def test_top_tokens_limit_is_applied_before_shuffle(spark, tiny):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(clusters.cluster_top_tokens(spark, tiny)),
    )


def test_iterative_jobs_leave_nothing_cached(spark, tiny):
    clusters.initial_cluster_centres(spark, tiny)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
