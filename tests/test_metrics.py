"""Tests for log loss, relative cross entropy and average precision."""

import numpy as np
import pytest

from ripplecast.operators.metrics import as_outcomes, evaluate, precision_and_recall
from ripplecast.operators.precision_estimate import estimate_average_precision
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.queries import evaluation, evaluation_sql, features_sql
from ripplecast.queries.tables import Tables
from ripplecast.schema import TARGETS, get_target
from ripplecast.session import configured
from tests.support import reference_average_precision, reference_rce, run_sql

WORKED_EXAMPLE = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.2, 0), (0.1, 1)]


def make_outcomes(spark, **groups):
    rows = [
        (name, float(score), int(label))
        for name, pairs in groups.items()
        for score, label in pairs
    ]
    return as_outcomes(
        create_small_dataframe(spark, rows, "name string, score double, label int")
    )


@pytest.fixture(scope="module")
def score_shapes():
    rng = np.random.default_rng(3)
    probabilities = rng.beta(1, 4, 4_000)
    labels = (rng.random(4_000) < probabilities).astype(int)
    distributions = {
        "spread": probabilities,
        "tied": probabilities.round(1),
        "crowded": 0.3 + probabilities * 1e-9,
        "tie_among_neighbours": np.where(
            rng.random(4_000) < 0.5, 0.3, 0.3 + (probabilities - 0.2) * 1e-4
        ),
        "neighbouring_doubles": np.where(
            probabilities > 0.3, np.nextafter(0.7, 1), 0.7
        ),
        "tiny": probabilities * 1e-30,
        "certain": (probabilities > 0.3) * 1.0,
        "reversed": 1 - probabilities,
    }
    return labels, distributions


def test_metrics_match_worked_example(spark):
    (row,) = evaluate(make_outcomes(spark, only=WORKED_EXAMPLE)).collect()
    actual = (row.positive_rate, row.log_loss, row.rce, row.ap, row.smooth_l1)
    assert actual == pytest.approx(
        (0.5, 0.829083, -19.611351, 0.722222, 0.85), abs=1e-6
    )


def test_tied_scores_share_one_precision_recall_point(spark):
    curve = (
        precision_and_recall(make_outcomes(spark, only=WORKED_EXAMPLE))
        .orderBy("n_selected")
        .collect()
    )
    assert [row[:3] for row in curve] == [
        (0.9, 1, 1),
        (0.8, 3, 2),
        (0.4, 4, 2),
        (0.2, 5, 2),
        (0.1, 6, 3),
    ]
    assert curve[-1].recall_at == 1


def test_metrics_for_single_class_and_constant_score_groups(spark):
    outcomes_df = make_outcomes(
        spark,
        none=[(1, 0)],
        all=[(0, 1)],
        constant=[(0.25, 1), (0.25, 0), (0.25, 0), (0.25, 0)],
    )
    metrics = {row.name: row for row in evaluate(outcomes_df, ["name"]).collect()}
    assert (
        metrics["none"].rce,
        metrics["none"].ap,
        metrics["all"].rce,
        metrics["all"].ap,
    ) == (None, None, None, 1)
    assert metrics["all"].log_loss == pytest.approx(-np.log(1e-15))
    assert (metrics["constant"].rce, metrics["constant"].ap) == pytest.approx(
        (0, 0.25), abs=1e-9
    )


def test_metrics_are_exact_when_groups_span_partitions(spark, score_shapes):
    labels, distributions = score_shapes
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 23,
    }
    with configured(spark, many_partitions_conf):
        rows = evaluate(
            make_outcomes(
                spark, **{name: zip(s, labels) for name, s in distributions.items()}
            ),
            ["name"],
        ).collect()
    assert len(rows) == len(distributions)
    for row in rows:
        assert row.ap == pytest.approx(
            reference_average_precision(labels, distributions[row.name]), rel=1e-12
        )
        assert row.rce == pytest.approx(
            reference_rce(labels, distributions[row.name]), rel=1e-9
        )


def test_approx_ap_is_within_tolerance_across_score_distributions(spark, score_shapes):
    labels, distributions = score_shapes
    outcomes_df = make_outcomes(
        spark,
        empty=[(0.5, 0)],
        **{name: zip(scores, labels) for name, scores in distributions.items()},
    )
    estimates = dict(
        estimate_average_precision(outcomes_df, ["name"])
        .select("name", "approx_ap")
        .collect()
    )
    exact = {
        name: reference_average_precision(labels, scores)
        for name, scores in distributions.items()
    }
    assert estimates == pytest.approx(exact | {"empty": None}, abs=0.005)


def test_approx_ap_is_within_tight_tolerance_for_random_groups(spark):
    rng, groups = np.random.default_rng(5), {}
    for group_id in range(60):
        steps = rng.zipf(1.5, rng.integers(1, 2_000)) % 1_000
        groups[f"group {group_id}"] = (
            0.4 + steps * 10.0 ** -rng.integers(4, 14),
            (steps + group_id) % 3 == 0,
        )
    outcomes_df = make_outcomes(
        spark, **{name: zip(*columns) for name, columns in groups.items()}
    )
    for row in (
        estimate_average_precision(outcomes_df, ["name"], tolerance=0.001)
        .where("n_positives > 0")
        .collect()
    ):
        scores, labels = groups[row.name]
        assert abs(row.approx_ap - reference_average_precision(labels, scores)) <= max(
            0.001, 0.5 / row.n_positives
        )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_approx_ap_is_within_tolerance_for_stored_predictions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(
        zip(*run_sql(data_dir, evaluation_sql.AVERAGE_PRECISION).to_pydict().values())
    )
    estimates = sorted(evaluation.approx_average_precision(spark, data_dir).collect())
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[:4] == expected[:4]
        assert estimate.approx_ap == pytest.approx(
            expected[4], abs=max(0.005, 0.5 / max(estimate.n_positives, 1))
        )


def test_feature_importance_matches_rescoring_with_each_group_zeroed(spark, awkward):
    features_pdf = (
        run_sql(awkward, features_sql.FEATURE_MATRIX_TFIDF)
        .to_pandas()
        .set_index("row_id")
        .iloc[:, -44:]
    )
    log_pdf = (
        run_sql(awkward, "FROM test_log")
        .to_pandas()
        .set_index("row_id")
        .loc[features_pdf.index]
    )
    networks = dict(
        zip(
            TARGETS,
            Tables(spark, awkward).networks(
                *(f"classifier_{t.plain_name}" for t in TARGETS)
            ),
        )
    )
    rows = evaluation.feature_importance(spark, awkward).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 4 * 23
    for row in rows:
        target = get_target(row.target)
        group_columns = features_pdf.filter(
            regex=rf"^{row.feature_group}(_\d+)?$"
        ).columns
        labels = log_pdf[target.timestamp].notna().to_numpy(int)
        baseline_scores = networks[target](features_pdf.to_numpy(float))[:, 0]
        ablated_scores = networks[target](
            features_pdf.assign(**dict.fromkeys(group_columns, 0)).to_numpy(float)
        )[:, 0]
        metrics = reference_rce(labels, ablated_scores), reference_average_precision(
            labels, ablated_scores.round(9)
        )
        assert len(group_columns) and row.n_rows == len(log_pdf)
        assert (row.mean_score_change, row.rce, row.ap) == pytest.approx(
            (np.abs(ablated_scores - baseline_scores).mean(), *metrics)
        )
