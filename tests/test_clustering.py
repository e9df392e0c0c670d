"""Tests for soft cluster assignments, cluster-to-class matching and k-means."""

import numpy as np
import pytest
from hypothesis import settings
from pyspark.sql import functions as F
from ripplecast.operators.clustering import Centres
from ripplecast.operators.shards import Shards
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.queries import clusters, clusters_sql
from ripplecast.queries.tables import Tables
from tests.support import column, run_sql, make_text_log


def make_codes(spark, *codes):
    return create_small_dataframe(
        spark,
        enumerate(np.array(codes, float).tolist()),
        "row_id int, code array<double>",
    )


def make_code_shards(spark, *codes):
    return Shards(
        make_codes(spark, *codes).repartition(2).selectExpr("code", "1L AS weight"), 2
    )


def load_codes(data_dir):
    return (
        run_sql(data_dir, clusters_sql.AUTOENCODER_CODES)
        .to_pandas()
        .iloc[:, 1:-1]
        .to_numpy()
    )


def find_nearest_centres(codes, centres):
    squared_distances = ((codes[:, None] - centres) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def update_centres(codes, centres):
    assignments, _ = find_nearest_centres(codes, centres)
    return np.array(
        [
            codes[assignments == j].mean(axis=0) if j in assignments else centre
            for j, centre in enumerate(centres)
        ]
    )


def test_soft_assignments_and_targets_match_worked_example(spark):
    centres = Centres([0, 1], np.array([[0.0, 0], [3, 0]]))
    assigned_df = centres.with_targets(
        centres.assign(make_codes(spark, (0, 0), (1, 0), (3, 0)), F.col("code"))
    )
    assert [q for q, _ in column(assigned_df, "q")] == pytest.approx(
        [0.909091, 0.714286, 0.090909], abs=1e-6
    )
    assert [p for p, _ in column(assigned_df, "p")] == pytest.approx(
        [0.986842, 0.824176, 0.007444], abs=1e-6
    )
    assert column(assigned_df, "cluster_id") == [0, 0, 1]
    assert np.mean(column(assigned_df, "divergence")) == pytest.approx(
        0.052228, abs=1e-6
    )


def test_assign_breaks_ties_by_lowest_id_and_uses_alpha_in_kernel(spark):
    centres = Centres([5, 8, 9], np.array([[4.0], [0], [2]]), alpha=3)
    (row,) = centres.assign(make_codes(spark, (1,)), F.col("code")).collect()
    similarities = (1 + np.array([9, 1, 1]) / 3) ** -2
    assert (row.cluster_id, row.q) == (
        8,
        pytest.approx(similarities / similarities.sum()),
    )


def test_cluster_accuracy_uses_optimal_matching(spark, awkward):
    cells = run_sql(awkward, clusters_sql.CLUSTER_CLASS_CONTINGENCY).to_pylist()
    counts = {
        (cell["cluster_id"], cell["engagement_class"]): cell["n_rows"] for cell in cells
    }
    rows = clusters.cluster_accuracy(spark, awkward).collect()

    best_by_used_classes = {frozenset(): 0}
    for row in rows:
        for used, total in list(best_by_used_classes.items()):
            for unused_class in {
                class_id
                for cluster_id, class_id in counts
                if cluster_id == row.cluster_id
            } - used:
                new_total = total + counts[row.cluster_id, unused_class]
                best_by_used_classes[used | {unused_class}] = max(
                    best_by_used_classes.get(used | {unused_class}, 0), new_total
                )

    assert sorted(row.matched_class for row in rows) == list(range(16))
    assert all(
        row.n_matched == counts.get((row.cluster_id, row.matched_class), 0)
        for row in rows
    )
    assert sum(row.n_matched for row in rows) == max(best_by_used_classes.values())
    assert {row.accuracy for row in rows} == {
        max(best_by_used_classes.values()) / sum(row.n_rows for row in rows)
    }


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_refinement_matches_reference_lloyd_iteration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    codes = load_codes(data_dir)
    centres = Tables(spark, data_dir).centres.points
    centre_shift = 1
    n_iterations = 0
    while centre_shift > 1e-4:
        previous_centres = centres
        centres = update_centres(codes, centres)
        n_iterations = n_iterations + 1
        centre_shift = ((centres - previous_centres) ** 2).sum()
    assignments, costs = find_nearest_centres(codes, centres)

    refined_pdf = (
        clusters.refine_cluster_centres(spark, data_dir)
        .toPandas()
        .sort_values("cluster_id")
    )
    np.testing.assert_allclose(refined_pdf.iloc[:, 1:17], centres, atol=1e-9)
    np.testing.assert_allclose(
        refined_pdf["cost"], np.bincount(assignments, costs, 16), atol=1e-7
    )
    assert list(refined_pdf["n_rows"]) == list(np.bincount(assignments, minlength=16))
    assert set(refined_pdf.iloc[:, -1]) == {n_iterations}


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_initial_centres_converge_with_cost_comparable_to_refined_centres(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    codes = load_codes(data_dir)
    centres_pdf = clusters.initial_cluster_centres(spark, data_dir).toPandas()
    centres = np.stack(centres_pdf.sort_values("cluster_id")["centre"])
    assignments, costs = find_nearest_centres(codes, centres)
    assert list(centres_pdf["n_rows"]) == list(np.bincount(assignments, minlength=16))
    assert centres_pdf["cost"].sum() == pytest.approx(costs.sum())
    assert (
        find_nearest_centres(codes, update_centres(codes, centres))[1].sum()
        >= 0.99 * costs.sum()
    )
    assert (
        costs.sum()
        <= 1.1
        * clusters.refine_cluster_centres(spark, data_dir).toPandas()["cost"].sum()
    )


def test_returns_all_centres_when_many_texts_share_few_codes(spark, tiny, tmp_path):
    for name in ("word_vectors", "network_weights", "cluster_centres"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny}/{name}.parquet")
    texts = list(
        dict.fromkeys(
            filter(None, column(Tables(spark, tiny).read("train_log"), "text_tokens"))
        )
    )[:40]
    log_df = make_text_log(spark, *(f"{texts[i % 40]}\tzz{i}" for i in range(12_000)))
    log_df.write.parquet(str(tmp_path / "train_log.parquet"))
    centres_pdf = clusters.initial_cluster_centres(spark, str(tmp_path)).toPandas()
    assert (len(centres_pdf), centres_pdf["n_rows"].sum()) == (16, 12_000)
    assert (
        centres_pdf["cost"].sum()
        <= 1.1
        * clusters.refine_cluster_centres(spark, str(tmp_path)).toPandas()["cost"].sum()
    )
