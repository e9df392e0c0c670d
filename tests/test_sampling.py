"""Tests for train/validation splits, class balancing, word dropout and synthetic data generation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripplecast.functions.draws import random_normal_vector
from ripplecast.learning.synthesizer import measure_losses, synthesize, synthetic_count
from ripplecast.operators import sampling as operators
from ripplecast.operators.sampling import ClassBalancer, random_split, split_by_class
from ripplecast.queries import features_sql, sampling, text_sql
from ripplecast.queries.tables import Tables
from ripplecast.session import configured
from tests.support import column, run_sql


def ids(spark, n, step=1):
    return spark.range(0, n * step, step).toDF("row_id")


@pytest.mark.parametrize(
    ("n", "ratio", "n_train"),
    [(0, 0.8, 0), (1, 0.8, 0), (100, 0.29, 29), (7, 1, 7), (60_001, 0.8, 48_000)],
)
def test_random_split_has_exact_sizes(spark, n, ratio, n_train):
    split = random_split(ids(spark, n), ratio)
    assert (split.n_train, split.n_validation) == (n_train, n - n_train)
    assert ids(spark, n).where(split.is_train).count() == n_train
    assert ids(spark, n).where(~split.is_train).count() == n - n_train


@pytest.mark.parametrize("ratio", [0, -0.5, 1.01])
def test_random_split_rejects_out_of_range_ratio(spark, ratio):
    with pytest.raises(ValueError, match="training ratio"):
        random_split(ids(spark, 5), ratio)


def test_random_split_is_seeded_uniform_and_independent_of_partitioning(spark):
    def get_train_ids(df, seed):
        return column(df.where(random_split(df, seed=seed).is_train), "row_id")

    df = ids(spark, 10_000, step=2**33)
    train_ids = get_train_ids(df, 42)
    assert (
        train_ids
        == get_train_ids(df.orderBy(F.desc("row_id")).repartition(5), 42)
        != get_train_ids(df, 43)
    )
    decile_counts = np.bincount(np.array(train_ids) // (1_000 * 2**33))
    assert np.abs(decile_counts - 800).max() < 5 * math.sqrt(1_000 * 0.8 * 0.2)


def test_stratified_split_rounds_small_classes_to_nearest_count(spark):
    classes = F.expr("int(floor(sqrt(2 * row_id + 1) + 0.5))")
    split = split_by_class(ids(spark, 10), classes)
    assert (split.class_rows, split.class_train_rows) == (
        {1: 1, 2: 2, 3: 3, 4: 4},
        {1: 1, 2: 2, 3: 2, 4: 3},
    )


def test_split_queries_report_correct_sizes(spark, awkward):
    unstratified = sampling.train_validation_split(spark, awkward).toPandas()
    assert unstratified["row_id"].is_unique
    assert (
        set(unstratified["n_train"])
        == {len(unstratified) * 4 // 5}
        == {(unstratified["split_name"] == "train").sum()}
    )
    assert set(unstratified["n_validation"]) == {
        (unstratified["split_name"] == "validation").sum()
    }
    for _, rows in (
        sampling.stratified_split(spark, awkward).toPandas().groupby("engagement_class")
    ):
        assert set(rows["class_rows"]) == {len(rows)}
        assert (
            set(rows["class_train_rows"])
            == {(8 * len(rows) + 5) // 10}
            == {(rows["split_name"] == "train").sum()}
        )


def test_balancing_equalizes_classes_and_writes_every_copy(spark, awkward, tmp_path):
    output_path = str(tmp_path / "balanced")
    copy_counts = (
        sampling.balance_classes(spark, awkward, output_path)
        .toPandas()
        .set_index("row_id")
    )
    n = len(copy_counts)
    for _, rows in copy_counts.groupby("label"):
        np.testing.assert_allclose(rows["expected_copies"], n / (2 * len(rows)))
        assert abs(rows["copies"].sum() - n / 2) < 3 * math.sqrt(n)
    written_rows = spark.read.parquet(output_path).select("row_id", "copy").collect()
    assert sorted(written_rows) == sorted(
        (row_id, copy)
        for row_id, n in copy_counts["copies"].items()
        for copy in range(n)
    )


def test_resampling_leaves_single_class_unchanged(spark):
    df = ids(spark, 50).withColumn("label", F.lit(0))
    assert column(ClassBalancer.fit(df).resample(df), "row_id") == list(range(50))


def test_oversampling_spreads_single_positive_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(operators, "COPIES_PER_CHUNK", 64)
    df = ids(spark, 10_000).withColumn("label", F.expr("int(row_id = 7)"))
    resampled_df = (
        ClassBalancer.fit(df).resample(df).withColumn("task", F.spark_partition_id())
    )
    copies = resampled_df.where("label = 1").toPandas()
    assert sorted(copies["copy"]) == list(range(5_000))
    assert copies.groupby("task").size().max() < 1_500


@pytest.mark.usefixtures("either_lookup")
def test_word_dropout_averages_exactly_the_kept_positions(spark, awkward):
    vectors_sql = f"SELECT row_id, list(vector ORDER BY place) FROM {text_sql.known_tokens_sql('train_log')} GROUP BY row_id"
    vectors = dict(zip(*run_sql(awkward, vectors_sql).to_pydict().values()))
    rows = sampling.word_dropout_vectors(spark, awkward).collect()
    for row in rows:
        assert row.n_known == len(
            vectors.get(row.row_id, [])
        ) and row.kept_positions == sorted(set(row.kept_positions))
        kept_vectors = [
            vectors[row.row_id][position] for position in row.kept_positions
        ] or [np.zeros(20)]
        np.testing.assert_allclose(row[3:], np.mean(kept_vectors, axis=0), atol=1e-12)
    n_known = sum(row.n_known for row in rows)
    n_kept = sum(len(row.kept_positions) for row in rows)
    assert abs(n_kept - 0.3 * n_known) < 5 * math.sqrt(n_known * 0.3 * 0.7)
    assert len({tuple(row.kept_positions) for row in rows}) > 0.8 * len(rows)


def test_noise_is_standard_normal_and_uncorrelated(spark):
    noise = np.array(
        column(
            ids(spark, 4_000).withColumn("z", random_normal_vector(10, 42, "row_id")),
            "z",
        )
    )
    assert np.abs(noise.mean(axis=0)).max() < 0.08
    assert np.abs(np.cov(noise.T) - np.eye(10)).max() < 0.1
    assert (noise**4).mean() == pytest.approx(3, abs=0.25)


def test_synthetic_rows_match_generator_distribution_regardless_of_batching(
    spark, tiny
):
    network = Tables(spark, tiny).network("synthesizer")
    synthetic = np.array(
        column(synthesize(spark, network, 7_000), "features", "synthetic_id")
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        small_sample = column(
            synthesize(spark, network, 50), "features", "synthetic_id"
        )
    np.testing.assert_allclose(small_sample, synthetic[:50], atol=1e-12)
    expected = network(np.random.default_rng(0).standard_normal((50_000, 100)))
    assert len(np.unique(synthetic, axis=0)) == 7_000 and np.abs(synthetic).max() <= 1
    assert (
        np.abs(synthetic.mean(axis=0) - expected.mean(axis=0))
        < 5 * expected.std(axis=0) / math.sqrt(7_000)
    ).all()
    np.testing.assert_allclose(synthetic.std(axis=0), expected.std(axis=0), rtol=0.1)


def test_synthetic_count_is_exact():
    assert [synthetic_count(100, 0.29), synthetic_count(1), synthetic_count(9, 0)] == [
        29,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="negative"):
        synthetic_count(9, -1)


def test_augmentation_adds_positives_and_preserves_real_rows(spark, awkward):
    rows = (
        sampling.augment_training_rows(spark, awkward)
        .toPandas()
        .set_index(["origin", "row_id"])
        .sort_index()
    )
    for origin in ("train", "test"):
        expected = run_sql(
            awkward,
            f"FROM {features_sql.tfidf_matrix_sql(f'{origin}_log')} ORDER BY row_id",
        ).to_pandas()
        np.testing.assert_allclose(
            np.stack(rows.loc[origin, "features"]),
            expected.iloc[:, 1:],
            rtol=1e-9,
            atol=1e-12,
        )
    assert list(rows.loc["synthetic"].index) == list(
        range(rows.loc["train", "label"].sum() // 2)
    )
    assert set(rows.loc["synthetic", "label"]) == {1}


def test_adversarial_losses(spark, awkward):
    synthesizer, discriminator = Tables(spark, awkward).networks(
        "synthesizer", "discriminator"
    )
    real_scores = features_sql.classifier_scores_sql(
        f"({features_sql.POSITIVE_FEATURE_ROWS})", "discriminator"
    )
    real_scores = run_sql(awkward, f"FROM {real_scores}")["score"].to_numpy()
    synthetic_scores = discriminator(
        synthesizer(np.random.default_rng(0).standard_normal((20_000, 100)))
    )

    (losses,) = sampling.adversarial_losses(spark, awkward).collect()
    assert losses[:3] == pytest.approx(
        (len(real_scores), real_scores.mean(), -np.log(real_scores).mean())
    )
    for actual, values in zip(
        losses[3:6],
        (synthetic_scores, -np.log(1 - synthetic_scores), -np.log(synthetic_scores)),
    ):
        assert abs(actual - values.mean()) < 5 * values.std() / math.sqrt(
            len(real_scores)
        )
    assert losses.discriminator_loss == losses.real_loss + losses.synthetic_loss

    empty_df = synthesize(spark, synthesizer, 0)
    assert measure_losses(empty_df, empty_df, discriminator).collect() == [
        (0, *[None] * 6)
    ]


def test_fidelity_reports_real_and_synthetic_feature_statistics(spark, awkward):
    real = (
        run_sql(awkward, features_sql.POSITIVE_FEATURE_ROWS)
        .to_pandas()
        .drop(columns="row_id")
    )
    synthetic = np.array(
        column(
            sampling.synthesize_positives(spark, awkward), "features", "synthetic_id"
        )
    )
    report = (
        sampling.synthetic_feature_fidelity(spark, awkward)
        .toPandas()
        .sort_values("feature_index")
    )
    expected = [
        real.mean(),
        real.std(ddof=0),
        (real.abs() > 1).mean(),
        synthetic.mean(axis=0),
        synthetic.std(axis=0),
    ]
    assert list(report["feature"]) == list(real.columns)
    np.testing.assert_allclose(report.iloc[:, 2:].T, expected, atol=1e-9)
