"""Tests for training and resuming the word vectors, text encoder, autoencoder, clusters and synthesizer."""

from dataclasses import replace

import numpy as np
import pytest
from ripplecast.learning.epochs import TrainingSchedule
from ripplecast.learning.glove import GloveSettings, fit_word_vectors, grid_cell
from ripplecast.operators.lookup import MAX_BROADCAST_BYTES_KEY
from ripplecast.operators.shards import Shards
from ripplecast.plans.model_folder import ModelFolder
from ripplecast.plans.pretraining import train_text_encoder
from ripplecast.plans.stored_counts import CooccurrenceStore
from ripplecast.queries import clusters_sql
from tests.support import column, make_log, make_vectors, run_sql, make_text_log


def load_scaled_inputs(data_dir):
    return (
        run_sql(data_dir, clusters_sql.SCALED_MEAN_VECTORS)
        .to_pandas()
        .set_index("row_id")
        .drop(columns="n_known")
    )


@pytest.mark.parametrize(
    "texts", [("a b c a", "lonely", None), ("a", "b", "c c", "lonely")]
)
def test_word_vectors_include_unpaired_tokens_and_are_deterministic_per_seed(
    spark, texts
):
    def fit_vectors(seed, partitions):
        settings = GloveSettings(dimensions=3, epochs=2, seed=seed)
        vectors = fit_word_vectors(
            make_text_log(spark, *texts).repartition(partitions), settings
        )
        return np.array(column(vectors.table, "vector", "token"))

    baseline = fit_vectors(seed=1, partitions=1)
    assert baseline.shape == (4, 3) and np.isfinite(baseline).all()
    np.testing.assert_array_equal(fit_vectors(seed=1, partitions=3), baseline)
    assert not np.allclose(fit_vectors(seed=2, partitions=1), baseline)


def test_vectors_from_incremental_counts_match_fit_on_combined_batches(spark):
    first_batch = ("a b c a", "lonely")
    second_batch = ("c b d", "a b")
    models = ModelFolder.at(spark)
    store = CooccurrenceStore(models.root.child("counts"))
    settings = GloveSettings(dimensions=3, epochs=2)
    for texts in (first_batch, second_batch, first_batch):
        store.add(make_text_log(spark, *texts), delivery=texts[0])
    fitted = store.train_word_vectors(models, settings), fit_word_vectors(
        make_text_log(spark, *first_batch, *second_batch), settings
    )
    np.testing.assert_allclose(
        *(column(vectors.table, "vector", "token") for vectors in fitted), atol=1e-6
    )
    with pytest.raises(ValueError, match="window 10"):
        store.train_word_vectors(models, replace(settings, window=2))


def test_grid_partitioning_bounds_hot_token_replication_and_balances_shards(spark):
    hot_pairs_df = spark.range(20_000).selectExpr(
        "'the' AS token_a", "string(id) AS token_b"
    )
    other_pairs_df = spark.range(400_000).selectExpr(
        "string(id % 20000)", "string(pmod(hash(id), 20000))"
    )
    cell, n_cells = grid_cell(1_000, seed=1)
    pairs_df = hot_pairs_df.union(other_pairs_df).withColumn("cell", cell)
    replicas_df = (
        pairs_df.selectExpr("cell", "explode(array(token_a, token_b)) AS token")
        .distinct()
        .groupBy("token")
        .count()
    )
    cell_sizes = [size for _, size in pairs_df.groupBy("cell").count().collect()]
    assert replicas_df.selectExpr("max(count)").first()[0] <= 2 * n_cells**0.5
    assert 1_000 <= len(cell_sizes) == n_cells < 1_050 and max(
        cell_sizes
    ) < 2.5 * np.mean(cell_sizes)


@pytest.mark.usefixtures("either_lookup")
@pytest.mark.parametrize("target", ["like", "retweet_c"])
def test_text_encoder_learns_predictive_token(spark, tmp_path, target):
    positive_row = {"text_tokens": "yes " * 12, "like_ts": 1, "quote_ts": 1}
    negative_row = {"text_tokens": "no " * 12}
    log_df = make_log(
        spark, *[positive_row] * 20, *[negative_row] * 180, {"text_tokens": None}
    )
    vectors = make_vectors(spark, yes=[1, 0] * 4, no=[0, 1] * 4)
    models = ModelFolder.at(spark, str(tmp_path))
    encoder = train_text_encoder(
        log_df,
        vectors,
        models,
        target,
        train_ratio=1,
        schedule=TrainingSchedule(3, 16, 0.05),
    )
    probabilities = column(encoder.with_probability(log_df), "probability")
    assert probabilities[0] > 0.5 > probabilities[20]
