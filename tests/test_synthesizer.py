"""Tests for the GAN synthesizer: feature mapping, learned distributions and stopping conditions."""

from dataclasses import replace

import numpy as np
import pytest
from ripplecast.learning.synthesizer import (
    SYNTHESIZER_SCHEDULE,
    GameRules,
    fit_synthesizer,
)
from ripplecast.operators.shards import Shards
from ripplecast.operators.small_tables import create_small_dataframe
from tests.support import column

NOISE = np.random.default_rng(1).standard_normal((10_000, 100))


def make_features(spark, values):
    return create_small_dataframe(
        spark, enumerate(values.tolist()), "row_id bigint, features array<double>"
    )


def test_gan_reproduces_tails_far_outside_tanh_range(spark):
    rng = np.random.default_rng(0)
    real = np.column_stack(
        [
            rng.lognormal(1, 2, 2_000),
            rng.normal(-40, 5, 2_000),
            rng.normal(0, 0.01, 2_000),
        ]
    )
    train_df = make_features(spark, real[:1_600])
    holdout_df = make_features(spark, real[1_600:])
    gan, _ = fit_synthesizer(
        train_df, 1_600, replace(SYNTHESIZER_SCHEDULE, epochs=12), held_out=holdout_df
    )
    synthetic = gan.feature_maker(NOISE)
    quantile_levels = [0.02, 0.25, 0.5, 0.75, 0.98]
    assert np.quantile(real[:, 0], quantile_levels[-1]) > 100
    for level, quantiles in zip(
        quantile_levels, np.quantile(real, quantile_levels, axis=0)
    ):
        assert (synthetic < quantiles).mean(axis=0) == pytest.approx(
            level, abs=0.15 * (level * (1 - level)) ** 0.5
        )


@pytest.mark.parametrize(
    ("learning_rate", "rules", "learns"),
    [
        (SYNTHESIZER_SCHEDULE.learning_rate, GameRules(), True),
        (SYNTHESIZER_SCHEDULE.learning_rate, GameRules(discriminator_pace=0), False),
        (1e-12, GameRules(), False),
    ],
)
def test_learning_bimodal_distribution_requires_adversarial_training(
    spark, learning_rate, rules, learns
):
    rng = np.random.default_rng(0)
    bimodal_feature = rng.choice([-0.6, 0.6], 1_600) + rng.normal(0, 0.08, 1_600)
    real = np.column_stack([bimodal_feature, rng.normal(0, 0.3, (1_600, 3))])
    schedule = replace(SYNTHESIZER_SCHEDULE, epochs=30, learning_rate=learning_rate)
    synthetic = fit_synthesizer(make_features(spark, real), len(real), schedule, rules)[
        0
    ].feature_maker(NOISE)[:, 0]
    gap_fraction = (np.abs(synthetic) < 0.3).mean()
    assert 0.35 < (synthetic > 0).mean() < 0.65 and (
        gap_fraction < 0.08 if learns else gap_fraction > 0.2
    )


def test_fit_returns_no_model_without_positives(spark):
    assert fit_synthesizer(make_features(spark, np.empty((0, 2))), 0) == (None, [])
