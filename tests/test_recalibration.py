"""Tests for isotonic calibration, against a pool-adjacent-violators reference, and for the recalibration job."""

import numpy as np
import pytest

from ripplecast.operators.isotonic import IsotonicMaps
from ripplecast.operators.metrics import as_outcomes
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.operators.stored_predictions import get_max_scores
from ripplecast.plans.recalibration import CORRECTED_TABLE, Recalibration
from ripplecast.queries.tables import SCHEMAS
from ripplecast.session import configured
from ripplecast.sources.versions import VersionedFolder
from tests.support import assert_same_rows, column, make_log


def reference_calibration_map(scores, labels):
    knots, blocks = np.unique(scores), []
    for knot in knots:
        blocks.append(
            np.array([labels[scores == knot].sum(), (scores == knot).sum(), 1])
        )
        while (
            len(blocks) > 1
            and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]
        ):
            blocks.append(blocks.pop() + blocks.pop())
    n_positives, n_rows, n_knots = np.transpose(blocks)
    values = (
        (n_positives / n_rows)
        .repeat(n_knots)
        .clip(0.5 / len(scores), 1 - 0.5 / len(scores))
    )
    return lambda raw_scores: np.interp(raw_scores, knots, values)


@pytest.mark.usefixtures("either_lookup")
def test_distributed_isotonic_fit_matches_reference(spark):
    rng = np.random.default_rng(0)
    scores = np.concatenate([rng.random(3_000).round(3) ** 4, np.full(1_500, 0.9)])
    labels = {
        "rising": rng.random(len(scores)) < scores % 0.7,
        None: scores < 0.1,
        "all": scores >= 0,
    }
    rows = [
        (name, score, int(label))
        for name in labels
        for score, label in zip(scores, labels[name])
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        outcomes = as_outcomes(
            create_small_dataframe(spark, rows, "name string, score double, label int")
        )
        maps = IsotonicMaps.fit(outcomes, ["name"], blocks_per_task=10)

    test_scores = np.concatenate([scores[:200], rng.random(200), [0, 1e-300, 1]])
    test_rows = [(name, score) for name in labels for score in test_scores] + [
        ("other", 0.3),
        ("all", 1.5),
        ("all", -1.0),
    ]
    expected = [
        *np.concatenate(
            [reference_calibration_map(scores, y)(test_scores) for y in labels.values()]
        ),
        0.3,
        1.5,
        -1,
    ]
    test_df = create_small_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(test_rows)],
        "row_id int, name string, score double",
    )
    np.testing.assert_allclose(
        column(maps.transform(test_df), "calibrated"), expected, rtol=1e-12
    )


def test_recalibrates_inflated_scores_without_label_leakage_including_unlabeled_pairs(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    rates = rng.random(2_000) * 0.4
    rows = [
        (str(n), "U2", "inflated", None, 7.0, None, rate**0.3)
        for n, rate in enumerate([*rates, 0.2])
    ]
    predictions = create_small_dataframe(
        spark, [*rows, ("0", "U2", "invalid", *[-1.0] * 4)], SCHEMAS["past_predictions"]
    )

    def run_recalibration(likes):
        log = make_log(
            spark,
            *(
                {"tweet_id": str(n), "tweet_ts": n, "like_ts": like or None}
                for n, like in likes
            ),
        )
        job = Recalibration(VersionedFolder(spark, str(tmp_path)))
        return job.run(log, predictions).toPandas().sort_values("row_id")

    likes = [(n, int(rng.random() < rate)) for n, rate in enumerate(rates)]
    result = run_recalibration(likes)
    flipped_holdout_result = run_recalibration(
        (n, like ^ (n >= 1_000)) for n, like in likes
    )
    assert list(result["split_name"]) == ["fit"] * 1_000 + ["holdout"] * 1_000
    assert result["rce_before"].max() < -30 and result["rce_after"].min() > 4
    assert list(result["calibrated"]) == list(flipped_holdout_result["calibrated"])

    reloaded_job = Recalibration(VersionedFolder(spark, str(tmp_path)))
    corrected_df = (
        reloaded_job.folder.child(CORRECTED_TABLE).require().read(CORRECTED_TABLE)
    )
    assert corrected_df.where(
        "tweet_id = '2000'"
    ).first().prediction_fav == pytest.approx(0.2, abs=0.08)
    valid_df = get_max_scores(predictions.where("model_name = 'inflated'"))
    assert_same_rows(corrected_df.toArrow(), reloaded_job.correct(valid_df).toArrow())


def test_scores_are_unchanged_without_timestamped_rows(spark, tmp_path):
    predictions = create_small_dataframe(
        spark,
        [("T1", "U2", "model", 0.25, None, None, None)],
        SCHEMAS["past_predictions"],
    )
    result = Recalibration(VersionedFolder(spark, str(tmp_path))).run(
        make_log(spark, {"tweet_ts": None}), predictions
    )
    assert result.collect() == [
        ("model", "reply", 0, "holdout", 0, 0.25, 0.25, None, None)
    ]
