"""Engagement rates and evaluation metrics for stored predictions and networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators.bands import fit_quantile_bands
from ripplecast.operators.importance import feature_groups, evaluate_feature_ablation
from ripplecast.operators.metrics import (
    as_outcomes,
    calibration_curve,
    evaluate,
    precision_and_recall,
    sum_losses,
    with_loss_metrics,
)
from ripplecast.operators.networks import Network, predict_probabilities
from ripplecast.operators.precision_estimate import estimate_average_precision
from ripplecast.operators.rates import compute_rate_breakdowns
from ripplecast.operators.stored_predictions import (
    MODEL_AND_TARGET,
    get_max_scores_by_pair,
    check_coverage,
    join_scores_as_outcomes,
)
from ripplecast.plans.recalibration import Recalibration
from ripplecast.queries.features import fit_features
from ripplecast.queries.tables import Tables
from ripplecast.schema import TARGETS
from ripplecast.session import run_concurrently, new_scratch_path
from ripplecast.sources.versions import VersionedFolder

COUNT_COLUMNS = ("n_rows", "n_positives")
POPULARITY_BANDS = 5
# Network scores equal to this many decimal places count as ties, so floating-point noise does not affect ranking.
TIE_DECIMALS = 9


def _load_past_outcomes(
    tables: Tables, *group_cols: str, log: DataFrame | None = None
) -> DataFrame:
    log = tables.read("train_log") if log is None else log
    return join_scores_as_outcomes(
        log, get_max_scores_by_pair(tables.read("past_predictions")), group_cols
    )


def _metrics_by(
    tables: Tables, column: str, *metrics: str, log: DataFrame | None = None
) -> DataFrame:
    group_cols = [*MODEL_AND_TARGET, column]
    return evaluate(_load_past_outcomes(tables, column, log=log), group_cols).select(
        *group_cols, *COUNT_COLUMNS, *metrics
    )


def _evaluate_networks(
    df: DataFrame, input_col: str, networks: Sequence[Network]
) -> DataFrame:
    """Score ``df`` with one network per target and return the metrics for each target."""
    target_structs = ", ".join(
        f"struct('{target.name}' AS target, scores[{i}] AS score, int({target.timestamp} IS NOT NULL) AS label)"
        for i, target in enumerate(TARGETS)
    )
    scored_df = df.withColumn(
        "scores", predict_probabilities(networks, input_col)
    ).selectExpr(f"inline(array({target_structs}))")
    return evaluate(as_outcomes(scored_df), ["target"], TIE_DECIMALS)


def engagement_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positive rate of each engagement type, overall and by tweet type, language and author."""
    return compute_rate_breakdowns(
        Tables(spark, folder).read("train_log"),
        ["tweet_type", "language_id", "author_id"],
    )


def prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check each model's stored predictions for invalid, conflicting, unknown and missing entries."""
    tables = Tables(spark, folder)
    return check_coverage(tables.read("train_log"), tables.read("past_predictions"))


def relative_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log loss of the stored predictions and their RCE (improvement over always predicting the positive rate)."""
    metrics = with_loss_metrics(
        sum_losses(_load_past_outcomes(Tables(spark, folder)), MODEL_AND_TARGET)
    )
    return metrics.select(
        *MODEL_AND_TARGET, *COUNT_COLUMNS, "positive_rate", "log_loss", "rce"
    )


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact average precision of the stored predictions."""
    return evaluate(
        _load_past_outcomes(Tables(spark, folder)), MODEL_AND_TARGET
    ).select(*MODEL_AND_TARGET, *COUNT_COLUMNS, "ap")


def approx_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate average precision to within 0.005, using a score histogram to avoid a sort."""
    return estimate_average_precision(
        _load_past_outcomes(Tables(spark, folder)), MODEL_AND_TARGET
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision and recall at every distinct score, for choosing a threshold."""
    return precision_and_recall(
        _load_past_outcomes(Tables(spark, folder)), MODEL_AND_TARGET
    )


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed rates in ten score bins to show where oversampling inflated the scores."""
    return calibration_curve(
        _load_past_outcomes(Tables(spark, folder)), MODEL_AND_TARGET
    )


def recalibrate_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration of each model's scores on its earlier rows and evaluate it on the later ones.

    The maps and calibrated predictions are written to ``output``, which defaults to the shared scratch folder.
    """
    tables = Tables(spark, folder)
    output_folder = VersionedFolder(
        spark, output or new_scratch_path(spark, "recalibration")
    )
    return Recalibration(output_folder).run(
        tables.read("train_log"), tables.read("past_predictions")
    )


def metrics_by_author_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return RCE and average precision by follower count quintile, to check for bias against less popular authors."""
    tables = Tables(spark, folder)
    log = tables.read("train_log")
    binned_df = log.withColumn(
        "band", fit_quantile_bands(log, "author_followers", POPULARITY_BANDS)
    )
    return _metrics_by(tables, "band", "rce", "ap", log=binned_df)


def metrics_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return RCE and average precision for each tweet language."""
    return _metrics_by(Tables(spark, folder), "language_id", "rce", "ap")


def metrics_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Return RCE and average precision for each author, with the mean score to show over- or underestimation."""
    return _metrics_by(Tables(spark, folder), "author_id", "mean_score", "rce", "ap")


def evaluate_stored_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test log with the four stored classifiers and evaluate each against its labels."""
    tables = Tables(spark, folder)
    features, classifiers = run_concurrently(
        spark,
        lambda: fit_features(tables),
        lambda: tables.networks(*(f"classifier_{t.plain_name}" for t in TARGETS)),
    )
    metrics = _evaluate_networks(
        features.transform(tables.spread("test_log")), "features", classifiers
    )
    return metrics.select(
        "target", *COUNT_COLUMNS, "smooth_l1", "log_loss", "rce", "ap"
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Run feature ablation for the stored classifiers on the test log, masking the text or one other feature as missing."""
    tables = Tables(spark, folder)
    features, classifiers = run_concurrently(
        spark,
        lambda: fit_features(tables),
        lambda: tables.networks(*(f"classifier_{t.plain_name}" for t in TARGETS)),
    )
    test_df = features.transform(tables.spread("test_log"))
    classifiers_by_target = {t.name: c for t, c in zip(TARGETS, classifiers)}
    metrics = evaluate_feature_ablation(
        test_df, classifiers_by_target, feature_groups(features.names), TIE_DECIMALS
    )
    return metrics.select(
        "target",
        "feature_group",
        "n_rows",
        "mean_score_change",
        "log_loss",
        "rce",
        "ap",
    )


def evaluate_text_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each stored text encoder against its target on the test log, using only text features."""
    tables = Tables(spark, folder)
    mean_vectors, encoders = run_concurrently(
        spark,
        lambda: tables.word_vectors.with_mean(tables.spread("test_log")),
        lambda: tables.networks(*(f"text_encoder_{t.plain_name}" for t in TARGETS)),
    )
    return _evaluate_networks(mean_vectors, "text_vector", encoders).select(
        "target", *COUNT_COLUMNS, "log_loss", "rce", "ap"
    )
