"""Compare each deterministic query with an independent reference implementation in DuckDB SQL."""

import pytest

from ripplecast.operators import lookup
from ripplecast.queries import (
    clusters,
    clusters_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    prediction,
    prediction_sql,
    sampling,
    sampling_sql,
    text,
    text_sql,
)
from ripplecast.session import configured
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    deliveries.validate_log_lines: deliveries_sql.BAD_LOG_LINES,
    deliveries.find_missing_log_files: deliveries_sql.LOG_FILE_STATUS,
    features.engagement_labels: features_sql.ENGAGEMENT_LABELS,
    features.content_features: features_sql.CONTENT_FEATURES,
    features.account_features: features_sql.ACCOUNT_FEATURES,
    features.tweet_type_one_hot: features_sql.TWEET_TYPE_ONE_HOT,
    features.robust_scaler_statistics: features_sql.ROBUST_SCALER_STATISTICS,
    features.scaler_shift: features_sql.SCALER_SHIFT,
    features.feature_matrix_tfidf: features_sql.FEATURE_MATRIX_TFIDF,
    features.feature_matrix_text_encoder: features_sql.FEATURE_MATRIX_TEXT_ENCODER,
    features.positive_feature_rows: features_sql.POSITIVE_FEATURE_ROWS,
    text.token_vocabulary: text_sql.TOKEN_VOCABULARY,
    text.token_frequencies: text_sql.TOKEN_FREQUENCIES,
    text.vocabulary_coverage: text_sql.VOCABULARY_COVERAGE,
    text.padded_token_ids: text_sql.PADDED_TOKEN_IDS,
    text.token_cooccurrence: text_sql.TOKEN_COOCCURRENCE,
    text.merge_cooccurrence_counts: text_sql.MERGED_COOCCURRENCE_COUNTS,
    text.merge_weekly_cooccurrences: text_sql.WEEKLY_COOCCURRENCE_COUNTS,
    text.word_vector_loss: text_sql.WORD_VECTOR_LOSS,
    text.tfidf_term_weights: text_sql.TFIDF_TERM_WEIGHTS,
    text.tfidf_sentence_vectors: text_sql.TFIDF_SENTENCE_VECTORS,
    text.sif_weighted_means: text_sql.SIF_WEIGHTED_MEANS,
    text.text_encoder_vectors: text_sql.TEXT_ENCODER_VECTORS,
    sampling.class_weights: sampling_sql.CLASS_WEIGHTS,
    sampling.mapped_positive_rows: sampling_sql.MAPPED_POSITIVE_ROWS,
    clusters.scaled_mean_vectors: clusters_sql.SCALED_MEAN_VECTORS,
    clusters.autoencoder_codes: clusters_sql.AUTOENCODER_CODES,
    clusters.soft_cluster_assignments: clusters_sql.SOFT_CLUSTER_ASSIGNMENTS,
    clusters.sharpened_cluster_targets: clusters_sql.SHARPENED_CLUSTER_TARGETS,
    clusters.assign_clusters: clusters_sql.CLUSTER_ASSIGNMENTS,
    clusters.cluster_class_contingency: clusters_sql.CLUSTER_CLASS_CONTINGENCY,
    clusters.cluster_model_losses: clusters_sql.CLUSTER_MODEL_LOSSES,
    clusters.cluster_top_tokens: clusters_sql.CLUSTER_TOP_TOKENS,
    evaluation.engagement_rates: evaluation_sql.ENGAGEMENT_RATES,
    evaluation.prediction_coverage: evaluation_sql.PREDICTION_COVERAGE,
    evaluation.relative_cross_entropy: evaluation_sql.RELATIVE_CROSS_ENTROPY,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.prediction_calibration: evaluation_sql.PREDICTION_CALIBRATION,
    evaluation.recalibrate_predictions: evaluation_sql.RECALIBRATED_PREDICTIONS,
    evaluation.metrics_by_author_popularity: evaluation_sql.METRICS_BY_AUTHOR_POPULARITY,
    evaluation.metrics_by_language: evaluation_sql.METRICS_BY_LANGUAGE,
    evaluation.metrics_by_author: evaluation_sql.METRICS_BY_AUTHOR,
    evaluation.evaluate_stored_classifiers: evaluation_sql.STORED_CLASSIFIER_METRICS,
    evaluation.evaluate_text_encoders: evaluation_sql.TEXT_ENCODER_METRICS,
    prediction.predict_to_csv: prediction_sql.LIKE_PREDICTIONS,
    prediction.predict_with_pipeline_model: prediction_sql.LIKE_PREDICTIONS,
    prediction.predict_from_log_files: prediction_sql.LINE_PREDICTIONS,
    prediction.upsert_predictions: prediction_sql.UPSERTED_PREDICTIONS,
}
QUERIES_WITH_LOOKUPS = [
    text.padded_token_ids,
    text.vocabulary_coverage,
    text.tfidf_term_weights,
    text.sif_weighted_means,
    text.word_vector_loss,
    features.feature_matrix_tfidf,
    clusters.cluster_top_tokens,
    evaluation.recalibrate_predictions,
    prediction.predict_from_log_files,
]


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, folder).toArrow(), run_sql(folder, SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_vocabulary_broadcast(
    spark, awkward, monkeypatch, query
):
    monkeypatch.setattr(lookup, "HOT_KEYS", 20)
    with configured(
        spark,
        {lookup.MAX_BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert_same_rows(
            query(spark, awkward).toArrow(), run_sql(awkward, SQL_BY_QUERY[query])
        )
