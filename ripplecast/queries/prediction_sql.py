"""DuckDB reference SQL for the prediction queries. Tests compare each query's result with its reference."""

from ripplecast.queries.deliveries_sql import typed_lines_sql
from ripplecast.queries.features_sql import (
    classifier_scores_sql,
    encoder_matrix_sql,
    tfidf_matrix_sql,
)

LIKE_PREDICTIONS = f"""
    SELECT row_id, tweet_id, reader_id, score AS prediction_fav
    FROM test_log JOIN {classifier_scores_sql(tfidf_matrix_sql("test_log", "test_log"), "classifier_like")} USING (row_id)"""

LINE_PREDICTIONS = f"""
    WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {typed_lines_sql(20)})
    SELECT file_name, line_no, tweet_id, reader_id, score AS prediction_reply
    FROM lines JOIN {classifier_scores_sql(encoder_matrix_sql("lines"), "classifier_reply")} USING (row_id)"""

UPSERTED_PREDICTIONS = f"""
    WITH stored AS (
        SELECT model_name, tweet_id, reader_id, true AS existed,
               max(prediction_fav) FILTER (prediction_fav BETWEEN 0 AND 1) AS old_score
        FROM past_predictions GROUP BY ALL),
    rescored AS (
        SELECT 'tfidf_gan' AS model_name, tweet_id, reader_id, max(score) AS new_score
        FROM train_log JOIN {classifier_scores_sql(tfidf_matrix_sql("train_log"), "classifier_like")} USING (row_id)
        GROUP BY tweet_id, reader_id)
    SELECT model_name, tweet_id, reader_id, coalesce(new_score, old_score) AS prediction_fav,
           CASE WHEN new_score IS NULL THEN 'kept' WHEN existed THEN 'updated' ELSE 'inserted' END AS merge_result
    FROM stored FULL JOIN rescored USING (model_name, tweet_id, reader_id)"""
