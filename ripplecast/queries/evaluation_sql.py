"""DuckDB reference SQL for the evaluation queries. Tests compare each query's result with its reference."""

from collections.abc import Callable

from ripplecast.queries.features_sql import classifier_scores_sql, tfidf_matrix_sql
from ripplecast.queries.text_sql import unweighted_means_sql, forward_pass_sql
from ripplecast.schema import TARGETS

RATE_COLUMNS = """count(*) AS n_rows, count(reply_ts) / count(*) AS reply_rate, count(retweet_ts) / count(*) AS retweet_rate,
    count(quote_ts) / count(*) AS quote_rate, count(like_ts) / count(*) AS like_rate"""


def scored_rows_sql(log: str = "train_log") -> str:
    """Build SQL returning one row per log row, model and target with a valid stored ``score``, plus its ``label``."""
    by_target = " UNION ALL ".join(
        f"""
        SELECT *, '{target.name}' AS target, ({target.timestamp} IS NOT NULL)::INT AS label
        FROM {log} JOIN (
            SELECT model_name, tweet_id, reader_id, max({target.prediction}) AS score
            FROM past_predictions WHERE {target.prediction} BETWEEN 0 AND 1 GROUP BY ALL) USING (tweet_id, reader_id)"""
        for target in TARGETS
    )
    return f"({by_target})"


def metrics(
    scored_rows: str, group_by: str, metric_columns: str, order_by: str = "score"
) -> str:
    """Build SQL that computes the requested evaluation metrics per group.

    Average precision is the mean of the precision at each positive row's score threshold.
    """
    return f"""
        SELECT {group_by}, n_rows, n_positives, {metric_columns}
        FROM (
            SELECT *, c AS positive_rate,
                   CASE WHEN c > 0 AND c < 1 THEN 100 * (1 - log_loss / (-c * ln(c) - (1 - c) * ln(1 - c))) END AS rce
            FROM (
                SELECT {group_by}, count(*) AS n_rows, sum(label)::BIGINT AS n_positives, avg(label) AS c,
                       avg(score) AS mean_score, sum((score - label) ^ 2) / 2 AS smooth_l1,
                       avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss,
                       avg(precision_here) FILTER (label = 1) AS ap
                FROM (
                    SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS clipped,
                           avg(label) OVER (PARTITION BY {group_by} ORDER BY {order_by} DESC) AS precision_here
                    FROM {scored_rows})
                GROUP BY {group_by}))"""


def _network_metrics_sql(
    inputs: str, build_scores_sql: Callable[[str], str], metric_columns: str
) -> str:
    by_target = " UNION ALL ".join(
        f"""SELECT '{target.name}' AS target, score, ({target.timestamp} IS NOT NULL)::INT AS label
            FROM test_log JOIN {build_scores_sql(target.plain_name)} USING (row_id)"""
        for target in TARGETS
    )
    return f"WITH inputs AS MATERIALIZED {inputs} {metrics(f'({by_target})', 'target', metric_columns, 'round(score, 9)')}"


_BANDED_LOG_SQL = """(
    SELECT *, if(author_followers IS NULL, 0,
                 1 + 5 * (rank() OVER (ORDER BY author_followers NULLS LAST) - 1) // count(author_followers) OVER ()
              )::INT AS band
    FROM train_log)"""

ENGAGEMENT_RATES = f"""
    SELECT 'all' AS breakdown, NULL::TEXT AS group_value, {RATE_COLUMNS} FROM train_log
    UNION ALL SELECT 'tweet_type', tweet_type, {RATE_COLUMNS} FROM train_log GROUP BY tweet_type
    UNION ALL SELECT 'language_id', language_id, {RATE_COLUMNS} FROM train_log GROUP BY language_id
    UNION ALL SELECT 'author_id', author_id, {RATE_COLUMNS} FROM train_log GROUP BY author_id"""

PREDICTION_COVERAGE = """
    WITH entries AS (
        SELECT *, [prediction_reply, prediction_retweet, prediction_quote, prediction_fav] AS four
        FROM past_predictions),
    pairs AS (
        SELECT model_name, tweet_id, reader_id, count(*) AS n, count(DISTINCT four) AS n_versions,
               count(*) FILTER (len([p FOR p IN four IF p BETWEEN 0 AND 1]) < 4) AS n_bad
        FROM entries GROUP BY ALL),
    logged AS (SELECT tweet_id, reader_id, count(*) AS n_logged FROM train_log GROUP BY ALL)
    SELECT model_name, sum(n)::BIGINT AS n_predictions, sum(n_bad)::BIGINT AS n_invalid, count(*) AS n_pairs,
           count(*) FILTER (n_versions > 1) AS n_conflicting_pairs,
           count(*) FILTER (n_logged IS NULL) AS n_unknown_pairs,
           coalesce(sum(n_logged), 0)::BIGINT AS n_covered_rows,
           (SELECT count(*) FROM train_log) - n_covered_rows AS n_uncovered_rows
    FROM pairs LEFT JOIN logged USING (tweet_id, reader_id) GROUP BY model_name"""

RELATIVE_CROSS_ENTROPY = metrics(
    scored_rows_sql(), "model_name, target", "positive_rate, log_loss, rce"
)

AVERAGE_PRECISION = metrics(scored_rows_sql(), "model_name, target", "ap")

PRECISION_RECALL_CURVE = f"""
    SELECT DISTINCT model_name, target, score AS threshold, count(*) OVER above AS n_selected,
           sum(label) OVER above::BIGINT AS n_hits, n_hits / n_selected AS precision_at,
           n_hits / nullif(sum(label) OVER (PARTITION BY model_name, target), 0) AS recall_at
    FROM {scored_rows_sql()} WINDOW above AS (PARTITION BY model_name, target ORDER BY score DESC)"""

PREDICTION_CALIBRATION = metrics(
    f"(SELECT *, least(floor(score * 10), 9)::INT AS score_band FROM {scored_rows_sql()})",
    "model_name, target, score_band",
    "mean_score, positive_rate",
)

METRICS_BY_AUTHOR_POPULARITY = metrics(
    scored_rows_sql(_BANDED_LOG_SQL), "model_name, target, band", "rce, ap"
)

METRICS_BY_LANGUAGE = metrics(
    scored_rows_sql(), "model_name, target, language_id", "rce, ap"
)

METRICS_BY_AUTHOR = metrics(
    scored_rows_sql(), "model_name, target, author_id", "mean_score, rce, ap"
)

STORED_CLASSIFIER_METRICS = _network_metrics_sql(
    tfidf_matrix_sql("test_log"),
    lambda name: classifier_scores_sql("inputs", f"classifier_{name}"),
    "smooth_l1, log_loss, rce, ap",
)

TEXT_ENCODER_METRICS = _network_metrics_sql(
    unweighted_means_sql("test_log"),
    lambda name: f"(SELECT row_id, x[2] AS score FROM {forward_pass_sql('inputs', f'text_encoder_{name}', 3)})",
    "log_loss, rce, ap",
)

# Isotonic regression via the max-min formula: the fitted value at a score is the maximum, over all interval starts at
# or below it, of the minimum positive rate of any interval from that start that ends at or above the score.
RECALIBRATED_PREDICTIONS = f"""
    WITH split AS (
        SELECT model_name, target, row_id, label, score,
               if(tweet_ts <= quantile_disc(tweet_ts, 0.5) OVER (PARTITION BY model_name, target), 'fit', 'holdout')
                   AS split_name
        FROM {scored_rows_sql()}),
    steps AS (
        SELECT model_name, target, score, count(*) AS n, sum(label) AS k
        FROM split WHERE split_name = 'fit' GROUP BY ALL),
    stretches AS (
        SELECT model_name, target, origin.score AS start, steps.score,
               sum(steps.k) OVER onward / sum(steps.n) OVER onward AS rate
        FROM steps AS origin JOIN steps USING (model_name, target) WHERE origin.score <= steps.score
        WINDOW onward AS (PARTITION BY model_name, target, origin.score ORDER BY steps.score)),
    knots AS (
        SELECT model_name, target, score, least(greatest(max(lowest), 0.5 / n), 1 - 0.5 / n) AS value
        FROM (
            SELECT *, min(rate) OVER (PARTITION BY model_name, target, start ORDER BY score DESC) AS lowest
            FROM stretches)
        JOIN (SELECT model_name, target, sum(n)::DOUBLE AS n FROM steps GROUP BY ALL) USING (model_name, target)
        GROUP BY model_name, target, score, n),
    mapped AS (
        SELECT split.*,
               coalesce(if(low.score < high.score,
                           low.value + (high.value - low.value) * (split.score - low.score) / (high.score - low.score),
                           low.value), high.value, split.score) AS calibrated
        FROM split
        ASOF LEFT JOIN knots AS low
            ON low.model_name = split.model_name AND low.target = split.target AND low.score <= split.score
        ASOF LEFT JOIN knots AS high
            ON high.model_name = split.model_name AND high.target = split.target AND high.score >= split.score),
    before AS (FROM mapped WHERE split_name = 'holdout'),
    after AS (SELECT * REPLACE (calibrated AS score) FROM before)
    SELECT model_name, target, row_id, split_name, label, score, calibrated, rce_before, rce_after
    FROM mapped
    LEFT JOIN ({metrics("before", "model_name, target", "rce AS rce_before")}) USING (model_name, target)
    LEFT JOIN ({metrics("after", "model_name, target", "rce AS rce_after")}) USING (model_name, target)"""
