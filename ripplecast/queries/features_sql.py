"""DuckDB reference SQL for the feature queries. Tests compare each query's result with its reference."""

from ripplecast.functions.tabular import NUMERIC_FEATURES
from ripplecast.queries.text_sql import (
    TEXT_COLUMNS,
    unweighted_means_sql,
    tfidf_means_sql,
    forward_pass_sql,
)

ENGAGEMENT_CLASS = """(8 * (reply_ts IS NOT NULL)::INT + 4 * (retweet_ts IS NOT NULL)::INT
    + 2 * (quote_ts IS NOT NULL)::INT + (like_ts IS NOT NULL)::INT)"""


def _content_features_sql(log: str) -> str:
    return rf"""(
        SELECT row_id,
               coalesce(len(regexp_extract_all(media, 'GIF')), 0)::INT AS n_gif,
               coalesce(len(regexp_extract_all(media, 'Video')), 0)::INT AS n_video,
               coalesce(len(regexp_extract_all(media, 'Photo')), 0)::INT AS n_photo,
               coalesce(regexp_matches(links, '[^\t]'), false)::INT AS has_links,
               (SELECT coalesce(max(language_rank), 0) FROM language_ranks ranked
                WHERE contains(log.language_id, ranked.language_id)) AS language_rank,
               ((tweet_ts % 86400 + 86400) % 86400 // 3600)::INT AS tweet_hour
        FROM {log} log)"""


def _account_features_sql(log: str) -> str:
    return f"""(
        SELECT row_id, author_following, author_followers, reader_followers, reader_following,
               ((author_created::HUGEINT - reader_created) // 1000000)::BIGINT AS account_gap,
               ((tweet_ts::HUGEINT - reader_created) // 1000000)::BIGINT AS reader_age,
               author_created / 1e6 AS author_created_mega,
               reader_created / 1e6 AS reader_created_mega,
               tweet_ts / 1e6 AS tweet_ts_mega,
               reader_followers / reader_following AS reader_follow_ratio,
               author_followers / author_following AS author_follow_ratio,
               author_verified::INT AS author_verified,
               reader_verified::INT AS reader_verified,
               author_follows_reader::INT AS author_follows_reader,
               (account_gap >= 0)::INT AS author_is_newer
        FROM (
            SELECT * REPLACE (
                if(author_following = 0, 1, author_following) AS author_following,
                if(author_followers = 0, 1, author_followers) AS author_followers,
                if(reader_followers = 0, 1, reader_followers) AS reader_followers,
                if(reader_following = 0, 1, reader_following) AS reader_following)
            FROM {log}))"""


def _numeric_values_sql(log: str) -> str:
    return f"""(
        SELECT unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS value
        FROM {_account_features_sql(log)} JOIN {_content_features_sql(log)} USING (row_id))"""


def _scaler_statistics_sql(log: str) -> str:
    return f"""(
        SELECT feature, (list_position({list(NUMERIC_FEATURES)}, feature) - 1)::INT AS feature_index,
               count(value) AS n_values, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q75, coalesce(nullif(q75 - q25, 0), 1) AS scale
        FROM {_numeric_values_sql(log)} GROUP BY feature)"""


def feature_matrix_sql(log: str, text_vectors: str, fit_on: str = "train_log") -> str:
    scaled_columns = ", ".join(
        f"""coalesce(({name} - (SELECT median FROM scaler WHERE feature = '{name}'))
                     / (SELECT scale FROM scaler WHERE feature = '{name}'), 0) AS {name}"""
        for name in NUMERIC_FEATURES
    )
    flag_columns = ", ".join(
        f"coalesce({name}, 0)::DOUBLE AS {name}"
        for name in (
            "author_verified",
            "reader_verified",
            "author_follows_reader",
            "has_links",
            "author_is_newer",
        )
    )
    return f"""(
        WITH scaler AS MATERIALIZED {_scaler_statistics_sql(fit_on)}
        SELECT row_id, {scaled_columns},
               coalesce(tweet_type = 'Quote', false)::DOUBLE AS tweet_type_0,
               coalesce(tweet_type = 'Retweet', false)::DOUBLE AS tweet_type_1,
               coalesce(tweet_type = 'TopLevel', false)::DOUBLE AS tweet_type_2,
               {flag_columns}, {TEXT_COLUMNS}
        FROM (SELECT row_id, tweet_type FROM {log})
        JOIN {_account_features_sql(log)} USING (row_id) JOIN {_content_features_sql(log)} USING (row_id) JOIN {text_vectors} USING (row_id))"""


def tfidf_matrix_sql(log: str, fit_on: str = "train_log") -> str:
    return feature_matrix_sql(log, tfidf_means_sql(log, fit_on), fit_on)


def encoder_matrix_sql(log: str) -> str:
    return feature_matrix_sql(
        log, forward_pass_sql(unweighted_means_sql(log), "text_encoder_reply", 2)
    )


def classifier_scores_sql(matrix: str, network: str) -> str:
    """Build SQL that scores a feature matrix with a stored four-layer network, returning ``(row_id, score)``."""
    inputs = f"(SELECT row_id, [*COLUMNS(* EXCLUDE (row_id))] AS x FROM {matrix})"
    return f"(SELECT row_id, x[1] AS score FROM {forward_pass_sql(inputs, network, 4)})"


ENGAGEMENT_LABELS = f"""
    SELECT row_id, tweet_id, reader_id,
           (reply_ts IS NOT NULL)::INT AS label_reply, (retweet_ts IS NOT NULL)::INT AS label_retweet,
           (quote_ts IS NOT NULL)::INT AS label_retweet_c, (like_ts IS NOT NULL)::INT AS label_like,
           {ENGAGEMENT_CLASS} AS engagement_class
    FROM train_log"""

CONTENT_FEATURES = f"SELECT * FROM {_content_features_sql('train_log')}"

ACCOUNT_FEATURES = f"SELECT * FROM {_account_features_sql('train_log')}"

TWEET_TYPE_ONE_HOT = """
    WITH codes AS (
        SELECT tweet_type, (row_number() OVER (ORDER BY tweet_type) - 1)::INT AS type_code
        FROM train_log WHERE tweet_type IS NOT NULL GROUP BY tweet_type)
    SELECT row_id, tweet_type, type_code, [coalesce(code = type_code, false)::INT FOR code IN range(k)] AS one_hot
    FROM (SELECT *, (SELECT count(*) FROM codes) AS k FROM test_log LEFT JOIN codes USING (tweet_type))"""

ROBUST_SCALER_STATISTICS = f"SELECT * FROM {_scaler_statistics_sql('train_log')}"

SCALER_SHIFT = f"""
    SELECT feature, train_median, train_scale, test_median, test_scale,
           count(value) AS n_values, avg(shift) AS mean_shift, max(shift) AS max_shift
    FROM (
        SELECT feature, value, a.median AS train_median, a.scale AS train_scale, b.median AS test_median,
               b.scale AS test_scale, abs((value - a.median) / a.scale - (value - b.median) / b.scale) AS shift
        FROM {_numeric_values_sql("test_log")}
        JOIN {_scaler_statistics_sql("train_log")} a USING (feature) JOIN {_scaler_statistics_sql("test_log")} b USING (feature))
    GROUP BY ALL"""

FEATURE_MATRIX_TFIDF = f"SELECT * FROM {tfidf_matrix_sql('test_log')}"

FEATURE_MATRIX_TEXT_ENCODER = f"SELECT * FROM {encoder_matrix_sql('test_log')}"

POSITIVE_FEATURE_ROWS = f"""
    SELECT * FROM {tfidf_matrix_sql("train_log")}
    WHERE row_id IN (SELECT row_id FROM train_log WHERE reply_ts IS NOT NULL)"""
