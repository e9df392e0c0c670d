"""DuckDB reference SQL for the sampling queries that involve no randomness."""

from ripplecast.queries.features_sql import POSITIVE_FEATURE_ROWS

CLASS_WEIGHTS = """
    SELECT *, count(*) OVER (PARTITION BY target, label) AS class_rows, 1 / class_rows AS weight
    FROM (
        SELECT row_id, unnest(['reply', 'retweet', 'retweet_c']) AS target,
               (unnest([reply_ts, retweet_ts, quote_ts]) IS NOT NULL)::INT AS label
        FROM train_log)"""

MAPPED_POSITIVE_ROWS = f"""
    SELECT row_id, list((x - (low + high) / 2) / greatest((high - low) / 1.9, 1e-6) ORDER BY place) AS mapped_features
    FROM (
        SELECT *, min(x) OVER (PARTITION BY place) AS low, max(x) OVER (PARTITION BY place) AS high
        FROM (
            SELECT row_id, asinh(unnest(features)) AS x, generate_subscripts(features, 1) AS place
            FROM (SELECT row_id, [*COLUMNS(* EXCLUDE (row_id))] AS features FROM ({POSITIVE_FEATURE_ROWS}))))
    GROUP BY row_id"""
