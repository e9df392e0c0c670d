"""DuckDB reference SQL for the cluster queries. Tests compare each query's output against its reference."""

from ripplecast.queries.features_sql import ENGAGEMENT_CLASS
from ripplecast.queries.text_sql import (
    TEXT_COLUMNS,
    expand_per_dimension,
    unweighted_means_sql,
    term_weights,
    forward_pass_sql,
)


def _scaled_means_sql(log_table: str) -> str:
    return f"""(
        WITH ranges AS MATERIALIZED (
            SELECT [{expand_per_dimension("min(x[{i}])")}] AS low, [{expand_per_dimension("max(x[{i}])")}] AS high
            FROM {unweighted_means_sql("train_log")})
        SELECT row_id, n_known,
               [{expand_per_dimension("(x[{i}] - low[{i}]) / coalesce(nullif(high[{i}] - low[{i}], 0), 1)")}] AS x
        FROM (SELECT *, (SELECT low FROM ranges) AS low, (SELECT high FROM ranges) AS high FROM {unweighted_means_sql(log_table)}))"""


def _memberships_sql(log_table: str) -> str:
    return f"""(
        SELECT *, 1 / (1 + squared_distance) / sum(1 / (1 + squared_distance)) OVER (PARTITION BY row_id) AS q
        FROM (
            SELECT row_id, c.cluster_id, list_distance(x, c.centre) ^ 2 AS squared_distance
            FROM (
                SELECT row_id, x, unnest((SELECT list(cluster_centres) FROM cluster_centres)) AS c
                FROM {forward_pass_sql(_scaled_means_sql(log_table), "cluster_encoder", 5)})))"""


def assignments_sql(log_table: str) -> str:
    return f"""(
        SELECT row_id, first(cluster_id ORDER BY squared_distance, cluster_id) AS cluster_id, max(q) AS confidence
        FROM {_memberships_sql(log_table)} GROUP BY row_id)"""


_TARGET_DISTRIBUTION_SQL = f"""(
    SELECT *, q ^ 2 / cluster_mass / sum(q ^ 2 / cluster_mass) OVER (PARTITION BY row_id) AS p
    FROM (SELECT *, sum(q) OVER (PARTITION BY cluster_id) AS cluster_mass FROM {_memberships_sql("train_log")}))"""

SCALED_MEAN_VECTORS = (
    f"SELECT row_id, n_known, {TEXT_COLUMNS} FROM {_scaled_means_sql('train_log')}"
)

AUTOENCODER_CODES = f"""
    WITH inputs AS (SELECT row_id, x, x AS input FROM {_scaled_means_sql("train_log")}),
         codes AS (SELECT *, x AS code FROM {forward_pass_sql("inputs", "cluster_encoder", 5)})
    SELECT row_id, {expand_per_dimension("code[{i}] AS code_{n}", 16)},
           list_distance(x, input) ^ 2 / len(x) AS reconstruction_mse
    FROM {forward_pass_sql("codes", "cluster_decoder", 4)}"""

SOFT_CLUSTER_ASSIGNMENTS = f"SELECT * FROM {_memberships_sql('train_log')}"

SHARPENED_CLUSTER_TARGETS = (
    f"SELECT row_id, cluster_id, cluster_mass, p FROM {_TARGET_DISTRIBUTION_SQL}"
)

CLUSTER_ASSIGNMENTS = f"SELECT * FROM {assignments_sql('test_log')}"

CLUSTER_CLASS_CONTINGENCY = f"""
    SELECT cluster_id, {ENGAGEMENT_CLASS} AS engagement_class, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share_of_cluster
    FROM {assignments_sql("train_log")} JOIN train_log USING (row_id) GROUP BY cluster_id, engagement_class"""

CLUSTER_MODEL_LOSSES = f"""
    SELECT cluster_id, count(*) AS n_rows, avg(divergence) AS mean_divergence,
           avg(reconstruction_mse) AS mean_reconstruction_mse
    FROM (
        SELECT row_id, first(cluster_id ORDER BY squared_distance, cluster_id) AS cluster_id,
               sum(p * ln(p / q)) AS divergence
        FROM {_TARGET_DISTRIBUTION_SQL} GROUP BY row_id)
    JOIN ({AUTOENCODER_CODES}) USING (row_id) GROUP BY cluster_id"""

CLUSTER_TOP_TOKENS = f"""
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY round(sum(weight), 6) DESC, token)::INT AS token_rank,
           token, count(*) AS n_rows, sum(weight) AS total_weight
    FROM {assignments_sql("train_log")} JOIN {term_weights("train_log", "train_log")} USING (row_id)
    GROUP BY cluster_id, token QUALIFY token_rank <= 10"""
