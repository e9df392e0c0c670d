"""Reference DuckDB SQL for the text queries. Tests compare each query's output with its SQL equivalent."""

EMBEDDING_DIM = 20


def expand_per_dimension(template: str, n_dims: int = EMBEDDING_DIM) -> str:
    """Repeat ``template`` for each dimension, with ``{n}`` as the 0-based index and ``{i}`` as the 1-based list index."""
    return ", ".join(template.format(n=n, i=n + 1) for n in range(n_dims))


TOKEN_LIST = r"coalesce(regexp_extract_all(text_tokens, '[^\t ]+'), [])"
TEXT_COLUMNS = expand_per_dimension("x[{i}] AS text_{n}")


def tokens(log: str) -> str:
    return f"""(
        SELECT row_id, unnest(list) AS token, generate_subscripts(list, 1) AS place
        FROM (SELECT row_id, {TOKEN_LIST} AS list FROM {log}))"""


def known_tokens_sql(log: str) -> str:
    return f"(SELECT * FROM {tokens(log)} JOIN word_vectors USING (token))"


def term_statistics_sql(log: str) -> str:
    """Build SQL for the statistics of every token that has a word vector, including tokens absent from ``log``."""
    return f"""(
        SELECT token, count(row_id) AS n_occurrences, count(DISTINCT row_id) AS df,
               ln((1 + (SELECT count(*) FROM {log})) / (1 + count(DISTINCT row_id))) + 1 AS idf,
               count(row_id) / greatest(sum(count(row_id)) OVER (), 1) AS frequency
        FROM word_vectors LEFT JOIN {tokens(log)} USING (token) GROUP BY token)"""


def term_weights(log: str, fit_log: str) -> str:
    return f"""(
        SELECT row_id, token, tf, idf, tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY row_id)) AS weight
        FROM (SELECT row_id, token, count(*)::INT AS tf FROM {tokens(log)} GROUP BY ALL)
        JOIN {term_statistics_sql(fit_log)} USING (token))"""


def _weighted_means_sql(log: str, occurrences: str, weight: str) -> str:
    """Build SQL for ``(row_id, n_known, x)``, where x is the mean of weight * vector over a row's ``occurrences``."""
    means = expand_per_dimension(f"coalesce(avg({weight} * vector[{{i}}]), 0)")
    return f"""(
        SELECT row_id, count(token)::INT AS n_known, [{means}] AS x
        FROM (SELECT row_id FROM {log}) LEFT JOIN (SELECT * FROM {occurrences}) USING (row_id) GROUP BY row_id)"""


def unweighted_means_sql(log: str) -> str:
    return _weighted_means_sql(log, known_tokens_sql(log), "1")


def tfidf_means_sql(log: str, fit_log: str = "train_log") -> str:
    return _weighted_means_sql(
        log,
        f"{known_tokens_sql(log)} JOIN {term_weights(log, fit_log)} USING (row_id, token)",
        "weight",
    )


def sif_means_sql(log: str) -> str:
    occurrences = (
        f"{known_tokens_sql(log)} JOIN {term_statistics_sql('train_log')} USING (token)"
    )
    return _weighted_means_sql(log, occurrences, "0.0001 / (0.0001 + frequency)")


def forward_pass_sql(relation: str, network: str, n_layers: int) -> str:
    """Build SQL that replaces list ``x`` in ``relation`` with the output of the stored network's first ``n_layers``."""
    for layer in range(1, n_layers + 1):
        relation = f"""(
            SELECT * EXCLUDE (units, activation, v) REPLACE (
                CASE activation
                    WHEN 'none' THEN v
                    WHEN 'relu' THEN [greatest(a, 0) FOR a IN v]
                    WHEN 'leaky_0.01' THEN [if(a < 0, 0.01 * a, a) FOR a IN v]
                    WHEN 'leaky_0.2' THEN [if(a < 0, 0.2 * a, a) FOR a IN v]
                    WHEN 'sigmoid' THEN [1 / (1 + exp(-a)) FOR a IN v]
                    WHEN 'tanh' THEN [tanh(a) FOR a IN v]
                    WHEN 'softmax' THEN [1 / list_sum([exp(b - a) FOR b IN v]) FOR a IN v]
                END AS x)
            FROM (
                SELECT *, [list_dot_product(u.weights, x) * u.gain + u.shift FOR u IN units] AS v
                FROM (SELECT *, {layer} AS layer FROM {relation}) JOIN {_network_layers_sql(network)} USING (layer)))"""
        relation = f"(SELECT * EXCLUDE (layer) FROM {relation})"
    return relation


def _network_layers_sql(network: str) -> str:
    return f"""(
        SELECT layer, any_value(activation) AS activation,
               list({{'weights': weights, 'gain': gain, 'shift': shift}} ORDER BY unit) AS units
        FROM (
            SELECT *, norm_mean + norm_var + norm_scale + norm_shift IS NULL AS plain,
                   if(plain, 1, norm_scale / sqrt(norm_var + 0.00001)) AS gain,
                   if(plain, bias, (bias - norm_mean) * gain + norm_shift) AS shift
            FROM network_weights WHERE network = '{network}')
        GROUP BY layer)"""


def cooccurrences_sql(log: str) -> str:
    return f"""(
        SELECT least(a.token, b.token) AS token_a, greatest(a.token, b.token) AS token_b,
               sum(1 / (b.place - a.place)) AS weight
        FROM {tokens(log)} a JOIN {tokens(log)} b ON a.row_id = b.row_id AND b.place - a.place BETWEEN 1 AND 10
        WHERE a.token <> b.token GROUP BY ALL)"""


def merged_cooccurrences_sql(existing_log: str, new_log: str) -> str:
    return f"""
        SELECT token_a, token_b, coalesce(stored.weight, 0) + coalesce(added.weight, 0) AS weight,
               CASE WHEN added.weight IS NULL THEN 'kept' WHEN stored.weight IS NULL THEN 'inserted' ELSE 'updated' END
                   AS merge_result
        FROM {cooccurrences_sql(existing_log)} stored FULL JOIN {cooccurrences_sql(new_log)} added USING (token_a, token_b)"""


TOKEN_VOCABULARY = f"""
    SELECT token, row_number() OVER (ORDER BY token) - 1 AS token_id,
           count(*) AS n_occurrences, count(DISTINCT row_id) AS n_rows
    FROM {tokens("train_log")} GROUP BY token"""

TOKEN_FREQUENCIES = f"""
    SELECT token, n_occurrences, frequency, 0.0001 / (0.0001 + frequency) AS sif_weight
    FROM {term_statistics_sql("train_log")} WHERE n_occurrences > 0"""

VOCABULARY_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{log}' AS log_name, language_id, count(DISTINCT row_id) AS n_rows,
           count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (token_id IS NOT NULL) AS n_rows_without_known,
           count(token) AS n_tokens, count(token_id) AS n_known,
           count(DISTINCT token) FILTER (token_id IS NULL) AS n_distinct_unknown,
           count(token_id) / nullif(count(token), 0) AS known_share
    FROM {log} LEFT JOIN {tokens(log)} USING (row_id) LEFT JOIN word_vectors USING (token) GROUP BY language_id"""
    for log in ("train_log", "test_log")
)

PADDED_TOKEN_IDS = f"""
    SELECT row_id, len(ids)::INT AS n_known, list_resize(ids, max(len(ids)) OVER (), 0) AS padded_ids
    FROM (
        SELECT row_id, coalesce(list(token_id + 1 ORDER BY place) FILTER (token_id IS NOT NULL), []) AS ids
        FROM test_log LEFT JOIN {known_tokens_sql("test_log")} USING (row_id) GROUP BY row_id)"""

TOKEN_COOCCURRENCE = f"SELECT * FROM {cooccurrences_sql('train_log')}"

MERGED_COOCCURRENCE_COUNTS = merged_cooccurrences_sql("train_log", "test_log")

_IS_LAST_WEEK = (
    "floor(tweet_ts / 604800) = (SELECT max(floor(tweet_ts / 604800)) FROM train_log)"
)
WEEKLY_COOCCURRENCE_COUNTS = merged_cooccurrences_sql(
    f"(FROM train_log WHERE ({_IS_LAST_WEEK}) IS NOT TRUE)",
    f"(FROM train_log WHERE {_IS_LAST_WEEK})",
)

WORD_VECTOR_LOSS = f"""
    SELECT token, count(*) AS n_pairs, sum(f) AS importance, sum(f * miss ^ 2) AS loss
    FROM (
        SELECT unnest([token_a, token_b]) AS token, least(1, (weight / 100) ^ 0.75) AS f,
               list_dot_product(a.vector, b.vector) + a.bias + b.bias - ln(weight) AS miss
        FROM {cooccurrences_sql("train_log")}
        JOIN word_vectors a ON a.token = token_a JOIN word_vectors b ON b.token = token_b)
    GROUP BY token"""

TFIDF_TERM_WEIGHTS = f"SELECT * FROM {term_weights('train_log', 'train_log')}"

TFIDF_SENTENCE_VECTORS = (
    f"SELECT row_id, n_known, {TEXT_COLUMNS} FROM {tfidf_means_sql('train_log')}"
)

SIF_WEIGHTED_MEANS = (
    f"SELECT row_id, n_known, {TEXT_COLUMNS} FROM {sif_means_sql('train_log')}"
)

TEXT_ENCODER_VECTORS = f"""
    WITH means AS {unweighted_means_sql("train_log")}
    SELECT row_id, probability, {TEXT_COLUMNS}
    FROM {forward_pass_sql("means", "text_encoder_like", 2)}
    JOIN (SELECT row_id, x[2] AS probability FROM {forward_pass_sql("means", "text_encoder_like", 3)}) USING (row_id)"""
