"""Join stored predictions to the log rows they were made for.

A prediction table has ``model_name``, ``tweet_id``, ``reader_id`` and one probability per target. The
(tweet, reader) join key is not unique in either table, so both sides are aggregated by pair before the join.
This avoids skew: a pair that makes up a third of the log costs no more to join than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.labels import label
from ripplecast.operators.lookup import lookup_join
from ripplecast.operators.rates import engagement_count_exprs
from ripplecast.schema import TARGETS

PAIR_KEYS = ["tweet_id", "reader_id"]
MODEL_AND_TARGET = ("model_name", "target")
MAX_MODELS_PER_ROW = 8
_ROW_OVERHEAD_BYTES = 96


def get_max_scores(predictions: DataFrame) -> DataFrame:
    """Return each target's maximum valid probability per model and pair, or null if there is none."""
    return predictions.groupBy("model_name", *PAIR_KEYS).agg(
        *_max_valid_score_exprs(F.lit(True))
    )


def get_max_scores_by_pair(predictions: DataFrame) -> DataFrame:
    """Like ``get_max_scores``, but partitioned by pair only, to avoid a second shuffle when joining to a log.

    Each model is aggregated in separate columns, which preserves the map-side aggregation needed for hot keys.
    Above ``MAX_MODELS_PER_ROW`` models, the wide rows cost more than the shuffle, so ``get_max_scores`` is used.
    """
    models = [
        name
        for (name,) in predictions.select("model_name")
        .distinct()
        .take(MAX_MODELS_PER_ROW + 1)
    ]
    if not 0 < len(models) <= MAX_MODELS_PER_ROW:
        return get_max_scores(predictions)

    def model_scores_expr(model: str | None) -> Column:
        name = F.lit(model).cast("string")
        is_model = F.col("model_name").eqNullSafe(name)
        return F.struct(
            name.alias("model_name"),
            F.bool_or(is_model).alias("is_present"),
            *_max_valid_score_exprs(is_model),
        )

    pairs = predictions.groupBy(*PAIR_KEYS).agg(
        F.array(*map(model_scores_expr, models)).alias("models")
    )
    scores = pairs.select(*PAIR_KEYS, F.inline_outer("models")).filter("is_present")
    return scores.select(
        "model_name", *PAIR_KEYS, *(target.prediction for target in TARGETS)
    )


def _max_valid_score_exprs(condition: Column) -> list[Column]:
    score_cols = [target.prediction for target in TARGETS]
    return [
        F.max(F.when(condition & F.col(name).between(0, 1), F.col(name))).alias(name)
        for name in score_cols
    ]


def join_scores_as_outcomes(
    log: DataFrame, scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return outcomes by ``model_name``, ``target`` and the log's ``group_cols``, excluding unscored rows.

    ``scores`` is the output of ``get_max_scores``.
    """
    return outcomes_by_target(
        log.groupBy(*PAIR_KEYS, *group_cols)
        .agg(*engagement_count_exprs())
        .join(scores, PAIR_KEYS),
        group_cols,
    )


def join_scores_to_rows(
    log: DataFrame, scores: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Like ``join_scores_as_outcomes``, but return row-level outcomes with ``keep_cols`` and ``label``.

    The log cannot be pre-aggregated here, so skew is handled by keeping hot keys' scores out of the shuffle.
    """
    join_key = F.struct(*PAIR_KEYS).alias("pair")
    (n_bytes,) = scores.select(
        F.sum(F.octet_length(F.concat("model_name", *PAIR_KEYS)) + _ROW_OVERHEAD_BYTES)
    ).first()
    keyed_df = log.select(join_key, *keep_cols, *single_row_count_exprs())
    lookup_df = scores.select(join_key, "*").drop(*PAIR_KEYS)
    outcomes = outcomes_by_target(
        lookup_join(keyed_df, lookup_df, "pair", n_bytes or 0), keep_cols
    )
    return outcomes.withColumn("label", F.col("n_positives").cast("int")).drop(
        "n_rows", "n_positives"
    )


def single_row_count_exprs() -> list[Column]:
    """Return the single-row equivalents of ``engagement_count_exprs``."""
    counts = {"rows": F.lit(1)} | {
        target.name: label(target.name) for target in TARGETS
    }
    return [count.cast("bigint").alias(f"n_{name}") for name, count in counts.items()]


def outcomes_by_target(joined_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot engagement counts joined with ``get_max_scores`` output into one row per scored target."""
    structs_sql = ", ".join(
        f"struct('{target.name}' AS target, {target.prediction} AS score, n_{target.name} AS n_positives)"
        for target in TARGETS
    )
    return joined_df.selectExpr(
        "model_name", *keep_cols, "n_rows", f"inline(array({structs_sql}))"
    ).filter("score IS NOT NULL")


def check_coverage(log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count each model's invalid predictions, conflicting and unknown pairs, and covered and uncovered log rows."""
    score_cols = [target.prediction for target in TARGETS]
    is_valid = " AND ".join(f"{name} BETWEEN 0 AND 1" for name in score_cols)
    has_conflict = " OR ".join(
        f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in score_cols
    )
    prediction_counts = predictions.groupBy("model_name", *PAIR_KEYS).agg(
        F.count("*").alias("n_predictions"),
        F.expr(f"count_if(({is_valid}) IS NOT TRUE) AS n_invalid"),
        F.expr(f"{has_conflict} AS conflicts"),
    )
    log_counts = log.groupBy(*PAIR_KEYS).agg(F.count("*").alias("n_logged"))
    return (
        prediction_counts.join(log_counts, PAIR_KEYS, "left")
        .groupBy("model_name")
        .agg(
            F.expr("sum(n_predictions) AS n_predictions"),
            F.expr("sum(n_invalid) AS n_invalid"),
            F.expr("count(*) AS n_pairs"),
            F.expr("count_if(conflicts) AS n_conflicting_pairs"),
            F.expr("count_if(n_logged IS NULL) AS n_unknown_pairs"),
            F.expr("coalesce(sum(n_logged), 0) AS n_covered_rows"),
        )
        .withColumn("n_uncovered_rows", log.count() - F.col("n_covered_rows"))
    )
