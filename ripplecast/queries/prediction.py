"""Batch scoring with the stored classifiers. Results are written to ``output`` (default: the shared scratch folder)."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators.stored_predictions import PAIR_KEYS, get_max_scores
from ripplecast.plans.ml_stages import as_pipeline_model
from ripplecast.plans.prediction import PREDICTION_KEY, Predictor
from ripplecast.queries.tables import Tables
from ripplecast.session import run_concurrently, new_scratch_path, shuffle_partitions
from ripplecast.sources.keyed_table import KeyedTable
from ripplecast.sources.log_files import deduplicate_log_lines
from ripplecast.sources.versions import VersionedFolder


def load_stored_predictor(
    tables: Tables,
    targets: Sequence[str],
    fit_on: str = "train_log",
    text_model: str = "TFIDF",
    variant: str = "gan",
) -> Predictor:
    """Load the stored classifiers and fit their feature statistics on the log named ``fit_on``."""
    vectors, ranks = run_concurrently(
        tables.spark, lambda: tables.word_vectors, lambda: tables.language_ranks
    )
    weights_df = tables.read("network_weights")
    return Predictor.from_network_table(
        weights_df, tables.spread(fit_on), vectors, ranks, targets, text_model, variant
    )


def predict_to_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    target: str = "like",
    text_model: str = "TFIDF",
    variant: str = "gan",
) -> DataFrame:
    """Write test log predictions to CSV. Features are fitted on the test log, so the training log is not required."""
    tables = Tables(spark, folder)
    predictor = load_stored_predictor(tables, [target], "test_log", text_model, variant)
    return predictor.write_files(
        tables.spread("test_log"), output or new_scratch_path(spark, "predictions")
    )


def predict_with_pipeline_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the ``predict_to_csv`` model as an MLlib pipeline, then reload it and score the test log."""
    tables = Tables(spark, folder)
    path = output or new_scratch_path(spark, "pipeline")
    predictor = load_stored_predictor(tables, ["like"], "test_log")
    as_pipeline_model(predictor).save(path)
    return (
        PipelineModel.load(path)
        .transform(tables.spread("test_log"))
        .select("row_id", *PAIR_KEYS, *predictor.columns)
    )


def predict_from_log_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict replies for raw log lines, labelled or unlabelled, and write the prediction file."""
    tables = Tables(spark, folder)
    predictor = load_stored_predictor(tables, ["reply"], text_model="DAN")
    lines_df = deduplicate_log_lines(tables.read("log_lines"))
    return predictor.score_lines(
        lines_df, output or new_scratch_path(spark, "predictions")
    )


def upsert_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rescore the training log for likes and upsert the scores into the table of past predictions."""
    tables = Tables(spark, folder)
    table_folder = VersionedFolder(
        spark, output or new_scratch_path(spark, "predictions")
    )
    target_table = KeyedTable(
        table_folder,
        PREDICTION_KEY,
        part_by=["model_name"],
        n_buckets=shuffle_partitions(spark),
    )
    past_df = get_max_scores(tables.read("past_predictions")).select(
        *PREDICTION_KEY, "prediction_fav"
    )
    predictor, _ = run_concurrently(
        spark,
        lambda: load_stored_predictor(tables, ["like"]),
        lambda: target_table.upsert(past_df, delivery="past_predictions"),
    )
    predictor.upsert_into(target_table, tables.spread("train_log"))
    return target_table.read()
