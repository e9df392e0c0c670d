"""Append-only streams for log ingestion and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ripplecast.operators.stored_predictions import PAIR_KEYS
from ripplecast.plans.prediction import Predictor
from ripplecast.sources.log_table import LogTable
from ripplecast.sources.versions import VersionedFolder
from ripplecast.streaming.batches import create_batch_writer

PREDICTIONS_TABLE = "predictions"


def ingest_lines(lines_df: DataFrame, table: LogTable) -> DataStreamWriter:
    """Store each incoming line as a typed row or quarantine it, dropping duplicates however late they arrive."""
    return create_batch_writer(
        lines_df,
        table.folder,
        lambda batch_df, delivery: table.merge_lines(batch_df, delivery=delivery),
    )


def score_rows(
    log_df: DataFrame, predictor: Predictor, output: VersionedFolder
) -> DataStreamWriter:
    """Append predictions for incoming log rows to ``PREDICTIONS_TABLE`` in ``output``.

    The predictor and its feature statistics are saved with the output on the first run and reloaded
    on every restart, so all scores in an output come from the same model.
    """
    predictor_folder = output.child("predictor")
    if not predictor_folder.latest():
        with predictor_folder.new_version() as version:
            predictor.save(version)
    predictor = Predictor.from_version(predictor_folder.require())

    def append_predictions(batch_df: DataFrame, delivery: str) -> None:
        with output.new_version(delivery=delivery) as version:
            version.write(
                PREDICTIONS_TABLE,
                predictor.transform(batch_df).select(
                    "row_id", *PAIR_KEYS, *predictor.columns
                ),
            )

    return create_batch_writer(log_df, output, append_predictions)
