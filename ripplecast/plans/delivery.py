"""End-to-end pipeline for one log delivery: train on a subset of its files, then score others with the saved models."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.tabular import language_rank
from ripplecast.learning.synthesizer import DEFAULT_SYNTHETIC_RATIO
from ripplecast.operators.sampling import DEFAULT_TRAIN_RATIO
from ripplecast.operators.stored_predictions import PAIR_KEYS
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.plans.model_folder import ModelFolder
from ripplecast.plans.prediction import Predictor
from ripplecast.plans.updating import StageSettings, update_models
from ripplecast.schema import get_target
from ripplecast.sources.log_table import LogTable
from ripplecast.sources.prediction_files import variant_name
from ripplecast.sources.versions import VersionedFolder

FILES_PER_HELD_OUT_FILE = 5


def hold_out_last_files(file_names: Collection[str]) -> tuple[list[int], list[int]]:
    """Return the training and scoring file numbers, holding out the highest-numbered 20% (rounded up) for scoring."""
    file_numbers = sorted(int(name.removeprefix("part-")) for name in file_names)
    n_training = len(file_numbers) - math.ceil(
        len(file_numbers) / FILES_PER_HELD_OUT_FILE
    )
    return file_numbers[:n_training], file_numbers[n_training:]


def load_delivery(
    source: str | DataFrame, file_numbers: Sequence[int] | None, table: LogTable
) -> DataFrame:
    """Load the given files from a folder or a DataFrame of raw lines and return the valid rows.

    Invalid lines are retained in ``table``.
    """
    if isinstance(source, str):
        table.load_files(source, file_numbers)
    else:
        table.merge_files(source, file_numbers)
    return table.rows(file_numbers)


@dataclass(frozen=True)
class Recipe:
    """Fits the features (including language rank), a synthesizer, and a classifier on real and synthetic rows.

    Stages already saved in ``models`` for the same data and settings are not retrained; see ``update_models``.
    """

    models: ModelFolder
    language_ranks: Mapping[str, int]
    target: str = "reply"
    text_model: str = "SIF"
    synthetic_ratio: float = DEFAULT_SYNTHETIC_RATIO
    vectors: WordVectors | None = None
    settings: StageSettings = StageSettings()

    def run(
        self,
        source: str | DataFrame,
        training_files: Sequence[int],
        scoring_files: Sequence[int],
        output: str,
    ) -> DataFrame:
        """Write the prediction file to ``output`` and return its rows with source line numbers and training row counts.

        All parsed lines, including invalid ones, are saved to a new version of ``output/lines``. Scoring data needs no
        labels and is never used for fitting. Nothing is scored if there are too few valid lines for one training row.
        """
        spark = self.models.root.spark
        prediction_col = get_target(self.target).prediction
        with VersionedFolder(spark, f"{output}/lines").new_version() as version:
            train_df = load_delivery(
                source, training_files, LogTable.at(spark, f"{version.path}/training")
            )
            scoring_df = load_delivery(
                source,
                scoring_files,
                LogTable.at(spark, f"{version.path}/scoring", labelled=False),
            )

        n_lines = train_df.count()
        n_positives = 0
        n_synthetic = 0
        if n_lines * DEFAULT_TRAIN_RATIO < 1:
            predictions = scoring_df.filter("false").withColumn(
                prediction_col, F.lit(None).cast("double")
            )
        else:
            model_args = (
                self.target,
                self.text_model,
                self.synthetic_ratio,
                self.vectors,
            )
            update = update_models(
                train_df,
                self.language_ranks,
                self.models,
                *model_args,
                settings=self.settings,
            )
            n_positives = update.n_positives
            n_synthetic = update.n_synthetic
            variant = variant_name(oversampled=self.synthetic_ratio > 0)
            predictor = Predictor.load(
                self.models, [self.target], self.text_model, variant
            )
            predictions = predictor.write_files(
                scoring_df, output, ["file_name", "line_no", "language_id"]
            )

        rank_col = language_rank(F.col("language_id"), self.language_ranks).alias(
            "language_rank"
        )
        row_counts = {
            "n_lines": n_lines,
            "n_train_positives": n_positives,
            "n_synthetic": n_synthetic,
        }
        count_cols = (
            F.lit(count).cast("bigint").alias(name)
            for name, count in row_counts.items()
        )
        return predictions.select(
            "file_name", "line_no", *PAIR_KEYS, rank_col, prediction_col, *count_cols
        )
