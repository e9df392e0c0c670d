"""Isotonic calibration of stored probabilities inflated by oversampling, fitted on the earlier half of their outcomes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.operators.isotonic import IsotonicMaps
from ripplecast.operators.lookup import broadcast_if_small
from ripplecast.operators.metrics import as_outcomes, sum_losses, with_loss_metrics
from ripplecast.operators.running_totals import with_running_totals
from ripplecast.operators.stored_predictions import (
    MODEL_AND_TARGET,
    get_max_scores,
    join_scores_to_rows,
)
from ripplecast.schema import TARGETS
from ripplecast.session import checkpoint
from ripplecast.sources.versions import VersionedFolder

FIT, HOLDOUT = "fit", "holdout"
CORRECTED_TABLE = "predictions"
_BYTES_PER_GROUP = 128


@dataclass(frozen=True)
class Recalibration:
    """Manages a versioned folder of calibration ``maps`` (one per model and target) and calibrated ``predictions``."""

    folder: VersionedFolder

    @property
    def maps(self) -> IsotonicMaps:
        return IsotonicMaps.load(self.folder.child("maps").require())

    def run(self, log: DataFrame, predictions: DataFrame) -> DataFrame:
        """Fit and save the maps, calibrate and write all ``predictions``, and return the scored rows of ``log``.

        Each row has its ``split_name``, ``label``, ``score`` and ``calibrated`` score, plus the holdout RCE of its model
        and target before and after calibration. Holdout labels are not used to fit the maps.
        """
        scores = checkpoint(
            get_max_scores(predictions).dropna(
                "all", subset=[target.prediction for target in TARGETS]
            )
        )
        split_df = _split_by_time(
            checkpoint(join_scores_to_rows(log, scores, ["row_id", "tweet_ts"]))
        )
        with self.folder.child("maps").new_version() as maps_version:
            IsotonicMaps.fit(
                as_outcomes(split_df.filter(F.col("split_name") == FIT)),
                MODEL_AND_TARGET,
            ).save(maps_version)
        with self.folder.child(CORRECTED_TABLE).new_version(
            maps=maps_version.name
        ) as predictions_version:
            predictions_version.write(CORRECTED_TABLE, self.correct(scores))

        calibrated_df = self.maps.transform(split_df)
        unpivoted_df = as_outcomes(
            calibrated_df.filter(F.col("split_name") == HOLDOUT)
        ).selectExpr(
            *MODEL_AND_TARGET,
            "n_rows",
            "n_positives",
            "stack(2, false, score, true, calibrated) AS (is_after, score)"
        )
        rce_df = (
            with_loss_metrics(sum_losses(unpivoted_df, [*MODEL_AND_TARGET, "is_after"]))
            .groupBy(*MODEL_AND_TARGET)
            .agg(
                F.expr("max(rce) FILTER (WHERE NOT is_after) AS rce_before"),
                F.expr("max(rce) FILTER (WHERE is_after) AS rce_after"),
            )
        )
        return _with_group_values(calibrated_df, rce_df).select(
            *MODEL_AND_TARGET,
            "row_id",
            "split_name",
            "label",
            "score",
            "calibrated",
            "rce_before",
            "rce_after"
        )

    def correct(self, predictions: DataFrame) -> DataFrame:
        """Apply the saved calibration maps to the probabilities in any prediction table. Labels are not required."""
        maps = self.maps
        for target in TARGETS:
            target_df = predictions.withColumn("target", F.lit(target.name))
            predictions = maps.transform(
                target_df, target.prediction, target.prediction
            ).drop("target")
        return predictions


def _split_by_time(df: DataFrame) -> DataFrame:
    """Assign rows up to the exact median ``tweet_ts`` of their model and target to the fit split.

    Later rows and rows with a null timestamp go to the holdout split.
    """
    ts_counts = (
        df.filter("tweet_ts IS NOT NULL")
        .groupBy(*MODEL_AND_TARGET, "tweet_ts")
        .agg(F.count("*").alias("n"))
    )
    running_counts = with_running_totals(
        ts_counts, MODEL_AND_TARGET, F.asc("tweet_ts"), ["n"]
    )
    later_half = running_counts.filter("2 * running_n >= total_n")
    medians = later_half.groupBy(*MODEL_AND_TARGET).agg(
        F.min("tweet_ts").alias("median_ts")
    )
    split_name = F.when(F.col("tweet_ts") <= F.col("median_ts"), FIT).otherwise(HOLDOUT)
    return _with_group_values(df, medians).withColumn("split_name", split_name)


def _with_group_values(df: DataFrame, group_df: DataFrame) -> DataFrame:
    group_df = checkpoint(group_df)
    return df.join(
        broadcast_if_small(group_df, group_df.count() * _BYTES_PER_GROUP),
        list(MODEL_AND_TARGET),
        "left",
    )
