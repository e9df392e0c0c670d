"""Write predictions as CSV with the header ``Tweet_Id``, ``User_ID`` and one target's prediction column."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ripplecast.schema import get_target
from ripplecast.sources import filesystem

VARIANTS = ("gan", "not_gan")
SUPERSEDED_FOLDER = "_superseded"


def variant_name(oversampled: bool) -> str:
    """Return ``gan`` for a classifier trained with synthetic positives, otherwise ``not_gan``."""
    return "gan" if oversampled else "not_gan"


def validate_variant(variant: str) -> str:
    if variant not in VARIANTS:
        raise ValueError(f"Unknown variant {variant!r}; choose from {VARIANTS}")
    return variant


def write_predictions(
    predictions_df: DataFrame, folder: str, target: str, text_model: str, variant: str
) -> str:
    """Write predictions under ``folder``, e.g. as ``prediction_fav_tfidf_gan.csv``, and return the output path.

    As usual with Spark, the output is a directory of part files, each with a header. It is written to a
    staging path and renamed on completion. Any existing output with the same name is first
    archived under ``SUPERSEDED_FOLDER``.
    """
    spark = predictions_df.sparkSession
    prediction_col = get_target(target).prediction
    output_name = (
        f"{prediction_col}_{text_model.lower()}_{validate_variant(variant)}.csv"
    )
    attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}/_writing-{attempt_id}"
    output_path = f"{folder}/{output_name}"
    predictions_df.selectExpr(
        "tweet_id AS Tweet_Id", "reader_id AS User_ID", prediction_col
    ).write.csv(
        staging_path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if filesystem.exists(spark, output_path):
        filesystem.move(
            spark,
            output_path,
            f"{folder}/{SUPERSEDED_FOLDER}/{attempt_id}/{output_name}",
        )
    filesystem.move(spark, staging_path, output_path)
    return output_path
