"""Queries for train/validation splits, class rebalancing and synthetic positives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.functions.labels import engagement_class, label
from ripplecast.learning.feature_ranges import FeatureRanges
from ripplecast.learning.synthesizer import (
    measure_fidelity,
    measure_losses,
    synthesize,
    synthetic_count,
)
from ripplecast.learning.text_encoder import TARGETS_WITHOUT_REBALANCING
from ripplecast.operators.sampling import (
    ClassBalancer,
    random_split,
    split_by_class,
    value_by_class,
    with_class_weights,
    with_dropout_mean,
)
from ripplecast.queries.features import fit_features
from ripplecast.queries.tables import Tables
from ripplecast.queries.text import text_columns
from ripplecast.schema import TARGETS
from ripplecast.session import checkpoint, run_concurrently, new_scratch_path


def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random split that assigns exactly 80% of the rows to training."""
    log_df = Tables(spark, folder).read("train_log")
    split = random_split(log_df)
    sizes = {"n_train": split.n_train, "n_validation": split.n_validation}
    return log_df.select(
        "row_id",
        split.split_name,
        *(F.lit(n).cast("bigint").alias(name) for name, n in sizes.items()),
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 80/20 split stratified by engagement class."""
    log_df = (
        Tables(spark, folder)
        .read("train_log")
        .select("row_id", engagement_class().alias("engagement_class"))
    )
    class_col = F.col("engagement_class")
    split = split_by_class(log_df, class_col)
    return log_df.select(
        "*",
        split.split_name,
        value_by_class(class_col, split.class_rows).alias("class_rows"),
        value_by_class(class_col, split.class_train_rows).alias("class_train_rows"),
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's sampling weight (the inverse of its class size) for every rebalanced target."""
    targets = [
        target.name
        for target in TARGETS
        if target.name not in TARGETS_WITHOUT_REBALANCING
    ]
    weighted_df = with_class_weights(Tables(spark, folder).read("train_log"), targets)
    return weighted_df.select("row_id", "target", "label", "class_rows", "weight")


def balance_classes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resample the log to 50% replies, write the sampled rows, and return the number of copies of each row."""
    log_df = Tables(spark, folder).read("train_log").withColumn("label", label("reply"))
    balancer = ClassBalancer.fit(log_df)
    balancer.resample(log_df).write.parquet(
        output or new_scratch_path(spark, "balanced")
    )
    return balancer.with_copies(log_df).select(
        "row_id", "label", "expected_copies", "copies"
    )


def word_dropout_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Average a random 30% of each tweet's word vectors to build the text encoder's training input."""
    tables = Tables(spark, folder)
    vectors = tables.word_vectors
    dropout_df = with_dropout_mean(
        vectors.with_known_tokens(tables.spread("train_log")), "known_tokens", vectors
    )
    n_known = F.size("known_tokens").alias("n_known")
    return dropout_df.select(
        "row_id", n_known, "kept_positions", *text_columns(vectors.width)
    )


def mapped_positive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale the reply rows' features to the tanh range used by the synthesizer, without clipping."""
    tables = Tables(spark, folder)
    features_df = checkpoint(
        fit_features(tables)
        .transform(_read_reply_rows(tables))
        .select("row_id", "features")
    )
    scaled_col = (
        F.col("features")
        if features_df.isEmpty()
        else FeatureRanges.fit(features_df).inward.apply("features")
    )
    return features_df.select("row_id", scaled_col.alias("mapped_features"))


def synthesize_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Generate half as many synthetic feature rows as there are replies, using the stored synthesizer."""
    tables = Tables(spark, folder)
    synthesizer, n_replies = run_concurrently(
        spark, lambda: tables.network("synthesizer"), _read_reply_rows(tables).count
    )
    return synthesize(spark, synthesizer, synthetic_count(n_replies))


def augment_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaled training rows augmented with synthetic replies, along with the unaugmented test rows."""
    tables = Tables(spark, folder)
    model, synthetic_df = run_concurrently(
        spark, lambda: fit_features(tables), lambda: synthesize_positives(spark, folder)
    )
    train_df, test_df = (
        model.transform(tables.spread(f"{origin}_log")).select(
            F.lit(origin).alias("origin"),
            "row_id",
            label("reply").alias("label"),
            "features",
        )
        for origin in ("train", "test")
    )
    return train_df.union(test_df).union(
        synthetic_df.select(F.lit("synthetic"), "synthetic_id", "label", "features")
    )


def adversarial_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the stored discriminator on real replies and an equal number of synthetic ones."""
    tables = Tables(spark, folder)
    replies_df = _read_reply_rows(tables)
    model, (synthesizer, discriminator), n_replies = run_concurrently(
        spark,
        lambda: fit_features(tables),
        lambda: tables.networks("synthesizer", "discriminator"),
        replies_df.count,
    )
    return measure_losses(
        model.transform(replies_df),
        synthesize(spark, synthesizer, n_replies),
        discriminator,
    )


def synthetic_feature_fidelity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure, per feature, how closely the stored synthesizer's output matches real replies."""
    tables = Tables(spark, folder)
    model, synthetic_df = run_concurrently(
        spark, lambda: fit_features(tables), lambda: synthesize_positives(spark, folder)
    )
    return measure_fidelity(
        model.transform(_read_reply_rows(tables)), synthetic_df, model.names
    )


def _read_reply_rows(tables: Tables) -> DataFrame:
    return tables.read("train_log").filter("reply_ts IS NOT NULL")
