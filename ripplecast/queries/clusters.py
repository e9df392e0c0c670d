"""Queries that apply, summarize and refit the stored text clusters."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED
from ripplecast.functions.labels import engagement_class
from ripplecast.functions.tokens import TEXT_COLUMN
from ripplecast.functions.vectors import (
    mean_squared_error,
    numbered_names,
    vector_to_columns,
)
from ripplecast.learning.kmeans import fit_centres, refine_centres
from ripplecast.operators.clustering import ClusterModel, ScaledMeans
from ripplecast.operators.matching import contingency, match_clusters
from ripplecast.operators.networks import Network
from ripplecast.operators.shards import Shards
from ripplecast.operators.text_models import TfIdfText
from ripplecast.operators.vocabulary import deduplicate_texts
from ripplecast.queries.tables import Tables
from ripplecast.queries.text import text_columns
from ripplecast.schema import N_ENGAGEMENT_CLASSES
from ripplecast.session import checkpoint, run_concurrently

TOP_TOKENS = 10


def load_cluster_model(tables: Tables) -> ClusterModel:
    """Load the stored encoder and centres, and fit the input scaler on the training log."""
    components = run_concurrently(
        tables.spark,
        lambda: ScaledMeans.fit(tables.spread("train_log"), tables.word_vectors),
        lambda: tables.network("cluster_encoder"),
        lambda: tables.centres,
    )
    return ClusterModel(*components)


def _encode_log(
    tables: Tables, keep_cols: Sequence[Column | str], log: DataFrame | None = None
) -> DataFrame:
    """Return ``keep_cols``, the scaled ``text_vector`` and the latent ``code`` for ``log`` (default: the training log)."""
    log = tables.spread("train_log") if log is None else log
    (_, scaled_df), encoder = run_concurrently(
        tables.spark,
        lambda: ScaledMeans.fit_transform(log, tables.word_vectors, keep_cols),
        lambda: tables.network("cluster_encoder"),
    )
    return scaled_df.withColumn("code", encoder.apply("text_vector"))


def _with_reconstruction_error(encoded_df: DataFrame, decoder: Network) -> DataFrame:
    mse = mean_squared_error("text_vector", "reconstruction", decoder.widths[-1])
    return encoded_df.withColumn("reconstruction", decoder.apply("code")).withColumn(
        "reconstruction_mse", mse
    )


def _assign_clusters(
    tables: Tables, keep_cols: Sequence[Column | str], log: DataFrame | None = None
) -> DataFrame:
    return tables.centres.assign(_encode_log(tables, keep_cols, log), F.col("code"))


def _weighted_codes(tables: Tables) -> AbstractContextManager[Shards]:
    """Encode each distinct text once and weight it by its row count, which speeds up every k-means iteration."""
    encoded_df = _encode_log(
        tables, ["row_id", "copies"], deduplicate_texts(tables.read("train_log"))
    )
    return Shards.of(
        encoded_df,
        ["code", F.col("copies").alias("weight")],
        encoded_df.count(),
        DEFAULT_SEED,
    ).cached()


def scaled_mean_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clustering input: each tweet's mean word vector, min-max scaled to [0, 1] per dimension."""
    tables = Tables(spark, folder)
    _, scaled_df = ScaledMeans.fit_transform(
        tables.spread("train_log"), tables.word_vectors, ["row_id", "n_known"]
    )
    return scaled_df.select(
        "row_id", "n_known", *text_columns(tables.word_vectors.width)
    )


def autoencoder_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tweet's latent code and reconstruction error from the stored autoencoder."""
    tables = Tables(spark, folder)
    decoder = tables.network("cluster_decoder")
    df = _with_reconstruction_error(_encode_log(tables, ["row_id"]), decoder)
    return df.select(
        "row_id",
        *vector_to_columns("code", numbered_names("code", decoder.widths[0])),
        "reconstruction_mse"
    )


def initial_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Return 16 initial centres for deep clustering, from the best of 20 k-means runs on the latent codes."""
    with _weighted_codes(Tables(spark, folder)) as codes:
        return fit_centres(codes).to_frame(spark)


def refine_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means on the training log until convergence, starting from the stored centres."""
    tables = Tables(spark, folder)
    with _weighted_codes(tables) as codes:
        refined = refine_centres(codes, tables.centres)
    centre_cols = vector_to_columns(
        "centre", numbered_names("centre", refined.centres.points.shape[1])
    )
    n_iterations = F.lit(refined.n_iterations).alias("n_rounds")
    return refined.to_frame(spark).select(
        "cluster_id", *centre_cols, "n_rows", "cost", n_iterations
    )


def soft_cluster_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every tweet's squared distance and soft assignment to each stored cluster."""
    tables = Tables(spark, folder)
    assignments = _assign_clusters(tables, ["row_id"])
    return assignments.select(
        "row_id", tables.centres.per_centre(squared_distance="squared_distances", q="q")
    )


def sharpened_cluster_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sharpened target distribution for deep clustering, with each cluster's total probability mass."""
    tables = Tables(spark, folder)
    targets = tables.centres.with_targets(
        checkpoint(_assign_clusters(tables, ["row_id"]).select("row_id", "q"))
    )
    return targets.select(
        "row_id", tables.centres.per_centre(cluster_mass="masses", p="p")
    )


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test tweet's assigned cluster and the confidence of that assignment."""
    tables = Tables(spark, folder)
    assignments = load_cluster_model(tables).transform(tables.spread("test_log"))
    return assignments.select("row_id", "cluster_id", "confidence")


def cluster_class_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contingency table of text clusters and engagement classes."""
    assignments = _assign_clusters(
        Tables(spark, folder), [engagement_class().alias("engagement_class")]
    )
    return contingency(assignments, "engagement_class")


def cluster_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the optimal one-to-one matching of clusters to engagement classes and its accuracy."""
    tables = Tables(spark, folder)
    assignments = _assign_clusters(
        tables, [engagement_class().alias("engagement_class")]
    )
    return match_clusters(
        assignments, "engagement_class", tables.centres.ids, N_ENGAGEMENT_CLASSES
    )


def cluster_model_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored model's mean KL divergence and reconstruction error per cluster."""
    tables = Tables(spark, folder)
    df = _with_reconstruction_error(
        _assign_clusters(tables, []), tables.network("cluster_decoder")
    )
    assignments = checkpoint(df.select("cluster_id", "q", "reconstruction_mse"))
    return (
        tables.centres.with_targets(assignments)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("divergence").alias("mean_divergence"),
            F.avg("reconstruction_mse").alias("mean_reconstruction_mse"),
        )
    )


def cluster_top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten tokens in each cluster by total TF-IDF weight."""
    tables = Tables(spark, folder)
    keys = ["row_id", "copies", "cluster_id"]
    vectors = tables.word_vectors
    texts, tfidf = run_concurrently(
        spark,
        lambda: _assign_clusters(
            tables,
            ["row_id", "copies", TEXT_COLUMN],
            deduplicate_texts(tables.read("train_log")),
        ),
        lambda: TfIdfText.fit(tables.spread("train_log"), vectors),
    )
    token_totals = (
        tfidf.term_weights(texts, keys)
        .groupBy("cluster_id", "token")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.expr("sum(copies * weight) AS total_weight"),
        )
    )
    # Spark applies the rank limit within each task before the shuffle, so no task receives an entire cluster.
    rank_window = Window.partitionBy("cluster_id").orderBy(
        F.round("total_weight", 6).desc(), "token"
    )
    ranked_df = token_totals.withColumn("token_rank", F.row_number().over(rank_window))
    top_tokens = ranked_df.filter(F.col("token_rank") <= TOP_TOKENS)
    return top_tokens.select(
        "cluster_id", "token_rank", "token", "n_rows", "total_weight"
    )
