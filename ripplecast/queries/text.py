"""Queries for token statistics, co-occurrences and sentence vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.functions.tabular import WEEK, period_start
from ripplecast.functions.tokens import pad_ids
from ripplecast.functions.vectors import numbered_names, vector_to_columns
from ripplecast.operators.common_component import MODES
from ripplecast.operators.cooccurrence import (
    count_cooccurrences,
    estimate_matrix_size,
    loss_by_token,
)
from ripplecast.operators.small_tables import top_n_rows, create_small_dataframe
from ripplecast.operators.text_models import EncodedText, SifMeans, SifText, TfIdfText
from ripplecast.operators.vocabulary import (
    TermStatistics,
    build_vocabulary,
    measure_coverage,
)
from ripplecast.queries.tables import Tables
from ripplecast.session import new_scratch_path
from ripplecast.sources.summed_table import RUNS_PER_TIER, SummedTable
from ripplecast.sources.versions import VersionedFolder

RECENT_WEEKS = 3


def text_columns(width: int) -> list[Column]:
    """Expand ``text_vector`` into the columns ``text_0``, ``text_1`` and so on."""
    return vector_to_columns("text_vector", numbered_names("text", width))


def token_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the vocabulary of all training tokens, with dense ids and counts."""
    return build_vocabulary(Tables(spark, folder).spread("train_log"))


def token_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the corpus frequency and smooth inverse frequency (SIF) weight of each in-vocabulary token."""
    tables = Tables(spark, folder)
    term_stats = TermStatistics.fit(tables.spread("train_log"), tables.word_vectors)
    return term_stats.table.select("token", "n_occurrences", "frequency", "sif_weight")


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much text is out of vocabulary (has no word vector), by log and language."""
    tables = Tables(spark, folder)
    train_df, test_df = (
        tables.spread(name).withColumn("log_name", F.lit(name))
        for name in ("train_log", "test_log")
    )
    return measure_coverage(
        train_df.union(test_df),
        tables.word_vectors,
        ["log_name", "language_id"],
        ["log_name", "row_id"],
    )


def padded_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each test tweet as token ids offset by one, zero-padded to the longest sequence."""
    tables = Tables(spark, folder)
    encoded_df = tables.word_vectors.with_token_ids(tables.spread("test_log"))
    max_length = encoded_df.selectExpr("coalesce(max(size(token_ids)), 0)").first()[0]
    ids = F.col("token_ids")
    return encoded_df.select(
        "row_id",
        F.size(ids).alias("n_known"),
        pad_ids(ids, max_length).alias("padded_ids"),
    )


def token_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Build the distance-weighted co-occurrence matrix used to train word vectors."""
    return count_cooccurrences(Tables(spark, folder).read("train_log"))


def approx_cooccurrence_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the vocabulary size and the matrix size for windows 1 to 10, without building either."""
    return estimate_matrix_size(Tables(spark, folder).spread("train_log"))


def merge_cooccurrence_counts(
    spark: SparkSession, folder: str, matrix_path: str | None = None
) -> DataFrame:
    """Store the training log's matrix, then merge in the following week's counts without rescanning the old log."""
    tables = Tables(spark, folder)
    matrix = _open_cooccurrence_table(spark, matrix_path)
    for log_name in ("train_log", "test_log"):
        matrix.add(count_cooccurrences(tables.read(log_name)), log_name)
    return matrix.read()


def merge_weekly_cooccurrences(
    spark: SparkSession, folder: str, matrix_path: str | None = None
) -> DataFrame:
    """Build the training log's matrix incrementally, as a weekly job would: a backfill, then one batch per recent week.

    Weeks are aligned to the epoch, and tweets with a null timestamp belong to the backfill. Runs are compacted in pairs.
    """
    log_df = Tables(spark, folder).read("train_log")
    matrix = _open_cooccurrence_table(spark, matrix_path, runs_per_tier=2)
    week_col = period_start("tweet_ts", WEEK)
    recent_weeks_df = top_n_rows(
        log_df.select(week_col.alias("start")).dropna().distinct(),
        RECENT_WEEKS,
        F.desc("start"),
    )
    week_starts = sorted(start for (start,) in recent_weeks_df.collect())
    matrix.add(
        count_cooccurrences(
            log_df.filter(week_col.isNull() | ~week_col.isin(week_starts))
        ),
        "backfill",
    )
    for start in week_starts:
        matrix.add(
            count_cooccurrences(log_df.filter(week_col == start)), f"week from {start}"
        )
    return matrix.read()


def _open_cooccurrence_table(
    spark: SparkSession, path: str | None, runs_per_tier: int = RUNS_PER_TIER
) -> SummedTable:
    table_folder = VersionedFolder(
        spark, path or new_scratch_path(spark, "cooccurrence")
    )
    return SummedTable(table_folder, ["token_a", "token_b"], runs_per_tier)


def word_vector_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored vectors' per-token loss on the log's co-occurrences. A high loss means they need retraining."""
    tables = Tables(spark, folder)
    return loss_by_token(
        count_cooccurrences(tables.read("train_log")), tables.word_vectors
    )


def tfidf_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the normalised TF-IDF weight of each in-vocabulary token in each training row."""
    tables = Tables(spark, folder)
    log_df = tables.spread("train_log")
    return TfIdfText.fit(log_df, tables.word_vectors).term_weights(log_df)


def tfidf_sentence_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each tweet as the TF-IDF-weighted mean of its word vectors."""
    tables = Tables(spark, folder)
    log_df = tables.spread("train_log")
    vectors = tables.word_vectors
    return (
        TfIdfText.fit(log_df, vectors)
        .transform(log_df)
        .select("row_id", "n_known", *text_columns(vectors.width))
    )


def sif_weighted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each tweet as the mean of its word vectors, weighted by smooth inverse frequency."""
    tables = Tables(spark, folder)
    log_df = tables.spread("train_log")
    vectors = tables.word_vectors
    return (
        SifMeans.fit(log_df, vectors)
        .transform(log_df)
        .select("row_id", "n_known", *text_columns(vectors.width))
    )


def sif_common_component(spark: SparkSession, folder: str) -> DataFrame:
    """Return the common component (first singular vector) of the SIF means and its share of their total energy."""
    tables = Tables(spark, folder)
    component = SifText.fit(tables.spread("train_log"), tables.word_vectors).component
    return create_small_dataframe(
        spark,
        [
            (*entry, component.singular_value, component.energy_share)
            for entry in enumerate(component.direction)
        ],
        "dim int, loading double, singular_value double, energy_share double",
    )


def sif_sentence_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each SIF mean into its projection onto the common component and the residual."""
    tables = Tables(spark, folder)
    log_df = tables.spread("train_log")
    model = SifText.fit(log_df, tables.word_vectors)
    mode_cols = {mode: model.component.part("text_vector", mode) for mode in MODES}
    vectors_df = (
        model.means.transform(log_df)
        .withColumns(mode_cols)
        .unpivot("row_id", list(MODES), "sif_mode", "text_vector")
    )
    return vectors_df.select("row_id", "sif_mode", *text_columns(model.width))


def text_encoder_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tweet's sentence vector and text-only like probability with the stored like encoder."""
    tables = Tables(spark, folder)
    model = EncodedText(tables.word_vectors, tables.network("text_encoder_like"))
    encoded_df = model.with_probability(tables.spread("train_log"))
    return encoded_df.select("row_id", "probability", *text_columns(model.width))
