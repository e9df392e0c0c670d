"""Per-token corpus statistics. Each log row is a document, so a tweet is counted once per reader."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.tokens import TEXT_COLUMN, list_text, token_array
from ripplecast.operators.lookup import broadcast_if_small
from ripplecast.operators.running_totals import with_dense_ids
from ripplecast.operators.word_vectors import ROW_KEY, WordVectors
from ripplecast.session import checkpoint
from ripplecast.sources.versions import Version

SIF_SMOOTHING = 1e-4
# Tokens are never empty, so the empty string is a safe sentinel for the row count in a table of token counts.
ROW_MARKER = ""


def deduplicate_texts(log: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its number of ``copies`` and their minimum ``row_id``."""
    grouped = log.groupBy(list_text(log, TEXT_COLUMN).alias(TEXT_COLUMN))
    return grouped.agg(F.count("*").alias("copies"), F.min("row_id").alias("row_id"))


def _count_tokens(log: DataFrame, tokens: Column) -> DataFrame:
    """Compute each token's occurrence count and document frequency in one pass with map-side aggregation."""
    return (
        log.select(tokens.alias("tokens"))
        .selectExpr(
            "size(tokens) AS length",
            "posexplode(concat(tokens, array_distinct(tokens))) AS (position, token)",
        )
        .groupBy("token")
        .agg(
            F.expr("count_if(position < length) AS n_occurrences"),
            F.expr("count_if(position >= length) AS df"),
        )
    )


def count_tokens(log: DataFrame) -> DataFrame:
    """Return ``(token, n_occurrences, n_rows)`` with no minimum frequency. Counts are additive across logs."""
    return _count_tokens(log, token_array(log)).withColumnRenamed("df", "n_rows")


def number_tokens(counts: DataFrame) -> DataFrame:
    """Assign consecutive zero-based ids to the tokens in sorted order."""
    return with_dense_ids(counts, "token", "token_id").select(
        "token", "token_id", "n_occurrences", "n_rows"
    )


def build_vocabulary(log: DataFrame) -> DataFrame:
    return number_tokens(count_tokens(log))


def count_terms(log: DataFrame, vectors: WordVectors) -> DataFrame:
    """Return ``(token, n_occurrences, df)`` for known tokens and ``ROW_MARKER``. Counts are additive across logs."""
    counts = _count_tokens(log, F.array_append(token_array(log), ROW_MARKER))
    return (
        _with_known_flag(counts, vectors)
        .filter(F.col("is_known") | (F.col("token") == ROW_MARKER))
        .drop("is_known")
    )


def _with_known_flag(counts: DataFrame, vectors: WordVectors) -> DataFrame:
    """Add ``is_known`` to ``counts``, which must already be aggregated by token so that the join has no hot keys."""
    known_tokens = broadcast_if_small(
        vectors.table.selectExpr("token", "true AS is_known"), vectors.n_bytes
    )
    return counts.join(known_tokens, "token", "left").fillna({"is_known": False})


@dataclass(frozen=True)
class TermStatistics:
    """Token counts used to compute TF-IDF and smooth inverse frequency (SIF) weights."""

    counts: DataFrame
    n_rows: int
    n_occurrences: int

    @classmethod
    def fit(cls, log: DataFrame, vectors: WordVectors) -> "TermStatistics":
        return cls.from_counts(checkpoint(count_terms(log, vectors)))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "TermStatistics":
        """Build the statistics from the materialised output of ``count_terms``."""
        is_token = F.col("token") != ROW_MARKER
        n_rows, n_occurrences = counts.select(
            F.sum(F.when(~is_token, F.col("df"))),
            F.sum(F.when(is_token, F.col("n_occurrences"))),
        ).first()
        return cls(counts.filter(is_token), n_rows or 0, n_occurrences or 0)

    def save(self, version: Version) -> None:
        version.write("term_counts", self.counts)
        version.details["term_counts"] = {
            "n_rows": self.n_rows,
            "n_occurrences": self.n_occurrences,
        }

    @classmethod
    def load(cls, version: Version) -> "TermStatistics":
        return cls(version.read("term_counts"), **version.details["term_counts"])

    @property
    def table(self) -> DataFrame:
        """The counts with each token's ``idf``, ``frequency`` and ``sif_weight``."""
        frequency = F.col("n_occurrences") / self.n_occurrences
        return self.counts.withColumns(
            {
                "idf": F.log((1 + self.n_rows) / (1 + F.col("df"))) + 1,
                "frequency": frequency,
                "sif_weight": SIF_SMOOTHING / (SIF_SMOOTHING + frequency),
            }
        )

    @property
    def unseen_idf(self) -> float:
        """The IDF of a known token that does not appear in the training log."""
        return math.log(1 + self.n_rows) + 1


def measure_coverage(
    log: DataFrame,
    vectors: WordVectors,
    group_cols: Sequence[str],
    keys: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Measure how much text is lost to out-of-vocabulary tokens, grouped by ``group_cols``."""
    counts_per_row = vectors.with_token_ids(log, keys).select(
        *group_cols,
        F.size(token_array(log)).alias("length"),
        F.size("token_ids").alias("known")
    )
    distinct_tokens = log.select(
        *group_cols, F.explode(token_array(log)).alias("token")
    ).distinct()
    unknown_tokens = (
        _with_known_flag(distinct_tokens, vectors)
        .filter("NOT is_known")
        .select(*group_cols, "token")
    )
    return (
        counts_per_row.unionByName(unknown_tokens, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count("length").alias("n_rows"),
            F.count_if(F.col("known") == 0).alias("n_rows_without_known"),
            F.sum("length").alias("n_tokens"),
            F.sum("known").alias("n_known"),
            F.count("token").alias("n_distinct_unknown"),
        )
        .withColumn("known_share", F.try_divide("n_known", "n_tokens"))
    )
