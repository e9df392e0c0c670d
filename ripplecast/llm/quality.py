"""Score document quality with a sparse rule ensemble trained on the text statistics of labelled documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.rule_ensemble import RuleEnsemble
from ripplecast.llm.tables import Stored, write_and_measure
from ripplecast.llm.text_statistics import STATISTICS, text_statistics
from ripplecast.operators.lookup import fits_broadcast

MIN_SCORE = 0.3


def compute_statistics(documents: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id`` and ``statistics`` so that fitting and scoring scan the texts only once."""
    return write_and_measure(
        documents.select("doc_id", text_statistics().alias("statistics"))
    ).rows


def _distinct_labels(labels: DataFrame) -> Stored:
    return write_and_measure(labels.select("doc_id", "quality").dropna().distinct())


@dataclass(frozen=True)
class QualityModel:
    """Scores a text from 0 to 1.

    The score depends only on the full, untruncated text. Identical texts get the same score, null text is treated as
    empty, and other columns have no effect regardless of their names. Empty input produces empty output.
    """

    rules: RuleEnsemble

    @classmethod
    def fit(cls, stats_df: DataFrame, labels: DataFrame) -> "QualityModel":
        """Train on the output of ``compute_statistics`` and ``labels``, which has ``doc_id`` and a 0/1 ``quality``.

        Labels with a null value or no matching document are ignored. Duplicate labels count once, and conflicting
        labels both count. Every labelled copy of a text counts. With no labels, every score is 0.5.
        """
        return cls._fit(stats_df, _distinct_labels(labels))

    @classmethod
    def fit_texts(cls, documents: DataFrame, labels: DataFrame) -> "QualityModel":
        """Train the same model as ``fit`` from raw documents instead of precomputed statistics.

        If the labels are small enough to broadcast, a semi join during the scan limits the computation to labelled
        texts. Otherwise statistics are computed for all texts, so that only the statistics are shuffled.
        """
        unique_labels = _distinct_labels(labels)
        texts = documents.select("doc_id", "text")
        if fits_broadcast(documents.sparkSession, unique_labels.n_bytes):
            texts = texts.join(unique_labels.sized, "doc_id", "semi")
        return cls._fit(compute_statistics(texts), unique_labels)

    @classmethod
    def _fit(cls, stats_df: DataFrame, labels: Stored) -> "QualityModel":
        features = [f"statistics.{name}" for name in STATISTICS]
        return cls(
            RuleEnsemble.fit(stats_df.join(labels.sized, "doc_id"), features, "quality")
        )

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row of ``compute_statistics``, including null and duplicate ids."""
        return stats_df.select("doc_id", self.rules.score().alias("score"))

    def accept(self, documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows scoring at least ``min_score``, preserving all columns. The filter runs during the scan."""
        stats_df = documents.select(
            F.struct("*").alias("row"), text_statistics().alias("statistics")
        )
        return stats_df.filter(self.rules.score() >= min_score).select("row.*")
