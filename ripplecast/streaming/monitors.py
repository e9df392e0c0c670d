"""Streaming monitors that incrementally aggregate log rows.

Monitors store only counts and sums and derive rates at read time. Results are therefore independent of
batch boundaries, and earlier rows are never reprocessed. There is no watermark, so late data always
updates its hourly or daily window. ``follow`` returns the writer to start, and ``result`` can be
called at any time after the first batch.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ripplecast.functions.labels import engagement_class
from ripplecast.functions.tabular import DAY, HOUR, period_start
from ripplecast.operators.clustering import ClusterModel
from ripplecast.operators.metrics import sum_losses, with_loss_metrics
from ripplecast.operators.rates import engagement_count_exprs, engagement_rate_exprs
from ripplecast.operators.stored_predictions import (
    PAIR_KEYS,
    get_max_scores,
    outcomes_by_target,
    single_row_count_exprs,
)
from ripplecast.operators.vocabulary import TermStatistics, count_terms
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.schema import TARGETS
from ripplecast.sources import filesystem
from ripplecast.sources.keyed_table import KeyedTable
from ripplecast.sources.versions import VersionedFolder
from ripplecast.streaming.batches import create_batch_writer

_SCORE_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in ("model_name", *PAIR_KEYS)),
        *(f"{target.prediction} double" for target in TARGETS),
    ]
)


@dataclass(frozen=True)
class _Monitor:
    folder: VersionedFolder
    keys = ()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder, self.keys, in_order=True)

    def _accumulate(
        self, stream_df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Add each batch's aggregates to the table. ``aggregate`` runs in batch mode, so it may group before a join."""
        return create_batch_writer(
            stream_df,
            self.folder,
            lambda batch_df, delivery: self._table.add(aggregate(batch_df), delivery),
        )


class HourlyRates(_Monitor):
    """Track the positive rate of each engagement type by the tweet's UTC creation hour."""

    keys = ("hour_start",)

    def follow(self, log_df: DataFrame) -> DataStreamWriter:
        """Maintain counts in Spark's state store, one entry per hour, and upsert the hours that changed.

        The state partition count is fixed by ``spark.sql.shuffle.partitions`` on the first run. A few are enough.
        """
        timestamped_df = log_df.filter("tweet_ts IS NOT NULL")
        counts_df = timestamped_df.groupBy(
            period_start("tweet_ts", HOUR).alias("hour_start")
        ).agg(*engagement_count_exprs())
        return create_batch_writer(
            counts_df, self.folder, self._table.upsert
        ).outputMode("update")

    def result(self) -> DataFrame:
        return self._table.read().select(*self.keys, "n_rows", *engagement_rate_exprs())


class TokenCounts(_Monitor):
    """Track the token counts used to compute TF-IDF and SIF weights."""

    keys = ("token",)

    def follow(self, log_df: DataFrame, vectors: WordVectors) -> DataStreamWriter:
        return self._accumulate(log_df, lambda batch_df: count_terms(batch_df, vectors))

    def statistics(self) -> TermStatistics:
        """Return term statistics for a text model, equivalent to fitting on all rows processed so far."""
        return TermStatistics.from_counts(self._table.read().drop("merge_result"))

    def result(self) -> DataFrame:
        return self.statistics().table.select(
            "token", "n_occurrences", "df", "idf", "frequency"
        )


class DailyPredictionQuality(_Monitor):
    """Track log loss and RCE of stored predictions by the tweet's UTC day as outcomes arrive.

    Scores are read once into the state store of a stream-stream join. Each batch then looks up only its own join keys,
    regardless of the total number of scores. Outcome counts are also kept in state, so scores added later, such as
    those of a new model, are evaluated against all earlier rows without rereading the log. State therefore grows
    with both inputs, so start the query inside ``use_rocksdb_state_store``.
    """

    keys = ("model_name", "target", "day_start")

    def add_predictions(self, predictions_df: DataFrame, delivery: str) -> None:
        """Publish scores to the stream's file source, before or while it runs. Idempotent per ``delivery``.

        All of a model's predictions for a pair must be in the same delivery. ``delivery`` is used in a directory name.
        """
        spark = self.folder.spark
        path = f"{self._scores_path}/delivery-{delivery}"
        if not filesystem.exists(spark, path):
            staging_path = f"{self.folder.path}/_writing-{uuid.uuid4().hex}"
            get_max_scores(predictions_df).write.parquet(staging_path)
            filesystem.move(spark, staging_path, path)

    def follow(self, log_df: DataFrame) -> DataStreamWriter:
        spark = self.folder.spark
        filesystem.make_folder(spark, self._scores_path)
        scores_df = (
            spark.readStream.schema(_SCORE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._scores_path)
        )
        day_start = period_start("tweet_ts", DAY).alias("day_start")
        counts_df = log_df.filter("tweet_ts IS NOT NULL").select(
            *PAIR_KEYS, day_start, *single_row_count_exprs()
        )
        outcomes_df = outcomes_by_target(
            counts_df.mapInArrow(_preaggregate_pairs, counts_df.schema).join(
                scores_df, PAIR_KEYS
            ),
            ["day_start"],
        )
        return self._accumulate(
            outcomes_df, lambda batch_df: sum_losses(batch_df, self.keys)
        )

    @property
    def _scores_path(self) -> str:
        return f"{self.folder.path}/scores"

    def result(self) -> DataFrame:
        return with_loss_metrics(self._table.read()).select(
            *self.keys, "n_rows", "n_positives", "log_loss", "rce"
        )


def _preaggregate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts map-side by pair and day to reduce key skew, since a stream cannot aggregate before a join."""
    keys = [*PAIR_KEYS, "day_start"]
    for batch in batches:
        aggregations = [
            (name, "sum") for name in batch.column_names if name not in keys
        ]
        yield from pa.table(batch).group_by(keys).aggregate(
            aggregations
        ).rename_columns(batch.column_names).to_batches()


class ClusterCounts(_Monitor):
    """Track the distribution of engagement classes within each text cluster."""

    keys = ("cluster_id", "engagement_class")

    def follow(self, log_df: DataFrame, model: ClusterModel) -> DataStreamWriter:
        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            grouped = model.transform(batch_df).groupBy(
                "cluster_id", engagement_class().alias("engagement_class")
            )
            return grouped.agg(
                F.count("*").alias("n_rows"),
                F.sum("confidence").alias("confidence_sum"),
            )

        return self._accumulate(log_df, aggregate_batch)

    def result(self) -> DataFrame:
        return self._table.read().selectExpr(
            *self.keys, "n_rows", "confidence_sum / n_rows AS mean_confidence"
        )
