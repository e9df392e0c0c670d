"""Schemas and readers for the queries' input tables, each stored as ``<name>.parquet`` in a data folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ripplecast.operators.clustering import Centres
from ripplecast.operators.networks import Network, read_networks
from ripplecast.operators.small_tables import collect_bounded
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.schema import LIST, LOG_FIELDS, TEXT
from ripplecast.sources import filesystem

LOG_SCHEMA = ", ".join(
    [
        "row_id bigint",
        *(
            f"{name} {TEXT if dtype == LIST else dtype}"
            for name, dtype in LOG_FIELDS.items()
        ),
    ]
)
SCHEMAS = {
    "train_log": LOG_SCHEMA,
    "test_log": LOG_SCHEMA,
    "log_lines": "file_name string, line_no bigint, line string",
    "past_predictions": (
        "tweet_id string, reader_id string, model_name string, prediction_reply double,"
        " prediction_retweet double, prediction_quote double, prediction_fav double"
    ),
    "word_vectors": "token string, token_id bigint, vector array<double>, bias double",
    "network_weights": (
        "network string, layer int, unit int, weights array<double>, bias double, norm_mean double,"
        " norm_var double, norm_scale double, norm_shift double, activation string"
    ),
    "cluster_centres": "cluster_id bigint, centre array<double>",
    "language_ranks": "language_id string, language_rank int",
}
MAX_RANKED_LANGUAGES = 1_000
MIN_BYTES_PER_TASK = 2**18
MAX_BYTES_TO_SPREAD = 2**29


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a log, repartitioning it if needed to parallelise expensive per-row work.

        Each Parquet row group is read by one task, so a small file with few row groups is repartitioned across cores.
        Larger files are already scanned in parallel and are not shuffled.
        """
        log_df, path = self.read(name), self.path(name)
        size_bytes = filesystem.file_size(self.spark, path)
        if size_bytes is None or size_bytes > MAX_BYTES_TO_SPREAD:
            return log_df
        n_partitions = min(
            size_bytes // MIN_BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        has_few_row_groups = (
            2 * filesystem.count_row_groups(self.spark, path, size_bytes) < n_partitions
        )
        return (
            log_df.repartition(n_partitions, "row_id") if has_few_row_groups else log_df
        )

    @cached_property
    def word_vectors(self) -> WordVectors:
        return WordVectors.of(self.read("word_vectors"))

    @cached_property
    def language_ranks(self) -> dict[str, int]:
        ranks = collect_bounded(
            self.read("language_ranks"), MAX_RANKED_LANGUAGES, "ranked languages"
        )
        return dict(
            zip(ranks["language_id"].to_pylist(), ranks["language_rank"].to_pylist())
        )

    @cached_property
    def centres(self) -> Centres:
        return Centres.of(self.read("cluster_centres"))

    def networks(self, *names: str) -> list[Network]:
        return read_networks(self.read("network_weights"), names)

    def network(self, name: str) -> Network:
        return self.networks(name)[0]
