"""Helpers for reading a corpus and materializing intermediate tables to shared storage with size statistics."""

import string
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ripplecast.functions.draws import random_bigint
from ripplecast.operators.lookup import broadcast_if_small, lookup_join
from ripplecast.operators.order_statistics import compute_order_statistics
from ripplecast.session import new_scratch_path
from ripplecast.sources import filesystem

MIN_BYTES_PER_TASK = 2**19
MAX_BYTES_TO_SPREAD = 2**27
BYTES_PER_FIELD = 16


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``directory``, repartitioning a single medium-sized file for parallelism."""
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    size = filesystem.file_size(spark, path)
    if size is None or not 2 * MIN_BYTES_PER_TASK <= size <= MAX_BYTES_TO_SPREAD:
        return df
    return df.repartition(
        min(size // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast ``text`` to a string, replacing null with an empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII letters."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def document_key() -> Column:
    """Return a composite key of id and text hash, to handle null or duplicate ids. Struct fields join null-safely."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def has_duplicate_ids(documents: DataFrame) -> bool:
    """Return whether any ``doc_id`` is duplicated. Checking only the ids usually avoids shuffling all the texts."""
    return not documents.groupBy("doc_id").count().filter("count > 1").isEmpty()


def sample_training_documents(
    documents: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample the rows of up to ``max_documents`` ids, independently of partitioning. Only histograms are shuffled."""
    sample_key = random_bigint("training sample", seed, "doc_id")
    keys_df = documents.select(F.lit(0).alias("series"), sample_key.alias("value"))
    order_stats = compute_order_statistics(
        keys_df, lambda n: [min(n, max_documents) - 1] if max_documents else []
    )
    threshold = next(
        (value for series in order_stats.values() for value in series.at_rank.values()),
        None,
    )
    return documents.filter(sample_key <= F.lit(threshold))


@dataclass(frozen=True)
class Stored:
    """A table materialized to shared storage, so it is computed once and survives executor loss."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def sized(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if its measured size allows, otherwise sort-merge."""
        return broadcast_if_small(self.rows, self.n_bytes)

    def select(self, *columns: Column | str) -> "Stored":
        """Select or rename columns, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def attach_to(self, df: DataFrame, join_key: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to this table on ``join_key``, which must be unique in this table but may be skewed in ``df``."""
        return lookup_join(df, self.rows, join_key, self.n_bytes, how)


def write_and_measure(df: DataFrame, variable_bytes: Column | int = 0) -> Stored:
    """Write ``df`` and record its size. ``variable_bytes`` is the per-row size of its strings, arrays and structs."""
    spark, metrics = df.sparkSession, Observation()
    path = new_scratch_path(spark, "corpus")
    row_bytes = F.lit(BYTES_PER_FIELD * (len(df.columns) + 1)) + variable_bytes
    observed_df = df.observe(
        metrics, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    observed_df.write.parquet(path)
    return Stored(
        spark.read.schema(df.schema).parquet(path),
        metrics.get["rows"],
        metrics.get["bytes"] or 0,
    )
