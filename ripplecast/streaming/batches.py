"""Micro-batch helpers that give all streaming jobs exactly-once semantics.

On restart, Spark replays the last uncommitted batch with the same ID and rows. Sinks are idempotent:
each batch is committed as one version tagged with its ID, and already committed batches are skipped.
The checkpoint is stored inside the sink directory so it cannot be paired with the wrong sink.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ripplecast.session import configured
from ripplecast.sources.versions import VersionedFolder

CHECKPOINT_FOLDER = "_stream"
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per partition for both sides of a join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def create_batch_writer(
    stream_df: DataFrame,
    folder: VersionedFolder,
    commit: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Create a writer that calls ``commit(batch_df, delivery)``, which must save a version tagged with ``delivery``.

    The caller sets the trigger and starts the query.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        delivery = f"batch-{batch_id}"
        latest = folder.latest()
        if latest and latest.details.get("delivery") == delivery:
            # Upstream stateful operators commit their state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(batch_df, delivery)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{folder.path}/{CHECKPOINT_FOLDER}"
    )
    return writer.foreachBatch(commit_once)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, respecting the source's batch size limits, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def use_rocksdb_state_store(
    spark: SparkSession, n_partitions: int | None = None
) -> AbstractContextManager[None]:
    """Use the off-heap RocksDB state store with changelog checkpointing for queries started in this context.

    Each batch commits every state partition, so the default is one per core. The count is fixed on the first run.
    """
    shuffle_config = {
        "spark.sql.shuffle.partitions": n_partitions
        or spark.sparkContext.defaultParallelism
    }
    return configured(spark, _ROCKSDB_STATE_STORE_CONFIG | shuffle_config)
