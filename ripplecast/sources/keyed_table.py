"""A persisted table with one row per key, supporting upserts and additive merges."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.operators.small_tables import collect_bounded
from ripplecast.session import checkpoint
from ripplecast.sources.versions import Version, VersionedFolder

PARTITION_COLUMN = "part"
MAX_PARTITIONS = 100_000


def merge_result(is_change_col: str) -> Column:
    """Build an aggregate for a key's merge status. ``is_change_col`` distinguishes incoming rows from existing ones."""
    status = F.when(F.every(is_change_col), "inserted").when(
        F.some(is_change_col), "updated"
    )
    return status.otherwise("kept").alias("merge_result")


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by the ``part_by`` key columns and hash-bucketed on all keys into ``n_buckets``.

    A merge reads and rewrites only the affected partitions. Its manifest maps each partition to the version that
    stores it, so merges are atomic for readers. The first merge determines the partition layout.

    The ``merge_result`` column gives each row's status in the last merge: kept, updated or inserted. A merge may pass
    a batch ID as ``delivery``; replaying a merged batch is a no-op, so a job can be retried safely regardless of
    where it stopped. Set ``in_order`` if batches arrive in order, as in streaming, where only the last can be replayed.
    """

    folder: VersionedFolder
    keys: Sequence[str]
    part_by: Sequence[str] = ()
    n_buckets: int = 1
    in_order: bool = False

    def read(self) -> DataFrame:
        latest = self.folder.require()
        unchanged_partitions = [
            partition
            for partition, version in latest.details["parts"].items()
            if version != latest.name
        ]
        df = latest.read("rows").drop(PARTITION_COLUMN)
        if not unchanged_partitions:
            return df
        return df.union(
            self._read_parts(latest, unchanged_partitions).withColumn(
                "merge_result", F.lit("kept")
            )
        )

    def has_merged(self, delivery: str) -> bool:
        version = (
            self.folder.latest()
            if self.in_order
            else self.folder.latest(delivery=delivery)
        )
        return version is not None and version.details["delivery"] == delivery

    def upsert(self, changes_df: DataFrame, delivery: str | None = None) -> None:
        """Insert or replace rows by key. Keys must be unique in ``changes_df``."""
        self._merge(changes_df, "max_by({}, _is_change)", delivery)

    def add(self, changes_df: DataFrame, delivery: str) -> None:
        """Add the values in ``changes_df`` to the existing values for the same keys."""
        self._merge(changes_df, "sum({})", delivery)

    def _merge(
        self, changes_df: DataFrame, agg_template: str, delivery: str | None
    ) -> None:
        if delivery is not None and self.has_merged(delivery):
            return
        latest = self.folder.latest()
        layout = (
            latest.details["layout"]
            if latest
            else {"part_by": list(self.part_by), "n_buckets": self.n_buckets}
        )
        partition_versions = latest.details["parts"] if latest else {}
        partition_col = self._part(**layout).alias(PARTITION_COLUMN)
        affected_partitions = partition_versions.keys()
        if partition_versions and (layout["part_by"] or layout["n_buckets"] > 1):
            changes_df = checkpoint(changes_df)
            affected_partitions &= collect_bounded(
                changes_df.select(partition_col).distinct(),
                MAX_PARTITIONS,
                "table parts",
            )[PARTITION_COLUMN].to_pylist()

        df = changes_df.withColumn("_is_change", F.lit(True))
        if affected_partitions:
            df = df.union(
                self._read_parts(latest, affected_partitions).select(
                    *changes_df.columns, F.lit(False)
                )
            )
        merged_df = df.groupBy(*self.keys).agg(
            *(
                F.expr(agg_template.format(name)).alias(name)
                for name in changes_df.columns
                if name not in self.keys
            ),
            merge_result("_is_change"),
        )
        with self.folder.new_version(delivery=delivery, layout=layout) as version:
            written_partitions = version.write_parts(
                "rows", merged_df.select("*", partition_col), PARTITION_COLUMN
            )
            version.details["parts"] = partition_versions | dict.fromkeys(
                written_partitions, version.name
            )

    def _part(self, part_by: Sequence[str], n_buckets: int) -> Column:
        # Use Spark's shuffle hash so that each task writes whole buckets when bucket and shuffle partition counts match.
        bucket = (
            F.pmod(F.hash(*self.keys), F.lit(n_buckets)) if n_buckets > 1 else F.lit(0)
        )
        return F.concat_ws("_", *(F.hex(F.xxhash64(name)) for name in part_by), bucket)

    def _read_parts(self, latest: Version, partitions: Collection[str]) -> DataFrame:
        partition_versions = latest.details["parts"]
        table_paths = {
            name: self.folder.require(name).table_path("rows")
            for name in {partition_versions[p] for p in partitions}
        }
        paths = [
            f"{table_paths[partition_versions[p]]}/{PARTITION_COLUMN}={p}"
            for p in partitions
        ]
        return self.folder.spark.read.schema(latest.schema("rows")).parquet(*paths)
