"""Incremental exact deduplication of each new delivery (batch of documents) against all previous deliveries.

The index is a Parquet table with one row per distinct text, bucketed and sorted by digest. A delivery is reduced
to its distinct digests, a sort-merge anti-join removes those already indexed, and the rest are appended.
Bucketing avoids shuffling the index, so only the delivery's digests are shuffled. Every delivery adds a file to
each bucket; ``DigestIndex.compact`` merges these small files.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.llm.tables import (
    ascii_lower,
    document_key,
    has_duplicate_ids,
    write_and_measure,
    text_or_empty,
)
from ripplecast.session import shuffle_partitions
from ripplecast.sources import filesystem
from ripplecast.sources.versions import Version, VersionedFolder

DIGEST_BYTES = 32
_ENTRY_SCHEMA = "digest binary, keep_id bigint, delivery string"


def text_digest(text: Column | str = "text") -> Column:
    """Return the binary SHA-256 of the UTF-8 text after ASCII lowercasing. Null is treated as an empty string."""
    return F.unhex(F.sha2(ascii_lower(text_or_empty(text)), 256))


@dataclass(frozen=True)
class DigestIndex:
    """Persistent index of text digests, each with its retained document and first delivery. Single writer only."""

    folder: VersionedFolder

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> "DigestIndex":
        """Open the index at ``path``, or create one with ``n_buckets`` (default: the session's shuffle partitions).

        Bucketing metadata is stored in the folder, so later sessions can reopen it without a metastore.
        """
        folder = VersionedFolder(spark, filesystem.qualify_path(spark, path))
        if folder.latest() is None:
            with folder.new_version(
                n_buckets=n_buckets or shuffle_partitions(spark)
            ) as staged_version:
                filesystem.make_folder(spark, _location(staged_version))
        _register_table(folder.require())
        return cls(folder)

    @property
    def table(self) -> str:
        return _table_name(self.folder.require())

    @property
    def n_buckets(self) -> int:
        return self.folder.require().details["n_buckets"]

    def entries(self) -> DataFrame:
        return self.folder.spark.table(self.table)

    def compact(self, n_buckets: int | None = None) -> None:
        """Rewrite the index as one sorted file per bucket, optionally rebucketing into ``n_buckets``.

        The output is a new version that becomes current only once it is complete. Old files are not deleted.
        """
        spark = self.folder.spark
        n_buckets = n_buckets or self.n_buckets
        # Read the files directly: Spark would treat the table as already partitioned and might not merge any files.
        entries = spark.read.schema(_ENTRY_SCHEMA).parquet(
            _location(self.folder.require())
        )
        with self.folder.new_version(n_buckets=n_buckets) as staged_version:
            filesystem.make_folder(spark, _location(staged_version))
            entries.repartition(n_buckets, "digest").write.insertInto(
                _register_table(staged_version)
            )

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.repartition(self.n_buckets, "digest").join(
            self.entries().hint("merge"), "digest", "anti"
        )

    def add(self, documents: DataFrame, delivery: str) -> DataFrame:
        """Append a delivery's new digests to the index and return a keep/drop decision for each input row.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the delivery's rows with this text), ``kept`` and ``digest``.
        For each text, the largest ``doc_id`` in the first delivery containing it is kept. This is idempotent:
        rerunning a delivery under the same name, even after a partial failure, gives the same index and result.

        Null text is treated as empty, long text is hashed in full, and null ids rank lowest. Rows with the same id
        and digest are all counted and get the same decision. Other columns are ignored, and an empty delivery is a
        no-op.
        """
        return self._judge(documents, delivery).drop("key")

    def deduplicate(self, documents: DataFrame, delivery: str) -> DataFrame:
        """``add`` the delivery and return the kept rows with all their columns. Duplicate rows are returned once."""
        dropped_keys = write_and_measure(
            self._judge(documents, delivery).filter("NOT kept").select("key").distinct()
        ).sized
        retained_docs = documents.join(
            dropped_keys, document_key() == dropped_keys["key"], "anti"
        )
        if not has_duplicate_ids(documents):
            return retained_docs
        with_digest = retained_docs.select(
            F.struct("*").alias("row"), text_digest().alias("digest")
        )
        return with_digest.dropDuplicates(["digest"]).select("row.*")

    def _judge(self, documents: DataFrame, delivery: str) -> DataFrame:
        doc_digests = write_and_measure(
            documents.select(document_key().alias("key"), text_digest().alias("digest"))
        ).rows
        groups = doc_digests.groupBy("digest").agg(
            F.max("key.doc_id").alias("last_id"), F.count("*").alias("group_size")
        )
        # Materialize first, or the anti-join would be pushed below the aggregate and shuffle every row of a hot key.
        groups = write_and_measure(groups).rows
        self.unseen(groups).select(
            "digest", "last_id", F.lit(delivery)
        ).write.insertInto(self.table)

        # Most texts are new and unique and are kept by default, so only duplicates need joining back to their rows.
        matches = groups.repartition(self.n_buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )
        matches = matches.select(
            "digest",
            "keep_id",
            "group_size",
            (F.col("delivery") == delivery).alias("is_new"),
        )
        duplicates = write_and_measure(
            matches.filter("group_size > 1 OR NOT is_new"), DIGEST_BYTES
        )
        return duplicates.attach_to(doc_digests, "digest", "left").selectExpr(
            "key.doc_id",
            "if(is_new IS NULL, key.doc_id, keep_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "is_new IS NULL OR is_new AND key.doc_id <=> keep_id AS kept",
            "digest",
            "key",
        )


def _location(version: Version) -> str:
    return f"{version.path}/digests"


def _table_name(version: Version) -> str:
    return (
        f"digest_index_{hashlib.sha256(_location(version).encode()).hexdigest()[:24]}"
    )


def _register_table(version: Version) -> str:
    """Register an index version as a bucketed table in the session catalog and return the table name."""
    table = _table_name(version)
    escaped_path = _location(version).replace("\\", "\\\\").replace("'", "\\'")
    version.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ENTRY_SCHEMA}) USING parquet"
        f" CLUSTERED BY (digest) SORTED BY (digest) INTO {version.details['n_buckets']} BUCKETS LOCATION '{escaped_path}'"
    )
    version.spark.catalog.refreshTable(table)
    return table
