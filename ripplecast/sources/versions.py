"""Versioned storage for models and mutable tables.

Each version is a subdirectory of Parquet tables and is committed by writing its manifest last.
A job that fails midway therefore leaves earlier versions readable, and a retry uses the next
version number. Nothing is overwritten or deleted. Concurrent writers to a folder are not supported.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ripplecast.session import new_scratch_path
from ripplecast.sources import filesystem

MANIFEST = "manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v[0-9]+")


class MissingStateError(FileNotFoundError):
    """Raised when a required model or table was never saved or has missing files."""


@dataclass
class Version:
    """A set of tables saved together with free-form JSON metadata (``details``)."""

    spark: SparkSession
    path: str
    details: dict[str, Any]
    tables: dict[str, dict] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def write(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{name}.parquet")
        self._record(name, df.schema)

    def write_parts(self, name: str, df: DataFrame, partition_col: str) -> list[str]:
        """Write a table partitioned by ``partition_col`` and return the partition values."""
        path = f"{self.path}/{name}.parquet"
        df.write.partitionBy(partition_col).parquet(path)
        self._record(name, df.drop(partition_col).schema)
        return [
            entry.split("=")[1]
            for entry in filesystem.list_names(self.spark, path)
            if "=" in entry
        ]

    def _record(self, name: str, schema: StructType) -> None:
        n_files = filesystem.count_entries(self.spark, f"{self.path}/{name}.parquet")
        self.tables[name] = {"schema": schema.jsonValue(), "files": n_files}

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        return read_together([self], name)

    def write_small(self, name: str, table: pa.Table) -> None:
        """Write in-memory model parameters from the driver without starting a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, compression="zstd", use_dictionary=False)
        content = buffer.getvalue().to_pybytes()
        filesystem.write_bytes(self.spark, f"{self.path}/{name}.parquet", content)
        self.tables[name] = {"bytes": len(content)}

    def write_small_rows(self, name: str, df: DataFrame) -> None:
        """Like ``write_small``, but write the parameters from a DataFrame in a single task."""
        path = f"{self.path}/{name}.parquet"
        df.coalesce(1).write.options(compression="zstd", maxRecordsPerFile=0).parquet(
            path
        )
        (part_file,) = (
            entry
            for entry in filesystem.list_names(self.spark, path)
            if entry.endswith(".parquet")
        )
        self.tables[name] = {
            "bytes": filesystem.file_size(self.spark, f"{path}/{part_file}"),
            "part": part_file,
        }

    def _small_file(self, name: str) -> str:
        path = f"{self.path}/{name}.parquet"
        part_file = self.tables.get(name, {}).get("part")
        return f"{path}/{part_file}" if part_file else path

    def has_whole(self, name: str) -> bool:
        """Return whether a small table's file exists and matches its recorded size."""
        path = self._small_file(name)
        expected_size = self.tables[name]["bytes"]
        return (
            filesystem.exists(self.spark, path)
            and filesystem.file_size(self.spark, path) == expected_size
        )

    def read_small(self, name: str) -> pa.Table:
        path = self._small_file(name)
        if not filesystem.exists(self.spark, path):
            raise MissingStateError(f"{self.path} is incomplete: {name} is missing")
        return pq.read_table(pa.BufferReader(filesystem.read_bytes(self.spark, path)))

    def table_path(self, name: str) -> str:
        path = f"{self.path}/{name}.parquet"
        if (
            name not in self.tables
            or filesystem.count_entries(self.spark, path) < self.tables[name]["files"]
        ):
            raise MissingStateError(
                f"{self.path} is incomplete: files of {name} are missing"
            )
        return path


def read_together(versions: Sequence[Version], name: str) -> DataFrame:
    """Read the append-only table ``name`` across multiple versions in a single scan."""
    paths = [version.table_path(name) for version in versions]
    return versions[-1].spark.read.schema(versions[-1].schema(name)).parquet(*paths)


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of versions. Supports a single writer with concurrent readers in other threads or processes."""

    spark: SparkSession
    path: str
    _listed: list[str] = field(default_factory=list, repr=False, compare=False)
    _finished: dict[str, Version] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "VersionedFolder":
        return cls(spark, new_scratch_path(spark, purpose))

    def child(self, *names: str) -> "VersionedFolder":
        return VersionedFolder(self.spark, "/".join([self.path.rstrip("/"), *names]))

    def version(self, name: str) -> Version | None:
        """Return the named version, or None if uncommitted. Committed versions are immutable, so they are cached."""
        path = f"{self.path}/{name}"
        if name not in self._finished and filesystem.exists(
            self.spark, f"{path}/{MANIFEST}"
        ):
            manifest = json.loads(
                filesystem.read_bytes(self.spark, f"{path}/{MANIFEST}")
            )
            self._finished[name] = Version(self.spark, path, **manifest)
        return self._finished.get(name)

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [version for version in map(self.version, self._names()) if version]

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first, reading manifests lazily."""
        return filter(None, map(self.version, reversed(self._names())))

    def latest(self, **details: Any) -> Version | None:
        """Return the latest committed version matching ``details``, or None."""
        return next(
            (
                version
                for version in self.newest_first()
                if details.items() <= version.details.items()
            ),
            None,
        )

    def require(self, name: str | None = None) -> Version:
        """Return the named version (the latest by default), or raise ``MissingStateError`` if there is none."""
        version = self.version(name) if name else self.latest()
        if version is None:
            raise MissingStateError(
                f"Nothing complete is saved in {self.path}/{name or ''}"
            )
        return version

    def read_appended(self, name: str) -> DataFrame:
        """Read the union of table ``name`` across all committed versions."""
        return read_together(self.history() or [self.require()], name)

    @contextmanager
    def new_version(self, **details: Any) -> Iterator[Version]:
        """Yield a new writable version and commit it if the block exits without an exception."""
        pending = Version(
            self.spark, f"{self.path}/{_next_version_name(self._names())}", details
        )
        yield pending
        manifest = json.dumps(
            {"details": pending.details, "tables": pending.tables}, indent=1
        )
        filesystem.write_bytes(
            self.spark, f"{pending.path}/_{MANIFEST}", manifest.encode()
        )
        filesystem.move(
            self.spark, f"{pending.path}/_{MANIFEST}", f"{pending.path}/{MANIFEST}"
        )

    def _names(self) -> list[str]:
        """List version names once, then probe for new ones, so streams do not slow down as versions accumulate."""
        names = list(self._listed) or sorted(
            filter(
                _VERSION_NAME_PATTERN.fullmatch,
                filesystem.list_names(self.spark, self.path),
            ),
            key=_parse_version_number,
        )
        while filesystem.exists(self.spark, f"{self.path}/{_next_version_name(names)}"):
            names.append(_next_version_name(names))
        self._listed[:] = names
        return names


def _parse_version_number(name: str) -> int:
    return int(name.removeprefix("v"))


def _next_version_name(names: list[str]) -> str:
    return f"v{_parse_version_number(names[-1]) + 1 if names else 1:06d}"
