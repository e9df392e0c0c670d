"""The persisted engagement log. Each load atomically appends one version."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.operators.lookup import broadcast_if_small
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.sources.log_files import (
    ParsedLines,
    select_bad_lines,
    deduplicate_log_lines,
    find_files,
    select_valid_rows,
    log_file_names,
    resolve_requested_files,
    require_no_bad_lines,
    scan_lines,
    compute_split_offsets,
)
from ripplecast.sources.versions import Version, VersionedFolder, read_together

LINES_PER_BLOCK = 64
_BYTES_PER_SPLIT = 64


@dataclass(frozen=True)
class LogTable:
    """A versioned log. Each version lists its source files and stores their ``lines``, valid and malformed, parsed once.

    Text file loads also write ``shifts``, the offsets used to compute line numbers on read. Line-level merges also
    write ``seen``, a bitmap of the lines ingested so far for their files. A table that is not ``labelled`` is for
    scoring: the four label fields are neither required nor validated.
    """

    folder: VersionedFolder
    labelled: bool = True

    @classmethod
    def at(cls, spark: SparkSession, path: str, labelled: bool = True) -> "LogTable":
        return cls(VersionedFolder(spark, path), labelled)

    def rows(self, file_numbers: Sequence[int] | None = None) -> DataFrame:
        """Return the valid, typed log rows, optionally restricted to ``file_numbers``."""
        valid_df = select_valid_rows(self._all_lines())
        if file_numbers is None:
            return valid_df
        return valid_df.filter(
            _file_name_filter(
                resolve_requested_files(
                    self._first_loads(), file_numbers, self.folder.path
                )
            )
        )

    def quarantine(self) -> DataFrame:
        return select_bad_lines(self._all_lines())

    def load_files(
        self,
        source: str,
        file_numbers: Sequence[int] | None = None,
        strict: bool = False,
    ) -> None:
        """Ingest the requested log files (all by default) from the ``source`` directory, skipping those already loaded.

        Malformed lines are quarantined. With ``strict``, they abort the load before it is committed.
        """
        spark = self.folder.spark
        loaded_files = self._first_loads()
        new_files = [
            name
            for name in find_files(spark, source, file_numbers)
            if name not in loaded_files
        ]
        with self.folder.new_version(files=sorted(set(new_files))) as version:
            version.write(
                "lines",
                ParsedLines(scan_lines(spark, source, new_files), self.labelled).all,
            )
            version.write("shifts", compute_split_offsets(version.read("lines")))
            version.details["n_splits"] = version.read("shifts").count()
            if strict:
                require_no_bad_lines(_numbered_lines([version]))

    def merge_files(
        self,
        lines_df: DataFrame,
        file_numbers: Sequence[int] | None = None,
        strict: bool = False,
    ) -> None:
        """Ingest files like ``load_files``, but from a DataFrame of lines. Redelivered lines are deduplicated."""
        files = set(
            resolve_requested_files(log_file_names(lines_df), file_numbers, "the lines")
        ) - set(self._first_loads())
        with self.folder.new_version(files=sorted(files)) as version:
            version.write(
                "lines",
                ParsedLines(
                    deduplicate_log_lines(lines_df.filter(_file_name_filter(files))),
                    self.labelled,
                ).all,
            )
            if strict:
                require_no_bad_lines(version.read("lines"))

    def merge_lines(self, lines_df: DataFrame, **details: Any) -> None:
        """Append lines that have not been ingested yet, for files that arrive incrementally.

        Lines are deduplicated against the table itself, so there is no growing state store and no cutoff for late data.
        A merge reads one bitmap per file, regardless of the number of previous merges.
        """
        files = log_file_names(lines_df)
        lines_df = deduplicate_log_lines(lines_df)
        if existing_bitmaps := self._seen(files):
            joined_df = lines_df.withColumns(_block_and_bit()).join(
                _merge_bitmaps(existing_bitmaps), ["file_name", "block"], "left"
            )
            lines_df = joined_df.filter("bits IS NULL OR bits & bit = 0").select(
                lines_df.columns
            )
        with self.folder.new_version(files=sorted(files), **details) as version:
            version.write("lines", ParsedLines(lines_df, self.labelled).all)
            version.write(
                "seen",
                _merge_bitmaps([*existing_bitmaps, _as_bitmap(version.read("lines"))]),
            )

    def loaded_files(self) -> DataFrame:
        """Return each file's first load number (1-based) and its valid, liked and malformed line counts."""
        counts_df = (
            self.folder.read_appended("lines")
            .groupBy("file_name")
            .agg(
                F.expr("count_if(reason IS NULL) AS n_rows"),
                F.expr("count(like_ts) AS n_liked"),
                F.expr("count(reason) AS n_bad"),
            )
        )
        files_df = create_small_dataframe(
            self.folder.spark,
            self._first_loads().items(),
            "file_name string, loaded_in int",
        )
        return files_df.join(counts_df, "file_name", "left").fillna(0)

    def _all_lines(self) -> DataFrame:
        return _numbered_lines(self.folder.history() or [self.folder.require()])

    def _first_loads(self) -> dict[str, int]:
        newest_first = reversed(list(enumerate(self.folder.history(), 1)))
        return {
            name: load_number
            for load_number, version in newest_first
            for name in version.details["files"]
        }

    def _seen(self, files: set[str]) -> list[DataFrame]:
        """Return bitmaps of the ingested lines of ``files``. The latest version containing a file tracks all its lines."""
        remaining_files = set(files)
        merge_versions = []
        load_versions = []
        for version in self.folder.newest_first():
            if not remaining_files:
                break
            if not remaining_files.isdisjoint(version.details["files"]):
                remaining_files.difference_update(version.details["files"])
                (merge_versions if "seen" in version.tables else load_versions).append(
                    version
                )
        bitmaps = [read_together(merge_versions, "seen")] if merge_versions else []
        bitmaps += [_as_bitmap(_numbered_lines(load_versions))] if load_versions else []
        return [bitmap.filter(_file_name_filter(files)) for bitmap in bitmaps]


def _numbered_lines(versions: Sequence[Version]) -> DataFrame:
    lines_df = read_together(versions, "lines")
    if not (
        load_versions := [version for version in versions if "shifts" in version.tables]
    ):
        return lines_df
    n_splits = sum(version.details["n_splits"] for version in load_versions)
    offsets_df = broadcast_if_small(
        read_together(load_versions, "shifts"), n_splits * _BYTES_PER_SPLIT
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "split"], "left")
    return joined_df.withColumn("line_no", F.expr("line_no + coalesce(shift, 0)")).drop(
        "shift"
    )


def _file_name_filter(files: Collection[str]) -> Column:
    """Build a filter that supports predicate pushdown. Log file names need no escaping and are bounded in number."""
    return (
        F.expr("file_name IN ('{}')".format("', '".join(sorted(files))))
        if files
        else F.lit(False)
    )


def _block_and_bit() -> dict[str, Column]:
    bit_index = f"pmod(line_no, {LINES_PER_BLOCK})"
    return {
        "block": F.expr(f"line_no - {bit_index}"),
        "bit": F.expr(f"shiftleft(1L, int({bit_index}))"),
    }


def _as_bitmap(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumns(_block_and_bit()).selectExpr(
        "file_name", "block", "bit AS bits"
    )


def _merge_bitmaps(bitmaps: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, bitmaps)
        .groupBy("file_name", "block")
        .agg(F.bit_or("bits").alias("bits"))
    )
