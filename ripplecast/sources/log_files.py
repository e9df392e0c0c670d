"""Discover raw log files, read their lines and parse them into typed rows.

A log file is named ``part-`` plus five digits. Each line holds the ``LOG_FIELDS``, delimited by U+0001, with no
header or quoting. A *lines* DataFrame has columns ``(file_name, line_no, line)`` and comes from files or a table.
"""

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplecast.functions.tokens import TEXT_COLUMN, split_list, tokenize
from ripplecast.operators.small_tables import collect_bounded
from ripplecast.schema import FLAG, LIST, LOG_FIELDS, NUMBER, TARGETS
from ripplecast.session import checkpoint
from ripplecast.sources import filesystem

FILE_NAME_PATTERN = "part-[0-9]{5}"
COMPRESSED_SUFFIX = ".lzo"
MAX_FILES = 100_000
MAX_LINES_PER_FILE = 2**36
FIELD_SEPARATOR = "\x01"
N_UNLABELLED_FIELDS = len(LOG_FIELDS) - len(TARGETS)
# Field validation patterns, keyed by rejection reason. Any 18-digit number fits in a bigint.
FIELD_RULES = {
    "missing_id": {
        name: f"[^{FIELD_SEPARATOR}]++" for name in ("tweet_id", "reader_id")
    },
    "bad_number": {
        name: "(?:-?[0-9]{1,18})?"
        for name, dtype in LOG_FIELDS.items()
        if dtype == NUMBER
    },
    "bad_flag": {
        name: "(?:true|false)?" for name, dtype in LOG_FIELDS.items() if dtype == FLAG
    },
}


class BadLinesError(ValueError):
    """Raised when malformed lines are found during a strict load."""


def is_log_file(suffix_pattern: str = "") -> Column:
    return F.col("file_name").rlike(rf"\A{FILE_NAME_PATTERN}{suffix_pattern}\z")


def file_number() -> Column:
    return F.expr("try_cast(substring(file_name, 6, 5) AS INT)")


def resolve_requested_files(
    available_files: Collection[str], file_numbers: Sequence[int] | None, location: str
) -> list[str]:
    """Return the log file names for ``file_numbers`` (all if None), raising if any are not in ``available_files``."""
    if file_numbers is None:
        return sorted(
            name for name in available_files if re.fullmatch(FILE_NAME_PATTERN, name)
        )
    file_names = [f"part-{number:05d}" for number in file_numbers]
    if missing := sorted(set(file_names) - set(available_files)):
        raise FileNotFoundError(
            f"Log files missing from {location}: {', '.join(missing)}"
        )
    return file_names


def find_files(
    spark: SparkSession, folder: str, file_numbers: Sequence[int] | None = None
) -> list[str]:
    """List the log file names in ``folder``, optionally restricted to ``file_numbers``."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    return resolve_requested_files(
        filesystem.list_names(spark, folder), file_numbers, folder
    )


def log_file_names(lines_df: DataFrame) -> set[str]:
    file_names = collect_bounded(
        lines_df.filter(is_log_file()).select("file_name").distinct(),
        MAX_FILES,
        "log files",
    )
    return set(file_names["file_name"].to_pylist())


def scan_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the lines of the given files. A file listed twice yields two copies, distinguished by ``reading``.

    Files are read in parallel splits, so ``line_no`` is consecutive only within a ``split`` and depends on the scan
    plan. Write the derived rows first, then add the offsets from ``compute_split_offsets`` on the stored rows.
    """
    file_counts = Counter(file_names)
    duplicates = [entry for entry in file_counts.items() if entry[1] > 1]
    n_copies = F.create_map(*map(F.lit, chain(*duplicates))).cast("map<string, int>")[
        F.col("file_name")
    ]
    lines_df = spark.read.text(
        [f"{folder}/{name}" for name in file_counts], lineSep="\n"
    ).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
    )
    return lines_df.withColumn(
        "reading", F.explode(F.sequence(F.lit(0), F.coalesce(n_copies, F.lit(1)) - 1))
    )


def compute_split_offsets(scanned_df: DataFrame) -> DataFrame:
    """Compute the offset (``shift``) per ``file_name`` and ``split`` that converts ``line_no`` to a file line number."""
    cumulative_lines = F.sum(F.expr("last - first + 1")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    splits_df = scanned_df.groupBy("file_name", "split").agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )
    return splits_df.select(
        "file_name", "split", (cumulative_lines - F.col("last")).alias("shift")
    )


def deduplicate_log_lines(lines_df: DataFrame) -> DataFrame:
    """Filter to lines from log files and drop redelivered duplicates."""
    return (
        lines_df.filter(is_log_file()).select("file_name", "line_no", "line").distinct()
    )


@dataclass(frozen=True)
class ParsedLines:
    """Log lines, each classified as either valid or malformed.

    When ``labelled`` is False, as for scoring, the four label fields are neither required nor validated.
    """

    lines: DataFrame
    labelled: bool = True

    @property
    def good(self) -> DataFrame:
        """Valid lines as typed rows. ``row_id`` is derived from the file and line number, so it is stable across loads."""
        typed_cols = (column.alias(name) for name, column in self._typed_fields.items())
        return self._checked.filter("is_good").select(
            _row_id(), "file_name", "line_no", *typed_cols
        )

    @property
    def bad(self) -> DataFrame:
        """Malformed lines, unmodified, with ``n_fields`` and the first applicable rejection ``reason``."""
        error_cols = (column.alias(name) for name, column in self._faults.items())
        return self._checked.filter("NOT is_good").select(
            "file_name", "line_no", *error_cols
        )

    @property
    def all(self) -> DataFrame:
        """All lines, parsed in one pass for storage. Separate them with ``select_valid_rows`` and ``select_bad_lines``."""
        is_valid = F.col("is_good")
        return self._checked.select(
            *("file_name", "split", "line_no", "reading"),
            *(
                F.when(is_valid, column).alias(name)
                for name, column in self._typed_fields.items()
            ),
            *(
                F.when(~is_valid, column).alias(name)
                for name, column in self._faults.items()
            ),
        )

    @property
    def _typed_fields(self) -> dict[str, Column]:
        return {
            name: _cast_field(F.get("fields", i), name)
            for i, name in enumerate(self._names)
        }

    @property
    def _faults(self) -> dict[str, Column]:
        n_fields = F.size("fields")
        reason = F.coalesce(
            F.when(_stripped_line() == "", "blank"),
            F.when(
                n_fields < len(self._names),
                F.when(n_fields == N_UNLABELLED_FIELDS, "unlabelled").otherwise(
                    "short"
                ),
            ),
            *(
                F.when(~self._matches(patterns), rule_name)
                for rule_name, patterns in FIELD_RULES.items()
            ),
        )
        return {"line": F.col("line"), "n_fields": n_fields, "reason": reason}

    @property
    def _names(self) -> list[str]:
        return list(LOG_FIELDS)[: None if self.labelled else N_UNLABELLED_FIELDS]

    def _matches(self, patterns: Mapping[str, str]) -> Column:
        """Check that the line has all required fields and that each field in ``patterns`` matches its regex."""
        line_pattern = FIELD_SEPARATOR.join(
            patterns.get(name, f"[^{FIELD_SEPARATOR}]*+") for name in self._names
        )
        return _stripped_line().rlike(rf"\A{line_pattern}(?:{FIELD_SEPARATOR}|\z)")

    @property
    def _checked(self) -> DataFrame:
        all_rules = {
            name: pattern
            for patterns in FIELD_RULES.values()
            for name, pattern in patterns.items()
        }
        new_cols = {
            "is_good": self._matches(all_rules),
            "fields": F.split(_stripped_line(), FIELD_SEPARATOR),
        }
        if "split" not in self.lines.columns:
            new_cols |= {"split": F.lit(None).cast("bigint"), "reading": F.lit(0)}
        return self.lines.withColumns(new_cols)


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    fields = (name for name in LOG_FIELDS if name in parsed_df.columns)
    return parsed_df.filter("reason IS NULL").select(
        _row_id(), "file_name", "line_no", *fields
    )


def select_bad_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "line", "n_fields", "reason"
    )


def require_no_bad_lines(parsed_df: DataFrame) -> None:
    if (
        examples := select_bad_lines(parsed_df)
        .selectExpr("concat(file_name, ' line ', line_no, ': ', reason)")
        .take(5)
    ):
        raise BadLinesError(
            f"Some lines cannot be loaded, such as {'; '.join(row[0] for row in examples)}"
        )


def _row_id() -> Column:
    position = F.col("reading").cast("bigint") * MAX_LINES_PER_FILE + F.col("line_no")
    return (position * MAX_FILES + file_number()).alias("row_id")


def _stripped_line() -> Column:
    return F.btrim("line", F.lit(" \t\r"))


def _cast_field(field: Column, name: str) -> Column:
    if LOG_FIELDS[name] == LIST:
        return tokenize(field) if name == TEXT_COLUMN else split_list(field)
    return F.when(field != "", field).cast(LOG_FIELDS[name])


def check_delivery(lines_df: DataFrame) -> DataFrame:
    """Report each file number in the delivered range as present, packed (still compressed) or missing."""
    is_compressed = F.col("file_name").endswith(COMPRESSED_SUFFIX)
    file_stats_df = checkpoint(
        lines_df.filter(is_log_file(f"({re.escape(COMPRESSED_SUFFIX)})?"))
        .select(
            file_number().alias("file_number"),
            F.when(~is_compressed, F.col("line_no")).alias("line_no"),
        )
        .groupBy("file_number")
        .agg(
            F.count_distinct("line_no").alias("n_lines"),
            F.count("line_no").alias("n_sent"),
        )
    )
    file_range_df = file_stats_df.selectExpr(
        "sequence(min(file_number), max(file_number)) AS numbers"
    )
    return (
        file_range_df.selectExpr("explode(numbers) AS file_number")
        .join(file_stats_df, "file_number", "left")
        .selectExpr(
            "file_number",
            "CASE WHEN n_lines > 0 THEN 'present' WHEN n_lines = 0 THEN 'packed' ELSE 'missing' END AS status",
            "coalesce(n_lines, 0) AS n_lines",
            "coalesce(n_sent - n_lines, 0) AS n_resent",
        )
    )
