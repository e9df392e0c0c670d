"""A persisted table of sums by key, such as a co-occurrence matrix, where append cost depends only on batch size.

A week's pairs are spread across the whole matrix, so a merge would rewrite it under any partitioning. Instead, each
batch is written as a separate sorted run, and runs are summed on read. Size-tiered compaction keeps the number of runs
low, as in an LSM tree (O'Neil et al., 1996). Each row is rewritten once per tier, a logarithmic number of times,
and a large old run is not compacted until newer runs reach its size.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ripplecast.sources.keyed_table import merge_result
from ripplecast.sources.versions import Version, VersionedFolder, read_together

RUNS_PER_TIER = 4
_ROWS_TABLE = "rows"


@dataclass(frozen=True)
class SummedTable:
    """A merge-on-read table with one run per version. Each manifest lists all live runs, so changes are atomic.

    All columns other than ``keys`` must be numeric and are summed. Null is treated as a regular key value.
    """

    folder: VersionedFolder
    keys: Sequence[str]
    runs_per_tier: int = RUNS_PER_TIER

    def __post_init__(self) -> None:
        if self.runs_per_tier < 2:
            raise ValueError(
                f"It takes at least two runs to fold, not {self.runs_per_tier}"
            )

    @property
    def runs(self) -> dict[str, int]:
        """Row count of each live version. Other versions may be expired as long as their manifests are retained."""
        latest = self.folder.latest()
        return latest.details["runs"] if latest else {}

    def read(self) -> DataFrame:
        """Return one row per key, with its ``merge_result`` for the latest batch: kept, updated or inserted.

        Filters on the keys are pushed down to every run's files, which are sorted by key.
        """
        newest_run = self.folder.require().details["newest"]
        df = self._read_runs([newest_run]).withColumn("_is_change", F.lit(True))
        if earlier_runs := self._earlier_runs():
            df = df.union(
                self._read_runs(earlier_runs).withColumn("_is_change", F.lit(False))
            )
        return df.groupBy(*self.keys).agg(
            *self._sums(df.drop("_is_change")), merge_result("_is_change")
        )

    def add(self, changes_df: DataFrame, delivery: str) -> None:
        """Append ``changes_df`` unless the batch ID ``delivery`` was already added, then compact any full tiers.

        The append itself does not read or rewrite existing rows. A job can be retried safely after failing at any point.
        """
        if self.folder.latest(delivery=delivery) is None:
            runs, latest = self.runs, self.folder.latest()
            with self.folder.new_version(delivery=delivery) as version:
                df = (
                    changes_df.to(latest.schema(_ROWS_TABLE).toNullable())
                    if latest
                    else changes_df
                )
                version.details |= {
                    "newest": version.name,
                    "runs": runs | self._write_run(version, df),
                }
        while runs_to_compact := self._full_tier():
            self._fold(runs_to_compact)

    def compact(self) -> None:
        """Compact all runs except the newest into one, e.g. before a read-heavy job."""
        if len(earlier_runs := self._earlier_runs()) > 1:
            self._fold(earlier_runs)

    def _earlier_runs(self) -> list[str]:
        """List all runs except the newest, which is never compacted because it determines ``merge_result``."""
        return [
            name
            for name in self.runs
            if name != self.folder.require().details["newest"]
        ]

    def _full_tier(self) -> list[str]:
        tiers, runs = defaultdict(list), self.runs
        for name in self._earlier_runs():
            tiers[int(math.log(runs[name] + 1, self.runs_per_tier))].append(name)
        return next(
            (
                run_names
                for _, run_names in sorted(tiers.items())
                if len(run_names) >= self.runs_per_tier
            ),
            [],
        )

    def _fold(self, run_names: Sequence[str]) -> None:
        df = self._read_runs(run_names)
        remaining_runs = {
            name: size for name, size in self.runs.items() if name not in run_names
        }
        with self.folder.new_version(
            newest=self.folder.require().details["newest"]
        ) as version:
            compacted_df = df.groupBy(*self.keys).agg(*self._sums(df)).to(df.schema)
            version.details["runs"] = remaining_runs | self._write_run(
                version, compacted_df
            )

    def _write_run(self, version: Version, df: DataFrame) -> dict[str, int]:
        observation = Observation()
        version.write(
            _ROWS_TABLE,
            df.sortWithinPartitions(*self.keys).observe(
                observation, F.count("*").alias("n_rows")
            ),
        )
        return {version.name: observation.get["n_rows"]}

    def _read_runs(self, run_names: Sequence[str]) -> DataFrame:
        return read_together(
            [self.folder.require(name) for name in run_names], _ROWS_TABLE
        )

    def _sums(self, df: DataFrame) -> list[Column]:
        return [F.sum(name).alias(name) for name in df.columns if name not in self.keys]
