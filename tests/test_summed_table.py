"""Tests for SummedTable, which stores per-key sums as runs with tiered compaction."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.sources.summed_table import SummedTable
from ripplecast.sources.versions import VersionedFolder
from tests.support import get_executed_plan


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: SummedTable(
        VersionedFolder(spark, str(tmp_path)), ["key"], runs_per_tier=2
    )


def make_unit_counts(spark, *keys):
    return create_small_dataframe(
        spark, [(key, 1) for key in keys], "key string, value bigint"
    ).coalesce(1)


def get_part_file_sizes(folder):
    return {file: file.stat().st_size for file in Path(folder).rglob("part-*")}


def test_add_writes_incrementally_without_rewriting_large_run(spark, reopen, tmp_path):
    backfill_df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "md5(string(id)) AS key", "id AS value"
    )
    reopen().add(backfill_df, "backfill")
    initial_sizes = get_part_file_sizes(tmp_path)
    for week in range(4):
        reopen().add(backfill_df.filter(f"value % 200 = {week}"), f"week {week}")
    assert (
        sum(get_part_file_sizes(tmp_path).values()) < 1.06 * sum(initial_sizes.values())
        and reopen().runs["v000001"] == 200_000
    )
    assert sorted(reopen().read().groupBy("merge_result").count().collect()) == [
        ("kept", 199_000),
        ("updated", 1_000),
    ]
    assert "EqualTo(key,a)" in get_executed_plan(reopen().read().filter("key = 'a'"))


def test_incremental_sums_match_full_count_with_bounded_run_count(spark, reopen):
    rng = random.Random(0)
    deliveries = [
        rng.choices([None, *map(str, range(60))], k=rng.choice([0, 6, 7]))
        for _ in range(15)
    ]
    deliveries.append(["7", "new"])
    for delivery_id, keys in [*enumerate(deliveries), (3, deliveries[3])]:
        reopen().add(make_unit_counts(spark, *keys), str(delivery_id))
    previous_counts = Counter(sum(deliveries[:-1], []))
    latest_counts = Counter(deliveries[-1])
    merge_statuses = {
        key: "updated" if key in previous_counts else "inserted"
        for key in latest_counts
    }
    expected = {
        (key, n, merge_statuses.get(key, "kept"))
        for key, n in (previous_counts + latest_counts).items()
    }
    assert set(reopen().read().collect()) == expected and len(reopen().runs) <= 6
    reopen().compact()
    assert set(reopen().read().collect()) == expected and len(reopen().runs) == 2


def test_failure_during_add_or_compaction_causes_no_data_loss_or_double_counting(
    spark, reopen, monkeypatch
):
    def fail(*_):
        raise OSError("stopped")

    for delivery_id in ("first", "second"):
        reopen().add(make_unit_counts(spark, "a"), delivery_id)
    with pytest.raises(PySparkException, match="stopped"):
        reopen().add(
            spark.range(1).selectExpr(
                "'a' AS key", "bigint(raise_error('stopped')) AS value"
            ),
            "third",
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SummedTable, "_sums", fail)
        reopen().add(make_unit_counts(spark, "a").select("value", "key"), "third")
    assert len(reopen().runs) == 3
    reopen().add(make_unit_counts(spark, "a"), "third")
    assert (
        reopen().read().collect() == [("a", 3, "updated")] and len(reopen().runs) == 2
    )
