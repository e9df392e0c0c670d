"""Tests for versioned folders, keyed tables, prediction files and the shared checkpoint directory."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ripplecast.operators.small_tables import collect_bounded, create_small_dataframe
from ripplecast.session import (
    CHECKPOINT_DIR_KEY,
    configured,
    new_scratch_path,
    get_shared_folder,
)
from ripplecast.sources.keyed_table import KeyedTable
from ripplecast.sources.prediction_files import SUPERSEDED_FOLDER, write_predictions
from ripplecast.sources.versions import MissingStateError, VersionedFolder


@pytest.fixture
def folder(spark, tmp_path) -> VersionedFolder:
    return VersionedFolder(spark, str(tmp_path / "state"))


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value double")


def read_csv_rows(path):
    return [
        row
        for part in sorted(Path(path).glob("*.csv"))
        for row in csv.reader(part.read_text().splitlines())
    ]


def test_uncommitted_version_is_invisible_and_its_number_is_not_reused(folder):
    with folder.new_version(step=1):
        pass
    with pytest.raises(OSError), folder.new_version(step=2) as uncommitted_version:
        uncommitted_version.write("rows", pairs(folder.spark, ("a", 1.0)))
        raise OSError("stopped")
    assert folder.require().details == {"step": 1}
    with folder.new_version(step=3):
        pass
    assert [
        (version.name, version.details["step"]) for version in folder.history()
    ] == [("v000001", 1), ("v000003", 3)]


def test_missing_or_incomplete_state_raises_descriptive_error(folder):
    with pytest.raises(MissingStateError, match="Nothing complete"):
        folder.require()
    with folder.new_version() as version:
        version.write("rows", pairs(folder.spark, ("a", 1.0)))
    next(Path(version.path, "rows.parquet").glob("*.parquet")).unlink()
    with pytest.raises(MissingStateError, match="files of rows"):
        folder.require().read("rows")
    with pytest.raises(MissingStateError, match="network is missing"):
        folder.require().read_small("network")


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, folder):
    table = KeyedTable(folder, ["key"])
    table.upsert(pairs(spark, ("a", 1.0), ("b", 2.0), (None, 3.0)))
    table.upsert(pairs(spark, ("b", None), ("c", 4.0), (None, 0.5)))
    expected = {
        ("a", 1.0, "kept"),
        ("b", None, "updated"),
        ("c", 4.0, "inserted"),
        (None, 0.5, "updated"),
    }
    assert set(table.read().collect()) == expected


def test_merge_rewrites_only_affected_partitions(spark, folder):
    df = spark.range(600).selectExpr(
        "nullif(id % 3, 0) AS model", "id AS pair", "1D AS value"
    )
    KeyedTable(folder, ["model", "pair"], part_by=["model"], n_buckets=4).upsert(df)
    table = KeyedTable(folder, ["model", "pair"])
    table.upsert(df.filter("model = 1").selectExpr("model", "pair", "2D AS value"))
    assert {row.model for row in folder.require().read("rows").collect()} == {1}
    table.upsert(df.filter("pair = 0").selectExpr("model", "pair", "3D AS value"))
    assert folder.require().read("rows").count() < 100
    counts = table.read().groupBy("value", "merge_result").count().collect()
    assert sorted(counts) == [(1, "kept", 399), (2, "kept", 200), (3, "updated", 1)]
    table.upsert(df.filter("false"))
    assert table.read().filter("merge_result = 'kept'").count() == 600


def test_add_is_idempotent_per_delivery(spark, folder):
    for delivery_id in ("monday", "tuesday", "monday", "tuesday"):
        KeyedTable(VersionedFolder(spark, folder.path), ["key"]).add(
            pairs(spark, ("a", 1.5)), delivery_id
        )
    assert KeyedTable(folder, ["key"]).read().collect() == [("a", 3.0, "updated")]


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, folder):
    table = KeyedTable(folder, ["key"])
    table.add(pairs(spark, ("a", 1.0)), "first")
    with pytest.raises(PySparkException, match="stopped"):
        table.add(
            spark.range(1).selectExpr(
                "'a' AS key", "double(raise_error('stopped')) AS value"
            ),
            "second",
        )
    assert table.read().first().value == 1.0
    table.add(pairs(spark, ("a", 2.0)), "second")
    assert table.read().first().value == 3.0


def test_prediction_file_is_named_after_model_and_archived_on_overwrite(
    spark, tmp_path
):
    def write_score(score):
        schema = "tweet_id string, reader_id string, prediction_quote double"
        predictions = create_small_dataframe(spark, [(' a,"b"', "U1", score)], schema)
        return write_predictions(
            predictions, str(tmp_path), "retweet_c", "SIF", "not_gan"
        )

    assert (
        write_score(0.25)
        == write_score(0.5)
        == str(tmp_path / "prediction_quote_sif_not_gan.csv")
    )
    assert read_csv_rows(write_score(0.75)) == [
        ["Tweet_Id", "User_ID", "prediction_quote"],
        [' a,"b"', "U1", "0.75"],
    ]
    assert {
        read_csv_rows(path)[1][2]
        for path in tmp_path.glob(f"{SUPERSEDED_FOLDER}/*/*.csv")
    } == {"0.25", "0.5"}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "things").num_rows == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path):
    with configured(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with configured(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert Path(new_scratch_path(spark, "work")).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_checkpoint_dir_is_required_except_in_local_mode(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    if master == "yarn":
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
            get_shared_folder(session)
    else:
        assert [get_shared_folder(session)] == checkpoint_dirs
