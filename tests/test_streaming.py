"""Tests that each stream recovers from failures just before and after a commit and matches the batch result."""

import os
from contextlib import contextmanager

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ripplecast.functions.labels import engagement_class
from ripplecast.functions.tabular import DAY, period_start
from ripplecast.operators.metrics import evaluate
from ripplecast.operators.stored_predictions import (
    get_max_scores,
    join_scores_as_outcomes,
)
from ripplecast.operators.vocabulary import TermStatistics
from ripplecast.queries import evaluation_sql
from ripplecast.queries.clusters import load_cluster_model
from ripplecast.queries.prediction import load_stored_predictor
from ripplecast.queries.tables import SCHEMAS, Tables
from ripplecast.schema import TARGETS
from ripplecast.sources.log_files import ParsedLines, deduplicate_log_lines
from ripplecast.sources.log_table import LogTable
from ripplecast.sources.versions import VersionedFolder
from ripplecast.streaming.batches import run_available_now, use_rocksdb_state_store
from ripplecast.streaming.ingest import PREDICTIONS_TABLE, ingest_lines, score_rows
from ripplecast.streaming.monitors import (
    ClusterCounts,
    DailyPredictionQuality,
    HourlyRates,
    TokenCounts,
)
from tests.support import assert_same_rows, make_log, run_sql


@pytest.fixture
def tables(spark, awkward) -> Tables:
    return Tables(spark, awkward)


@pytest.fixture
def run_with_stops(tables, tmp_path, monkeypatch):
    """Stream a table in three shuffled micro-batches, failing the second before its commit and the third just after."""
    new_version = VersionedFolder.new_version
    pending_failures = {"before batch-1", "after batch-2"}

    def fail_once(failure_point):
        if failure_point in pending_failures:
            pending_failures.remove(failure_point)
            raise OSError(f"stopped {failure_point}")

    @contextmanager
    def flaky_new_version(folder, **details):
        with new_version(folder, **details) as version:
            yield version
            fail_once(f"before {details.get('delivery')}")
        fail_once(f"after {details.get('delivery')}")

    def run_stream(table_name, build_writer):
        rows = pq.read_table(tables.path(table_name))
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")
        input_dir.mkdir()
        for batch_id, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
        ):
            pq.write_table(rows.take(row_indices), input_dir / f"{batch_id}.parquet")
            os.utime(input_dir / f"{batch_id}.parquet", (1e9 + batch_id,) * 2)
        stream = (
            tables.spark.readStream.schema(SCHEMAS[table_name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(input_dir))
        )
        monkeypatch.setattr(VersionedFolder, "new_version", flaky_new_version)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_available_now(
                    build_writer(stream, VersionedFolder(tables.spark, output_dir))
                )
        folder = VersionedFolder(tables.spark, output_dir)
        run_available_now(build_writer(stream, folder))
        assert [version.details["delivery"] for version in folder.history()] == [
            "batch-0",
            "batch-1",
            "batch-2",
        ]
        return folder

    return run_stream


def assert_matches_batch(result_df, batch_df):
    assert_same_rows(result_df.toArrow(), batch_df.select(result_df.columns).toArrow())


def test_ingest_deduplicates_lines_across_batches(tables, run_with_stops):
    table = LogTable(
        run_with_stops(
            "log_lines", lambda lines, folder: ingest_lines(lines, LogTable(folder))
        )
    )
    parsed = ParsedLines(deduplicate_log_lines(tables.read("log_lines")))
    assert_matches_batch(table.rows(), parsed.good)
    assert_matches_batch(table.quarantine(), parsed.bad)


def test_rows_are_scored_exactly_once_with_initial_model(tables, run_with_stops):
    initial = load_stored_predictor(tables, ["reply", "like"])
    replacement = load_stored_predictor(tables, ["like"], "test_log")
    predictors = iter([initial, replacement, replacement])
    folder = run_with_stops(
        "test_log", lambda log, output: score_rows(log, next(predictors), output)
    )
    assert_matches_batch(
        folder.read_appended(PREDICTIONS_TABLE),
        initial.transform(tables.read("test_log")),
    )


def test_late_rows_update_hourly_rates(tables, run_with_stops):
    folder = run_with_stops(
        "train_log", lambda log, output: HourlyRates(output).follow(log)
    )
    expected_sql = f"""
        SELECT floor(tweet_ts / 3600)::BIGINT * 3600 AS hour_start, {evaluation_sql.RATE_COLUMNS}
        FROM train_log WHERE tweet_ts IS NOT NULL GROUP BY hour_start"""
    assert_same_rows(
        HourlyRates(folder).result().toArrow(), run_sql(tables.folder, expected_sql)
    )


def test_token_counts_match_batch(tables, run_with_stops):
    folder = run_with_stops(
        "train_log",
        lambda log, output: TokenCounts(output).follow(log, tables.word_vectors),
    )
    expected = TermStatistics.fit(tables.read("train_log"), tables.word_vectors).table
    assert_matches_batch(TokenCounts(folder).result(), expected)


def test_daily_quality_matches_batch(tables, run_with_stops):
    predictions = tables.read("past_predictions")

    def build_writer(log, output):
        monitor = DailyPredictionQuality(output)
        monitor.add_predictions(predictions, "past")
        return monitor.follow(log)

    with use_rocksdb_state_store(tables.spark):
        folder = run_with_stops("train_log", build_writer)
    dated_df = (
        tables.read("train_log")
        .withColumn("day_start", period_start("tweet_ts", DAY))
        .dropna(subset="day_start")
    )
    expected = evaluate(
        join_scores_as_outcomes(dated_df, get_max_scores(predictions), ["day_start"]),
        DailyPredictionQuality.keys,
    )
    assert_matches_batch(DailyPredictionQuality(folder).result(), expected)


def test_batch_reads_only_state_for_its_keys_and_late_scores_join_earlier_outcomes(
    spark, tmp_path
):
    def make_predictions(model_name, n_tweets):
        ids = spark.range(n_tweets).selectExpr(
            "string(id) AS tweet_id", "'U2' AS reader_id"
        )
        return ids.withColumns(
            {"model_name": F.lit(model_name)}
            | {target.prediction: F.lit(0.5) for target in TARGETS}
        )

    def process_batch(*rows):
        make_log(spark, *rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        log = spark.readStream.schema(SCHEMAS["train_log"]).parquet(f"{tmp_path}/inbox")
        with use_rocksdb_state_store(spark):
            query = monitor.follow(log).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress

    monitor = DailyPredictionQuality(VersionedFolder(spark, f"{tmp_path}/monitor"))
    n_scores = 60_000
    monitor.add_predictions(make_predictions("old", n_scores), "first")
    assert process_batch({"tweet_id": "0"}).numInputRows == n_scores + 1

    scattered_and_hot_key_rows = [
        {"tweet_id": str(n)} for n in [*range(0, n_scores, 200), *[0] * 700]
    ]
    progress = process_batch(*scattered_and_hot_key_rows)
    (state,) = progress.stateOperators
    assert (progress.numInputRows, state.numRowsUpdated) == (1_000, 300)
    assert (
        sum(
            state.customMetrics[f"rocksdbTotalBytesRead{suffix}"]
            for suffix in ("", "ThroughIterator")
        )
        < 300 * 500
    )

    monitor.add_predictions(make_predictions("new", 1), "second")
    assert process_batch().numInputRows == 1
    assert {(row.model_name, row.n_rows) for row in monitor.result().collect()} == {
        ("old", 1_001),
        ("new", 702),
    }


@pytest.mark.usefixtures("either_lookup")
def test_cluster_counts_match_batch(tables, run_with_stops):
    model = load_cluster_model(tables)
    folder = run_with_stops(
        "test_log", lambda log, output: ClusterCounts(output).follow(log, model)
    )
    grouped = model.transform(tables.read("test_log")).groupBy(
        "cluster_id", engagement_class().alias("engagement_class")
    )
    expected = grouped.agg(
        F.count("*").alias("n_rows"), F.avg("confidence").alias("mean_confidence")
    )
    assert_matches_batch(ClusterCounts(folder).result(), expected)
