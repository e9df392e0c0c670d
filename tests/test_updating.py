"""Tests for incremental model folder updates, which retrain only the stages affected by a change."""

import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ripplecast.functions.tabular import TABULAR_FIELDS, tabular_features
from ripplecast.learning.epochs import TrainingSchedule
from ripplecast.operators.log_digest import LogDigest
from tests.support import make_log

ONE_EPOCH_SCHEDULE = TrainingSchedule(epochs=1, batch_size=32, learning_rate=0.01)
STAGES = ["word vectors", "text encoder", "features", "synthesizer", "classifier"]


@pytest.fixture(scope="module")
def log(spark):
    rows = (
        {"text_tokens": f"a\t{i % 3}", "reply_ts": i % 2 or None, "author_followers": i}
        for i in range(12)
    )
    return make_log(spark, *rows).coalesce(1)


def replace_column(log, column_name, sql_expr):
    return log.withColumn(column_name, F.expr(sql_expr))


@pytest.mark.parametrize(
    ("column", "value", "parts"),
    [
        ("text_tokens", "concat('a\t', (row_id + 1) % 3)", {"texts"}),
        ("text_tokens", "split(text_tokens, '\t')", set()),
        ("media", "''", {"tabular"}),
        ("like_ts", "if(row_id = 3, 0, NULL)", {"labels"}),
        ("reply_ts", "reply_ts + 1", set()),
        ("hashtags", "'unused'", set()),
        ("row_id", "row_id + 1", set(LogDigest._fields)),
    ],
)
def test_digest_fields_change_only_when_their_inputs_change(log, column, value, parts):
    before = LogDigest.of(log)
    after = LogDigest.of(replace_column(log, column, value).repartition(3))
    assert {
        field
        for field in LogDigest._fields
        if getattr(before, field) != getattr(after, field)
    } == parts


def test_digest_covers_all_feature_inputs_and_distinguishes_columns(spark, log):
    assert (
        log.select(*TABULAR_FIELDS)
        .select(*tabular_features(log, {"en": 1}).values())
        .columns
    )
    assert LogDigest.of(make_log(spark, {"media": "x"})) != LogDigest.of(
        make_log(spark, {"links": "x"})
    )
