"""Tests for reading, parsing and storing log files. All lines, including the malformed ones, are synthetic."""

from pathlib import Path

import pytest

from ripplecast.functions.tabular import tabular_features
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.queries.tables import SCHEMAS
from ripplecast.session import configured
from ripplecast.sources import log_table
from ripplecast.sources.log_files import BadLinesError, ParsedLines, check_delivery
from ripplecast.sources.log_table import LogTable
from ripplecast.sources.versions import MissingStateError, Version, read_together
from tests.support import column, get_executed_plan, make_line, make_log, make_vectors


def make_log_lines(spark, *lines, file_name="part-00000"):
    return create_small_dataframe(
        spark,
        [(file_name, *entry) for entry in enumerate(lines, 1)],
        SCHEMAS["log_lines"],
    )


def truncate_fields(line, n_fields):
    return "\x01".join(line.split("\x01")[:n_fields])


@pytest.fixture
def delivery(tmp_path) -> Path:
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    first_line = make_line(tweet_id="A")
    last_line = make_line(tweet_id="B", like_ts=5)
    (input_dir / "part-00000").write_text(f"{first_line}\r\n\n{last_line}", newline="")
    (input_dir / "part-00002").write_text(f"{make_line(tweet_id='C')}\n")
    (input_dir / "part-00001.lzo").write_text("packed")
    (input_dir / "part-00002.tmp").write_text(f"{make_line(tweet_id='stray')}\n")
    return input_dir


@pytest.fixture
def table(spark, tmp_path) -> LogTable:
    return LogTable.at(spark, str(tmp_path / "log"))


def test_parser_casts_fields_and_splits_lists(spark):
    line = make_line(
        text_tokens="1 2\t\t1\t",
        hashtags='a b\t"c',
        media=None,
        author_id=None,
        tweet_ts="-007",
    )
    (row,) = ParsedLines(make_log_lines(spark, f" {line}\x01extra\r")).good.collect()
    assert (row.text_tokens, row.hashtags, row.media) == (
        ["1", "2", "1"],
        ["a b", '"c'],
        [],
    )
    assert (row.author_id, row.tweet_ts, row.author_verified, row.like_ts) == (
        None,
        -7,
        True,
        None,
    )


def test_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        " \t\r": "blank",
        truncate_fields(make_line(), 20): "unlabelled",
        truncate_fields(make_line(tweet_id=None), 23): "short",
        make_line(reader_id=None, tweet_ts="x"): "missing_id",
        make_line(author_followers="1.2K", author_verified="True"): "bad_number",
        make_line(author_verified="True"): "bad_flag",
    }
    parsed = ParsedLines(make_log_lines(spark, *expected_reasons))
    assert {row.line: row.reason for row in parsed.bad.collect()} == expected_reasons
    assert parsed.good.isEmpty()


def test_unlabelled_parsing_does_not_require_or_validate_labels(spark):
    lines_df = make_log_lines(
        spark,
        truncate_fields(make_line(), 20),
        make_line(like_ts="soon"),
        truncate_fields(make_line(), 19),
    )
    parsed = ParsedLines(lines_df, labelled=False)
    assert column(parsed.good, "line_no") == [1, 2]
    assert column(parsed.bad, "reason", "line_no") == ["short"]


def test_parsed_arrays_and_delimited_strings_produce_same_features(spark):
    overrides = {"text_tokens": "a b\ta", "media": "Photo\tGIF\tPhoto", "links": "L1"}
    vectors = make_vectors(spark, a=(1, 0), b=(0, 1))

    def compute_features(log_df):
        return (
            vectors.with_mean(log_df)
            .select("text_vector", *tabular_features(log_df, {"en": 1}).values())
            .first()
        )

    assert compute_features(
        ParsedLines(make_log_lines(spark, make_line(**overrides))).good
    ) == compute_features(make_log(spark, overrides))


@pytest.mark.usefixtures("either_lookup")
def test_line_numbers_are_independent_of_file_splits(spark, table, tmp_path):
    for name in ("part-00000", "part-00001"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 2001))
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        table.load_files(str(tmp_path))
    quarantined_df = table.quarantine()
    assert (
        quarantined_df.filter("line_no = bigint(line)").count()
        == quarantined_df.count()
        == 4000
    )


def test_load_scans_once_and_drops_raw_text_of_valid_lines(
    table, delivery, monkeypatch
):
    plans, original_write = [], Version.write

    def write_spy(version, name, df):
        plans.append(get_executed_plan(df))
        original_write(version, name, df)

    monkeypatch.setattr(Version, "write", write_spy)
    table.load_files(str(delivery))
    assert "".join(plans).count("FileScan text") == 1 and "ExistingRDD" not in "".join(
        plans
    )
    assert table.folder.read_appended("lines").filter("line IS NOT NULL").count() == 1


def test_merge_lines_reads_one_bitmap_regardless_of_prior_merges(
    spark, table, delivery, monkeypatch
):
    def merge(*line_numbers):
        table.merge_lines(
            create_small_dataframe(
                spark,
                [("part-00000", n, make_line()) for n in line_numbers],
                SCHEMAS["log_lines"],
            )
        )

    def read_spy(versions, name):
        reads.append((name, len(versions)))
        return read_together(versions, name)

    table.load_files(str(delivery), [0])
    merge(2, 3, 63)
    merge(1, 64, 200)
    reads = []
    monkeypatch.setattr(log_table, "read_together", read_spy)
    merge(2, 63, 64, 127)
    assert reads == [("seen", 1)] and column(table.rows(), "line_no") == [
        1,
        3,
        63,
        64,
        127,
        200,
    ]


def test_loads_only_log_files_and_quarantines_invalid_lines(table, delivery):
    table.load_files(str(delivery))
    assert sorted(
        table.rows().select("tweet_id", "file_name", "line_no").collect()
    ) == [
        ("A", "part-00000", 1),
        ("B", "part-00000", 3),
        ("C", "part-00002", 1),
    ]
    assert table.quarantine().select("line_no", "reason").collect() == [(2, "blank")]
    assert column(table.rows([2]), "tweet_id") == ["C"]


def test_load_error_reports_missing_files_or_folder(table, delivery):
    with pytest.raises(FileNotFoundError, match="part-00001, part-00007"):
        table.load_files(str(delivery), [0, 7, 1])
    with pytest.raises(FileNotFoundError, match="no folder"):
        table.load_files(str(delivery / "elsewhere"))


def test_folder_without_log_files_loads_no_rows(table, tmp_path):
    table.load_files(str(tmp_path))
    assert table.rows().isEmpty()


def test_file_requested_twice_is_loaded_twice_with_distinct_row_ids(table, delivery):
    table.load_files(str(delivery), [2, 0, 2])
    assert sorted(column(table.rows(), "tweet_id")) == ["A", "B", "C", "C"]
    assert len(set(column(table.rows(), "row_id"))) == 4


def test_strict_load_commits_nothing_if_any_line_is_invalid(table, delivery):
    with pytest.raises(BadLinesError, match="part-00000 line 2: blank"):
        table.load_files(str(delivery), strict=True)
    with pytest.raises(MissingStateError):
        table.rows()


def test_reload_is_idempotent_and_preserves_row_ids(table, delivery):
    table.load_files(str(delivery), [2])
    (original_row,) = table.rows().collect()
    table.load_files(str(delivery))
    table.load_files(str(delivery))
    assert original_row in table.rows().collect()
    assert sorted(table.loaded_files().collect()) == [
        ("part-00000", 2, 2, 1, 1),
        ("part-00002", 1, 1, 0, 0),
    ]


def test_retry_after_interrupted_load_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    lines_df = make_log_lines(spark, make_line(), "cut short", make_line())
    original_write = Version.write

    def fail_after_writing(version, name, df):
        original_write(version, name, df)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Version, "write", fail_after_writing)
        table.merge_files(lines_df)
    table.merge_files(lines_df.union(lines_df))
    assert table.loaded_files().collect() == [("part-00000", 1, 2, 0, 1)]


def test_delivery_without_part_files_has_no_status_rows(spark):
    assert check_delivery(make_log_lines(spark, "x", file_name="notes.txt")).isEmpty()
