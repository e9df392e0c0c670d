"""Tests for exact deduplication against a persistent index."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ripplecast.llm import queries, queries_sql
from ripplecast.llm.digest_index import DigestIndex, text_digest
from ripplecast.sources import filesystem
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    ascii_lower,
    make_edge_case_documents,
    run_corpus_sql,
    read_parquet_rows,
)
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "team's index"


@pytest.fixture
def index(spark, folder):
    return DigestIndex.at(spark, str(folder), n_buckets=4)


def test_deduplicates_against_earlier_delivery_after_catalog_table_is_dropped(
    spark, index, folder
):
    index.add(
        make_documents(spark, [(1, "old"), (2, "OLD"), (3, "sent twice")]), "monday"
    )
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex.at(spark, str(folder), n_buckets=99)
    result_df = reopened.add(
        make_documents(spark, [(9, "Old"), (3, "sent twice"), (4, "new"), (5, "new")]),
        "tuesday",
    )
    assert to_multiset(result_df.drop("digest")) == to_multiset(
        [(9, 2, 1, False), (3, 3, 1, False), (4, 5, 2, False), (5, 5, 2, True)]
    )
    assert (reopened.n_buckets, reopened.entries().count()) == (4, 3)


def test_index_has_sorted_buckets_avoids_shuffle_and_recovers_from_partial_append(
    spark, index, folder
):
    documents_df = make_documents(spark, [(i, f"text {i % 150}") for i in range(200)])
    first_result = to_multiset(index.add(documents_df, "monday"))
    files = list(folder.rglob("part-*.parquet"))
    buckets = [pq.read_table(path)["digest"].to_pylist() for path in files]
    assert len(buckets) == 4 and all(bucket == sorted(bucket) for bucket in buckets)
    plan = get_executed_plan(
        index.unseen(documents_df.select(text_digest().alias("digest")))
    )
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )

    files[0].unlink()
    assert (
        to_multiset(DigestIndex.at(spark, str(folder)).add(documents_df, "monday"))
        == first_result
    )
    assert index.entries().count() == 150


@pytest.mark.parametrize("n_buckets", [None, 6])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_results(
    spark, index, folder, n_buckets
):
    stale_index = DigestIndex.at(spark, str(folder))
    for day in range(2):
        index.add(
            make_documents(
                spark, [(100 * day + i, f"text {40 * day + i}") for i in range(60)]
            ),
            f"day {day}",
        )
    entries_before = to_multiset(index.entries())
    index.compact(n_buckets)
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in max(folder.iterdir()).rglob("part-*.parquet")
    ]
    assert len(buckets) == index.n_buckets == (n_buckets or 4) and all(
        bucket == sorted(bucket) for bucket in buckets
    )
    assert to_multiset(index.entries()) == entries_before

    result_df = stale_index.add(
        make_documents(spark, [(500, "TEXT 45"), (501, "new")]), "day 2"
    )
    assert to_multiset(result_df.drop("digest")) == to_multiset(
        [(500, 45, 1, False), (501, 501, 1, True)]
    )
    assert DigestIndex.at(spark, str(folder)).entries().count() == 101


def test_compaction_interrupted_before_commit_leaves_index_unchanged(
    spark, index, folder, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    index.add(make_documents(spark, [(1, "old")]), "monday")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(filesystem, "move", raise_interrupted)
        index.compact(6)
    reopened = DigestIndex.at(spark, str(folder))
    assert (reopened.n_buckets, reopened.entries().count()) == (4, 1)
    reopened.compact(6)
    assert (reopened.n_buckets, reopened.entries().count()) == (6, 1)


@pytest.mark.usefixtures("either_lookup")
def test_handles_edge_case_rows(spark, index):
    def build_expected_row(doc_id, text):
        ids = [
            other_id
            for other_id, other_text in EDGE_CASE_ROWS
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        return (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(ascii_lower(text).encode()).digest(),
        )

    assert to_multiset(
        index.add(make_edge_case_documents(spark), "odd")
    ) == to_multiset(build_expected_row(*row) for row in EDGE_CASE_ROWS)


def test_deduplicate_keeps_one_row_per_text_when_ids_tie(spark, index):
    deduplicated_df = index.deduplicate(
        make_documents(spark, [(1, "a"), (1, "A"), (1, "b"), (None, "c"), (None, "c")]),
        "ties",
    )
    assert to_multiset(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == to_multiset([(1, "a"), (1, "b"), (None, "c")])


def test_empty_delivery_is_noop(spark, index):
    assert (
        index.add(make_documents(spark, []), "nothing").isEmpty()
        and index.entries().isEmpty()
    )


def test_query_matches_reference_sql(spark, small):
    expected = run_corpus_sql(small, queries_sql.EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, small).toArrow(), expected)


def test_query_matches_brute_force(spark, tiny):
    ids_by_digest = defaultdict(list)
    for doc_id, text in read_parquet_rows(tiny):
        ids_by_digest[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(
            doc_id
        )
    expected = [
        (i, max(ids), len(ids), i == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for i in ids
    ]
    assert to_multiset(queries.exact_duplicates(spark, tiny)) == to_multiset(expected)
