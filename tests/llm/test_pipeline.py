"""Tests for each stage of the corpus pipeline."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ripplecast.llm.tables import read_table, write_and_measure
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    ascii_lower,
    make_edge_case_documents,
    read_parquet_rows,
)
from tests.llm.test_near_duplicates import reference_near_duplicates


def run_stages(spark, docs, data_dir):
    """Run the pipeline stages in order and return the collected output of each."""
    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_and_measure(stage(spark, docs, data_dir)).rows
        results.append(docs.collect())
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


@pytest.fixture
def unlabelled(spark, tmp_path):
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tiny):
    filtered, exact_deduped, near_deduped, balanced, chunks = run_stages(
        spark, read_table(spark, tiny, "documents"), tiny
    )
    labels = read_parquet_rows(tiny, "labels", ("doc_id", "quality"))
    assert sum(
        (doc_id in ids(filtered)) == quality for doc_id, quality in labels
    ) >= 0.97 * len(labels)
    assert ids(exact_deduped) == Counter(
        {ascii_lower(row.text): row.doc_id for row in sorted(filtered)}.values()
    )
    assert ids(near_deduped) == Counter(
        doc_id
        for doc_id, _, _, is_kept in reference_near_duplicates(
            [row[:2] for row in exact_deduped]
        )
        if is_kept
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped) > len(
        balanced
    ) and to_multiset(balanced) < to_multiset(near_deduped)

    counts_before, counts_after = (
        Counter(row.lang for row in rows) for rows in (near_deduped, balanced)
    )
    ((top_language, _),) = counts_before.most_common(1)
    assert counts_after[top_language] / len(balanced) < counts_before[
        top_language
    ] / len(near_deduped)
    assert ids(row for row in chunks if row.piece == 0) == ids(balanced)


@pytest.mark.parametrize("language", ["string(NULL)", "if(doc_id > 6, 'en', NULL)"])
def test_all_stages_handle_edge_case_rows(spark, unlabelled, language):
    docs = make_edge_case_documents(spark).withColumn("lang", F.expr(language))
    filtered, exact_deduped, near_deduped, balanced, chunks = run_stages(
        spark, docs, unlabelled
    )
    assert len(filtered) == len(EDGE_CASE_ROWS)
    assert ids(exact_deduped) == Counter(
        [2, 3, 5, 6, 7, 8, 9, 9, None, -(2**63), 2**63 - 1]
    )
    assert (
        to_multiset(exact_deduped) == to_multiset(near_deduped) == to_multiset(balanced)
    )
    assert ids(row for row in chunks if row.piece == 0) == ids(balanced)
    assert [(row.length, row.ids_crc32) for row in chunks if row.doc_id == 2] == [
        (1, zlib.crc32(bytes(4)))
    ]


def test_quality_filter_and_language_balancing_handle_labelled_edge_case_rows(
    spark, tmp_path
):
    spark.range(1, 10).selectExpr(
        "id AS doc_id", "int(id > 3) AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_edge_case_documents(spark).withColumn(
        "lang", F.expr("elt(pmod(doc_id, 3) + 1, 'en', 'fr', NULL)")
    )
    filtered = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()
    balanced = corpus_pipeline.balance_languages(spark, docs, str(tmp_path)).collect()
    assert to_multiset(filtered) < to_multiset(docs) and [
        ids(filtered)[doc_id] for doc_id in (1, 2, 6, 7)
    ] == [0, 0, 1, 2]
    assert to_multiset(balanced) <= to_multiset(docs) and ids(balanced)[7] == 2


def test_language_balancing_is_robust_to_one_outlier_label(spark, small):
    docs = read_table(spark, small, "documents")
    relabelled = docs.withColumn(
        "lang",
        F.when(F.col("doc_id") == docs.first().doc_id, "it").otherwise(F.col("lang")),
    )
    baseline_ids, relabelled_ids = (
        ids(corpus_pipeline.balance_languages(spark, df, small).collect())
        for df in (docs, relabelled)
    )
    assert (
        len(baseline_ids.keys() ^ relabelled_ids.keys()) < 0.05 * len(baseline_ids)
        and 0.65 < len(baseline_ids) / docs.count() < 0.85
    )


def test_written_sequences_contain_token_ids(spark, unlabelled):
    docs = make_documents(
        spark, [(1, "Some words"), (2, "some words"), (3, None)]
    ).withColumn("lang", F.lit("en"))
    docs.write.parquet(f"{unlabelled}/documents.parquet")
    corpus_pipeline.write_sequences(spark, unlabelled, f"{unlabelled}/sequences")
    (sequence,) = spark.read.parquet(f"{unlabelled}/sequences").collect()
    assert (
        sequence.doc_ids == [2, 3]
        and len(sequence.ids) == 4 * sum(sequence.lengths) > 8
    )


def test_empty_corpus_returns_no_sequences(spark, unlabelled):
    make_documents(spark, []).withColumn("lang", F.lit("en")).write.parquet(
        f"{unlabelled}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, unlabelled).isEmpty()
