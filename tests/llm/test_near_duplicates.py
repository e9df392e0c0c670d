"""Tests for b-bit MinHash, candidate pair verification and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from ripplecast.llm import near_duplicates, queries, queries_sql
from ripplecast.llm.components import connected_components
from ripplecast.llm.minhash import BitMinHash
from ripplecast.llm.near_duplicates import near_duplicate_groups
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.session import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    make_edge_case_documents,
    generate_text,
    run_corpus_sql,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_same_rows


def get_shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def reference_near_duplicates(rows, width=5, percent=80):
    shingles, labels = {doc_id: get_shingles(text, width) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for left, right in combinations(filter(shingles.get, shingles), 2):
        n_shared = len(shingles[left] & shingles[right])
        if labels[left] != labels[right] and 100 * n_shared >= percent * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def assign_random_ids(texts):
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


@pytest.mark.usefixtures("either_lookup")
def test_groups_match_brute_force_near_similarity_threshold(spark):
    rng = random.Random(1)
    edit_chain = [generate_text(120, "chain")]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants_without_original = [
        apply_random_edits(generate_text(130, "cloud"), rng.randint(1, 3), rng)
        for _ in range(60)
    ]
    shared_prefix_texts = [
        f"{generate_text(100, 'passage')} {generate_text(rng.randint(8, 25), i)}"
        for i in range(50)
    ]
    boundary_texts = [" ".join(map(str, range(n_words))) for n_words in (84, 104, 130)]
    texts = [
        *edit_chain,
        *edit_chain[:3],
        *variants_without_original,
        *shared_prefix_texts,
        *boundary_texts,
    ]
    rows = assign_random_ids(texts)
    assert to_multiset(
        near_duplicate_groups(make_documents(spark, rows), block_documents=16)
    ) == to_multiset(reference_near_duplicates(rows))


def test_duplicates_connected_only_via_original_scale_linearly_with_small_tiles(
    spark, monkeypatch
):
    confirm = near_duplicates._TileSearch.confirm
    tile_sizes = []

    def confirm_spy(search, assignments_df):
        tile_sizes.extend(
            row["count"] for row in assignments_df.groupBy("tile").count().collect()
        )
        return confirm(search, assignments_df)

    monkeypatch.setattr(near_duplicates._TileSearch, "confirm", confirm_spy)
    rng = random.Random(4)
    original = generate_text(100, "original")
    rows = assign_random_ids(
        [original, *(apply_random_edits(original, 2, rng) for _ in range(2_000))]
    )
    groups_df = near_duplicate_groups(make_documents(spark, rows), block_documents=50)
    assert to_multiset(groups_df.select("component_id")) == {min(rows)[:1]: len(rows)}
    assert max(tile_sizes) < len(rows) / 4 and sum(tile_sizes) < 3 * len(rows)


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    screen = near_duplicates._TileSearch.screen
    assignment_counts = []

    def screen_spy(search, assignments_df):
        assignment_counts.append(assignments_df.count())
        return screen(search, assignments_df)

    monkeypatch.setattr(near_duplicates._TileSearch, "screen", screen_spy)
    for n_pages in (500, 2_000):
        rows = [
            (n, f"{generate_text(80, 'template')} {generate_text(20, n // 2)} {n}")
            for n in range(n_pages)
        ]
        groups_df = near_duplicate_groups(
            make_documents(spark, rows), BitMinHash(3, 85), block_documents=8
        )
        assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
            (n, n - n % 2) for n in range(n_pages)
        )
    assert 0 < assignment_counts[1] <= 5 * assignment_counts[0]


@pytest.mark.parametrize("n_bits", [1, 4])
def test_corrected_jaccard_estimate_is_unbiased_and_matches_sql(spark, n_bits):
    minhash = BitMinHash(n_bits=n_bits)
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(300, "base"), n_edits, rng)
        for n_edits in range(0, 120, 3)
    ]
    sketches = (
        minhash.sketch(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    signatures = np.array([row.signature for row in sketches])
    exact_similarities = [
        [jaccard(get_shingles(left), get_shingles(right)) for left in texts]
        for right in texts
    ]
    errors = minhash.estimates(signatures, signatures) - exact_similarities
    assert (
        signatures.shape[1] * 64 == 256 * n_bits
        and abs(errors.mean()) < 0.02
        and errors.std() < 0.07
    )

    signature_pairs = [(sketches[0].signature, row.signature) for row in sketches]
    pairs_df = create_small_dataframe(
        spark, signature_pairs, "a array<long>, b array<long>"
    )
    sql_estimates = [
        row[0] for row in pairs_df.select(minhash.estimate("a", "b")).collect()
    ]
    assert sql_estimates == pytest.approx(
        minhash.estimates(signatures[:1], signatures)[0]
    )


def test_handles_edge_case_rows(spark):
    labels = {5: 4}
    expected = [
        (i, len(get_shingles(text)), labels.get(i, i), i not in labels)
        for i, text in set(EDGE_CASE_ROWS)
    ]
    assert to_multiset(
        near_duplicate_groups(make_edge_case_documents(spark))
    ) == to_multiset(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small):
    expected = run_corpus_sql(small, queries_sql.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, small).toArrow(), expected)


def test_query_matches_brute_force(spark, tiny):
    assert to_multiset(queries.near_duplicates(spark, tiny)) == to_multiset(
        reference_near_duplicates(read_parquet_rows(tiny), width=3, percent=85)
    )


@pytest.mark.parametrize("links_per_block", [8, 1_000])
def test_connected_components_handles_long_paths_stars_and_cycles(
    spark, links_per_block
):
    path = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    expected = (
        {2: 1, 999: 500}
        | dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys(range(501, 700), 500)
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        components = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), links_per_block
        )
    assert to_multiset(components.rows) == to_multiset(expected.items())
