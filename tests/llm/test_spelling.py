"""Test spelling variants against a brute-force pairwise comparison. All words and misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from ripplecast.llm import queries, queries_sql
from ripplecast.llm.spelling import extract_words, find_spelling_variants
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.session import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    ascii_lower,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def are_neighbours(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variants(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if are_neighbours(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return to_multiset(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def extract_letter_runs(text):
    return re.findall("[a-z\u00c0-\u00ff]+", ascii_lower(text))


def make_words(spark, words):
    return create_small_dataframe(spark, zip(words), "word string").coalesce(3)


@pytest.mark.parametrize("max_group", [2_048, 4])
def test_dense_random_words_match_brute_force(spark, max_group):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abé😀\0", [9, 9, 1, 1, 1], k=rng.randint(0, 11)))
        for _ in range(2_500)
    ]
    with configured(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": 500 if max_group > 4 else 7},
    ):
        variants = find_spelling_variants(
            make_words(spark, words), min_length=0, min_count=1, max_group=max_group
        )
    assert to_multiset(variants) == reference_variants(words, min_length=0, min_count=1)


@pytest.mark.usefixtures("either_lookup")
def test_variants_resolve_to_root_and_ties_break_alphabetically(spark):
    chain = ["a" * 5 + "b" * step for step in range(6) for _ in range(3 * 2**step)]
    words = [
        *chain,
        *["house"] * 3,
        *["mouse", "louse"] * 6,
        *["table"] * 3,
        *["cable"] * 5,
        *["tabl", None] * 9,
    ]
    variants = {
        row.word: row
        for row in find_spelling_variants(make_words(spark, words)).collect()
    }
    assert {variants[word].root for word in chain} == {chain[-1]}
    assert variants["house"][1:] == ("louse", "louse", 3, 2, 6) and variants["table"][
        1:
    ] == (None, "table", 3, 1, None)


def test_compares_all_pairs_when_group_exceeds_block_size(spark):
    words = [f"same{chr(0x4E00 + n)}stem" for n in range(700)]
    variants = find_spelling_variants(
        make_words(spark, [*words, words[350]]), min_count=1, max_group=100
    )
    assert to_multiset(variants.select("root", "n_near")) == {(words[350], 699): 700}


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 3_000
    rows = [
        *EDGE_CASE_ROWS,
        *[(10, f"ÉCOLES écoles Ecoles3écoles×é {long_word} {long_word}c {long_word}c")]
        * 3,
    ]
    variants = find_spelling_variants(
        extract_words(with_conflicting_columns(make_documents(spark, rows)))
    )
    expected = reference_variants(
        word for _, text in rows for word in extract_letter_runs(text)
    )
    assert (
        long_word,
        f"{long_word}c",
        f"{long_word}c",
        3,
        1,
        6,
    ) in expected and to_multiset(variants) == expected


def test_empty_input_returns_no_words(spark):
    assert find_spelling_variants(extract_words(make_documents(spark, []))).isEmpty()


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        find_spelling_variants(make_words(spark, []), min_ratio=1)


def test_query_matches_reference_sql(spark, small):
    assert_same_rows(
        queries.word_forms(spark, small).toArrow(),
        run_corpus_sql(small, queries_sql.WORD_FORMS),
    )
