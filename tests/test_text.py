"""Tests for token statistics and sentence vectors, using a corpus small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripplecast.functions.tokens import pad_ids
from ripplecast.operators.cooccurrence import count_cooccurrences, estimate_matrix_size
from ripplecast.operators.text_models import (
    SifMeans,
    SifText,
    TfIdfText,
    get_text_model_class,
)
from ripplecast.operators.vocabulary import TermStatistics, build_vocabulary
from ripplecast.queries import text, text_sql
from tests.support import column, make_vectors, run_sql, make_text_log


@pytest.fixture
def corpus(spark):
    return make_text_log(spark, "a\ta b", "b\t\tc\t", "c unknown")


@pytest.fixture
def vectors(spark):
    return make_vectors(spark, a=(1, 0), b=(0, 1), c=(1, 1), unused=(2, 4))


def assert_vectors(df, expected, factor=1):
    np.testing.assert_allclose(
        np.array(column(df, "text_vector")) * factor, expected, atol=1e-6
    )


@pytest.mark.usefixtures("either_lookup")
class TestSentenceVectors:
    def test_unweighted_means(self, corpus, vectors):
        assert_vectors(vectors.with_mean(corpus), [[2 / 3, 1 / 3], [0.5, 1], [1, 1]])

    def test_tfidf_counts_repeated_token_twice(self, corpus, vectors):
        expected = [[0.623135, 0.118477], [0.353553, 0.707107], [1, 1]]
        assert_vectors(TfIdfText.fit(corpus, vectors).transform(corpus), expected)

    @pytest.mark.parametrize(
        ("mode", "expected"),
        [
            (
                "project",
                [[1.375876, 1.552343], [2.148430, 2.423983], [2.808163, 3.168332]],
            ),
            (
                "remove",
                [[0.623524, -0.552643], [-0.648880, 0.575117], [0.190937, -0.169232]],
            ),
        ],
    )
    def test_sif_modes(self, corpus, vectors, mode, expected):
        assert_vectors(
            SifText.fit(corpus, vectors, mode).transform(corpus),
            expected,
            factor=10_000,
        )

    @pytest.mark.parametrize("model", [TfIdfText, SifMeans])
    def test_empty_texts_get_zero_vectors_and_unseen_tokens_get_full_weight(
        self, spark, corpus, vectors, model
    ):
        transformed_df = model.fit(corpus, vectors).transform(
            make_text_log(spark, None, "", "A", "unused")
        )
        assert column(transformed_df, "n_known") == [0, 0, 0, 1]
        assert_vectors(transformed_df, [[0, 0], [0, 0], [0, 0], [2, 4]])

    def test_token_ids_preserve_order_and_skip_unknown_tokens(self, spark, vectors):
        encoded_df = vectors.with_token_ids(make_text_log(spark, "c x a a", None, "b"))
        padded_df = encoded_df.withColumn("ids", pad_ids(F.col("token_ids"), 3))
        assert column(padded_df, "ids") == [[3, 1, 1], [0, 0, 0], [2, 0, 0]]


def test_mean_vector_is_bitwise_identical_regardless_of_token_order(spark):
    vectors = make_vectors(spark, a=(0.1,), b=(0.2,), c=(1e8 / 3,))
    first, *others = column(
        vectors.with_mean(make_text_log(spark, "a b c", "c b a", "b c a a c b")),
        "text_vector",
    )
    assert others == [first, first]


def test_rows_without_known_tokens_count_as_documents(spark, vectors):
    term_stats = TermStatistics.fit(make_text_log(spark, "a a", None, "x"), vectors)
    assert (
        term_stats.n_rows,
        term_stats.n_occurrences,
        term_stats.counts.collect(),
    ) == (3, 2, [("a", 2, 1)])


def test_corpus_without_known_tokens_has_zero_common_component(spark, vectors):
    log = make_text_log(spark, None, "x")
    model = SifText.fit(log, vectors)
    assert model.component == ([0, 0], 0, 0)
    assert_vectors(model.transform(log), [[0, 0], [0, 0]])


def test_numeric_tokens_are_treated_as_strings(spark):
    assert sorted(
        build_vocabulary(make_text_log(spark, "7 007 7", "7 10")).collect()
    ) == [
        ("007", 0, 1, 1),
        ("10", 1, 1, 1),
        ("7", 2, 3, 2),
    ]


def test_cooccurrences_are_unordered_and_count_every_row(spark):
    assert count_cooccurrences(make_text_log(spark, "a a b")).collect() == [
        ("a", "b", 1.5)
    ]
    assert count_cooccurrences(
        make_text_log(spark, "a a b", "b a a", "a a b", "a", None), 1
    ).collect() == [("a", "b", 3.0)]
    with pytest.raises(ValueError, match="window"):
        count_cooccurrences(make_text_log(spark, "a"), 0)


def test_matrix_size_estimates_are_within_tolerance(spark, awkward):
    token_lists = run_sql(awkward, f"SELECT {text_sql.TOKEN_LIST} FROM train_log")[
        0
    ].to_pylist()
    distinct_pairs, n_pairs = set(), 0
    for distance, row in enumerate(
        sorted(text.approx_cooccurrence_size(spark, awkward).collect()), 1
    ):
        pairs_at_distance = [
            frozenset(pair)
            for tokens in token_lists
            for pair in zip(tokens, tokens[distance:])
            if pair[0] != pair[1]
        ]
        distinct_pairs = distinct_pairs.union(pairs_at_distance)
        n_pairs = n_pairs + len(pairs_at_distance)
        assert (row.window_size, row.n_position_pairs) == (distance, n_pairs)
        assert row.approx_pairs == pytest.approx(len(distinct_pairs), rel=0.05)
        assert row.approx_tokens == pytest.approx(
            len(set().union(*token_lists)), rel=0.05
        )
    assert distance == 10


def test_matrix_size_is_zero_for_log_without_tokens(spark):
    assert estimate_matrix_size(make_text_log(spark, None), 2).collect() == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
    ]


def test_common_component_matches_first_singular_vector(spark, awkward):
    means = (
        run_sql(awkward, text_sql.SIF_WEIGHTED_MEANS)
        .to_pandas()
        .sort_values("row_id")
        .iloc[:, 2:]
        .to_numpy()
    )
    _, singular_values, (direction, *_) = np.linalg.svd(means, full_matrices=False)
    direction *= np.sign(direction[np.abs(direction).argmax()])

    component = text.sif_common_component(spark, awkward).toPandas().sort_values("dim")
    np.testing.assert_allclose(component["loading"], direction, atol=1e-9)
    np.testing.assert_allclose(component["singular_value"], singular_values[0])
    np.testing.assert_allclose(
        component["energy_share"], singular_values[0] ** 2 / (means**2).sum()
    )

    vectors_by_mode = (
        text.sif_sentence_vectors(spark, awkward)
        .toPandas()
        .set_index(["sif_mode", "row_id"])
        .sort_index()
    )
    np.testing.assert_allclose(
        vectors_by_mode.loc["project"],
        np.outer(means @ direction, direction),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        vectors_by_mode.loc["project"] + vectors_by_mode.loc["remove"],
        means,
        atol=1e-12,
    )


def test_unknown_text_models_and_modes_are_rejected(corpus, vectors):
    assert get_text_model_class("tfidf") is TfIdfText
    with pytest.raises(ValueError, match="Unknown text model"):
        get_text_model_class("bag")
    with pytest.raises(ValueError, match="Unknown SIF mode"):
        SifText.fit(corpus, vectors, "subtract")
