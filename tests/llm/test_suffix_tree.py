"""Test the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ripplecast.llm import queries, suffix_tree, tree_trunk
from ripplecast.llm.suffix_tree import score_texts
from ripplecast.llm.tree_trunk import TreeSettings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    read_parquet_rows,
    split_words,
)
from tests.support import get_executed_plan

END = ""


class ReferenceSuffixTree:
    def __init__(self, texts, settings=TreeSettings()):
        self.depth = settings.max_depth
        self.states = {}
        next_token_counts = defaultdict(Counter)
        for text, n_copies in Counter(texts).items():
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    next_token_counts[history[start:]][token] += n_copies
        self.counts = next_token_counts.pop((), Counter())
        self.total = self.counts.total() + len(self.counts) + 1
        for context in sorted(next_token_counts, key=len):
            frequent_tokens = {
                token: count
                for token, count in next_token_counts[context].items()
                if count >= settings.min_count
            }
            if frequent_tokens:
                self.test(
                    context,
                    frequent_tokens,
                    next_token_counts[context].total(),
                    settings,
                )

    def test(self, context, frequent_tokens, total, settings):
        parent_probs = {
            token: self.probability(context[1:], token) for token in frequent_tokens
        }
        discount_mass = settings.discount * len(frequent_tokens)
        context_probs = {
            token: (count - settings.discount + discount_mass * parent_probs[token])
            / total
            for token, count in frequent_tokens.items()
        }
        remaining_mass = 1 - sum(context_probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        divergence = sum(
            p * math.log(p / parent_probs[token]) for token, p in context_probs.items()
        ) + remaining_mass * math.log(backoff)
        if total * divergence > settings.min_divergence * len(frequent_tokens):
            self.states[context] = context_probs, backoff

    def steps(self, text):
        tokens = (END, *split_words(text), END)
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if not history:
            return (self.counts[token] + 1) / self.total
        context_probs, backoff = self.states.get(history, ({}, 1))
        return context_probs.get(token) or backoff * self.probability(
            history[1:], token
        )

    def scores(self, text):
        steps = self.steps(text)
        base_score = sum(math.log10(self.probability((), token)) for _, token in steps)
        score = sum(math.log10(self.probability(*step)) for step in steps)
        mean_depth = sum(self.state_length(history) for history, _ in steps) / len(
            steps
        )
        return (
            len(steps),
            sum(token in self.counts for _, token in steps),
            base_score,
            score,
            mean_depth,
        )

    def state_length(self, history):
        return (
            len(history)
            if not history or history in self.states
            else self.state_length(history[1:])
        )


def assert_scores(scored, reference, rows):
    actual = sorted(
        (
            str(row.doc_id),
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
            row.mean_depth,
        )
        for row in scored
    )
    expected = sorted((str(doc_id), *reference.scores(text)) for doc_id, text in rows)
    assert actual == [pytest.approx(row) for row in expected]


def generate_second_order_text(seed):
    """Generate random single-letter words where "a b" is always followed by "c"."""
    rng, words = random.Random(seed), []
    while len(words) < 400:
        words.append("c" if words[-2:] == ["a", "b"] else rng.choice("abcd"))
    return " ".join(words)


def score_and_verify(spark, train_rows, eval_rows, settings=TreeSettings(), **options):
    """Assert that all scores match the reference tree, then return that tree and the scored evaluation rows."""
    splits = (
        make_documents(spark, rows).withColumn("is_seen", F.lit(rows is train_rows))
        for rows in (train_rows, eval_rows)
    )
    scored = score_texts(
        next(splits).union(next(splits)), F.col("is_seen"), settings, **options
    ).collect()
    reference = ReferenceSuffixTree([text for _, text in train_rows], settings)
    assert_scores(scored, reference, [*train_rows, *eval_rows])
    return reference, sorted(row for row in scored if row.doc_id in dict(eval_rows))


@pytest.fixture
def unsampled(monkeypatch):
    """Disable sampling so that shard size alone determines how much of a small tree is in the trunk."""
    monkeypatch.setattr(suffix_tree, "MAX_SHARE", 1)
    monkeypatch.setattr(suffix_tree, "shuffle_partitions", lambda _: 2)
    monkeypatch.setattr(tree_trunk, "SAMPLED_SHARE", 1.0)


@pytest.mark.usefixtures("unsampled")
@pytest.mark.parametrize("shard_bytes", [2**23, 16_000, 1_000])
def test_keeps_only_divergent_contexts_and_uses_longest_match(spark, shard_bytes):
    train_rows = [(i, generate_second_order_text(i)) for i in range(40)]
    settings = TreeSettings(min_count=17, min_divergence=4)
    eval_rows = [(100, "d a b c d"), (101, "d a b d c"), (102, "unseen words")]
    reference, scored = score_and_verify(
        spark, train_rows, eval_rows, settings, shard_bytes=shard_bytes
    )
    assert (
        ("a", "b") in reference.states
        and ("c", "d") not in reference.states
        and max(map(len, reference.states)) == 2
    )
    for history in reference.states:
        assert sum(
            reference.probability(history, token)
            for token in [*reference.counts, "unseen"]
        ) == pytest.approx(1)
    assert (
        scored[0].score > scored[1].score + 2
        and scored[0].mean_depth > scored[2].mean_depth
    )


def test_learns_phrase_seen_twice_among_millions_of_tokens(spark):
    texts = ["a b " * 5_000] * 420 + ["seldom seen little phrase"] * 3
    scored = (
        score_texts(make_documents(spark, enumerate(texts)), F.col("doc_id") < 422)
        .filter("doc_id = 422")
        .collect()
    )
    assert scored[0].train_tokens > 4_000_000 and scored[0].mean_depth >= 1
    assert_scores(scored, ReferenceSuffixTree(texts[:-1]), [(422, texts[-1])])


@pytest.mark.usefixtures("unsampled")
@pytest.mark.parametrize("n_entries", [20, 0])
def test_scores_are_independent_of_broadcast_limit(spark, monkeypatch, n_entries):
    monkeypatch.setattr(tree_trunk, "MAX_BROADCAST_ENTRIES", n_entries)
    third_order_rows = enumerate(["p q r s", "t q r u"] * 20, 100)
    train_rows = [
        *EDGE_CASE_ROWS,
        *third_order_rows,
        *((i, generate_second_order_text(i)) for i in range(200, 210)),
    ]
    eval_rows = [
        (300, "t q r s unseen " * 200),
        (301, generate_second_order_text("new")),
    ]
    reference, _ = score_and_verify(spark, train_rows, eval_rows, shard_bytes=3_000)
    assert ("p", "q", "r") in reference.states


def test_handles_edge_case_rows(spark):
    scored = score_texts(make_edge_case_documents(spark), F.lit(True)).collect()
    assert_scores(
        scored, ReferenceSuffixTree(text for _, text in EDGE_CASE_ROWS), EDGE_CASE_ROWS
    )


@pytest.mark.usefixtures("unsampled")
def test_scores_texts_dominated_by_rare_and_unseen_words(spark):
    eval_rows = [(1, "seldom unseen " * 500), (2, "the scarce novel seldom")]
    score_and_verify(
        spark, [(0, "the the seldom scarce")], eval_rows, shard_bytes=1_000
    )


@pytest.mark.parametrize("training", [[], [(0, "once only")]])
def test_tree_without_contexts_falls_back_to_unigram_scores(spark, training):
    score_and_verify(spark, training, [(1, "only this"), (2, None)])


def test_empty_input_returns_no_scores(spark):
    assert score_texts(make_documents(spark, []), F.lit(True)).isEmpty()


def test_query_excludes_held_out_texts_from_training_and_beats_unigram_baseline(
    spark, small
):
    rows = read_parquet_rows(small)
    result = queries.language_model_scores(spark, small)
    scored = result.collect()
    assert get_executed_plan(result).split("Initial Plan")[0].count("MapInArrow") == 1
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    assert_scores(scored, reference, rows)
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored} == {reference.counts.total()}
    assert sum(
        row.score > row.base_score for row in scored if row.held_out
    ) > 0.8 * len(held_out_ids)
