"""Test the prefix trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ripplecast.llm import centroids, queries, queries_sql
from ripplecast.llm.prefix_trie import PrefixTrie
from ripplecast.operators.lookup import MAX_BROADCAST_BYTES_KEY
from ripplecast.operators.small_tables import create_small_dataframe
from ripplecast.session import configured
from tests.llm.corpus import to_multiset, run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def group_turns_by_conversation(rows):
    conversations = defaultdict(tuple)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is not None, r[1], r[2] or "", sha256(r[3] or ""))
    ):
        if conv_id is not None:
            conversations[conv_id] += ((role or "", text or ""),)
    return dict(conversations)


def reference_report(conversations):
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_bytes = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts.update(node[:-1] for node in ids_by_prefix if node)
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return to_multiset(
        (
            *(
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
            ),
            *(
                child_counts[node],
                leaf_counts[node],
                saved_bytes[node],
                sha256(",".join(str(c) for c in ids if conversations[c] == node)),
            ),
        )
        for node, ids in ids_by_prefix.items()
    )


def make_conversations(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def generate_conversation_rows(n_conversations, max_turns):
    rng = random.Random(0)
    return [
        (
            n * 37 - 500,
            turn * 3,
            *rng.choices(["user", "tool"], [9, 1]),
            *rng.choices(["hé", "no", ""], [6, 2, 1]),
        )
        for n in range(n_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(1, 50), st.integers(-9, 9)),
        max_size=80,
    )
)
def test_centroid_decomposition_computes_subtree_sums_for_any_forest(nodes):
    parent_offsets, weights, values = np.array(nodes, np.int64).reshape(-1, 3).T
    parents = np.maximum(np.arange(len(nodes)) - parent_offsets, 0)
    sums = np.column_stack([weights, values])
    for node in reversed(range(len(nodes))):
        sums[parents[node]] += sums[node] * (parents[node] != node)
    np.testing.assert_array_equal(
        centroids.decompose(parents, sums[:, 0], np.column_stack([weights, values])),
        sums,
    )


@pytest.mark.parametrize("max_light_mass", [10**6, 100])
def test_random_conversations_match_brute_force(spark, max_light_mass):
    rows = generate_conversation_rows(300, 9)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        report = PrefixTrie.of(make_conversations(spark, rows)).report(max_light_mass)
        assert to_multiset(report) == reference_report(
            group_turns_by_conversation(rows)
        )


def test_trie_matches_reference_with_broadcast_disabled(spark):
    rows = generate_conversation_rows(30, 4)
    with configured(spark, {MAX_BROADCAST_BYTES_KEY: 0}):
        assert to_multiset(
            PrefixTrie.of(make_conversations(spark, rows)).report(60)
        ) == reference_report(group_turns_by_conversation(rows))


def test_deep_chain_is_halved_each_round(spark, monkeypatch):
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    rows = [
        (conv_id, turn, "user", "again") for conv_id in (1, 2) for turn in range(255)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert to_multiset(
            PrefixTrie.of(make_conversations(spark, rows)).report(64)
        ) == reference_report(group_turns_by_conversation(rows))
    assert len(split_calls) == 3


def test_handles_edge_case_rows(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, None, None),
        (2, None, "", ""),
        (2, -1, "user", long_text),
        (3, 5, "", None),
        (3, 6, "user", long_text),
    ]
    rows += [
        (4, 0, "a", "b"),
        (4, 0, "a", "b"),
        (4, 0, "a", "c"),
        (5, 0, "ab", ""),
        (6, 0, "", "ab"),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (-(2**63), None, "a", "b"),
        (2**63 - 1, None, "a", "b"),
    ]
    assert to_multiset(
        PrefixTrie.of(make_conversations(spark, rows)).report()
    ) == reference_report(group_turns_by_conversation(rows))


def test_empty_input_returns_no_nodes(spark):
    assert PrefixTrie.of(make_conversations(spark, [])).report().isEmpty()


def test_query_matches_reference_sql(spark, small):
    expected = run_corpus_sql(small, queries_sql.SHARED_PREFIXES)
    assert_same_rows(queries.shared_prefixes(spark, small).toArrow(), expected)
