"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ripplecast.llm import queries
from ripplecast.llm.randomness import ALPHABET, RandomnessModel, bootstrap_samples
from ripplecast.llm.secret_scan import RANDOM_KIND, find_secrets
from ripplecast.llm.tables import read_table
from ripplecast.operators.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    read_parquet_rows,
)
from tests.support import get_executed_plan

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
IDENTIFIERS = """getUserAccountBalance MAX_RETRY_ATTEMPTS internationalization src/main/resources/templates
    content-security-policy AbstractSingletonProxyFactory order_line_item_20240131 Donaudampfschifffahrt
    4111111111111111 ----------------------""".split()


def reference_spans(text):
    spans = [
        (kind, *match.span(), match[0])
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, tiny):
    return RandomnessModel.fit(bootstrap_samples(read_table(spark, tiny, "documents")))


def scan(documents, model):
    rows = documents.select("text", find_secrets("text", model)).collect()
    return [(text, list(map(tuple, spans))) for text, spans in rows]


def test_known_patterns_match_reference_with_code_point_offsets(spark, model):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", "A1B2C3", "x", "0123456789abcdef", "short", "long-enough"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        "token:secret: abcdefghij",
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
        "😀" + "a" * 32,
    ]
    texts.append(("f" * 32 + " ") * 3_000)
    results = scan(make_documents(spark, enumerate(texts)), model)
    assert {span[0] for _, spans in results for span in spans} >= set(SECRET_PATTERNS)
    for text, spans in results:
        assert [span for span in spans if span[0] != RANDOM_KIND] == reference_spans(
            text
        )
        assert all(text[start:end] == value for _, start, end, value in spans)


def test_markov_chains_flag_random_keys_but_not_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.hexdigits[:16],
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(20, 31)))
        for i in range(300)
    ]
    results = scan(
        make_documents(
            spark, enumerate(f"é {token}, and so on" for token in keys + IDENTIFIERS)
        ),
        model,
    )
    flagged = {
        value
        for _, spans in results
        for kind, _, _, value in spans
        if kind == RANDOM_KIND
    }
    assert len(flagged & set(keys)) >= 0.97 * len(keys) and not flagged & set(
        IDENTIFIERS
    )


def test_random_spans_match_reference_markov_chains(spark, tiny, model):
    counts = Counter()
    for sample, is_random in bootstrap_samples(
        read_table(spark, tiny, "documents")
    ).collect():
        counts.update(
            (is_random, *pair)
            for pair in pairwise(sample)
            if set(pair) <= set(ALPHABET)
        )

    def transition_probability(is_random, prev_char, next_char):
        total = sum(counts[is_random, prev_char, char] for char in ALPHABET)
        return 0.9 * (counts[is_random, prev_char, next_char] + 1 / len(ALPHABET)) / (
            total + 1
        ) + 0.1 / len(ALPHABET)

    def find_random_spans(text):
        for token in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
            if (
                sum(
                    math.log(
                        transition_probability(True, *pair)
                        / transition_probability(False, *pair)
                    )
                    for pair in pairwise(token[0])
                )
                >= 10
            ):
                yield RANDOM_KIND, *token.span(), token[0]

    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices([*ALPHABET, *["the", "tion"] * 4, " ", "é", "😀", "="], k=300)
        )
        for _ in range(20)
    ]
    results = scan(make_documents(spark, enumerate(texts)), model)
    expected = [list(find_random_spans(text)) for text, _ in results]
    assert (
        any(expected)
        and [[span for span in spans if span[0] == RANDOM_KIND] for _, spans in results]
        == expected
    )


def test_evidence_is_log_likelihood_ratio_fitted_on_labelled_samples(spark):
    samples = [
        ("ababab", True),
        ("aaaa bbbb", False),
        ("aa", None),
        (None, True),
        ("", False),
    ]
    fitted_model = RandomnessModel.fit(
        create_small_dataframe(spark, samples, "sample string, is_random boolean")
    )
    ratios = fitted_model.log_ratios
    assert ratios["ab"] > 0 > ratios["aa"] and ratios["zz"] == 0
    evidence = spark.range(1).select(fitted_model.evidence(F.lit("aabaz"))).first()[0]
    assert evidence == pytest.approx(
        ratios["aa"] + ratios["ab"] + ratios["ba"] + ratios["az"], abs=1e-3
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    documents = make_edge_case_documents(spark)
    empty_df = make_documents(spark, [])
    results = scan(documents, RandomnessModel.fit(bootstrap_samples(documents)))
    assert len(results) == len(EDGE_CASE_ROWS) and not any(
        spans for text, spans in results if text != "x" * 5_000
    )
    untrained_model = RandomnessModel.fit(bootstrap_samples(empty_df))
    assert (
        not any(untrained_model.log_ratios.values())
        and scan(empty_df, untrained_model) == []
    )


def test_query_matches_reference_without_python_udfs(spark, small):
    result = queries.secret_spans(spark, small)
    texts = dict(read_parquet_rows(small))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.n_random for row in rows)
    for row in rows:
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in reference_spans(texts[row.doc_id])
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s.startswith(kind) for s in base_spans) for kind in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith(RANDOM_KIND)
        ] == base_spans
        assert base_spans or not row.spans
