"""Tests for key counting with single-stage and multi-stage shuffles."""

import random
from collections import Counter

import numpy as np
import pytest

from ripplecast.llm.counting import count_keys
from tests.llm.corpus import make_documents
from tests.support import get_executed_plan


@pytest.mark.parametrize(("fan_out", "n_hops"), [(20, 1), (5, 2), (3, 3)])
def test_counts_are_exact_for_any_number_of_shuffle_stages(spark, fan_out, n_hops):
    def parse_keys(chunks):
        return (
            np.array(text.split(), np.int64)
            for chunk in chunks
            for text in chunk.to_pylist()
        )

    rng = random.Random(1)
    keys = [
        -(2**63),
        2**63 - 1,
        *[0] * 200,
        *(rng.getrandbits(64) - 2**63 for _ in range(400)),
    ]
    lines = [[], keys[:2], keys[:2], *(rng.choices(keys, k=30) for _ in range(40))]
    documents_df = make_documents(
        spark, [(i, " ".join(map(str, line))) for i, line in enumerate(lines)]
    ).repartition(7)
    counts_df = count_keys(
        documents_df, parse_keys, n_shards=20, min_count=2, fan_out=fan_out
    )
    assert get_executed_plan(counts_df).count("FlatMapGroupsInArrow") == n_hops
    expected = Counter(key for line in lines for key in line)
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        item for item in expected.items() if item[1] >= 2
    )
