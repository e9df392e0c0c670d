"""Bounded training samples."""

import pytest

from ripplecast.functions.draws import random_bigint
from ripplecast.llm.tables import sample_training_documents
from tests.llm.corpus import to_multiset


@pytest.mark.parametrize(
    ("n_rows", "size"), [(20_000, 700), (30, 1), (30, 0), (30, 700), (0, 700)]
)
def test_training_sample_selects_ids_with_smallest_random_keys(spark, n_rows, size):
    documents = spark.range(n_rows, numPartitions=5).toDF("doc_id")
    expected = documents.orderBy(random_bigint("training sample", 7, "doc_id")).limit(
        size
    )
    assert to_multiset(sample_training_documents(documents, size, 7)) == to_multiset(
        expected
    )
