"""Tests for tokenization, chunking and sum-of-squares bin packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ripplecast.llm import queries
from ripplecast.llm.packing import assemble_sequences, pack, pack_sum_of_squares
from ripplecast.llm.tokenizing import (
    TokenEncoder,
    extract_merge_ranks,
    tokenize_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    make_edge_case_documents,
    read_parquet_rows,
)


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    assert len(extract_merge_ranks(tokenizer_json)) == 50_256
    return TokenEncoder(tokenizer_json, extract_merge_ranks(tokenizer_json))


def reference_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def check_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None)
@given(st.text(st.characters(max_codepoint=0x7FF)) | st.text("a1 '\n\t\xa0 s日😀"))
@example("one  <|endoftext|> two")
def test_fast_encoder_matches_tokenizers_library(encoder, tokenizer, text):
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_falls_back_for_unsupported_tokenizers_and_long_runs(encoder):
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Some Words", add_special_tokens=False)
        .ids
    )
    assert (
        extract_merge_ranks(tokenizer_json) is None
        and TokenEncoder(tokenizer_json, None).encode("Some Words").tolist() == expected
    )
    assert len(encoder.encode(" " * 1_100_000 + "a")) == 1_100_000


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def score_placement(gaps, sequence, length):
        new_gaps = [gap - length * (i == sequence) for i, gap in enumerate([*gaps, 12])]
        return (
            sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 12),
            new_gaps[sequence],
        )

    gaps = []
    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, int), 12), strict=True
    ):
        candidate_scores = [
            score_placement(gaps, i, length)
            for i, gap in enumerate([*gaps, 12])
            if gap >= length
        ]
        assert score_placement(gaps, sequence, length) == min(candidate_scores)
        gaps += [12] * int(sequence == len(gaps))
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_sum_of_squares(np.array([3, 9]), 8)


def test_assembled_sequences_preserve_tokens_of_edge_case_rows(spark, tokenizer):
    packed_df = pack(
        tokenize_documents(
            make_edge_case_documents(spark), get_tokenizer_path(), 64, end_id=0
        ),
        64,
        pieces_per_group=500,
    )
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        reference_pieces(tokenizer, EDGE_CASE_ROWS, 64)
    )
    expected = {
        key: b"".join(row.ids for row in rows)
        for key, rows in check_contiguous_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_pack_distributes_duplicate_rows_across_groups_and_preserves_columns(spark):
    conflicting_exprs = [
        "'mine' AS row",
        "2 AS number",
        "3 AS group",
        "4 AS count",
        "5 AS offset",
    ]
    duplicates_df = spark.range(2_000).selectExpr(
        "1L AS doc_id", "0 AS piece", "5L AS length", *conflicting_exprs
    )
    packed_rows = pack(duplicates_df, 10, pieces_per_group=200).collect()
    assert {row[3:7] for row in packed_rows} == {("mine", 2, 3, 4)} and len(
        check_contiguous_sequences(packed_rows, 10)
    ) <= 1_005
    assert max(Counter(row.sequence_id % 10 for row in packed_rows).values()) < 300


def test_empty_input_returns_no_pieces(spark):
    assert queries.sequence_layout(make_documents(spark, [])).isEmpty()


def test_query_preserves_all_tokens_with_low_padding_overhead(spark, small, tokenizer):
    packed_rows = queries.packed_pieces(spark, small).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(tokenizer, read_parquet_rows(small), 2_048)
    ]
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    assert (
        len(check_contiguous_sequences(packed_rows, 2_048))
        <= 1.01 * sum(row.length for row in packed_rows) / 2_048
    )
