"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripplecast.llm.arrays import split_batches, lengths_to_offsets, ranges
from ripplecast.llm.tables import text_or_empty

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")
# The split regex shared by all byte-level pre-tokenizers, and the bytes they map to the same code point.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def tokenize_documents(
    documents: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents into ``PIECE_SCHEMA`` rows, with ``ids`` encoded as little-endian uint32.

    ``end_id`` is appended to each document's token ids. Documents longer than ``max_length`` are split into
    full-length pieces, with the remainder in the first piece. Null or empty text yields only ``end_id``. Each row is
    treated as a document, even if its id is null or duplicated, and other columns are ignored. ``tokenizer_path``
    points to a ``tokenizers`` JSON file, which only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, extract_merge_ranks(tokenizer_json))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(*tokenizer_bc.value)
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        for chunk in split_batches(batches):
            token_ids = [
                np.concatenate([encoder.encode(text), end_token])
                for text in chunk["text"].to_pylist()
            ]
            yield _split_into_pieces(chunk["doc_id"], token_ids, max_length)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_partition, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: list[np.ndarray], max_length: int
) -> pa.RecordBatch:
    doc_lengths = np.array([len(document) for document in token_ids])
    n_pieces = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(end - max_length, 0)
    pieces = np.split(
        np.concatenate(token_ids, dtype=TOKEN_ID_DTYPE),
        lengths_to_offsets(end - start)[1:-1],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": [piece.tobytes() for piece in pieces],
        }
    )


def extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE tokenizer with ids in merge order; otherwise return None."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or config["normalizer"]
        or any(options)
    ):
        return None
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return None

    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if (
        not char_to_byte.keys() <= vocab.keys()
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


class TokenEncoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without adding special tokens.

    Given ``ranks`` from ``extract_merge_ranks``, it uses ``tiktoken`` to apply the same merges several times faster.
    It falls back to ``tokenizers`` for text that contains an added token or a run too long for tiktoken's regex engine.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None) -> None:
        self._definition = tokenizer_json
        self._ranks = ranks

    def encode(self, text: str) -> np.ndarray:
        if self._ranks and not any(token in text for token in self._added_tokens):
            try:
                return self._fast.encode_to_numpy(text)
            except ValueError:
                pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        ]

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
