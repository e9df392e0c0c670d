"""Document-level statistics for separating prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ripplecast.llm.arrays import (
    Words,
    chunk_slices,
    flat_bytes,
    lengths_to_offsets,
    reduce_runs,
)
from ripplecast.llm.tables import text_or_empty

_PUNCTUATION = ".,;:'\"-()"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "mark_share": _PUNCTUATION.encode(),
    "symbol_share": bytes(
        set(string.punctuation.encode()) - set(_PUNCTUATION.encode())
    ),
    "space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
)
SHORT_WORD_BYTES = 3


def text_statistics(text: Column | str = "text") -> Column:
    """Return ``STATISTICS`` as a struct of doubles. Null text is treated as empty, and 0/0 ratios are 0."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_statistics(texts[rows]) for rows in chunk_slices(texts)]
        )

    return compute_batch_statistics(text_or_empty(text))


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    stats = (
        _byte_statistics(texts)
        | _word_statistics(words)
        | _line_statistics(texts, words.counts)
    )
    return pa.StructArray.from_arrays(
        [stats[name].astype(np.float64) for name in STATISTICS], STATISTICS
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _distinct_and_max_counts(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct code count and highest code frequency, given ``lengths`` codes per text."""
    base = int(codes.max(initial=0)) + 1
    keys, frequencies = np.unique(
        np.repeat(np.arange(len(lengths)) * base, lengths) + codes, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(lengths) + 1) * base)
    return np.diff(offsets), reduce_runs(np.maximum, frequencies, offsets)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flat_bytes(texts)
    histograms = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.diff(offsets)
    return {
        name: _safe_ratio(histograms[:, list(members)].sum(axis=1), sizes)
        for name, members in _BYTE_CLASSES.items()
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    counts = words.counts
    sizes = pc.binary_length(words.vocabulary).to_numpy()

    def mean_per_text(values_by_code: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            reduce_runs(np.add, values_by_code[words.codes], words.offsets), counts
        )

    # Build bigrams by pairing each word with the next. The last word of a text is paired with a sentinel code.
    next_codes = np.roll(words.codes, -1).astype(np.int64)
    next_codes[words.offsets[1:][counts > 0] - 1] = len(sizes)
    n_distinct, top_word_counts = _distinct_and_max_counts(words.codes, counts)
    return {
        "n_words": counts,
        "mean_word_bytes": mean_per_text(sizes),
        "short_word_share": mean_per_text(sizes <= SHORT_WORD_BYTES),
        "sentence_end_share": mean_per_text(
            pc.ends_with(words.vocabulary, ".").to_numpy(zero_copy_only=False)
        ),
        "distinct_word_share": _safe_ratio(n_distinct, counts),
        "top_word_share": _safe_ratio(top_word_counts, counts),
        "distinct_pair_share": _safe_ratio(
            _distinct_and_max_counts(next_codes * len(sizes) + words.codes, counts)[0],
            counts,
        ),
    }


def _line_statistics(texts: pa.Array, n_words: np.ndarray) -> dict[str, np.ndarray]:
    """Compute line statistics for each text, ignoring empty lines."""
    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    counts = reduce_runs(
        np.add, is_nonempty, lengths_to_offsets(pc.list_value_length(lines).to_numpy())
    )
    n_distinct, _ = _distinct_and_max_counts(
        lines.flatten().dictionary_encode().indices.to_numpy()[is_nonempty], counts
    )
    return {
        "words_per_line": _safe_ratio(n_words, counts),
        "distinct_line_share": _safe_ratio(n_distinct, counts),
    }
