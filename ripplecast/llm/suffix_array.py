"""Build one shard's suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, DCC 2009) and its permuted longest
common prefix array (PLCP; Kärkkäinen, Manzini and Puglisi, CPM 2009).

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An S-type suffix preceded by an L-type
one is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two passes induce the order of all the others.
"""

import numpy as np

from ripplecast.llm.arrays import lengths_to_offsets, ranges, reduce_runs, run_starts

_PENDING = -1
_MIN_WAVE = 24
_MAX_WAVE = 2**15
_SINGLE_STEPS = 64
_WORDS_PER_STEP = 2**20


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length in bytes of its suffix and the preceding suffix in ``order``.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous position, so only the
    remaining (irreducible) positions are compared.
    """
    predecessors = np.empty_like(order)
    predecessors[order[:1]], predecessors[order[1:]] = len(data), order[:-1]
    preceding_bytes = np.concatenate(
        [[-1], data[:-1], [-2]], dtype=np.int16, casting="unsafe"
    )
    irreducible = np.flatnonzero(
        preceding_bytes[: len(data)] != preceding_bytes[predecessors]
    )
    match_ends = np.zeros_like(order)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data), dtype=order.dtype)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``text``, which must end with a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    lms_ranks = _rank_lms_substrings(
        text, is_lms, _induced_sort(text, counts, is_s_type, lms_positions)
    )
    return _induced_sort(
        text, counts, is_s_type, lms_positions[_sort_suffixes(lms_ranks)]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The type of a run of equal symbols is determined by the next symbol."""
    starts = run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, is_lms: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense ranks, in text order, of the substrings between consecutive LMS positions."""
    starts = order[is_lms[order]]
    lms_indices = np.cumsum(is_lms, dtype=np.int32)[starts] - 1
    lengths = (np.diff(np.flatnonzero(is_lms), append=len(text) - 1) + 1)[lms_indices]
    is_new_rank = np.concatenate([[False], lengths[1:] != lengths[:-1]])
    possible_ties = np.flatnonzero(~is_new_rank)[1:]
    for batch_start in range(0, len(possible_ties), _MAX_WAVE):
        batch = possible_ties[batch_start : batch_start + _MAX_WAVE]
        sizes = lengths[batch]
        differs = (
            text[ranges(starts[batch], sizes)] != text[ranges(starts[batch - 1], sizes)]
        )
        is_new_rank[batch] = reduce_runs(
            np.logical_or, differs, lengths_to_offsets(sizes), bool
        )
    ranks = np.empty_like(lms_indices)
    ranks[lms_indices] = np.cumsum(is_new_rank)
    return ranks


def _induced_sort(
    text: np.ndarray,
    counts: np.ndarray,
    is_s_type: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from ``lms_positions``. L-type suffixes come first in each symbol's bucket."""
    bucket_ends = np.cumsum(counts)
    s_counts = np.bincount(text[is_s_type], minlength=len(counts))
    is_s_slot = np.repeat(
        np.tile([False, True], len(counts)),
        np.column_stack([counts - s_counts, s_counts]).ravel(),
    )

    # Position 0 has no predecessor, so it is a safe placeholder for slots that the first pass leaves empty.
    order = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    _append_to_buckets(
        order[::-1],
        len(text) - bucket_ends,
        text[lms_positions[::-1]],
        lms_positions[::-1],
    )
    _induce_pass(order, bucket_ends - counts, np.roll(text * ~is_s_type, 1))
    np.copyto(order[1:], _PENDING, where=is_s_slot[1:])
    _induce_pass(order[::-1], len(text) - bucket_ends, np.roll(text * is_s_type, 1))
    return order


def _induce_pass(
    order: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Scan ``order`` once, appending the position before each suffix to its bucket unless its symbol is 0.

    All entries before the next pending slot are final, so they can be processed as one batch.
    """
    cursor, batch_size = 0, _MIN_WAVE
    while cursor < len(order):
        batch = order[cursor : cursor + min(3 * batch_size, _MAX_WAVE)]
        batch_size = int((batch == _PENDING).argmax()) or len(batch)
        if batch_size >= _MIN_WAVE:
            symbols = preceding_symbols.take(batch[:batch_size])
            induced = symbols.nonzero()[0]
            _append_to_buckets(
                order, heads, symbols.take(induced), batch.take(induced) - 1
            )
        else:
            batch_size = _SINGLE_STEPS
            for position in order[cursor : cursor + batch_size]:
                if symbol := preceding_symbols.item(position):
                    order[heads.item(symbol)] = position - 1
                    heads[symbol] += 1
        cursor += batch_size


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, symbols: np.ndarray, positions: np.ndarray
) -> None:
    """Append ``positions`` to the buckets of their ``symbols``, preserving input order."""
    indices = np.arange(len(symbols))
    keys = symbols.astype(np.int64) << 32 | indices
    keys.sort()
    buckets = keys >> 32
    group_starts = indices.copy()
    group_starts[1:] *= buckets[1:] != buckets[:-1]
    order[heads.take(buckets) + indices - np.maximum.accumulate(group_starts)] = (
        positions.take(keys & 0xFFFFFFFF)
    )
    np.add.at(heads, buckets, 1)


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes first and then increasing the stride."""
    words = np.ndarray(
        len(data) + 1, np.uint64, np.append(data, np.zeros(8, np.uint8)), strides=1
    ).copy()
    limits = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active, n_words = np.arange(len(left_starts)), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(n_words)
        left, right = (
            words.take(starts[active, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        has_mismatch = (left != right).any(axis=1)
        first_mismatch = (left.view(np.uint8) != right.view(np.uint8)).argmax(axis=1)
        lengths[active] += np.where(has_mismatch, first_mismatch, 8 * n_words)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
        n_words = min(2 * n_words, _WORDS_PER_STEP // max(len(active), 1) + 1)
    return np.minimum(lengths, limits)
