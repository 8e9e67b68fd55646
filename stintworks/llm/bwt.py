"""Find duplicate windows in a few thousand short strings using the Burrows-Wheeler transform.

Runs once per shard in `passages`. The longest common prefix (LCP) array is computed breadth first,
as in Beller, Gog, Ohlebusch and Schnattinger (2013), but only up to the window length.
"""

import numpy as np

from stintworks.llm.arrays import changes, lengths_to_offsets, concat_ranges

# A sort key packs seven 9-bit symbols. Symbol 0 is the string terminator; byte b maps to b + 1.
_KEY_SYMBOLS, _SYMBOL_BITS = 7, 9


def label_windows(data: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Label each `width`-byte window, in order, so that labels match exactly when windows do.

    `data` holds the concatenated strings, each at least `width` bytes long.
    """
    symbols = np.insert(data.astype(np.uint16) + 1, np.cumsum(lengths), 0)
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols[suffix_array - 1], width)
    labels = np.empty(len(symbols), np.int64)
    labels[suffix_array] = np.cumsum(lcp < width)
    return labels[
        concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths - width + 1)
    ]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of zero-terminated strings by prefix doubling; ties keep input order."""
    size = len(symbols)
    terminators = np.flatnonzero(symbols == 0)
    suffix_ends = np.repeat(terminators, np.diff(terminators, prepend=-1))
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)

    padded = np.append(symbols, np.zeros(_KEY_SYMBOLS, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(_KEY_SYMBOLS):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    bits_past_end = (
        np.maximum(_KEY_SYMBOLS - (suffix_ends - suffix_array), 0) * _SYMBOL_BITS
    )
    keys = keys >> bits_past_end << bits_past_end
    keys[terminators] = np.arange(len(terminators))

    rows, depth = np.arange(size), _KEY_SYMBOLS
    while len(rows):
        key_order = np.argsort(keys)
        suffixes = suffix_array[rows][key_order]
        is_group_start = changes(keys[key_order])
        suffix_array[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            rank[suffixes] * size
            + rank[np.minimum(suffixes + depth, suffix_ends[suffixes])]
        )
        depth *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Iteration n processes intervals of suffixes that share an n-symbol prefix. Extending that prefix
    backwards by one symbol gives a new interval; if the LCP at its right boundary is unset, it is
    set to n. Only intervals that set a new boundary continue to the next iteration.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    # Find the previous and next row with the same symbol, treating each terminator as distinct.
    repeats = np.flatnonzero(~changes(bwt[symbol_order]) & (bwt[symbol_order] != 0))
    prev_row = np.full(size, -1, np.int32)
    next_row = np.full(size, size, np.int32)
    prev_row[symbol_order[repeats]] = symbol_order[repeats - 1]
    next_row[symbol_order[repeats - 1]] = symbol_order[repeats]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_row[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_row[rows] >= np.repeat(stops, widths))
        # The new intervals are disjoint, so their sorted starts and sorted stops pair up.
        starts = np.sort(lf_mapping[first_rows])
        stops = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp[stops] == max_lcp)
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = length
    return lcp[:size]
