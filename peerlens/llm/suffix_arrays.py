"""Build suffix arrays for individual byte shards and merge sorted suffixes across shards."""

from collections.abc import Iterable, Iterator

import numpy as np

_INDEX_BITS = 21
MAX_BYTES = 2**_INDEX_BITS - 1
_INITIAL_DEPTH = 5
_LANE_LENGTH = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, for up to ``MAX_BYTES`` bytes of data.

    Uses prefix doubling (Larsson and Sadakane, 2007): suffixes that tie on their first ``depth``
    bytes are ordered by the rank of the suffix ``depth`` bytes later, which doubles the depth.
    Suffixes with a unique rank are final and are skipped in later passes. Two ranks and a start
    offset are packed into one 64-bit sort key.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int32)
    rank_by_suffix = np.zeros(size + 1, np.uint32)
    slots = np.arange(size, dtype=np.uint32)
    suffixes = np.arange(size)
    # Include the length to distinguish a short suffix from one that continues with zero bytes.
    keys = uint64_windows(data)[:size].byteswap() >> 8 * (8 - _INITIAL_DEPTH) << 3
    keys |= np.minimum(size - slots, _INITIAL_DEPTH)
    depth = _INITIAL_DEPTH
    while len(slots):
        keys <<= _INDEX_BITS
        keys |= suffixes.view(np.uint64)
        keys.sort()
        suffixes = (keys & MAX_BYTES).view(np.int64)
        keys >>= _INDEX_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks = np.maximum.accumulate((slots + 1) * is_group_start[:-1])
        suffix_array[slots], rank_by_suffix[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            ranks[tied].astype(np.uint64) << _INDEX_BITS
            | rank_by_suffix[suffixes + depth]
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with its predecessor, up to ``limit`` bytes.

    Uses Kasai et al. (2001): in text order, a suffix's LCP is at least the previous LCP minus one,
    so comparison resumes from there. The scan is vectorized across short chunks of the text.
    """
    size, words = len(data), uint64_windows(data)
    predecessors = np.full(size, size, np.int32)
    lcp = np.empty(size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    n_matched = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        n_matched = (n_matched[: len(starts)] - 1).clip(0, max_lcp)
        active = np.flatnonzero(n_matched < max_lcp)
        while len(active):
            lengths = n_matched[active]
            diff_bits = (
                words[starts[active] + lengths] ^ words[prev_starts[active] + lengths]
            )
            lengths += np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
            n_matched[active] = lengths
            active = active[(diff_bits == 0) & (lengths < max_lcp[active])]
        lcp[step::_LANE_LENGTH] = n_matched = np.minimum(n_matched, max_lcp)
    return lcp[suffix_array]


def merge_runs(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge runs, each strictly ascending by ``key``, and yield the records with duplicate keys.

    The smaller run is inserted into the larger by binary search. Runs of similar length are
    merged first.
    """
    stack: list[np.ndarray] = []

    def merge_last_two() -> np.ndarray:
        small, large = sorted([stack.pop(), stack.pop()], key=len)
        positions = np.searchsorted(large["key"], small["key"])
        is_duplicate = large["key"][positions.clip(max=len(large) - 1)] == small["key"]
        stack.append(np.insert(large, positions[~is_duplicate], small[~is_duplicate]))
        return np.concatenate([large[positions[is_duplicate]], small[is_duplicate]])

    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
            yield merge_last_two()
    while len(stack) > 1:
        yield merge_last_two()


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
