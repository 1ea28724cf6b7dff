"""Suffix arrays of one block of text in numpy, and what they say about repeats."""

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    two = padded[:-1] << np.uint64(8) | padded[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return (four[:-4] << np.uint64(32) | four[4:])[:len(text)]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The positions of ``text`` in the order of the suffixes that begin there.

    Suffixes are sorted by their first seven bytes, then groups that are still
    equal are refined by the rank of what follows, twice as far each time.
    """
    n = len(text)
    # The last byte of a key counts the real ones, so that a suffix comes before longer ones it begins.
    keys = eight_bytes(text) & ~np.uint64(255) | np.minimum(n - np.arange(n), 7).astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.concatenate([[True], keys[1:] != keys[:-1]])
    ranks = np.zeros(n + 1, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(begins, np.arange(n), 0)) + 1
    reach = 7
    while True:
        open_ = np.flatnonzero(~(begins & np.append(begins[1:], True)))
        if not len(open_):
            return order
        found = order[open_]
        keys = ranks[found] << 32 | ranks[np.minimum(found + reach, n)]
        by = np.argsort(keys, kind="stable")
        order[open_], keys = found[by], keys[by]
        begins[open_] = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[order[open_]] = np.maximum.accumulate(np.where(begins[open_], open_, 0)) + 1
        reach *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, stretch: int = 64) -> np.ndarray:
    """How many bytes each suffix in order shares with the one before it, up to ``most``.

    A suffix shares at least one byte less than the suffix a position earlier
    did. That bound carries over along stretches of the text, all of which are
    walked side by side.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    limit = np.where(before < 0, 0, np.minimum(most, n - np.maximum(before, np.arange(n))))
    words = eight_bytes(text)
    shared = np.zeros(n, np.int64)
    starts = np.arange(0, n, stretch)
    known = np.zeros(len(starts), np.int64)
    for step in range(min(stretch, n)):
        at = starts + step
        at = at[at < n]
        known = np.minimum(np.maximum(known[:len(at)] - 1, 0), limit[at])
        going = np.flatnonzero(known < limit[at])
        while len(going):
            differ = words[at[going] + known[going]] ^ words[before[at[going]] + known[going]]
            equal = np.full(len(going), 8)
            for k in range(8):
                equal -= differ >= np.uint64(1 << 8 * k)
            known[going] = np.minimum(known[going] + equal, limit[at[going]])
            going = going[(equal == 8) & (known[going] < limit[at[going]])]
        shared[at] = known
    return shared[order]
