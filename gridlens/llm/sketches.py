"""Small sketches of sets that rule out most pairs of unlike sets and never a pair of like ones.

A sketch holds one bit for every slot that the members of a set are hashed to:
whether their number is odd. Members that two sets share cancel out, so two
sketches differ in at most as many bits as the sets differ in members. A sketch
has at least as many bits as its set has members; folding its halves onto each
other gives the sketch of half the width.
"""

from __future__ import annotations

import numpy as np

_WORD = 64


def parity_sketch(names: np.ndarray) -> bytes:
    """The sketch of a set of 64-bit names; its width is a power of two of 64-bit words."""
    width = _WORD << max(0, (len(names) - 1) // _WORD).bit_length()
    slots = (names & np.uint64(width - 1)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=width) & 1).astype(np.uint8), bitorder="little").tobytes()


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each ``a`` and ``b``; a group is labelled by its smallest place."""
    while len(a):
        x, y = label[a], label[b]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def possible_links(key: np.ndarray, ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Links (two rows of ids) that connect all sets with equal ``key`` whose Jaccard index may reach ``percent``."""
    known, place = np.unique(ids, return_inverse=True)
    label = np.arange(len(known))
    widths = np.array([len(s) // 8 for s in sketches], np.int64)
    for width in np.unique(widths):
        # Sets that may link differ little in size, so the larger one's sketch is as wide or twice as wide.
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        rows = rows[np.lexsort((sizes[rows], key[rows]))]
        bits = np.zeros((len(rows), width), np.uint64)
        for n in (width, 2 * width):
            own = np.flatnonzero(widths[rows] == n)
            if len(own):
                bits[own] = np.bitwise_xor.reduce(np.frombuffer(b"".join([sketches[k] for k in rows[own]]), np.uint64).reshape(len(own), -1, width), axis=1)
        k, size, at = key[rows], sizes[rows], place[rows]
        left, step = np.flatnonzero(widths[rows] == width), 0
        while len(left):
            step += 1
            left = left[left + step < len(rows)]
            left = left[(k[left] == k[left + step]) & (100 * size[left] >= percent * size[left + step])]
            new = left[label[at[left]] != label[at[left + step]]]
            differ = np.bitwise_count(bits[new] ^ bits[new + step]).sum(axis=1, dtype=np.int64)
            near = new[(100 + percent) * differ <= (100 - percent) * (size[new] + size[new + step])]
            label = merge_labels(label, at[near], at[near + step])
    joined = np.flatnonzero(label != np.arange(len(label)))
    return np.stack([known[joined], known[label[joined]]])
