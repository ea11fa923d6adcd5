"""What a task holds in memory while it deals out shingles."""

import tracemalloc

import numpy as np

from gridlens.llm.jaccard_join import dealt_shingles


def test_dealing_out_shingles_takes_a_few_times_their_size():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 1 << 62, 1000).astype(np.uint64)) for _ in range(1000)]
    size = sum(s.nbytes for s in sets)
    tracemalloc.start()
    dealt_shingles(sets, 16)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 7.5 * size


def test_dealt_shingles_tell_single_holders_from_shared_ones():
    sets = [np.array(s, np.uint64) << np.uint64(32) for s in ([1, 2, 3], [3, 4], [5])]
    used, ends, names, steps, shared = dealt_shingles(sets, 1)
    assert (used.tolist(), ends.tolist(), shared.tolist()) == ([0], [0, 5], [1, 1, 0])
    assert dict(zip(names.tolist(), np.cumsum(steps).tolist())) == {3: 0, 1: 1, 2: 1, 4: 2, 5: 3}
