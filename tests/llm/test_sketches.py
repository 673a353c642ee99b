"""Sketches rule out pairs of sets, but never a similar pair."""

import random

import numpy as np

from tributary.llm.ngram_join import parity_sketch, plausible


def test_no_similar_pair_is_ruled_out(spark):
    rng = random.Random(4)
    sets = []
    for size in [1, 2, 5, 60, 64, 65, 70, 128, 129, 500, 513, 1000, 1030]:
        base = [rng.getrandbits(64) for _ in range(size)]
        for changed in (0, 0.05, 0.1, 0.12, 0.3, 0.9):
            cut = int(size * changed)
            sets.append(set(base[cut:]) | {rng.getrandbits(64) for _ in range(rng.choice([0, cut]))})
    sets = [s for s in sets if s]
    rows = [(i, len(s), parity_sketch(np.array(sorted(s), dtype=np.uint64)).tolist()) for i, s in enumerate(sets)]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)]
    similar = {(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    kept = plausible(spark.createDataFrame(pairs, "a BIGINT, b BIGINT"), spark.createDataFrame(rows, "node BIGINT, size BIGINT, sketch ARRAY<BIGINT>"), 80)
    kept = set(map(tuple, kept.collect()))
    assert similar and similar <= kept
    assert len(kept) < len(similar) + len(pairs) / 20
