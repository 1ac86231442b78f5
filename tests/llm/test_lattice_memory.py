"""Adding up segmentations takes a bounded amount of memory, however many words come at once."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from cohortscope.llm.lattice import Lattice


def test_lattice_works_through_many_words_in_small_tables():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcd", k=9)).encode() for _ in range(60_000)]
    pieces = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"abcd", b"abcda", b"abcdab", b"abcdabc", b"abcdabcd"]
    lattice = Lattice(pieces, np.log(np.full(len(pieces), 1 / len(pieces))))
    tracemalloc.start()
    try:
        lattice.run(words, count=True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60_000_000
