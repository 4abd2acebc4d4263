"""The seeded, shuffled holdout split of a short series.

The split depends only on the number of items ``n``, never on their values: the
test items are the first ``ceil(test_size * n)`` entries of the permutation of
``0..n-1`` drawn by NumPy's classic Mersenne-Twister generator.  Only ``n``
travels to the driver, so the split costs nothing at any data size.
"""

from __future__ import annotations

import math

import numpy as np


def holdout_count(n: int, test_size: float = 0.2) -> int:
    return int(math.ceil(test_size * n))


def holdout_positions(n: int, test_size: float = 0.2, seed: int = 42) -> list[int]:
    """1-based positions of the test items among ``n`` ordered items."""
    if n < 1:
        return []
    perm = np.random.RandomState(seed).permutation(n)
    return sorted(int(p) + 1 for p in perm[:holdout_count(n, test_size)])
