"""Keys that two similar sets are certain to share.

Put all members of all sets in one common order. If two sets have a Jaccard
similarity of at least ``percent``, so few of their members differ that the first
few members of both, in that order, have one in common. With rare members first,
unrelated sets hardly ever do.

How rare a member is shows only when all sets have met, so each set hands in more
than it needs: all its members below a bound on their hash. They come first in the
order, the rare before the frequent, and the rest follow by hash. A set then takes
back as many of its most frequent members as it had to spare. Short sets have too
few members below the bound for that and hand in all they have, under keys that
they share with short sets only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martlet.llm.shingles import mix

#: Members handed in beyond those needed, in percent of a long set.
SPARE_PERCENT = 10
#: Largest short set. A little larger ones count as both, to meet sets of either kind.
SHORT = 128

_SHORT_KEY = np.uint64(0xA0761D6478BD642F)


class Keys(NamedTuple):
    """Keys of one set, of which it may take back the ``spare`` most frequent."""

    keys: np.ndarray
    spare: int
    short: bool


def needed_keys(size: int, percent: int) -> int:
    """How many first members two similar sets need, to be sure of a common one."""
    return size - -(-percent * size // 100) + 1


def overlap_keys(members: np.ndarray, percent: int) -> list[Keys]:
    """Keys of one set, given as a sorted array of distinct hashes."""
    size = len(members)
    if size == 0:
        return []
    found, needed = [], needed_keys(size, percent)
    if percent * size <= 100 * SHORT:
        found.append(Keys(mix(members ^ _SHORT_KEY), size - needed, True))
    if size > SHORT:
        bound = min(100, 100 - percent + SPARE_PERCENT) * ((1 << 64) // 100)
        first = int(np.searchsorted(members, np.uint64(bound)))
        found.append(Keys(members[: max(first, needed)], max(0, first - needed), False))
    return found
