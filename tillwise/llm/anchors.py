"""Finding stretches that may occur twice, without comparing every stretch with every other.

To learn which windows of a fixed width occur more than once in a corpus, one
could count the hash of each.  That is one row per byte or word.  Instead, every
window names an anchor: of the shorter grams in it, the one with the smallest hash.
Equal windows name equal anchors at the same place, and neighbouring windows mostly
share theirs, so one row per anchor is enough to find all that can be equal.

The windows that share an anchor form a span.  If a whole span occurs twice, all
its windows do.  Only spans that differ, but have an anchor in common, have to be
looked at window by window.
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.hashing import RollingHash, mix

_PLACE_BITS = np.uint64(28)


def spans(values: RollingHash, inside: np.ndarray, width: int, gram: int, at_once: int = 1 << 27) -> tuple[np.ndarray, ...]:
    """The spans of an array: hash of the anchor, hash of the whole span, first window, number of windows, and place of the anchor.

    ``inside`` tells for each window of ``width`` whether it lies within one text.  Longer arrays
    are taken ``at_once`` windows at a time.  A span cut there differs from its uncut copies, which
    only means that its windows are looked at one by one.
    """
    grams, found = values.windows(gram), []
    for start in range(0, len(inside), at_once):
        starts = start + np.flatnonzero(inside[start:start + at_once])
        if len(starts):
            found.append(_spans(values, grams[start:start + at_once + width - gram], start, starts, width, width - gram + 1))
    if not found:
        return tuple(np.zeros(0, dtype=kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    return tuple(np.concatenate(part) for part in zip(*found))


def _spans(values: RollingHash, grams: np.ndarray, before: int, starts: np.ndarray, width: int, wanted: int) -> tuple[np.ndarray, ...]:
    """The spans of the windows at ``starts``; ``grams`` begin at place ``before``, and each window has ``wanted`` of them."""
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < wanted:  # the least of the next ``reach`` grams, ever further
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = before + (least[starts - before] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)))
    first, anchor = starts[new], anchor[new]
    count = np.diff(np.append(new, len(starts)))
    whole = values.stretches(first, first + count - 1 + width)
    return grams[anchor - before], mix(whole + (anchor - first).astype(np.uint64)), first, count, anchor
