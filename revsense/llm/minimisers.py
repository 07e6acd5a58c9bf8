"""Positions in texts that are selected by their content.

The minimiser of a run of words is the leftmost of the shorter runs in it with the
least hash.  Wherever a passage occurs, the same places in it are selected.
"""

from __future__ import annotations

import numpy as np

from revsense.llm.words import STEP, TextSlice, inner_starts, mix


def minimisers(part: TextSlice, codes: np.ndarray, span: int, size: int) -> tuple[np.ndarray, ...]:
    """Paths of a slice: text, first word, number of edges and minimiser's first word of each.

    An edge is a run of ``span`` words; the leftmost least hash of ``size`` words in it
    is its minimiser.
    """
    starts, hashes = part.windows(codes, size)
    order = np.full(max(len(codes), 1), np.iinfo(np.uint64).max)
    order[starts] = (mix(hashes[starts] + STEP) & ~np.uint64(0xFFFFFFFF)) | starts.astype(np.uint64)
    width, have = span - size + 1, 1
    while have < width:  # minima over twice as many starts, until they cover an edge
        step = min(have, width - have)
        order = np.minimum(order[:max(len(order) - step, 0)], order[step:])
        have += step
    edges = inner_starts(part.first, span)
    at = (order[edges] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(part.first, edges, "right") - 1
    new = np.ones(len(edges), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], edges[first], np.diff(np.append(first, len(edges))), at[first], hashes
