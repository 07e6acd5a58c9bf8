"""Merging of neighbouring symbols by a byte-pair vocabulary, for many words at once.

All words lie in one flat array of symbols.  In each round every word merges the pair that its vocabulary
ranks first, leftmost first, until no word has a pair left.

In a long word, far more than one pair can merge in a round.  No token is longer than ``reach`` characters, so what
happens further away than that cannot touch a pair before its turn: every pair merges that ranks first among those
within reach.
"""

from __future__ import annotations

import numpy as np

from revsense.llm.words import SortedHashes, mix

NO_PAIR = np.iinfo(np.int32).max
LONG = 256   # symbols from which a word merges in many places at once


class PairMerges:
    """The pairs that merge: left and right symbol, the symbol they make, and its rank.

    ``pairs`` has a row (left, right, merged) for each; ``order`` lists merged symbols by rank.  Symbols from ``size``
    on merge with nothing.
    """

    def __init__(self, size: int, pairs: np.ndarray, order: np.ndarray, reach: int):
        self.size, self.reach, self.by_rank = size, reach, np.asarray(order, np.int64)
        rank = np.zeros(size, np.int64)
        rank[self.by_rank] = np.arange(len(order))
        left, right, merged = np.asarray(pairs, np.int64).reshape(-1, 3).T
        # A token may rank before one of its parts: then that part's merges
        # must be made one at a time, as the longer token may come first.
        self.eager = np.ones(size, bool)
        for part in (left, right):
            self.eager[part[rank[part] >= rank[merged]]] = False
        keys = mix((left * size + right).astype(np.uint64))
        at = np.argsort(keys)
        self.pairs = SortedHashes(keys[at])
        self.pair_ranks = np.append(rank[merged[at]], NO_PAIR).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at, found = self.pairs.find(mix((left * self.size + right).astype(np.uint64)))
        return np.where(found & (left < self.size) & (right < self.size), self.pair_ranks[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of the symbols, and the word of each.  ``word`` must ascend."""
        if not len(symbols):
            return symbols, word
        long = np.bincount(word)[word] > LONG
        done = [self._rounds(symbols[some], word[some], far) for far, some in ((False, ~long), (True, long)) if some.any()]
        symbols, word = (np.concatenate(x) for x in zip(*(part for parts in done for part in parts)))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _least_around(self, ranks: np.ndarray) -> np.ndarray:
        """The least rank within reach of each place."""
        edge = np.full(self.reach, NO_PAIR, np.int32)
        least, have, width = np.concatenate([edge, ranks, edge]), 1, 2 * self.reach + 1
        while have < width:
            step = min(have, width - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        return least

    def _rounds(self, symbols: np.ndarray, word: np.ndarray, far: bool) -> list[tuple[np.ndarray, np.ndarray]]:
        done = []
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        inner = word[1:] == word[:-1]
        ranks[:-1][inner] = self.ranks(symbols[:-1][inner], symbols[1:][inner])
        while len(symbols):
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(ranks, heads)
            lengths = np.diff(np.append(heads, len(word)))
            if (over := best == NO_PAIR).any():
                rest = np.repeat(~over, lengths)
                done.append((symbols[~rest], word[~rest]))
                symbols, word, ranks = symbols[rest], word[rest], ranks[rest]
                best, lengths = best[~over], lengths[~over]
                if not len(symbols):
                    break
            least = self._least_around(ranks) if far else np.repeat(best, lengths)
            hits = np.flatnonzero((ranks == least) & (ranks != NO_PAIR))
            own = word[hits]
            opens = np.concatenate([[True], own[1:] != own[:-1]])
            # In a chain of overlapping pairs every other one merges, from the left.
            chain = np.concatenate([[True], (np.diff(hits) > 1) | opens[1:]])
            place = np.arange(len(hits))
            first = np.maximum.accumulate(np.where(chain, place, 0))
            merged = self.by_rank[ranks[hits]]
            take = (place - first) % 2 == 0
            single = ~self.eager[merged]
            if far:
                # A chain whose start has to wait waits as a whole.
                take &= ranks[hits[first] - 1] != ranks[hits]
                if single.any():
                    before = np.searchsorted(hits, hits - self.reach)
                    waiting = np.array([(ranks[max(0, h - self.reach):h] == ranks[h]).any() for h in hits[single].tolist()])
                    take[single] &= (before[single] == place[single]) | ~waiting
            else:
                take = np.where(single, opens, take)
            hits, merged = hits[take], merged[take]
            symbols[hits] = merged
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            at = (np.cumsum(keep) - 1)[hits]
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            for left in (at - 1, at):  # only the pairs beside a merge have changed
                left = left[(left >= 0) & (left < len(symbols) - 1)]
                same = word[left] == word[left + 1]
                ranks[left] = np.where(same, self.ranks(symbols[left], symbols[left + 1]), NO_PAIR)
            ranks[-1] = NO_PAIR
        return done
