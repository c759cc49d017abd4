"""Byte-pair merges of many words at once, in flat NumPy arrays.

All symbols of all words lie in one array. In each round every word merges its
pair of least rank wherever that pair occurs, from the left; then the arrays
are compacted, and words without a known pair leave them. The outcome is that
of merging one pair at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEVER = np.int64(1 << 40)  # rank of a pair that has no merge


def _slot(pairs: np.ndarray, size: int) -> np.ndarray:
    return (pairs * 0x9E3779B97F4A7C1 >> 20) & (size - 1)


@dataclass(frozen=True)
class MergeTable:
    """Merges by rank: symbol ``r`` is what the merge of rank ``r`` makes.

    Symbols that no merge makes have numbers from the number of merges on.
    Several pairs may make the same symbol. A pair is the number left *
    ``symbols`` + right; ``levels`` are hash tables of pairs and ranks, each for
    the pairs that found their place in the earlier ones taken.
    """

    symbols: int
    levels: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def of(cls, symbols: int, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> MergeTable:
        pairs, ranks = left.astype(np.int64) * symbols + right, ranks.astype(np.int64)
        levels = []
        while len(pairs):
            size = 1 << int(8 * len(pairs)).bit_length()
            places, chosen = np.unique(_slot(pairs, size), return_index=True)
            table, made = np.full(size, -1), np.full(size, NEVER)
            table[places], made[places] = pairs[chosen], ranks[chosen]
            levels.append((table, made))
            pairs, ranks = np.delete(pairs, chosen), np.delete(ranks, chosen)
        return cls(symbols, tuple(levels))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted, out = left * self.symbols + right, np.full(len(left), NEVER)
        for table, made in self.levels:
            slot = _slot(wanted, len(table))
            found = np.flatnonzero(table[slot] == wanted)
            out[found] = made[slot[found]]
        return out

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merge words that begin at ``starts`` (ascending, the first is 0).

        Returns an array as long as ``symbols``: the merged symbol at the place
        where it begins, -1 at places that an earlier symbol covers."""
        out = np.full(len(symbols), -1, np.int64)
        if not len(symbols) or not self.levels:
            out[:] = symbols
            return out
        sym, place, first = symbols.astype(np.int64), np.arange(len(symbols)), np.asarray(starts)
        rank = np.full(len(sym), NEVER)
        rank[:-1] = self.rank(sym[:-1], sym[1:])
        rank[first[1:] - 1] = NEVER  # the last symbol of a word has no partner
        while len(sym):
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(sym)))
            going = best < NEVER
            if not going.all():
                stay = np.repeat(going, size)
                out[place[~stay]] = sym[~stay]
                sym, place, rank = sym[stay], place[stay], rank[stay]
                best, size = best[going], size[going]
                if not len(sym):
                    break
                first = np.cumsum(size) - size
            at = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping pairs every second one merges, counted from the left.
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            word = np.repeat(np.arange(len(size)), size)[at]
            if len(at) > len(first):
                ready = self._undisturbed(sym, first + size, at, word, best[word])
                at, word = at[ready], word[ready]
            sym[at] = best[word]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            size = size - np.bincount(word, minlength=len(size))
            at = at - np.arange(len(at))
            sym, place, rank = sym[keep], place[keep], rank[keep]
            first = np.cumsum(size) - size
            begin, last = first[word], first[word] + size[word] - 1
            rank[at[at == last]] = NEVER
            changed = np.concatenate((at[at < last], at[at > begin] - 1))
            rank[changed] = self.rank(sym[changed], sym[changed + 1])
        return out

    def _undisturbed(self, sym: np.ndarray, ends: np.ndarray, at: np.ndarray, word: np.ndarray,
                     made: np.ndarray) -> np.ndarray:
        """Merges of this round that no better merge comes before.

        A merge can make a pair of lesser rank with a neighbour. That pair is
        next in turn, so the word's merges further right wait."""
        same = np.append(False, (word[1:] == word[:-1]) & (at[1:] == at[:-1] + 2))
        before = np.where(same, made, sym[np.maximum(at - 1, 0)])
        starts = np.append(0, ends[:-1])
        left = np.where(at > starts[word], self.rank(before, made), NEVER)
        right = np.where(at + 2 < ends[word], self.rank(made, sym[np.minimum(at + 2, len(sym) - 1)]), NEVER)
        better = np.cumsum(np.minimum(left, right) < made)
        earlier = np.append(0, better[:-1])  # better pairs left of each merge, over all words
        opening = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        counts = np.diff(np.append(opening, len(word)))
        return earlier == np.repeat(earlier[opening], counts)
