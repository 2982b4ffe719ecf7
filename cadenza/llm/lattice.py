"""Lattices of vocabulary pieces over many strings at once, and the byte-pair merges that they allow."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd

NONE = np.int32(2**31 - 1)  # the rank of what is no piece
CODE_BITS = 21  # a code point has no more


class PieceTable:
    """The pieces of a byte-pair vocabulary, by the steps that lead to them character by character.

    A step is keyed by the prefix it extends and the character it adds, so that strings meet the table in
    one equi-join for each length.  ranks holds a piece's rank at its last step: pieces of lower rank merge first.
    """

    def __init__(self, tokens: list[str]) -> None:
        """`tokens` in the order in which they merge; a piece's rank is its place there."""
        steps, self.longest, pairs = {}, max(map(len, tokens), default=1), set()
        ends = {}
        for rank, token in enumerate(tokens):
            prefix = 0
            for char in token:
                prefix = steps.setdefault(prefix << CODE_BITS | ord(char), len(steps) + 1)
            ends[prefix] = rank
            pairs.update(ord(a) << CODE_BITS | ord(b) for a, b in zip(token, token[1:]))
        self.steps = np.fromiter(steps, np.int64, len(steps))
        self.ranks = np.array([ends.get(k, NONE) for k in range(len(steps) + 1)], np.int32)
        self.pairs = np.fromiter(pairs, np.int64, len(pairs))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("step_index", "pair_index")}

    @cached_property
    def step_index(self) -> pd.Index:
        return pd.Index(self.steps)

    @cached_property
    def pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    def lattice(self, codes: np.ndarray, left: np.ndarray) -> np.ndarray:
        """lattice[n, i]: the rank of the n characters from place i on; `left` says how many the string has from there."""
        found = np.full((self.longest + 1, len(codes)), NONE, np.int32)
        at, prefix = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for n in range(1, self.longest + 1):
            step = self.step_index.get_indexer(prefix << CODE_BITS | codes[at + n - 1]) + 1
            found[n, at] = self.ranks[step] if n > 1 else np.where(step > 0, self.ranks[step], NONE)
            on = (step > 0) & (left[at] > n)
            at, prefix = at[on], step[on]
        return found

    def merged(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, rank) of the pieces, in order, of strings that stand one after another in `codes`.

        Of all adjacent pairs that make a piece, the one of lowest rank merges first, and the leftmost of
        equals.  All strings take their steps together.  Pairs too far apart to share a piece do not
        affect each other, so a long string merges at many places in one step.  A character that is no piece has the rank NONE.
        """
        first = np.zeros(len(codes), bool)
        first[np.cumsum(sizes) - sizes] = True
        first[1:] |= self.pair_index.get_indexer(codes[:-1] << CODE_BITS | codes[1:]) < 0  # no piece spans these places
        begin = np.flatnonzero(first)
        size = np.diff(np.append(begin, len(codes)))
        lattice = self.lattice(codes, np.repeat(begin + size, size) - np.arange(len(codes)))
        start, length, done, rounds = np.arange(len(codes)), np.ones(len(codes), np.int64), [], 0
        while len(start):
            begin = np.flatnonzero(first)
            both = length + np.append(length[1:], 0)
            rank = np.where(np.append(first[1:], True) | (both > self.longest), NONE, lattice[np.minimum(both, self.longest), start])
            least = np.minimum.reduceat(rank, begin)
            parts = np.diff(np.append(begin, len(start)))
            least_here = np.repeat(least, parts)
            open_ = least_here < NONE
            if rounds > self.longest:  # only long strings are left
                least_here = self._least_nearby(rank)
            chosen = (rank == least_here) & (rank < NONE)
            # of overlapping equal pairs every other one merges, from the first on
            place = np.arange(len(start))
            chain = np.maximum.accumulate(np.where(np.append(True, rank[1:] != rank[:-1]), place, 0))
            chosen &= chosen[chain] & ((place - chain) % 2 == 0)
            gone = np.append(False, chosen[:-1])
            length = np.where(chosen, both, length)
            done.append((start[~open_], length[~open_]))
            stay = open_ & ~gone
            start, length, first, rounds = start[stay], length[stay], first[stay], rounds + 1
        start, length = (np.concatenate(x) for x in zip(*done)) if done else (np.empty(0, np.int64),) * 2
        order = np.argsort(start)
        return start[order], lattice[length[order], start[order]]

    def _least_nearby(self, rank: np.ndarray) -> np.ndarray:
        """The lowest rank among the pairs within reach of a piece on both sides."""
        least, reach = rank, 1
        while reach <= 2 * self.longest:
            wide = least.copy()
            wide[reach:] = np.minimum(wide[reach:], least[:-reach])
            wide[:-reach] = np.minimum(wide[:-reach], least[reach:])
            least, reach = wide, 2 * reach
        return least
