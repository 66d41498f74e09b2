"""Build a run-length grammar of a sequence and answer longest common extension (LCE) queries.

Recompression (Jeż, "Approximation of Grammar-Based Compression via Recompression") alternates two
steps until one symbol remains. Block compression replaces each maximal run of a symbol using a rule
``X -> a^k``. Pair compression partitions the alphabet into left and right symbols and replaces each
adjacent left-right pair using a rule ``X -> a b``. Identical right-hand sides share a rule.

Both steps are local, so equal substrings are parsed identically except for one block or symbol per
level at each end. An LCE query therefore ascends the derivation tree while both sides match and
then descends to the first mismatch, with constant work per level (I, "Longest Common Extensions
with Recompression"). Symbols are compared directly rather than hashed, so results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Level:
    """One level of the derivation tree. The children of parent n start at ``borders[n]``."""

    symbols: np.ndarray
    borders: np.ndarray

    def agree(self, cursors: np.ndarray) -> np.ndarray:
        return self.symbols[cursors[0]] == self.symbols[cursors[1]]

    def parents(self, cursors: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self.borders, cursors.astype(self.borders.dtype), "right")
            - 1
        )

    def children(self, parents: np.ndarray, step: int) -> np.ndarray:
        """Return the index of each parent's first child in the direction of ``step``."""
        return self.borders[parents] if step > 0 else self.borders[parents + 1] - 1


@dataclass(frozen=True)
class BlockLevel(Level):
    def shared(self, cursors: np.ndarray, step: int) -> np.ndarray:
        """Count the matching symbols remaining in the blocks at each pair of cursors."""
        remaining_in_block = (
            np.abs(self.children(self.parents(cursors), -step) - cursors) + 1
        )
        return np.where(self.agree(cursors), remaining_in_block.min(axis=0), 0)

    def to_borders(self, cursors: np.ndarray, step: int) -> np.ndarray:
        return cursors + step * self.shared(cursors, step)


@dataclass(frozen=True)
class PairLevel(Level):
    is_right: np.ndarray

    def shared(self, cursors: np.ndarray, step: int) -> np.ndarray:
        return self.agree(cursors).astype(np.int64)

    def to_borders(self, cursors: np.ndarray, step: int) -> np.ndarray:
        """Skip a symbol that may be paired with one behind the cursor, where the sides differ."""
        return cursors + step * (self.is_right[cursors[0]] == (step > 0))


class Grammar:
    """Run-length grammar of non-negative ``terminals``, whose first and last values must be unique.

    The left/right partition is random, so each pair compression removes a quarter of the symbols on
    average, making time and memory linear. The seed affects the grammar but not query results.
    """

    def __init__(self, terminals: np.ndarray, seed: int = 0) -> None:
        self.levels: list[BlockLevel | PairLevel] = []
        self.n_symbols = int(terminals.max()) + 1
        symbols = terminals.astype(np.int32)
        rng = np.random.default_rng(seed)
        while len(symbols) > 1:
            symbols = self._compress_pairs(self._compress_blocks(symbols), rng)

    def extensions(
        self, first: np.ndarray, second: np.ndarray, step: int = 1
    ) -> np.ndarray:
        """Return the LCE length, in terminals, for each pair of distinct positions.

        A ``step`` of -1 extends backwards.
        """
        cursors = np.stack([first, second])
        active = np.arange(len(first))
        stack = []
        for level in self.levels:
            active = active[level.agree(cursors[:, active])]
            if not len(active):
                break
            cursors[:, active] = level.to_borders(cursors[:, active], step)
            # If only one cursor has left its block, the symbols no longer match.
            active = active[level.agree(cursors[:, active])]
            cursors[:, active] = level.parents(cursors[:, active])
            stack.append((level, active))
        for level, query_indices in reversed(stack):
            children = level.children(cursors[:, query_indices], step)
            cursors[:, query_indices] = children + step * level.shared(children, step)
        return (cursors[0] - first) * step

    def _compress_blocks(self, symbols: np.ndarray) -> np.ndarray:
        equals_next = symbols[1:] == symbols[:-1]
        if not equals_next.any():
            return symbols
        boundaries = _find_boundaries(equals_next)
        self.levels.append(BlockLevel(symbols, boundaries))
        compressed = symbols[boundaries[:-1]]
        run_lengths = np.diff(boundaries)
        blocks = np.flatnonzero(run_lengths > 1)
        compressed[blocks] = self._name_rules(compressed[blocks], run_lengths[blocks])
        return compressed

    def _compress_pairs(
        self, symbols: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        factor, offset = rng.integers(-(1 << 63), 1 << 63, 2)
        is_right = symbols * factor + offset < 0
        boundaries = _find_boundaries(is_right[1:] & ~is_right[:-1])
        self.levels.append(PairLevel(symbols, boundaries, is_right))
        compressed = symbols[boundaries[:-1]]
        pairs = np.flatnonzero(np.diff(boundaries) > 1)
        compressed[pairs] = self._name_rules(
            compressed[pairs], symbols[boundaries[pairs] + 1]
        )
        return compressed

    def _name_rules(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Assign a new nonterminal to each distinct right-hand side."""
        rules = pa.array(heads.astype(np.int64) << 32 | tails).dictionary_encode()
        nonterminals = rules.indices.to_numpy() + self.n_symbols
        self.n_symbols += len(rules.dictionary)
        return nonterminals


def _find_boundaries(merges_with_next: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ~merges_with_next, [True]])).astype(
        np.int32
    )
