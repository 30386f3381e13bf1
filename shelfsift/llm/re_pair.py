"""Re-Pair grammar compression for a shard of token ids (Larsson and Moffat, 1999).

Each pass counts adjacent pairs and replaces the most frequent ones in bulk, so compressing a shard takes
a few vectorized passes instead of one pass per rule.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfsift.llm.arrays import sizes_to_offsets, value_counts

# Storing a rule costs as much as four symbols, so replacing a less frequent pair saves no space.
_MIN_PAIR_COUNT = 5
_RULES_PER_PASS = 4096
_MIN_GAIN = 0.01
_SLOT_BITS = 17


@dataclass(frozen=True)
class Grammar:
    """A compressed token sequence and the rules needed to expand it.

    Values in ``symbols`` below ``first_rule`` are token ids. Symbol ``first_rule + i`` represents the pair
    ``rules[i]``, which expands to ``rule_lengths[i]`` token ids.
    """

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress ``ids`` until a pass yields negligible savings or the 16- or 32-bit symbol space is exhausted."""
        first_rule = int(ids.max(initial=0)) + 1
        dtype = np.dtype("<u2" if first_rule + _RULES_PER_PASS <= 1 << 16 else "<u4")
        symbols = ids.astype(dtype)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(first_rule, "<u4")
        while max_rules := min(_RULES_PER_PASS, np.iinfo(dtype).max + 1 - len(lengths)):
            previous_length = len(symbols)
            symbols, pairs = _replace_frequent_pairs(symbols, len(lengths), max_rules)
            rules = np.concatenate((rules, pairs))
            lengths = np.concatenate(
                (lengths, lengths[pairs].sum(axis=1, dtype=lengths.dtype))
            )
            if previous_length - len(symbols) <= _MIN_GAIN * previous_length:
                break
        return cls(first_rule, rules, lengths[first_rule:], symbols)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate((np.ones(self.first_rule, np.int64), self.rule_lengths))

    @cached_property
    def _offsets(self) -> np.ndarray:
        return sizes_to_offsets(self._lengths.take(self.symbols))

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, expanding only the symbols that overlap the range."""
        first = np.searchsorted(self._offsets, start, side="right") - 1
        last = np.searchsorted(self._offsets, stop)
        base_offset = self._offsets[first]
        ids = np.empty(self._offsets[last] - base_offset, "<u4")
        symbols = self.symbols[first:last]
        positions = self._offsets[first:last] - base_offset
        while len(symbols):
            ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - self.first_rule, axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            symbols = np.concatenate((left, right))
            positions = np.concatenate(
                (positions, positions + self._lengths.take(left))
            )
        return ids[start - base_offset : stop - base_offset]


def _replace_frequent_pairs(
    symbols: np.ndarray, next_rule: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass, returning the compressed sequence and the new rules, numbered from ``next_rule``."""
    bits = 8 * symbols.itemsize
    pairs = symbols[:-1].astype(f"<u{2 * symbols.itemsize}") << bits | symbols[1:]
    unique_pairs, counts = value_counts(pairs)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    # Sort by ascending frequency. Break ties by hash so that ranks are not monotonic along a repeated passage.
    candidates = unique_pairs[
        frequent[
            np.lexsort((_hash_slots(unique_pairs[frequent]), counts[frequent]))[
                -max_rules:
            ]
        ]
    ]

    # On a hash collision in the lookup table, the less frequent pair is deferred to the next pass.
    rank_table = np.zeros(1 << _SLOT_BITS, np.uint16)
    np.maximum.at(
        rank_table,
        _hash_slots(candidates),
        np.arange(1, len(candidates) + 1, dtype=np.uint16),
    )
    pairs_by_rank = np.concatenate((np.zeros(1, pairs.dtype), candidates))
    ranks = rank_table.take(_hash_slots(pairs))
    ranks *= pairs_by_rank.take(ranks) == pairs

    positions = np.flatnonzero(_select_non_overlapping(ranks))
    ranks = ranks.take(positions)
    # After overlaps are resolved, a pair may have too few occurrences left for its rule to save space.
    is_used = np.bincount(ranks, minlength=len(pairs_by_rank)) >= _MIN_PAIR_COUNT
    if not (should_replace := is_used.take(ranks)).all():
        positions = positions[should_replace]
        ranks = ranks[should_replace]
    new_symbols = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    new_symbols[positions] = (
        (next_rule - 1 + np.cumsum(is_used)).astype(symbols.dtype).take(ranks)
    )
    keep_mask[positions + 1] = False
    used_pairs = pairs_by_rank[is_used]
    return new_symbols.compress(keep_mask), np.stack(
        (used_pairs >> bits, used_pairs), axis=1
    ).astype(symbols.dtype)


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> (
        bits - _SLOT_BITS
    )


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of ranked pairs that outrank both neighbours, taking alternate pairs in runs of the same id."""
    priority = np.zeros(len(ranks) + 2, np.uint16)
    priority[1:-1] = ranks << 1
    priority[1:-1:2] |= 1
    return (
        (ranks > 0) & (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    )
