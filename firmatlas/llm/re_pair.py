"""Re-Pair grammar compression of a sequence of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. The original algorithm replaces
one pair at a time. Here, each pass replaces every pair that is more frequent than the two pairs that
overlap it, which NumPy can vectorise over the whole sequence. Every rule stores its expansion length,
so any range of ids can be decoded without decompressing the rest.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from firmatlas.llm.arrays import sizes_to_offsets, mix64

# Storing a rule costs about three symbols, so it only saves space with four or more uses.
MIN_PAIR_FREQUENCY = 4
# Stop after the first pass that shortens the sequence by no more than this fraction.
MIN_GAIN = 0.03


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``n_terminals`` are token ids. Symbol ``n_terminals + i`` expands to the pair ``rules[i]``."""

    n_terminals: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.n_terminals, np.int64), self.expansion_lengths]
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return sizes_to_offsets(self._lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def decode(self, start: int, end: int) -> np.ndarray:
        """Return the ids at positions ``start:end``, expanding only the symbols that overlap that range."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"{start}:{end} is not within {len(self)} ids")
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, end)
        base_offset = self._starts[first]
        ids = np.empty(self._starts[last] - base_offset, "<u4")
        symbols = self.sequence[first:last]
        positions = self._starts[first:last] - base_offset
        while len(symbols):
            # A nonterminal written here is later overwritten by the leftmost id of its expansion.
            ids[positions] = symbols
            expandable = np.flatnonzero(symbols >= self.n_terminals)
            left, right = self.rules.take(
                symbols[expandable] - self.n_terminals, axis=0
            ).T
            positions = positions[expandable]
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._lengths.take(left)]
            )
        return ids[start - base_offset : end - base_offset]


def compress(
    ids: np.ndarray, min_uses: int = MIN_PAIR_FREQUENCY, min_gain: float = MIN_GAIN
) -> Grammar:
    """Compress token ids into a Re-Pair grammar."""
    sequence = ids.astype(np.uint32)
    n_terminals = int(sequence.max(initial=0)) + 1
    lengths = np.ones(n_terminals, np.int64)
    rules = [np.empty((0, 2), np.uint32)]
    while len(sequence) > 1:
        positions, rule_indices, pairs = _choose_pairs(sequence, len(lengths), min_uses)
        sequence[positions] = len(lengths) + rule_indices
        rules.append(pairs.astype(np.uint32))
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        gain = len(positions) / len(sequence)
        sequence = np.delete(sequence, positions + 1)
        if gain <= min_gain:
            break
    return Grammar(n_terminals, np.concatenate(rules), lengths[n_terminals:], sequence)


def _choose_pairs(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return non-overlapping positions to replace, the new rule index for each, and the pairs of those rules."""
    # Encode each adjacent pair as one integer, using the narrowest dtype that fits because it sorts fastest.
    pair_keys = (
        sequence[:-1].astype(np.min_scalar_type(n_symbols**2)) * n_symbols
        + sequence[1:]
    )
    pairs, counts = np.unique(pair_keys, return_counts=True)
    pairs = pairs[counts >= min_uses]
    counts = counts[counts >= min_uses]
    # Break ties by hash, so that about every third pair of a repeated passage outranks both its neighbours.
    pairs = pairs[np.lexsort([mix64(pairs.astype(np.uint64)), counts])]
    ranks = pd.Index(pairs).get_indexer(pair_keys).astype(np.int32)

    # Adjacent pairs only share a rank in a run of one symbol. Prefer even positions in that case.
    priority = 2 * ranks
    priority[::2] += 1
    is_local_max = ranks >= 0
    is_local_max[1:] &= priority[1:] > priority[:-1]
    is_local_max[:-1] &= priority[:-1] > priority[1:]

    positions = np.flatnonzero(is_local_max)
    is_rule = np.bincount(ranks[positions], minlength=len(pairs)) >= min_uses
    positions = positions[is_rule[ranks[positions]]]
    return (
        positions,
        (np.cumsum(is_rule) - 1)[ranks[positions]],
        np.column_stack(np.divmod(pairs[is_rule], n_symbols)),
    )


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack unsigned 32-bit integers using the bit width of the largest value.

    The header holds the count and bit width as little-endian 32-bit integers. It is followed by one byte
    plane per whole byte of the width, least significant first, and one bit plane per remaining bit.
    """
    values = values.astype(np.uint32).ravel()
    width = int(values.max(initial=0)).bit_length()
    aligned_width = width - width % 8
    planes = [np.array([len(values), width], "<u4")]
    planes += [
        (values >> shift).astype(np.uint8) for shift in range(0, aligned_width, 8)
    ]
    planes += [
        np.packbits((values >> shift).astype(np.uint8) & 1)
        for shift in range(aligned_width, width)
    ]
    return b"".join(plane.tobytes() for plane in planes)


def unpack_bits(packed: bytes) -> np.ndarray:
    """Unpack the integers encoded by `pack_bits`."""
    count, width = np.frombuffer(packed, "<u4", 2).tolist()
    aligned_width = width - width % 8
    values = np.zeros(count, np.uint32)
    remaining = np.frombuffer(packed, np.uint8)[8:]
    for shift in [*range(0, aligned_width, 8), *range(aligned_width, width)]:
        plane, remaining = np.split(
            remaining, [count if shift < aligned_width else (count + 7) // 8]
        )
        values |= (
            plane if shift < aligned_width else np.unpackbits(plane, count=count)
        ).astype(np.uint32) << shift
    return values
