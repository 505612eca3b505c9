"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys.

Each key maps to three cells in consecutive segments of a byte array, which is populated so that
their XOR equals the key's fingerprint. There are no false negatives, and the false positive rate is
1/256. Large filters use about nine bits per key.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from tallyhouse.llm.arrays import splitmix64_mix


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter: the `cells` array and the hash parameters that built it."""

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a filter from `keys`, which may contain duplicates. Sizing follows the paper."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 16)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(capacity / segment_length), 3)
        attempts = (
            cls(seed, segment_length, np.zeros(num_segments * segment_length, np.uint8))
            for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the filter."""
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64_mix(keys + np.uint64(self.seed))
        segment_length = np.uint64(self.segment_length)
        steps = np.arange(3, dtype=np.uint64)
        first_segment = (hashes >> np.uint64(8)) % np.uint64(
            len(self.cells) // self.segment_length - 2
        )
        offsets = (
            splitmix64_mix(hashes)[:, None] >> steps * np.uint64(16)
        ) % segment_length
        cell_indices = (first_segment[:, None] + steps) * segment_length + offsets
        return cell_indices.astype(np.intp), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse order.

        Return False if some keys cannot be peeled with this seed.
        """
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.intp)
        np.add.at(key_index_sums, cell_indices.ravel(), np.arange(len(keys)).repeat(3))
        peel_rounds = []
        singleton_cells = np.flatnonzero(key_counts == 1)
        while len(singleton_cells):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_cells], return_index=True
            )
            peel_rounds.append((peeled, singleton_cells[first_indices]))
            affected_cells = cell_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, peeled.repeat(3))
            singleton_cells = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_cells in reversed(peel_rounds):
            other_cells_xor = np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
            self.cells[assigned_cells] = fingerprints[peeled] ^ other_cells_xor
        return True
