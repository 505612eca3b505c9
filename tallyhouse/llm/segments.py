"""Shingle sets and partition-based similarity join signatures (Deng, Li, Wen and Feng, 2015).

Two sets meet a Jaccard threshold only if their symmetric difference is small. If shingles are
hashed into more segments than the size of that difference, the pigeonhole principle guarantees a
segment where both sets agree. The segment count depends on set size, so sizes are grouped into
bands. A pair is compared in the band of its smaller set. That set is called a host there, and a set
from the next band up is a guest.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, get, lit, sequence, when

from tallyhouse.llm.arrays import TokenizedTexts, run_start_mask, splitmix64_mix

_BAND_BITS = 6
# Use more segments than the pigeonhole bound requires, so a set can skip its most frequent ones.
_SEGMENT_HEADROOM_FACTOR = 1.1


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold (`percent`) and shingle size (`shingle_words`) used to match sets."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    @cached_property
    def tops(self) -> list[int]:
        """The maximum set size per band, chosen so matches are in the same or adjacent bands."""
        growth_factor = max((100 / self.percent) ** 2, 1.5)
        upper_bounds = [4]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth_factor))
        return upper_bounds

    @cached_property
    def widths(self) -> list[int]:
        """The number of segments in each band."""
        max_diffs = (
            upper_bound * (100 - self.percent) // self.percent
            for upper_bound in self.tops
        )
        return [
            math.ceil(_SEGMENT_HEADROOM_FACTOR * (max_diff + 1))
            for max_diff in max_diffs
        ]

    def top(self, band: Column) -> Column:
        """Return the band's upper bound on set size."""
        return get(lit(self.tops), band)

    def width(self, band: Column) -> Column:
        """Return the number of segments in a band."""
        return get(lit(self.widths), band)

    def bands(self, size: Column) -> Column:
        """Return the one or two bands in which a set of this size can find a match."""
        min_match_size = call_function("div", size * self.percent + 99, lit(100))
        own_band, lower_band = (
            F.size(F.filter(lit(self.tops), lambda upper_bound: upper_bound < set_size))
            for set_size in (size, min_match_size)
        )
        return sequence(lower_band, own_band)

    def largest_partner(self, size: Column, band: Column) -> Column:
        """Return the largest set size that can match a set of this size in the band."""
        max_match_size = call_function("div", size * 100, lit(self.percent))
        return when(size <= self.top(band), max_match_size).otherwise(self.top(band))

    def tolerance(self, size: Column, other_size: Column) -> Column:
        """Return the maximum symmetric difference between matching sets of these sizes."""
        numerator = (size + other_size) * (100 - self.percent)
        return call_function("div", numerator, lit(100 + self.percent))

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's unhashed shingles. A text with too few words becomes a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, concatenated, and the set sizes."""
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        is_shingle = (words.remaining() >= self.shingle_words) | (
            words.positions() == 0
        )
        hashes = words.gram_hashes(self.shingle_words)[is_shingle]
        text_ids = words.texts[is_shingle]
        for start, end in pairwise(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)).tolist()
        ):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes, text_ids)
        return hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))

    def signatures(self, texts: pa.Array, with_deletions: bool) -> pa.Table:
        """Compute a `signature` for the subset each text (`row`) has in each `segment` of its bands.

        With deletions, also emit each subset with any one shingle removed, flagged as `reduced`.
        Without deletions, omit empty subsets, since they cannot distinguish sets.
        """
        hashes, sizes = self.hashed_sets(texts)
        own_bands = np.searchsorted(self.tops, sizes)
        lower_bands = np.searchsorted(self.tops, (sizes * self.percent + 99) // 100)
        tables = []
        for bands, is_included in (
            (own_bands, sizes > 0),
            (lower_bands, lower_bands < own_bands),
        ):
            segment_counts = np.where(is_included, np.take(self.widths, bands), 0)
            offsets = np.cumsum(segment_counts) - segment_counts
            rows = np.repeat(np.arange(len(texts)), segment_counts)
            segments = np.arange(len(rows)) - offsets[rows]
            included_hashes = hashes[np.repeat(is_included, sizes)]
            text_ids = np.repeat(np.arange(len(texts)), sizes * is_included)
            bucket_indices = (
                offsets[text_ids]
                + (included_hashes >> np.uint64(1)).view(np.int64)
                % segment_counts[text_ids]
            )
            hash_sums = np.zeros(len(rows), np.uint64)
            np.add.at(hash_sums, bucket_indices, included_hashes)
            full_indices = (
                np.arange(len(rows)) if with_deletions else np.flatnonzero(hash_sums)
            )
            subsets = [(full_indices, hash_sums[full_indices], False)]
            if with_deletions:
                subsets.append(
                    (bucket_indices, hash_sums[bucket_indices] - included_hashes, True)
                )
            for indices, subset_sums, is_reduced in subsets:
                segment_hashes = splitmix64_mix(
                    subset_sums + segments[indices].view(np.uint64)
                ).view(np.int64)
                columns = {
                    "signature": segment_hashes << _BAND_BITS | bands[rows[indices]],
                    "row": rows[indices],
                    "segment": segments[indices],
                    "reduced": np.full(len(indices), is_reduced),
                }
                tables.append(pa.table(columns))
        return pa.concat_tables(tables)


def get_signature_band(signature: Column) -> Column:
    """Extract the band index from a signature's low bits."""
    return signature.bitwiseAND(2**_BAND_BITS - 1).cast("int")
