"""Represent a batch of texts as flat NumPy word arrays for vectorized processing within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about 1 MB to bound memory use, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(
        run_start_mask(end_offsets // _CHUNK_BYTES)
    ).tolist() or [0]
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows where any column differs from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each row."""
    return np.maximum.accumulate(np.where(is_start, np.arange(len(is_start)), 0))


def range_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words of a batch. Text `i` spans `bounds[i]:bounds[i + 1]`.

    For each word, `ids` holds its index in `vocabulary`, so equal ids mean identical bytes, and
    `texts` holds the index of the text it belongs to.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
        encoded = parts.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, bounds)

    def __len__(self) -> int:
        return len(self.ids)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - self.bounds[self.texts]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.bounds[self.texts + 1] - np.arange(len(self))

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating n-grams at the end of each text."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        padded_indices = np.arange(len(self)) + self.texts * ngram_size
        padded_hashes = np.zeros(len(self) + len(self.bounds) * ngram_size, np.uint64)
        padded_hashes[padded_indices] = hashes[self.ids]
        ngram_hashes = np.zeros(len(padded_hashes) - ngram_size, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded_hashes[offset : offset + len(ngram_hashes)]
        return splitmix64_mix(ngram_hashes[padded_indices])

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at `indices` into space-separated strings of `counts[i]` words each."""
        offsets = np.concatenate([[0], np.cumsum(counts)])
        word_lists = pa.LargeListArray.from_arrays(
            offsets, self.vocabulary.take(self.ids[indices])
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return a string for each span of `lengths[i]` words beginning at `starts[i]`."""
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return self.joined(shifts + np.arange(len(shifts)), lengths)
