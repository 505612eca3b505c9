"""Byte-level BPE as a tree reduction, equivalent to running BPE on each whole pre-token.

Token sequences form a monoid in which `join(encode(a), encode(b)) == encode(a + b)`. A pre-token
can therefore be split in half recursively, re-encoding only the tokens around each split point.

Why local re-encoding is sufficient: a sequence is the encoding of its bytes if and only if every
adjacent pair is unchanged when encoded in isolation, since the first merge across any boundary
would also occur in that isolated pair. A re-encoded window has this property. If its first and last
tokens are unchanged, so are the pairs at its edges, and no token outside the window is affected.
"""

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from struct import Struct
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyhouse.llm.columns import text_or_empty

# Pre-tokenization pattern expected by the public rank files. Merges never span pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRETOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
# Whitespace after non-whitespace always starts a pre-token, so long texts can be split there.
_PRETOKEN_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s")
# Any space not matched here starts a pre-token, so texts with no match use the faster `str.split`.
_STANDALONE_SPACE_PATTERN = re.compile(r" (?!\S)")

# Token sequences are packed as bytes, four per id, for compact storage and fast concatenation.
_ID_FORMAT, _ID_BYTES = "i", 4
_LEAF_BYTES = 8
_LEAF_CHARACTERS = 1 << 16
_LEAF_IDS = 1 << 10
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 600_000, 32


class Tokenizer:
    """Byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a file of base64 tokens and their ranks. `directory` defaults to $TOKENIZER_DIR."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self):
        return type(self), (self._ranks,)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special tokens are treated as ordinary text."""
        return np.frombuffer(self._encode_text(text), _ID_FORMAT)

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes, raising KeyError for an out-of-vocabulary id."""
        if len(ids) <= _LEAF_IDS:
            return self._spelled(np.asarray(ids).tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    @cached_property
    def _spellings(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    @cached_property
    def _packed_ids(self) -> dict[bytes, bytes]:
        return dict(
            zip(self._ranks, map(Struct(_ID_FORMAT).pack, self._ranks.values()))
        )

    @cached_property
    def _spaced_words(self) -> dict[str, bytes]:
        return _BoundedCache(self._encode_spaced_word)

    @cached_property
    def _pieces(self) -> dict[str, bytes]:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _subtrees(self) -> dict[bytes, bytes]:
        return _BoundedCache(self._encode_bytes)

    @cached_property
    def _windows(self) -> dict[bytes, bytes]:
        return _BoundedCache(
            lambda ids: self._merge(self._spelled(memoryview(ids).cast(_ID_FORMAT)))
        )

    def _spelled(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._spellings.__getitem__, ids))

    def _encode_text(self, text: str) -> bytes:
        if len(text) > _LEAF_CHARACTERS and (
            match := _PRETOKEN_BOUNDARY_PATTERN.search(text, len(text) // 2)
        ):
            return self._encode_text(text[: match.start()]) + self._encode_text(
                text[match.start() :]
            )
        if _STANDALONE_SPACE_PATTERN.search(text):
            return self._encode_pieces(text)
        first, *rest = text.split(" ")
        return self._encode_pieces(first) + b"".join(
            map(self._spaced_words.__getitem__, rest)
        )

    def _encode_spaced_word(self, word: str) -> bytes:
        return (
            self._encode_piece(" " + word)
            if word.isalpha()
            else self._encode_pieces(" " + word)
        )

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _PRETOKEN_PATTERN.findall(text)))

    def _encode_piece(self, pretoken: str) -> bytes:
        data = pretoken.encode()
        return self._packed_ids.get(data) or self._encode_bytes(data)

    def _encode_bytes(self, data: bytes) -> bytes:
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self._join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def _join(self, left: bytes, right: bytes) -> bytes:
        """Re-encode a window at the boundary, doubling each side until its edge token is stable."""
        left_size = right_size = _ID_BYTES
        while True:
            window = left[-left_size:] + right[:right_size]
            merged = self._windows[window]
            left_stable = (
                left_size >= len(left) or merged[:_ID_BYTES] == window[:_ID_BYTES]
            )
            right_stable = (
                right_size >= len(right) or merged[-_ID_BYTES:] == window[-_ID_BYTES:]
            )
            if left_stable and right_stable:
                return left[:-left_size] + merged + right[right_size:]
            left_size *= 1 if left_stable else 2
            right_size *= 1 if right_stable else 2

    def _merge(self, data: bytes) -> bytes:
        """Run standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        get_rank, size = self._ranks.get, len(data)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(candidates)
        while candidates:
            _, start, boundary, end = heapq.heappop(candidates)
            if token_ends[start] != boundary or token_ends[boundary] != end:
                continue
            token_ends[start], token_ends[boundary], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(candidates, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heapq.heappush(candidates, (rank, start, end, token_ends[end]))
        packed = self._packed_ids
        return b"".join(
            [packed[data[start:end]] for start, end in enumerate(token_ends) if end]
        )


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and evicts all entries when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MEMO_KEY_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `token_ids` column without a shuffle. Null text produces an empty array.

    Rows are encoded independently, so null ids and duplicate rows need no special handling.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoded = [tokenizer.encode(text.as_py()) for text in texts]
        offsets = np.cumsum([0, *map(len, encoded)])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0, np.int32), *encoded])
        )

    return docs.withColumn("token_ids", encode(make_valid_utf8(text_or_empty())))


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The result may not be valid UTF-8. Null `token_ids` decode to empty bytes.
    """

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(tokenizer.decode, to_numpy_views(id_lists)), pa.binary())

    return encoded.withColumn("decoded", decode("token_ids"))


def to_numpy_views(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each list of token ids."""
    ids = id_lists.flatten().to_numpy()
    end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return [ids[start:end] for start, end in pairwise([0, *end_offsets])]
