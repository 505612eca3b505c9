"""Deduplicate substrings across a corpus using relative Lempel-Ziv factorization.

Each text is greedily parsed into factors: word sequences that match an earlier position in an
indexed reference block. Factors at least one window long are duplicate spans. A repeated window may
straddle the end of a factor, so parsing resumes with the first window that crosses that boundary.

Parsing every text against every block would be quadratic, so content-based blocking is used:

1. A window's anchor (minimizer) is the minimum hash of its word n-grams; equal windows have equal
   anchors. Texts are split into overlapping passages whose windows all share one anchor.
2. A reference block holds the passages for one anchor. They cannot have a full-window match under
   another anchor, so a passage whose anchor occurs only once is dropped before the shuffle.
3. Passages with a frequent anchor are salted across several blocks. Windows left unmatched there
   are regrouped by content for a second pass. This limits block size to roughly the square root
   of the anchor's frequency without missing any duplicates.

Hashes only identify candidate matches. Factor lengths come from comparing the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    TokenizedTexts,
    iter_chunk_slices,
    range_coverage_mask,
    run_start_indices,
    run_start_mask,
)
from tallyhouse.llm.columns import make_temp_column_names, text_or_empty, expand_struct
from tallyhouse.llm.shuffles import salted_join, checkpoint_and_release_shuffles

_PASSAGES_PER_BLOCK = 256

# A run of `length` words from `start`. `words` is set for unparsed runs and null for factors.
_RUN_SCHEMA = "doc_id long, version long, start long, length long, words string"
_PASSAGE_SCHEMA = f"{_RUN_SCHEMA}, anchor long, blocks long"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, "
    "duplicate_spans array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Add `n_words`, `n_removed`, `duplicate_spans` (word offsets) and `kept_text` columns.

    A word is removed if it is part of a `window`-word sequence that also starts earlier, in the
    same document or one with a smaller id. Remaining words are joined with single spaces. Nothing
    is removed from texts shorter than the window. Null ids sort last, and different texts sharing
    an id are ordered by hash. Duplicate rows count as one document and get the same result.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    key_col, matches_col = make_temp_column_names(docs, "owner", "found")
    version = _text_hash()
    # Both joins use this DataFrame so that a plain corpus is shuffled only once.
    keyed_df = docs.withColumn(key_col, _versioned_join_key(version))
    passages_df = (
        keyed_df.join(
            _find_repeated_anchors(docs, window).toDF(key_col, matches_col), key_col
        )
        .select(col("doc_id").cast("long"), version, text_or_empty(), matches_col)
        .toDF("doc_id", "version", "text", "anchors")
        .mapInArrow(partial(_extract_passages, window=window), _PASSAGE_SCHEMA)
    )
    position_hash = xxhash64("doc_id", "version", "start")
    anchor_block_key = xxhash64("anchor", pmod(position_hash, "blocks"))
    runs_df = _factorize_runs(passages_df, anchor_block_key, col("blocks") > 1, window)
    window_block_key = when(isnull("words"), position_hash).otherwise(xxhash64("words"))
    factors_df = (
        _factorize_runs(runs_df, window_block_key, lit(False), window)
        .groupBy(_versioned_join_key(col("version")).alias(key_col))
        .agg(collect_list(struct("version", "start", "length")).alias(matches_col))
    )
    doc_factors = F.filter(
        matches_col, lambda factor: factor["version"] == col(key_col)
    )
    joined_df = keyed_df.join(factors_df, key_col, "left").withColumn(
        key_col, explode(array(version))
    )
    remove_factors_udf = arrow_udf(_remove_factors, _RESULT_SCHEMA)
    return expand_struct(
        joined_df, remove_factors_udf(text_or_empty(), doc_factors)
    ).drop(key_col, matches_col)


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _versioned_join_key(version: Column) -> Column:
    """Build a join key that identifies a document even when several texts share its id."""
    return xxhash64(col("doc_id").cast("long"), version)


def _find_repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's repeated anchors, with the number of `blocks` for each anchor."""
    texts_df = docs.select(_versioned_join_key(_text_hash()), text_or_empty()).toDF(
        "owner", "text"
    )
    anchors_df = texts_df.mapInArrow(
        partial(_extract_anchors, window=window), "owner long, anchor long"
    )
    repeated_df = checkpoint_and_release_shuffles(
        anchors_df.groupBy("anchor").count().filter(col("count") > 1)
    )
    n_blocks = ceil(col("count") / greatest(sqrt("count"), lit(_PASSAGES_PER_BLOCK)))
    return checkpoint_and_release_shuffles(
        salted_join(anchors_df, repeated_df, "anchor", col("owner"), size="count")
        .groupBy("owner")
        .agg(collect_set(struct("anchor", n_blocks.alias("blocks"))).alias("anchors"))
    )


def _factorize_runs(
    runs_df: DataFrame, block_key: Column, has_siblings: Column, window: int
) -> DataFrame:
    """Factorize each run against its block. Salted blocks also emit their unmatched windows."""
    columns = ("doc_id", "version", "start", "length", "words")
    return (
        runs_df.select(
            *columns, block_key.alias("block"), has_siblings.alias("has_siblings")
        )
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(partial(_factorize_blocks, window=window), _RUN_SCHEMA)
    )


def _find_passages(words: TokenizedTexts, window: int) -> tuple[np.ndarray, ...]:
    """Return each passage's start, length and anchor, and whether the anchor repeats within it."""
    ngram_size = max(1, 2 * window // 5)
    ngrams_per_window = window - ngram_size + 1
    hashes = words.gram_hashes(ngram_size).view(np.int64)
    min_hashes = hashes.copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    starts = np.flatnonzero(words.remaining() >= window)
    anchors = min_hashes[starts]
    run_offsets = np.arange(len(starts)) - run_start_indices(
        run_start_mask(anchors, words.texts[starts])
    )
    is_first = run_offsets % ngrams_per_window == 0
    first_indices = np.flatnonzero(is_first)
    lengths = np.diff(first_indices, append=len(starts)) + window - 1
    has_repeat = np.logical_or.reduceat(
        ~is_first & (hashes[starts - 1] == anchors), first_indices
    )
    return starts[first_indices], lengths, anchors[first_indices], has_repeat


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = TokenizedTexts.split(docs["text"])
        starts, _, anchors, has_repeat = _find_passages(words, window)
        doc_keys = docs["owner"].take(words.texts[starts.repeat(1 + has_repeat)])
        yield pa.record_batch(
            {"owner": doc_keys, "anchor": anchors.repeat(1 + has_repeat)}
        )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = TokenizedTexts.split(docs["text"])
        starts, lengths, anchors, _ = _find_passages(words, window)
        repeated_anchors = docs["anchors"].flatten()
        anchor_indices = pc.index_in(anchors, repeated_anchors.field("anchor"))
        is_repeated = anchor_indices.is_valid().to_numpy(zero_copy_only=False)
        starts = starts[is_repeated]
        lengths = lengths[is_repeated]
        yield (
            _build_run_batch(
                docs, words.texts[starts], words.positions()[starts], lengths
            )
            .append_column("words", words.passages(starts, lengths))
            .append_column("anchor", pa.array(anchors[is_repeated]))
            .append_column(
                "blocks",
                repeated_anchors.field("blocks").take(anchor_indices.drop_null()),
            )
        )


def _build_run_batch(
    source_batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    id_columns = {
        name: source_batch[name].take(row_indices) for name in ("doc_id", "version")
    }
    return pa.record_batch({**id_columns, "start": starts, "length": lengths})


def _factorize_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for runs in _align_batches_to_blocks(batches):
        is_unparsed = runs["words"].is_valid()
        yield runs.filter(pc.invert(is_unparsed)).drop_columns(
            ["block", "has_siblings"]
        )
        runs = runs.filter(is_unparsed)
        words = TokenizedTexts.split(runs["words"])
        positions = runs["start"].to_numpy()[words.texts] + words.positions()
        corpus_positions = _document_ranks(runs)[words.texts] << 32 | positions
        starts, lengths = _factorize_greedily(
            words, _find_first_occurrences(words, corpus_positions, window), window
        )
        factors = _build_run_batch(
            runs, words.texts[starts], positions[starts], lengths
        )
        yield factors.append_column("words", pa.nulls(len(starts), pa.string()))

        is_matched = range_coverage_mask(
            starts, starts + lengths - window + 1, len(words)
        )
        has_siblings = runs["has_siblings"].to_numpy(zero_copy_only=False)[words.texts]
        starts = np.flatnonzero(
            has_siblings & ~is_matched & (words.remaining() >= window)
        )
        lengths = np.full(len(starts), window)
        unmatched = _build_run_batch(
            runs, words.texts[starts], positions[starts], lengths
        )
        yield unmatched.append_column("words", words.passages(starts, lengths))


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by block so that no block spans two batches."""
    buffer = []
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        if last_block_start := int(np.searchsorted(blocks, blocks[-1])):
            yield pa.concat_batches([*buffer, batch[:last_block_start]])
            buffer = []
        buffer.append(batch[last_block_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _document_ranks(runs: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of each run's document in corpus order."""
    id_ranks, version_ranks = (
        pc.rank(runs[name], tiebreaker="dense").to_numpy().astype(np.int64)
        for name in ("doc_id", "version")
    )
    return np.unique(id_ranks << 32 | version_ranks, return_inverse=True)[1]


def _find_first_occurrences(
    words: TokenizedTexts, corpus_positions: np.ndarray, window: int
) -> np.ndarray:
    """Map each word to the first earlier occurrence of the window it starts, or -1 if none."""
    hashes = words.gram_hashes(window)
    starts = np.flatnonzero(words.remaining() >= window)
    starts = starts[np.lexsort((corpus_positions[starts], hashes[starts]))]
    first_starts = starts[run_start_indices(run_start_mask(hashes[starts]))]
    sources = np.full(len(words), -1)
    sources[starts] = np.where(
        corpus_positions[first_starts] < corpus_positions[starts], first_starts, -1
    )
    return sources


def _factorize_greedily(
    words: TokenizedTexts, sources: np.ndarray, window: int
) -> np.ndarray:
    """Return the starts and lengths of factors that are at least `window` words long.

    Each iteration advances every passage by one factor.
    """
    remaining = words.remaining()
    offsets = np.arange(remaining.max(initial=0) + 1)
    candidate_starts = np.append(np.flatnonzero(sources >= 0), len(words))
    cursors = words.bounds[:-1]
    ends = words.bounds[1:]
    factors = [np.empty((2, 0), np.int64)]
    while len(cursors):
        starts = candidate_starts[np.searchsorted(candidate_starts, cursors)]
        starts, ends = starts[starts < ends], ends[starts < ends]
        target_ids = words.ids.take(starts[:, None] + offsets, mode="clip")
        source_ids = words.ids.take(sources[starts, None] + offsets, mode="clip")
        max_lengths = np.minimum(remaining[starts], remaining[sources[starts]])
        lengths = (
            (target_ids == source_ids) & (offsets < max_lengths[:, None])
        ).argmin(axis=1)
        factors.append(np.stack([starts, lengths])[:, lengths >= window])
        cursors = starts + np.maximum(lengths - window + 1, 1)
    return np.hstack(factors)


def _remove_factors(texts: pa.Array, factors: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_factors_from_chunk(texts[chunk], factors[chunk])
            for chunk in iter_chunk_slices(texts)
        ]
    )


def _remove_factors_from_chunk(
    texts: pa.Array, factors: pa.ListArray
) -> pa.StructArray:
    words = TokenizedTexts.split(texts)
    text_starts = np.repeat(
        words.bounds[:-1], factors.value_lengths().fill_null(0).to_numpy()
    )
    starts = text_starts + factors.flatten().field("start").to_numpy()
    is_removed = range_coverage_mask(
        starts, starts + factors.flatten().field("length").to_numpy(), len(words)
    )
    run_starts = np.flatnonzero(run_start_mask(is_removed, words.texts))
    span_starts = run_starts[is_removed[run_starts]]
    lengths = np.diff(run_starts, append=len(words))[is_removed[run_starts]]
    offsets = words.positions()[span_starts]
    spans = pa.StructArray.from_arrays([offsets, offsets + lengths], ["start", "end"])
    n_words = np.diff(words.bounds)
    n_removed = np.bincount(words.texts[is_removed], minlength=len(texts))
    results = {
        "n_words": n_words,
        "n_removed": n_removed,
        "duplicate_spans": pa.ListArray.from_arrays(
            np.searchsorted(span_starts, words.bounds), spans
        ),
        "kept_text": words.joined(np.flatnonzero(~is_removed), n_words - n_removed),
    }
    return pa.record_batch(results).to_struct_array()
