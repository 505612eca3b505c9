"""Score document quality with boosted trees, using features extracted from the full text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tallyhouse.llm.arrays import TokenizedTexts, iter_chunk_slices, run_start_mask
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.trees import BoostedTrees, BoostingParams

MAX_TRAINING_ROWS = 50_000

_CHARACTER_CLASSES = {
    "symbol": "#*$%&|<>=+^~_\\{}[]",
    "upper": string.ascii_uppercase,
    "exclamation": "!?",
    "punctuation": ".,;:",
    "digit": string.digits,
    "line_break": "\n",
}

FEATURE_NAMES = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "stutter_share",
    "repeated_trigram_share",
    "repeated_word_share",
    "repeated_line_share",
    "short_word_share",
    "mean_word_bytes",
    "words",
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_rows` labels are sampled by hash, which bounds both the broadcast size and the
    features collected to the driver. Null ids and other label values are ignored, and duplicate
    rows count individually. With no training examples, every score is 0.5.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_rows)
    )

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURE_NAMES), features.ravel()
        )

    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("doc_id").alias("draw"),
            "quality",
            featurize("text").alias("values"),
        )
        .orderBy("draw", "quality", "values")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return BoostedTrees.fit(features, examples["quality"].to_numpy(), params)


def score_documents(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Add a `score` from 0 to 1 and a `predicted` label: 1 if `score >= threshold`, otherwise 0.

    Scores depend only on the text, so identical texts get identical scores. Null text is scored as
    empty. Rows are scored within their partitions, without a shuffle.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    scored = docs.withColumn("score", score(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text in `FEATURE_NAMES` order; all zeros for empty text."""
    chunks = [
        _compute_character_ratios(texts[rows]) | _compute_word_features(texts[rows])
        for rows in iter_chunk_slices(texts)
    ]
    return np.vstack(
        [np.column_stack([chunk[name] for name in FEATURE_NAMES]) for chunk in chunks]
    )


def _compute_character_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_index, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_index
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    lengths = pc.binary_length(texts).to_numpy()
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, lengths) + byte_to_class[data]
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    ratios = counts.T / np.maximum(lengths, 1)
    return {f"{name}_share": ratio for name, ratio in zip(_CHARACTER_CLASSES, ratios)}


def _compute_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    def mean_per_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        counts = np.bincount(text_indices, minlength=len(texts))
        return np.bincount(text_indices, values, len(texts)) / np.maximum(counts, 1)

    def duplicate_ratio(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(text_indices << 32 | values.astype(np.uint32))
        return mean_per_text(text_indices, ~run_start_mask(sorted_keys))

    words = TokenizedTexts.split(texts)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    lines = pc.split_pattern(texts, "\n")
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    return {
        "stutter_share": mean_per_text(
            words.texts, ~run_start_mask(words.texts, words.ids)
        ),
        "repeated_trigram_share": duplicate_ratio(words.texts, words.gram_hashes(3)),
        "repeated_word_share": duplicate_ratio(words.texts, words.ids),
        "repeated_line_share": duplicate_ratio(
            pc.list_parent_indices(lines).to_numpy(), line_ids
        ),
        "short_word_share": mean_per_text(words.texts, word_lengths <= 3),
        "mean_word_bytes": mean_per_text(words.texts, word_lengths),
        "words": np.diff(words.bounds),
    }
