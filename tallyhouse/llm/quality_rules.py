"""Reject documents whose character or word distribution deviates from their language's profile.

A document's histograms of character classes and common words are compared with the profile using
the Jensen-Shannon distance, which ranges from 0 to 1. Short texts have noisy histograms, so those
below a minimum length are rejected outright and the rest get a margin for sampling error. Only
built-in DataFrame functions are used, and documents are scored within their input partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    grouping,
    least,
    lit,
    log2,
    median,
    nvl,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    prevent_inlining,
    make_temp_column_names,
    text_or_empty,
    with_non_inlined_columns,
    split_words,
)
from tallyhouse.llm.shuffles import checkpoint_and_release_shuffles

# The first character class covers most prose; its ASCII subset is a fast path. The next classes are
# uppercase letters, then digits and punctuation. Any other character counts as a symbol.
_PLAIN_ASCII_PATTERN = "[a-z ]+"
_PLAIN_TEXT_PATTERN = rf"[{WHITESPACE_CHARS}\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+"
_RARE_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]+",
    r"""[.,;:?'"()\p{N}\p{Pd}\p{Pi}\p{Pf}、。，]+""",
)
_CLASS_COUNT = len(_RARE_CLASS_PATTERNS) + 2
_NON_SYMBOL_PATTERN = "[^#*$%&|<>]+"
_FOLDS = 5


@dataclass(frozen=True)
class LanguageProfiles:
    """Reference profiles per `lang`: the `characters` histogram, `common_words` and `word_shares`.

    `any_language` is the fallback character histogram for languages without a profile, and
    `width` is the maximum number of common words per language.
    """

    languages: DataFrame
    any_language: list[float]
    width: int


def fit_language_profiles(
    docs: DataFrame, num_common_words: int = 12, min_documents: int = 10
) -> LanguageProfiles:
    """Fit a profile for each language with at least `min_documents`, using all of its documents.

    Each character class's share is its median across documents, so a minority of junk does not
    shift it. The common words are the most frequent alphabetic words. Their counts and shares are
    medians over five folds of the corpus. Identical texts hash to the same fold, so neither a large
    group of duplicates nor one very long text can dominate the profile.
    """
    length = col("length")
    shares = (
        F.round(count / length, 3)
        for count in _count_character_classes(length, col("unusual"))
    )
    char_stats = checkpoint_and_release_shuffles(
        docs.filter(text_or_empty() != "")
        .select(
            "lang",
            F.length(text_or_empty()),
            prevent_inlining(_strip_plain_characters(text_or_empty())),
        )
        .toDF("lang", "length", "unusual")
        .rollup("lang")
        .agg(
            grouping("lang").cast("boolean").alias("is_overall"),
            F.count("*").alias("documents"),
            array(*map(median, shares)).alias("characters"),
        )
    )
    char_profiles = char_stats.filter(col("documents") >= min_documents).select(
        "lang", "characters"
    )
    languages = char_profiles.join(_find_common_words(docs, num_common_words), "lang")
    overall_stats = char_stats.filter("is_overall").first()
    fallback_histogram = (
        overall_stats.characters if overall_stats else [1.0] * _CLASS_COUNT
    )
    return LanguageProfiles(
        checkpoint_and_release_shuffles(languages), fallback_histogram, num_common_words
    )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for keeping a document. Each distance gets a margin of `noise` / sqrt(words)."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.12
    max_word_distance: float = 0.2
    character_noise: float = 0.45
    word_noise: float = 1.5

    def apply(self, docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
        """Add count metrics, both distances, and the `base_failed` and `kept` flags.

        The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
        duplicate an earlier line) and `n_repeat_words` (words covered by repeated trigrams).
        `base_failed` flags texts that are too short or too repetitive, including null or empty ones.

        If `lang` is null or has no profile, `word_distance` is null and only the character distance
        is checked. Rows are scored independently, so null ids and duplicate rows need no special
        handling.
        """
        n_words = col("n_words")
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeated_percent * n_words
        )

        def is_within_threshold(
            distance_col: str, threshold: float, noise: float
        ) -> Column:
            max_distance = threshold + try_divide(lit(noise), sqrt(n_words))
            return coalesce(col(distance_col) <= max_distance, lit(True))

        passes_checks = (
            ~base_failed
            & is_within_threshold(
                "character_distance", self.max_character_distance, self.character_noise
            )
            & is_within_threshold(
                "word_distance", self.max_word_distance, self.word_noise
            )
        )
        return _with_quality_metrics(docs, profiles).withColumns(
            {"base_failed": base_failed, "kept": passes_checks}
        )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance; null if either histogram is null or all zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalize_counts(counts),
        _normalize_counts(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _find_common_words(docs: DataFrame, top_n: int) -> DataFrame:
    """Find the top `common_words` per `lang`; the last of the `word_shares` covers all others."""
    counts, folds = col("counts"), range(_FOLDS)
    frequencies = checkpoint_and_release_shuffles(
        docs.select(
            "lang", "text", pmod(xxhash64(text_or_empty()), lit(_FOLDS)).alias("fold")
        )
        .select("lang", "fold", explode(split_words(text_or_empty())).alias("word"))
        .groupBy("lang", "word")
        .agg(array(*(count_if(col("fold") == fold) for fold in folds)).alias("counts"))
    )
    totals = array(*(F.sum(counts[fold]) for fold in folds)).alias("totals")
    frequency_window = Window.partitionBy("lang").orderBy(
        _array_median_low(counts).desc(), "word"
    )
    share = _array_median_low(array_compact(zip_with(counts, "totals", try_divide)))
    return (
        frequencies.filter(col("word").rlike(r"^[\p{L}\p{M}]+\z"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= top_n)
        .join(frequencies.groupBy("lang").agg(totals), "lang")
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("word", share.alias("share")))).alias(
                "common"
            )
        )
        .select(
            "lang",
            col("common.word").alias("common_words"),
            _append_remainder(col("common.share"), lit(1)).alias("word_shares"),
        )
    )


def _with_quality_metrics(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    temp_cols = make_temp_column_names(
        docs, "lang", "usual", "common", "shares", "words", "unusual"
    )
    lang, char_shares, common_words, word_shares, words, rare_chars = map(
        col, temp_cols
    )
    class_counts_col, common_counts_col = make_temp_column_names(
        docs, "classes", "counts"
    )
    text = text_or_empty()
    n_words = size(words).cast("long")
    filtered_word_arrays = (
        array_remove(words, get(common_words, i)) for i in range(profiles.width)
    )
    # Higher-order functions do not support codegen, so compute these in a separate projection.
    codegen_columns = {
        "n_words": n_words,
        "word_chars": F.length(concat_ws("", words)).cast("long"),
        "n_symbols": F.length(regexp_replace(rare_chars, _NON_SYMBOL_PATTERN, "")).cast(
            "long"
        ),
        class_counts_col: array(*_count_character_classes(F.length(text), rare_chars)),
        common_counts_col: array(
            *(n_words - array_size(remaining) for remaining in filtered_word_arrays)
        ),
    }
    word_counts = _append_remainder(array_compact(common_counts_col), n_words)
    derived_columns = {
        "n_dup_lines": _count_duplicate_lines(text).cast("long"),
        "n_repeat_words": _words_in_repeated_trigrams(words).cast("long"),
        "character_distance": jensen_shannon_distance(
            col(class_counts_col), char_shares
        ),
        "word_distance": jensen_shannon_distance(word_counts, word_shares),
    }
    *profile_cols, words_col, rare_chars_col = temp_cols
    df = docs.join(profiles.languages.toDF(*profile_cols), col("lang") == lang, "left")
    df = df.withColumn(profile_cols[1], nvl(char_shares, lit(profiles.any_language)))
    token_columns = {
        words_col: split_words(text),
        rare_chars_col: _strip_plain_characters(text),
    }
    for columns in (token_columns, codegen_columns, derived_columns):
        df = with_non_inlined_columns(df, columns)
    return df.drop(*temp_cols, class_counts_col, common_counts_col)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` and its lambdas use it."""
    return transform(array(value), func)[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _array_median_low(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))


def _normalize_counts(counts: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return zip_with(
            values, array_repeat(_array_sum(values), size(values)), try_divide
        )

    return _evaluate_once(counts, divide_by_sum)


def _append_remainder(counts: Column, total: Column) -> Column:
    def append(values: Column) -> Column:
        return array_append(values, greatest(total - _array_sum(values), lit(0.0)))

    return _evaluate_once(counts.cast("array<double>"), append)


def _strip_plain_characters(text: Column) -> Column:
    return regexp_replace(
        regexp_replace(text, _PLAIN_ASCII_PATTERN, ""), _PLAIN_TEXT_PATTERN, ""
    )


def _count_character_classes(length: Column, rare_chars: Column) -> list[Column]:
    rare_count = F.length(rare_chars)
    rare_class_counts = (
        rare_count - F.length(regexp_replace(rare_chars, pattern, ""))
        for pattern in _RARE_CLASS_PATTERNS
    )
    symbol_count = F.length(
        regexp_replace(rare_chars, "|".join(_RARE_CLASS_PATTERNS), "")
    )
    return [length - rare_count, *rare_class_counts, symbol_count]


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Count words in repeated trigrams: sort by hash to find candidates, then by text to verify."""

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def pack_hash_and_position(_word: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def resolve_trigram(key: Column) -> Column:
        start = pmod(key, lit(2**32)).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        next_starts = F.slice(starts, 2, size(starts))
        covered_counts = zip_with(
            starts,
            next_starts,
            lambda start, next_start: least(next_start - start, lit(3)),
        )
        return _array_sum(covered_counts)

    candidates = _filter_duplicate_entries(
        transform(words, pack_hash_and_position), lambda key: shiftright(key, 32)
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, resolve_trigram), lambda entry: entry["words"]
    )
    return _evaluate_once(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep entries whose key occurs more than once. That key must be their primary sort key."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def equals_next(i: Column) -> Column:
            return key_fn(get(sorted_entries, i)) == key_fn(get(sorted_entries, i + 1))

        pair_starts = F.filter(sequence(lit(0), size(sorted_entries)), equals_next)
        indices = flatten(transform(pair_starts, lambda i: array(i, i + 1)))
        return transform(array_distinct(indices), lambda i: get(sorted_entries, i))

    return _evaluate_once(sort_array(entries), select_duplicates)
