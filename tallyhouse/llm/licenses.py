"""Detect each file's license from its own text, falling back to the nearest ancestor license file.

Candidate license notices are compared with templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. IDF weights come from the templates, so a file's result does not depend
on the rest of the corpus. Only built-in DataFrame functions are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import (
    prevent_inlining,
    record,
    make_temp_column_names,
    text_or_empty,
)
from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.llm.shuffles import salted_join, checkpoint_and_release_shuffles

# A line containing one of these keywords may be part of a license notice.
LICENSE_KEYWORD_PATTERN = (
    "(?i)licen[cs]|copyright|rights reserved|permission|public domain|redistribut|warrant"
    "|released under|distributed under"
)
_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-._][^/]*)?$"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Add `license`, its `similarity`, the `license_path` that declares it, and `inherited`.

    `files` needs a slash-separated `path` and a `text`; `templates` are (license, text) pairs.
    Notices are detected anywhere in the text. If a file or directory has several, the one matching
    the most template text wins, with ties broken by the last name in alphabetical order.

    If no license is found, the first three columns are null. Files with null or empty text can
    still inherit a license. A file with a null path belongs to no directory. Duplicate rows get the
    same result, and different texts with the same path are evaluated separately.
    """
    file_col, dir_col, declared_col, inherited_col = make_temp_column_names(
        files, "file", "folder", "own", "above"
    )
    file_key = struct("path", xxhash64(text_or_empty()).alias("version"))
    passages = _extract_candidate_passages(
        files.select(file_key, text_or_empty()).toDF("file", "text"), keyword_pattern
    )
    # Safe to broadcast: the index size is bounded by the templates.
    index = broadcast(
        checkpoint_and_release_shuffles(
            _build_template_index(files.sparkSession, templates)
        )
    )
    vectors = checkpoint_and_release_shuffles(
        _build_tfidf_vectors(passages, index, len(templates), min_similarity)
    )
    matches = checkpoint_and_release_shuffles(
        _match_templates(vectors.dropDuplicates(["key"]), index, min_similarity)
    )
    declared_df = checkpoint_and_release_shuffles(
        salted_join(vectors, matches, "key", col("file"))
        .groupBy("file")
        .agg(F.max(col("match").withField("path", col("file.path"))).alias("match"))
    )
    directories = checkpoint_and_release_shuffles(
        files.groupBy(_parent_directory(col("path")).alias("folder")).count()
    )
    inherited_df = directories.join(
        _find_nearest_license_files(directories, declared_df), "folder", "left"
    )
    inherited_df = checkpoint_and_release_shuffles(
        inherited_df.select("folder", struct("count", "match")).toDF(
            dir_col, inherited_col
        )
    )

    keyed_df = files.withColumns(
        {file_col: file_key, dir_col: _parent_directory(col("path"))}
    )
    keyed_df = salted_join(
        keyed_df, inherited_df, dir_col, col(file_col), size=f"{inherited_col}.count"
    )
    match = coalesce(declared_col, col(inherited_col)["match"])
    output_columns = {
        "license": match["license"],
        "similarity": match["similarity"],
        "license_path": match["path"],
        "inherited": isnull(declared_col) & match.isNotNull(),
    }
    joined_df = keyed_df.join(
        declared_df.toDF(file_col, declared_col), file_col, "left"
    )
    return joined_df.withColumns(output_columns).drop(
        file_col, dir_col, declared_col, inherited_col
    )


def _extract_candidate_passages(files: DataFrame, keyword_pattern: str) -> DataFrame:
    """Extract passages that may be license notices.

    Candidates are each keyword line (alone and with the next line), the header spanning all keyword
    lines, and the full text of license files.
    """
    text = col("text")
    lines = col("lines")
    keyword_indices = col("cued")
    is_license_file = col("file.path").rlike(_LICENSE_FILE_PATTERN)
    line_indices = transform(
        lines, lambda line, i: when(line.rlike(keyword_pattern), i)
    )
    header = F.slice(
        lines,
        array_min(keyword_indices) + 1,
        array_max(keyword_indices) - array_min(keyword_indices) + 2,
    )
    passages = concat(
        transform(keyword_indices, lambda i: lines[i]),
        transform(
            keyword_indices, lambda i: concat_ws("\n", lines[i], get(lines, i + 1))
        ),
        array(array_join(header, "\n"), when(is_license_file, text)),
    )
    return (
        files.filter(text.rlike(keyword_pattern) | is_license_file)
        .withColumn("lines", prevent_inlining(split(text, "\n")))
        .withColumn("cued", prevent_inlining(array_compact(line_indices)))
        .select("file", explode(array_distinct(array_compact(passages))).alias("text"))
    )


def _compute_term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the log-scaled `tf` per `key` and `term`, and each text's sum of tf `squares`.

    Terms are counted by sorting them within each row, which avoids shuffling the text.
    """
    text = regexp_replace(lower("text"), r"licen[cs]e[ds]?\b", "license")
    text = regexp_replace(text, r"(?<=\d)\.0\b", "")
    words = regexp_extract_all(text, lit(r"\p{L}+|\d+(\.\d+)?"), 0)
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    terms, ends = col("terms"), col("ends")
    run_ends = F.filter(
        sequence(lit(0), size(terms)),
        lambda end: (end > 0) & ~get(terms, end - 1).eqNullSafe(get(terms, end)),
    )
    counts = transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))
    sum_of_squares = aggregate(
        "counts", lit(0.0), lambda acc, n: acc + (1 + log(n)) ** 2
    )
    return (
        texts.select(key, prevent_inlining(words).alias("words"))
        .select(
            key,
            prevent_inlining(sort_array(concat("words", array_compact(bigrams)))).alias(
                "terms"
            ),
        )
        .withColumn("ends", prevent_inlining(run_ends))
        .withColumn("counts", prevent_inlining(counts))
        .withColumn("squares", prevent_inlining(sum_of_squares))
        .select(key, "squares", inline(arrays_zip(array_distinct(terms), "counts")))
        .toDF(key, "squares", "term", "count")
        .withColumn("tf", 1 + log("count"))
    )


def _idf(doc_frequency: Column, num_templates: int) -> Column:
    return 1 + log((1 + num_templates) / (1 + doc_frequency))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from `term` to its `idf` and L2-normalized template `postings`."""
    entries = posexplode(
        lit([list(entry) for entry in templates]).cast("array<array<string>>")
    )
    templates_df = spark.range(0, 1, 1, 1).select(entries.alias("number", "entry"))
    template = struct("number", col("entry")[0].alias("license")).alias("template")
    texts = templates_df.select(template, col("entry")[1].alias("text"))
    terms = _compute_term_frequencies(texts, "template")
    weight = col("tf") * col("idf")
    posting = struct("template.*", "norm", (weight / col("norm")).alias("unit_weight"))
    return (
        terms.withColumn(
            "idf", _idf(count("*").over(Window.partitionBy("term")), len(templates))
        )
        .withColumn(
            "norm", sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
        )
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("postings"))
    )


def _build_tfidf_vectors(
    passages: DataFrame, index: DataFrame, num_templates: int, min_similarity: float
) -> DataFrame:
    """Build a unit TF-IDF vector per `file` and passage, with its in-vocabulary `terms` and a `key`.

    The norm of the in-vocabulary part is an upper bound on cosine similarity, so passages where it
    falls below `min_similarity` are pruned.
    """
    passage = struct("file", xxhash64("text").alias("wording")).alias("passage")
    vocab_terms = col("known")

    def sum_squares(value_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            vocab_terms, lit(0.0), lambda acc, term: acc + value_fn(term) ** 2
        )

    def normalize_term(term: Column) -> Column:
        return record(
            term=term["term"], weight=term["tf"] * term["idf"] / col("length")
        )

    vocab_squared_norm = sum_squares(lambda term: term["tf"] * term["idf"])
    oov_squared_norm = (col("squares") - sum_squares(lambda term: term["tf"])) * _idf(
        lit(0), num_templates
    ) ** 2
    return (
        _compute_term_frequencies(passages.select(passage, "text"), "passage")
        .join(index.drop("postings"), "term")
        .groupBy("passage", "squares")
        .agg(sort_array(collect_set(struct("term", "tf", "idf"))).alias("known"))
        .withColumn(
            "length", prevent_inlining(sqrt(vocab_squared_norm + oov_squared_norm))
        )
        .filter(F.round(sqrt(vocab_squared_norm) / col("length"), 6) >= min_similarity)
        .select("passage.file", transform(vocab_terms, normalize_term).alias("terms"))
        .withColumn("key", unhex(sha2(to_json("terms"), 256)))
    )


def _match_templates(
    vectors: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best template `match`, if any, for each distinct vector's `key`."""
    # Round so that floating-point summation order cannot affect ties or the threshold check.
    cosine = F.round(F.sum(col("weight") * col("unit_weight")), 6)
    evidence = F.round(col("similarity") * col("norm"), 4).alias("evidence")
    best_match = max_by(
        struct(evidence, "similarity", "license"), struct("similarity", "number")
    )
    return (
        vectors.select("key", inline("terms"))
        .join(index, "term")
        .select("key", "weight", inline("postings"))
        .groupBy("key", "number", "license", "norm")
        .agg(cosine.alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("key")
        .agg(best_match.alias("match"))
    )


def _parent_directory(path: Column) -> Column:
    """Return the parent directory normalized to `/a/b/`, or an empty string for a null path."""
    normalized_path = regexp_replace(concat(lit("/"), path), r"/(\.?/)+", "/")
    return coalesce(regexp_extract(normalized_path, "(?s)^.*/", 0), lit(""))


def _find_nearest_license_files(
    directories: DataFrame, declared_df: DataFrame
) -> DataFrame:
    """Return the `match` of the nearest license file in each `folder` or its ancestors."""
    directory_licenses = checkpoint_and_release_shuffles(
        declared_df.filter(col("file.path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy(_parent_directory(col("file.path")).alias("ancestor"))
        .agg(F.max("match").alias("match"))
    )
    depths = sequence(lit(1), regexp_count("folder", lit("/")))
    path_prefix = call_function(
        "substring_index", col("folder"), lit("/"), col("depth")
    )
    ancestors = (
        directories.filter(col("folder") != "")
        .select("folder", explode(depths).alias("depth"))
        .withColumn("ancestor", concat(path_prefix, lit("/")))
    )
    return (
        salted_join(ancestors, directory_licenses, "ancestor", col("folder"))
        .groupBy("folder")
        .agg(max_by("match", "depth").alias("match"))
    )
