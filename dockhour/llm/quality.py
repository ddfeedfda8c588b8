"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules remove very short and very repetitive texts. Each remaining text is represented by
a feature vector of transformed statistics, and is rejected if its Mahalanobis distance from a
robust estimate for its group is too large. Length is not a feature, so no document is rejected for
being long. Only DataFrame functions are used.
"""

from string import ascii_lowercase, whitespace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    expr,
    length,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    when,
)

from dockhour.llm import robust
from dockhour.llm.corpus import split_on_whitespace, pack_rows, row_key, sanitize_text
from dockhour.llm.joins import lookup_join
from dockhour.storage import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CONFIDENCE = 1 - 1e-7


class Feature(NamedTuple):
    """A feature's SQL expression and the floor on its standard deviation within any group."""

    sql: str
    floor: float


# Square roots stabilize the variance of proportions, most of which are near zero in clean text.
FEATURES = (
    Feature("ln(word_chars / n_words)", 0.06),
    Feature("sqrt(n_symbols / word_chars)", 0.04),
    Feature("sqrt(n_capitals / word_chars)", 0.05),
    Feature("sqrt(n_non_letters / word_chars)", 0.06),
    Feature("sqrt(n_dup_lines / n_lines)", 0.12),
    Feature("sqrt(n_repeat_words / n_words)", 0.12),
)

# Pack each word trigram into a long, with the hash in the high bits and the position in the low
# bits, so that sorting makes equal hashes adjacent.
_HASHED_TRIGRAMS = """
    transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, at) -> shiftleft(bigint(hash(word, words[at + 1], words[at + 2])), 32) | at)
"""
# Build strings only for the few trigrams that share a hash, so collisions cannot affect the count.
_CANDIDATE_TRIGRAMS = """
    sort_array(transform(
        array_distinct(flatten(transform(
            filter(sequence(0, size(hashed)), i -> (get(hashed, i) ^ get(hashed, i + 1)) >> 32 = 0),
            i -> array(int(hashed[i] & 2147483647), int(hashed[i + 1] & 2147483647))))),
        at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS spelled, at AS at)))
"""
_REPEATED_WORD_COUNT = """
    size(array_distinct(flatten(transform(
        filter(suspects, (one, i) ->
            one.spelled IN (get(suspects, i - 1).spelled, get(suspects, i + 1).spelled)),
        one -> array(one.at, one.at + 1, one.at + 2)))))
"""


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``row_key``, ``group`` (language and source) and full-text counts.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by a word trigram that occurs more than once.
    """
    texts = docs.select(
        row_key(docs),
        struct("lang", "source").alias("group"),
        sanitize_text().alias("text"),
    )
    intermediate_columns = {
        "pieces": split_on_whitespace(col("text")),
        "words": array_remove("pieces", ""),
        "hashed": sort_array(expr(_HASHED_TRIGRAMS)),
        "suspects": expr(_CANDIDATE_TRIGRAMS),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        # Stripping a-z and whitespace leaves a short string, which makes the other counts cheap.
        "marks": regexp_replace("text", f"[{ascii_lowercase}{whitespace}]+", ""),
    }
    for name, column in intermediate_columns.items():
        texts = texts.withColumn(name, column)

    def count_marks_excluding(pattern: str) -> Column:
        return length(regexp_replace("marks", pattern, ""))

    counts = {
        "n_words": size("words"),
        "word_chars": length("text") - (size("pieces") - 1),
        "n_symbols": count_marks_excluding(r"[^#*$%&|<>]+"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(_REPEATED_WORD_COUNT),
        "n_lines": size("lines"),
        "n_capitals": count_marks_excluding(r"\P{Lu}+"),
        "n_non_letters": count_marks_excluding(r"[\p{L}\p{M}]+"),
    }
    return texts.select(
        "row_key",
        "group",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def assess_quality(docs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Return each row's counts, ``base_failed`` and ``kept`` flags, and robust ``distance``.

    A document is rejected if its squared distance exceeds the chi-square quantile at
    ``confidence``. Estimates are fitted on all documents that pass the fixed rules. Feature
    vectors are deduplicated first, so heavily duplicated documents cannot dominate the fit.

    Null and empty texts have no words, fail the fixed rules and have a null distance. Long texts
    are not truncated. A null language or source forms a separate group, and a group of one or two
    has no outliers. Duplicate rows and rows with null ids each produce an output row. Other
    columns are ignored, and empty input returns no rows.
    """
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    vector = array(*[expr(feature.sql) for feature in FEATURES])
    features = checkpoint(text_statistics(docs)).withColumns(
        {"base_failed": failed, "x": when(~failed, vector)}
    )
    points = checkpoint(
        features.filter(~col("base_failed")).select("group", "x").distinct()
    )
    estimates = robust.fit_mcd(points, [feature.floor for feature in FEATURES])
    is_inlier = col("distance2") <= robust.chi_square_quantile(
        confidence, len(FEATURES)
    )
    return robust.with_mahalanobis_distance(
        features, estimates, len(FEATURES), spread_by="row_key"
    ).select(
        "row_key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & is_inlier).alias("kept"),
        sqrt("distance2").alias("distance"),
        "row_key",
    )


def drop_low_quality(docs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving duplicates and all columns."""
    assessed = assess_quality(docs, confidence)
    rejected = checkpoint(
        assessed.filter(~col("kept")).select("row_key", "kept").distinct()
    )
    flagged = lookup_join(pack_rows(docs), rejected, "row_key", 96)
    return flagged.filter(col("kept").isNull()).select("document.*")
