"""Detect licenses by sentence matching, using only DataFrame functions.

Based on German, Manabe and Inoue (2010): a text is split into sentences, each is normalized and
mapped to the ids of known license sentences, and the sequence of ids is matched against ordered
rules. Comment markers, line wrapping and spelling variants therefore do not affect the result,
while a missing or reordered clause does.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from dockhour.functions.parsing import evaluate_once
from dockhour.llm import license_rules
from dockhour.llm.corpus import sanitize_text
from dockhour.llm.cues import extract_required_literals
from dockhour.llm.license_rules import CATEGORIES, NOTICE, LicenseRule

NO_LICENSE = "none"

_SENTENCE_END = r"\.(?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*+\n"
_PUNCTUATION = r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)"
_PLUS_AFTER_VERSION = r"\+(?<=\d\+)"
_NEGATED_GRANT = (
    r"\b(?:not|never|no longer|isn t) (?:licensed|released|distributed|available) under"
)
_NEGATION_MARKER = "denied"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = license_rules.RULES,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, strictest ``category`` and ``sentence_ids`` per row.

    Sentence ids are in document order, and unrecognized sentences are skipped. Texts that are
    null, empty or have no license sentences get empty arrays and the category ``none``. Long
    texts are scanned in full. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows. No shuffle is required.
    """

    def passes_prefilter(text: Column) -> Column:
        return _may_match(text, sentences.values())

    lowercased = docs.select(
        "doc_id", evaluate_once(text=_normalize_spelling(sanitize_text()))
    )
    candidates = when(
        passes_prefilter(col("text")),
        F.filter(split("text", _SENTENCE_END), passes_prefilter),
    )
    normalized = transform(coalesce(candidates, array()), _normalize_sentence)
    sentence_ids = flatten(
        transform(normalized, lambda text: _match_sentence_ids(text, sentences))
    )
    tagged = lowercased.select("doc_id", evaluate_once(sentence_ids=sentence_ids))
    matched = tagged.select(
        "*", evaluate_once(found=_match_rules(col("sentence_ids"), rules))
    )
    strictest_category = get(lit(list(CATEGORIES)), array_min("found.strictness"))
    return matched.select(
        "doc_id",
        sort_array(array_distinct("found.license")).alias("licenses"),
        coalesce(strictest_category, lit(NO_LICENSE)).alias("category"),
        "sentence_ids",
    )


def _normalize_spelling(text: Column) -> Column:
    expanded = regexp_replace(lower(text), _PLUS_AFTER_VERSION, " or later ")
    return replace(expanded, lit("licence"), lit("license"))


def _normalize_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(regexp_replace(sentence, _PUNCTUATION, " "), " {2,}", " ")
    return regexp_replace(trim(cleaned), _NEGATED_GRANT, _NEGATION_MARKER)


def _may_match(text: Column, patterns: Iterable[str]) -> Column:
    """Build a prefilter that is false only if no pattern can match ``text`` once normalized.

    Expects spelling to be normalized already. Sentence normalization never merges runs of letters
    or digits, and the only word it adds is ``_NEGATION_MARKER``.
    """
    literals = {
        "" if literal in _NEGATION_MARKER else literal
        for pattern in patterns
        for literal in extract_required_literals(pattern)
    }
    minimal_literals = [
        literal
        for literal in sorted(literals)
        if not any(other in literal for other in literals - {literal})
    ]
    return exists(lit(sorted(minimal_literals, key=len)), text.contains)


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the ids of the patterns that match ``sentence``, ordered by position.

    There can be several, since a heading without a period merges with the next sentence.
    """

    def find_position(pattern: str) -> Column:
        start = regexp_instr(sentence, lit(rf"\b(?:{pattern})"))
        return when(_may_match(sentence, [pattern]), start).otherwise(0)

    match_positions = array(*map(find_position, sentences.values()))
    sentence_ids = lit(list(sentences))

    def order_ids_by_position(positions: Column) -> Column:
        starts = sort_array(array_distinct(array_remove(positions, 0)))
        return transform(
            starts,
            lambda start: element_at(
                sentence_ids, array_position(positions, start).cast("int")
            ),
        )

    return flatten(transform(array(match_positions), order_ids_by_position))


def _sequence_pattern(sentences: str) -> str:
    names = sentences.split()
    return "".join(
        f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>" for name in names
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the ``license`` and ``strictness`` of each matching rule.

    Rules are applied in order and match only sentence ids that earlier rules have not consumed.
    """
    notice_pattern = _sequence_pattern(NOTICE)
    rule_structs = array(
        *[
            struct(
                lit(rule.license).alias("license"),
                lit(CATEGORIES.index(rule.category)).alias("strictness"),
                lit(f"(?:{notice_pattern})?{_sequence_pattern(rule.sentences)}").alias(
                    "pattern"
                ),
            )
            for rule in rules
        ]
    )
    no_matches = F.slice(rule_structs, 1, 0)

    def make_state(remaining: Column, matched_rules: Column) -> Column:
        return struct(remaining.alias("rest"), matched_rules.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc.rest, rule.pattern, lit("<>"))
        next_state = make_state(remaining, concat(acc.found, array(rule)))
        return when(regexp_like(acc.rest, rule.pattern), next_state).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    matched_rules = aggregate(
        rule_structs, make_state(sequence, no_matches), apply_rule
    ).found
    return when(size(sentence_ids) > 0, matched_rules).otherwise(no_matches)
