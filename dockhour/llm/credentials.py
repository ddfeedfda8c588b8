"""Detect secrets by linking the parts of a credential, using only DataFrame functions.

A credential has up to three parts: an access identifier, a secret and an endpoint. Strong patterns
are distinctive enough to always be reported. Weak patterns, such as a user name, a random-looking
token or a URL, are reported only when an interval join finds a complementary part elsewhere in
the same scope. A scope is a paragraph or a section of a configuration file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from dockhour.functions.parsing import evaluate_once
from dockhour.llm.corpus import pack_rows, row_key, sanitize_text
from dockhour.llm.joins import lookup_join
from dockhour.storage import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BREAK = "break"
PLACEHOLDER = "[REDACTED]"


class CredentialPattern(NamedTuple):
    """A regular expression for one part of a credential.

    Matches are leftmost and non-overlapping, and count only if they contain a match for ``check``.
    A pattern with ``needs`` is weak: it is reported only if its scope also contains a part with
    one of those roles.
    """

    name: str
    role: str
    pattern: str
    check: str = ""
    needs: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}"
_VALUE = r"""[^\s"',;\[]{3,}+"""

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"{_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        rf"^(?>{_ASSIGNMENT}).{{6}}",
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}"),
    CredentialPattern("url_login", SECRET, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@[\w\[])"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|login|uid|(?:client|key|app)_?id){_ASSIGNMENT_OPERATOR}{_VALUE}",
        needs=(SECRET,),
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        rf"(?<![A-Za-z])(?i:p(?:ass(?:word|wd|phrase)?|wd)){_ASSIGNMENT_OPERATOR}{_VALUE}",
        check=rf"^(?!{_ASSIGNMENT}[A-Za-z0-9+/_.=-]{{6,}}\z)",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![\w+/-])[\w+/-]{24,}+={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
        needs=(IDENTIFIER,),
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"""(?<![A-Za-z])(?:[A-Za-z]++://[^\s"'<>]++|(?i:host|server|endpoint){_ASSIGNMENT_OPERATOR}{_VALUE})""",
        needs=(SECRET,),
    ),
    CredentialPattern("scope", BREAK, r"\n[ \t\r]*+(?=\n|\[[\w .-]++\][ \t\r]*+\n)"),
)
BASE_KINDS = ("assign", "access", "hex")

_SPANS_TYPE = "array<struct<kind: string, role: string, start: long, end: long>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``role``, ``start``, ``end``).

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by ``CREDENTIAL_PATTERNS`` order, and spans of different kinds may overlap. Parts in the
    same scope are linked at any distance. Null and empty texts have no spans, and long texts are
    scanned in full. Duplicate rows and null ids are preserved. Other columns are ignored, and
    empty input returns no rows. Only offsets are shuffled, never texts or secrets.
    """
    return _with_spans(docs.select(row_key(docs)), docs).select(
        "row_key.doc_id", "spans"
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace detected secrets and identifiers with ``PLACEHOLDER``, keeping all rows and columns.

    Overlapping spans merge into one placeholder, and endpoints are not redacted. ``n_chars``, if
    present, is updated to match. Rows without findings, including null texts, are unchanged.
    """
    docs_with_spans = _with_spans(pack_rows(docs), docs)
    spans_to_redact = F.filter("spans", lambda span: span.role != ENDPOINT)
    annotated = docs_with_spans.select(
        "document", evaluate_once(hidden=spans_to_redact)
    )
    has_spans = size("hidden") > 0
    # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
    encoded = annotated.select(
        "document",
        evaluate_once(
            wide=when(has_spans, encode(sanitize_text("document.text"), "UTF-32")),
            starts=sort_array("hidden.start"),
            ends=sort_array(array_append("hidden.end", lit(0).cast("long"))),
        ),
    )
    redacted = encoded.select(
        "document", when(col("wide").isNotNull(), _redact_spans()).alias("text")
    )
    document = col("document").withField("text", coalesce("text", "document.text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", coalesce(length("text"), "document.n_chars")
        )
    return redacted.select(document.alias("document")).select("document.*")


def _redact_spans() -> Column:
    """Join the text segments between sorted span ends and starts with ``PLACEHOLDER``."""
    gaps = arrays_zip(
        col("ends").alias("first"),
        array_append("starts", (length("wide") / 4).cast("long")).alias("stop"),
    )
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def extract_segment(gap: Column) -> Column:
        segment_bytes = substring("wide", 4 * gap.first + 1, 4 * (gap.stop - gap.first))
        return decode(concat(byte_order_mark, segment_bytes), "UTF-32")

    valid_gaps = F.filter(gaps, lambda gap: gap.first <= gap.stop)
    return array_join(transform(valid_gaps, extract_segment), PLACEHOLDER)


def _with_spans(keyed_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the ``spans`` detected in ``docs`` onto ``keyed_rows`` by ``row_key``."""
    matches = checkpoint(_locate_matches(_find_matches(docs)))
    reported = matches.filter(size(_get_pattern_field("needs")) == 0).unionByName(
        _filter_linked_matches(matches)
    )
    sorted_matches = sort_array(collect_list(struct("start", "kind_no", "end")))
    spans = transform(
        sorted_matches,
        lambda match: struct(
            _get_pattern_field("name", match.kind_no),
            _get_pattern_field("role", match.kind_no),
            match.start,
            match.end,
        ),
    )
    findings = checkpoint(
        reported.groupBy("row_key").agg(spans.cast(_SPANS_TYPE).alias("spans"))
    )
    joined = lookup_join(
        keyed_rows, findings, "row_key", 96 * (size("spans").cast("long") + 1)
    )
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def _get_pattern_field(field: str, pattern_index: Column | str = "kind_no") -> Column:
    values = [getattr(spec, field) for spec in CREDENTIAL_PATTERNS]
    return get(
        lit([list(v) if isinstance(v, tuple) else v for v in values]), pattern_index
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match, with its ``length`` and ``gap`` from the pattern's previous match.

    Every link includes a secret, so weak identifiers, endpoints and scope boundaries are matched
    only in texts that contain a secret or a strong match.
    """

    def extract_matches(spec: CredentialPattern) -> Column:
        return zip_with(
            regexp_extract_all("text", lit(spec.pattern), 0),
            split("text", spec.pattern),
            lambda match, gap: struct(
                length(gap).alias("gap"),
                length(match).alias("length"),
                match.rlike(spec.check).alias("passes"),
            ),
        )

    prefilter_specs = [
        spec
        for spec in CREDENTIAL_PATTERNS
        if spec.role == SECRET or spec.name in BASE_KINDS
    ]
    texts = docs.select(row_key(docs), sanitize_text().alias("text"))
    candidates = texts.filter(
        col("text").rlike("|".join(spec.pattern for spec in prefilter_specs))
    )
    by_kind = candidates.select(
        "row_key",
        posexplode(array(*map(extract_matches, CREDENTIAL_PATTERNS))).alias(
            "kind_no", "matches"
        ),
    )
    exploded = by_kind.select(
        "row_key", "kind_no", posexplode("matches").alias("match_no", "match")
    )
    return exploded.select("row_key", "kind_no", "match_no", "match.*").filter(
        "length IS NOT NULL"
    )


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Return the matches that pass their check, with ``start``, ``end`` and ``scope`` index."""
    document_window = Window.partitionBy("row_key")
    kind_window = Window.partitionBy("row_key", "kind_no").orderBy("match_no")
    end = F.sum(col("gap") + col("length")).over(kind_window)
    spans = matches.distinct().withColumns({"end": end, "start": end - col("length")})
    is_break = _get_pattern_field("role") == BREAK
    scoped = spans.withColumn(
        "scope", count_if(is_break).over(document_window.orderBy("start"))
    )
    return scoped.filter(col("passes") & ~is_break).select(
        "row_key", "scope", "kind_no", "start", "end"
    )


def _filter_linked_matches(matches: DataFrame) -> DataFrame:
    """Keep weak matches that have a non-overlapping complementary match in the same scope.

    Only each role's minimum end and maximum start are needed, so a match joins to at most one
    row per required role, regardless of how many matches the scope contains.
    """
    join_keys = ["row_key", "scope", "role"]
    weak_matches = matches.withColumn("role", explode(_get_pattern_field("needs")))
    by_role = matches.withColumn("role", _get_pattern_field("role")).groupBy(join_keys)
    role_bounds = by_role.agg(
        F.min("end").alias("first_end"), F.max("start").alias("last_start")
    )
    is_disjoint = (col("first_end") <= col("start")) | (col("last_start") >= col("end"))
    return (
        weak_matches.join(role_bounds, join_keys)
        .filter(is_disjoint)
        .select(matches.columns)
        .distinct()
    )
