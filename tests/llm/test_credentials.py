"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import random
import re

from dockhour.llm import credentials, jobs
from tests.llm.building import collect_sorted_by_id, make_documents

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "MadeUp0/" * 5
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
BASE_PATTERNS = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

LINKS = {
    f"a word like {FAKE_OPAQUE_TOKEN} alone": [],
    "user=alice and https://example.org/docs": [],
    "pwd=a!b": [],
    f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_TOKEN}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_OPAQUE_TOKEN),
    ],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_TOKEN}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_OPAQUE_TOKEN}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_OPAQUE_TOKEN}{' ' * 200}{FAKE_ACCESS_KEY}": [
        ("opaque", FAKE_OPAQUE_TOKEN),
        ("access", FAKE_ACCESS_KEY),
    ],
    f"{FAKE_OPAQUE_TOKEN}{' ' * 201}{FAKE_ACCESS_KEY}": [
        ("opaque", FAKE_OPAQUE_TOKEN),
        ("access", FAKE_ACCESS_KEY),
    ],
    f"see https://example.org?{FAKE_OPAQUE_TOKEN}": [],
    "😀 Server=db.example.org;Uid=bob;Pwd=a!b;": [
        ("endpoint", "Server=db.example.org"),
        ("account", "Uid=bob"),
        ("passphrase", "Pwd=a!b"),
    ],
    "login: eve\npassword: notreal1": [
        ("account", "login: eve"),
        ("assign", "password: notreal1"),
    ],
    "postgres://dave:a!b@db.example.org/app": [("url_login", "dave:a!b")],
}


def reference_base_spans(text):
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for _, _, label in sorted(spans)]


def test_base_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", "MADEUP00", "0123456789ab", "abc", "user=", "x://"]
    texts = [
        None,
        "",
        FAKE_HEX_TOKEN,
        "token:token: abcdefg",
        "token='abcde",
        f"token={FAKE_HEX_TOKEN}",
    ]
    texts += [f"é{FAKE_HEX_TOKEN} " * 5_000]
    texts += ["".join(rng.choices(parts, k=150)) for _ in range(300)]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row, text in zip(
        collect_sorted_by_id(jobs.secret_scan(spark, str(tmp_path))), texts, strict=True
    ):
        expected = reference_base_spans(text)
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(BASE_PATTERNS))
        ]
        assert base_spans == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in BASE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_weak_matches_require_complementary_match_in_same_scope(
    spark, nothing_is_small
):
    rows = collect_sorted_by_id(credentials.find_secrets(make_documents(spark, LINKS)))
    actual = {
        text: [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(LINKS, rows)
    }
    assert actual == LINKS


def test_matches_in_same_scope_are_linked_at_any_distance(spark):
    filler = "RETRIES=3\n" * 5_000
    template = f"AWS_ACCESS_{{}}\n{filler}AWS_SECRET_ACCESS_KEY={{}}"
    cases = {
        template.format(
            f"KEY_ID={FAKE_ACCESS_KEY}", FAKE_OPAQUE_TOKEN
        ): template.format("[REDACTED]", "[REDACTED]"),
        f"pwd=a!b\n{filler}host=db.example.org": f"[REDACTED]\n{filler}host=db.example.org",
        f"{FAKE_ACCESS_KEY}\n{filler}\n{FAKE_OPAQUE_TOKEN}": f"[REDACTED]\n{filler}\n{FAKE_OPAQUE_TOKEN}",
        f"user={FAKE_OPAQUE_TOKEN}\n{filler}": f"user={FAKE_OPAQUE_TOKEN}\n{filler}",
        f"user={FAKE_OPAQUE_TOKEN}\n{filler}uid=bob": f"user=[REDACTED]\n{filler}[REDACTED]",
    }
    redacted_rows = collect_sorted_by_id(
        credentials.redact_secrets(make_documents(spark, cases))
    )
    assert [row.text for row in redacted_rows] == list(cases.values())


def test_redaction_replaces_merged_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "nothing to hide": "nothing to hide",
        FAKE_HEX_TOKEN: "[REDACTED]",
        f'\ufeff😀 token = "{FAKE_HEX_TOKEN}" é {FAKE_ACCESS_KEY}\ufeff!': '\ufeff😀 [REDACTED]" é [REDACTED]\ufeff!',
        "host=db.example.org user=bob pwd=a!b": "host=db.example.org [REDACTED] [REDACTED]",
        f"é {FAKE_HEX_TOKEN} " * 20_000: "é [REDACTED] " * 20_000,
    }
    docs = make_documents(spark, cases)
    redacted_df = credentials.redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(text, len(text or "")) for text in cases.values()]
    assert [
        (row.text, row.n_chars) for row in collect_sorted_by_id(redacted_df)
    ] == expected
