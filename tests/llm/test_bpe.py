"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
import random
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockhour.literals import literal_table
from dockhour.llm import batches, bpe
from dockhour.llm.vocabulary import UnsupportedTokenizerError, load_vocabulary
from tests.llm.building import (
    collect_sorted_by_id,
    get_physical_plan,
    prose,
    make_documents,
)

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's what they'd've said: 12,345.6!!",
    "<|endoftext|>",
    "a<|startoftext|><|endoftext|> b <|ENDOFTEXT|><|endoftext",
    "ΟΔΟΣ İstanbul ẞ e\u0301 Å ﬁ",
    "a\u00a0b\u0085c\u001cd\u200be\u3000f\x00g\ufeff",
    "日本語のテキスト 😀👩‍👩‍👧 हिन्दी",
    "x</w>y </w>",
    "a" * 1001 + " " + "ab" * 700 + "-" * 333,
    "".join(random.Random(1).choices("acgt", k=20_000)),
    prose(1, 2_000),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return load_vocabulary(path), Tokenizer.from_file(path)


def assert_same_as_library(texts, vocabulary, reference):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = bpe.encode_texts(texts, vocabulary)
    assert ids.to_pylist() == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == decoded


def test_matches_reference_on_edge_cases_batched_and_individually(both):
    for texts in [EDGE_CASE_TEXTS, *[[text] for text in EDGE_CASE_TEXTS]]:
        assert_same_as_library(texts, *both)


@settings(deadline=None, max_examples=150, derandomize=True)
@given(st.lists(st.text("aeinst'lT é1.!<|>\n日"), min_size=1, max_size=5))
def test_matches_reference_on_mixed_letters_punctuation_and_whitespace(both, texts):
    assert_same_as_library(texts, *both)


def test_matches_reference_on_assigned_code_points(both):
    excluded = ("Cn", "Cs", "Co")
    chars = [
        chr(c) for c in range(0x20000) if unicodedata.category(chr(c)) not in excluded
    ]
    assert_same_as_library([f"a{char}1{char}." for char in chars], *both)


def test_matches_reference_when_text_exceeds_chunk_size(both, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 100)
    monkeypatch.setattr(batches, "MATCHES_AT_ONCE", 7)
    assert_same_as_library(EDGE_CASE_TEXTS, *both)


def test_forced_boundaries_do_not_split_tokens(both):
    boundaries = bpe.find_forced_boundaries(
        np.frombuffer("the日".encode(), np.uint8), both[0]
    )
    assert list(np.flatnonzero(boundaries))[:2] == [0, 3]


def test_encodes_and_decodes_documents_without_shuffle(spark, both):
    vocabulary, reference = both
    encoded = bpe.encode_documents(
        make_documents(spark, [None, *EDGE_CASE_TEXTS]), vocabulary
    )
    expected = [
        reference.encode(text, add_special_tokens=False).ids
        for text in ["", *EDGE_CASE_TEXTS]
    ]
    assert [row.ids for row in collect_sorted_by_id(encoded)] == expected
    decoded = bpe.decode_documents(encoded, vocabulary)
    assert [
        row.decoded for row in collect_sorted_by_id(decoded)
    ] == reference.decode_batch(expected, False)
    assert "Exchange" not in get_physical_plan(decoded)


def test_null_and_unknown_ids_are_skipped(spark, both):
    rows = [(0, None), (1, [None, 500, -4, 10**6, 158])]
    encoded = literal_table(spark, rows, "doc_id long, ids array<int>")
    decoded = bpe.decode_documents(encoded, both[0])
    assert [row.decoded for row in collect_sorted_by_id(decoded)] == [
        "",
        both[1].decode([500, 158]),
    ]


def test_rejects_unsupported_normalizer(tokenizer_dir, tmp_path):
    spec = json.loads((tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Nmt"}})
    )
    with pytest.raises(UnsupportedTokenizerError, match="Nmt"):
        load_vocabulary(tmp_path / "other.json")
