"""Read a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

# The split that the format implies for a ByteLevel pre-tokenizer with ``use_regex``.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class UnsupportedTokenizerError(ValueError):
    """The tokenizer file asks for a step that would not be reproduced exactly."""


@dataclass(frozen=True)
class Vocabulary:
    """Everything that a task needs to encode and decode; a few megabytes."""

    added_ids: dict[str, int]
    added_pattern: regex.Pattern
    normalizers: list[Callable[[str], str]]
    word_pattern: regex.Pattern
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    inner_pairs: np.ndarray
    merge_keys: pd.Index
    merged_ids: np.ndarray
    spellings: pa.LargeBinaryArray
    separator: bytes

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair of ids in the list of merges; -1 if it has none."""
        return self.merge_keys.get_indexer(merge_key(left, right))


def merge_key(left, right):
    """One 64-bit integer for a pair of ids, or an array of them for arrays."""
    return left << 32 | right


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file on the submitting machine. Truncation and padding are not used."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model, added = spec["model"], spec["added_tokens"]
    if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)):
        raise UnsupportedTokenizerError("the model must be plain BPE")
    if any(token[option] for token in added for option in _UNSUPPORTED_TOKEN_OPTIONS):
        raise UnsupportedTokenizerError("added tokens must match as they are written")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise UnsupportedTokenizerError("the decoder must be ByteLevel or absent")

    ids = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    alphabet = _build_byte_alphabet()
    to_latin1 = {ord(letter): byte for byte, letter in enumerate(alphabet)}
    added_ids = {token["content"]: token["id"] for token in added}
    raw = {
        t: t.translate(to_latin1).encode("latin-1") for t in ids if t not in added_ids
    }
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]

    spellings = [None] * (max((ids | added_ids).values()) + 1)
    for token, number in (ids | added_ids).items():
        spellings[number] = (
            raw[token] if spec["decoder"] and token in raw else token.encode()
        )
    longest_first = sorted(added_ids, key=len, reverse=True)
    return Vocabulary(
        added_ids=added_ids,
        added_pattern=regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ),
        normalizers=[
            _build_normalizer(step)
            for step in _steps(spec["normalizer"], "normalizers")
        ],
        word_pattern=_build_word_pattern(
            _steps(spec["pre_tokenizer"], "pretokenizers")
        ),
        byte_ids=np.array([ids[letter] for letter in alphabet]),
        last_byte_ids=np.array([ids[letter + suffix] for letter in alphabet]),
        inner_pairs=_build_byte_pair_table(
            [token.removesuffix(suffix.encode()) for token in raw.values()]
        ),
        merge_keys=pd.Index(
            [merge_key(ids[left], ids[right]) for left, right in merges]
        ),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int64),
        spellings=pa.array(spellings, pa.large_binary()),
        separator=b"" if spec["decoder"] else b" ",
    )


def _build_byte_alphabet() -> list[str]:
    """The letter that stands for each byte: itself if visible, else the next from U+0100 on."""
    spare = map(chr, range(256, 512))
    letters = map(chr, range(256))
    return [
        letter if letter.isprintable() and letter != " " else next(spare)
        for letter in letters
    ]


def _build_byte_pair_table(tokens: list[bytes]) -> np.ndarray:
    """A 256 by 256 table of the byte pairs that stand side by side inside some token."""
    seen = np.zeros((256, 256), bool)
    for pair in {pair for token in tokens for pair in zip(token, token[1:])}:
        seen[pair] = True
    return seen


def _steps(stage: dict | None, members: str) -> list[dict]:
    if stage is None:
        return []
    return stage[members] if stage["type"] == "Sequence" else [stage]


def _lowercase_per_char(text: str) -> str:
    """Lower case without Python's special rule for a sigma at the end of a word."""
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            literal = content.replace("\\", r"\\")
            return partial(regex.sub, pattern, literal, concurrent=False)
    raise UnsupportedTokenizerError(f"the normalizer {step['type']} is not supported")


def _build_word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_SPLIT)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    raise UnsupportedTokenizerError(
        "the pre-tokenizer must be byte-level with one word pattern"
    )
