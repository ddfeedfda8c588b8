"""Feature hashing for words and their character n-grams."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dockhour.llm.batches import lengths_to_offsets

# The 64-bit golden ratio constant, whose multiples are evenly distributed in the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_buckets(words: pa.Array, bucket_bits: int) -> np.ndarray:
    """Hash each word to a bucket, deterministically across machines."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, _as_bytes(words)), np.uint64, len(words)
    )
    return (hashes >> np.uint64(64 - bucket_bits)).astype(np.intp)


def hash_ngrams(
    words: pa.Array, orders: Sequence[int], bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of each ``<word>`` as a flat array, and per-word offsets."""
    delimited = b"<" + b"><".join(_as_bytes(words)) + b">" if len(words) else b""
    code_points = np.frombuffer(delimited.decode().encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy() + 2
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )

    hashes = np.ones(len(code_points), np.uint64)
    buckets = np.empty((len(code_points), len(orders)), np.int32)
    for order in range(1, max(orders) + 1):
        next_chars = code_points[order - 1 :]
        hashes[: len(next_chars)] ^= next_chars
        hashes *= _HASH_MULTIPLIER
        if order in orders:
            buckets[:, orders.index(order)] = hashes >> np.uint64(64 - bucket_bits)
    counts = np.maximum(lengths[:, None] - np.array(orders) + 1, 0).sum(axis=1)
    return buckets[remaining_chars[:, None] >= orders].astype(
        np.intp
    ), lengths_to_offsets(counts)


def _as_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
