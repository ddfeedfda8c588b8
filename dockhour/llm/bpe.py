"""Byte-pair encoding by forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token cannot be merged into one token, so the
position between them is a forced boundary. Words are split at all such boundaries, the fragments
are encoded independently, and their ids are concatenated. This produces the same ids as standard
BPE and allows each merge step to be vectorized across thousands of short fragments.
"""

import heapq
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from dockhour.llm.batches import (
    split_batch,
    tokenize_texts,
    map_texts,
    lengths_to_offsets,
    segment_indices,
)
from dockhour.llm.vocabulary import Vocabulary, merge_key

# Longer fragments would need too many vectorized steps, so they use a heap-based merge instead.
MAX_VECTORIZED_BYTES = 64

_TOMBSTONE = -1
_NO_MERGE = np.iinfo(np.int64).max


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, plus ``decoded`` if ``decode``.

    Each input row yields one row, including duplicates and null ids; other columns are ignored. A
    null or empty text has no ids. No special tokens are added, but any that appear literally in a
    text map to their ids. Runs in O(n log n) time in the text length, without a shuffle.
    """

    def encode_batch(texts: list[str]) -> list[pa.Array]:
        ids = encode_texts(texts, vocabulary)
        return [ids, decode_ids(ids, vocabulary)] if decode else [ids]

    ddl = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_texts(docs, encode_batch, ddl)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text for each row's ``ids``.

    Null and unknown ids are skipped, and a null list decodes to an empty string. If the tokenizer
    has no decoder, the raw token strings are joined with spaces.
    """
    ids = coalesce(col("ids").cast("array<int>"), F.array())
    ids_df = encoded.select("doc_id", ids.alias("ids"))
    schema = StructType([ids_df.schema["doc_id"]]).add("decoded", "string")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, pc.list_value_length(batch["ids"]).to_numpy()
            ):
                decoded = decode_ids(chunk["ids"], vocabulary)
                yield pa.record_batch([chunk["doc_id"], decoded], schema.names)

    return ids_df.mapInArrow(decode_partition, schema)


def encode_texts(texts: Sequence[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts as token ids, splitting on added tokens and applying BPE to the rest."""
    segments, segment_counts, added_ids, added_positions = [], [], [], []
    for text in texts:
        parts = vocabulary.added_pattern.split(text)
        added_ids += [vocabulary.added_ids[token] for token in parts[1::2]]
        added_positions += range(len(segments) + 1, len(segments) + 1 + len(parts) // 2)
        segments += parts[::2]
        segment_counts.append(len(parts) // 2 + 1)
    for normalize in vocabulary.normalizers:
        segments = [normalize(segment) for segment in segments]

    words = tokenize_texts(segments, vocabulary.word_pattern)
    word_ids, word_offsets = _encode_words(words.distinct, vocabulary)
    lengths = np.diff(word_offsets)[words.codes]
    ids = word_ids[segment_indices(word_offsets[words.codes], lengths)]

    segment_offsets = lengths_to_offsets(lengths)[words.offsets]
    first_segments = lengths_to_offsets(segment_counts)
    added_offsets = first_segments - np.arange(len(first_segments))
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets[first_segments] + added_offsets, pa.int32()),
        np.insert(ids, segment_offsets[added_positions], added_ids),
    )


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    """Decode each list of ids to text; invalid UTF-8 bytes become replacement characters."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
    tokens = vocabulary.spellings.take(pa.array(flat_ids, mask=is_unknown))
    valid_offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
    offsets = valid_offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, tokens.drop_null()),
        pa.scalar(vocabulary.separator, pa.large_binary()),
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def find_forced_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the byte boundaries in ``data`` that no token can span, including both ends."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.inner_pairs[data[:-1], data[1:]]
    return is_boundary


def _encode_words(
    words: pa.LargeStringArray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and each word's offset into them."""
    word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8, word_offsets[-1])
    symbols = vocabulary.byte_ids[data]
    last_positions = word_offsets[1:] - 1
    symbols[last_positions] = vocabulary.last_byte_ids[data[last_positions]]

    is_boundary = find_forced_boundaries(data, vocabulary)
    is_boundary[word_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_long = np.diff(boundaries) > MAX_VECTORIZED_BYTES
    _merge_vectorized(symbols, boundaries, ~is_long, vocabulary)
    if is_long.any():
        ranks = {key: rank for rank, key in enumerate(vocabulary.merge_keys.tolist())}
        merged_ids = vocabulary.merged_ids.tolist()
        for start, stop in zip(boundaries[:-1][is_long], boundaries[1:][is_long]):
            symbols[start:stop] = _merge_with_heap(
                symbols[start:stop].tolist(), ranks, merged_ids
            )
    keep_mask = symbols != _TOMBSTONE
    return (
        symbols[keep_mask].astype(np.int32),
        lengths_to_offsets(keep_mask)[word_offsets],
    )


def _merge_vectorized(
    symbols: np.ndarray,
    boundaries: np.ndarray,
    fragment_mask: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Merge the fragments selected by ``fragment_mask`` in place, one best pair each per step."""
    next_pos = np.arange(len(symbols)) + 1
    prev_pos = np.arange(len(symbols)) - 1
    next_pos[boundaries[1:] - 1] = prev_pos[boundaries[:-1]] = -1
    # Priority orders pairs by rank, then position, so the minimum is the leftmost best pair.
    priority = np.full(len(symbols), _NO_MERGE)

    def update_priorities(positions: np.ndarray) -> None:
        priority[positions] = _NO_MERGE
        pair_starts = positions[next_pos[positions] >= 0]
        ranks = vocabulary.ranks(symbols[pair_starts], symbols[next_pos[pair_starts]])
        priority[pair_starts] = np.where(
            ranks >= 0, ranks << 32 | pair_starts, _NO_MERGE
        )

    update_priorities(np.flatnonzero(np.repeat(fragment_mask, np.diff(boundaries))))
    starts = boundaries[:-1][fragment_mask]
    while len(starts):
        best = np.minimum.reduceat(priority, starts)
        starts = starts[best != _NO_MERGE]
        best = best[best != _NO_MERGE]
        left = best & 0xFFFFFFFF
        right = next_pos[left]
        symbols[left] = vocabulary.merged_ids[best >> 32]
        symbols[right], priority[right] = _TOMBSTONE, _NO_MERGE
        before, after = prev_pos[left], next_pos[right]
        next_pos[left], prev_pos[after[after >= 0]] = after, left[after >= 0]
        update_priorities(np.concatenate([left, before[before >= 0]]))


def _merge_with_heap(
    symbols: list[int], ranks: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Merge one fragment of any length, marking removed symbols with ``_TOMBSTONE``."""
    end = len(symbols)
    next_pos = array("i", range(1, end + 1))
    prev_pos = array("i", range(-1, end))
    heap = []

    def rank_at(pos: int) -> int | None:
        if pos < 0 or next_pos[pos] == end or symbols[pos] == _TOMBSTONE:
            return None
        return ranks.get(merge_key(symbols[pos], symbols[next_pos[pos]]))

    def push_candidate(pos: int) -> None:
        if (rank := rank_at(pos)) is not None:
            heapq.heappush(heap, rank * end + pos)

    for pos in range(end):
        push_candidate(pos)
    while heap:
        rank, left = divmod(heapq.heappop(heap), end)
        if rank_at(left) == rank:
            right = next_pos[left]
            symbols[left], symbols[right] = merged_ids[rank], _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)
    return symbols
