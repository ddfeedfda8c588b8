"""Run NumPy code on executors over size-bounded batches of complete texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockhour.llm.corpus import sanitize_text

CHUNK_BYTES = 2 * 2**20
MATCHES_AT_ONCE = 100_000


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[list[str]], Sequence],
    ddl: str,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Map each row of ``docs`` to its ``key`` and the ``ddl`` columns computed by ``batch_fn``.

    ``batch_fn`` receives lists of complete texts, with nulls as empty strings. No shuffle is
    needed, and other columns are not read.
    """
    texts = docs.select(key, sanitize_text().alias("text"))
    result_schema = StructType.fromDDL(ddl)
    schema = StructType([texts.schema[0], *result_schema])
    arrow_types = to_arrow_schema(result_schema).types

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, pc.binary_length(batch["text"]).to_numpy()):
                columns = map(
                    pa.array, batch_fn(chunk["text"].to_pylist()), arrow_types
                )
                yield pa.record_batch([chunk.column(0), *columns], schema.names)

    return texts.mapInArrow(map_partition, schema)


def split_batch(
    batch: pa.RecordBatch, row_bytes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``CHUNK_BYTES``, not counting each slice's last row."""
    _, chunk_starts = np.unique(
        lengths_to_offsets(row_bytes)[:-1] // CHUNK_BYTES, return_index=True
    )
    for start, stop in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    table: np.ndarray, columns: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the selected ``columns`` of ``table`` per segment; empty segments sum to zero."""
    nonempty = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty]
    sums = np.zeros((len(table), len(offsets) - 1), table.dtype)
    for row, row_sums in zip(table, sums):
        row_sums[nonempty] = np.add.reduceat(row.take(columns), starts)
    return sums


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_texts(texts: Sequence[str], pattern: regex.Pattern) -> TokenizedTexts:
    """Dictionary-encode all matches of ``pattern`` so that each distinct token is processed once.

    The pattern must not contain capture groups.
    """
    arrays = [pa.array([], pa.large_string())]
    counts = []
    for text in texts:
        match_arrays = [
            pa.array(matches, pa.large_string())
            for matches in _iter_match_batches(text, pattern)
        ]
        arrays += match_arrays
        counts.append(sum(map(len, match_arrays)))
    encoded = pa.concat_arrays(arrays).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        lengths_to_offsets(counts),
    )


def _iter_match_batches(text: str, pattern: regex.Pattern) -> Iterator[list[str]]:
    """Yield matches in batches to limit the Python strings held in memory for very long texts."""
    if len(text) <= CHUNK_BYTES:
        yield pattern.findall(text, concurrent=False)
        return
    match_iter = pattern.finditer(text)
    while matches := [match[0] for match in islice(match_iter, MATCHES_AT_ONCE)]:
        yield matches
