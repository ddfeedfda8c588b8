"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Candidates are hash-partitioned into shards and queries into blocks. Each block-shard pair forms a
tile of bounded size, which builds an inverted index of its shard with one posting list per term.
Each query accumulates the weighted postings of its terms into a dense score array and selects the
shard's top hits, which are then merged per query. Neither side is broadcast or collected.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from dockhour.llm.batches import lengths_to_offsets

TOP_K = 5
SCALE = 256
TILE_SIDE_ENTRIES = 2**20

_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Rows are dropped if the id is null, or if the vector is null or has a null or non-finite
    component. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = TOP_K,
    side_entries: int = TILE_SIDE_ENTRIES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Ties are broken by the smaller id,
    and self-matches are excluded. Missing components are treated as 0, so an empty vector always
    scores 0. Duplicate ids count once, with their highest score. If either input is empty, no rows
    are returned. Vectors whose score could overflow 64 bits raise an error. ``side_entries`` sets
    the number of components on each side of a tile and does not affect the result.
    """
    n_blocks, n_shards = (
        _required_partitions(df, side_entries) for df in (queries, candidates)
    )

    def hash_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")

    def all_partitions(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        tiled = df.select(
            "vec_id", "vector", block.alias("block"), shard.alias("shard")
        )
        # Fresh attribute ids avoid ambiguous columns when both sides come from the same DataFrame.
        return tiled.toDF(*tiled.columns).groupBy("block", "shard")

    blocks = group_by_tile(queries, hash_partition(n_blocks), all_partitions(n_shards))
    shards = group_by_tile(
        candidates, all_partitions(n_blocks), hash_partition(n_shards)
    )
    hits = blocks.cogroup(shards).applyInArrow(
        lambda q, c: _search_tile(q, c, k), _HIT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _required_partitions(df: DataFrame, side_entries: int) -> int:
    n_entries = df.agg(F.sum(size("vector") + 1)).first()[0] or 1
    return math.ceil(n_entries / side_entries)


def _non_zero_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of every non-zero component, in row order."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    weights = pc.list_flatten(table["vector"]).to_numpy()
    positions = np.flatnonzero(weights)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)[positions]
    return (
        row_indices,
        positions - lengths_to_offsets(lengths)[row_indices],
        weights[positions],
    )


def _build_posting_lists(shard: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the indices and weights of the shard rows that contain it."""
    rows, terms, weights = _non_zero_entries(shard)
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    split = partial(np.split, indices_or_sections=starts[1:])
    return dict(
        zip(unique_terms.tolist(), zip(split(rows[order]), split(weights[order])))
    )


def _max_norm(table: pa.Table) -> float:
    row_indices, _, weights = _non_zero_entries(table)
    return math.sqrt(
        np.bincount(row_indices, weights.astype(float) ** 2, minlength=1).max()
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if _max_norm(block) * _max_norm(shard) >= 2.0**63:
        raise OverflowError(
            "scores could exceed 64 bits; quantize with a smaller scale"
        )
    shard = shard.sort_by("vec_id")
    postings = _build_posting_lists(shard)
    ids, first_rows = np.unique(shard["vec_id"].to_numpy(), return_index=True)
    query_rows, terms, weights = _non_zero_entries(block)
    offsets = np.searchsorted(query_rows, np.arange(block.num_rows + 1))

    hits = {}
    for query_id, (start, stop) in zip(block["vec_id"].to_pylist(), pairwise(offsets)):
        scores = np.zeros(shard.num_rows, np.int64)
        for term, weight in zip(
            terms[start:stop].tolist(), weights[start:stop].tolist()
        ):
            if term in postings:
                rows, posting_weights = postings[term]
                np.add.at(scores, rows, weight * posting_weights)
        if len(ids) < len(scores):
            scores = np.maximum.reduceat(scores, first_rows)
        # Select k + 1 because one of the hits may be a self-match.
        top_indices = _top_k_indices(scores, k + 1)
        for vec_id, score in zip(
            ids[top_indices].tolist(), scores[top_indices].tolist()
        ):
            if vec_id != query_id:
                hits[query_id, vec_id] = max(score, hits.get((query_id, vec_id), score))
    hit_rows = np.array(
        [(*pair, score) for pair, score in hits.items()], np.int64
    ).reshape(-1, 3)
    return pa.table(list(hit_rows.T.copy()), ["query_id", "vec_id", "score"])
