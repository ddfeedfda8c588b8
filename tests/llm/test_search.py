"""Tests for top-k search against brute-force and SQL reference implementations."""

import math
import random

import duckdb
import pytest
from pyspark.errors import PythonException

from dockhour.literals import literal_table
from dockhour.llm import jobs, search
from tests.building import collect_sorted_rows
from tests.comparison import assert_same_table
from tests.llm.building import get_physical_plan

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = {
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        }
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("side_entries", [150, search.TILE_SIDE_ENTRIES])
def test_top_k_matches_brute_force_regardless_of_tile_size(spark, side_entries):
    rng = random.Random(0)
    rows = [
        (n, rng.choices([0, 0, 0, -2, 1, 3], k=rng.randrange(9)))
        for n in range(-20, 120)
    ]
    rows += [(n, [3, 3, 0, 1]) for n in range(120, 190)]
    queries, candidates = rows[::4], rows + rows[:30]
    input_dfs = [
        literal_table(spark, input_rows, VECTORS_SCHEMA)
        for input_rows in (queries + queries[:3], candidates)
    ]
    result_df = search.top_k_search(*input_dfs, side_entries=side_entries)
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k(queries, candidates, 5)
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_returns_all_candidates_when_fewer_than_k(spark):
    two_row_df, empty_df = (
        literal_table(spark, rows, VECTORS_SCHEMA)
        for rows in ([(1, [2]), (2, [-3])], [])
    )
    assert collect_sorted_rows(search.top_k_search(two_row_df, two_row_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        collect_sorted_rows(search.top_k_search(two_row_df, empty_df))
        == collect_sorted_rows(search.top_k_search(empty_df, two_row_df))
        == []
    )


def test_quantize_drops_invalid_vectors(spark):
    vectors = [[0.999, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    rows = [
        (n, vector, "clash", 0) for n, vector in [*enumerate(vectors), (None, [1.0])]
    ]
    df = literal_table(
        spark, rows, "vec_id long, embedding array<float>, vector string, x int"
    )
    assert collect_sorted_rows(search.quantize(df)) == [(0, [255, -1]), (5, [])]


def test_scores_are_exact_within_int64_and_raise_on_overflow(spark):
    in_range_df = literal_table(
        spark, [(1, [2**31 + 1]), (2, [2**31 + 3])], VECTORS_SCHEMA
    )
    assert search.top_k_search(in_range_df, in_range_df).first().score == (
        2**31 + 1
    ) * (2**31 + 3)
    overflow_df = literal_table(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        search.top_k_search(overflow_df, overflow_df).collect()


def test_nearest_embeddings_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(jobs.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_table(jobs.nearest_embeddings(spark, medium_dir), expected)
