"""Pearson and Spearman correlation matrices using pairwise-complete observations."""

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    rint,
    struct,
    when,
)

from dockhour.literals import literal_table
from dockhour.operators.cleaning import drop_null_rows
from dockhour.operators.moments import correlate_pairs
from dockhour.operators.ordering import add_cumulative_counts, rank_top_n
from dockhour.schemas import BIKES, DOCKS, HISTORY, OBS_COUNT, WEATHER
from dockhour.storage import checkpoint

SIGNAL_COLUMNS = (BIKES, DOCKS, OBS_COUNT, *WEATHER, *HISTORY)
TIE_DECIMALS = 9
MAX_BROADCAST_VALUES = 300_000

_MATRIX_SCHEMA = "column_a string, column_b string, n_pairs long, correlation double"


def _correlate(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute ``n_pairs`` and the Pearson ``correlation`` for each given pair of column indexes."""
    correlations = correlate_pairs(df, columns, pairs)
    pair_names = [
        (pair_id, columns[a], columns[b]) for pair_id, (a, b) in enumerate(pairs)
    ]
    pairs_df = literal_table(
        df.sparkSession, pair_names, "pair long, column_a string, column_b string"
    )
    return (
        pairs_df.join(broadcast(correlations), "pair", "left")
        .drop("pair")
        .fillna(0, ["n_pairs"])
    )


def pearson(df: DataFrame, columns: Sequence[str] = SIGNAL_COLUMNS) -> DataFrame:
    """Compute the Pearson correlation per ordered column pair, or null if either is constant."""
    upper_triangle = _correlate(
        df, columns, list(combinations_with_replacement(range(len(columns)), 2))
    )
    swapped_pair = struct(
        col("column_b").alias("column_a"), col("column_a").alias("column_b")
    )
    cells = array_distinct(array(struct("column_a", "column_b"), swapped_pair))
    return upper_triangle.select(inline(cells), "n_pairs", "correlation")


def find_top_correlations(
    df: DataFrame,
    target: str = BIKES,
    columns: Sequence[str] = SIGNAL_COLUMNS,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` columns by signed Pearson correlation with ``target``."""
    all_columns = list(dict.fromkeys([*columns, target]))
    correlations = _correlate(
        df,
        all_columns,
        [(index, all_columns.index(target)) for index in range(len(columns))],
    )
    per_column = correlations.select(
        col("column_a").alias("column_name"), "correlation"
    )
    return rank_top_n(per_column, [desc_nulls_last("correlation"), "column_name"], n)


def spearman(
    df: DataFrame,
    columns: Sequence[str] = SIGNAL_COLUMNS,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Compute the Spearman correlation per ordered column pair, using average ranks for ties.

    A value's rank depends on the paired column, because rows where that column is null are
    excluded. Ranks are therefore computed per distinct value and paired column, then joined back
    to the rows. Only distinct values are sorted.
    """
    indexes = range(len(columns))
    rounded = [rint(col(name).cast("double") * 10.0**TIE_DECIMALS) for name in columns]
    values = [value.alias(f"value{a}") for a, value in enumerate(rounded)]
    rows = checkpoint(df.select(monotonically_increasing_id().alias("row"), *values))
    ranks = checkpoint(_compute_pairwise_ranks(rows.drop("row")))
    totals = _rank_totals(ranks, indexes)

    rows = _with_ranks(rows, ranks, totals, max_broadcast_values)
    pairs = list(combinations(sorted(totals), 2))
    sum_exprs = [F.sum(col(f"ranks{a}")[b] * col(f"ranks{b}")[a]) for a, b in pairs]
    cross_products = dict(zip(pairs, rows.agg(array(*sum_exprs)).first()[0]))

    def compute_cell(a: int, b: int) -> tuple[int, float | None]:
        if a not in totals or b not in totals:
            return 0, None
        denominator = math.sqrt(totals[a].squares[b] * totals[b].squares[a])
        numerator = denominator if a == b else cross_products[min(a, b), max(a, b)]
        return totals[a].n_pairs[b], (
            max(-1.0, min(1.0, numerator / denominator)) if denominator else None
        )

    cells = [
        (columns[a], columns[b], *compute_cell(a, b))
        for a, b in product(indexes, indexes)
    ]
    return literal_table(df.sparkSession, cells, _MATRIX_SCHEMA)


def _with_ranks(
    rows: DataFrame, ranks: DataFrame, totals: dict[int, Row], max_broadcast_values: int
) -> DataFrame:
    """Add each column's ranks, using a broadcast join for frequent values and a shuffle otherwise.

    Columns with at most ``max_broadcast_values`` distinct values are broadcast in full. For the
    rest, only values in more than ``1 / max_broadcast_values`` of the non-null rows are broadcast.
    This bounds the broadcast size and keeps hot keys out of the shuffle join.
    """
    high_cardinality_indexes = [
        a for a, stats in totals.items() if stats.n_distinct > max_broadcast_values
    ]
    for a, stats in totals.items():
        lookup = ranks.filter(col("series") == a)
        if a in high_cardinality_indexes:
            lookup = lookup.filter(
                col("counts")[a] * max_broadcast_values > stats.n_pairs[a]
            )
        lookup = lookup.select("value", "ranks").toDF(f"value{a}", f"ranks{a}")
        rows = rows.join(broadcast(lookup), f"value{a}", "left")
    if not high_cardinality_indexes:
        return rows
    rare_ranks = _rare_cells(rows, high_cardinality_indexes).join(
        ranks.hint("merge"), ["series", "value"]
    )
    ranks_per_row = rare_ranks.groupBy("row").agg(
        map_from_entries(collect_list(struct("series", "ranks"))).alias("rare")
    )
    rank_exprs = {
        f"ranks{a}": coalesce(f"ranks{a}", col("rare")[a])
        for a in high_cardinality_indexes
    }
    return rows.join(ranks_per_row, "row", "left").withColumns(rank_exprs)


def _rare_cells(rows: DataFrame, columns: Sequence[int]) -> DataFrame:
    """Unpivot non-null values that have no ranks yet into ``row``, ``series`` and ``value``."""
    cells = [
        struct(
            lit(a).alias("series"),
            when(col(f"ranks{a}").isNull(), col(f"value{a}")).alias("value"),
        )
        for a in columns
    ]
    return drop_null_rows(rows.select("row", inline(array(*cells))), ["value"])


def _rank_totals(ranks: DataFrame, column_indexes: range) -> dict[int, Row]:
    """Collect each column's distinct count, pairwise row counts and sums of squared ranks.

    All-null columns are omitted.
    """
    counts = [col("counts")[index] for index in column_indexes]
    squares = [counts[index] * col("ranks")[index] ** 2 for index in column_indexes]
    per_column = ranks.groupBy("series").agg(
        count("*").alias("n_distinct"),
        array(*map(F.sum, counts)).alias("n_pairs"),
        array(*map(F.sum, squares)).alias("squares"),
    )
    return {stats.series: stats for stats in per_column.collect()}


def _compute_pairwise_ranks(rows: DataFrame) -> DataFrame:
    """Compute pairwise ``counts`` and ``ranks`` for each column (``series``) and ``value``.

    Both arrays are indexed by the paired column. Ranks are centred on the mean rank, so their
    sums of products need no further centring.
    """
    long_df = rows.select(
        "*", posexplode(array(*rows.columns)).alias("series", "value")
    )
    per_value = drop_null_rows(long_df, ["value"]).groupBy("series", "value")
    counts = per_value.agg(*[count(name).alias(name) for name in rows.columns])
    ranks = [
        col(f"{name}_before") + (col(name) - col(f"{name}_total")) / 2
        for name in rows.columns
    ]
    return add_cumulative_counts(counts, "series", "value", rows.columns).select(
        "series",
        "value",
        array(*rows.columns).alias("counts"),
        array(*ranks).alias("ranks"),
    )
