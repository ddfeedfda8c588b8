"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from dockhour.llm.joins import lookup_join
from dockhour.storage import checkpoint

BATCHES_PER_CONTRACTION = 100

_EDGE_BYTES = 64
_EDGE_SCHEMA = "node long, root long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest id in its component; roots have no row.

    ``input_edges`` has two columns of non-null ids. Every step is checkpointed, and none collects
    a component or a node's neighbours: minima are aggregated and joined back with hot keys salted.
    """
    edges = _contract_edges(input_edges.toDF("node", "root"))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    neighbour_bounds = by_node.agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    return neighbour_bounds.filter("least < node AND least < greatest").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = lookup_join(
        edges, checkpoint(min_neighbours), "root", _EDGE_BYTES, spread_by="node"
    )
    return checkpoint(joined.select("node", coalesce("least", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = checkpoint(edges.groupBy("node").agg(F.min("root").alias("least")))
    joined = lookup_join(edges, min_neighbours, "node", _EDGE_BYTES, spread_by="root")
    return min_neighbours.union(joined.select("root", "least")).toDF("node", "root")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Link nodes to the smallest id in their local component, then deduplicate and checkpoint."""
    typed_edges = edges.select(col("node").cast("long"), col("root").cast("long"))
    return checkpoint(
        typed_edges.mapInArrow(_find_local_components, _EDGE_SCHEMA).distinct()
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, BATCHES_PER_CONTRACTION)):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batch_group).columns
        ]
        ids, codes = np.unique(np.concatenate(endpoints), return_inverse=True)
        pairs = codes.reshape(2, -1)
        roots = np.arange(len(ids))
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            pairs = roots[pairs]
        is_non_root = ids != ids[roots]
        yield pa.record_batch(
            [ids[is_non_root], ids[roots][is_non_root]], ["node", "root"]
        )
