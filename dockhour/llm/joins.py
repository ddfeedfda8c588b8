"""Lookup joins that handle skewed join keys and lookup tables of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

MAX_BROADCAST_BYTES = 8 * 2**20
NUM_SALT_BUCKETS = 1024


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_bytes: Column | int,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a materialized ``lookup`` table that is unique on ``key``.

    The lookup table is broadcast only if its size, estimated from ``row_bytes`` per row, is small
    enough. Otherwise ``rows`` is salted by the ``spread_by`` column to mitigate skew, and each
    lookup row is replicated only for the salts that occur. Omit ``spread_by`` when the key
    already identifies a single document.
    """
    if (lookup.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, "left")
    if spread_by is None:
        return rows.join(lookup, key, "left")
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = salted_rows.select(key, "salt").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "salt"], "left").drop("salt")
