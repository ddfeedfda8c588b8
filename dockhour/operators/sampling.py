"""Samples of exact size that do not depend on how the input is ordered or divided.

A sample is the rows with the smallest hashes of a unique key. ``orderBy(...).limit(n)`` would
pull all ``n`` rows through one task. Instead, a histogram of the hashes is narrowed down to the
``n``-th row, and the sample is then a plain filter: no row is sorted or shuffled.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockhour.functions.clock import timestamp_ntz_literal
from dockhour.functions.numbers import flag
from dockhour.schemas import KEY
from dockhour.storage import checkpoint

SEED = 42
HASH_BITS = 60
BITS_PER_PASS = 12
MAX_BOUNDARY_ROWS = 4_096
OVERSAMPLING_MARGIN = 0.1


@dataclass(frozen=True)
class HashOrder:
    """A pseudo-random order of rows: by a number of ``HASH_BITS`` bits, then by ``tie_break``."""

    number: Column
    tie_break: Sequence[str]

    @classmethod
    def seeded(cls, keys: Sequence[str], seed: int = SEED) -> "HashOrder":
        """The order that ``seed`` gives to rows with unique ``keys``."""
        return cls(shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - HASH_BITS), keys)

    def prefix(self, bits: int) -> Column:
        """The leading ``bits`` of the number."""
        return shiftright(self.number, HASH_BITS - bits)


class ExactSampler:
    """Finds the first rows in a hash order, overall or within a few strata.

    One pass counts every stratum. Each further pass narrows a boundary 4,096-fold, so that
    even a trillion rows take four passes over the key columns.
    """

    def __init__(
        self,
        df: DataFrame,
        order: HashOrder,
        stratum: Column | None = None,
        max_boundary_rows: int = MAX_BOUNDARY_ROWS,
    ):
        self._df = df
        self._order = order
        self._max_boundary_rows = max_boundary_rows
        self._stratum = lit(None).cast("int") if stratum is None else stratum
        self._histograms = defaultdict(dict)
        buckets = df.groupBy(self._stratum, order.prefix(BITS_PER_PASS)).count()
        for member, prefix, count in buckets.collect():
            self._histograms[member][prefix] = count

    def available(self, member: Hashable = None) -> int:
        """The number of rows in the stratum ``member``, or in the table if there are no strata."""
        return sum(self._histograms[member].values())

    def members(self) -> list[Hashable]:
        """The strata that hold a row."""
        return [member for member, histogram in self._histograms.items() if histogram]

    def first(self, n: int, member: Hashable = None) -> Column:
        """A condition that holds for exactly the first ``n`` rows of ``member``, or for all."""
        in_stratum = self._stratum.eqNullSafe(lit(member))
        if n >= self.available(member):
            return in_stratum
        if n <= 0:
            return lit(False)
        histogram = self._histograms[member]
        bits = BITS_PER_PASS
        while True:
            prefix, n = _find_row_bucket(histogram, n)
            boundary = self._df.filter(
                in_stratum & (self._order.prefix(bits) == prefix)
            )
            if histogram[prefix] <= self._max_boundary_rows or bits == HASH_BITS:
                break
            bits += BITS_PER_PASS
            histogram = dict(
                boundary.groupBy(self._order.prefix(bits)).count().collect()
            )
        place = struct(self._order.number.alias("number"), *self._order.tie_break)
        leading = boundary.select(place.alias("place")).orderBy("place").limit(n)
        last = leading.agg(F.max("place")).first()[0]
        return in_stratum & (
            place <= _struct_literal(last, leading.schema["place"].dataType)
        )


def _find_row_bucket(histogram: Mapping[int, int], n: int) -> tuple[int, int]:
    """The bucket that holds the ``n``-th row, and that row's number inside the bucket."""
    for prefix in sorted(histogram):
        if n <= histogram[prefix]:
            return prefix, n
        n -= histogram[prefix]
    raise RuntimeError("the table changed while it was being sampled")


def _struct_literal(values: Row, kind: StructType) -> Column:
    fields = [
        timestamp_ntz_literal(v) if isinstance(v, datetime) else lit(v) for v in values
    ]
    return struct(*fields).cast(kind.simpleString())


def sample_rows(
    df: DataFrame, n: int, keys: Sequence[str] = KEY, seed: int = SEED
) -> DataFrame:
    """Exactly ``n`` uniformly drawn rows, or all if there are fewer. ``keys`` must be unique."""
    return df.filter(ExactSampler(df, HashOrder.seeded(keys, seed)).first(n))


def sample_per_group(
    df: DataFrame, by: str, n: int, keys: Sequence[str] = KEY, seed: int = SEED
) -> DataFrame:
    """Exactly ``n`` uniformly drawn rows, or all, for each of the few values of ``by``."""
    sampler = ExactSampler(df, HashOrder.seeded(keys, seed), col(by))
    return df.filter(
        reduce(or_, [sampler.first(n, one) for one in sampler.members()], lit(False))
    )


def sample_stratified(
    df: DataFrame,
    flag_column: str,
    n: int,
    quota: int,
    keys: Sequence[str] = KEY,
    seed: int = SEED,
) -> DataFrame:
    """A sample of ``n`` rows, of which ``quota`` are drawn from those whose flag is 1.

    If flagged rows run short, other rows make up the difference, but not the other way around.
    """
    sampler = ExactSampler(
        df, HashOrder.seeded(keys, seed), flag(col(flag_column) == 1)
    )
    n_flagged = min(quota, n, sampler.available(1))
    return df.filter(sampler.first(n_flagged, 1) | sampler.first(n - n_flagged, 0))


def _prefilter_candidates(
    hashed: DataFrame, by: str, sizes: Mapping[Hashable, int]
) -> DataFrame:
    """Store the rows whose ``_number`` is small enough to be drawn, and few others.

    Hashes are uniform, so the ``n`` smallest lie below a bound that the row count predicts. If
    a stratum falls short all the same, the bounds are widened until none does.
    """
    available = dict(hashed.groupBy(by).count().collect())
    needed = {
        member: min(n, available[member])
        for member, n in sizes.items()
        if member in available
    }
    spare = OVERSAMPLING_MARGIN

    def is_candidate(member: Hashable) -> Column:
        share = needed[member] * (1 + spare) / available[member]
        is_small = (
            col("_number") < int(share * 2**HASH_BITS) if share < 1 else lit(True)
        )
        return (col(by) == member) & is_small

    while True:
        candidates = checkpoint(
            hashed.filter(reduce(or_, map(is_candidate, needed), lit(False)))
        )
        found = dict(candidates.groupBy(by).count().collect())
        if all(found.get(member, 0) >= n for member, n in needed.items()):
            return candidates
        spare *= 10


def sample_by_key_hash(
    df: DataFrame,
    by: str,
    sizes: Mapping[Hashable, int],
    preview_sizes: Mapping[Hashable, int],
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Per listed value of ``by``, the rows with the smallest MD5 of their keys joined by ``|``.

    Any other tool can repeat this choice. Adds ``key_hash``, and ``in_preview`` for the first
    ``preview_sizes`` rows. MD5 is costly, so the whole table is hashed only once.
    """
    key_text = concat_ws("|", *[col(key).cast("string") for key in keys])
    number = conv(substring("key_hash", 1, HASH_BITS // 4), 16, 10).cast("long")
    hashed = df.withColumn("key_hash", md5(key_text)).withColumn("_number", number)
    candidates = _prefilter_candidates(hashed, by, sizes)
    sampler = ExactSampler(
        candidates, HashOrder(col("_number"), ["key_hash", *keys]), col(by)
    )

    def among_first(limits: Mapping[Hashable, int]) -> Column:
        return reduce(
            or_, [sampler.first(n, member) for member, n in limits.items()], lit(False)
        )

    sample = candidates.filter(among_first(sizes))
    return sample.withColumn("in_preview", flag(among_first(preview_sizes))).drop(
        "_number"
    )
