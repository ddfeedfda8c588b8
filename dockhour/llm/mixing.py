"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source contributes as many full epochs as fit within its target. The remainder is filled by
weighted sampling without replacement: each document gets an exponential key divided by its quality
weight, and documents are selected in key order until their cumulative size reaches the remainder.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from dockhour.literals import literal_table
from dockhour.llm.corpus import (
    split_on_whitespace,
    row_key,
    replicate_rows,
    sanitize_text,
)
from dockhour.storage import checkpoint

MAX_EPOCHS = 3
MAX_SOURCES = 100_000
MIN_QUALITY = 1e-6
SEED = 42

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights 1, 2, 3, 1, ... to the sources in code-point order, with null last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}


def prose_quality_weight() -> Column:
    """Return a cheap quality weight: 1 for plain prose, 0.5 at one markup symbol per 100 bytes."""
    n_symbols = regexp_count(sanitize_text(), lit(r"[#*$%&|<>]"))
    return 1 / (1 + 100.0 * n_symbols / greatest(octet_length("text"), lit(1)))


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``share`` of the total size by weight, redistributing excess over ``max_epochs``."""
    if share < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the share and the weights must not be negative")
    active = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(share) * sum(sizes.values())
    weight_left = sum(active.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(active, key=lambda source: sizes[source] / active[source]):
        targets[source] = min(
            budget * active[source] / weight_left, max_epochs * sizes[source]
        )
        budget = budget - targets[source]
        weight_left = weight_left - active[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights = cycling_weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's ``size``, ``source_size``, ``target``, size ``taken`` and ``copies``.

    ``weights`` is a mapping from source to weight, or a callable that builds one from the list of
    sources. Sources without a weight are not sampled. ``size`` defaults to the word count and
    ``quality`` to ``prose_quality_weight``. A source's sampled size differs from its target by at
    most half the size of its largest document. Sampling keys are derived from row hashes, so the
    result is deterministic regardless of partitioning.

    Null is treated as a separate source, and more than ``MAX_SOURCES`` sources raise ValueError.
    Null and empty texts have size 0 and are never sampled; long texts are never truncated.
    Duplicate rows are counted separately, null ids get no special handling, and a null or
    non-positive quality becomes ``MIN_QUALITY``. Other columns are ignored, and empty input
    returns no rows.
    """
    size = (
        F.size(array_remove(split_on_whitespace(sanitize_text()), ""))
        if size is None
        else size
    )
    quality = prose_quality_weight() if quality is None else quality
    keyed = checkpoint(
        docs.select(
            row_key(docs),
            col("source").cast("string"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            _exponential_key(row_key(docs), quality, seed).alias("key"),
        )
    )
    budgets = _source_budgets(keyed, weights, share, max_epochs)
    rows = keyed.join(broadcast(budgets), col("source").eqNullSafe(col("name")))
    is_sampled = col("size_before") + col("size") / 2 < col("remainder")
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("long")).otherwise(0)
    return _with_preceding_size(rows).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "row_key",
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Replicate each row by its ``copies`` count from ``plan_mix``, preserving all columns."""
    return replicate_rows(docs, plan_mix(docs, **options))


def _exponential_key(row_id: Column, quality: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), row_id), 12) + 0.5) / 2.0**52
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return -ln(uniform) / least(weight, lit(1 / MIN_QUALITY))


def _source_budgets(
    keyed: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source, with its target split into full ``epochs`` and a ``remainder``."""
    per_source = keyed.groupBy("source").agg(F.sum("size"), count("*"))
    totals = per_source.orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    sizes = {source: size for source, size, _ in totals}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = source_targets(sizes, weights, share, max_epochs)
    budgets = []
    for i, (source, size, n_rows) in enumerate(totals):
        epochs, remainder = divmod(targets[source], size or 1)
        budgets.append(
            (i, source, n_rows, size, float(targets[source]), epochs, float(remainder))
        )
    return literal_table(
        keyed.sparkSession,
        budgets,
        "source_no int, name string, n_rows long, source_size long, "
        "target double, epochs long, remainder double",
    )


def _with_preceding_size(rows: DataFrame) -> DataFrame:
    """Add ``size_before``, the exclusive running total of ``size`` per source in key order.

    Keys are bucketed to avoid shuffling a whole source into one partition. The density of log(key)
    is below 1 for any weights, so buckets of width 1 / sqrt(n) are expected to hold fewer than
    sqrt(n) rows. Each bucket is sorted independently.
    """
    bucketed = rows.withColumn("slice", floor(ln("key") * sqrt("n_rows")))
    preceding = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy("source_no").orderBy("slice").rowsBetween(*preceding)
    )
    bucket_window = Window.partitionBy("source_no", "slice").orderBy("key", "row_key")
    subtotals = bucketed.groupBy("source_no", "slice").agg(F.sum("size").alias("size"))
    bucket_offsets = subtotals.select(
        "source_no",
        "slice",
        zeroifnull(F.sum("size").over(offset_window)).alias("start"),
    )
    offset_in_bucket = zeroifnull(
        F.sum("size").over(bucket_window.rowsBetween(*preceding))
    )
    joined = bucketed.join(bucket_offsets, ["source_no", "slice"])
    return joined.withColumn("size_before", col("start") + offset_in_bucket)
