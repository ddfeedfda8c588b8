"""Draw a bounded, deterministic sample of labelled texts for training a small classifier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from dockhour.literals import literal_table
from dockhour.llm.corpus import sanitize_text


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Each label gets an equal quota of texts and characters."""

    texts: int = 4_000
    characters: int = 12_000_000
    labels: int = 500
    longest_text: int = 200_000


def draw_sample(
    examples_df: DataFrame, limits: SampleLimits
) -> tuple[list[str], list[str]]:
    """Return a deduplicated, stratified sample of the ``text`` and ``label`` columns.

    Each label's texts are selected in hash order until its quota is reached, so the sample does
    not depend on partitioning or row order. Rows with a missing label or text are excluded. Texts
    longer than the per-label character quota or ``limits.longest_text`` are dropped, not truncated.
    """
    valid_df = examples_df.select(
        col("label").cast("string"), sanitize_text().alias("text")
    ).filter(col("label").isNotNull() & (col("text") != ""))
    hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    counts_df = valid_df.groupBy("label").agg(approx_count_distinct(hash_fraction))
    counts = counts_df.orderBy("label").limit(limits.labels + 1).collect()
    if len(counts) > limits.labels:
        raise ValueError(f"the examples have more than {limits.labels} labels")
    if not counts:
        return [], []
    max_texts = limits.texts // len(counts)
    max_characters = limits.characters // len(counts)

    # Downsample to about twice the quota during the scan to limit the rows shuffled and sorted.
    rates = [(label, 2 * max_texts / n_texts) for label, n_texts in counts]
    rates_df = literal_table(
        examples_df.sparkSession, rates, "label string, rate double"
    )
    candidates_df = valid_df.join(broadcast(rates_df), "label").filter(
        hash_fraction < col("rate")
    )
    label_window = Window.partitionBy("label").orderBy(hash_fraction, "text")
    within_length_limit = length("text") <= min(max_characters, limits.longest_text)
    ranked_df = (
        candidates_df.filter(within_length_limit)
        .distinct()
        .withColumns(
            {
                "place": row_number().over(label_window),
                "used": F.sum(length("text")).over(label_window),
            }
        )
    )
    sampled_df = ranked_df.filter(
        (col("place") <= max_texts) & (col("used") <= max_characters)
    )
    rows = sorted(sampled_df.select("place", "label", "text").collect())
    return [row.text for row in rows], [row.label for row in rows]
