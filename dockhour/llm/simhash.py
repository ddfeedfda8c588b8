"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

If the 64 bits are split into k + 1 blocks, two fingerprints within Hamming distance k must match
on at least one block. Distinct fingerprints are self-joined on their blocks, and the distance is
verified in the join. Oversized buckets are split recursively on their remaining bits, so every
joined bucket is small and no matching pair is missed.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    struct,
    when,
)

from dockhour.literals import literal_table
from dockhour.llm.batches import map_texts
from dockhour.llm.components import connected_components
from dockhour.llm.corpus import row_key, replicate_rows
from dockhour.llm.joins import lookup_join
from dockhour.storage import checkpoint

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_BUCKET_SIZE = 512
SHINGLES_AT_ONCE = 2**15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed long: the bits set in over half its shingle hashes.

    Shingles are hashed with XXH64. Words are split on ASCII whitespace, and only A-Z is
    lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, shift, None) for shift in range(width)])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes, n_shingles = np.zeros(BITS, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * votes > n_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``row_key``.

    ``component_id`` is the smallest id in the row's connected component. Fingerprints are
    deduplicated before any join. Null and empty texts have fingerprint 0 and are matched like any
    other text, and long texts are not truncated. Rows with the same id share a component. A row
    with a null id adds no edges: it gets the component of its exact fingerprint, or null if there
    is none. Other columns are ignored, and empty input returns no rows.
    """

    def hash_batch(texts: list[str]) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts]]

    hashed = checkpoint(map_texts(docs, hash_batch, "bits long", key=row_key(docs)))
    with_ids = hashed.filter(col("row_key.doc_id").isNotNull())
    nodes = checkpoint(
        with_ids.groupBy("bits").agg(F.min("row_key.doc_id").alias("node"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(nodes, max_distance, max_bucket)
    )
    labels = nodes.join(roots, "node", "left").select(
        "bits", coalesce("root", "node").alias("component_id")
    )
    return lookup_join(
        hashed, checkpoint(labels), "bits", 64, spread_by="row_key"
    ).select(
        "row_key.doc_id",
        lower(lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows that have a null id and belong to no group are deduplicated by fingerprint.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    fallback_key = when(col("component_id").isNull(), col("fingerprint"))
    deduped = canonical.groupBy("component_id", fallback_key).agg(
        F.min("row_key").alias("row_key")
    )
    return replicate_rows(docs, deduped.select("row_key", lit(1).alias("copies")))


def find_near_duplicate_pairs(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``node`` pairs whose distinct ``bits`` are within Hamming distance ``max_distance``.

    A pair appears once per shared block. ``max_bucket`` bounds the comparisons per row and does
    not affect the set of pairs. Splitting terminates because a bucket with r unmasked bits cannot
    hold more than 2 ** r distinct fingerprints.
    """
    if max_bucket < 2**max_distance:
        raise ValueError("max_bucket must be at least 2 ** max_distance")
    bucketed = _assign_block_buckets(
        nodes.withColumn("mask", lit(0)), [0], max_distance
    )
    pairs = []
    while True:
        bucket_sizes = bucketed.groupBy("bucket").count()
        oversized = checkpoint(bucket_sizes.filter(col("count") > max_bucket))
        # Safe to collect: the number of masks depends on the block layout, not on the data size.
        masks = [
            mask for (mask,) in oversized.select("bucket.mask").distinct().collect()
        ]
        if not masks:
            return reduce(
                DataFrame.union, pairs, _verify_candidate_pairs(bucketed, max_distance)
            )
        flagged = lookup_join(bucketed, oversized, "bucket", 64, spread_by="bits")
        pairs.append(
            _verify_candidate_pairs(flagged.filter("count IS NULL"), max_distance)
        )
        to_split = flagged.filter("count IS NOT NULL").select(
            "node", "bits", "bucket.mask"
        )
        bucketed = checkpoint(
            _assign_block_buckets(to_split, masks, max_distance).distinct()
        )


def _refine_masks(mask: int, n_blocks: int) -> list[int]:
    """Return ``mask`` extended by each of ``n_blocks`` blocks of unmasked bits, as signed longs."""
    unmasked_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    bit_values = [-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in unmasked_bits]
    return [mask | sum(bit_values[block::n_blocks]) for block in range(n_blocks)]


def _assign_block_buckets(
    rows: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each row to one ``bucket`` per block of the bits not covered by its ``mask``."""
    splits = [
        (mask, child)
        for mask in masks
        for child in _refine_masks(mask, max_distance + 1)
    ]
    layout = literal_table(rows.sparkSession, splits, "mask long, finer long")
    block = col("bits").bitwiseAND(col("finer"))
    bucket = struct(col("finer").alias("mask"), block.alias("block"))
    return rows.join(broadcast(layout), "mask").select(
        "node", "bits", bucket.alias("bucket")
    )


def _verify_candidate_pairs(bucketed: DataFrame, max_distance: int) -> DataFrame:
    rows = bucketed.select("bucket", "node", "bits")
    candidates = rows.join(rows.toDF("bucket", "other", "other_bits"), "bucket")
    is_match = bit_count(col("bits").bitwiseXOR(col("other_bits"))) <= max_distance
    return candidates.filter((col("node") > col("other")) & is_match).select(
        "node", "other"
    )
