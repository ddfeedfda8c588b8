"""Corpus table readers and helpers for joining per-document results back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    replace,
    sequence,
    split,
    struct,
    xxhash64,
)

from dockhour import storage
from dockhour.sources.tables import scan_parquet, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# ASCII whitespace characters that delimit words, in addition to the space.
_NON_SPACE_WHITESPACE = "\t\n\v\f\r"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning only if it has too few files to use all cores."""
    path = table_path(data_dir, table_name)
    df = scan_parquet(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    return df.repartition(parallelism) if storage.needs_repartition(spark, path) else df


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on each ASCII whitespace character. The result may contain empty strings.

    Replacing and splitting on one character is several times faster than a regular expression.
    """
    for char in _NON_SPACE_WHITESPACE:
        text = replace(text, lit(char), lit(" "))
    return split(text, " ")


def row_key(docs: DataFrame) -> Column:
    """Build a compact join key that works even when ``doc_id`` is null or duplicated.

    Operators shuffle this key instead of the text. Only duplicate rows share a key.
    """
    content_cols = [
        col(name) for name in ("text", "lang", "source") if name in docs.columns
    ]
    digest = xxhash64(*content_cols, *[column.isNull() for column in content_cols])
    return struct("doc_id", digest.alias("digest")).alias("row_key")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct next to its ``row_key`` to avoid name collisions."""
    return docs.select(row_key(docs), struct("*").alias("document"))


def replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``row_key`` and repeat each row by the sum of its ``copies``."""
    totals = (
        copy_counts.filter(col("copies") > 0)
        .groupBy("row_key")
        .agg(F.sum("copies").alias("n"))
    )
    selected = pack_rows(docs).dropDuplicates(["row_key"]).join(totals, "row_key")
    return selected.select("document", explode(sequence(lit(1), "n"))).select(
        "document.*"
    )
