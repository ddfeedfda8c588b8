"""Read Parquet and CSV tables, failing fast with a clear error when one is missing."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    struct,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockhour import storage
from dockhour.concurrency import run_together
from dockhour.errors import MissingInputError, require_columns
from dockhour.operators.cleaning import coerce_types, conform_schema, union_parts
from dockhour.schemas import INPUT_TABLES, text_struct

CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}


def scan_parquet(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read files, directories or globs that share a schema, optionally selecting ``columns``."""
    paths = [paths] if isinstance(paths, str) else paths
    for path in paths:
        storage.require_path(spark, path, "the table")
    df = spark.read.parquet(*paths)
    if columns is None:
        return df
    require_columns(df, columns, f"the table at {', '.join(paths)}")
    return df.select(*columns)


def with_reading_order(df: DataFrame, output_col: str = "reading_order") -> DataFrame:
    """Add a sort key of file path and row index for Parquet files without row IDs."""
    return df.withColumn(
        output_col, struct("_metadata.file_path", "_metadata.row_index")
    )


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header, casting to ``schema`` (null on failure) or else inferring types."""
    storage.require_path(spark, path, "the table")
    reader = spark.read.options(**CSV_DIALECT)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    raw_df = reader.csv(path, text_struct(*schema.names), enforceSchema=False)
    return coerce_types(raw_df, {field.name: field.dataType for field in schema})


def scan_monthly_parts(
    spark: SparkSession, table_dir: str, schema: StructType
) -> DataFrame:
    """Read the monthly Parquet partitions in ``table_dir`` as one table, handling schema drift.

    Each partition is a file or directory with one schema. Spark cannot merge integer and
    floating-point columns, so partitions are grouped by footer schema, with one scan per group.
    """
    paths = storage.matching_paths(spark, storage.join_path(table_dir, "*"))
    if not paths:
        raise MissingInputError(f"no monthly file was found in {table_dir}")
    partition_dfs = run_together(
        spark, [partial(spark.read.parquet, path) for path in paths]
    )
    paths_by_schema = defaultdict(list)
    for path, df in zip(paths, partition_dfs):
        paths_by_schema[df.schema].append(path)
    scans = [
        spark.read.schema(file_schema)
        .option("basePath", str(table_dir))
        .parquet(*group_paths)
        for file_schema, group_paths in paths_by_schema.items()
    ]
    return union_parts(scans, schema)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, either a Parquet file or a directory."""
    return storage.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, converting NaN to null."""
    schema = INPUT_TABLES[name]
    return conform_schema(
        scan_parquet(spark, table_path(data_dir, name), schema.names), schema
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw documents, repartitioning it if it has too few files to use all cores.

    Parsing costs far more than the compressed size suggests. Large tables are not shuffled.
    """
    documents = read_table(spark, data_dir, name)
    if not storage.needs_repartition(spark, table_path(data_dir, name)):
        return documents
    return documents.repartition(
        spark.sparkContext.defaultParallelism, documents.columns[0]
    )


def get_file_fingerprints(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file in a table to a change-detection fingerprint, reading only file metadata."""
    storage.require_path(spark, path, "the table")
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    file_fingerprint = concat_ws(" ", "length", unix_millis("modificationTime"), "path")
    return dict(files.select("path", file_fingerprint).collect())


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return one change-detection fingerprint for the given tables, reading only file metadata."""
    for path in paths:
        storage.require_path(spark, path, "the table")
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    n_files, combined_hash = files.agg(count("*"), bit_xor(file_hash)).first()
    return f"{n_files}:{combined_hash}"
