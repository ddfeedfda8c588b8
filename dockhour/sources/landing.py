"""Ingest raw files from landing directories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    element_at,
    regexp_extract,
    split,
    try_validate_utf8,
    xxhash64,
)

from dockhour import storage
from dockhour.literals import literal_table
from dockhour.operators.cleaning import conform_schema
from dockhour.schemas import INPUT_TABLES

# File glob for each input table that stores one raw file per row.
LANDED_TABLES = {
    "status_files": "*.csv",
    "feed_snapshots": "*.json",
    "calendar_files": "*",
    "weather_responses": "*.json",
    "city_weather_responses": "*.json",
    "sensor_responses": "*.json",
}

# By default, file streams skip files over a week older than the latest, which would drop backfills.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}

METADATA_FILES_PER_WRITE = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def decoded(content: Column) -> Column:
    """Decode bytes as UTF-8, falling back to Latin-1 if they are invalid."""
    return coalesce(
        try_validate_utf8(content.cast("string")), decode(content, "ISO-8859-1")
    )


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream the files under ``landing_dir`` using the schema of one of the ``LANDED_TABLES``.

    API responses omit their request parameters, so the grid cell or site comes from the parent
    directory name, and the year from the first four-digit sequence in the file name. Spark skips
    empty files and names that start with an underscore.
    """
    file_name, parent_name = (
        element_at(split("path", "/"), index) for index in (-1, -2)
    )
    text = decoded(col("content"))
    reader = spark.readStream.options(
        recursiveFileLookup=True, pathGlobFilter=LANDED_TABLES[table]
    )
    files = reader.load(
        landing_dir, "binaryFile", _FILE_SCHEMA, **KEEP_OLD_FILES
    ).withColumns(
        {
            "file_name": file_name,
            "response_id": xxhash64(parent_name, file_name),
            "grid_cell": parent_name,
            "codi_estacio": parent_name,
            "request_year": regexp_extract(file_name, r"\d{4}", 0),
            "csv_text": text,
            "json_text": text,
            "ics_bytes": col("content"),
        }
    )
    return conform_schema(files, INPUT_TABLES[table])


def load_fetch_metadata(spark: SparkSession, landing_dir: str, table_dir: str) -> None:
    """Append new ``_meta_`` files from ``landing_dir`` and its direct subdirectories to a table.

    Spark's readers skip underscore-prefixed names, so these tiny files are read on the driver.
    """
    patterns = [
        storage.join_path(landing_dir, glob)
        for glob in ("_meta_*.json", "*/_meta_*.json")
    ]
    matches = [
        path
        for glob in patterns
        for path in storage.matching_paths(spark, glob, hidden=True)
    ]
    paths_by_name = {path.rsplit("/", 1)[1]: path for path in matches}
    schema = INPUT_TABLES["fetch_notes"]
    files = literal_table(spark, paths_by_name.items(), "file_name string, path string")
    if storage.exists(spark, table_dir):
        files = files.join(
            spark.read.schema(schema).parquet(table_dir), "file_name", "left_anti"
        )
    new_files = files.collect()
    for start in range(0, len(new_files), METADATA_FILES_PER_WRITE):
        batch = new_files[start : start + METADATA_FILES_PER_WRITE]
        records = [(name, storage.read_marker(spark, path)) for name, path in batch]
        literal_table(spark, records, schema.toDDL()).write.parquet(
            table_dir, mode="append"
        )
