"""Parse snapshots of the live General Bikeshare Feed Specification (GBFS) feed.

Files are named ``station_<kind>_<source>_<yyyyMMddTHHmmssZ>.json``. The source and timestamp
identify a fetch. Each fetch also writes a ``_meta_`` file listing the sources that failed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from dockhour.functions.parsing import finite_number, whole_number, with_json_document
from dockhour.schemas import struct, text_struct

_FETCH_PATTERN = r"(?s)^(.+)_((?!0000)\d{8}T\d{6})Z\z"
_COMPACT_TIME_PATTERN = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"


def _parse_text(value: Column) -> Column:
    return value


def _parse_count(value: Column) -> Column:
    return whole_number(value).try_cast("int")


STATION_FIELDS = {
    "status": {
        "station_id": _parse_text,
        "num_bikes_available": _parse_count,
        "num_docks_available": _parse_count,
        "last_reported": whole_number,
    },
    "information": {
        "station_id": _parse_text,
        "name": _parse_text,
        "lat": finite_number,
        "lon": finite_number,
        "capacity": _parse_count,
    },
}


def _parse_documents(files: DataFrame, prefix: str, schema: DataType) -> DataFrame:
    """Parse JSON files with ``prefix`` into ``document`` and add fetch metadata from their names."""
    file_name = col("file_name")
    documents = with_json_document(
        files.filter(file_name.startswith(prefix) & file_name.endswith(".json")), schema
    )
    fetch_id = regexp_extract(file_name, rf"(?s)^{prefix}(.*)\.json\z", 1)
    timestamp = regexp_replace(
        regexp_extract(fetch_id, _FETCH_PATTERN, 2),
        _COMPACT_TIME_PATTERN,
        "$1-$2-$3 $4:$5:$6",
    )
    return documents.withColumns(
        {
            "fetch": fetch_id,
            "source": regexp_extract(fetch_id, _FETCH_PATTERN, 1),
            "fetched_at": timestamp.try_cast("timestamp_ntz"),
        }
    )


def parse_snapshots(files: DataFrame, feed_type: str) -> DataFrame:
    """Return fetch metadata and ``stations`` (null if malformed) for each ``feed_type`` file."""
    stations_type = ArrayType(text_struct(*STATION_FIELDS[feed_type]))
    schema = struct(last_updated=StringType(), data=struct(stations=stations_type))
    return _parse_documents(files, f"station_{feed_type}_", schema).select(
        "file_name",
        "fetch",
        "source",
        "fetched_at",
        whole_number(col("document.last_updated")).alias("last_updated"),
        col("document.data.stations").alias("stations"),
    )


def parse_failed_fetch_attempts(files: DataFrame) -> DataFrame:
    """Return one row per fetch and source that failed before ``source`` responded.

    These rows have an ``error`` and the ``status`` ``after_failure``. A fetch that succeeded on
    the first attempt yields one ``ok`` row; malformed metadata JSON yields one ``unreadable`` row.
    """
    metadata = _parse_documents(
        files, "_meta_", struct(errors=MapType(StringType(), StringType()))
    )
    failures = explode_outer("document.errors").alias("failed_source", "error")
    status = (
        when(col("document").isNull(), "unreadable")
        .when(size("document.errors") > 0, "after_failure")
        .otherwise("ok")
    )
    return with_fetch_time(metadata).select(
        "fetched_at", "source", status.alias("status"), failures
    )


def with_fetch_time(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots whose file name contains a source and a valid timestamp."""
    return snapshots.filter(col("fetched_at").isNotNull())


def unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the names of files with malformed JSON or missing ``data.stations``."""
    return snapshots.filter(col("stations").isNull()).select("file_name")


def explode_snapshot_stations(snapshots: DataFrame, feed_type: str) -> DataFrame:
    """Explode ``stations`` into typed rows, each with its 1-based ``position`` in the array."""
    exploded = snapshots.select("*", posexplode("stations").alias("index", "station"))
    return exploded.select(
        "file_name",
        (col("index") + 1).alias("position"),
        "fetch",
        "source",
        "fetched_at",
        "last_updated",
        *[
            parse(col("station")[name]).alias(name)
            for name, parse in STATION_FIELDS[feed_type].items()
        ],
    )
