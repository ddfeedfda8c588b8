"""Parse status exports: CSV files with one report per line and varying headers.

Spark's CSV reader maps columns by position for a whole scan. This module attaches each file's
header layout to its lines instead, so files with different headers can be read in one pass.

Both readers return one row per line, with these columns:

- ``file_name``, and ``has_clock``: whether the header includes ``last_reported``;
- ``is_line``: false for the header row, which is kept so files without data still appear;
- ``is_complete``: true for a data line with ``has_clock`` and as many fields as the header;
- the ``REPORT_FIELDS`` as integers, null if missing or unparseable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    translate,
    when,
)

from dockhour import storage
from dockhour.functions.numbers import total
from dockhour.functions.parsing import (
    csv_fields,
    parse_csv_header,
    evaluate_once,
    parse_integer,
)
from dockhour.operators.rollup import hourly_rollup, is_valid_report
from dockhour.schemas import COUNTS, OBS_COUNT, STATION

# The declared schema of a report line. Every field is a bigint.
REPORT_FIELDS = (STATION, "last_reported", *COUNTS)
UNKNOWN_MONTH = 0
MAX_BROADCAST_HEADERS = 100_000
LINES_PER_BLOCK = 10_000

_BYTE_ORDER_MARK = "\ufeff"


def file_month(file_name: Column) -> Column:
    """Extract yyyymm from a name like ``2024_03_status.csv``, defaulting to ``UNKNOWN_MONTH``."""
    digits = translate(regexp_extract(file_name, r"\d{4}_(0[1-9]|1[0-2])", 0), "_", "")
    return coalesce(digits.try_cast("int"), lit(UNKNOWN_MONTH))


def _strip_bom_and_cr(text: Column) -> Column:
    return ltrim(regexp_replace(text, "\r", ""), lit(_BYTE_ORDER_MARK))


def _with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add the header's ``width`` and the report field positions (``places``, 0 if missing)."""
    with_names = files.withColumn("names", parse_csv_header(header))
    positions = [array_position("names", name).cast("int") for name in REPORT_FIELDS]
    return with_names.withColumns(
        {
            "has_clock": coalesce(array_contains("names", "last_reported"), lit(False)),
            "width": size("names"),
            "places": array(*positions),
        }
    )


def _parse_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    tokenized = lines.select("*", evaluate_once(fields=csv_fields(col("line"))))
    is_complete = col("is_line") & col("has_clock") & (size("fields") == col("width"))
    report_cols = [
        parse_integer(get("fields", get("places", index) - 1)).alias(name)
        for index, name in enumerate(REPORT_FIELDS)
    ]
    return tokenized.select(
        "file_name",
        *passthrough_cols,
        "has_clock",
        "is_line",
        is_complete.alias("is_complete"),
        *report_cols,
    )


def parse_status_lines(
    files: DataFrame, block_lines: int = LINES_PER_BLOCK
) -> DataFrame:
    """Parse the files in ``csv_text`` into lines, with ``line_no`` starting at 1 after the header.

    A single scan splits files into blocks of ``block_lines`` lines, which are rebalanced across
    tasks before parsing so that a very large file does not cause a straggler task.
    """
    text = coalesce("csv_text", lit(""))
    records = array_remove(split(_strip_bom_and_cr(text), "\n"), "")
    file_records = files.select("file_name", evaluate_once(records=records))
    offsets = sequence(lit(0), greatest(size("records") - 1, lit(0)), lit(block_lines))
    block = array_join(F.slice("records", col("start") + 1, block_lines), "\n")
    layout_cols = ("file_name", "has_clock", "width", "places", "start")
    blocks = _with_header_layout(file_records, get("records", 0)).withColumn(
        "start", explode(offsets)
    )
    rebalanced = blocks.select(*layout_cols, block.alias("block")).hint(
        "rebalance", "file_name", "start"
    )
    lines = rebalanced.select(
        *layout_cols, posexplode(split("block", "\n")).alias("index", "line")
    )
    line_no = (col("start") + col("index")).cast("long")
    return _parse_lines(
        lines.withColumns({"line_no": line_no, "is_line": line_no > 0}), "line_no"
    )


def read_status_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Parse the non-empty ``*.csv`` files in ``csv_dir``, reading files of any size in splits.

    Lines are not numbered, so any line identical to the header is also treated as a header.
    """
    pattern = storage.join_path(csv_dir, "*.csv")
    storage.require_path(spark, pattern, "a status export")
    raw_lines = spark.read.text(pattern).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        _strip_bom_and_cr(col("value")).alias("line"),
    )
    lines = raw_lines.filter(col("line") != "")
    # The header is in the file's first block, and IDs increase in read order within a block.
    first_blocks = lines.filter(col("file_block_start") == 0)
    numbered = first_blocks.withColumn("id", monotonically_increasing_id())
    headers = numbered.groupBy("file_name").agg(min_by("line", "id").alias("header"))
    layouts = storage.checkpoint(_with_header_layout(headers, col("header")))
    if layouts.count() <= MAX_BROADCAST_HEADERS:
        layouts = broadcast(layouts)
    joined = lines.join(layouts, "file_name")
    return _parse_lines(joined.withColumn("is_line", col("line") != col("header")))


def bronze_reports(lines: DataFrame) -> DataFrame:
    """Select complete ``parse_status_lines`` rows, keeping null keys and invalid timestamps."""
    return lines.filter("is_complete").select("file_name", "line_no", *REPORT_FIELDS)


def _nullify_rejected_keys(lines: DataFrame) -> DataFrame:
    is_accepted = col("is_complete") & is_valid_report()
    return lines.withColumns(
        {name: when(is_accepted, col(name)) for name in (STATION, "last_reported")}
    )


def aggregate_lines(lines: DataFrame) -> DataFrame:
    """Aggregate accepted lines by file, station and hour, and count the remaining lines.

    Lines that are not accepted are grouped under a null station, so one pass over the text
    serves both ``select_accepted_hours`` and ``build_ingest_manifest``.
    """
    return hourly_rollup(
        _nullify_rejected_keys(lines), by=["file_name", "has_clock", "is_line"]
    )


def build_manifest_from_lines(lines: DataFrame) -> DataFrame:
    """Build the ingest manifest directly from parsed lines, skipping the hourly rollup."""
    return build_ingest_manifest(
        _nullify_rejected_keys(lines).withColumn(OBS_COUNT, lit(1))
    )


def select_accepted_hours(rollup: DataFrame) -> DataFrame:
    """Select the silver rows from ``rollup``: hourly means per file, station and UTC hour."""
    return rollup.filter(col(STATION).isNotNull()).drop("has_clock", "is_line")


def build_ingest_manifest(rollup: DataFrame) -> DataFrame:
    """Return one row per file with its status and total, accepted and rejected line counts."""

    def count_lines_where(condition: Column) -> Column:
        return total(when(col("is_line") & condition, col(OBS_COUNT)))

    status = when(col("has_clock"), "ok").otherwise("skipped_schema")
    return rollup.groupBy("file_name", status.alias("status")).agg(
        count_lines_where(lit(True)).alias("n_rows"),
        count_lines_where(col(STATION).isNotNull()).alias("n_accepted"),
        count_lines_where(col("has_clock") & col(STATION).isNull()).alias("n_rejected"),
    )
