"""Write tables and reports."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockhour import storage
from dockhour.literals import empty_table
from dockhour.schemas import EVENT_MONTH
from dockhour.sources.monthly import add_event_month
from dockhour.sources.tables import CSV_DIALECT

log = logging.getLogger(__name__)

Order = Sequence[Column | str]


def write_parquet(
    df: DataFrame,
    path: str,
    order: Order = (),
    part: str | None = None,
    dynamic_overwrite: bool = False,
    rebalance: bool = True,
) -> None:
    """Overwrite a Snappy Parquet table, optionally sorted and partitioned by ``part``.

    With ``dynamic_overwrite``, only partitions present in ``df`` are replaced. Large partitions
    are split across tasks: by range when sorted, otherwise by adaptive rebalancing.
    If ``rebalance`` is false, unsorted rows are written without a shuffle.
    """
    partition_cols = [part] if part else []
    if order:
        df = df.orderBy(*partition_cols, *order)
    elif part and rebalance:
        df = df.hint("rebalance", part)
    df.write.options(
        partitionOverwriteMode="dynamic" if dynamic_overwrite else "static"
    ).parquet(
        path, mode="overwrite", partitionBy=partition_cols or None, compression="snappy"
    )
    spark = df.sparkSession
    if part == EVENT_MONTH and not storage.matching_paths(
        spark, storage.join_path(path, "*")
    ):
        # An empty table still needs one file so downstream jobs can infer its schema.
        empty_df = empty_table(spark, df.drop(part).schema)
        empty_df.write.parquet(storage.join_path(path, f"{part}=0"))


def write_csv(df: DataFrame, path: str, order: Order = ()) -> None:
    """Overwrite a directory of UTF-8 CSV files with headers, preserving surrounding whitespace."""
    output_df = df.orderBy(*order) if order else df
    output_df.write.options(**CSV_DIALECT).csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


class Outputs:
    """Writer for a job's outputs, under ``out_dir`` or a new directory on shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = str(
            out_dir
            or storage.join_path(
                storage.get_shared_dir(spark), f"output-{uuid.uuid4().hex}"
            )
        )

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return storage.join_path(self.folder, name)

    def table(
        self,
        name: str,
        df: DataFrame,
        order: Order = (),
        part: str | None = None,
        dynamic_overwrite: bool = False,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write a Parquet table and read it back, so checks run against the persisted data."""
        write_parquet(df, self.path(name), order, part, dynamic_overwrite, rebalance)
        log.info("wrote table %s", self.path(name))
        return self.stored(name, df.schema)

    def monthly(self, name: str, hours: DataFrame, rebalance: bool = True) -> DataFrame:
        """Write an hourly table partitioned by month and read it back."""
        stored = self.table(
            name, add_event_month(hours), part=EVENT_MONTH, rebalance=rebalance
        )
        return stored.drop(EVENT_MONTH)

    def stored(self, name: str, schema: StructType) -> DataFrame:
        """Read an output table, which may be empty, with its columns in schema order."""
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )

    def csv(self, name: str, df: DataFrame, order: Order = ()) -> DataFrame:
        """Write a report or export as CSV and read it back."""
        path = self.path(f"{name}.csv")
        write_csv(df, path, order)
        log.info("wrote %s", path)
        # A null sentinel absent from the data lets Spark distinguish quoted empty strings from nulls.
        reader = self.spark.read.options(**CSV_DIALECT, multiLine=True, nullValue="\0")
        return reader.csv(path, df.schema)
