"""Readers and writers for the ledger tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fiscalis.session import new_work_path

LEDGER = "budget_ledger"
CSV_LINES = "ledger_csv_lines"
REVISIONS = "ledger_revisions"
SENT_ALERTS = "sent_alerts"
PLACES = "place_coordinates"
ZONES = "zone_members"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder that holds ``<name>.parquet`` datasets.

    The ledger may also be one that grows by deliveries (``sources/stored_ledger.py``).
    """
    path = table_path(tables_dir, name)
    if name == LEDGER:
        from fiscalis.sources import stored_ledger
        if stored_ledger.is_stored_ledger(spark, path):
            return stored_ledger.read_stored_ledger(spark, path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("fiscal_year",),
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by`` (fiscal year by default).

    Partitioning by year lets a later year filter prune whole folders.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This cuts the lineage: the result survives the loss of executors, unlike
    a cached or locally checkpointed frame, and every later analysis reads
    the written copy instead of recomputing it.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
