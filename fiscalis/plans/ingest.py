"""Jobs that turn raw extract lines into the typed ledger, with their file reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.operators.benchmarks import entity_benchmarks, pair_savings_revenue
from fiscalis.operators.revisions import merge_revisions
from fiscalis.operators.selection import deduplicate, mark_unique, union_ledgers
from fiscalis.plans import national
from fiscalis.session import new_work_path
from fiscalis.sources import extracts, stored_ledger
from fiscalis.sources.tables import CSV_LINES, LEDGER, REVISIONS, materialize, read_table, table_path, write_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_LINES)


def ingest_ledger_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned ledger rows of every accepted extract file."""
    return extracts.ingest_extracts(_lines(spark, tables_dir))


def write_ingested_ledger(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Ingest the extracts and write them as a ledger partitioned by fiscal year; return it.

    With a path that ends in ``budget_ledger.parquet``, its folder serves every
    analysis as a folder of tables.
    """
    write_table(extracts.as_ledger(ingest_ledger_extracts(spark, tables_dir)), path, ("fiscal_year",))
    return spark.read.parquet(path)


def extract_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the municipalities of freshly ingested extracts with the savings reference, every department and year."""
    folder = new_work_path(spark, "ingested")
    write_ingested_ledger(spark, tables_dir, table_path(folder, LEDGER))
    return national.national_entity_benchmarks(spark, folder)


def combined_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger and the extracts as one; an extract's rows replace those with the same key."""
    stored = deduplicate(read_table(spark, tables_dir, LEDGER), columns=config.LEDGER_COLUMNS)
    new = materialize(ingest_ledger_extracts(spark, tables_dir), "ingested-rows")
    return union_ledgers([stored, extracts.as_ledger(new)], replace=True)


def extend_ledger(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load the extract files into a stored ledger that starts as the published one.

    Rows of later deliveries replace earlier ones with the same key; files loaded
    before change nothing. With a ``path`` that ends in ``budget_ledger.parquet``, its
    folder serves every analysis as a folder of tables.
    """
    path = path or table_path(new_work_path(spark, "extended"), LEDGER)
    ledger = stored_ledger.add_extracts(spark, path, _lines(spark, tables_dir), read_table(spark, tables_dir, LEDGER))
    return ledger.select("source", "position", *extracts.INGEST_COLUMNS)


def refresh_benchmarks(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """From raw extracts to figures: load them, then compare every municipality's savings with the reference.

    ``folder`` receives the ledger, the list of rejected files and the comparison.
    """
    folder = folder or new_work_path(spark, "refreshed")
    path = table_path(folder, LEDGER)
    extend_ledger(spark, tables_dir, path)
    stored_ledger.deliveries(spark, path).where("status = 'rejected'").select("file_name", "bad_lines") \
        .write.parquet(f"{folder}/rejected_files.parquet")
    cols = ("source", "position", *national.SCOPE, "entity_code", "budget_type", "measure", "per_capita")
    pairs = pair_savings_revenue(national.national_main(spark, folder, cols), national.SCOPE)
    result = entity_benchmarks(pairs, by=national.SCOPE, fields=("source", "position", "entity_code")).drop("row_id")
    write_table(result, f"{folder}/entity_benchmarks.parquet", ("fiscal_year",))
    return spark.read.parquet(f"{folder}/entity_benchmarks.parquet").select(*result.columns)


def refresh_dashboard(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the ledger up to date from extracts and corrections, then compute the dashboard's figures.

    One row per figure of every department and year: the job it comes from, its
    severity or service, the figure's name and its value. ``folder`` receives the
    extended ledger, the updated one, the list of rejected files and the figures.
    """
    folder = folder or new_work_path(spark, "dashboard")
    loaded = table_path(f"{folder}/loaded", LEDGER)
    extend_ledger(spark, tables_dir, loaded)
    stored_ledger.deliveries(spark, loaded).where("status = 'rejected'").select("file_name", "bad_lines") \
        .write.parquet(f"{folder}/rejected_files.parquet")
    ledger = stored_ledger.read_stored_ledger(spark, loaded)
    merged = merge_revisions(ledger, read_table(spark, tables_dir, REVISIONS), deduplicate=False)
    # Corrections come after all deliveries in the order of rows.
    after = F.lit(2 ** 62)
    current = merged.withColumn("row_id", F.when(F.col("source") == "revision", after + F.col("origin_id")).otherwise(F.col("origin_id")))
    write_table(mark_unique(current.drop("source", "origin_id")), table_path(folder, LEDGER), ("fiscal_year",))

    labels = {"national_alerts_summary": "severity", "national_service_mix": "service"}
    parts = []
    for job in (national.national_kpis, national.national_alerts_summary, national.national_benchmark_share,
                national.national_service_mix, national.national_trends, national.national_trend_changes):
        rows, label = job(spark, folder), labels.get(job.__name__)
        figures = [c for c in rows.columns if c not in (*national.SCOPE, label)]
        cells = F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).cast("double").alias("value")) for c in figures])
        parts.append(rows.select(*national.SCOPE, F.lit(job.__name__).alias("section"),
                                 (F.col(label) if label else F.lit("")).alias("item"), F.inline(cells)))
    return materialize(reduce(DataFrame.unionByName, parts), "dashboard-figures")


def extract_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: encoding, header fit, damaged lines and accept/reject status."""
    return extracts.extract_file_report(_lines(spark, tables_dir))


def header_mapping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file and header field: its position, raw text and ledger column."""
    return extracts.header_mapping_report(_lines(spark, tables_dir))


def rejected_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files ingestion refuses, for the operator to fix and resend."""
    return extracts.rejected_files(_lines(spark, tables_dir))
