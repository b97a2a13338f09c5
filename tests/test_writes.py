"""Jobs that write: export round trip, partitioned tables, quarantine, merges, reports."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.operators import reporting, selection as sel
from fiscalis.plans import department as dep
from fiscalis.plans import ingest, national as nat, upkeep
from fiscalis.sources import export


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_round_trip(spark, odd, scratch):
    rows = dep.latest_selection(spark, odd).select(*config.LEDGER_COLUMNS)
    path = export.export_csv(rows, scratch, dt.date(2024, 3, 5))
    assert path.endswith("/donnees_communes_20240305")
    back = export.read_export(spark, path)
    assert back.columns == [c for c in config.LEDGER_COLUMNS if c != "row_id"]
    assert _sorted_rows(back) == _sorted_rows(rows.drop("row_id"))
    part = sorted(glob.glob(os.path.join(path, "part-*.csv")))[0]
    with open(part, "rb") as fh:
        head = fh.read(3)
    assert head != b"\xef\xbb\xbf"


def test_export_keeps_quotes_separators_and_empty_text(spark, scratch):
    # Made-up values with separators, quotes, a line break and empty text.
    schema = "a string, b string, c double"
    df = spark.createDataFrame([('x, "y"', "", 1.5), ("line\nbreak", None, None),
                                (" padded ", "ok", 12345678.9)], schema)
    path = export.export_csv(df, scratch, dt.date(2024, 1, 2))
    back = export.read_export(spark, path)
    assert _sorted_rows(back) == _sorted_rows(df)


def test_deduplicated_table_is_partitioned_by_year(spark, odd, scratch):
    out = upkeep.write_deduplicated_ledger(spark, odd, scratch)
    assert any(p.startswith("fiscal_year=") for p in os.listdir(scratch))
    assert out.count() == out.select("row_id").distinct().count()
    assert out.count() == upkeep.deduplicate_ledger(spark, odd).count()


def test_validation_splits_clean_and_quarantine(spark, odd, scratch):
    clean, quarantine = upkeep.write_validated_ledger(spark, odd, f"{scratch}/clean",
                                                      f"{scratch}/quarantine")
    total = upkeep.deduplicate_ledger(spark, odd).count()
    assert clean.count() + quarantine.count() == total
    broken = upkeep.validate_ledger(spark, odd).select("row_id").distinct().count()
    assert quarantine.count() == broken
    assert quarantine.where(F.size("rules") == 0).count() == 0


def test_national_tables_are_written_by_year(spark, sf0001, scratch):
    a = nat.write_national_entity_benchmarks(spark, sf0001, f"{scratch}/bench")
    b = nat.write_entity_measure_matrix(spark, sf0001, f"{scratch}/matrix")
    assert a.count() == nat.national_entity_benchmarks(spark, sf0001).count()
    assert b.count() == nat.entity_measure_matrix(spark, sf0001).count()
    assert any(p.startswith("fiscal_year=") for p in os.listdir(f"{scratch}/matrix"))


def test_ingested_ledger_is_written_by_year(spark, sf0001, scratch):
    out = ingest.write_ingested_ledger(spark, sf0001, scratch)
    assert out.count() == ingest.ingest_ledger_extracts(spark, sf0001).count()


def test_one_report_per_scope(spark, sf0001, scratch):
    reports = dep.report_text(spark, sf0001, dt.date(2024, 6, 1))
    n = reports.count()
    scopes = nat.national_main(spark, sf0001).select("department_code", "fiscal_year").distinct()
    assert n == scopes.count()
    one = reports.where((F.col("department_code") == "974")).orderBy(F.desc("fiscal_year")).first()
    assert "2024-06-01" in one.report_text
    assert "M€ d'épargne" in one.report_text
    reporting.write_reports(reports, scratch, ["department_code", "fiscal_year"])
    written = spark.read.text(scratch)
    assert written.select("department_code", "fiscal_year").distinct().count() == n


def test_report_without_alerts_says_so(spark):
    # A made-up one-row selection for the test.
    sel_rows = spark.createDataFrame(
        [(1, 2023, "974", "E", "E", "B", config.MAIN_BUDGET, config.SAVINGS, 100.0, 10.0, 10.0)],
        "row_id long, fiscal_year int, department_code string, entity_code string, "
        "entity_name string, budget_id string, budget_type string, measure string, "
        "amount double, population double, per_capita double")
    figures = reporting.report_figures(sel_rows)
    (row,) = reporting.report_text(figures, dt.date(2024, 1, 1)).collect()
    assert row.report_text.endswith(config.NO_ALERT_TEXT)


def test_union_ledgers_replace(spark):
    # Made-up ledgers for the test.
    schema = ("fiscal_year int, entity_code string, budget_id string, measure string, "
              "per_capita double")
    a = spark.createDataFrame([(2023, "E", "B", "m", 1.0), (2023, "E", "B", "m", 2.0),
                               (2023, "F", "B", "m", 3.0)], schema)
    b = spark.createDataFrame([(2023, "E", "B", "m", 9.0)], schema).withColumn("extra", F.lit(1))
    both = sel.union_ledgers([a, b])
    assert both.count() == 4 and "extra" in both.columns
    replaced = {(r.entity_code, r.per_capita) for r in sel.union_ledgers([a, b], True).collect()}
    assert replaced == {("E", 9.0), ("F", 3.0)}


def test_kept_department_scope_equals_lazy_scope(spark, sf0001):
    kept = dep.department_scope(spark, sf0001, keep=True)
    lazy = dep.department_scope(spark, sf0001)
    assert kept.count() == lazy.count()
    assert _sorted_rows(kept.select("row_id", "rural")) == _sorted_rows(lazy.select("row_id", "rural"))


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from fiscalis.__main__ import main
    from fiscalis.plans.catalog import jobs
    assert len(jobs()) >= 75
    assert main(["local_profile", sf0001, "--out", scratch, "--department", "974"]) == 0
    assert spark.read.parquet(scratch).count() == dep.local_profile(spark, sf0001).count()


def test_department_without_rows_gives_empty_results(spark, sf0001):
    from fiscalis.plans.catalog import jobs
    one_row = {"alert_count"}
    for name, job in jobs().items():
        if job.__module__ != "fiscalis.plans.department":
            continue
        n = job(spark, sf0001, department="no such code").count()
        assert n == (1 if name in one_row else 0), name
