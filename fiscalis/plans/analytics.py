"""Approximate summaries, peer clusters and forecasts over the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import is_main, is_measure
from fiscalis.operators import models, sketches
from fiscalis.operators import selection as sel_ops
from fiscalis.operators import trends as tr
from fiscalis.plans.national import SCOPE, national_main
from fiscalis.sources.tables import LEDGER, materialize, read_table


def approx_entity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct municipalities with main budgets per department and year.

    Copies of a row carry the same code, so no deduplication is needed.
    """
    ledger = read_table(spark, tables_dir, LEDGER)
    main = ledger.where(F.col("fiscal_year").isNotNull() & is_main())
    return sketches.approx_distinct(main, "entity_code", SCOPE).withColumnRenamed(
        "entity_code_estimate", "entity_count_estimate")


def approx_savings_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th percentiles of main-budget savings per head, per scope."""
    cols = ("department_code", "fiscal_year", "budget_type", "measure", "per_capita")
    main = national_main(spark, tables_dir, cols).where(is_measure(config.SAVINGS))
    return sketches.approx_quantiles(main, "per_capita", SCOPE)


def approx_frequent_labels(spark: SparkSession, tables_dir: str,
                           min_share: float = 0.01) -> DataFrame:
    """Annex-budget labels making up at least ``min_share`` of all annex rows."""
    ledger = read_table(spark, tables_dir, LEDGER)
    annex = sel_ops.deduplicate(sel_ops.annex_budgets(ledger), columns=("budget_label",))
    return sketches.frequent_values(annex, "budget_label", min_share)


def peer_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Peer clusters of municipalities by mean savings, revenue and financing per head."""
    cols = ("entity_code", "budget_type", "measure", "per_capita")
    # One row per entity, written once: every k-means pass reads this copy
    # instead of rescanning and deduplicating the ledger.
    profiles = materialize(models.entity_profiles(national_main(spark, tables_dir, cols)),
                           "entity-profiles")
    return models.peer_clusters(profiles, k=k).select(
        "entity_code", "cluster", "cluster_size", "iterations", "converged", *models.PROFILE)


def savings_forecast(spark: SparkSession, tables_dir: str, target_year: int = 2023) -> DataFrame:
    """Forecast of each municipality's main-budget savings per head for ``target_year``."""
    cols = ("entity_code", "fiscal_year", "budget_type", "measure", "per_capita")
    main = national_main(spark, tables_dir, cols)
    # Entity-year values, written once and read by the fitting and the forecast.
    values = materialize(tr.entity_year_values(main).where(F.col("fiscal_year") < target_year),
                         "entity-year-savings")
    return models.forecast(values, target_year)

