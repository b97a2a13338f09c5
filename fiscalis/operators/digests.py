"""Period digests of the ledger by publication time: rows, alerts and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import is_main, is_measure, savings_severity

PERIODS = ("day", "week", "month", "quarter")


def digest_columns(thresholds: config.Thresholds = config.Thresholds()) -> dict[str, Column]:
    """Per-row contributions of a digest; every one of them sums across batches."""
    sev = F.when(is_measure(config.SAVINGS), savings_severity("per_capita", thresholds))
    return {
        "danger": F.when(sev == "danger", 1).otherwise(0),
        "positive": F.when(sev == "positive", 1).otherwise(0),
        "savings_amount": F.when(is_main() & is_measure(config.SAVINGS), F.col("amount")),
        "revenue_amount": F.when(is_main() & is_measure(config.REVENUE), F.col("amount")),
    }


def digest_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("rows_received"),
            F.sum("danger").alias("danger_alerts"),
            F.sum("positive").alias("positive_alerts"),
            F.coalesce(F.sum("savings_amount"), F.lit(0.0)).alias("savings_total"),
            F.coalesce(F.sum("revenue_amount"), F.lit(0.0)).alias("revenue_total")]


def period_digest(ledger: DataFrame, period: str = "day",
                  thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Digest of deduplicated ledger rows per UTC period of ``published_at``.

    ``period`` is 'day', 'week' (starting Monday), 'month' or 'quarter'.
    Every row counts, late ones included. All figures are additive, so the
    monthly and quarterly digests can also be rolled up from daily ones.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    rows = ledger.withColumns(digest_columns(thresholds)).withColumn(
        "period_start", F.date_trunc(period, F.col("published_at")))
    return rows.groupBy("period_start").agg(*digest_aggregates())


def roll_up(daily: DataFrame, period: str) -> DataFrame:
    """Roll a daily digest up to weeks, months or quarters (all figures are sums)."""
    return (daily.withColumn("period_start", F.date_trunc(period, F.col("period_start")))
            .groupBy("period_start")
            .agg(F.sum("rows_received").alias("rows_received"),
                 F.sum("danger_alerts").alias("danger_alerts"),
                 F.sum("positive_alerts").alias("positive_alerts"),
                 F.sum("savings_total").alias("savings_total"),
                 F.sum("revenue_total").alias("revenue_total")))
