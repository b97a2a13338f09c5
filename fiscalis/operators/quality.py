"""Row checks that the analyses rely on, with quarantine of the failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalis import config

def rule_checks() -> list[tuple[str, object]]:
    """(rule, broken condition) pairs, in reporting order."""
    return [
        ("missing_year", F.col("fiscal_year").isNull()),
        ("unknown_budget_type",
         ~F.coalesce(F.col("budget_type").isin(config.MAIN_BUDGET, config.ANNEX_BUDGET),
                     F.lit(False))),
        ("padded_department",
         F.coalesce(F.col("department_code").rlike(r"(?U)^\s|\s$"), F.lit(False))),
        ("missing_per_capita", F.col("per_capita").isNull()),
        ("missing_population", F.col("population").isNull()),
    ]


def broken_rules(ledger: DataFrame) -> DataFrame:
    """One row per (row_id, rule) for every rule a row breaks; clean rows give none."""
    checks = F.array(*[F.struct(F.lit(name).alias("rule"), cond.alias("broken"))
                       for name, cond in rule_checks()])
    kept = F.filter(checks, lambda x: x["broken"])
    return ledger.select("row_id", F.inline(kept)).select("row_id", "rule")


def split_clean(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with the array of rules they break)."""
    checks = F.array(*[F.when(cond, F.lit(name)) for name, cond in rule_checks()])
    tagged = ledger.withColumn("rules", F.filter(checks, lambda x: x.isNotNull()))
    clean = tagged.where(F.size("rules") == 0).drop("rules")
    quarantine = tagged.where(F.size("rules") > 0)
    return clean, quarantine
