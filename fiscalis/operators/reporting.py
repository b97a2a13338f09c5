"""Publication text: formatted tables and the per-scope summary report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import (compact_number, grouped_integer, is_main, is_measure, population_text,
                                        savings_severity, savings_state)
from fiscalis.functions.joins import join_keys
from fiscalis.operators import alerts as alert_ops
from fiscalis.operators.trends import entity_year_values


def display_table(df: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Text copy of ``df``: each listed column rendered by its format.

    Formats: ``compact`` (999.0, 1.0K, 2.5Md), ``currency`` (€-1.5K),
    ``population`` (1,234) and ``integer`` (rounded, grouped). Output
    columns are named ``<column>_text``; other columns pass through.
    """
    renderers = {
        "compact": lambda c: compact_number(c),
        "currency": lambda c: compact_number(c, currency=True),
        "population": population_text,
        "integer": lambda c: F.coalesce(grouped_integer(c), F.lit("-")),
    }
    return df.withColumns({f"{c}_text": renderers[kind](c) for c, kind in formats.items()})


def display_entity_table(main: DataFrame) -> DataFrame:
    """Main-budget savings rows as publication text: population, per head and amount."""
    rows = main.where(is_measure(config.SAVINGS))
    text = display_table(rows, {"population": "population", "per_capita": "compact",
                                "amount": "currency"})
    return text.select("row_id", "entity_name", "population_text", "per_capita_text",
                       "amount_text")


def report_figures(sel: DataFrame, by: Sequence[str] = ("fiscal_year",),
                   cfg: config.ReportConfig = config.ReportConfig()) -> DataFrame:
    """Figures of the summary report per scope; no row for a scope without main budgets.

    Main-budget figures come from one aggregate; the alert count and the ids
    of the first alerts come from the selection's savings alerts (every
    budget type). The first alerts are a per-scope top-k, so the collected
    list never exceeds ``cfg.first_alerts`` ids.
    """
    by = list(by)
    main = sel.where(F.col("budget_type") == config.MAIN_BUDGET)
    savings = is_measure(config.SAVINGS)
    figures = (main.groupBy(*by)
               .agg(F.count_distinct("entity_code").alias("entity_count"),
                    F.sum("population").alias("population_row_sum"),
                    (F.coalesce(F.sum(F.when(savings, F.col("amount"))), F.lit(0.0)) / 1e6)
                    .alias("savings_total_m"),
                    F.avg(F.when(savings, F.col("per_capita"))).alias("savings_per_head"),
                    F.count(F.lit(1)).alias("__rows"))
               .where(F.col("__rows") > 0).drop("__rows")
               .withColumn("benchmark", F.lit(cfg.benchmarks.savings))
               .withColumn("gap", F.col("savings_per_head") - F.col("benchmark")))
    alerts = alert_ops.savings_alerts(sel, cfg.thresholds)
    counts = alerts.groupBy(*by).agg(F.count(F.lit(1)).alias("alert_count"))
    first = (alert_ops.first_alerts(alerts, cfg.first_alerts, by)
             .groupBy(*by)
             .agg(F.sort_array(F.collect_list(F.struct(
                 "row_id", "severity", "entity_name", "message"))).alias("first_alerts")))
    out = join_keys(join_keys(figures, counts, by, "left", null_safe=by), first, by, "left",
                    null_safe=by)
    return (out.withColumn("alert_count", F.coalesce(F.col("alert_count"), F.lit(0)).cast("long"))
            .withColumn("first_alerts", F.coalesce(
                F.col("first_alerts"),
                F.array().cast("array<struct<row_id:bigint,severity:string,"
                               "entity_name:string,message:string>>")))
            .withColumn("first_alert_ids", F.transform("first_alerts", lambda a: a["row_id"])))


def report_triggers(ledger: DataFrame, sent: DataFrame, thresholds: config.Thresholds = config.Thresholds(),
                    min_change: float = 0.5) -> DataFrame:
    """Departments and years for which an automatic report is due, with the reasons.

    ``ledger`` holds deduplicated rows. New alerts are those of any budget that
    ``sent`` lacks. An entity's mean savings on main budgets count as a crossing
    when they enter or switch an alerting state, and as a significant change when
    they move by ``min_change`` of the previous value, both against its last
    earlier year with a value in the same department.
    """
    scope = ["department_code", "fiscal_year"]
    savings = ledger.where(is_measure(config.SAVINGS) & F.col("fiscal_year").isNotNull())
    key = ["fiscal_year", "entity_code", "budget_id", "severity"]
    alerts = savings.withColumn("severity", savings_severity("per_capita", thresholds)).where(F.col("severity").isNotNull()) \
        .join(sent.select(*key).distinct(), key, "left_anti").select("department_code", *key).distinct()

    earlier = Window.partitionBy("department_code", "entity_code").orderBy("fiscal_year")
    values = entity_year_values(savings.where(is_main()), by=["department_code"]).withColumn("previous", F.lag("value").over(earlier))
    state, before = savings_state("value", thresholds), savings_state("previous", thresholds)
    crossed = F.coalesce((state != "normal") & (state != before), F.lit(False))
    moved = F.coalesce((F.col("previous") != 0) & (F.abs(F.col("value") - F.col("previous")) >= min_change * F.abs("previous")), F.lit(False))

    counts = ["new_alerts", "threshold_crossings", "significant_changes"]
    row = lambda *flags: [F.when(f, 1).otherwise(0).alias(c) for f, c in zip(flags, counts)]
    reasons = alerts.select(*scope, *row(F.lit(True), F.lit(False), F.lit(False))) \
        .unionByName(values.select(*scope, *row(F.lit(False), crossed, moved)))
    return reasons.groupBy(*scope).agg(*[F.sum(c).alias(c) for c in counts]).where(F.greatest(*counts) > 0)


def _signed_integer(c):
    """Signed, rounded and grouped: '+1,234' or '-56'."""
    return F.concat(F.when(F.col(c) >= 0, F.lit("+")).otherwise(F.lit("")), grouped_integer(c))


def report_text(figures: DataFrame, report_date: dt.date, by: Sequence[str] = ("fiscal_year",),
                cfg: config.ReportConfig = config.ReportConfig()) -> DataFrame:
    """Render each scope's figures as one text document.

    A heading names the scope and the day, one paragraph sets the savings
    against the reference, and a numbered list gives the first alerts.
    """
    by = list(by)
    scope = F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in by])
    numbered = F.transform("first_alerts", lambda a, i: F.concat(
        (i + 1).cast("string"), F.lit(". "), a["message"],
        F.when(a["entity_name"].isNull(), "").otherwise(F.concat(F.lit(" ("), a["entity_name"], F.lit(")")))))
    mean = F.when(F.col("savings_per_head").isNull(), "Aucune épargne par habitant n'est publiée.").otherwise(F.concat(
        F.lit("Chaque habitant y représente en moyenne "), grouped_integer("savings_per_head"),
        F.lit(" € d'épargne, contre "), grouped_integer("benchmark"), F.lit(" € attendus ("), _signed_integer("gap"), F.lit(" €).")))
    text = F.concat_ws(
        "\n\n",
        F.concat(F.lit(f"{cfg.title}, {report_date.isoformat()} : "), scope),
        F.concat(F.lit("Le périmètre réunit "), F.col("entity_count").cast("string"), F.lit(" communes et dégage "),
                 F.format_number(F.col("savings_total_m"), 1), F.lit(" M€ d'épargne (population cumulée des lignes : "),
                 population_text("population_row_sum"), F.lit("). "), mean),
        F.when(F.size("first_alerts") == 0, config.NO_ALERT_TEXT).otherwise(F.concat(
            F.col("alert_count").cast("string"), F.lit(" budgets à examiner, dont :\n"), F.array_join(numbered, "\n"))))
    return figures.select(*by, F.lit(report_date).alias("report_date"), text.alias("report_text"))


def write_reports(reports: DataFrame, path: str, by: Sequence[str] = ("fiscal_year",)) -> None:
    """Write one text document per scope, in folders partitioned by the scope columns."""
    (reports.select(*by, "report_text").repartition(*by)
     .write.mode("overwrite").partitionBy(*by).text(path))
