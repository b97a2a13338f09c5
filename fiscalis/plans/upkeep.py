"""Upkeep of the ledger: deduplication, validation, corrections, sent alerts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.operators import alerts as alert_ops
from fiscalis.operators import digests
from fiscalis.operators import quality
from fiscalis.operators import revisions as rev_ops
from fiscalis.operators import selection as sel_ops
from fiscalis.sources.tables import LEDGER, REVISIONS, SENT_ALERTS, read_table, write_table


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER)


def deduplicate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row_id: repeated deliveries of a published line are dropped."""
    return sel_ops.deduplicate(_ledger(spark, tables_dir), columns=config.LEDGER_COLUMNS)


def write_deduplicated_ledger(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the deduplicated ledger partitioned by fiscal year; return the written table."""
    write_table(sel_ops.mark_unique(deduplicate_ledger(spark, tables_dir)), path, ("fiscal_year",))
    return spark.read.parquet(path)


DEDUPLICATE_LEDGER_SQL = "SELECT DISTINCT ON (row_id) * FROM budget_ledger"


def validate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (row_id, rule) broken, over every deduplicated row."""
    cols = ("fiscal_year", "budget_type", "department_code", "per_capita", "population")
    return quality.broken_rules(sel_ops.deduplicate(_ledger(spark, tables_dir), columns=cols))


def write_validated_ledger(spark: SparkSession, tables_dir: str, clean_path: str,
                           quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows and quarantined rows (with their rules) as two tables."""
    clean, quarantine = quality.split_clean(
        sel_ops.deduplicate(_ledger(spark, tables_dir), columns=config.LEDGER_COLUMNS))
    write_table(clean, clean_path, ("fiscal_year",))
    write_table(quarantine, quarantine_path, ())
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


VALIDATE_LEDGER_SQL = """
WITH ledger AS (SELECT DISTINCT ON (row_id) * FROM budget_ledger)
SELECT row_id, 'missing_year' AS rule FROM ledger WHERE fiscal_year IS NULL
UNION ALL SELECT row_id, 'unknown_budget_type' FROM ledger
  WHERE budget_type IS NULL OR budget_type NOT IN ('Budget principal', 'Budget annexe')
UNION ALL SELECT row_id, 'padded_department' FROM ledger
  WHERE regexp_matches(department_code, '^[\\s\\pZ]|[\\s\\pZ]$')
UNION ALL SELECT row_id, 'missing_per_capita' FROM ledger WHERE per_capita IS NULL
UNION ALL SELECT row_id, 'missing_population' FROM ledger WHERE population IS NULL
"""


def _revisions(spark, tables_dir):
    # Repeated deliveries of a revision are identical: the winner is a max and
    # the revision count is a distinct count, so they need no separate pass.
    return read_table(spark, tables_dir, REVISIONS)


def merge_ledger_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with the latest revision of each key replacing or adding its rows."""
    ledger = _ledger(spark, tables_dir)
    return rev_ops.merge_revisions(ledger, _revisions(spark, tables_dir),
                                   deduplicate=not sel_ops.is_marked_unique(ledger))


def write_merged_ledger(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the merged ledger partitioned by fiscal year; return the written table."""
    write_table(merge_ledger_revisions(spark, tables_dir), path, ("fiscal_year",))
    return spark.read.parquet(path)


_REVISED_SQL = """
WITH ledger AS (SELECT DISTINCT ON (row_id) * FROM budget_ledger),
rev AS (SELECT DISTINCT ON (revision_id) * FROM ledger_revisions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fiscal_year, entity_code, budget_id, measure
                               ORDER BY published_at DESC, revision_id DESC) AS n,
         count(*) OVER (PARTITION BY fiscal_year, entity_code, budget_id, measure) AS revision_count
  FROM rev WHERE fiscal_year IS NOT NULL AND entity_code IS NOT NULL
    AND budget_id IS NOT NULL AND measure IS NOT NULL),
win AS (SELECT * FROM ranked WHERE n = 1)
"""

_MERGE_COLUMNS = ", ".join(rev_ops.REVISION_COLUMNS)

MERGE_LEDGER_REVISIONS_SQL = _REVISED_SQL + f"""
SELECT 'ledger' AS source, row_id AS origin_id, {_MERGE_COLUMNS} FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.fiscal_year = l.fiscal_year
                  AND w.entity_code = l.entity_code AND w.budget_id = l.budget_id
                  AND w.measure = l.measure)
UNION ALL
SELECT 'revision', revision_id, {_MERGE_COLUMNS} FROM win
"""


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of corrections: old and new value per head of every revised ledger key."""
    return rev_ops.revision_changes(_ledger(spark, tables_dir), _revisions(spark, tables_dir))


REVISION_CHANGES_SQL = _REVISED_SQL + """,
old AS (
  SELECT fiscal_year, entity_code, budget_id, measure, count(*) AS ledger_rows,
         max(row_id) AS last_row
  FROM ledger WHERE fiscal_year IS NOT NULL AND entity_code IS NOT NULL
    AND budget_id IS NOT NULL AND measure IS NOT NULL
  GROUP BY ALL),
old_value AS (
  SELECT o.*, l.per_capita AS old_per_capita FROM old o JOIN ledger l ON l.row_id = o.last_row)
SELECT o.fiscal_year, o.entity_code, o.budget_id, o.measure, o.ledger_rows, w.revision_count,
       o.old_per_capita, w.per_capita AS new_per_capita,
       o.old_per_capita IS DISTINCT FROM w.per_capita AS changed
FROM old_value o JOIN win w USING (fiscal_year, entity_code, budget_id, measure)
"""


def current_alert_keys(ledger: DataFrame,
                       thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Distinct (fiscal_year, entity_code, budget_id, severity) of current savings alerts."""
    alerts = alert_ops.savings_alerts(ledger.where(F.col("fiscal_year").isNotNull()), thresholds)
    return alerts.select("fiscal_year", "entity_code", "budget_id", "severity").distinct()


def stale_sent_alerts(spark: SparkSession, tables_dir: str,
                      thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Alerts that were sent but no longer hold in the current ledger."""
    keys = ["fiscal_year", "entity_code", "budget_id", "severity"]
    current = current_alert_keys(_ledger(spark, tables_dir), thresholds)
    sent = (read_table(spark, tables_dir, SENT_ALERTS).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("times_sent"), F.max("sent_at").alias("last_sent_at")))
    return sent.join(current, keys, "left_anti")


ALERT_KEYS_SQL = """
alert_keys AS (
  SELECT DISTINCT fiscal_year, entity_code, budget_id,
         CASE WHEN per_capita < -100 THEN 'danger' ELSE 'positive' END AS severity
  FROM budget_ledger
  WHERE measure = 'Epargne brute' AND fiscal_year IS NOT NULL
    AND (per_capita < -100 OR per_capita > 300))
"""

STALE_SENT_ALERTS_SQL = "WITH " + ALERT_KEYS_SQL + """
SELECT s.fiscal_year, s.entity_code, s.budget_id, s.severity, count(*) AS times_sent,
       max(s.sent_at) AS last_sent_at
FROM sent_alerts s
WHERE NOT EXISTS (SELECT 1 FROM alert_keys k WHERE k.fiscal_year = s.fiscal_year
                  AND k.entity_code = s.entity_code AND k.budget_id = s.budget_id
                  AND k.severity = s.severity)
GROUP BY ALL
"""


def _digest(spark, tables_dir, period):
    cols = ("published_at", "budget_type", "measure", "amount", "per_capita")
    return digests.period_digest(sel_ops.deduplicate(_ledger(spark, tables_dir), columns=cols),
                                 period)


def daily_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of publication: rows received, alerts and main-budget totals."""
    return _digest(spark, tables_dir, "day")


def weekly_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week (from Monday, UTC) of publication: rows, alerts and main-budget totals."""
    return _digest(spark, tables_dir, "week")


def monthly_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month of publication: rows, alerts and main-budget totals."""
    return _digest(spark, tables_dir, "month")


def quarterly_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar quarter of publication: rows, alerts and main-budget totals."""
    return _digest(spark, tables_dir, "quarter")


def digest_sql(period: str) -> str:
    """SQL of a period digest; ``period`` is day, week, month or quarter."""
    return f"""
WITH ledger AS (SELECT DISTINCT ON (row_id) * FROM budget_ledger)
SELECT CAST(date_trunc('{period}', published_at) AS TIMESTAMPTZ) AS period_start,
  count(*) AS rows_received,
  count(*) FILTER (WHERE measure = 'Epargne brute' AND per_capita < -100) AS danger_alerts,
  count(*) FILTER (WHERE measure = 'Epargne brute' AND per_capita >= -100
                   AND per_capita > 300) AS positive_alerts,
  coalesce(sum(amount) FILTER (WHERE budget_type = 'Budget principal'
                               AND measure = 'Epargne brute'), 0) AS savings_total,
  coalesce(sum(amount) FILTER (WHERE budget_type = 'Budget principal'
                               AND measure = 'Recettes totales hors emprunts'), 0)
    AS revenue_total
FROM ledger GROUP BY 1
"""


DAILY_DIGEST_SQL = digest_sql("day")
WEEKLY_DIGEST_SQL = digest_sql("week")
MONTHLY_DIGEST_SQL = digest_sql("month")
QUARTERLY_DIGEST_SQL = digest_sql("quarter")
