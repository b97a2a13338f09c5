"""Jobs over published versions: the ledger's history, reports as of past dates, and the life of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.operators import history as hist
from fiscalis.operators.revisions import winning_revisions
from fiscalis.session import new_work_path
from fiscalis.sources.tables import LEDGER, REVISIONS, SENT_ALERTS, read_table, write_table


def _published(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, LEDGER), read_table(spark, tables_dir, REVISIONS)


def ledger_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every published version of each figure with its time of validity; return the written table.

    The table is partitioned by fiscal year, at ``path`` or a new place under the work folder.
    """
    path = path or new_work_path(spark, "ledger-history")
    history = hist.ledger_history(*_published(spark, tables_dir))
    write_table(history, path, ("fiscal_year",))
    return spark.read.parquet(path).select(*history.columns)


HISTORY_SQL = """
WITH published AS (
  SELECT DISTINCT 'ledger' AS source, row_id AS origin_id, fiscal_year, entity_code, budget_id, measure,
         amount, per_capita, published_at, department_code, budget_type FROM budget_ledger
  UNION ALL
  SELECT DISTINCT 'revision', revision_id, fiscal_year, entity_code, budget_id, measure,
         amount, per_capita, published_at, department_code, budget_type FROM ledger_revisions),
counting AS (
  SELECT * FROM published
  WHERE fiscal_year IS NOT NULL AND entity_code IS NOT NULL AND budget_id IS NOT NULL AND measure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fiscal_year, entity_code, budget_id, measure, published_at
                             ORDER BY source DESC, origin_id DESC) = 1),
history AS (
  SELECT *, published_at AS valid_from,
         lead(published_at) OVER (PARTITION BY fiscal_year, entity_code, budget_id, measure ORDER BY published_at) AS valid_to
  FROM counting)
"""
LEDGER_HISTORY_SQL = HISTORY_SQL + """
SELECT source, origin_id, fiscal_year, entity_code, budget_id, measure, amount, per_capita, valid_from, valid_to FROM history
"""


def reports_as_of(spark: SparkSession, tables_dir: str, thresholds: config.Thresholds = config.Thresholds(),
                  benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """Every department's monthly summary report as it read on its date."""
    ledger, revisions = _published(spark, tables_dir)
    versions = hist.ledger_history(ledger, revisions, ("department_code", "budget_type", "amount", "per_capita"))
    last = ledger.select("published_at").unionByName(revisions.select("published_at")).agg(F.max("published_at")).scalar()
    return hist.reports_as_of(versions, last, thresholds, benchmarks)


# States every report by filtering the versions valid on its date.
REPORTS_AS_OF_SQL = HISTORY_SQL + """,
span AS (SELECT min(published_at) AS first, max(published_at) AS last FROM published),
months AS (
  SELECT unnest(generate_series(date_trunc('month', first::TIMESTAMP), date_trunc('month', last::TIMESTAMP) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))
         AS report_date FROM span),
dates AS (
  SELECT report_date FROM months, span
  WHERE report_date >= first::TIMESTAMP AND report_date < last::TIMESTAMP + INTERVAL 1 MONTH
    AND (report_date <= last::TIMESTAMP OR report_date - INTERVAL 1 MONTH < last::TIMESTAMP)),
known AS (
  SELECT d.report_date, h.* FROM history h JOIN dates d
    ON h.valid_from::TIMESTAMP <= d.report_date AND (h.valid_to IS NULL OR h.valid_to::TIMESTAMP > d.report_date)),
latest AS (
  SELECT * FROM known k QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY report_date, department_code))
SELECT report_date::TIMESTAMPTZ AS report_date, department_code, fiscal_year,
  count(DISTINCT entity_code) FILTER (WHERE budget_type = 'Budget principal') AS entity_count,
  coalesce(sum(amount) FILTER (WHERE budget_type = 'Budget principal' AND measure = 'Epargne brute'), 0) / 1e6 AS savings_total_m,
  avg(per_capita) FILTER (WHERE budget_type = 'Budget principal' AND measure = 'Epargne brute') AS savings_per_head,
  avg(per_capita) FILTER (WHERE budget_type = 'Budget principal' AND measure = 'Epargne brute') - 150 AS gap,
  count(*) FILTER (WHERE measure = 'Epargne brute' AND (per_capita < -100 OR per_capita > 300)) AS alert_count
FROM latest GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE budget_type = 'Budget principal') > 0
"""


def alert_episodes(spark: SparkSession, tables_dir: str,
                   thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Every savings alert from the publication that raised it to the one that ended it, with how often it was sent."""
    return hist.alert_episodes(hist.ledger_history(*_published(spark, tables_dir), ("per_capita",)),
                               read_table(spark, tables_dir, SENT_ALERTS), thresholds)


ALERT_EPISODES_SQL = HISTORY_SQL + """,
states AS (
  SELECT *, CASE WHEN per_capita < -100 THEN 'danger' WHEN per_capita > 300 THEN 'positive' END AS severity
  FROM history WHERE measure = 'Epargne brute'),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY fiscal_year, entity_code, budget_id ORDER BY valid_from)
          - row_number() OVER (PARTITION BY fiscal_year, entity_code, budget_id, severity ORDER BY valid_from) AS run
  FROM states),
episodes AS (
  SELECT fiscal_year, entity_code, budget_id, severity, min(valid_from) AS raised_at,
         CASE WHEN count(*) = count(valid_to) THEN max(valid_to) END AS ended_at,
         CASE severity WHEN 'danger' THEN min(per_capita) ELSE max(per_capita) END AS peak_per_capita
  FROM runs WHERE severity IS NOT NULL GROUP BY fiscal_year, entity_code, budget_id, severity, run)
SELECT *, (SELECT count(*) FROM sent_alerts s
           WHERE s.fiscal_year = e.fiscal_year AND s.entity_code = e.entity_code AND s.budget_id = e.budget_id
             AND s.severity = e.severity AND s.sent_at >= e.raised_at AND (e.ended_at IS NULL OR s.sent_at < e.ended_at)) AS times_sent
FROM episodes e
"""


def alert_corrections(spark: SparkSession, tables_dir: str,
                      thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Savings alerts that corrections of the ledger raise or withdraw, and whether they had been sent."""
    ledger, revisions = _published(spark, tables_dir)
    return hist.alert_corrections(ledger, winning_revisions(revisions), read_table(spark, tables_dir, SENT_ALERTS), thresholds)


ALERT_CORRECTIONS_SQL = """
WITH winners AS (
  SELECT * FROM ledger_revisions
  QUALIFY row_number() OVER (PARTITION BY fiscal_year, entity_code, budget_id, measure
                             ORDER BY published_at DESC, revision_id DESC) = 1),
merged AS (
  SELECT fiscal_year, entity_code, budget_id, measure, per_capita FROM budget_ledger
  ANTI JOIN winners USING (fiscal_year, entity_code, budget_id, measure)
  UNION ALL SELECT fiscal_year, entity_code, budget_id, measure, per_capita FROM winners),
before AS (
  SELECT DISTINCT fiscal_year, entity_code, budget_id, CASE WHEN per_capita < -100 THEN 'danger' ELSE 'positive' END AS severity
  FROM budget_ledger WHERE measure = 'Epargne brute' AND fiscal_year IS NOT NULL AND (per_capita < -100 OR per_capita > 300)),
after AS (
  SELECT DISTINCT fiscal_year, entity_code, budget_id, CASE WHEN per_capita < -100 THEN 'danger' ELSE 'positive' END AS severity
  FROM merged WHERE measure = 'Epargne brute' AND fiscal_year IS NOT NULL AND (per_capita < -100 OR per_capita > 300)),
changed AS (
  SELECT *, 'raised' AS change FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
  UNION ALL SELECT *, 'withdrawn' FROM (SELECT * FROM before EXCEPT SELECT * FROM after))
SELECT *, EXISTS (SELECT 1 FROM sent_alerts s WHERE s.fiscal_year = c.fiscal_year AND s.entity_code = c.entity_code
                  AND s.budget_id = c.budget_id AND s.severity = c.severity) AS was_sent
FROM changed c
"""
