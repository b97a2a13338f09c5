"""Streaming jobs over the published ledger, each run to the end of its input.

Each job takes the folder of tables, streams the ledger table, and returns
the final state of its sink read back as a batch DataFrame. Output and
checkpoint live under the shared work folder unless given; the checkpoint of a
given output lies beside it. Running a job
again with the same checkpoint processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalis import config
from fiscalis.sources.tables import LEDGER, REVISIONS, SENT_ALERTS, read_table, table_path
from fiscalis.streaming import corrections as corr
from fiscalis.streaming import monitoring as mon


def _paths(spark, name, out_path, checkpoint):
    if checkpoint and not out_path:
        raise ValueError("a checkpoint belongs to an output: give out_path too")
    if out_path:
        return out_path, checkpoint or out_path.rstrip("/") + "-checkpoint"
    return mon.stream_paths(spark, name)


def stream_ledger_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Load the ledger continuously into a table partitioned by year, each row_id once."""
    out, cp = _paths(spark, "ledger-ingest", out_path, checkpoint)
    mon.write_ledger_stream(mon.ledger_stream(spark, table_path(tables_dir, LEDGER)), out, cp)
    return spark.read.parquet(out).select(*config.LEDGER_COLUMNS)


def new_alerts_stream(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Each new savings alert key once, skipping keys already sent."""
    out, cp = _paths(spark, "new-alerts", out_path, checkpoint)
    corr.raise_new_alerts(mon.ledger_stream(spark, table_path(tables_dir, LEDGER)),
                          read_table(spark, tables_dir, SENT_ALERTS), out, cp)
    return corr.alert_tables(spark, out).read("alerts")


def closed_period_rollups(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Digest per week, month and quarter, each held back until its days have closed and corrected by late rows."""
    out, cp = _paths(spark, "closed-periods", out_path, checkpoint)
    corr.roll_up_closed_periods(mon.ledger_stream(spark, table_path(tables_dir, LEDGER)), out, cp)
    return corr.closed_periods(spark, out)


def corrected_kpis_stream(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Headline figures and yearly means of every department, kept right while corrections stream in."""
    out, cp = _paths(spark, "corrected-kpis", out_path, checkpoint)
    corr.follow_corrections(read_table(spark, tables_dir, LEDGER),
                            mon.ledger_stream(spark, table_path(tables_dir, REVISIONS)), out, cp)
    return corr.corrected_kpis(spark, out)


def savings_changes_stream(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Crossed savings thresholds and significant changes of all municipalities, revised when a year arrives late."""
    out, cp = _paths(spark, "savings-changes", out_path, checkpoint)
    corr.watch_savings(mon.ledger_stream(spark, table_path(tables_dir, LEDGER)), out, cp)
    return corr.savings_changes(spark, out)


def daily_digest_stream(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Daily digest of the ledger stream, late rows counted in their own day."""
    out, cp = _paths(spark, "daily-digest", out_path, checkpoint)
    mon.digest_partials_stream(mon.ledger_stream(spark, table_path(tables_dir, LEDGER)), out, cp)
    return mon.read_digest(spark, out)


def stream_threshold_alerts(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Spending and balance threshold alerts of every main budget, kept up to date."""
    out, cp = _paths(spark, "threshold-alerts", out_path, checkpoint)
    mon.write_budget_means(mon.ledger_stream(spark, table_path(tables_dir, LEDGER)), out, cp)
    return mon.read_threshold_alerts(spark, out)


# Final results of the streams stated over the whole ledger as SQL.
NEW_ALERTS_STREAM_SQL = """
WITH alert_keys AS (
  SELECT DISTINCT fiscal_year, entity_code, budget_id,
         CASE WHEN per_capita < -100 THEN 'danger' ELSE 'positive' END AS severity
  FROM budget_ledger
  WHERE measure = 'Epargne brute' AND fiscal_year IS NOT NULL
    AND (per_capita < -100 OR per_capita > 300))
SELECT * FROM alert_keys k
WHERE NOT EXISTS (SELECT 1 FROM sent_alerts s WHERE k.fiscal_year = s.fiscal_year
                  AND k.entity_code = s.entity_code AND k.budget_id = s.budget_id
                  AND k.severity = s.severity)
"""

STREAM_THRESHOLD_ALERTS_SQL = """
WITH ledger AS (SELECT DISTINCT ON (row_id) * FROM budget_ledger),
means AS (
  SELECT fiscal_year, budget_id,
         avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS s,
         avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS r,
         avg(per_capita) FILTER (WHERE measure = 'Capacité ou besoin de financement') AS f
  FROM ledger WHERE budget_type = 'Budget principal' AND fiscal_year IS NOT NULL
  GROUP BY fiscal_year, budget_id),
rules AS (
  SELECT *, r - s AS spending, CASE WHEN r > 0 THEN (r - s) / r * 100 END AS ratio FROM means),
broken AS (
  SELECT *, 'low_spending' AS rule, 'warning' AS severity, spending AS value
  FROM rules WHERE spending < 800
  UNION ALL SELECT *, 'high_spending', 'warning', spending FROM rules WHERE spending > 2000
  UNION ALL SELECT *, 'high_spending_ratio', 'danger', ratio FROM rules WHERE ratio > 100
  UNION ALL SELECT *, 'negative_balance', 'danger', f FROM rules WHERE f < -50)
SELECT fiscal_year, budget_id, rule, severity, value FROM broken
"""


def closed_day_digest_stream(spark: SparkSession, tables_dir: str, delay: str = "7 days",
                             out_path: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Daily digest emitted once per day, when the watermark has passed the day's end.

    The watermark trails the newest publication time by ``delay``; days not
    yet closed are withheld, and rows arriving after their day was emitted
    are dropped from this view (the partial-based digest keeps them).
    """
    out, cp = _paths(spark, "closed-day-digest", out_path, checkpoint)
    stream = mon.ledger_stream(spark, table_path(tables_dir, LEDGER))
    writer = (mon.closed_day_digest_stream(stream, delay).writeStream.format("parquet")
              .outputMode("append"))
    mon.run(writer, cp, out)
    return spark.read.parquet(out)


# With the whole table in one micro-batch, the days emitted are those ending
# at least seven days before the newest publication time.
CLOSED_DAY_DIGEST_STREAM_SQL = """
WITH ledger AS (SELECT DISTINCT ON (row_id) * FROM budget_ledger),
days AS (
  SELECT CAST(date_trunc('day', published_at) AS TIMESTAMPTZ) AS period_start,
    count(*) AS rows_received,
    count(*) FILTER (WHERE measure = 'Epargne brute' AND per_capita < -100) AS danger_alerts,
    count(*) FILTER (WHERE measure = 'Epargne brute' AND per_capita >= -100
                     AND per_capita > 300) AS positive_alerts,
    coalesce(sum(amount) FILTER (WHERE budget_type = 'Budget principal'
                                 AND measure = 'Epargne brute'), 0) AS savings_total,
    coalesce(sum(amount) FILTER (WHERE budget_type = 'Budget principal'
                                 AND measure = 'Recettes totales hors emprunts'), 0)
      AS revenue_total
  FROM ledger GROUP BY 1)
SELECT * FROM days
WHERE period_start + INTERVAL 1 DAY
      <= (SELECT max(published_at) FROM budget_ledger) - INTERVAL 7 DAY
"""


CLOSED_PERIOD_ROLLUPS_SQL = """
WITH ledger AS (SELECT DISTINCT ON (row_id) * FROM budget_ledger),
rows AS (
  SELECT *, unnest(['week', 'month', 'quarter']) AS period FROM ledger),
periods AS (
  SELECT period, date_trunc(period, published_at) AS start, count(*) AS rows_received,
    count(*) FILTER (WHERE measure = 'Epargne brute' AND per_capita < -100) AS danger_alerts,
    count(*) FILTER (WHERE measure = 'Epargne brute' AND per_capita > 300) AS positive_alerts,
    coalesce(sum(amount) FILTER (WHERE budget_type = 'Budget principal' AND measure = 'Epargne brute'), 0) AS savings_total,
    coalesce(sum(amount) FILTER (WHERE budget_type = 'Budget principal'
                                 AND measure = 'Recettes totales hors emprunts'), 0) AS revenue_total
  FROM rows GROUP BY 1, 2)
SELECT period, CAST(start AS TIMESTAMPTZ) AS period_start, * EXCLUDE (period, start) FROM periods
WHERE start + CASE period WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 3 MONTH END
      <= (SELECT max(published_at) FROM budget_ledger) - INTERVAL 7 DAY
"""

# The figures recomputed from the ledger with all corrections merged in.
CORRECTED_KPIS_STREAM_SQL = """
WITH winners AS (
  SELECT * FROM ledger_revisions
  QUALIFY row_number() OVER (PARTITION BY fiscal_year, entity_code, budget_id, measure
                             ORDER BY published_at DESC, revision_id DESC) = 1),
merged AS (
  SELECT department_code, fiscal_year, entity_code, budget_type, measure, amount, population, per_capita
  FROM (SELECT DISTINCT ON (row_id) * FROM budget_ledger)
  ANTI JOIN winners USING (fiscal_year, entity_code, budget_id, measure)
  UNION ALL SELECT department_code, fiscal_year, entity_code, budget_type, measure, amount, population, per_capita FROM winners),
main AS (SELECT * FROM merged WHERE budget_type = 'Budget principal' AND fiscal_year IS NOT NULL),
people AS (
  SELECT department_code, fiscal_year, coalesce(sum(p), 0) AS population FROM (
    SELECT department_code, fiscal_year, entity_code, max(population) AS p FROM main GROUP BY ALL) GROUP BY ALL),
figures AS (
  SELECT department_code, fiscal_year,
    coalesce(sum(amount) FILTER (WHERE measure = 'Epargne brute'), 0) / 1e6 AS savings_total_m,
    coalesce(sum(amount) FILTER (WHERE measure = 'Recettes totales hors emprunts'), 0) / 1e6 AS revenue_total_m,
    count(DISTINCT entity_code) AS entity_count,
    CASE WHEN count(*) FILTER (WHERE measure = 'Epargne brute') = 0 THEN 0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Epargne brute') END AS savings_mean,
    CASE WHEN count(*) FILTER (WHERE measure = 'Recettes totales hors emprunts') = 0 THEN 0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') END AS revenue_mean,
    CASE WHEN count(*) FILTER (WHERE measure = 'Capacité ou besoin de financement') = 0 THEN 0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Capacité ou besoin de financement') END AS financing_mean
  FROM main GROUP BY ALL)
SELECT f.*, p.population FROM figures f JOIN people p
  ON f.fiscal_year = p.fiscal_year AND f.department_code IS NOT DISTINCT FROM p.department_code
"""

SAVINGS_CHANGES_STREAM_SQL = """
WITH means AS (
  SELECT entity_code, fiscal_year, avg(per_capita) AS value FROM (SELECT DISTINCT ON (row_id) * FROM budget_ledger)
  WHERE budget_type = 'Budget principal' AND measure = 'Epargne brute' AND fiscal_year IS NOT NULL AND per_capita IS NOT NULL
  GROUP BY ALL),
steps AS (
  SELECT *, lag(fiscal_year) OVER w AS previous_year, lag(value) OVER w AS previous_value
  FROM means WINDOW w AS (PARTITION BY entity_code ORDER BY fiscal_year)),
states AS (
  SELECT *, CASE WHEN value < -100 THEN 'danger' WHEN value > 300 THEN 'positive' ELSE 'normal' END AS state,
    CASE WHEN previous_value < -100 THEN 'danger' WHEN previous_value > 300 THEN 'positive' ELSE 'normal' END AS previous_state,
    CASE WHEN previous_value <> 0 THEN (value - previous_value) / abs(previous_value) * 100 END AS change_pct
  FROM steps WHERE previous_year IS NOT NULL)
SELECT * FROM (
  SELECT *, state <> 'normal' AND state <> previous_state AS crossing, coalesce(abs(round(change_pct, 6)) >= 50, false) AS significant
  FROM states) WHERE crossing OR significant
"""
