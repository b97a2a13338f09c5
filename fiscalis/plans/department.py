"""Jobs over one department: the analyses a department's finance team reads.

Each job takes a session and the folder holding the tables, reads what it
needs and returns a lazy DataFrame. The selection is the department's latest
year (all budget types); MAIN and ANNEX are its main and annex budgets;
trends read the department's main budgets over every year.

Beside each job sits the SQL that states the same result over the raw
tables, used to test the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.operators import alerts as alert_ops
from fiscalis.operators import benchmarks as bm
from fiscalis.operators import geography as geo
from fiscalis.operators import kpis
from fiscalis.operators import rankings
from fiscalis.operators import reporting
from fiscalis.operators import selection as sel_ops
from fiscalis.operators import services as svc
from fiscalis.operators import trends as tr
from fiscalis.sources import export
from fiscalis.sources.tables import LEDGER, PLACES, ZONES, materialize, read_table

DEPT = config.DEFAULT_DEPARTMENT


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER)


# Columns each family of jobs reads; deduplication keeps only these.
PAIR_COLUMNS = ("entity_code", "entity_name", "budget_type", "measure", "per_capita")
PROFILE_COLUMNS = ("budget_type", "measure", "per_capita")
KPI_COLUMNS = ("fiscal_year", "entity_code", "budget_type", "measure", "amount", "population")
ALERT_COLUMNS = ("entity_code", "entity_name", "budget_id", "measure", "per_capita")
BUDGET_COLUMNS = ("budget_id", "entity_code", "budget_type", "measure", "per_capita")
REPORT_COLUMNS = ("fiscal_year", "entity_code", "entity_name", "budget_id", "budget_type",
                  "measure", "amount", "population", "per_capita")
MAP_COLUMNS = ("entity_code", "entity_name", "budget_type", "measure", "amount", "population",
               "per_capita")
TREND_COLUMNS = ("fiscal_year", "entity_code", "budget_type", "measure", "per_capita")
ANNEX_COLUMNS = ("entity_code", "budget_id", "budget_label", "budget_type")


def latest_selection(spark: SparkSession, tables_dir: str, department: str = DEPT,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated rows of the department's latest year, all budget types."""
    return sel_ops.selection(_ledger(spark, tables_dir), department, columns=columns)


def latest_main(spark: SparkSession, tables_dir: str, department: str = DEPT,
                columns: Sequence[str] | None = None) -> DataFrame:
    return sel_ops.main_budgets(latest_selection(spark, tables_dir, department, columns))


def latest_annex(spark: SparkSession, tables_dir: str, department: str = DEPT,
                 columns: Sequence[str] | None = None) -> DataFrame:
    return sel_ops.annex_budgets(latest_selection(spark, tables_dir, department, columns))


def department_main_all_years(spark: SparkSession, tables_dir: str, department: str = DEPT,
                              columns: Sequence[str] | None = TREND_COLUMNS) -> DataFrame:
    """The department's main budgets over every year with a known year."""
    ledger = _ledger(spark, tables_dir)
    rows = sel_ops.main_budgets(sel_ops.filter_department(ledger, department))
    return sel_ops.deduplicate(rows.where(F.col("fiscal_year").isNotNull()), columns=columns)


# SQL of the scopes, shared by the reference queries below.
SCOPES_SQL = """
WITH ledger AS (SELECT DISTINCT ON (row_id) * FROM budget_ledger),
dept AS (SELECT * FROM ledger WHERE department_code = '974'),
sel AS (SELECT * FROM dept WHERE fiscal_year = (SELECT max(fiscal_year) FROM dept)),
main AS (SELECT * FROM sel WHERE budget_type = 'Budget principal'),
annex AS (SELECT * FROM sel WHERE budget_type = 'Budget annexe'),
dmain AS (SELECT * FROM dept WHERE budget_type = 'Budget principal' AND fiscal_year IS NOT NULL)
"""

# Kept savings/revenue pairs of the latest year, as SQL.
PAIRS_SQL = SCOPES_SQL + """,
rev AS (
  SELECT entity_code, per_capita AS r FROM (
    SELECT entity_code, per_capita,
           row_number() OVER (PARTITION BY entity_code ORDER BY row_id) AS n
    FROM main WHERE measure = 'Recettes totales hors emprunts') WHERE n = 1),
pairs AS (
  SELECT m.row_id, m.entity_code, m.entity_name, m.per_capita AS s,
         CASE WHEN rev.entity_code IS NULL THEN 0.0 ELSE rev.r END AS r
  FROM main m LEFT JOIN rev ON m.entity_code = rev.entity_code
  WHERE m.measure = 'Epargne brute'),
kept AS (SELECT * FROM pairs WHERE s IS NOT NULL AND r > 0)
"""


# ---------------------------------------------------------------- benchmarks

def entity_benchmarks(spark: SparkSession, tables_dir: str, department: str = DEPT,
                      benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """Latest year: each municipality's savings per head against the savings benchmark."""
    pairs = bm.pair_savings_revenue(latest_main(spark, tables_dir, department, PAIR_COLUMNS))
    return bm.entity_benchmarks(pairs, benchmarks)


ENTITY_BENCHMARKS_SQL = PAIRS_SQL + """
SELECT row_id, entity_code, entity_name, s AS savings_per_head, r AS revenue_per_head,
       r - s AS spending_per_head, s / r * 100 AS savings_rate, s - 150 AS gap,
       CASE WHEN s > 150 THEN 'Supérieur' ELSE 'Inférieur' END AS category
FROM kept
"""


def share_above_benchmark(spark: SparkSession, tables_dir: str, department: str = DEPT,
                          benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """How many municipalities save more per head than the benchmark, and their share."""
    ent = entity_benchmarks(spark, tables_dir, department, benchmarks)
    return bm.share_above_benchmark(ent).select("above_count", "total", "share_pct")


SHARE_ABOVE_BENCHMARK_SQL = PAIRS_SQL + """
SELECT count(*) FILTER (WHERE s > 150) AS above_count, count(*) AS total,
       count(*) FILTER (WHERE s > 150) * 100.0 / count(*) AS share_pct
FROM kept HAVING count(*) > 0
"""


def best_and_worst(spark: SparkSession, tables_dir: str, department: str = DEPT,
                   benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """The municipality furthest above and the one furthest below the savings benchmark."""
    ent = entity_benchmarks(spark, tables_dir, department, benchmarks)
    return bm.best_and_worst(ent).select("rank_kind", "row_id", "entity_code", "entity_name", "gap")


BEST_AND_WORST_SQL = PAIRS_SQL + """,
ranked AS (
  SELECT *, s - 150 AS gap,
         row_number() OVER (ORDER BY s - 150 DESC, row_id) AS b,
         row_number() OVER (ORDER BY s - 150, row_id) AS w
  FROM kept)
SELECT 'best' AS rank_kind, row_id, entity_code, entity_name, gap FROM ranked WHERE b = 1
UNION ALL
SELECT 'worst', row_id, entity_code, entity_name, gap FROM ranked WHERE w = 1
"""


def local_profile(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """The department's mean profile per head for the latest year."""
    return bm.local_profile(latest_main(spark, tables_dir, department, PROFILE_COLUMNS))


PROFILE_SQL = SCOPES_SQL + """,
means AS (
  SELECT avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS s,
         avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS r,
         count(*) FILTER (WHERE measure = 'Epargne brute') AS ns,
         count(*) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS nr
  FROM main),
profile AS (
  SELECT s AS savings_per_head, r AS revenue_per_head, r - s AS spending_per_head,
         CASE WHEN s IS NULL OR r IS NULL THEN NULL WHEN r > 0 THEN s / r * 100 ELSE 0.0 END
           AS savings_rate,
         CASE WHEN s IS NULL OR r IS NULL THEN NULL WHEN r > 0 THEN (r - s) / r * 100 ELSE 0.0 END
           AS spending_ratio
  FROM means WHERE ns > 0 AND nr > 0)
"""

LOCAL_PROFILE_SQL = PROFILE_SQL + "SELECT * FROM profile"


def benchmark_gaps(spark: SparkSession, tables_dir: str, department: str = DEPT,
                   benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """The profile against the five reference values, each gap judged."""
    return bm.benchmark_gaps(local_profile(spark, tables_dir, department), benchmarks)


BENCHMARK_GAPS_SQL = PROFILE_SQL + """,
v AS (
  SELECT 'savings' AS indicator, 1 AS position, savings_per_head AS local_value,
         150.0 AS benchmark, 'euro' AS unit, 1 AS polarity FROM profile
  UNION ALL SELECT 'revenue', 2, revenue_per_head, 1350.0, 'euro', 1 FROM profile
  UNION ALL SELECT 'spending', 3, spending_per_head, 1200.0, 'euro', 1 FROM profile
  UNION ALL SELECT 'savings_rate', 4, savings_rate, 11.1, 'percent', 1 FROM profile
  UNION ALL SELECT 'spending_ratio', 5, spending_ratio, 88.9, 'percent', -1 FROM profile)
SELECT indicator, position, local_value, benchmark, local_value - benchmark AS gap,
       CASE WHEN local_value IS NULL THEN NULL
            WHEN unit = 'euro' AND abs(local_value - benchmark) <= 0.5 THEN 'neutral'
            WHEN unit = 'percent' AND abs(local_value - benchmark) < 0.05 THEN 'neutral'
            WHEN sign(local_value - benchmark) * polarity > 0 THEN 'favourable'
            ELSE 'unfavourable' END AS verdict
FROM v
"""


def radar_scores(spark: SparkSession, tables_dir: str, department: str = DEPT,
                 benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """Local and reference profiles on five comparable radar axes."""
    return bm.radar_scores(local_profile(spark, tables_dir, department), benchmarks)


RADAR_SCORES_SQL = PROFILE_SQL + """
SELECT 'local' AS series, 'savings' AS axis, savings_per_head / 500 AS score FROM profile
UNION ALL SELECT 'local', 'revenue', revenue_per_head / 2000 FROM profile
UNION ALL SELECT 'local', 'spending', spending_per_head / 2000 FROM profile
UNION ALL SELECT 'local', 'savings_rate', savings_rate / 20 FROM profile
UNION ALL SELECT 'local', 'efficiency', (100 - spending_ratio) / 100 FROM profile
UNION ALL SELECT 'benchmark', 'savings', 150 / 500.0 FROM profile
UNION ALL SELECT 'benchmark', 'revenue', 1350 / 2000.0 FROM profile
UNION ALL SELECT 'benchmark', 'spending', 1200 / 2000.0 FROM profile
UNION ALL SELECT 'benchmark', 'savings_rate', 11.1 / 20 FROM profile
UNION ALL SELECT 'benchmark', 'efficiency', (100 - 88.9) / 100 FROM profile
"""


def top_financing(spark: SparkSession, tables_dir: str, department: str = DEPT,
                  n: int = 20) -> DataFrame:
    """The latest year's main budgets ranked by financing per head, top ``n``."""
    return rankings.top_financing(latest_main(spark, tables_dir, department, PAIR_COLUMNS), n).select(
        "position", "row_id", "entity_name", "per_capita")


TOP_FINANCING_SQL = SCOPES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY per_capita DESC, row_id) AS INTEGER) AS position,
         row_id, entity_name, per_capita
  FROM main
  WHERE measure = 'Capacité ou besoin de financement'
    AND per_capita IS NOT NULL AND entity_name IS NOT NULL)
WHERE position <= 20
"""


# ------------------------------------------------------------ scope and KPIs

def department_scope(spark: SparkSession, tables_dir: str, department: str = DEPT,
                     keep: bool = False) -> DataFrame:
    """Every row of the department over all years, flags normalised.

    With ``keep``, the scope is written once to the shared work folder
    (partitioned by year) and every later analysis reads that copy.
    """
    rows = sel_ops.department_rows(_ledger(spark, tables_dir), department, config.LEDGER_COLUMNS)
    scope = sel_ops.normalize_flags(rows)
    return materialize(scope, "department-scope", ("fiscal_year",)) if keep else scope


def _flag_sql(c: str) -> str:
    return f"NULLIF(upper(regexp_replace({c}, '[\\s\\pZ]+', '', 'g')), '') AS {c}"


DEPARTMENT_SCOPE_SQL = SCOPES_SQL + f"""
SELECT * REPLACE ({_flag_sql('rural')}, {_flag_sql('mountain')}, {_flag_sql('tourist')},
                  {_flag_sql('priority_district')})
FROM dept
"""


def member_selection(spark: SparkSession, tables_dir: str, department: str = DEPT,
                     groups: Sequence[str] = (), entities: Sequence[str] = ()) -> DataFrame:
    """The latest year's rows of chosen groups and entities; empty lists select all."""
    cols = ("fiscal_year", "group_name", "entity_code", "entity_name", "budget_id", "budget_type",
            "measure", "per_capita")
    rows = sel_ops.selection(_ledger(spark, tables_dir), department, None, groups, entities, cols)
    return rows.select("row_id", "fiscal_year", "group_name", "entity_code", "entity_name",
                       "budget_id", "budget_type", "measure", "per_capita")


MEMBER_SELECTION_SQL = SCOPES_SQL + """
SELECT row_id, fiscal_year, group_name, entity_code, entity_name, budget_id, budget_type,
       measure, per_capita FROM sel
"""


def filter_options(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Years, groups and entities a user can filter on, in display order."""
    # Distinct values and lowest row ids are the same with or without repeated deliveries.
    return kpis.filter_options(sel_ops.filter_department(_ledger(spark, tables_dir), department))


FILTER_OPTIONS_SQL = SCOPES_SQL + """
SELECT 'year' AS dimension, CAST(fiscal_year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY fiscal_year) AS INTEGER) AS position
FROM (SELECT DISTINCT fiscal_year FROM dept WHERE fiscal_year IS NOT NULL)
UNION ALL
SELECT 'group', group_name, CAST(row_number() OVER (ORDER BY first_row) AS INTEGER)
FROM (SELECT group_name, min(row_id) AS first_row FROM dept
      WHERE group_name IS NOT NULL GROUP BY group_name)
UNION ALL
SELECT 'entity', entity_name,
       CAST(row_number() OVER (ORDER BY entity_name COLLATE "binary") AS INTEGER)
FROM (SELECT DISTINCT entity_name FROM dept WHERE entity_name IS NOT NULL)
"""


def default_entities(spark: SparkSession, tables_dir: str, department: str = DEPT,
                     n: int = 10) -> DataFrame:
    """The default selection: first ``n`` distinct entity names in code-point order."""
    dept = sel_ops.filter_department(_ledger(spark, tables_dir), department)
    return kpis.default_entities(dept, n)


DEFAULT_ENTITIES_SQL = SCOPES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY entity_name COLLATE "binary") AS INTEGER) AS position,
         entity_name
  FROM (SELECT DISTINCT entity_name FROM dept WHERE entity_name IS NOT NULL))
WHERE position <= 10
"""


def overview_kpis(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Headline figures of the latest year: totals, entities and population."""
    return kpis.overview_kpis(latest_main(spark, tables_dir, department, KPI_COLUMNS),
                              ["fiscal_year"])


OVERVIEW_KPIS_SQL = SCOPES_SQL + """,
per_entity AS (
  SELECT fiscal_year, entity_code,
         sum(amount) FILTER (WHERE measure = 'Epargne brute') AS s,
         sum(amount) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS r,
         sum(population) AS pop_rows, max(population) AS pop
  FROM main GROUP BY fiscal_year, entity_code)
SELECT fiscal_year, coalesce(sum(s), 0) / 1e6 AS savings_total_m,
       coalesce(sum(r), 0) / 1e6 AS revenue_total_m,
       count(entity_code) AS entity_count, sum(pop_rows) AS population_row_sum,
       sum(pop) AS population
FROM per_entity GROUP BY fiscal_year
"""


def trait_filter(spark: SparkSession, tables_dir: str, department: str = DEPT,
                 mountain: bool | None = True, tourist: bool | None = False,
                 rural: bool | None = None, priority_district: bool | None = None) -> DataFrame:
    """The department's rows of municipalities with the chosen yes/no traits."""
    dept = sel_ops.filter_department(_ledger(spark, tables_dir), department)
    kept = sel_ops.filter_traits(dept, mountain=mountain, tourist=tourist, rural=rural,
                                 priority_district=priority_district)
    return sel_ops.deduplicate(kept, columns=("entity_code",))


TRAIT_FILTER_SQL = SCOPES_SQL + """
SELECT row_id, entity_code FROM dept
WHERE upper(regexp_replace(mountain, '[\\s\\pZ]+', '', 'g')) = 'OUI'
  AND upper(regexp_replace(tourist, '[\\s\\pZ]+', '', 'g')) = 'NON'
"""


# --------------------------------------------------------------------- alerts

def savings_alerts(spark: SparkSession, tables_dir: str, department: str = DEPT,
                   thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Savings alerts of every budget, main or annex, of the latest year."""
    alerts = alert_ops.savings_alerts(
        latest_selection(spark, tables_dir, department, ALERT_COLUMNS), thresholds)
    return alerts.select("row_id", "severity", "entity_code", "entity_name", "budget_id",
                         "per_capita", "indicator", "message")


ALERTS_SQL = SCOPES_SQL + """,
alerts AS (
  SELECT *, CASE WHEN per_capita < -100 THEN 'danger' ELSE 'positive' END AS severity,
         CASE WHEN per_capita < -100 THEN 'Épargne brute très faible : '
              ELSE 'Épargne brute exceptionnelle : ' END
           || format('{:,.0f}', per_capita) || ' €/hab' AS message
  FROM sel
  WHERE measure = 'Epargne brute' AND per_capita IS NOT NULL
    AND (per_capita < -100 OR per_capita > 300))
"""

SAVINGS_ALERTS_SQL = ALERTS_SQL + """
SELECT row_id, severity, entity_code, entity_name, budget_id, per_capita,
       'Épargne brute' AS indicator, message FROM alerts
"""


def alert_count(spark: SparkSession, tables_dir: str, department: str = DEPT,
                thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """The latest year's savings alerts by severity; always one row."""
    alerts = alert_ops.savings_alerts(
        latest_selection(spark, tables_dir, department, ALERT_COLUMNS), thresholds)
    return alert_ops.alert_count(alerts)


ALERT_COUNT_SQL = ALERTS_SQL + """
SELECT count(*) FILTER (WHERE severity = 'danger') AS danger_count,
       count(*) FILTER (WHERE severity = 'positive') AS positive_count,
       count(*) AS alert_count FROM alerts
"""


def first_alerts(spark: SparkSession, tables_dir: str, department: str = DEPT,
                 n: int = 5) -> DataFrame:
    """The first ``n`` savings alerts in file order, as the report lists them."""
    alerts = alert_ops.savings_alerts(latest_selection(spark, tables_dir, department, ALERT_COLUMNS))
    return alert_ops.first_alerts(alerts, n).select("position", "row_id", "severity",
                                                    "entity_name", "message")


FIRST_ALERTS_SQL = ALERTS_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, row_id, severity,
         entity_name, message FROM alerts)
WHERE position <= 5
"""


def threshold_alerts(spark: SparkSession, tables_dir: str, department: str = DEPT,
                     thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Spending, spending-ratio and balance rules broken by each main budget."""
    return alert_ops.threshold_alerts(latest_main(spark, tables_dir, department, BUDGET_COLUMNS),
                                      thresholds)


THRESHOLD_RULES_SQL = """
rules AS (
  SELECT *, r - s AS spending, CASE WHEN r > 0 THEN (r - s) / r * 100 END AS ratio FROM means),
broken AS (
  SELECT *, 'low_spending' AS rule, 'warning' AS severity, spending AS value
  FROM rules WHERE spending < 800
  UNION ALL SELECT *, 'high_spending', 'warning', spending FROM rules WHERE spending > 2000
  UNION ALL SELECT *, 'high_spending_ratio', 'danger', ratio FROM rules WHERE ratio > 100
  UNION ALL SELECT *, 'negative_balance', 'danger', f FROM rules WHERE f < -50)
"""

THRESHOLD_ALERTS_SQL = SCOPES_SQL + """,
means AS (
  SELECT budget_id, arg_min(entity_code, row_id) AS entity_code,
         avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS s,
         avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS r,
         avg(per_capita) FILTER (WHERE measure = 'Capacité ou besoin de financement') AS f
  FROM main GROUP BY budget_id),
""" + THRESHOLD_RULES_SQL + """
SELECT budget_id, rule, entity_code, severity, value FROM broken
"""


# ------------------------------------------------------------------- reports

def report_figures(spark: SparkSession, tables_dir: str, department: str = DEPT,
                   cfg: config.ReportConfig = config.ReportConfig()) -> DataFrame:
    """Figures of the summary report for the latest year."""
    figures = reporting.report_figures(latest_selection(spark, tables_dir, department, REPORT_COLUMNS),
                                       ["fiscal_year"], cfg)
    return figures.select("fiscal_year", "entity_count", "population_row_sum",
                          "savings_total_m", "savings_per_head", "benchmark", "gap",
                          "alert_count", "first_alert_ids")


REPORT_FIGURES_SQL = ALERTS_SQL + """,
fig AS (
  SELECT fiscal_year, count(DISTINCT entity_code) AS entity_count,
         sum(population) AS population_row_sum,
         coalesce(sum(amount) FILTER (WHERE measure = 'Epargne brute'), 0) / 1e6 AS savings_total_m,
         avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS savings_per_head
  FROM main GROUP BY fiscal_year)
SELECT fiscal_year, entity_count, population_row_sum, savings_total_m, savings_per_head,
       150.0 AS benchmark, savings_per_head - 150 AS gap,
       (SELECT count(*) FROM alerts) AS alert_count,
       coalesce((SELECT list(row_id ORDER BY row_id) FROM
                 (SELECT row_id FROM alerts ORDER BY row_id LIMIT 5)), []::BIGINT[])
         AS first_alert_ids
FROM fig
"""


def display_entity_table(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """The latest year's main-budget savings rows rendered as publication text."""
    return reporting.display_entity_table(latest_main(spark, tables_dir, department, MAP_COLUMNS))


def _compact_sql(x: str, currency: bool = False) -> str:
    euro = "'€' || " if currency else ""
    return f"""CASE WHEN {x} IS NULL THEN '-'
      WHEN abs({x}) >= 1e9 THEN {euro}format('{{:,.1f}}', {x} / 1e9) || 'Md'
      WHEN abs({x}) >= 1e6 THEN {euro}format('{{:,.1f}}', {x} / 1e6) || 'M'
      WHEN abs({x}) >= 1e3 THEN {euro}format('{{:,.1f}}', {x} / 1e3) || 'K'
      ELSE {euro}format('{{:,.1f}}', {x}) END"""


DISPLAY_ENTITY_TABLE_SQL = SCOPES_SQL + f"""
SELECT row_id, entity_name,
       CASE WHEN population IS NULL THEN '-' ELSE format('{{:,.0f}}', population) END
         AS population_text,
       {_compact_sql('per_capita')} AS per_capita_text,
       {_compact_sql('amount', True)} AS amount_text
FROM main WHERE measure = 'Epargne brute'
"""


def export_selection(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     run_date: dt.date | None = None, department: str = DEPT) -> DataFrame:
    """Write the latest year's rows as a CSV folder named for the run date; return the rows read back.

    Without ``out_dir`` the folder goes under the shared work folder.
    """
    rows = latest_selection(spark, tables_dir, department, config.LEDGER_COLUMNS)
    path = export.export_csv(rows, out_dir, run_date or dt.date.today())
    return export.read_export(spark, path)


EXPORT_SELECTION_SQL = SCOPES_SQL + "SELECT * EXCLUDE (row_id) FROM sel"


# -------------------------------------------------------------------- trends

def yearly_trends(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Mean savings, revenue and financing per head, year by year, with entity counts."""
    return tr.yearly_trends(department_main_all_years(spark, tables_dir, department))


TRENDS_SQL = SCOPES_SQL + """,
trends AS (
  SELECT fiscal_year,
    CASE WHEN count(*) FILTER (WHERE measure = 'Epargne brute') = 0 THEN 0.0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Epargne brute') END AS savings_mean,
    CASE WHEN count(*) FILTER (WHERE measure = 'Recettes totales hors emprunts') = 0 THEN 0.0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') END
      AS revenue_mean,
    CASE WHEN count(*) FILTER (WHERE measure = 'Capacité ou besoin de financement') = 0 THEN 0.0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Capacité ou besoin de financement') END
      AS financing_mean,
    count(DISTINCT entity_code) AS entity_count
  FROM dmain GROUP BY fiscal_year),
changes AS (
  SELECT fiscal_year,
    CASE WHEN lag(savings_mean) OVER w <> 0
         THEN (savings_mean / lag(savings_mean) OVER w - 1) * 100 END AS savings_change_pct,
    CASE WHEN lag(revenue_mean) OVER w <> 0
         THEN (revenue_mean / lag(revenue_mean) OVER w - 1) * 100 END AS revenue_change_pct
  FROM trends WINDOW w AS (ORDER BY fiscal_year))
"""

YEARLY_TRENDS_SQL = TRENDS_SQL + "SELECT * FROM trends"


def trend_changes(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Year-on-year change in percent of mean savings and revenue per head."""
    return tr.trend_changes(yearly_trends(spark, tables_dir, department))


TREND_CHANGES_SQL = TRENDS_SQL + "SELECT * FROM changes"


def latest_change(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """The most recent year's changes with their direction."""
    return tr.latest_change(trend_changes(spark, tables_dir, department))


LATEST_CHANGE_SQL = TRENDS_SQL + """
SELECT fiscal_year, savings_change_pct, revenue_change_pct,
  CASE WHEN savings_change_pct > 0 THEN 'up' WHEN savings_change_pct < 0 THEN 'down'
       ELSE 'neutral' END AS savings_direction,
  CASE WHEN revenue_change_pct > 0 THEN 'up' WHEN revenue_change_pct < 0 THEN 'down'
       ELSE 'neutral' END AS revenue_direction
FROM changes WHERE fiscal_year = (SELECT max(fiscal_year) FROM changes)
"""


def period_mean(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """The mean of the yearly savings means over the whole period."""
    return tr.period_mean(yearly_trends(spark, tables_dir, department))


PERIOD_MEAN_SQL = TRENDS_SQL + """
SELECT count(*) AS years, avg(savings_mean) AS savings_period_mean FROM trends
HAVING count(*) > 0
"""


def _entity_values(spark, tables_dir, department):
    return tr.entity_year_values(department_main_all_years(spark, tables_dir, department))


ENTITY_VALUES_SQL = SCOPES_SQL + """,
ev AS (
  SELECT entity_code, fiscal_year, avg(per_capita) AS value FROM dmain
  WHERE measure = 'Epargne brute' AND entity_code IS NOT NULL
  GROUP BY entity_code, fiscal_year HAVING avg(per_capita) IS NOT NULL)
"""


def threshold_crossings(spark: SparkSession, tables_dir: str, department: str = DEPT,
                        thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Entity-years whose savings state turns to danger or positive."""
    return tr.threshold_crossings(_entity_values(spark, tables_dir, department), thresholds)


THRESHOLD_CROSSINGS_SQL = ENTITY_VALUES_SQL + """,
st AS (
  SELECT *, CASE WHEN value < -100 THEN 'danger' WHEN value > 300 THEN 'positive'
                 ELSE 'normal' END AS state FROM ev),
pr AS (SELECT *, lag(state) OVER (PARTITION BY entity_code ORDER BY fiscal_year)
         AS previous_state FROM st)
SELECT entity_code, fiscal_year, state, previous_state FROM pr
WHERE state <> 'normal' AND previous_state IS NOT NULL AND state <> previous_state
"""


def significant_changes(spark: SparkSession, tables_dir: str, department: str = DEPT,
                        min_pct: float = 50.0) -> DataFrame:
    """Entity-years whose savings per head moved by at least ``min_pct`` %."""
    return tr.significant_changes(_entity_values(spark, tables_dir, department), min_pct)


SIGNIFICANT_CHANGES_SQL = ENTITY_VALUES_SQL + """,
pr AS (
  SELECT entity_code, fiscal_year, value,
         lag(fiscal_year) OVER w AS previous_year, lag(value) OVER w AS previous_value
  FROM ev WINDOW w AS (PARTITION BY entity_code ORDER BY fiscal_year)),
ch AS (SELECT *, CASE WHEN previous_value <> 0
                      THEN (value - previous_value) / abs(previous_value) * 100 END AS change_pct
       FROM pr)
SELECT entity_code, fiscal_year, previous_year, value, previous_value, change_pct FROM ch
WHERE abs(change_pct) >= 50
"""


def persistent_danger(spark: SparkSession, tables_dir: str, department: str = DEPT,
                      min_years: int = 2) -> DataFrame:
    """Runs of consecutive years with savings in danger."""
    return tr.persistent_danger(_entity_values(spark, tables_dir, department),
                                min_years=min_years)


PERSISTENT_DANGER_SQL = ENTITY_VALUES_SQL + """,
d AS (SELECT entity_code, fiscal_year,
             fiscal_year - row_number() OVER (PARTITION BY entity_code ORDER BY fiscal_year) AS run
      FROM ev WHERE value < -100)
SELECT entity_code, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
       CAST(count(*) AS INTEGER) AS years
FROM d GROUP BY entity_code, run HAVING count(*) >= 2
"""


def entity_trend_slopes(spark: SparkSession, tables_dir: str, department: str = DEPT,
                        min_years: int = 3) -> DataFrame:
    """Least-squares savings slope per municipality, in euros per head per year."""
    return tr.entity_trend_slopes(_entity_values(spark, tables_dir, department), min_years)


ENTITY_TREND_SLOPES_SQL = ENTITY_VALUES_SQL + """
SELECT entity_code, CAST(count(*) AS INTEGER) AS n_years, min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year, regr_slope(value, fiscal_year) AS slope
FROM ev GROUP BY entity_code HAVING count(*) >= 3
"""


# ------------------------------------------------------------------ geography

def _department_names(spark, tables_dir, department):
    dept = sel_ops.filter_department(_ledger(spark, tables_dir), department)
    return dept.where(F.col("entity_name").isNotNull()).select("entity_name").distinct()


NAMES_SQL = SCOPES_SQL + """,
names AS (SELECT DISTINCT entity_name FROM budget_ledger
          WHERE department_code = '974' AND entity_name IS NOT NULL)
"""

_STRIP = "regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"


def geocode_entities(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Coordinates of every entity name of the department, default point for misses."""
    names = _department_names(spark, tables_dir, department)
    return geo.geocode(names, read_table(spark, tables_dir, PLACES)).select(
        "entity_name", "name_key", "lat", "lon", "matched")


GEOCODE_ENTITIES_SQL = NAMES_SQL + f"""
SELECT n.entity_name, upper({_STRIP.format(x='n.entity_name')}) AS name_key,
       coalesce(p.lat, -21.1151) AS lat, coalesce(p.lon, 55.5364) AS lon,
       p.name_key IS NOT NULL AS matched
FROM names n LEFT JOIN place_coordinates p
  ON p.name_key = upper({_STRIP.format(x='n.entity_name')})
"""


def savings_bands(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Colour band of each main-budget savings value of the latest year."""
    return geo.savings_bands(latest_main(spark, tables_dir, department, MAP_COLUMNS)).select(
        "row_id", "entity_code", "per_capita", "band", "band_label")


_BAND_SQL = """CASE WHEN per_capita < 0 THEN 'red' WHEN per_capita < 100 THEN 'orange'
                    WHEN per_capita < 300 THEN 'lightgreen' ELSE 'green' END"""

SAVINGS_BANDS_SQL = SCOPES_SQL + f"""
SELECT row_id, entity_code, per_capita, {_BAND_SQL} AS band,
  CASE WHEN per_capita < 0 THEN 'Déficit' WHEN per_capita < 100 THEN 'Faible'
       WHEN per_capita < 300 THEN 'Bonne' ELSE 'Excellente' END AS band_label
FROM main WHERE measure = 'Epargne brute' AND per_capita IS NOT NULL
"""


def map_points(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """One map point per main-budget savings value, with band and implied total."""
    return geo.map_points(latest_main(spark, tables_dir, department, MAP_COLUMNS),
                          read_table(spark, tables_dir, PLACES))


MAP_POINTS_SQL = SCOPES_SQL + f"""
SELECT m.row_id, m.entity_name, coalesce(p.lat, -21.1151) AS lat,
       coalesce(p.lon, 55.5364) AS lon, p.name_key IS NOT NULL AS matched,
       {_BAND_SQL} AS band, m.per_capita, m.population, m.per_capita * m.population AS implied_total
FROM main m LEFT JOIN place_coordinates p
  ON p.name_key = upper({_STRIP.format(x='m.entity_name')})
WHERE m.measure = 'Epargne brute' AND m.per_capita IS NOT NULL
"""


def assign_zones(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Zone of each entity name of the department; names in no zone are left out."""
    names = _department_names(spark, tables_dir, department)
    return geo.assign_zones(names, read_table(spark, tables_dir, ZONES)).select(
        "entity_name", "zone", "zone_order")


ASSIGN_ZONES_SQL = NAMES_SQL + """
SELECT n.entity_name, z.zone, z.zone_order
FROM names n JOIN (SELECT DISTINCT ON (name_key) * FROM zone_members) z
  ON z.name_key = upper(n.entity_name)
"""


def zone_summary(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """The latest year's main-budget savings per zone: rows, population, mean per head."""
    return geo.zone_summary(latest_main(spark, tables_dir, department, MAP_COLUMNS),
                            read_table(spark, tables_dir, ZONES)).select(
        "zone", "zone_order", "row_count", "population_sum", "mean_per_head")


ZONE_SUMMARY_SQL = SCOPES_SQL + """
SELECT z.zone, min(z.zone_order) AS zone_order, count(*) AS row_count,
       sum(m.population) AS population_sum, avg(m.per_capita) AS mean_per_head
FROM main m JOIN (SELECT DISTINCT ON (name_key) * FROM zone_members) z
  ON z.name_key = upper(m.entity_name)
WHERE m.measure = 'Epargne brute'
GROUP BY z.zone
"""


def unmatched_places(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Entity names with no coordinates or no zone, for gazetteer upkeep."""
    names = _department_names(spark, tables_dir, department)
    coded = geo.geocode(names, read_table(spark, tables_dir, PLACES))
    zoned = geo.assign_zones(coded, read_table(spark, tables_dir, ZONES), how="left")
    return (zoned.select("entity_name", F.col("matched").alias("has_coordinates"),
                         F.col("zone").isNotNull().alias("has_zone"))
            .where(~F.col("has_coordinates") | ~F.col("has_zone")))


UNMATCHED_PLACES_SQL = NAMES_SQL + f"""
SELECT * FROM (
  SELECT n.entity_name,
         EXISTS (SELECT 1 FROM place_coordinates p
                 WHERE p.name_key = upper({_STRIP.format(x='n.entity_name')})) AS has_coordinates,
         EXISTS (SELECT 1 FROM zone_members z WHERE z.name_key = upper(n.entity_name)) AS has_zone
  FROM names n)
WHERE NOT has_coordinates OR NOT has_zone
"""


# ------------------------------------------------------------------- services

def _classified(spark, tables_dir, department):
    return svc.classify_services(latest_annex(spark, tables_dir, department, ANNEX_COLUMNS))


_SERVICE_SQL = """CASE WHEN lower(budget_label) LIKE '%eau%' THEN 'Eau'
  WHEN lower(budget_label) LIKE '%assain%' THEN 'Assainissement'
  WHEN lower(budget_label) LIKE '%pompe%' THEN 'Pompes funèbres'
  WHEN lower(budget_label) LIKE '%spanc%' THEN 'SPANC' ELSE 'Autres' END"""

CLASSIFIED_SQL = SCOPES_SQL + f""",
classified AS (SELECT *, {_SERVICE_SQL} AS service FROM annex)
"""


def service_classification(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """The public service each annex-budget row of the latest year runs."""
    return _classified(spark, tables_dir, department).select(
        "row_id", "budget_id", "budget_label", "service")


SERVICE_CLASSIFICATION_SQL = CLASSIFIED_SQL + """
SELECT row_id, budget_id, budget_label, service FROM classified
"""


def service_mix(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Annex budgets of the latest year by service: rows, budgets, share and rank."""
    return svc.service_mix(_classified(spark, tables_dir, department)).select(
        "service", "row_count", "budget_count", "share_pct", "position")


SERVICE_MIX_SQL = CLASSIFIED_SQL + """
SELECT service, count(*) AS row_count, count(DISTINCT budget_id) AS budget_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, service COLLATE "binary") AS INTEGER)
         AS position
FROM classified GROUP BY service
"""


def annex_budget_inventory(spark: SparkSession, tables_dir: str, department: str = DEPT) -> DataFrame:
    """Per municipality, its annex budgets of the latest year and their services."""
    return svc.annex_budget_inventory(_classified(spark, tables_dir, department))


ANNEX_BUDGET_INVENTORY_SQL = CLASSIFIED_SQL + """
SELECT entity_code, count(DISTINCT budget_id) AS annex_budgets,
       list_sort(list(DISTINCT service)) AS services
FROM classified WHERE entity_code IS NOT NULL GROUP BY entity_code
"""


def report_text(spark: SparkSession, tables_dir: str, report_date: dt.date | None = None,
                department: str | None = None,
                cfg: config.ReportConfig = config.ReportConfig()) -> DataFrame:
    """One summary report per department and year, rendered as text.

    Without ``department`` every department and year gets its document in
    the same job; the figures and first alerts are computed per scope.
    """
    from fiscalis.plans.national import national_rows
    rows = national_rows(spark, tables_dir, ("department_code", *REPORT_COLUMNS))
    if department is not None:
        rows = rows.where(F.col("department_code") == F.lit(department))
    by = ["department_code", "fiscal_year"]
    figures = reporting.report_figures(rows, by, cfg)
    return reporting.report_text(figures, report_date or dt.date.today(), by, cfg)
