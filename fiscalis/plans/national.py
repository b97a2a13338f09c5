"""Jobs over every department and year at once.

A scope is a (department_code, fiscal_year) pair, with the code grouped
exactly as read: a null or padded code forms its own scope. The same
operators as the department jobs run here with ``by`` set to the scope
columns, so one job answers every scope; scope keys join null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import is_measure
from fiscalis.operators import alerts as alert_ops
from fiscalis.operators import benchmarks as bm
from fiscalis.operators import geography as geo
from fiscalis.operators import kpis
from fiscalis.operators import models
from fiscalis.operators import peers
from fiscalis.operators import rankings
from fiscalis.operators import reporting
from fiscalis.operators import selection as sel_ops
from fiscalis.operators import services as svc
from fiscalis.operators import trends as tr
from fiscalis.sources.tables import LEDGER, SENT_ALERTS, ZONES, materialize, read_table, write_table

SCOPE = ["department_code", "fiscal_year"]


def national_rows(spark: SparkSession, tables_dir: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated ledger rows of every department with a known fiscal year.

    With ``columns`` only those are kept, and copies are dropped by a hash
    distinct over them (filters on them run before the shuffle).
    """
    ledger = read_table(spark, tables_dir, LEDGER)
    return sel_ops.deduplicate(ledger.where(F.col("fiscal_year").isNotNull()), columns=columns)


def national_main(spark: SparkSession, tables_dir: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    return sel_ops.main_budgets(national_rows(spark, tables_dir, columns))


def _cols(*names: str) -> tuple[str, ...]:
    return ("department_code", "fiscal_year", *names)


NATIONAL_SQL = """
WITH ledger AS (SELECT DISTINCT ON (row_id) * FROM budget_ledger),
nat AS (SELECT * FROM ledger WHERE fiscal_year IS NOT NULL),
nmain AS (SELECT * FROM nat WHERE budget_type = 'Budget principal'),
nannex AS (SELECT * FROM nat WHERE budget_type = 'Budget annexe')
"""


def national_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of every department and year in one job."""
    cols = _cols("entity_code", "budget_type", "measure", "amount", "population")
    return kpis.overview_kpis(national_main(spark, tables_dir, cols), SCOPE)


NATIONAL_KPIS_SQL = NATIONAL_SQL + """,
per_entity AS (
  SELECT department_code, fiscal_year, entity_code,
         sum(amount) FILTER (WHERE measure = 'Epargne brute') AS s,
         sum(amount) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS r,
         sum(population) AS pop_rows, max(population) AS pop
  FROM nmain GROUP BY ALL)
SELECT department_code, fiscal_year, coalesce(sum(s), 0) / 1e6 AS savings_total_m,
       coalesce(sum(r), 0) / 1e6 AS revenue_total_m, count(entity_code) AS entity_count,
       sum(pop_rows) AS population_row_sum, sum(pop) AS population
FROM per_entity GROUP BY department_code, fiscal_year
"""


def national_alerts_summary(spark: SparkSession, tables_dir: str,
                            thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Savings alerts by severity, with the entities concerned, per department and year."""
    rows = national_rows(spark, tables_dir, _cols("entity_code", "measure", "per_capita"))
    alerts = alert_ops.savings_alerts(rows, thresholds)
    return (alerts.groupBy(*SCOPE, "severity")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.count_distinct("entity_code").alias("entity_count")))


NATIONAL_ALERTS_SUMMARY_SQL = NATIONAL_SQL + """
SELECT department_code, fiscal_year,
       CASE WHEN per_capita < -100 THEN 'danger' ELSE 'positive' END AS severity,
       count(*) AS alert_count, count(DISTINCT entity_code) AS entity_count
FROM nat WHERE measure = 'Epargne brute' AND (per_capita < -100 OR per_capita > 300)
GROUP BY ALL
"""


def _national_benchmarks(spark, tables_dir, benchmarks):
    cols = _cols("entity_code", "entity_name", "budget_type", "measure", "per_capita")
    pairs = bm.pair_savings_revenue(national_main(spark, tables_dir, cols), SCOPE)
    return bm.entity_benchmarks(pairs, benchmarks, SCOPE)


def national_entity_benchmarks(spark: SparkSession, tables_dir: str,
                               benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """Every municipality's savings per head against the benchmark, all scopes."""
    return _national_benchmarks(spark, tables_dir, benchmarks).select(
        "row_id", *SCOPE, "entity_code", "savings_per_head", "revenue_per_head",
        "spending_per_head", "savings_rate", "gap", "category")


def write_national_entity_benchmarks(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the nationwide comparison as a table partitioned by fiscal year; return it."""
    write_table(national_entity_benchmarks(spark, tables_dir), path, ("fiscal_year",))
    return spark.read.parquet(path)


NATIONAL_PAIRS_SQL = NATIONAL_SQL + """,
rev AS (
  SELECT department_code, fiscal_year, entity_code, per_capita AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY department_code, fiscal_year, entity_code
                                 ORDER BY row_id) AS n
    FROM nmain WHERE measure = 'Recettes totales hors emprunts') WHERE n = 1),
pairs AS (
  SELECT m.row_id, m.department_code, m.fiscal_year, m.entity_code, m.per_capita AS s,
         CASE WHEN rev.entity_code IS NULL THEN 0.0 ELSE rev.r END AS r
  FROM nmain m LEFT JOIN rev
    ON m.department_code IS NOT DISTINCT FROM rev.department_code
   AND m.fiscal_year = rev.fiscal_year AND m.entity_code = rev.entity_code
  WHERE m.measure = 'Epargne brute'),
kept AS (SELECT * FROM pairs WHERE s IS NOT NULL AND r > 0)
"""

NATIONAL_ENTITY_BENCHMARKS_SQL = NATIONAL_PAIRS_SQL + """
SELECT row_id, department_code, fiscal_year, entity_code, s AS savings_per_head,
       r AS revenue_per_head, r - s AS spending_per_head, s / r * 100 AS savings_rate,
       s - 150 AS gap, CASE WHEN s > 150 THEN 'Supérieur' ELSE 'Inférieur' END AS category
FROM kept
"""


def national_benchmark_share(spark: SparkSession, tables_dir: str,
                             benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """Per department and year, the share of municipalities above the benchmark."""
    ent = _national_benchmarks(spark, tables_dir, benchmarks)
    return bm.share_above_benchmark(ent, SCOPE).select(*SCOPE, "above_count", "total",
                                                       "share_pct")


NATIONAL_BENCHMARK_SHARE_SQL = NATIONAL_PAIRS_SQL + """
SELECT department_code, fiscal_year, count(*) FILTER (WHERE s > 150) AS above_count,
       count(*) AS total, count(*) FILTER (WHERE s > 150) * 100.0 / count(*) AS share_pct
FROM kept GROUP BY ALL
"""


def national_best_and_worst(spark: SparkSession, tables_dir: str,
                            benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """Per department and year, the municipalities furthest above and below the benchmark."""
    ent = _national_benchmarks(spark, tables_dir, benchmarks)
    return bm.best_and_worst(ent, SCOPE, fields=("entity_code",)).select(
        *SCOPE, "rank_kind", "row_id", "entity_code", "gap")


NATIONAL_BEST_AND_WORST_SQL = NATIONAL_PAIRS_SQL + """,
ranked AS (
  SELECT *, s - 150 AS gap,
    row_number() OVER (PARTITION BY department_code, fiscal_year ORDER BY s DESC, row_id) AS b,
    row_number() OVER (PARTITION BY department_code, fiscal_year ORDER BY s, row_id) AS w
  FROM kept)
SELECT department_code, fiscal_year, 'best' AS rank_kind, row_id, entity_code, gap
FROM ranked WHERE b = 1
UNION ALL
SELECT department_code, fiscal_year, 'worst', row_id, entity_code, gap FROM ranked WHERE w = 1
"""


def national_top_financing(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Main budgets ranked by financing per head, top ``n`` in every department and year."""
    cols = _cols("entity_name", "budget_type", "measure", "per_capita")
    return rankings.top_financing(national_main(spark, tables_dir, cols), n, SCOPE).select(
        *SCOPE, "position", "row_id", "entity_name", "per_capita")


NATIONAL_TOP_FINANCING_SQL = NATIONAL_SQL + """
SELECT * FROM (
  SELECT department_code, fiscal_year,
         CAST(row_number() OVER (PARTITION BY department_code, fiscal_year
                                 ORDER BY per_capita DESC, row_id) AS INTEGER) AS position,
         row_id, entity_name, per_capita
  FROM nmain WHERE measure = 'Capacité ou besoin de financement'
    AND per_capita IS NOT NULL AND entity_name IS NOT NULL)
WHERE position <= 20
"""


def national_service_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annex budgets by service in every department and year."""
    rows = national_rows(spark, tables_dir, _cols("budget_id", "budget_label", "budget_type"))
    annex = sel_ops.annex_budgets(rows)
    return svc.service_mix(svc.classify_services(annex), SCOPE).select(
        *SCOPE, "service", "row_count", "budget_count", "share_pct")


NATIONAL_SERVICE_MIX_SQL = NATIONAL_SQL + """
SELECT department_code, fiscal_year, service, count(*) AS row_count,
       count(DISTINCT budget_id) AS budget_count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY department_code, fiscal_year)
         AS share_pct
FROM (SELECT *, CASE WHEN lower(budget_label) LIKE '%eau%' THEN 'Eau'
        WHEN lower(budget_label) LIKE '%assain%' THEN 'Assainissement'
        WHEN lower(budget_label) LIKE '%pompe%' THEN 'Pompes funèbres'
        WHEN lower(budget_label) LIKE '%spanc%' THEN 'SPANC' ELSE 'Autres' END AS service
      FROM nannex)
GROUP BY department_code, fiscal_year, service
"""


def national_zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-budget savings by zone for every year, over all departments."""
    cols = ("fiscal_year", "entity_name", "budget_type", "measure", "population", "per_capita")
    return geo.zone_summary(national_main(spark, tables_dir, cols),
                            read_table(spark, tables_dir, ZONES),
                            ["fiscal_year"]).select("fiscal_year", "zone", "zone_order",
                                                    "row_count", "population_sum", "mean_per_head")


NATIONAL_ZONE_SUMMARY_SQL = NATIONAL_SQL + """
SELECT m.fiscal_year, z.zone, min(z.zone_order) AS zone_order, count(*) AS row_count,
       sum(m.population) AS population_sum, avg(m.per_capita) AS mean_per_head
FROM nmain m JOIN (SELECT DISTINCT ON (name_key) * FROM zone_members) z
  ON z.name_key = upper(m.entity_name)
WHERE m.measure = 'Epargne brute'
GROUP BY m.fiscal_year, z.zone
"""


def national_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean savings, revenue and financing per head for every department."""
    cols = _cols("entity_code", "budget_type", "measure", "per_capita")
    return tr.yearly_trends(national_main(spark, tables_dir, cols), ["department_code"])


NATIONAL_TRENDS_BASE_SQL = NATIONAL_SQL + """,
trends AS (
  SELECT department_code, fiscal_year,
    CASE WHEN count(*) FILTER (WHERE measure = 'Epargne brute') = 0 THEN 0.0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Epargne brute') END AS savings_mean,
    CASE WHEN count(*) FILTER (WHERE measure = 'Recettes totales hors emprunts') = 0 THEN 0.0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') END
      AS revenue_mean,
    CASE WHEN count(*) FILTER (WHERE measure = 'Capacité ou besoin de financement') = 0 THEN 0.0
         ELSE avg(per_capita) FILTER (WHERE measure = 'Capacité ou besoin de financement') END
      AS financing_mean,
    count(DISTINCT entity_code) AS entity_count
  FROM nmain GROUP BY department_code, fiscal_year)
"""

NATIONAL_TRENDS_SQL = NATIONAL_TRENDS_BASE_SQL + "SELECT * FROM trends"


def national_trend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year changes of mean savings and revenue per head, per department."""
    return tr.trend_changes(national_trends(spark, tables_dir), ["department_code"])


NATIONAL_TREND_CHANGES_SQL = NATIONAL_TRENDS_BASE_SQL + """
SELECT department_code, fiscal_year,
  CASE WHEN lag(savings_mean) OVER w <> 0
       THEN (savings_mean / lag(savings_mean) OVER w - 1) * 100 END AS savings_change_pct,
  CASE WHEN lag(revenue_mean) OVER w <> 0
       THEN (revenue_mean / lag(revenue_mean) OVER w - 1) * 100 END AS revenue_change_pct
FROM trends WINDOW w AS (PARTITION BY department_code ORDER BY fiscal_year)
"""


def national_profile_by_stratum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference values derived from the data: mean profile per year and population band."""
    keys = ["fiscal_year", "population_stratum"]
    cols = ("fiscal_year", "population_stratum", "entity_code", "budget_type", "measure",
            "per_capita")
    main = national_main(spark, tables_dir, cols).where(F.col("population_stratum").isNotNull())
    pc = F.col("per_capita")
    means = (main.groupBy(*keys)
             .agg(F.avg(F.when(is_measure(config.SAVINGS), pc)).alias("savings_per_head"),
                  F.avg(F.when(is_measure(config.REVENUE), pc)).alias("revenue_per_head"),
                  F.count_if(is_measure(config.SAVINGS)).alias("ns"),
                  F.count_if(is_measure(config.REVENUE)).alias("nr"),
                  F.count_distinct("entity_code").alias("entity_count"))
             .where((F.col("ns") > 0) & (F.col("nr") > 0)))
    return bm.with_rates(means).select(*keys, "savings_per_head", "revenue_per_head",
                                       "spending_per_head", "savings_rate", "spending_ratio",
                                       "entity_count")


NATIONAL_PROFILE_BY_STRATUM_SQL = NATIONAL_SQL + """,
m AS (
  SELECT fiscal_year, population_stratum,
         avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS s,
         avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS r,
         count(*) FILTER (WHERE measure = 'Epargne brute') AS ns,
         count(*) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS nr,
         count(DISTINCT entity_code) AS entity_count
  FROM nmain WHERE population_stratum IS NOT NULL GROUP BY ALL)
SELECT fiscal_year, population_stratum, s AS savings_per_head, r AS revenue_per_head,
       r - s AS spending_per_head,
       CASE WHEN s IS NULL OR r IS NULL THEN NULL WHEN r > 0 THEN s / r * 100 ELSE 0.0 END
         AS savings_rate,
       CASE WHEN s IS NULL OR r IS NULL THEN NULL WHEN r > 0 THEN (r - s) / r * 100 ELSE 0.0 END
         AS spending_ratio,
       entity_count
FROM m WHERE ns > 0 AND nr > 0
"""


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main budgets per federation of municipalities and year, nationwide."""
    cols = ("fiscal_year", "group_code", "entity_code", "budget_type", "measure", "per_capita")
    main = national_main(spark, tables_dir, cols).where(F.col("group_code").isNotNull())
    pc = F.col("per_capita")
    return (main.groupBy("fiscal_year", "group_code")
            .agg(F.count_distinct("entity_code").alias("entity_count"),
                 F.avg(F.when(is_measure(config.SAVINGS), pc)).alias("savings_mean"),
                 F.avg(F.when(is_measure(config.REVENUE), pc)).alias("revenue_mean")))


GROUP_SUMMARY_SQL = NATIONAL_SQL + """
SELECT fiscal_year, group_code, count(DISTINCT entity_code) AS entity_count,
       avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS savings_mean,
       avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS revenue_mean
FROM nmain WHERE group_code IS NOT NULL GROUP BY ALL
"""


def entity_measure_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per budget and year with the three measures side by side.

    ``has_<measure>`` keeps an absent measure apart from one whose values
    are all null, which a plain pivot would merge.
    """
    rows = national_rows(spark, tables_dir,
                         ("fiscal_year", "entity_code", "budget_id", "measure", "per_capita"))
    pc = F.col("per_capita")
    aggs = []
    for name, measure in (("savings", config.SAVINGS), ("revenue", config.REVENUE),
                          ("financing", config.FINANCING)):
        aggs.append(F.avg(F.when(is_measure(measure), pc)).alias(name))
        aggs.append(F.bool_or(is_measure(measure)).alias(f"has_{name}"))
    out = rows.groupBy("fiscal_year", "entity_code", "budget_id").agg(*aggs)
    return out.select("fiscal_year", "entity_code", "budget_id", "savings", "revenue",
                      "financing", "has_savings", "has_revenue", "has_financing")


def write_entity_measure_matrix(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the matrix as a table partitioned by fiscal year; return it."""
    write_table(entity_measure_matrix(spark, tables_dir), path, ("fiscal_year",))
    return spark.read.parquet(path)


ENTITY_MEASURE_MATRIX_SQL = NATIONAL_SQL + """
SELECT fiscal_year, entity_code, budget_id,
  avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS savings,
  avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS revenue,
  avg(per_capita) FILTER (WHERE measure = 'Capacité ou besoin de financement') AS financing,
  bool_or(measure = 'Epargne brute') AS has_savings,
  bool_or(measure = 'Recettes totales hors emprunts') AS has_revenue,
  bool_or(measure = 'Capacité ou besoin de financement') AS has_financing
FROM nat GROUP BY ALL
"""


def band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-budget savings values per colour band, every department and year."""
    cols = _cols("budget_type", "measure", "per_capita")
    return geo.band_counts(national_main(spark, tables_dir, cols), SCOPE).select(
        *SCOPE, "band", "row_count")


BAND_COUNTS_SQL = NATIONAL_SQL + """
SELECT department_code, fiscal_year,
  CASE WHEN per_capita < 0 THEN 'red' WHEN per_capita < 100 THEN 'orange'
       WHEN per_capita < 300 THEN 'lightgreen' ELSE 'green' END AS band,
  count(*) AS row_count
FROM nmain WHERE measure = 'Epargne brute' AND per_capita IS NOT NULL GROUP BY ALL
"""


def homonym_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity names shared by several municipality codes, never to be merged."""
    ledger = read_table(spark, tables_dir, LEDGER)
    pairs = (ledger.where(F.col("entity_name").isNotNull() & F.col("entity_code").isNotNull())
             .select("entity_name", "entity_code").distinct())
    return (pairs.groupBy("entity_name")
            .agg(F.count(F.lit(1)).alias("code_count"),
                 F.array_sort(F.collect_list("entity_code")).alias("codes"))
            .where(F.col("code_count") >= 2))


HOMONYM_ENTITIES_SQL = """
SELECT entity_name, count(DISTINCT entity_code) AS code_count,
       list_sort(list(DISTINCT entity_code)) AS codes
FROM budget_ledger WHERE entity_name IS NOT NULL AND entity_code IS NOT NULL
GROUP BY entity_name HAVING count(DISTINCT entity_code) >= 2
"""


def territory_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures and mean profile of the nation, every region, department and federation, per year."""
    cols = ("fiscal_year", *kpis.TERRITORY_LEVELS.values(), "entity_code", "budget_type", "measure", "amount", "population", "per_capita")
    return kpis.territory_figures(national_main(spark, tables_dir, cols))


TERRITORY_FIGURES_SQL = NATIONAL_SQL + """,
leveled AS (
  SELECT *, 'nation' AS level, '' AS code FROM nmain
  UNION ALL SELECT *, 'region', region_code FROM nmain WHERE region_code IS NOT NULL
  UNION ALL SELECT *, 'department', department_code FROM nmain WHERE department_code IS NOT NULL
  UNION ALL SELECT *, 'group', group_code FROM nmain WHERE group_code IS NOT NULL),
people AS (
  SELECT fiscal_year, level, code, coalesce(sum(p), 0) AS population FROM (
    SELECT fiscal_year, level, code, entity_code, max(population) AS p FROM leveled GROUP BY ALL) GROUP BY ALL),
figures AS (
  SELECT fiscal_year, level, code,
    coalesce(sum(amount) FILTER (WHERE measure = 'Epargne brute'), 0) / 1e6 AS savings_total_m,
    coalesce(sum(amount) FILTER (WHERE measure = 'Recettes totales hors emprunts'), 0) / 1e6 AS revenue_total_m,
    count(DISTINCT entity_code) AS entity_count,
    avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS s,
    avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS r
  FROM leveled GROUP BY ALL)
SELECT fiscal_year, level, code, savings_total_m, revenue_total_m, entity_count, population,
  s AS savings_per_head, r AS revenue_per_head, r - s AS spending_per_head,
  CASE WHEN s IS NOT NULL AND r > 0 THEN s / r * 100 WHEN s IS NOT NULL AND r IS NOT NULL THEN 0 END AS savings_rate,
  CASE WHEN s IS NOT NULL AND r > 0 THEN (r - s) / r * 100 WHEN s IS NOT NULL AND r IS NOT NULL THEN 0 END AS spending_ratio
FROM figures JOIN people USING (fiscal_year, level, code)
"""


def stratum_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's profile against the mean of its own population band and year, with a verdict."""
    cols = ("fiscal_year", "population_stratum", "entity_code", "budget_type", "measure", "per_capita")
    main = national_main(spark, tables_dir, cols).where(F.col("population_stratum").isNotNull())
    return bm.stratum_benchmarks(main)


STRATUM_BENCHMARKS_SQL = NATIONAL_SQL + """,
banded AS (
  SELECT *, CASE WHEN measure = 'Epargne brute' THEN per_capita END AS sv,
         CASE WHEN measure = 'Recettes totales hors emprunts' THEN per_capita END AS rv
  FROM nmain WHERE population_stratum IS NOT NULL),
own AS (SELECT fiscal_year, population_stratum, entity_code, avg(sv) AS s, avg(rv) AS r FROM banded GROUP BY ALL),
band AS (SELECT fiscal_year, population_stratum, avg(sv) AS bs, avg(rv) AS br FROM banded GROUP BY ALL),
rows AS (
  SELECT fiscal_year, population_stratum, entity_code, unnest([
    {'i': 'savings', 'l': s, 'b': bs, 'tol': 0.5, 'up': 1}, {'i': 'revenue', 'l': r, 'b': br, 'tol': 0.5, 'up': 1},
    {'i': 'spending', 'l': r - s, 'b': br - bs, 'tol': 0.5, 'up': 1},
    {'i': 'savings_rate', 'l': s / r * 100, 'b': CASE WHEN br > 0 THEN bs / br * 100 ELSE 0 END, 'tol': 0.05, 'up': 1},
    {'i': 'spending_ratio', 'l': (r - s) / r * 100, 'b': CASE WHEN br > 0 THEN (br - bs) / br * 100 ELSE 0 END, 'tol': 0.05, 'up': -1}]) AS x
  FROM own JOIN band USING (fiscal_year, population_stratum) WHERE s IS NOT NULL AND r > 0)
SELECT fiscal_year, population_stratum, entity_code, x.i AS indicator, x.l AS local_value, x.b AS benchmark, x.l - x.b AS gap,
  CASE WHEN abs(x.l - x.b) < x.tol OR (x.tol = 0.5 AND abs(x.l - x.b) = 0.5) THEN 'neutral'
       WHEN (x.l - x.b) * x.up > 0 THEN 'favourable' ELSE 'unfavourable' END AS verdict
FROM rows
"""


def nearest_peers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The municipalities most like each one, within its population band and year, as partners for comparison."""
    band = ["fiscal_year", "population_stratum"]
    main = national_main(spark, tables_dir, (*band, "entity_code", "budget_type", "measure", "per_capita"))
    profiles = models.entity_profiles(main.where(F.col("population_stratum").isNotNull()), band)
    # Written once: the search reads them twice.
    scaled = materialize(peers.scale_profiles(profiles, band), "scaled-profiles")
    return peers.nearest_peers(scaled, band, k)


NEAREST_PEERS_SQL = NATIONAL_SQL + """,
means AS (
  SELECT fiscal_year, population_stratum, entity_code, avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS s,
         avg(per_capita) FILTER (WHERE measure = 'Recettes totales hors emprunts') AS r,
         avg(per_capita) FILTER (WHERE measure = 'Capacité ou besoin de financement') AS f
  FROM nmain WHERE population_stratum IS NOT NULL GROUP BY ALL),
profiles AS (SELECT * FROM means WHERE s IS NOT NULL AND r IS NOT NULL AND f IS NOT NULL),
spread AS (
  SELECT fiscal_year, population_stratum, nullif(stddev_pop(s), 0) AS ds, nullif(stddev_pop(r), 0) AS dr, nullif(stddev_pop(f), 0) AS df
  FROM profiles GROUP BY ALL),
scaled AS (
  SELECT fiscal_year, population_stratum, entity_code, coalesce(s / ds, 0) AS s, coalesce(r / dr, 0) AS r, coalesce(f / df, 0) AS f
  FROM profiles JOIN spread USING (fiscal_year, population_stratum)),
pairs AS (
  SELECT a.fiscal_year, a.population_stratum, a.entity_code, b.entity_code AS peer_code,
         sqrt((a.s - b.s) ** 2 + (a.r - b.r) ** 2 + (a.f - b.f) ** 2) AS distance
  FROM scaled a JOIN scaled b USING (fiscal_year, population_stratum) WHERE a.entity_code <> b.entity_code)
SELECT fiscal_year, population_stratum, entity_code,
  CAST(row_number() OVER (PARTITION BY fiscal_year, population_stratum, entity_code ORDER BY distance, peer_code) AS INT) AS position,
  peer_code, distance
FROM pairs QUALIFY position <= 5
"""


def debt_indicators(spark: SparkSession, tables_dir: str, max_years: float = 12.0) -> DataFrame:
    """Debt per head and years to repay it, for every municipality and year with debt published."""
    cols = ("fiscal_year", "entity_code", "budget_type", "measure", "per_capita")
    return bm.debt_indicators(national_main(spark, tables_dir, cols), max_years)


DEBT_INDICATORS_SQL = NATIONAL_SQL + """,
means AS (
  SELECT entity_code, fiscal_year, avg(per_capita) FILTER (WHERE measure = 'Stock de dette') AS d,
         avg(per_capita) FILTER (WHERE measure = 'Epargne brute') AS s
  FROM nmain GROUP BY ALL HAVING count(*) FILTER (WHERE measure = 'Stock de dette') > 0)
SELECT entity_code, fiscal_year, d AS debt_per_head, s AS savings_per_head,
  CASE WHEN s > 0 THEN d / s END AS years_to_repay,
  CASE WHEN d IS NULL OR s IS NULL THEN NULL WHEN s > 0 THEN d / s > 12 ELSE d > 0 END AS alert
FROM means
"""


def report_triggers(spark: SparkSession, tables_dir: str,
                    thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Departments and years that are due for an automatic report, with the number of reasons of each kind."""
    rows = national_rows(spark, tables_dir, _cols("entity_code", "budget_id", "budget_type", "measure", "per_capita"))
    return reporting.report_triggers(rows, read_table(spark, tables_dir, SENT_ALERTS), thresholds)


REPORT_TRIGGERS_SQL = NATIONAL_SQL + """,
fresh AS (
  SELECT department_code, fiscal_year, count(DISTINCT (entity_code, budget_id, severity)) AS n FROM (
    SELECT *, CASE WHEN per_capita < -100 THEN 'danger' ELSE 'positive' END AS severity
    FROM nat WHERE measure = 'Epargne brute' AND (per_capita < -100 OR per_capita > 300)) a
  WHERE NOT EXISTS (SELECT 1 FROM sent_alerts s WHERE s.fiscal_year = a.fiscal_year AND s.entity_code = a.entity_code
                    AND s.budget_id = a.budget_id AND s.severity = a.severity)
  GROUP BY ALL),
means AS (
  SELECT department_code, fiscal_year, entity_code, avg(per_capita) AS v
  FROM nmain WHERE measure = 'Epargne brute' GROUP BY ALL HAVING v IS NOT NULL),
steps AS (
  SELECT *, lag(v) OVER (PARTITION BY department_code, entity_code ORDER BY fiscal_year) AS p FROM means),
moves AS (
  SELECT department_code, fiscal_year,
    count(*) FILTER (WHERE (v < -100 AND p >= -100) OR (v > 300 AND p <= 300)) AS crossings,
    count(*) FILTER (WHERE p <> 0 AND abs(v - p) >= abs(p) / 2) AS changes
  FROM steps GROUP BY ALL),
scopes AS (SELECT department_code, fiscal_year FROM fresh UNION SELECT department_code, fiscal_year FROM moves)
SELECT s.department_code, s.fiscal_year, coalesce(f.n, 0) AS new_alerts, coalesce(m.crossings, 0) AS threshold_crossings,
       coalesce(m.changes, 0) AS significant_changes
FROM scopes s
LEFT JOIN fresh f ON f.fiscal_year = s.fiscal_year AND f.department_code IS NOT DISTINCT FROM s.department_code
LEFT JOIN moves m ON m.fiscal_year = s.fiscal_year AND m.department_code IS NOT DISTINCT FROM s.department_code
WHERE coalesce(f.n, 0) + coalesce(m.crossings, 0) + coalesce(m.changes, 0) > 0
"""
