"""Comparisons with the reference values: per entity and for the whole scope.

Every operator takes ``by``, the scope columns: empty gives one answer for
the rows passed in, ``["department_code", "fiscal_year"]`` gives every
department and year in one job. Scope keys are matched null-safely, since a
null department code still forms a scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import is_measure
from fiscalis.functions.joins import join_keys


def pair_savings_revenue(main: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair each main-budget savings row with the first revenue row of its entity.

    "First" is the lowest ``row_id`` of the entity's revenue rows in the scope.
    No revenue row gives revenue 0; a first row whose value is null gives
    null. The revenue side is reduced to one row per entity with a map-side
    combined hash aggregate (``min_by`` keeps the value at the lowest row_id,
    null included) before the join, so a hot entity never lands whole in
    one task; adaptive execution splits a skewed savings partition.
    """
    keys = [*by, "entity_code"]
    savings = main.where(is_measure(config.SAVINGS))
    first_revenue = (
        main.where(is_measure(config.REVENUE))
        .groupBy(*keys)
        .agg(F.min_by("per_capita", "row_id").alias("revenue_per_head"))
        .withColumn("__has_revenue", F.lit(True)))
    paired = join_keys(savings, first_revenue, keys, "left", null_safe=list(by))
    return (paired
            .withColumn("revenue_per_head",
                        F.when(F.col("__has_revenue").isNull(), F.lit(0.0))
                        .otherwise(F.col("revenue_per_head")))
            .drop("__has_revenue"))


def entity_benchmarks(pairs: DataFrame, benchmarks: config.Benchmarks = config.Benchmarks(),
                      by: Sequence[str] = (),
                      fields: Sequence[str] = ("entity_code", "entity_name")) -> DataFrame:
    """Spending, savings rate, gap and category of each kept savings/revenue pair.

    ``fields`` are further columns of the savings row to carry along.

    Pairs are kept when savings is known and revenue is positive. Spending
    (revenue - savings) may be negative; the benchmark itself is 'Inférieur'.
    """
    s, r = F.col("per_capita"), F.col("revenue_per_head")
    b = F.lit(benchmarks.savings)
    return (pairs.where(s.isNotNull() & (r > 0))
            .select("row_id", *by, *fields,
                    s.alias("savings_per_head"), r.alias("revenue_per_head"),
                    (r - s).alias("spending_per_head"),
                    (s / r * 100).alias("savings_rate"),
                    (s - b).alias("gap"),
                    F.when(s > b, F.lit("Supérieur")).otherwise(F.lit("Inférieur"))
                    .alias("category")))


def share_above_benchmark(entities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number and share of kept pairs above the benchmark; no row for an empty scope."""
    out = (entities.groupBy(*by)
           .agg(F.count_if(F.col("category") == "Supérieur").alias("above_count"),
                F.count(F.lit(1)).alias("total"))
           .where(F.col("total") > 0))
    return out.withColumn("share_pct", F.col("above_count") / F.col("total") * 100)


def best_and_worst(entities: DataFrame, by: Sequence[str] = (),
                   fields: Sequence[str] = ("entity_code", "entity_name")) -> DataFrame:
    """The pair with the greatest gap ('best') and the least ('worst') per scope.

    Ties go to the lower row_id. One aggregate finds both, with no sort and
    no window over the scope.
    """
    payload = ["row_id", *fields]
    agg = (entities.where(F.col("gap").isNotNull()).groupBy(*by)
           .agg(F.min(F.struct((-F.col("gap")).alias("k"), *payload)).alias("best"),
                F.min(F.struct(F.col("gap").alias("k"), *payload)).alias("worst"),
                F.count(F.lit(1)).alias("__n"))
           .where(F.col("__n") > 0))
    rows = F.array(
        F.struct(F.lit("best").alias("rank_kind"), F.col("best.row_id").alias("row_id"),
                 *[F.col(f"best.{f}").alias(f) for f in fields],
                 (-F.col("best.k")).alias("gap")),
        F.struct(F.lit("worst").alias("rank_kind"), F.col("worst.row_id").alias("row_id"),
                 *[F.col(f"worst.{f}").alias(f) for f in fields],
                 F.col("worst.k").alias("gap")))
    return agg.select(*by, F.inline(rows))


def profile_means(main: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted means per head of savings and revenue, with row counts of each."""
    pc = F.col("per_capita")
    return (main.groupBy(*by)
            .agg(F.avg(F.when(is_measure(config.SAVINGS), pc)).alias("savings_per_head"),
                 F.avg(F.when(is_measure(config.REVENUE), pc)).alias("revenue_per_head"),
                 F.count_if(is_measure(config.SAVINGS)).alias("__savings_rows"),
                 F.count_if(is_measure(config.REVENUE)).alias("__revenue_rows")))


def with_rates(df: DataFrame, s: str = "savings_per_head", r: str = "revenue_per_head") -> DataFrame:
    """Add spending (r - s), savings rate and spending ratio; both rates are 0 unless r > 0."""
    sc, rc = F.col(s), F.col(r)
    known = sc.isNotNull() & rc.isNotNull()
    return df.withColumns({
        "spending_per_head": rc - sc,
        "savings_rate": F.when(known, F.when(rc > 0, sc / rc * 100).otherwise(F.lit(0.0))),
        "spending_ratio": F.when(known, F.when(rc > 0, (rc - sc) / rc * 100).otherwise(F.lit(0.0))),
    })


def local_profile(main: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean savings and revenue per head, spending and two rates, per scope.

    A scope gets a row only when it has at least one savings and one revenue
    row. The rates are ratios of means that may cover different entities.
    """
    means = profile_means(main, by).where(
        (F.col("__savings_rows") > 0) & (F.col("__revenue_rows") > 0))
    return with_rates(means).select(*by, "savings_per_head", "revenue_per_head",
                                    "spending_per_head", "savings_rate", "spending_ratio")


# Indicator, position, unit kind and polarity of the five compared values;
# a higher value is better except for the spending ratio.
INDICATORS = (
    ("savings", 1, "euro", 1),
    ("revenue", 2, "euro", 1),
    ("spending", 3, "euro", 1),
    ("savings_rate", 4, "percent", 1),
    ("spending_ratio", 5, "percent", -1),
)


def profile_gaps(profile: DataFrame, reference: dict[str, Column], by: Sequence[str] = (),
                 polarity: dict[str, int] | None = None) -> DataFrame:
    """Five rows per profile: local value, its value in ``reference``, gap and verdict.

    A euro gap within 0.5 or a rate gap under 0.05 prints as zero and is
    neutral; otherwise the sign of the gap times the indicator's polarity
    decides between favourable and unfavourable. ``polarity`` overrides the
    default (+1 for every indicator but the spending ratio, -1).
    """
    polarity = {name: pol for name, _, _, pol in INDICATORS} | dict(polarity or {})
    local = {"savings": "savings_per_head", "revenue": "revenue_per_head",
             "spending": "spending_per_head", "savings_rate": "savings_rate",
             "spending_ratio": "spending_ratio"}
    rows = F.array(*[
        F.struct(F.lit(name).alias("indicator"), F.lit(pos).alias("position"),
                 F.col(local[name]).alias("local_value"), reference[name].alias("benchmark"),
                 F.lit(unit).alias("unit"), F.lit(polarity[name]).alias("polarity"))
        for name, pos, unit, _ in INDICATORS])
    gaps = profile.select(*by, F.inline(rows)).withColumn(
        "gap", F.col("local_value") - F.col("benchmark"))
    g = F.col("gap")
    neutral = F.when(F.col("unit") == "euro", F.abs(g) <= 0.5).otherwise(F.abs(g) < 0.05)
    verdict = (F.when(g.isNull(), F.lit(None).cast("string"))
               .when(neutral, F.lit("neutral"))
               .when(F.signum(g) * F.col("polarity") > 0, F.lit("favourable"))
               .otherwise(F.lit("unfavourable")))
    return gaps.select(*by, "indicator", "position", "local_value", "benchmark", "gap",
                       verdict.alias("verdict"))


def benchmark_gaps(profile: DataFrame, benchmarks: config.Benchmarks = config.Benchmarks(),
                   by: Sequence[str] = (), polarity: dict[str, int] | None = None) -> DataFrame:
    """Gaps of each profile to the fixed reference values; see :func:`profile_gaps`."""
    reference = {name: F.lit(float(getattr(benchmarks, name))) for name, *_ in INDICATORS}
    return profile_gaps(profile, reference, by, polarity)


def stratum_benchmarks(main: DataFrame, by: Sequence[str] = ("fiscal_year", "population_stratum")
                       ) -> DataFrame:
    """Gaps of each entity's mean profile to that of all rows of its population band and year.

    Entities take part when their own savings are known and revenue is positive.
    Sums and counts are kept per entity and added up per band, so the ledger is
    aggregated once and no band is gathered in one task.
    """
    pc = F.col("per_capita")
    parts = {"s": config.SAVINGS, "r": config.REVENUE}
    sums = [f(F.when(is_measure(m), pc)).alias(k + n) for k, m in parts.items() for n, f in (("_sum", F.sum), ("_n", F.count))]
    own = main.groupBy(*by, "entity_code").agg(*sums)

    def profile(cells: DataFrame) -> DataFrame:
        return with_rates(cells.withColumns({
            "savings_per_head": F.when(F.col("s_n") > 0, F.col("s_sum") / F.col("s_n")),
            "revenue_per_head": F.when(F.col("r_n") > 0, F.col("r_sum") / F.col("r_n"))}))

    band = profile(own.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("s_sum", "s_n", "r_sum", "r_n")]))
    values = ["savings_per_head", "revenue_per_head", "spending_per_head", "savings_rate", "spending_ratio"]
    band = band.select(*by, *[F.col(v).alias("band_" + v) for v in values])
    known = profile(own).where(F.col("savings_per_head").isNotNull() & (F.col("revenue_per_head") > 0))
    reference = {name: F.col("band_" + v) for (name, *_), v in zip(INDICATORS, values)}
    return profile_gaps(known.join(band, list(by)), reference, [*by, "entity_code"]).drop("position")


def debt_indicators(main: DataFrame, max_years: float = 12.0) -> DataFrame:
    """Debt per head of each entity and year, and the years of savings that repay it.

    The alert is raised when repaying takes more than ``max_years``, or when there
    is debt but no savings; it is null when debt or savings are unknown.
    """
    pc = F.col("per_capita")
    debt_row = is_measure(config.DEBT)
    d, s = F.col("debt_per_head"), F.col("savings_per_head")
    means = (main.where(debt_row | is_measure(config.SAVINGS)).groupBy("entity_code", "fiscal_year")
             .agg(F.avg(F.when(debt_row, pc)).alias("debt_per_head"),
                  F.avg(F.when(is_measure(config.SAVINGS), pc)).alias("savings_per_head"),
                  F.count_if(debt_row).alias("_debt_rows"))
             .where(F.col("_debt_rows") > 0))
    years = F.when(s > 0, d / s)
    late = F.coalesce(years > max_years, F.lit(False)) | ((d > 0) & (s <= 0))
    return means.select("entity_code", "fiscal_year", "debt_per_head", "savings_per_head", years.alias("years_to_repay"),
                        F.when(d.isNotNull() & s.isNotNull(), late).alias("alert"))


def radar_scores(profile: DataFrame, benchmarks: config.Benchmarks = config.Benchmarks(),
                 scales: config.RadarScales = config.RadarScales(),
                 by: Sequence[str] = ()) -> DataFrame:
    """Local and benchmark profiles scaled onto five axes; scores are not clamped."""
    def series(name, s, r, sp, rate, ratio):
        return [
            F.struct(F.lit(name).alias("series"), F.lit("savings").alias("axis"),
                     (s / scales.savings).alias("score")),
            F.struct(F.lit(name).alias("series"), F.lit("revenue").alias("axis"),
                     (r / scales.revenue).alias("score")),
            F.struct(F.lit(name).alias("series"), F.lit("spending").alias("axis"),
                     (sp / scales.spending).alias("score")),
            F.struct(F.lit(name).alias("series"), F.lit("savings_rate").alias("axis"),
                     (rate / scales.savings_rate).alias("score")),
            F.struct(F.lit(name).alias("series"), F.lit("efficiency").alias("axis"),
                     ((F.lit(100.0) - ratio) / scales.efficiency).alias("score")),
        ]
    b = benchmarks
    local = series("local", F.col("savings_per_head"), F.col("revenue_per_head"),
                   F.col("spending_per_head"), F.col("savings_rate"), F.col("spending_ratio"))
    ref = series("benchmark", F.lit(b.savings), F.lit(b.revenue), F.lit(b.spending),
                 F.lit(b.savings_rate), F.lit(b.spending_ratio))
    return profile.select(*by, F.inline(F.array(*local, *ref)))
