"""Map points, savings bands, gazetteer lookups and zone summaries.

Gazetteer and zone tables are dimension tables: they are broadcast only
after a count proves them small, and otherwise joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import band, is_measure, strip_ws
from fiscalis.functions.joins import bounded_broadcast


def gazetteer_key(name: str = "entity_name"):
    """Lookup key of the gazetteer: stripped, then upper-cased, accents kept."""
    return F.upper(strip_ws(name))


def zone_key(name: str = "entity_name"):
    """Lookup key of the zones: upper-cased with white space kept."""
    return F.upper(F.col(name))


def savings_bands(main: DataFrame) -> DataFrame:
    """Colour band and legend label of each known main-budget savings value."""
    return (main.where(is_measure(config.SAVINGS) & F.col("per_capita").isNotNull())
            .withColumn("band", band("per_capita"))
            .withColumn("band_label", band("per_capita", label=True)))


def _match(left, right, collation: str | None):
    """Exact equality by default; with a collation such as 'UNICODE_CI_AI', equality
    that ignores case and accents (still an equi-join on the collation key)."""
    if collation is None:
        return left == right
    return F.collate(left, collation) == F.collate(right, collation)


def geocode(df: DataFrame, gazetteer: DataFrame,
            default: tuple[float, float] = config.DEFAULT_POINT,
            collation: str | None = None) -> DataFrame:
    """Attach lat/lon by stripped upper-cased name; a miss gets the default point.

    ``matched`` tells a real coordinate from the default one. Matching is
    exact unless a ``collation`` is given ('UNICODE_CI_AI' lets 'PETITE-ÎLE'
    find 'PETITE-ILE'); the gazetteer must then hold one row per collated key.
    """
    places = bounded_broadcast(gazetteer.select(
        F.col("name_key").alias("__key"), F.col("lat").alias("__lat"), F.col("lon").alias("__lon")))
    keyed = df.withColumn("name_key", gazetteer_key())
    joined = keyed.join(places, _match(keyed["name_key"], places["__key"], collation), "left")
    return (joined
            .withColumn("matched", F.col("__key").isNotNull())
            .withColumn("lat", F.coalesce(F.col("__lat"), F.lit(default[0])))
            .withColumn("lon", F.coalesce(F.col("__lon"), F.lit(default[1])))
            .drop("__key", "__lat", "__lon"))


def assign_zones(df: DataFrame, zones: DataFrame, how: str = "inner",
                 collation: str | None = None) -> DataFrame:
    """Attach zone and zone order by upper-cased name; by default unzoned rows are dropped.

    Matching is exact unless a ``collation`` is given (see :func:`geocode`).
    """
    members = bounded_broadcast(
        zones.select(F.col("name_key").alias("__zkey"), "zone", "zone_order")
        .dropDuplicates(["__zkey"]))
    keyed = df.withColumn("__name_key", zone_key())
    return (keyed.join(members, _match(keyed["__name_key"], members["__zkey"], collation), how)
            .drop("__name_key", "__zkey"))


def map_points(main: DataFrame, gazetteer: DataFrame,
               default: tuple[float, float] = config.DEFAULT_POINT) -> DataFrame:
    """One point per known main-budget savings value, with band and implied total."""
    rows = main.where(is_measure(config.SAVINGS) & F.col("per_capita").isNotNull())
    pts = geocode(rows, gazetteer, default)
    return pts.select("row_id", "entity_name", "lat", "lon", "matched",
                      band("per_capita").alias("band"), "per_capita", "population",
                      (F.col("per_capita") * F.col("population")).alias("implied_total"))


def zone_summary(main: DataFrame, zones: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per zone, over main-budget savings rows: rows, population and mean per head."""
    rows = assign_zones(main.where(is_measure(config.SAVINGS)), zones)
    return (rows.groupBy(*by, "zone")
            .agg(F.min("zone_order").alias("zone_order"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.sum("population").alias("population_sum"),
                 F.avg("per_capita").alias("mean_per_head")))


def band_counts(main: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Known main-budget savings values per colour band and scope."""
    return (savings_bands(main).groupBy(*by, "band")
            .agg(F.count(F.lit(1)).alias("row_count")))
