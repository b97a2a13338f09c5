"""Fair partners for comparison: the entities whose financial profiles are most alike.

Profiles are points with one axis per measure. Each scope is cut into cells of
a few dozen neighbouring points. A point's own cell bounds how far its nearest
points can be; only cells within that bound are read. The result is that of
comparing every profile with all others of its scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalis.operators.models import PROFILE
from fiscalis.sources.tables import materialize

CUTS = 64  # a cut along one axis gives at most this many slices
SLACK = 1 + 1e-9  # for rounding in bounds


def scale_profiles(profiles: DataFrame, by: Sequence[str], features: Sequence[str] = PROFILE) -> DataFrame:
    """Divide each feature by its standard deviation within the scope; one that never varies becomes 0."""
    spread = profiles.groupBy(*by).agg(
        *[F.when(F.min(f) < F.max(f), F.stddev_pop(f)).alias("_dev_" + f) for f in features])
    scaled = {f: F.coalesce(F.col(f) / F.col("_dev_" + f), F.lit(0.0)) for f in features}
    return profiles.join(spread, list(by)).select(*by, "entity_code", *[c.alias(f) for f, c in scaled.items()])


def _distance(features: Sequence[str]) -> Column:
    return F.sqrt(sum(((F.col(f) - F.col("other_" + f)) * (F.col(f) - F.col("other_" + f)) for f in features), F.lit(0.0)))


def _cells(points: DataFrame, by: Sequence[str], features: Sequence[str], size: int) -> DataFrame:
    """Cut each scope into cells of about ``size`` points, along one feature after the other.

    Each cut reads its points twice, so they are written in between.
    """
    path = list(by)
    for left, f in zip(range(len(features), 0, -1), features):
        cuts = points.groupBy(*path).agg(
            F.count("*").alias("_n"), F.percentile_approx(f, [i / CUTS for i in range(1, CUTS)]).alias("_cuts"))
        slices = F.least(F.lit(CUTS), F.ceil(F.pow(F.col("_n") / size, F.lit(1 / left))))
        below = F.size(F.filter("_cuts", lambda cut: cut < F.col(f)))
        points = materialize(points.join(cuts, path).withColumn("slice_" + f, F.floor(below * slices / CUTS).cast("int"))
                             .drop("_n", "_cuts"), "peer-points")
        path.append("slice_" + f)
    return points


def nearest_peers(profiles: DataFrame, by: Sequence[str], k: int = 5, features: Sequence[str] = PROFILE,
                  cell_size: int = 48) -> DataFrame:
    """The ``k`` entities nearest to each one within its scope, by Euclidean distance of ``features``.

    ``profiles`` has one row per scope ``by`` and ``entity_code``, nothing null.
    Returns ``position`` (from 1), ``peer_code`` and ``distance`` for each; ties
    go to the smaller code, and an entity with fewer than ``k`` others gets them
    all. Being a peer need not be mutual.

    Entities with equal profiles are searched for once, however many they are:
    such a point carries its first ``k + 1`` codes, all that any answer can need.
    """
    by, features = list(by), list(features)
    path = by + ["slice_" + f for f in features]
    first = F.row_number().over(Window.partitionBy(*by, *features).orderBy("entity_code"))
    points = profiles.withColumn("_nth", first).where(F.col("_nth") <= k + 1) \
        .groupBy(*by, *features).agg(F.collect_list("entity_code").alias("codes"))
    points = materialize(points.withColumn("point", F.monotonically_increasing_id()), "peer-points")
    points = _cells(points, by, features, cell_size)
    others = points.select(*path, "codes", *[F.col(f).alias("other_" + f) for f in features])

    # The (k + 1)-th nearest point of the own cell, itself included, bounds the search.
    reach = points.drop("codes").join(others, path).groupBy("point", *by, *features) \
        .agg(F.coalesce(F.get(F.sort_array(F.collect_list(_distance(features))), F.lit(k)), F.lit(float("inf"))).alias("reach"))
    found = reach.withColumn("_apart", F.lit(0.0))
    for i, f in enumerate(features, len(by) + 1):
        slices = points.groupBy(*path[:i]).agg(F.min(f).alias("_low"), F.max(f).alias("_high"))
        gap = F.greatest(F.col("_low") - F.col(f), F.col(f) - F.col("_high"), F.lit(0.0))
        found = found.join(slices, path[:i - 1]).withColumn("_apart", F.col("_apart") + gap * gap) \
            .where(F.sqrt("_apart") <= F.col("reach") * SLACK).drop("_low", "_high")

    near = found.join(others, path).withColumn("distance", _distance(features)).where(F.col("distance") <= F.col("reach") * SLACK) \
        .select("point", "distance", F.explode("codes").alias("peer_code"))
    nth = F.row_number().over(Window.partitionBy("point").orderBy("distance", "peer_code"))
    nearest = near.withColumn("_nth", nth).where(F.col("_nth") <= k + 1) \
        .groupBy("point").agg(F.sort_array(F.collect_list(F.struct("distance", "peer_code"))).alias("near"))

    located = profiles.join(points.select("point", *by, *features), by + features).join(nearest, "point")
    peers = F.slice(F.filter("near", lambda p: p["peer_code"] != F.col("entity_code")), 1, k)
    return located.select(*by, "entity_code", F.posexplode(peers).alias("_at", "peer")).select(
        *by, "entity_code", (F.col("_at") + 1).alias("position"), "peer.peer_code", "peer.distance")
