"""Approximate aggregates: distinct counts, quantiles and frequent values.

Sketches merge across partitions, so each task sends one small sketch per
group to the shuffle instead of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers, about 0.8 % relative standard error, and
# exact counts for small sets (the sketch keeps exact coupons until it fills).
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, column: str, by: Sequence[str],
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per group, from mergeable HLL sketches."""
    return (df.groupBy(*by)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")
                 .alias(f"{column}_estimate")))


def approx_quantiles(df: DataFrame, column: str, by: Sequence[str],
                     quantiles: Sequence[float] = (0.1, 0.5, 0.9),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate quantiles (actual values, not interpolated) per group."""
    q = F.percentile_approx(column, list(quantiles), accuracy)
    out = df.where(F.col(column).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(*by, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values making up at least ``min_share`` of the non-null rows, with their row counts.

    Counting is a map-side combined aggregate: each task ships one row per
    distinct value it holds, and only values over the share survive. The
    total comes from a scalar subquery over the same rows.
    """
    rows = df.where(F.col(column).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= total * F.lit(min_share))
