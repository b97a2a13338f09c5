"""Learned views of the ledger: peer clusters and savings forecasts.

Both run on Spark: clustering with MLlib's distributed k-means, the
forecast with closed-form least squares computed from Spark aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import is_measure

PROFILE = ("savings_per_head", "revenue_per_head", "financing_per_head")


def entity_profiles(main: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean savings, revenue and financing per head of each entity (within each scope ``by``), all three known."""
    pc = F.col("per_capita")
    prof = (main.where(F.col("entity_code").isNotNull()).groupBy(*by, "entity_code")
            .agg(F.avg(F.when(is_measure(config.SAVINGS), pc)).alias(PROFILE[0]),
                 F.avg(F.when(is_measure(config.REVENUE), pc)).alias(PROFILE[1]),
                 F.avg(F.when(is_measure(config.FINANCING), pc)).alias(PROFILE[2])))
    cond = None
    for c in PROFILE:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return prof.where(cond)


def peer_clusters(profiles: DataFrame, k: int = 6, seed: int = 42, max_iter: int = 100,
                  tol: float = 1e-6, features: Sequence[str] = PROFILE) -> DataFrame:
    """Assign each entity to one of ``k`` peer clusters of standardised profiles.

    k-means runs until the centres move less than ``tol`` or ``max_iter``
    passes; each pass is one distributed aggregate, with only the ``k``
    centres broadcast. Adds ``cluster``, the cluster's size, the number of
    passes it took and ``converged`` (false when ``max_iter`` stopped it).
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="__raw").transform(profiles)
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__features",
                   predictionCol="cluster").fit(scaled)
    iterations = model.summary.numIter
    out = model.transform(scaled).drop("__raw", "__features")
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (out.join(sizes, "cluster")
            .withColumn("cluster", F.col("cluster").cast("int"))
            .withColumn("iterations", F.lit(iterations).cast("int"))
            .withColumn("converged", F.lit(iterations < max_iter)))


def _series_features(values: DataFrame, last_year: int, min_years: int) -> DataFrame:
    """Per entity, from its years up to ``last_year``: mean, last value and linear trend."""
    hist = values.where(F.col("fiscal_year") <= last_year)
    x = F.col("fiscal_year").cast("double")
    return (hist.groupBy("entity_code")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 F.avg("value").alias("mean"),
                 F.max_by("value", "fiscal_year").alias("last"),
                 F.regr_slope(F.col("value"), x).alias("slope"),
                 F.regr_intercept(F.col("value"), x).alias("intercept"))
            .where(F.col("n_years") >= min_years))


def _fit_weights(features: DataFrame, target_year: int, actual: DataFrame) -> tuple[float, float]:
    """Least-squares weights of (last - mean) and (trend - mean) for predicting ``target_year``."""
    d = (features.join(actual, "entity_code")
         .select((F.col("last") - F.col("mean")).alias("a"),
                 (F.col("intercept") + F.col("slope") * target_year - F.col("mean")).alias("b"),
                 (F.col("actual") - F.col("mean")).alias("y")))
    s = d.agg(F.sum(F.col("a") * F.col("a")).alias("aa"), F.sum(F.col("a") * F.col("b")).alias("ab"),
              F.sum(F.col("b") * F.col("b")).alias("bb"), F.sum(F.col("a") * F.col("y")).alias("ay"),
              F.sum(F.col("b") * F.col("y")).alias("by")).first()
    if s is None or s["aa"] is None:
        return 0.0, 0.0
    det = s["aa"] * s["bb"] - s["ab"] ** 2
    if abs(det) < 1e-12:
        return 0.0, 0.0
    w1 = (s["ay"] * s["bb"] - s["by"] * s["ab"]) / det
    w2 = (s["by"] * s["aa"] - s["ay"] * s["ab"]) / det
    return float(w1), float(w2)


def _predict(features: DataFrame, target_year: int, w1: float, w2: float):
    trend = F.col("intercept") + F.col("slope") * target_year
    return (F.col("mean") + F.lit(w1) * (F.col("last") - F.col("mean"))
            + F.lit(w2) * (trend - F.col("mean")))


def forecast(values: DataFrame, target_year: int, min_years: int = 3) -> DataFrame:
    """Forecast each entity's value for ``target_year`` from its earlier years.

    The forecast is the entity mean corrected towards its last value and its
    linear trend. The two weights are fitted by least squares on a held-out
    year (the year before the target, predicted from the years before it)
    and kept only if they beat the plain mean on that year's absolute
    error; otherwise the forecast is the mean. Only years before the target
    are ever read.
    """
    train = values.where(F.col("fiscal_year") < target_year)
    holdout_year = target_year - 1
    hold_feats = _series_features(train, holdout_year - 1, min_years)
    actual = (train.where(F.col("fiscal_year") == holdout_year)
              .select("entity_code", F.col("value").alias("actual")))
    w1, w2 = _fit_weights(hold_feats, holdout_year, actual)
    check = hold_feats.join(actual, "entity_code").agg(
        F.avg(F.abs(_predict(hold_feats, holdout_year, w1, w2) - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("mean") - F.col("actual"))).alias("baseline")).first()
    if check is None or check["model"] is None or check["model"] > check["baseline"]:
        w1, w2 = 0.0, 0.0
    feats = _series_features(train, target_year - 1, min_years)
    return feats.select("entity_code",
                        _predict(feats, target_year, w1, w2).alias(f"predicted_{target_year}"))
