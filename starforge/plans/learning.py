"""Learned estimates over the current fleet and the sales history.

The range and type models are back-off estimators: a statistic per
feature combination, falling back to coarser combinations when a vehicle's
exact combination was not seen in training. Fitting is a handful of
grouped aggregations and prediction a handful of equi-joins, so both run
distributed at any size. Charging clusters use Spark ML's k-means, and the
sales forecast fits one least-squares trend per make from aggregated sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.graph import ensure_checkpoint_dir
from starforge.functions import lenient_int, point_lat_text, point_lon_text, trimmed_upper

# Current-state columns the range and type models read.
FEATURE_COLUMNS = ["make", "model", "model_year", "electric_vehicle_type", "electric_range"]

RANGE_LEVELS = [
    ["make", "model", "model_year", "electric_vehicle_type"],
    ["make", "model", "electric_vehicle_type"],
    ["make", "model"],
    ["make", "electric_vehicle_type"],
    ["make"],
    [],
]

TYPE_LEVELS = [
    ["make", "model", "model_year", "electric_range"],
    ["make", "model", "electric_range"],
    ["make", "model", "model_year"],
    ["make", "model"],
    ["make"],
    [],
]


def holdout_flag(vehicle_id: F.Column, modulus: int = 5) -> F.Column:
    """Vehicles whose id, read as an integer, is divisible by ``modulus``."""
    n = F.when(vehicle_id.rlike(r"^\s*[0-9]+\s*$"), F.trim(vehicle_id).cast("decimal(38,0)"))
    return F.coalesce(F.pmod(n, F.lit(modulus)) == 0, F.lit(False))


def vehicle_features(current: DataFrame) -> DataFrame:
    return current.select(
        "dol_vehicle_id",
        trimmed_upper("make").alias("make"),
        "model",
        lenient_int("model_year").alias("model_year"),
        "electric_vehicle_type",
        "electric_range",
    )


def _level_name(i: int) -> str:
    return f"__p{i}"


def _attach(out: DataFrame, stats: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Left-join one level's statistic on its keys, NULL matching NULL."""
    aliases = [f"{name}_k{j}" for j in range(len(keys))]
    renamed = stats.select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)], name)
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
    return out.join(renamed, cond, "left").drop(*aliases)


def backoff_predict(train: DataFrame, score: DataFrame, levels: Sequence[Sequence[str]],
                    fit) -> DataFrame:
    """Attach ``prediction`` to ``score``: the statistic ``fit(group)`` of the
    finest level whose key was seen in ``train`` (NULL keys match NULL).

    The levels are looked up once for each distinct combination of features,
    so that a frequent make costs one row, and one join brings the result back."""
    features = list(dict.fromkeys(key for keys in levels for key in keys))
    out = score.select(*features).distinct()
    preds = []
    for i, keys in enumerate(levels):
        name = _level_name(i)
        if keys:
            out = _attach(out, fit(train.groupBy(*keys)).withColumnRenamed("stat", name), keys, name)
        else:
            out = out.withColumn(name, fit(train.groupBy()).select("stat").scalar())
        preds.append(F.col(name))
    return _attach(score, out.withColumn("prediction", F.coalesce(*preds)), features, "prediction")


def impute_electric_range(current: DataFrame) -> DataFrame:
    """Predict the electric range of vehicles whose range is not researched
    (0 or NULL) and of the held-out labelled vehicles, from the median range
    of the closest matching (make, model, year, type) group in training."""
    feats = vehicle_features(current).withColumn("holdout", holdout_flag(F.col("dol_vehicle_id")))
    labelled = F.col("electric_range") > 0
    train = feats.where(labelled & ~F.col("holdout"))
    score = feats.where(~F.coalesce(labelled, F.lit(False)) | (labelled & F.col("holdout")))

    def fit(grouped):
        return grouped.agg(F.median("electric_range").alias("stat"))

    scored = backoff_predict(train, score, RANGE_LEVELS, fit)
    return scored.select(
        "dol_vehicle_id", F.greatest(F.coalesce("prediction", F.lit(0.0)), F.lit(0.0)).cast("double").alias("predicted_range")
    )


def classify_vehicle_type(current: DataFrame) -> DataFrame:
    """Predict battery-electric or plug-in hybrid for the held-out vehicles
    from the most frequent type of the closest matching (make, model, year,
    range) group in training."""
    feats = vehicle_features(current).where(F.col("electric_vehicle_type").isNotNull())
    feats = feats.withColumn("holdout", holdout_flag(F.col("dol_vehicle_id")))
    train = feats.where(~F.col("holdout"))
    score = feats.where(F.col("holdout"))

    def fit(grouped):
        return grouped.agg(F.mode("electric_vehicle_type", deterministic=True).alias("stat"))

    return backoff_predict(train, score, TYPE_LEVELS, fit).select(
        "dol_vehicle_id", "electric_vehicle_type", F.col("prediction").alias("predicted_type")
    )


def charging_demand_clusters(current: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Group current vehicle locations into ``k`` clusters (k-means on
    longitude and latitude) and report each centre with its vehicle count.
    ``converged`` is false if ``max_iter`` rounds did not suffice."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = current.select(
        point_lon_text("vehicle_location").cast("double").alias("lon"),
        point_lat_text("vehicle_location").cast("double").alias("lat"),
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    # k-means passes over its input once per iteration: store the (small,
    # two-column) points so that each pass does not recompute the fleet.
    ensure_checkpoint_dir(points.sparkSession)
    features = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points).checkpoint()
    schema = ("cluster_id int, vehicles bigint, center_lon double, center_lat double, "
              "min_lon double, max_lon double, min_lat double, max_lat double, converged boolean")
    if not features.take(1):
        return points.sparkSession.createDataFrame([], schema)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(features)
    assigned = model.transform(features)
    return assigned.groupBy("cluster_id").agg(
        F.count("*").alias("vehicles"),
        F.avg("lon").alias("center_lon"),
        F.avg("lat").alias("center_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    ).select("cluster_id", "vehicles", "center_lon", "center_lat", "min_lon", "max_lon", "min_lat", "max_lat",
             F.lit(model.summary.numIter < max_iter).alias("converged"))


def forecast_monthly_units(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast ``horizon`` months of units per make after its last month.

    Per make, a least-squares line ``units = a + b * t`` is fitted over its
    whole history (t counts months), from sums
    gathered in one aggregation; forecasts are floored at zero. A make with
    a single month is forecast flat.
    """
    t = (F.year("month_date") * 12 + F.month("month_date") - 1).alias("t")
    hist = monthly.select("make", t, F.col("units").cast("double").alias("y"))
    fit = hist.groupBy("make").agg(
        F.count("*").alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("t_last"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    ahead = fit.select(
        "make", "slope", "intercept", "n", F.explode(F.sequence(F.col("t_last") + 1, F.col("t_last") + horizon)).alias("t")
    )
    return ahead.select(
        "make",
        F.make_date((F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1)).alias("month_date"),
        F.greatest(F.col("intercept") + F.col("slope") * F.col("t"), F.lit(0.0)).alias("forecast_units"),
        F.col("slope").alias("trend_per_month"),
        F.col("n").alias("history_months"),
    )
