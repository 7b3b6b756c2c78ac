"""Model-based weather jobs: next-hour forecast, condition classifier, visibility imputation and
climate clusters.  Features come from the deduplicated observations; fitting uses Spark
aggregates or ``pyspark.ml`` estimators, so training is distributed like every other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.observations import distinct_observations, first_condition, payload, valid_responses
from stratus.operators.aggregate import with_scalars
from stratus.plans.weather import LOCATIONS, load_responses, temperature_f
from stratus.session import reliable_checkpoint
from stratus.sources import read_table

NUMERIC_READINGS = ["temperature_f", "humidity", "pressure", "wind_speed", "cloudiness", "visibility"]


def observation_features(responses: DataFrame) -> DataFrame:
    """Distinct observations with their numeric readings and reported condition."""
    obs = distinct_observations(valid_responses(responses), {
        "temperature_f": temperature_f(),
        "humidity": payload("main.humidity").cast("double"),
        "pressure": payload("main.pressure").cast("double"),
        "wind_speed": payload("wind.speed"),
        "cloudiness": payload("clouds.all").cast("double"),
        "visibility": payload("visibility").cast("double"),
        "condition": first_condition("main"),
    })
    return obs.withColumn("observed_at", F.timestamp_seconds("dt"))


def _holdout(df: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Deterministic train/test flag from a hash of the observation key (no randomSplit)."""
    h = F.pmod(F.xxhash64("location_id", "dt"), F.lit(1000))
    return df.withColumn("is_test", h < int(test_share * 1000))


# --- next-hour temperature --------------------------------------------------------------------

def temperature_forecast(responses: DataFrame, history_s: int = 6 * 3600, horizon_s: int = 3600,
                         min_points: int = 3) -> DataFrame:
    """Next-hour temperature per location by a least-squares trend over recent observations.

    For each location the observations of the last ``history_s`` seconds before its latest one
    are fitted with ``regr_slope``/``regr_intercept`` (mergeable aggregates), and the line is
    extended ``horizon_s`` past the latest observation.  With fewer than ``min_points`` recent
    observations, or no variation in time, the latest temperature is carried forward.
    """
    # Read twice below (latest per location, then the recent window): materialized once.
    obs = reliable_checkpoint(observation_features(responses).select("location_id", "dt", "temperature_f"))
    latest = obs.groupBy("location_id").agg(
        F.max("dt").alias("last_dt"), F.max_by("temperature_f", "dt").alias("last_temp_f"))
    recent = obs.join(latest, "location_id").filter(F.col("dt") >= F.col("last_dt") - history_s)
    x = (F.col("dt") - F.col("last_dt")).cast("double")
    fit = recent.groupBy("location_id", "last_dt", "last_temp_f").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("temperature_f", x).alias("slope"),
        F.regr_intercept("temperature_f", x).alias("intercept"))
    trend = F.col("intercept") + F.col("slope") * F.lit(float(horizon_s))
    use_trend = (F.col("points") >= min_points) & F.col("slope").isNotNull()
    return fit.select(
        "location_id", F.timestamp_seconds("last_dt").alias("last_observed_at"), "last_temp_f",
        F.timestamp_seconds(F.col("last_dt") + horizon_s).alias("forecast_at"),
        F.round(F.when(use_trend, trend).otherwise(F.col("last_temp_f")), 2).alias("forecast_temp_f"),
        "points", F.when(use_trend, "trend").otherwise("persistence").alias("method"))


def run_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_forecast(load_responses(spark, tables_dir))


# --- condition classifier ---------------------------------------------------------------------

def condition_classifier(responses: DataFrame, num_trees: int = 40, max_depth: int = 8,
                         seed: int = 7) -> tuple[DataFrame, object]:
    """Train a random forest that predicts ``weather[0].main`` from the numeric readings.

    Returns (predictions for the held-out observations, fitted pipeline).  Missing readings
    (visibility is often absent) are filled with the training median by ``Imputer``.
    """
    # Every stage of the fit reads the features again: parse the bodies once.
    data = reliable_checkpoint(_holdout(observation_features(responses).filter(F.col("condition").isNotNull())))
    train = data.filter(~F.col("is_test"))
    test = data.filter(F.col("is_test"))
    imputed = [f"{c}_in" for c in NUMERIC_READINGS]
    indexer = StringIndexer(inputCol="condition", outputCol="label", handleInvalid="keep")
    stages = [
        Imputer(inputCols=NUMERIC_READINGS, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        indexer,
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                               maxDepth=max_depth, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[2].labels
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_condition", labels=labels)
    predictions = decoded.transform(model.transform(test)).select(
        "location_id", "observed_at", *NUMERIC_READINGS, "condition", "predicted_condition",
        vector_to_array("probability").alias("_p"))
    return predictions.withColumn("confidence", F.array_max("_p")).drop("_p"), model


def run_condition_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for held-out observations of the provider whose conditions follow the readings."""
    predictions, _ = condition_classifier(read_table(spark, tables_dir, "condition_responses"))
    return predictions


# --- visibility imputation --------------------------------------------------------------------

def visibility_imputation(responses: DataFrame, neighbour_s: int = 3 * 3600) -> DataFrame:
    """Fill missing visibility from neighbouring observations, else from similar readings.

    1. neighbours: mean of the nearest earlier and later known visibility of the same location
       within ``neighbour_s`` seconds, less than a day (windows over (location, UTC day), so no
       location is sorted in one task; the days before and after lend their nearest value);
    2. otherwise the location's median visibility at the same cloudiness band;
    3. otherwise the location's median; 4. otherwise the overall median.
    """
    # Read four times below (neighbours, two medians, overall median): materialized once.
    obs = reliable_checkpoint(observation_features(responses))
    day = F.floor(F.col("dt") / 86400)
    w = Window.partitionBy("location_id", day.alias("_d")).orderBy("dt")
    known_dt = F.when(F.col("visibility").isNotNull(), F.col("dt"))
    staged = obs.withColumn("_d", day) \
        .withColumn("_prev_v", F.last("visibility", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("_prev_t", F.last(known_dt, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("_next_v", F.first("visibility", ignorenulls=True).over(
            w.rowsBetween(1, Window.unboundedFollowing))) \
        .withColumn("_next_t", F.first(known_dt, ignorenulls=True).over(
            w.rowsBetween(1, Window.unboundedFollowing)))
    known = obs.filter(F.col("visibility").isNotNull()).groupBy("location_id", day.alias("_d")).agg(
        F.max_by(F.struct("visibility", "dt"), "dt").alias("_end"), F.min_by(F.struct("visibility", "dt"), "dt").alias("_begin"))
    staged = staged.join(known.select("location_id", (F.col("_d") + 1).alias("_d"), "_end"), ["location_id", "_d"], "left") \
        .join(known.select("location_id", (F.col("_d") - 1).alias("_d"), "_begin"), ["location_id", "_d"], "left") \
        .withColumns({"_prev_v": F.coalesce("_prev_v", "_end.visibility"), "_prev_t": F.coalesce("_prev_t", "_end.dt"),
                      "_next_v": F.coalesce("_next_v", "_begin.visibility"), "_next_t": F.coalesce("_next_t", "_begin.dt")})
    prev_ok = F.col("_prev_v").isNotNull() & (F.col("dt") - F.col("_prev_t") <= neighbour_s)
    next_ok = F.col("_next_v").isNotNull() & (F.col("_next_t") - F.col("dt") <= neighbour_s)
    neighbours = F.when(prev_ok & next_ok, (F.col("_prev_v") + F.col("_next_v")) / 2) \
        .when(prev_ok, F.col("_prev_v")).when(next_ok, F.col("_next_v"))
    band = F.floor(F.col("cloudiness") / 25)
    by_band = obs.withColumn("_band", band).groupBy("location_id", "_band").agg(
        F.percentile_approx("visibility", 0.5, 1000).cast("double").alias("_band_median"))
    by_loc = obs.groupBy("location_id").agg(
        F.percentile_approx("visibility", 0.5, 1000).cast("double").alias("_loc_median"))
    overall = obs.agg(F.percentile_approx("visibility", 0.5, 1000).cast("double").alias("_all_median"))
    joined = staged.withColumn("_band", band) \
        .join(by_band, ["location_id", "_band"], "left") \
        .join(by_loc, "location_id", "left")
    joined = with_scalars(joined, overall)
    filled = F.coalesce(F.col("visibility"), neighbours, F.col("_band_median"),
                        F.col("_loc_median"), F.col("_all_median"))
    method = F.when(F.col("visibility").isNotNull(), "observed") \
        .when(neighbours.isNotNull(), "neighbours") \
        .when(F.col("_band_median").isNotNull(), "location_cloud_band") \
        .when(F.col("_loc_median").isNotNull(), "location") \
        .otherwise("overall")
    return joined.select("location_id", "observed_at", "humidity", "cloudiness",
                         F.col("visibility").cast("long").alias("visibility"),
                         F.round(filled).cast("long").alias("visibility_filled"),
                         method.alias("method"))


def run_visibility_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visibility_imputation(load_responses(spark, tables_dir))


# --- climate clusters -------------------------------------------------------------------------

def location_climate_clusters(responses: DataFrame, locations: DataFrame, k: int = 6,
                              seed: int = 11) -> DataFrame:
    """Cluster locations by mean temperature, humidity and wind with k-means on scaled profiles."""
    obs = observation_features(responses)
    profile = obs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temperature_f").alias("mean_temp_f"),
        F.avg("humidity").alias("mean_humidity"),
        F.avg("wind_speed").alias("mean_wind_speed"),
        F.stddev_pop("temperature_f").alias("temp_range_f"))
    # One row per location, read by every step of the fit: kept, so that the responses are parsed once.
    profile = reliable_checkpoint(profile.fillna(0.0, subset=["temp_range_f"]))
    features = ["mean_temp_f", "mean_humidity", "mean_wind_speed", "temp_range_f"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(profile)
    clustered = model.transform(profile).select("location_id", "cluster", "observations", *features)
    return clustered.join(locations.select("location_id", "city", "country"), "location_id", "left") \
        .select("location_id", "city", "country", "cluster", "observations", *features)


def run_location_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_climate_clusters(load_responses(spark, tables_dir),
                                     read_table(spark, tables_dir, LOCATIONS))
