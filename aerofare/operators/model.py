"""Fare model and market segments, trained with Spark ML on the executors.

The fare model is a linear regression over one-hot route airports, carrier
and cabin strings, plus stops, basic economy, distance and lead days. It is
fitted on searches before a cut-off date and scored on the rest; the fitted
pipeline and its held-out error are saved next to each other.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerofare.functions.dates import parse_date
from aerofare.functions.segments import duration_minutes, piece_count
from aerofare.operators.common import fare, one
from aerofare.sources.tables import read_table, work_folder

CATEGORICAL = ["startingAirport", "destinationAirport", "segmentsAirlineCode", "segmentsCabinCode"]
NUMERIC = ["nonstop", "basic", "distance", "has_distance", "lead_days"]
CUTOFF = "2022-09-01"


def _category(col):
    """Category label for encoding; missing and empty values share one label."""
    return F.when(col.isNull() | (col == ""), F.lit("<missing>")).otherwise(col)


def model_frame(itineraries: DataFrame) -> DataFrame:
    """Rows usable for the fare model: parsed dates and a fare, with features."""
    sd = parse_date(F.col("searchDate"))
    fd = parse_date(F.col("flightDate"))
    dist = F.col("totalTravelDistance").cast("double")
    return itineraries.select(
        "legId",
        sd.alias("search_date"),
        *[_category(F.col(c)).alias(c) for c in CATEGORICAL],
        F.col("isNonStop").cast("double").alias("nonstop"),
        F.coalesce(F.col("isBasicEconomy").cast("double"), F.lit(0.0)).alias("basic"),
        F.coalesce(dist, F.lit(0.0)).alias("distance"),
        dist.isNotNull().cast("double").alias("has_distance"),
        F.datediff(fd, sd).cast("double").alias("lead_days"),
        fare().alias("label"),
    ).where(
        F.col("label").isNotNull() & F.col("search_date").isNotNull()
        & F.col("lead_days").isNotNull() & F.col("nonstop").isNotNull()
    )


def fare_pipeline() -> Pipeline:
    """Indexing, one-hot encoding and a ridge-regularized linear regression."""
    index = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    onehot = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    return Pipeline(stages=index + [onehot, assemble, LinearRegression(regParam=0.01)])


def route_median_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """Mean absolute error of predicting each route's median training fare
    (the overall training median for routes unseen in training)."""
    med = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY label)")
    by_route = train.groupBy("startingAirport", "destinationAirport").agg(med.alias("route_med"))
    overall = train.agg(med).scalar()
    return test.join(by_route, ["startingAirport", "destinationAirport"], "left").agg(
        F.avg(F.abs(F.col("label") - F.coalesce(F.col("route_med"), overall))).alias("baseline_mae")
    )


def fit_fare_model(itineraries: DataFrame, model_path: str, cutoff: str = CUTOFF) -> DataFrame:
    """Fit on searches before ``cutoff``, save the model, score later searches.

    Writes the fitted pipeline to ``model_path/model`` and the held-out error
    (model and route-median baseline) to ``model_path/metrics``. Returns one
    row per held-out search: legId, search_date, actual and predicted fare.
    """
    rows = model_frame(itineraries)
    cut = F.lit(cutoff).cast("date")
    train = rows.where(F.col("search_date") < cut)
    test = rows.where(F.col("search_date") >= cut)
    model = fare_pipeline().fit(train)
    model.write().overwrite().save(f"{model_path}/model")
    scored = PipelineModel.load(f"{model_path}/model").transform(test).select(
        "legId", "search_date",
        F.col("label").alias("actual_fare"),
        F.col("prediction").alias("predicted_fare"),
    )
    model_err = scored.agg(F.avg(F.abs(F.col("actual_fare") - F.col("predicted_fare"))).alias("model_mae"))
    metrics = model_err.select(
        "model_mae", route_median_error(train, test).scalar().alias("baseline_mae")
    )
    metrics.write.mode("overwrite").parquet(f"{model_path}/metrics")
    return scored


def fare_regression_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and score the fare model; predictions are stored and read back."""
    root = work_folder(spark, "fare-model")
    scored = fit_fare_model(read_table(spark, folder, "itineraries"), root)
    scored.write.mode("overwrite").parquet(f"{root}/predictions")
    return spark.read.parquet(f"{root}/predictions")


TRIP_SHAPE = ["minutes", "n_segments", "lead_days", "distance"]
SEGMENT_FEATURES = ["fare", *TRIP_SHAPE]


def fare_segment_clusters(itineraries: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Market segments: k-means over standardized fare and trip-shape features.

    Features are total fare, travel minutes, number of segments, days booked
    ahead and distance. A missing trip-shape value counts as the mean one, and
    a further feature tells whether it was known. Returns one row per segment
    with its size and the means of its known values. Rows without a fare are a
    group of their own, whose segment is NULL.
    """
    rows = itineraries.select(
        # NaN and infinity are no fares either.
        F.when(F.abs(fare()) < float("inf"), fare()).alias("fare"),
        duration_minutes(F.col("travelDuration")).cast("double").alias("minutes"),
        piece_count(F.col("segmentsDepartureAirportCode")).cast("double").alias("n_segments"),
        F.datediff(parse_date(F.col("flightDate")), parse_date(F.col("searchDate"))).cast("double").alias("lead_days"),
        F.col("totalTravelDistance").cast("double").alias("distance"),
    )
    priced = rows.where(F.col("fare").isNotNull())
    means = priced.agg(*[F.avg(c).alias(c) for c in TRIP_SHAPE]).first()
    priced = priced.select(
        *SEGMENT_FEATURES,
        *[F.coalesce(c, F.lit(means[c] or 0.0)).alias(f"filled_{c}") for c in TRIP_SHAPE],
        *[F.col(c).isNotNull().cast("double").alias(f"has_{c}") for c in TRIP_SHAPE],
    )
    vec = VectorAssembler(inputCols=["fare"] + [f"filled_{c}" for c in TRIP_SHAPE], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True)
    # Not standardized: a rarely missing value would outweigh all others.
    known = VectorAssembler(inputCols=["scaled"] + [f"has_{c}" for c in TRIP_SHAPE], outputCol="features")
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[vec, scale, known, km]).fit(priced)
    unpriced = rows.where(F.col("fare").isNull()).withColumn("segment", F.lit(None).cast("int"))
    return (
        model.transform(priced).select(*SEGMENT_FEATURES, "segment").unionByName(unpriced)
        .groupBy("segment")
        .agg(
            F.count(one()).alias("n_rows"),
            *[F.avg(c).alias(f"avg_{c}") for c in SEGMENT_FEATURES],
        )
    )


def fare_segment_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit market segments on the bronze itineraries."""
    return fare_segment_clusters(read_table(spark, folder, "itineraries"))
