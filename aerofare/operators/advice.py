"""Advice to buy or wait: how likely a leg's fare is to fall within two weeks.

A leg day is a leg on a date on which it was searched, with its lowest fare that
day. The model sees what was known by then: how the fare compares with the leg's
earlier ones, how often the leg is searched and when it flies. Labels look two weeks ahead, so
training ends two weeks before the first day to be judged.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerofare.operators.common import fare as total_fare, flight_date, search_date
from aerofare.operators.offers import has_fare
from aerofare.sources.tables import read_table, work_folder

AHEAD_DAYS = 14
TRAIN_BEFORE = "2022-08-18"
JUDGE_FROM = "2022-09-01"

FEATURES = ["above_mean", "above_least", "above_last", "searched_days", "searched_share", "is_first",
            "days_left", "fare"]


def leg_days(itineraries: DataFrame) -> DataFrame:
    """Leg days with a later fare within two weeks: legId, search_date, fare, will_drop and the features.

    Windows run over a leg's days, not its searches.
    """
    rows = itineraries.select("legId", search_date().alias("search_date"), flight_date().alias("flight_date"), total_fare().alias("fare"))
    daily = (rows.where(F.col("search_date").isNotNull() & has_fare(F.col("fare"))).groupBy("legId", "search_date")
             .agg(F.min("fare").alias("fare"), F.min("flight_date").alias("flight_date")))
    day = F.unix_date("search_date")
    by_leg = Window.partitionBy("legId").orderBy(day)
    ahead, past = by_leg.rangeBetween(1, AHEAD_DAYS), by_leg.rangeBetween(Window.unboundedPreceding, -1)
    fare = F.col("fare")

    def above(earlier):
        """How far the fare lies above an earlier one, between -1 and 1; 0 without one."""
        return F.coalesce(F.when(fare + earlier > 0, (fare - earlier) / (fare + earlier)), F.lit(0.0))

    days = F.count("fare").over(past)
    flies = F.min("flight_date").over(by_leg.rangeBetween(Window.unboundedPreceding, 0))
    return (
        daily.select(
            "legId", "search_date", "fare",
            (F.min("fare").over(ahead) < fare).alias("will_drop"),
            above(F.avg("fare").over(past)).alias("above_mean"), above(F.min("fare").over(past)).alias("above_least"),
            above(F.lag("fare").over(by_leg)).alias("above_last"), F.log1p(days).alias("searched_days"),
            (days / (day - F.coalesce(F.min(day).over(past), day) + 1)).alias("searched_share"),
            (days == 0).cast("double").alias("is_first"),
            F.coalesce(F.date_diff(flies, "search_date"), F.lit(-1)).cast("double").alias("days_left"))
        .where("will_drop IS NOT NULL")
    )


def fit_advice(known: DataFrame) -> PipelineModel:
    """A random forest on leg days whose outcome is known."""
    label = known.withColumn("label", F.col("will_drop").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            RandomForestClassifier(numTrees=50, maxDepth=5, seed=1)]).fit(label)


def drop_chances(model: PipelineModel, days: DataFrame) -> DataFrame:
    """Leg days with drop_chance, from 0 to 1."""
    return model.transform(days).select("legId", "search_date", "fare", "will_drop",
                                        vector_to_array("probability")[1].alias("drop_chance"))


def squared_error(judged: DataFrame, constant: float) -> DataFrame:
    """Mean squared error of the chances and of always giving ``constant``: model_error and constant_error."""
    outcome = F.col("will_drop").cast("double")
    return judged.agg(F.avg((F.col("drop_chance") - outcome) ** 2).alias("model_error"),
                      F.avg((F.lit(constant) - outcome) ** 2).alias("constant_error"))


def buy_or_wait_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from leg days before the cut-off and judge those of the last weeks.

    The fitted model, the judged days and their error are stored below one work folder.
    """
    root = work_folder(spark, "buy-or-wait")
    leg_days(read_table(spark, folder, "itineraries")).write.parquet(f"{root}/days")
    days = spark.read.parquet(f"{root}/days")
    known = days.where(F.col("search_date") < F.lit(TRAIN_BEFORE).cast("date"))
    fit_advice(known).write().save(f"{root}/model")
    judged = drop_chances(PipelineModel.load(f"{root}/model"), days.where(F.col("search_date") >= F.lit(JUDGE_FROM).cast("date")))
    judged.write.parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    squared_error(judged, known.agg(F.avg(F.col("will_drop").cast("double"))).first()[0]).write.parquet(f"{root}/error")
    return judged
