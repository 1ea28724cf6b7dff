"""How fares move over time on the same routes: a monthly index and a forecast for the coming weeks.

Both reduce the searches to one row per route and month or week first, so a busy
route counts as many rows as it has periods in all that follows.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from aerofare.operators.common import fare, flight_date, search_date, table_job
from aerofare.operators.offers import airport, has_fare
from aerofare.operators.sql import date_sql
from aerofare.sources.tables import read_table, work_folder

log = logging.getLogger(__name__)

ROUTE = ["starting_airport", "destination_airport"]


def period_fares(itineraries: DataFrame, period: Column) -> DataFrame:
    """Per route and period, the sum and the number of its finite fares: ``fares`` and ``n_rows``.

    Rows without a period or with an unknown or infinite fare are left out.
    """
    rows = itineraries.select(airport("startingAirport").alias(ROUTE[0]), airport("destinationAirport").alias(ROUTE[1]),
                              period.alias("period"), fare().alias("fare"))
    known = F.col("period").isNotNull() & has_fare(F.col("fare")) & (F.abs("fare") < F.lit(float("inf")))
    return rows.where(known).groupBy(*ROUTE, "period").agg(F.sum("fare").alias("fares"), F.count("fare").alias("n_rows"))


def monthly_fare_index(itineraries: DataFrame) -> DataFrame:
    """A chained price index of the months of flight, 100 in the first one.

    Each month is compared with the month before it by the routes that have a
    fare in both, and by the geometric mean of their changes. Routes that come or
    go therefore don't move the index, as they do the plain mean fare. Without
    a common route the index stays as it is. Fares of 0 or less are left out.
    """
    priced = itineraries.where(fare() > 0)
    by_route = period_fares(priced, F.date_format(flight_date(), "yyyy-MM"))
    months = by_route.groupBy("period").agg((F.sum("fares") / F.sum("n_rows")).alias("avg_fare"))
    # From here on there is one row per calendar month, few enough for a window over all.
    by_month = Window.orderBy("period")
    months = months.withColumn("before", F.lag("period").over(by_month))

    by_time = Window.partitionBy(*ROUTE).orderBy("period")
    mean = F.col("fares") / F.col("n_rows")
    changes = by_route.select("period", F.lag("period").over(by_time).alias("before"),
                              F.ln(mean / F.lag(mean).over(by_time)).alias("change"))
    common = changes.groupBy("period", "before").agg(F.count("change").alias("n_routes"), F.avg("change").alias("change"))
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(common, ["period", "before"], "left").select(
        F.col("period").alias("flight_month"), "avg_fare", F.coalesce("n_routes", F.lit(0)).alias("n_routes"),
        F.exp("change").alias("route_change"),
        (100 * F.exp(F.coalesce(F.sum("change").over(upto), F.lit(0.0)))).alias("fare_index"))


monthly_fare_index_job = table_job(monthly_fare_index)

MONTHLY_FARE_INDEX_SQL = f"""
WITH r AS (
  SELECT upper(regexp_replace(startingAirport, '^\\s+|\\s+$', '', 'g')) AS a,
         upper(regexp_replace(destinationAirport, '^\\s+|\\s+$', '', 'g')) AS b,
         strftime({date_sql('flightDate')}, '%Y-%m') AS m, CAST(totalFare AS DOUBLE) AS f
  FROM itineraries WHERE totalFare > 0 AND isfinite(totalFare)),
k AS (SELECT * FROM r WHERE m IS NOT NULL),
t AS (SELECT a, b, m, avg(f) AS f FROM k GROUP BY ALL),
s AS (SELECT m, avg(f) AS avg_fare, lag(m) OVER (ORDER BY m) AS p FROM k GROUP BY m),
c AS (
  SELECT s.m, count(q.f) AS n, exp(avg(ln(t.f / q.f))) AS change
  FROM s JOIN t ON t.m = s.m LEFT JOIN t AS q ON q.m = s.p AND q.a = t.a AND q.b = t.b GROUP BY s.m)
SELECT s.m AS flight_month, avg_fare, n AS n_routes, change AS route_change,
       100 * product(coalesce(change, 1)) OVER (ORDER BY s.m) AS fare_index
FROM s JOIN c ON c.m = s.m
"""

FORECAST_FROM = date(2022, 9, 5)
FORECAST_WEEKS = 4

# Smoothing settings to choose from: after how many weeks a fare counts half, and how many
# searches at the overall mean fare are added to a route's own.
SMOOTHINGS = [(half_life, added) for half_life in (2, 6, 18, 54) for added in (1, 5, 25, 125)]


def smoothed_fares(weekly: DataFrame, before: date) -> DataFrame:
    """Each route's expected fare under every one of ``SMOOTHINGS``, from the weeks before a date: route and ``levels``.

    A route's fares count less the older they are, and a route with few searches
    is drawn towards the mean fare of all.
    """
    past = weekly.where(F.col("period") < F.lit(before))
    overall = past.agg(F.sum("fares") / F.sum("n_rows")).scalar()
    age = F.date_diff(F.lit(before), "period") / 7

    def level(half_life, added):
        weight = F.pow(F.lit(0.5), age / half_life)
        return (F.sum(weight * F.col("fares")) + added * F.first("overall")) / (F.sum(weight * F.col("n_rows")) + added)

    return past.withColumn("overall", overall).groupBy(*ROUTE).agg(F.array(*[level(*s) for s in SMOOTHINGS]).alias("levels"))


def best_smoothing(weekly: DataFrame, before: date, n_weeks: int = FORECAST_WEEKS) -> int:
    """The smoothing that would have forecast the last weeks before a date best, as its place in ``SMOOTHINGS``."""
    start = before - timedelta(weeks=n_weeks)
    judged = weekly.where((F.col("period") >= F.lit(start)) & (F.col("period") < F.lit(before)))
    errors = (judged.join(smoothed_fares(weekly, start), ROUTE)
              .select((F.col("fares") / F.col("n_rows")).alias("actual"), F.posexplode("levels").alias("place", "level"))
              .groupBy("place").agg(F.avg(F.abs(F.col("level") - F.col("actual"))).alias("error")))
    best = errors.orderBy("error", "place").first()
    return best.place if best else 0


def forecast_weeks(weekly: DataFrame, start: date, n_weeks: int = FORECAST_WEEKS) -> DataFrame:
    """The forecast for each route with a past and each of the weeks from ``start``, beside the actual fare if there is one."""
    level = F.col("levels")[best_smoothing(weekly, start, n_weeks)]
    weeks = F.array(*[F.lit(start + timedelta(weeks=k)) for k in range(n_weeks)])
    forecasts = smoothed_fares(weekly, start).select(F.explode(weeks).alias("period"), *ROUTE, level.alias("forecast_fare"))
    actual = weekly.where(F.col("period") >= F.lit(start)).select(
        "period", *ROUTE, (F.col("fares") / F.col("n_rows")).alias("actual_fare"))
    return forecasts.join(actual, ["period", *ROUTE], "left").withColumnRenamed("period", "week_start")


def forecast_error(forecasts: DataFrame, weekly: DataFrame, start: date) -> DataFrame:
    """One row: the mean absolute error of the forecasts, and that of always giving the mean fare before ``start``."""
    constant = weekly.where(F.col("period") < F.lit(start)).agg(F.sum("fares") / F.sum("n_rows")).scalar()
    judged = forecasts.where("actual_fare IS NOT NULL").withColumn("constant", constant)
    return judged.agg(F.count("actual_fare").alias("n_judged"),
                      F.avg(F.abs(F.col("forecast_fare") - F.col("actual_fare"))).alias("forecast_error"),
                      F.avg(F.abs(F.col("constant") - F.col("actual_fare"))).alias("constant_error"))


def route_fare_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each route's weekly mean fare for four weeks from the searches before them.

    The weekly fares, the forecasts and their error are stored below one work
    folder; the error is logged too.
    """
    root = work_folder(spark, "fare-forecast")
    week = F.date_trunc("week", search_date()).cast("date")
    period_fares(read_table(spark, folder, "itineraries"), week).write.parquet(f"{root}/weekly")
    weekly = spark.read.parquet(f"{root}/weekly")
    forecast_weeks(weekly, FORECAST_FROM).write.parquet(f"{root}/forecasts")
    forecasts = spark.read.parquet(f"{root}/forecasts")
    forecast_error(forecasts, weekly, FORECAST_FROM).write.parquet(f"{root}/error")
    log.info("fare forecast: %s", spark.read.parquet(f"{root}/error").first())
    return forecasts
