"""Fare history per leg: the latest snapshot, versioned fares and daily changes.

A leg's rows are first reduced with partial aggregation, to one row per leg
or one row per (leg, search day), before any window runs, so a leg that holds
a large share of all rows still reaches the window as at most one row per
search day.
"""

from pyspark.sql import DataFrame, Window, functions as F

from aerofare.operators.common import fare, one, search_date, table_job
from aerofare.operators.sql import date_sql

def _epoch():
    return F.lit("1970-01-01").cast("date")


def latest_search_per_leg(itineraries: DataFrame) -> DataFrame:
    """The most recent search result of each leg, with its number of searches.

    Among rows of the latest search date, the lowest non-NULL fare wins (NULL
    fares last), then the smallest fare basis code (NULL last). Computed as
    the minimum of an ordering struct per leg, which Spark combines partially
    on every task.
    """
    d = search_date()
    fbc = F.col("fareBasisCode")
    order = F.struct(
        (-F.datediff(d, _epoch())).alias("neg_day"),
        fare().isNull().alias("no_fare"),
        fare().alias("fare"),
        fbc.isNull().alias("no_fbc"),
        fbc.alias("fbc"),
        F.col("startingAirport").alias("origin"),
        F.col("destinationAirport").alias("dest"),
        F.col("seatsRemaining").alias("seats"),
    )
    return (
        itineraries.where(d.isNotNull())
        .groupBy("legId")
        .agg(F.min(order).alias("best"), F.count(one()).alias("n_searches"))
        .select(
            "legId",
            F.date_add(_epoch(), -F.col("best.neg_day")).alias("search_date"),
            F.col("best.origin").alias("starting_airport"),
            F.col("best.dest").alias("destination_airport"),
            F.col("best.fare").alias("total_fare"),
            F.col("best.seats").alias("seats_remaining"),
            "n_searches",
        )
    )


LATEST_SEARCH_PER_LEG_SQL = f"""
WITH s AS (
  SELECT legId, {date_sql('searchDate')} AS d, startingAirport AS a, destinationAirport AS b,
         CAST(totalFare AS DOUBLE) AS f, fareBasisCode AS fbc, seatsRemaining AS seats
  FROM itineraries),
r AS (
  SELECT *, row_number() OVER (PARTITION BY legId ORDER BY d DESC, f ASC NULLS LAST,
            fbc ASC NULLS LAST, a ASC NULLS FIRST, b ASC NULLS FIRST, seats ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY legId) AS n_searches
  FROM s WHERE d IS NOT NULL)
SELECT legId, d AS search_date, a AS starting_airport, b AS destination_airport,
       f AS total_fare, seats AS seats_remaining, n_searches
FROM r WHERE rn = 1
"""


def daily_fares(itineraries: DataFrame) -> DataFrame:
    """Lowest fare per (leg, search day), with the smallest route seen that day.

    Days without a parsed date or without any fare are left out.
    """
    d = search_date()
    return (
        itineraries.where(d.isNotNull())
        .groupBy("legId", d.alias("search_date"))
        .agg(
            F.min(fare()).alias("fare"),
            F.min(F.struct(F.col("startingAirport").alias("origin"),
                           F.col("destinationAirport").alias("dest"))).alias("route"),
        )
        .where(F.col("fare").isNotNull())
    )


def fare_history_scd2(itineraries: DataFrame) -> DataFrame:
    """Versioned fare history per leg (slowly changing dimension, type 2).

    A version starts on a leg's first day and on every day whose lowest fare
    differs from the current version's; it is valid until the next version
    starts.
    """
    daily = daily_fares(itineraries)
    by_day = Window.partitionBy("legId").orderBy("search_date")
    starts = daily.withColumn("prev", F.lag("fare").over(by_day)).where(
        F.col("prev").isNull() | (F.col("fare") != F.col("prev"))
    )
    return starts.select(
        "legId",
        F.col("search_date").alias("valid_from"),
        F.lead("search_date").over(by_day).alias("valid_to"),
        "fare",
    ).withColumn("is_current", F.col("valid_to").isNull())


def extend_fare_history(history: DataFrame, later_rows: DataFrame) -> DataFrame:
    """Fare history after adding itinerary rows of later search days.

    ``history`` is a versioned history as ``fare_history_scd2`` returns it;
    ``later_rows`` holds search days after every day already in it (a daily
    append). Only the current version of each leg is reopened: it is walked
    together with the new days, closed when a new day's fare differs, and
    new versions are opened. Closed versions pass through untouched, so the
    work grows with the new days, not with the history. The result equals
    rebuilding the history from all rows.
    """
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current")).select(
        "legId", F.col("valid_from").alias("search_date"), "fare"
    )
    days = daily_fares(later_rows).select("legId", "search_date", "fare")
    by_day = Window.partitionBy("legId").orderBy("search_date")
    walked = current.unionByName(days).withColumn("prev", F.lag("fare").over(by_day))
    starts = walked.where(F.col("prev").isNull() | (F.col("fare") != F.col("prev")))
    reopened = starts.select(
        "legId",
        F.col("search_date").alias("valid_from"),
        F.lead("search_date").over(by_day).alias("valid_to"),
        "fare",
    ).withColumn("is_current", F.col("valid_to").isNull())
    return closed.unionByName(reopened)


FARE_HISTORY_SCD2_SQL = f"""
WITH d AS (
  SELECT legId, {date_sql('searchDate')} AS day, min(CAST(totalFare AS DOUBLE)) AS fare
  FROM itineraries GROUP BY 1, 2),
s AS (
  SELECT *, lag(fare) OVER (PARTITION BY legId ORDER BY day) AS prev
  FROM d WHERE day IS NOT NULL AND fare IS NOT NULL),
v AS (SELECT legId, day, fare FROM s WHERE prev IS NULL OR fare <> prev)
SELECT legId, day AS valid_from, lead(day) OVER (PARTITION BY legId ORDER BY day) AS valid_to,
       fare, valid_to IS NULL AS is_current
FROM v
"""


def fare_change_between_searches(itineraries: DataFrame) -> DataFrame:
    """Change of each leg's daily lowest fare since its previous search day."""
    return _changes(daily_fares(itineraries)).drop("route")


def _changes(daily: DataFrame) -> DataFrame:
    by_day = Window.partitionBy("legId").orderBy("search_date")
    prev_fare = F.col("prev_fare")
    change = F.col("fare") - prev_fare
    return (
        daily.select(
            "legId", "search_date",
            F.lag("search_date").over(by_day).alias("prev_search_date"),
            F.lag("fare").over(by_day).alias("prev_fare"),
            "fare", "route",
        )
        .where(F.col("prev_search_date").isNotNull())
        .select(
            "legId", "search_date", "prev_search_date", "prev_fare", "fare",
            change.alias("change"),
            F.when(prev_fare != 0, F.lit(100.0) * change / prev_fare).alias("change_pct"),
            "route",
        )
    )


FARE_CHANGE_BETWEEN_SEARCHES_SQL = f"""
WITH d AS (
  SELECT legId, {date_sql('searchDate')} AS day, min(CAST(totalFare AS DOUBLE)) AS fare
  FROM itineraries GROUP BY 1, 2),
s AS (
  SELECT legId, day, lag(day) OVER w AS prev_day, lag(fare) OVER w AS prev_fare, fare
  FROM d WHERE day IS NOT NULL AND fare IS NOT NULL
  WINDOW w AS (PARTITION BY legId ORDER BY day))
SELECT legId, day AS search_date, prev_day AS prev_search_date, prev_fare, fare,
       fare - prev_fare AS change,
       CASE WHEN prev_fare <> 0 THEN 100.0 * (fare - prev_fare) / prev_fare END AS change_pct
FROM s WHERE prev_day IS NOT NULL
"""


def price_drop_alerts(itineraries: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Legs whose daily lowest fare fell by at least ``threshold_pct`` percent."""
    return _changes(daily_fares(itineraries)).where(
        F.col("change_pct") <= -threshold_pct
    ).select(
        "legId", "search_date",
        F.col("route.origin").alias("starting_airport"),
        F.col("route.dest").alias("destination_airport"),
        "prev_fare", "fare", "change_pct",
    )


PRICE_DROP_ALERTS_SQL = f"""
WITH d AS (
  SELECT legId, {date_sql('searchDate')} AS day, min(CAST(totalFare AS DOUBLE)) AS fare,
         arg_min(startingAirport, (startingAirport, destinationAirport)) AS a,
         arg_min(destinationAirport, (startingAirport, destinationAirport)) AS b
  FROM itineraries GROUP BY 1, 2),
s AS (
  SELECT legId, day, a, b, lag(day) OVER w AS prev_day, lag(fare) OVER w AS prev_fare, fare
  FROM d WHERE day IS NOT NULL AND fare IS NOT NULL
  WINDOW w AS (PARTITION BY legId ORDER BY day)),
c AS (
  SELECT *, CASE WHEN prev_fare <> 0 THEN 100.0 * (fare - prev_fare) / prev_fare END AS change_pct
  FROM s WHERE prev_day IS NOT NULL)
SELECT legId, day AS search_date, a AS starting_airport, b AS destination_airport,
       prev_fare, fare, change_pct
FROM c WHERE change_pct <= -20
"""


latest_search_per_leg_job = table_job(latest_search_per_leg)
fare_history_scd2_job = table_job(fare_history_scd2)
fare_change_between_searches_job = table_job(fare_change_between_searches)
price_drop_alerts_job = table_job(price_drop_alerts)
