"""Fare analytics over the bronze itineraries table.

Every operator is a grouped aggregation with partial aggregation before its
shuffle, so a hot route or leg is pre-combined on each task before any data
moves. Small reference lists (airports, airlines) are broadcast; results
derived from the data are joined after aggregation, when they are small.
"""

from pyspark.sql import DataFrame, Window, functions as F

from aerofare.functions.segments import first_piece, pieces
from aerofare.operators.common import (
    table_job,
    fare,
    one,
    count_where,
    flight_date,
    route_keys,
    search_date,
)
from aerofare.operators.sql import date_sql, first_piece_sql
from aerofare.sources.tables import work_folder


def fare_by_route(itineraries: DataFrame) -> DataFrame:
    """Rows, priced rows and min/max/mean total fare per directed route."""
    return itineraries.groupBy(*route_keys()).agg(
        F.count(one()).alias("n_rows"),
        F.count(fare()).alias("n_priced"),
        F.min(fare()).alias("min_fare"),
        F.max(fare()).alias("max_fare"),
        F.avg(fare()).alias("avg_fare"),
    )


FARE_BY_ROUTE_SQL = """
SELECT startingAirport AS starting_airport, destinationAirport AS destination_airport,
       count(*) AS n_rows, count(totalFare) AS n_priced,
       min(CAST(totalFare AS DOUBLE)) AS min_fare, max(CAST(totalFare AS DOUBLE)) AS max_fare,
       avg(CAST(totalFare AS DOUBLE)) AS avg_fare
FROM itineraries GROUP BY 1, 2
"""


def fare_by_airline_month(itineraries: DataFrame) -> DataFrame:
    """Mean fare and rows per airline code string and calendar month of flight."""
    return itineraries.groupBy(
        F.col("segmentsAirlineCode").alias("airline_code"),
        F.month(flight_date()).alias("month"),
    ).agg(F.avg(fare()).alias("avg_price"), F.count(one()).alias("flight_count"))


FARE_BY_AIRLINE_MONTH_SQL = f"""
SELECT segmentsAirlineCode AS airline_code, CAST(month({date_sql('flightDate')}) AS INTEGER) AS month,
       avg(CAST(totalFare AS DOUBLE)) AS avg_price, count(*) AS flight_count
FROM itineraries GROUP BY 1, 2
"""


def _lead_days():
    return F.datediff(flight_date(), search_date())


def fare_by_lead_time(itineraries: DataFrame) -> DataFrame:
    """Mean and lowest fare per days between search and flight."""
    return (
        itineraries.select(_lead_days().alias("lead_days"), fare().alias("fare"))
        .where(F.col("lead_days").isNotNull())
        .groupBy("lead_days")
        .agg(
            F.count(one()).alias("n_rows"),
            F.avg("fare").alias("avg_fare"),
            F.min("fare").alias("min_fare"),
        )
    )


FARE_BY_LEAD_TIME_SQL = f"""
WITH s AS (
  SELECT CAST({date_sql('flightDate')} - {date_sql('searchDate')} AS INTEGER) AS lead_days,
         CAST(totalFare AS DOUBLE) AS f
  FROM itineraries)
SELECT lead_days, count(*) AS n_rows, avg(f) AS avg_fare, min(f) AS min_fare
FROM s WHERE lead_days IS NOT NULL GROUP BY 1
"""


def seats_remaining_by_lead_time(itineraries: DataFrame) -> DataFrame:
    """Mean seats remaining and share of nearly sold-out results per lead time."""
    seats = F.col("seatsRemaining")
    return (
        itineraries.select(_lead_days().alias("lead_days"), seats)
        .where(F.col("lead_days").isNotNull())
        .groupBy("lead_days")
        .agg(
            F.count(one()).alias("n_rows"),
            F.avg(seats).cast("double").alias("avg_seats"),
            F.when(F.count(seats) > 0, count_where(seats <= 2) / F.count(seats)).alias("low_share"),
        )
    )


SEATS_REMAINING_BY_LEAD_TIME_SQL = f"""
WITH s AS (
  SELECT CAST({date_sql('flightDate')} - {date_sql('searchDate')} AS INTEGER) AS lead_days,
         seatsRemaining AS seats
  FROM itineraries)
SELECT lead_days, count(*) AS n_rows, avg(seats) AS avg_seats,
       CASE WHEN count(seats) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE seats <= 2) / count(seats) END AS low_share
FROM s WHERE lead_days IS NOT NULL GROUP BY 1
"""


def basic_economy_discount_by_airline(itineraries: DataFrame) -> DataFrame:
    """Mean basic-economy fare against other fares per airline code string."""
    basic = F.col("isBasicEconomy")
    out = itineraries.groupBy(F.col("segmentsAirlineCode").alias("airline_code")).agg(
        count_where(basic).alias("n_basic"),
        count_where(~basic).alias("n_standard"),
        F.avg(F.when(basic, fare())).alias("avg_basic"),
        F.avg(F.when(~basic, fare())).alias("avg_standard"),
    )
    std, bas = F.col("avg_standard"), F.col("avg_basic")
    return out.withColumn(
        "discount_pct", F.when(std != 0, F.lit(100.0) * (std - bas) / std)
    )


BASIC_ECONOMY_DISCOUNT_BY_AIRLINE_SQL = """
WITH g AS (
  SELECT segmentsAirlineCode AS airline_code,
         count(*) FILTER (WHERE isBasicEconomy) AS n_basic,
         count(*) FILTER (WHERE NOT isBasicEconomy) AS n_standard,
         avg(CAST(totalFare AS DOUBLE)) FILTER (WHERE isBasicEconomy) AS avg_basic,
         avg(CAST(totalFare AS DOUBLE)) FILTER (WHERE NOT isBasicEconomy) AS avg_standard
  FROM itineraries GROUP BY 1)
SELECT *, CASE WHEN avg_standard <> 0
               THEN 100.0 * (avg_standard - avg_basic) / avg_standard END AS discount_pct
FROM g
"""


def nonstop_premium_by_route(itineraries: DataFrame) -> DataFrame:
    """Mean nonstop fare, mean connecting fare and their difference per route."""
    nonstop = F.col("isNonStop")
    out = itineraries.groupBy(*route_keys()).agg(
        F.avg(F.when(nonstop, fare())).alias("avg_nonstop"),
        F.avg(F.when(~nonstop, fare())).alias("avg_connecting"),
    )
    return out.withColumn("premium", F.col("avg_nonstop") - F.col("avg_connecting"))


NONSTOP_PREMIUM_BY_ROUTE_SQL = """
WITH g AS (
  SELECT startingAirport AS starting_airport, destinationAirport AS destination_airport,
         avg(CAST(totalFare AS DOUBLE)) FILTER (WHERE isNonStop) AS avg_nonstop,
         avg(CAST(totalFare AS DOUBLE)) FILTER (WHERE NOT isNonStop) AS avg_connecting
  FROM itineraries GROUP BY 1, 2)
SELECT *, avg_nonstop - avg_connecting AS premium FROM g
"""


def fare_per_mile_by_airline(itineraries: DataFrame) -> DataFrame:
    """Dollars per mile flown per airline code string."""
    miles = F.col("totalTravelDistance")
    return (
        itineraries.where(F.col("totalFare").isNotNull() & (miles > 0))
        .groupBy(F.col("segmentsAirlineCode").alias("airline_code"))
        .agg(
            F.count(one()).alias("n_rows"),
            F.sum(fare()).alias("total_fare"),
            F.sum(miles.cast("bigint")).alias("total_miles"),
        )
        .withColumn("fare_per_mile", F.col("total_fare") / F.col("total_miles"))
    )


FARE_PER_MILE_BY_AIRLINE_SQL = """
SELECT segmentsAirlineCode AS airline_code, count(*) AS n_rows,
       sum(CAST(totalFare AS DOUBLE)) AS total_fare,
       CAST(sum(totalTravelDistance) AS BIGINT) AS total_miles,
       sum(CAST(totalFare AS DOUBLE)) / sum(totalTravelDistance) AS fare_per_mile
FROM itineraries WHERE totalFare IS NOT NULL AND totalTravelDistance > 0
GROUP BY 1
"""


def cheapest_fare_per_route_day(itineraries: DataFrame) -> DataFrame:
    """Lowest fare per route and flight date, with the leg that offered it.

    The minimum of (fare, legId) pairs gives the fare and, among legs tied on
    it, the smallest id, in a single partially aggregated pass.
    """
    best = F.min(F.struct(F.col("fare"), F.col("legId")))
    return (
        itineraries.select(*route_keys(), flight_date().alias("flight_date"),
                           fare().alias("fare"), "legId")
        .where(F.col("flight_date").isNotNull() & F.col("fare").isNotNull())
        .groupBy("starting_airport", "destination_airport", "flight_date")
        .agg(best.alias("best"), F.count(one()).alias("n_rows"))
        .select(
            "starting_airport", "destination_airport", "flight_date",
            F.col("best.fare").alias("min_fare"),
            F.col("best.legId").alias("cheapest_leg_id"),
            "n_rows",
        )
    )


CHEAPEST_FARE_PER_ROUTE_DAY_SQL = f"""
WITH s AS (
  SELECT startingAirport AS a, destinationAirport AS b, {date_sql('flightDate')} AS d,
         CAST(totalFare AS DOUBLE) AS f, legId
  FROM itineraries),
g AS (SELECT a, b, d, min(f) AS min_fare, count(*) AS n_rows
      FROM s WHERE d IS NOT NULL AND f IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.a AS starting_airport, g.b AS destination_airport, g.d AS flight_date, g.min_fare,
       (SELECT min(s.legId) FROM s WHERE s.a IS NOT DISTINCT FROM g.a
          AND s.b IS NOT DISTINCT FROM g.b AND s.d = g.d AND s.f = g.min_fare) AS cheapest_leg_id,
       g.n_rows
FROM g
"""


def fare_by_cabin_class(itineraries: DataFrame) -> DataFrame:
    """Mean and population spread of fares per route and first-segment cabin."""
    return itineraries.groupBy(
        *route_keys(), first_piece(F.col("segmentsCabinCode")).alias("cabin")
    ).agg(
        F.count(one()).alias("n_rows"),
        F.avg(fare()).alias("avg_fare"),
        F.stddev_pop(fare()).alias("stddev_fare"),
    )


FARE_BY_CABIN_CLASS_SQL = f"""
SELECT startingAirport AS starting_airport, destinationAirport AS destination_airport,
       {first_piece_sql('segmentsCabinCode')} AS cabin, count(*) AS n_rows,
       avg(CAST(totalFare AS DOUBLE)) AS avg_fare, stddev_pop(CAST(totalFare AS DOUBLE)) AS stddev_fare
FROM itineraries GROUP BY 1, 2, 3
"""


def search_volume_by_day(itineraries: DataFrame) -> DataFrame:
    """Results, distinct legs, distinct routes and priced share per search date."""
    return itineraries.groupBy(search_date().alias("search_date")).agg(
        F.count(one()).alias("n_rows"),
        F.count_distinct("legId").alias("n_legs"),
        F.count_distinct(F.struct("startingAirport", "destinationAirport")).alias("n_routes"),
        (F.count("totalFare") / F.count(one())).alias("priced_share"),
    )


SEARCH_VOLUME_BY_DAY_SQL = f"""
SELECT {date_sql('searchDate')} AS search_date, count(*) AS n_rows,
       count(DISTINCT legId) AS n_legs,
       count(DISTINCT (startingAirport, destinationAirport)) AS n_routes,
       count(totalFare) / count(*) AS priced_share
FROM itineraries GROUP BY 1
"""


def distinct_legs_per_route(itineraries: DataFrame) -> DataFrame:
    """Exact distinct legs and distinct search-date texts per directed route."""
    return itineraries.groupBy(*route_keys()).agg(
        F.count(one()).alias("n_rows"),
        F.count_distinct("legId").alias("n_legs"),
        F.count_distinct("searchDate").alias("n_search_dates"),
    )


DISTINCT_LEGS_PER_ROUTE_SQL = """
SELECT startingAirport AS starting_airport, destinationAirport AS destination_airport,
       count(*) AS n_rows, count(DISTINCT legId) AS n_legs,
       count(DISTINCT searchDate) AS n_search_dates
FROM itineraries GROUP BY 1, 2
"""


def multi_carrier_share_by_route(itineraries: DataFrame) -> DataFrame:
    """Share of itineraries per route whose segments use two or more airlines."""
    multi = F.size(F.array_distinct(pieces(F.col("segmentsAirlineCode")))) >= 2
    return (
        itineraries.groupBy(*route_keys())
        .agg(F.count(one()).alias("n_rows"), count_where(multi).alias("n_multi_carrier"))
        .withColumn("share", F.col("n_multi_carrier") / F.col("n_rows"))
    )


MULTI_CARRIER_SHARE_BY_ROUTE_SQL = """
SELECT startingAirport AS starting_airport, destinationAirport AS destination_airport,
       count(*) AS n_rows,
       count(*) FILTER (WHERE len(list_distinct(string_split(segmentsAirlineCode, '||'))) >= 2)
         AS n_multi_carrier,
       n_multi_carrier / n_rows AS share
FROM itineraries GROUP BY 1, 2
"""


def _norm_code(col):
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def normalized_route_counts(itineraries: DataFrame) -> DataFrame:
    """Route frequencies after trimming and upper-casing airport codes.

    Counted first per raw pair (one partially aggregated shuffle), then the
    much smaller raw-pair counts are folded into normalized pairs.
    """
    raw = itineraries.groupBy("startingAirport", "destinationAirport").agg(
        F.count(one()).alias("n")
    )
    return raw.groupBy(
        _norm_code(F.col("startingAirport")).alias("starting_airport"),
        _norm_code(F.col("destinationAirport")).alias("destination_airport"),
    ).agg(F.sum("n").alias("frequency"), F.count(one()).alias("n_variants"))


NORMALIZED_ROUTE_COUNTS_SQL = """
WITH raw AS (
  SELECT startingAirport AS a, destinationAirport AS b, count(*) AS n
  FROM itineraries GROUP BY 1, 2)
SELECT upper(regexp_replace(a, '^\\s+|\\s+$', '', 'g')) AS starting_airport,
       upper(regexp_replace(b, '^\\s+|\\s+$', '', 'g')) AS destination_airport,
       CAST(sum(n) AS BIGINT) AS frequency, count(*) AS n_variants
FROM raw GROUP BY 1, 2
"""


def route_rank_by_airline(itineraries: DataFrame) -> DataFrame:
    """Dense rank of each airline code string's routes by row count, with share.

    The window runs over aggregated (airline, route) counts, partitioned by
    airline, so its input is small and bounded by the route network.
    """
    counts = itineraries.groupBy(
        F.col("segmentsAirlineCode").alias("airline_code"), *route_keys()
    ).agg(F.count(one()).alias("frequency"))
    by_airline = Window.partitionBy("airline_code")
    ranked = Window.partitionBy("airline_code").orderBy(F.desc("frequency"))
    return counts.select(
        "airline_code", "starting_airport", "destination_airport", "frequency",
        F.dense_rank().over(ranked).alias("route_rank"),
        (F.col("frequency") / F.sum("frequency").over(by_airline)).alias("share"),
    )


ROUTE_RANK_BY_AIRLINE_SQL = """
WITH c AS (
  SELECT segmentsAirlineCode AS airline_code, startingAirport AS starting_airport,
         destinationAirport AS destination_airport, count(*) AS frequency
  FROM itineraries GROUP BY 1, 2, 3)
SELECT *, CAST(dense_rank() OVER (PARTITION BY airline_code ORDER BY frequency DESC) AS INTEGER)
         AS route_rank,
       frequency / sum(frequency) OVER (PARTITION BY airline_code) AS share
FROM c
"""


def top_routes_per_month(itineraries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most searched routes per calendar month of flight."""
    counts = (
        itineraries.select(F.month(flight_date()).alias("month"), *route_keys())
        .where(F.col("month").isNotNull())
        .groupBy("month", "starting_airport", "destination_airport")
        .agg(F.count(one()).alias("frequency"))
    )
    order = Window.partitionBy("month").orderBy(
        F.desc("frequency"), F.asc("starting_airport"), F.asc("destination_airport")
    )
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("month", "rank", "starting_airport", "destination_airport", "frequency")
    )


TOP_ROUTES_PER_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(month({date_sql('flightDate')}) AS INTEGER) AS month,
         startingAirport AS starting_airport, destinationAirport AS destination_airport,
         count(*) AS frequency
  FROM itineraries GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY frequency DESC,
         starting_airport ASC NULLS FIRST, destination_airport ASC NULLS FIRST) AS INTEGER) AS rank
  FROM c WHERE month IS NOT NULL)
SELECT month, rank, starting_airport, destination_airport, frequency FROM r WHERE rank <= 5
"""


def most_searched_legs(itineraries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` legs with the most search results, with route and fare range.

    Rows are first combined per (leg, route); the leg's route is the pair with
    the most rows, ties to the smallest pair. Only the top ``k`` legs are
    kept, as a top-k rather than a full sort.
    """
    per_route = itineraries.groupBy("legId", "startingAirport", "destinationAirport").agg(
        F.count(one()).alias("n"), F.min(fare()).alias("lo"), F.max(fare()).alias("hi")
    )
    per_leg = per_route.groupBy("legId").agg(
        F.sum("n").alias("n_rows"),
        F.min("lo").alias("min_fare"),
        F.max("hi").alias("max_fare"),
        F.min(F.struct((-F.col("n")).alias("neg"), "startingAirport", "destinationAirport"))
        .alias("route"),
    )
    top = per_leg.orderBy(F.desc("n_rows"), F.asc("legId")).limit(k)
    order = Window.orderBy(F.desc("n_rows"), F.asc("legId"))
    return top.select(
        F.row_number().over(order).alias("rank"),
        "legId",
        "n_rows",
        F.col("route.startingAirport").alias("starting_airport"),
        F.col("route.destinationAirport").alias("destination_airport"),
        "min_fare",
        "max_fare",
    )


MOST_SEARCHED_LEGS_SQL = """
WITH pr AS (
  SELECT legId, startingAirport AS a, destinationAirport AS b, count(*) AS n,
         min(CAST(totalFare AS DOUBLE)) AS lo, max(CAST(totalFare AS DOUBLE)) AS hi
  FROM itineraries GROUP BY 1, 2, 3),
pl AS (
  SELECT legId, CAST(sum(n) AS BIGINT) AS n_rows, min(lo) AS min_fare, max(hi) AS max_fare,
         arg_min(a, (-n, a, b)) AS starting_airport, arg_min(b, (-n, a, b)) AS destination_airport
  FROM pr GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, legId) AS INTEGER) AS rank, legId, n_rows,
       starting_airport, destination_airport, min_fare, max_fare
FROM pl ORDER BY n_rows DESC, legId LIMIT 20
"""


def fare_outliers_by_route(itineraries: DataFrame, factor: float = 3.0) -> DataFrame:
    """Search results priced above ``factor`` times or below 1/``factor`` of the
    lower median fare of their route.

    The median is exact (``percentile_disc``): its buffer holds one count per
    distinct fare of a route, combined across tasks, so a busy route is
    never gathered whole. The medians, one row per route, are stored and read
    back, so Spark knows their size and can broadcast them instead of
    shuffling every priced row by route.
    """
    priced = itineraries.select(
        "legId", "searchDate", "startingAirport", "destinationAirport", fare().alias("fare")
    ).where(F.col("fare").isNotNull())
    medians = priced.groupBy(
        F.col("startingAirport").alias("m_origin"),
        F.col("destinationAirport").alias("m_dest"),
    ).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fare)").alias("route_median"))
    spark = itineraries.sparkSession
    stored = work_folder(spark, "route-medians")
    medians.write.parquet(stored)
    medians = spark.read.parquet(stored)
    keys = [
        F.col("startingAirport").eqNullSafe(F.col("m_origin")),
        F.col("destinationAirport").eqNullSafe(F.col("m_dest")),
    ]
    med = F.col("route_median")
    return (
        priced.join(medians, keys, "inner")
        .where((F.col("fare") > med * factor) | (F.col("fare") < med / factor))
        .select(
            "legId",
            "searchDate",
            F.col("startingAirport").alias("starting_airport"),
            F.col("destinationAirport").alias("destination_airport"),
            F.col("fare").alias("total_fare"),
            "route_median",
        )
    )


FARE_OUTLIERS_BY_ROUTE_SQL = """
WITH p AS (
  SELECT legId, searchDate, startingAirport AS a, destinationAirport AS b,
         CAST(totalFare AS DOUBLE) AS f
  FROM itineraries WHERE totalFare IS NOT NULL),
m AS (SELECT a, b, quantile_disc(f, 0.5) AS med FROM p GROUP BY 1, 2)
SELECT p.legId, p.searchDate, p.a AS starting_airport, p.b AS destination_airport,
       p.f AS total_fare, m.med AS route_median
FROM p JOIN m ON p.a IS NOT DISTINCT FROM m.a AND p.b IS NOT DISTINCT FROM m.b
WHERE p.f > 3 * m.med OR p.f < m.med / 3
"""


fare_by_route_job = table_job(fare_by_route)
fare_by_airline_month_job = table_job(fare_by_airline_month)
fare_by_lead_time_job = table_job(fare_by_lead_time)
seats_remaining_by_lead_time_job = table_job(seats_remaining_by_lead_time)
basic_economy_discount_by_airline_job = table_job(basic_economy_discount_by_airline)
nonstop_premium_by_route_job = table_job(nonstop_premium_by_route)
fare_per_mile_by_airline_job = table_job(fare_per_mile_by_airline)
cheapest_fare_per_route_day_job = table_job(cheapest_fare_per_route_day)
fare_by_cabin_class_job = table_job(fare_by_cabin_class)
search_volume_by_day_job = table_job(search_volume_by_day)
distinct_legs_per_route_job = table_job(distinct_legs_per_route)
multi_carrier_share_by_route_job = table_job(multi_carrier_share_by_route)
normalized_route_counts_job = table_job(normalized_route_counts)
route_rank_by_airline_job = table_job(route_rank_by_airline)
top_routes_per_month_job = table_job(top_routes_per_month)
most_searched_legs_job = table_job(most_searched_legs)
fare_outliers_by_route_job = table_job(fare_outliers_by_route)


def route_fare_trend_by_search_week(itineraries: DataFrame) -> DataFrame:
    """Weekly fare trend per directed route: rows, priced rows, mean and exact
    lower-median fare by the week (Monday) of the search date.

    Rows without a parsed search date are left out. The median keeps one count
    per distinct fare of a (route, week), merged across tasks.
    """
    week = F.date_trunc("week", search_date()).cast("date")
    return (
        itineraries.select(*route_keys(), week.alias("search_week"), fare().alias("fare"))
        .where(F.col("search_week").isNotNull())
        .groupBy("starting_airport", "destination_airport", "search_week")
        .agg(
            F.count(one()).alias("n_rows"),
            F.count("fare").alias("n_priced"),
            F.avg("fare").alias("avg_fare"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fare)").alias("median_fare"),
        )
    )


ROUTE_FARE_TREND_BY_SEARCH_WEEK_SQL = f"""
WITH s AS (
  SELECT startingAirport AS a, destinationAirport AS b,
         CAST(date_trunc('week', {date_sql('searchDate')}) AS DATE) AS w,
         CAST(totalFare AS DOUBLE) AS f
  FROM itineraries)
SELECT a AS starting_airport, b AS destination_airport, w AS search_week, count(*) AS n_rows,
       count(f) AS n_priced, avg(f) AS avg_fare, quantile_disc(f, 0.5) AS median_fare
FROM s WHERE w IS NOT NULL GROUP BY 1, 2, 3
"""


def airline_market_share_by_month(itineraries: DataFrame) -> DataFrame:
    """Share of search results per first-segment carrier within each calendar
    month of flight (years merged), with the carrier's mean fare.

    Rows without a parsed flight date are left out; a NULL carrier is a group.
    Month totals come from a second, much smaller aggregation of the counts.
    """
    counts = (
        itineraries.select(
            F.month(flight_date()).alias("month"),
            first_piece(F.col("segmentsAirlineCode")).alias("airline_code"),
            fare().alias("fare"),
        )
        .where(F.col("month").isNotNull())
        .groupBy("month", "airline_code")
        .agg(F.count(one()).alias("n_rows"), F.avg("fare").alias("avg_fare"))
    )
    totals = counts.groupBy(F.col("month").alias("m")).agg(F.sum("n_rows").alias("month_rows"))
    return counts.join(totals, F.col("month") == F.col("m")).select(
        "month", "airline_code", "n_rows",
        (F.col("n_rows") / F.col("month_rows")).alias("share"),
        "avg_fare",
    )


AIRLINE_MARKET_SHARE_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(month({date_sql('flightDate')}) AS INTEGER) AS month,
         {first_piece_sql('segmentsAirlineCode')} AS airline_code,
         count(*) AS n_rows, avg(CAST(totalFare AS DOUBLE)) AS avg_fare
  FROM itineraries GROUP BY 1, 2)
SELECT month, airline_code, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY month) AS share, avg_fare
FROM c WHERE month IS NOT NULL
"""


route_fare_trend_by_search_week_job = table_job(route_fare_trend_by_search_week)
airline_market_share_by_month_job = table_job(airline_market_share_by_month)
