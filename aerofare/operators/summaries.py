"""The published gold summaries: fares by airline, frequent routes, fares by month.

Each is one grouped aggregation with a partial (map-side) aggregate before a
single shuffle, so a hot key costs no more than any other key.
"""

from pyspark.sql import DataFrame, functions as F

from aerofare.operators.common import fare


# Rank accuracy of the approximate median: relative rank error 1/accuracy.
MEDIAN_ACCURACY = 10000


def fare_by_airline(silver: DataFrame) -> DataFrame:
    """Mean total fare and row count per (airline code, airline name) string pair.

    Multi-carrier strings such as ``A||B`` are their own group; NULL is a
    group; rows with a NULL fare are counted but not averaged.
    """
    return silver.groupBy(
        F.col("segmentsAirlineCode").alias("airline_code"),
        F.col("segmentsAirlineName").alias("airline_name"),
    ).agg(F.avg(fare()).alias("avg_price"), F.count(F.lit(1)).alias("flight_count"))


def route_counts(df: DataFrame) -> DataFrame:
    """Row count per directed (origin, destination) pair as stored."""
    return df.groupBy(
        F.col("startingAirport").alias("starting_airport"),
        F.col("destinationAirport").alias("destination_airport"),
    ).agg(F.count(F.lit(1)).alias("frequency"))


def frequent_routes(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent directed routes by row count.

    Ties at the cut are broken by origin, then destination, ascending with
    NULL first, so the result is deterministic. Planned as a top-k
    (TakeOrderedAndProject) over the aggregated routes, not a full sort.
    """
    return top_routes(route_counts(silver), k)


def top_routes(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent of counted routes, with the ties of ``frequent_routes``."""
    return counts.orderBy(
        F.desc("frequency"),
        F.asc_nulls_first("starting_airport"),
        F.asc_nulls_first("destination_airport"),
    ).limit(k)


def fare_by_month(silver: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Fare distribution per calendar month of flight date, years merged.

    min, max and mean are exact; the median is Spark's approximate percentile
    (one of the group's values, rank error at most n/accuracy). An
    unparseable date is the NULL month, sorted first.
    """
    return (
        silver.groupBy(F.month("flight_date").alias("month"))
        .agg(
            F.min(fare()).alias("min_price"),
            F.max(fare()).alias("max_price"),
            F.avg(fare()).alias("avg_price"),
            F.percentile_approx(fare(), 0.5, accuracy).alias("median_price"),
            F.count(F.lit(1)).alias("flight_count"),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row with the table's row count (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def sample_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, unchanged, for a visual check after a load."""
    return df.limit(n)


# DuckDB statements stating what the gold summaries return over the
# bronze ``itineraries`` table; the flight date parses as in silver.
FARE_BY_AIRLINE_SQL = """
SELECT segmentsAirlineCode AS airline_code, segmentsAirlineName AS airline_name,
       avg(CAST(totalFare AS DOUBLE)) AS avg_price, count(*) AS flight_count
FROM itineraries GROUP BY 1, 2
"""

FREQUENT_ROUTES_SQL = """
SELECT startingAirport AS starting_airport, destinationAirport AS destination_airport,
       count(*) AS frequency
FROM itineraries GROUP BY 1, 2
ORDER BY frequency DESC, starting_airport ASC NULLS FIRST, destination_airport ASC NULLS FIRST
LIMIT 100
"""

FARE_BY_MONTH_SQL = """
WITH s AS (
  SELECT CAST(month(try_strptime(
           regexp_extract(flightDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '%Y-%m-%d')) AS INTEGER) AS m,
         CAST(totalFare AS DOUBLE) AS f
  FROM itineraries)
SELECT m AS month, min(f) AS min_price, max(f) AS max_price, avg(f) AS avg_price,
       quantile_disc(f, 0.5) AS median_price, count(*) AS flight_count
FROM s GROUP BY m ORDER BY m NULLS FIRST
"""
