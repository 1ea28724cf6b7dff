"""Itineraries checked and enriched against the airport and airline reference lists.

The reference lists are fixed in size (tens of rows) and are broadcast to every
task; itinerary rows are aggregated before any join, so the joins run over
small per-key results rather than the raw rows.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerofare.functions.segments import first_piece, pieces
from aerofare.operators.common import count_where, fare, flight_date, one
from aerofare.operators.sql import date_sql
from aerofare.sources.tables import read_table


def enrich_with_airline_names(itineraries: DataFrame, airlines: DataFrame) -> DataFrame:
    """Reference name and low-cost flag of each first-segment carrier.

    Rows are counted per (first code, first name) first; the counts are then
    joined to the airline list on the exact code.
    """
    counts = itineraries.groupBy(
        first_piece(F.col("segmentsAirlineCode")).alias("first_code"),
        first_piece(F.col("segmentsAirlineName")).alias("first_name"),
    ).agg(F.count(one()).alias("n_rows"))
    ref = airlines.select(
        F.col("airline_code").alias("_code"),
        F.col("airline_name").alias("ref_name"),
        "is_low_cost",
    )
    joined = counts.join(F.broadcast(ref), F.col("first_code") == F.col("_code"), "left")
    return joined.select(
        "first_code", "first_name", "n_rows", "ref_name", "is_low_cost",
        (F.col("ref_name") == F.col("first_name")).alias("name_matches"),
    )


ENRICH_WITH_AIRLINE_NAMES_SQL = """
WITH c AS (
  SELECT split_part(segmentsAirlineCode, '||', 1) AS first_code,
         split_part(segmentsAirlineName, '||', 1) AS first_name, count(*) AS n_rows
  FROM itineraries GROUP BY 1, 2)
SELECT c.first_code, c.first_name, c.n_rows, a.airline_name AS ref_name, a.is_low_cost,
       a.airline_name = c.first_name AS name_matches
FROM c LEFT JOIN airlines a ON a.airline_code = c.first_code
"""

_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}"
_OFFSET = r"([+-])([0-9]{2}):([0-9]{2})$"


def _offset_minutes(text):
    sign = F.when(F.regexp_extract(text, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, _OFFSET, 2)
    mins = F.regexp_extract(text, _OFFSET, 3)
    parsed = sign * (hours.cast("int") * 60 + mins.cast("int"))
    return (
        F.when(F.regexp_like(text, F.lit(_OFFSET)), parsed)
        .when(F.regexp_like(text, F.lit("Z$")), F.lit(0))
    )


def departure_local_hour_profile(itineraries: DataFrame, airports: DataFrame) -> DataFrame:
    """First departures by local hour at the origin, mean fare per hour, and
    how many rows carry a UTC offset that disagrees with the origin airport.
    """
    first = first_piece(F.col("segmentsDepartureTimeRaw"))
    rows = itineraries.select(
        F.substring(first, 12, 2).try_cast("int").alias("local_hour"),
        F.regexp_like(first, F.lit(_LOCAL_TIME)).alias("ok"),
        _offset_minutes(first).alias("offset"),
        F.col("startingAirport").alias("origin"),
        fare().alias("fare"),
    ).where(F.col("ok"))
    ref = airports.select(F.col("airport_code").alias("origin"), "utc_offset_minutes")
    joined = rows.join(F.broadcast(ref), "origin", "left")
    mismatch = F.coalesce(F.col("utc_offset_minutes") != F.col("offset"), F.lit(False))
    return joined.groupBy("local_hour").agg(
        F.count(one()).alias("n_rows"),
        F.avg("fare").alias("avg_fare"),
        count_where(mismatch).alias("n_offset_mismatch"),
    )


DEPARTURE_LOCAL_HOUR_PROFILE_SQL = """
WITH s AS (
  SELECT split_part(segmentsDepartureTimeRaw, '||', 1) AS p, startingAirport AS origin,
         CAST(totalFare AS DOUBLE) AS f
  FROM itineraries),
h AS (
  SELECT CAST(substr(p, 12, 2) AS INTEGER) AS local_hour, f, origin,
         CASE WHEN regexp_matches(p, '[+-][0-9]{2}:[0-9]{2}$')
              THEN (CASE WHEN substr(p, -6, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr(p, -5, 2) AS INTEGER) * 60 + CAST(substr(p, -2, 2) AS INTEGER))
              WHEN regexp_matches(p, 'Z$') THEN 0 END AS off
  FROM s WHERE regexp_matches(p, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}'))
SELECT local_hour, count(*) AS n_rows, avg(f) AS avg_fare,
       count(*) FILTER (WHERE coalesce(a.utc_offset_minutes <> h.off, false)) AS n_offset_mismatch
FROM h LEFT JOIN airports a ON a.airport_code = h.origin
GROUP BY 1
"""


def daily_airport_departures(itineraries: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct legs and rows departing each airport per flight date, with its city."""
    counts = (
        itineraries.select(
            F.col("startingAirport").alias("airport_code"),
            flight_date().alias("flight_date"),
            "legId",
        )
        .where(F.col("flight_date").isNotNull())
        .groupBy("airport_code", "flight_date")
        .agg(F.count_distinct("legId").alias("n_legs"), F.count(one()).alias("n_rows"))
    )
    ref = airports.select("airport_code", "city")
    return counts.join(F.broadcast(ref), "airport_code", "left").select(
        "airport_code", "flight_date", "city", "n_legs", "n_rows"
    )


DAILY_AIRPORT_DEPARTURES_SQL = f"""
WITH c AS (
  SELECT startingAirport AS airport_code, {date_sql('flightDate')} AS flight_date,
         count(DISTINCT legId) AS n_legs, count(*) AS n_rows
  FROM itineraries GROUP BY 1, 2)
SELECT c.airport_code, c.flight_date, a.city, c.n_legs, c.n_rows
FROM c LEFT JOIN airports a ON a.airport_code = c.airport_code
WHERE c.flight_date IS NOT NULL
"""


def unknown_codes_report(
    itineraries: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Airport and airline codes missing from the reference lists, with use counts.

    Codes are taken exactly as stored (no trimming, case kept). Uses are
    counted per code with partial aggregation, then the counted codes are
    anti-joined with the broadcast reference lists.
    """
    airport_codes = F.concat(
        F.array(F.col("startingAirport"), F.col("destinationAirport")),
        F.coalesce(pieces(F.col("segmentsDepartureAirportCode")), F.array()),
        F.coalesce(pieces(F.col("segmentsArrivalAirportCode")), F.array()),
    )
    airline_codes = F.coalesce(pieces(F.col("segmentsAirlineCode")), F.array())
    uses = itineraries.select(
        F.explode(
            F.concat(
                F.transform(airport_codes, lambda c: F.struct(F.lit("airport").alias("kind"), c.alias("code"))),
                F.transform(airline_codes, lambda c: F.struct(F.lit("airline").alias("kind"), c.alias("code"))),
            )
        ).alias("u")
    ).select("u.kind", "u.code").where(F.col("code").isNotNull())
    counts = uses.groupBy("kind", "code").agg(F.count(one()).alias("n_uses"))
    known = airports.select(F.lit("airport").alias("kind"), F.col("airport_code").alias("code")).unionByName(
        airlines.select(F.lit("airline").alias("kind"), F.col("airline_code").alias("code"))
    )
    return counts.join(F.broadcast(known), ["kind", "code"], "left_anti")


UNKNOWN_CODES_REPORT_SQL = """
WITH u AS (
  SELECT 'airport' AS kind, startingAirport AS code FROM itineraries
  UNION ALL SELECT 'airport', destinationAirport FROM itineraries
  UNION ALL SELECT 'airport', unnest(string_split(segmentsDepartureAirportCode, '||')) FROM itineraries
  UNION ALL SELECT 'airport', unnest(string_split(segmentsArrivalAirportCode, '||')) FROM itineraries
  UNION ALL SELECT 'airline', unnest(string_split(segmentsAirlineCode, '||')) FROM itineraries)
SELECT kind, code, count(*) AS n_uses FROM u
WHERE code IS NOT NULL
  AND NOT (kind = 'airport' AND code IN (SELECT airport_code FROM airports))
  AND NOT (kind = 'airline' AND code IN (SELECT airline_code FROM airlines))
GROUP BY 1, 2
"""


def quote_itinerary_match(quotes: DataFrame, itineraries: DataFrame) -> DataFrame:
    """Quotes per channel, how many price a leg known in bronze, and distinct legs.

    Redelivered quotes count once. Known legs are the distinct bronze leg ids;
    the quote side is reduced to distinct (channel, quote, leg) before the join.
    """
    q = quotes.select("channel", "quote_id", "leg_id").distinct()
    legs = itineraries.select(F.col("legId").alias("leg_id")).distinct().withColumn("known", F.lit(True))
    joined = q.join(legs, "leg_id", "left")
    return joined.groupBy("channel").agg(
        F.count_distinct("quote_id").alias("n_quotes"),
        F.count_distinct(F.when(F.col("known"), F.col("quote_id"))).alias("n_matched"),
        F.count_distinct("leg_id").alias("n_legs"),
    )


QUOTE_ITINERARY_MATCH_SQL = """
WITH q AS (SELECT DISTINCT channel, quote_id, leg_id FROM fare_quotes),
m AS (SELECT q.*, leg_id IN (SELECT legId FROM itineraries) AS known FROM q)
SELECT channel, count(DISTINCT quote_id) AS n_quotes,
       count(DISTINCT quote_id) FILTER (WHERE known) AS n_matched,
       count(DISTINCT leg_id) AS n_legs
FROM m GROUP BY 1
"""


def enrich_with_airline_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare first-segment carrier names with the airline reference list."""
    return enrich_with_airline_names(
        read_table(spark, folder, "itineraries"), read_table(spark, folder, "airlines")
    )


def departure_local_hour_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Local departure hour profile with UTC-offset check against airports."""
    return departure_local_hour_profile(
        read_table(spark, folder, "itineraries"), read_table(spark, folder, "airports")
    )


def daily_airport_departures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct legs departing each airport per flight date, with the city."""
    return daily_airport_departures(
        read_table(spark, folder, "itineraries"), read_table(spark, folder, "airports")
    )


def unknown_codes_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used in itineraries but missing from the reference lists."""
    return unknown_codes_report(
        read_table(spark, folder, "itineraries"),
        read_table(spark, folder, "airports"),
        read_table(spark, folder, "airlines"),
    )


def quote_itinerary_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes per channel matched against bronze legs."""
    return quote_itinerary_match(
        read_table(spark, folder, "fare_quotes"), read_table(spark, folder, "itineraries")
    )
