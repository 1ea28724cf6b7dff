"""Cheaper ways to make a trip: nearby airports and dates, and longer trips that cost less than a part of them."""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerofare.functions.segments import pieces
from aerofare.operators.common import fare, flight_date, table_job
from aerofare.operators.offers import airport, has_fare
from aerofare.operators.sql import date_sql
from aerofare.sources.tables import read_table

TRIP = ["starting_airport", "destination_airport", "flight_date"]


def priced_trips(itineraries: DataFrame, *more) -> DataFrame:
    """The search results with a flight date and a fare: route, date, fare and ``more`` columns."""
    rows = itineraries.select(airport("startingAirport").alias(TRIP[0]), airport("destinationAirport").alias(TRIP[1]),
                              flight_date().alias(TRIP[2]), fare().alias("fare"), *more)
    return rows.where(F.col("flight_date").isNotNull() & has_fare(F.col("fare")))


def near_airports(airports: DataFrame, miles: float) -> DataFrame:
    """Per airport code, the other codes at most so many miles away: code and ``near``.

    Airports meet only those in their own and the eight cells around it of a grid
    with cells that wide.
    """
    places = airports.select(airport("airport_code").alias("code"), F.col("latitude_miles").alias("y"), F.col("longitude_miles").alias("x"))
    places = places.dropna().withColumns({"row": F.floor(F.col("y") / miles), "column": F.floor(F.col("x") / miles)})
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    spread = (places.withColumn("dy", F.explode(around)).withColumn("dx", F.explode(around))
              .select((F.col("row") + F.col("dy")).alias("row"), (F.col("column") + F.col("dx")).alias("column"),
                      F.col("code").alias("other"), F.col("y").alias("y2"), F.col("x").alias("x2")))
    distance = F.sqrt((F.col("y") - F.col("y2")) ** 2 + (F.col("x") - F.col("x2")) ** 2)
    pairs = places.join(spread, ["row", "column"]).where((distance <= miles) & (F.col("code") != F.col("other")))
    return pairs.groupBy("code").agg(F.collect_set("other").alias("near"))


def cheapest_flexible_offers(itineraries: DataFrame, airports: DataFrame, miles: float = 150.0, days: int = 3) -> DataFrame:
    """For each route and flight date, the cheapest offer from and to nearby airports, up to some days earlier or later.

    Each lowest daily fare asks its own and all nearby routes for their cheapest
    date around its own. A window over the dates of each route answers, so
    offers are never paired with each other. An alternative that starts at the
    wanted destination or ends at the wanted start doesn't count. Equal fares:
    the offer itself, then the earliest date, then the smallest airport codes.
    """
    offers = priced_trips(itineraries).groupBy(*TRIP).agg(F.min("fare").alias("fare"))
    near = near_airports(airports, miles)
    for own, other in ((TRIP[0], "best_start"), (TRIP[1], "best_destination")):
        offers = offers.join(near.withColumnRenamed("code", own), own, "left")
        codes = F.concat(F.array(own), F.coalesce("near", F.array().cast("array<string>")))
        offers = offers.withColumn(other, F.explode(codes)).drop("near")

    same = (F.col("best_start") == F.col(TRIP[0])) & (F.col("best_destination") == F.col(TRIP[1]))
    dates = (Window.partitionBy("best_start", "best_destination").orderBy(F.unix_date("flight_date"))
             .rangeBetween(-days, days))
    found = F.min(F.when(same, F.struct("fare", F.col("flight_date").alias("date")))).over(dates)
    counts = (F.col("best_start") != F.col(TRIP[1])) & (F.col("best_destination") != F.col(TRIP[0]))
    best = F.min(F.when(counts & (F.col("found.fare") < F.col("fare")),
                        F.struct("found.fare", "found.date", "best_start", "best_destination")))
    return offers.withColumn("found", found).groupBy(*TRIP, "fare").agg(best.alias("best")).select(
        *TRIP, "fare", F.coalesce("best.best_start", TRIP[0]).alias("best_start"),
        F.coalesce("best.best_destination", TRIP[1]).alias("best_destination"),
        F.coalesce("best.date", TRIP[2]).alias("best_date"), F.coalesce("best.fare", "fare").alias("best_fare"))


def cheapest_flexible_offers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest offers for travellers who accept nearby airports and dates."""
    return cheapest_flexible_offers(read_table(spark, folder, "itineraries"), read_table(spark, folder, "airports"))


_TRIPS_SQL = f"""
  SELECT upper(regexp_replace(startingAirport, '^\\s+|\\s+$', '', 'g')) AS s,
         upper(regexp_replace(destinationAirport, '^\\s+|\\s+$', '', 'g')) AS d,
         {date_sql('flightDate')} AS t, CAST(totalFare AS DOUBLE) AS f, segmentsArrivalAirportCode AS stops
  FROM itineraries WHERE totalFare IS NOT NULL AND NOT isnan(totalFare)"""

CHEAPEST_FLEXIBLE_OFFERS_SQL = f"""
WITH o AS (SELECT s, d, t, min(f) AS f FROM ({_TRIPS_SQL}) WHERE t IS NOT NULL GROUP BY ALL),
p AS (SELECT upper(regexp_replace(airport_code, '^\\s+|\\s+$', '', 'g')) AS c, latitude_miles AS y, longitude_miles AS x
      FROM airports),
n AS (SELECT p.c AS c, q.c AS e FROM p JOIN p AS q ON sqrt((p.y - q.y) ** 2 + (p.x - q.x) ** 2) <= 150
      UNION SELECT s, s FROM o UNION SELECT d, d FROM o)
SELECT o.s AS starting_airport, o.d AS destination_airport, o.t AS flight_date, o.f AS fare,
       b.s AS best_start, b.d AS best_destination, b.t AS best_date, b.f AS best_fare
FROM o JOIN n AS n1 ON n1.c = o.s JOIN n AS n2 ON n2.c = o.d
JOIN o AS b ON b.s = n1.e AND b.d = n2.e AND abs(b.t - o.t) <= 3
WHERE (b.s <> o.d AND b.d <> o.s) OR (b.s = o.s AND b.d = o.d AND b.t = o.t)
QUALIFY row_number() OVER (PARTITION BY o.s, o.d, o.t
  ORDER BY b.f, (b.s = o.s AND b.d = o.d AND b.t = o.t) DESC, b.t, b.s, b.d) = 1
"""


def stopover_fare_inversions(itineraries: DataFrame) -> DataFrame:
    """Stopovers to which a trip costs more than one that goes on from there, on the same day.

    Every search result gives its fare to its destination and, as a fare that
    goes beyond, to each airport where it stops. One grouping then holds both
    lowest fares of an airport, without a join.
    """
    stops = pieces(F.col("segmentsArrivalAirportCode"))
    stops = F.transform(F.slice(stops, 1, F.greatest(F.size(stops) - 1, F.lit(0))), airport)
    trips = priced_trips(itineraries, F.coalesce(stops, F.array().cast("array<string>")).alias("stops"))
    to = F.col("destination_airport")
    reached = F.concat(F.array(F.struct(to.alias("stopover_airport"), F.lit(False).alias("beyond"))), F.transform(
        F.array_distinct(F.filter("stops", lambda stop: stop != to)),
        lambda stop: F.struct(stop.alias("stopover_airport"), F.lit(True).alias("beyond"))))
    fares = trips.select("starting_airport", "flight_date", "fare", "destination_airport", F.inline(reached))
    return fares.groupBy("starting_airport", "stopover_airport", "flight_date").agg(
        F.min(F.when(~F.col("beyond"), F.col("fare"))).alias("stop_fare"),
        F.min(F.when(F.col("beyond"), F.struct("fare", "destination_airport"))).alias("through"),
    ).where(F.col("through.fare") < F.col("stop_fare")).select(
        "starting_airport", "stopover_airport", "flight_date", "stop_fare",
        F.col("through.fare").alias("through_fare"), F.col("through.destination_airport").alias("beyond_airport"))


stopover_fare_inversions_job = table_job(stopover_fare_inversions)

STOPOVER_FARE_INVERSIONS_SQL = f"""
WITH r AS (SELECT * FROM ({_TRIPS_SQL}) WHERE t IS NOT NULL),
x AS (SELECT s, d, t, f, unnest(string_split(stops, '||')[:-2]) AS stop FROM r),
y AS (SELECT s, d, t, f, upper(regexp_replace(stop, '^\\s+|\\s+$', '', 'g')) AS stop FROM x),
b AS (SELECT s, stop, t, min(f) AS f, arg_min(d, (f, d)) AS d FROM y WHERE stop <> d GROUP BY ALL),
a AS (SELECT s, d, t, min(f) AS f FROM r GROUP BY ALL)
SELECT a.s AS starting_airport, a.d AS stopover_airport, a.t AS flight_date, a.f AS stop_fare,
       b.f AS through_fare, b.d AS beyond_airport
FROM a JOIN b ON b.s = a.s AND b.stop = a.d AND b.t = a.t WHERE b.f < a.f
"""
