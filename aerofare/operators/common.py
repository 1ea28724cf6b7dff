"""Shared column expressions over the bronze itineraries table."""

from pyspark.sql import functions as F

from aerofare.functions.dates import parse_date
from aerofare.sources.tables import read_table



def fare():
    """Total fare widened from 32-bit float to double without rounding."""
    return F.col("totalFare").cast("double")


def one():
    return F.lit(1)


def route_keys():
    """Directed route grouping keys, as stored."""
    return [F.col("startingAirport").alias("starting_airport"),
            F.col("destinationAirport").alias("destination_airport")]


def search_date():
    return parse_date(F.col("searchDate"))


def flight_date():
    return parse_date(F.col("flightDate"))


def count_where(cond):
    """Number of rows where ``cond`` is true."""
    return F.count(F.when(cond, one()))


def table_job(op, table: str = "itineraries"):
    """Wrap ``op(DataFrame)`` as a job of (spark, folder) reading ``table``."""
    def run(spark, folder):
        return op(read_table(spark, folder, table))

    run.__name__ = op.__name__
    run.__qualname__ = op.__name__
    run.__doc__ = op.__doc__
    return run
