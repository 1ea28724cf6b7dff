"""Nearby offers and stopover fares match their DuckDB statements, and hand-built cases."""

from datetime import date

import pytest

from aerofare.operators import alternatives, trends
from tests.compare import assert_matches

CASES = [
    (alternatives.cheapest_flexible_offers_job, alternatives.CHEAPEST_FLEXIBLE_OFFERS_SQL),
    (alternatives.stopover_fare_inversions_job, alternatives.STOPOVER_FARE_INVERSIONS_SQL),
    (trends.monthly_fare_index_job, trends.MONTHLY_FARE_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)


NAN = float("nan")
TRIPS = "startingAirport string, destinationAirport string, flightDate string, totalFare float"


def test_nearby_airports_and_dates(spark):
    airports = spark.createDataFrame(
        [("A", 0.0, 0.0), (" b", 149.0, 0.0), ("C", 299.0, 0.0), ("D", -150.0, 0.0), ("E", None, 0.0)],
        "airport_code string, latitude_miles double, longitude_miles double")
    assert {r.code: sorted(r.near) for r in alternatives.near_airports(airports, 150.0).collect()} == {
        "A": ["B", "D"], "B": ["A", "C"], "C": ["B"], "D": ["A"]}
    day = lambda d: f"2022-05-{d:02d}"
    trips = spark.createDataFrame(
        [("A", "Z", day(4), 100.0), ("a ", "Z", day(4), 120.0), ("B", "Z", day(7), 90.0), ("D", "Z", day(1), 90.0),
         ("C", "Z", day(4), 10.0), ("B", "Z", day(8), 1.0), ("A", "B", day(20), 50.0), ("B", "A", day(20), 5.0),
         ("D", "A", day(20), 1.0), ("A", "Z", day(30), 7.0), ("A", "Z", day(31), 7.0), ("A", "Z", day(4), NAN), ("A", "Z", None, 1.0)], TRIPS)
    found = {(r[0], r[1], r[2].day): (r[4], r[5], r[6].day, r[7]) for r in alternatives.cheapest_flexible_offers(trips, airports).collect()}
    assert found == {
        ("A", "Z", 4): ("D", "Z", 1, 90.0), ("B", "Z", 7): ("B", "Z", 8, 1.0), ("D", "Z", 1): ("D", "Z", 1, 90.0),
        ("C", "Z", 4): ("C", "Z", 4, 10.0), ("B", "Z", 8): ("B", "Z", 8, 1.0), ("A", "Z", 30): ("A", "Z", 30, 7.0),
        ("A", "Z", 31): ("A", "Z", 31, 7.0), ("A", "B", 20): ("A", "B", 20, 50.0), ("B", "A", 20): ("B", "A", 20, 5.0),
        ("D", "A", 20): ("D", "A", 20, 1.0)}


def test_stopovers_dearer_than_going_on(spark):
    day = "2022-05-01"
    rows = [("A", "B", day, 100.0, "B"), ("A", "B", day, 110.0, "B"), ("A", "Z", day, 80.0, " b||Z"), ("A", "Y", day, 80.0, "B||C||Y"),
            ("A", "C", day, 70.0, "C"), ("A", "B", day, 10.0, "B||X||B"), ("A", "X", day, 10.0, None), ("Q", "B", day, 100.0, "B"),
            ("Q", "Z", "2022-05-02", 1.0, "B||Z"), ("Q", "Z", day, NAN, "B||Z"), ("Q", "Z", day, 99.0, "B||B||Z"), ("Q", "Z", None, 1.0, "B||Z")]
    table = spark.createDataFrame(rows, TRIPS + ", segmentsArrivalAirportCode string")
    assert [tuple(r) for r in alternatives.stopover_fare_inversions(table).collect()] == [
        ("Q", "B", date(2022, 5, 1), 100.0, 99.0, "Z")]
    dearer = table.where("totalFare <> 10")
    assert {tuple(r)[:2] + tuple(r)[3:] for r in alternatives.stopover_fare_inversions(dearer).collect()} == {
        ("Q", "B", 100.0, 99.0, "Z"), ("A", "B", 100.0, 80.0, "Y")}
