"""The monthly fare index and the weekly forecast on hand-built cases, and the forecast's error on stored tables."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from aerofare.operators import trends


def test_index_follows_common_routes(spark):
    rows = [("A", "B", "2022-04-01", 100.0), ("a", "B", "2022-04-02", 300.0), ("A", "B", "2022-05-01", 400.0),
            ("A", "C", "2022-04-01", 50.0), ("A", "C", "2022-05-09", 25.0), ("A", "D", "2022-05-01", 9000.0),
            ("A", "E", "2022-07-01", 10.0), ("A", "E", "2022-08-01", 15.0), ("A", "B", "2022-08-01", 1.0),
            ("A", "B", "2022-06-01", 0.0), ("A", "B", "2022-06-01", float("inf")), ("A", "B", None, 5.0)]
    table = spark.createDataFrame(rows, "startingAirport string, destinationAirport string, flightDate string, totalFare float")
    for factor in (1, 2):
        scaled = table.withColumn("totalFare", F.col("totalFare") * factor)
        found = [tuple(r) for r in trends.monthly_fare_index(scaled).orderBy("flight_month").collect()]
        assert [(r[0], r[2]) for r in found] == [("2022-04", 0), ("2022-05", 2), ("2022-07", 0), ("2022-08", 1)]
        assert [r[3] and round(r[3], 9) for r in found] == [None, 1.0, None, 1.5]
        assert [round(r[4], 9) for r in found] == [100.0, 100.0, 100.0, 150.0]
        assert math.isclose(found[0][1], 150.0 * factor)


def test_forecast_uses_only_the_past(spark):
    start = date(2022, 9, 5)
    rows = [("A", "B", start - timedelta(weeks=k), 100.0 * 10, 10) for k in range(1, 12)]
    rows += [("A", "C", start - timedelta(weeks=k), 300.0 * 10, 10) for k in range(1, 12)]
    later = [("A", "B", start, 1e6, 1), ("A", "D", start, 5.0, 1)]
    schema = "starting_airport string, destination_airport string, period date, fares double, n_rows long"
    past = trends.forecast_weeks(spark.createDataFrame(rows, schema), start).collect()
    both = trends.forecast_weeks(spark.createDataFrame(rows + later, schema), start).collect()
    assert len(past) == len(both) == 8
    rounded = lambda rows: {(*tuple(r)[:3], round(r.forecast_fare, 6)) for r in rows}
    assert rounded(past) == rounded(both)
    assert all(abs(r.forecast_fare - (100 if r.destination_airport == "B" else 300)) < 5 for r in past)
    assert {(r.week_start, r.actual_fare) for r in both if r.actual_fare} == {(start, 1e6)}
    assert trends.forecast_weeks(spark.createDataFrame([], schema), start).count() == 0


def test_forecast_beats_the_overall_mean(spark, sf01):
    forecasts = trends.route_fare_forecast(spark, sf01)
    assert forecasts.columns == ["week_start", "starting_airport", "destination_airport", "forecast_fare", "actual_fare"]
    week = F.date_trunc("week", trends.search_date()).cast("date")
    weekly = trends.period_fares(spark.read.parquet(f"{sf01}/itineraries.parquet"), week)
    error = trends.forecast_error(forecasts, weekly, trends.FORECAST_FROM).first()
    assert error.n_judged > 0 and error.forecast_error <= 0.95 * error.constant_error
