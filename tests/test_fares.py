"""Fare analytics match their DuckDB statements on generated and odd tables."""

import pytest

from aerofare.operators import fares
from tests.compare import assert_matches

CASES = [
    (fares.fare_by_route_job, fares.FARE_BY_ROUTE_SQL),
    (fares.fare_by_airline_month_job, fares.FARE_BY_AIRLINE_MONTH_SQL),
    (fares.fare_by_lead_time_job, fares.FARE_BY_LEAD_TIME_SQL),
    (fares.seats_remaining_by_lead_time_job, fares.SEATS_REMAINING_BY_LEAD_TIME_SQL),
    (fares.basic_economy_discount_by_airline_job, fares.BASIC_ECONOMY_DISCOUNT_BY_AIRLINE_SQL),
    (fares.nonstop_premium_by_route_job, fares.NONSTOP_PREMIUM_BY_ROUTE_SQL),
    (fares.fare_per_mile_by_airline_job, fares.FARE_PER_MILE_BY_AIRLINE_SQL),
    (fares.cheapest_fare_per_route_day_job, fares.CHEAPEST_FARE_PER_ROUTE_DAY_SQL),
    (fares.fare_by_cabin_class_job, fares.FARE_BY_CABIN_CLASS_SQL),
    (fares.search_volume_by_day_job, fares.SEARCH_VOLUME_BY_DAY_SQL),
    (fares.distinct_legs_per_route_job, fares.DISTINCT_LEGS_PER_ROUTE_SQL),
    (fares.multi_carrier_share_by_route_job, fares.MULTI_CARRIER_SHARE_BY_ROUTE_SQL),
    (fares.normalized_route_counts_job, fares.NORMALIZED_ROUTE_COUNTS_SQL),
    (fares.route_rank_by_airline_job, fares.ROUTE_RANK_BY_AIRLINE_SQL),
    (fares.top_routes_per_month_job, fares.TOP_ROUTES_PER_MONTH_SQL),
    (fares.most_searched_legs_job, fares.MOST_SEARCHED_LEGS_SQL),
    (fares.fare_outliers_by_route_job, fares.FARE_OUTLIERS_BY_ROUTE_SQL),
    (fares.route_fare_trend_by_search_week_job, fares.ROUTE_FARE_TREND_BY_SEARCH_WEEK_SQL),
    (fares.airline_market_share_by_month_job, fares.AIRLINE_MARKET_SHARE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)


def test_low_share_is_null_without_seat_counts(spark):
    # Made-up rows: one lead time whose seat counts are all missing.
    rows = [("2022-05-01", "2022-05-03", None), ("2022-05-01", "2022-05-03", None),
            ("2022-05-01", "2022-05-04", 1)]
    df = spark.createDataFrame(rows, "searchDate string, flightDate string, seatsRemaining int")
    got = {r.lead_days: (r.n_rows, r.avg_seats, r.low_share)
           for r in fares.seats_remaining_by_lead_time(df).collect()}
    assert got == {2: (2, None, None), 3: (1, 1.0, 1.0)}
