"""Fare history operators match their DuckDB statements."""

import pytest

from aerofare.operators import history
from tests.compare import assert_matches

CASES = [
    (history.latest_search_per_leg_job, history.LATEST_SEARCH_PER_LEG_SQL),
    (history.fare_history_scd2_job, history.FARE_HISTORY_SCD2_SQL),
    (history.fare_change_between_searches_job, history.FARE_CHANGE_BETWEEN_SEARCHES_SQL),
    (history.price_drop_alerts_job, history.PRICE_DROP_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder)


def test_scd2_versions_on_small_rows(spark):
    rows = [
        ("L", "2022-05-01", 100.0), ("L", "2022-05-01", 90.0), ("L", "2022-05-02", 90.0),
        ("L", "2022-05-03", None), ("L", "2022-05-04", 120.0), ("L", "junk", 1.0),
        ("M", "2022-05-02 00:00:00", 50.0),
    ]
    df = spark.createDataFrame(rows, "legId string, searchDate string, totalFare float")
    df = df.selectExpr("*", "'A' AS startingAirport", "'B' AS destinationAirport")
    out = sorted((r.legId, str(r.valid_from), str(r.valid_to), r.fare, r.is_current)
                 for r in history.fare_history_scd2(df).collect())
    assert out == [
        ("L", "2022-05-01", "2022-05-04", 90.0, False),
        ("L", "2022-05-04", "None", 120.0, True),
        ("M", "2022-05-02", "None", 50.0, True),
    ]


def test_extending_history_equals_full_rebuild(spark, sf01):
    from pyspark.sql import functions as F

    from aerofare.functions.dates import parse_date
    from aerofare.sources.tables import read_table

    rows = read_table(spark, sf01, "itineraries")
    d = parse_date(F.col("searchDate"))
    full = history.fare_history_scd2(rows)
    for cut in ("2022-06-01", "2022-08-01", "2022-09-15"):
        c = F.lit(cut).cast("date")
        extended = history.extend_fare_history(history.fare_history_scd2(rows.where(d < c)), rows.where(d >= c))
        assert sorted(map(tuple, extended.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_extending_history_on_small_rows(spark):
    # Made-up daily fares for two legs.
    first = [("L", "2022-05-01", 100.0), ("L", "2022-05-02", 90.0), ("M", "2022-05-01", 50.0)]
    later = [("L", "2022-05-03", 90.0), ("L", "2022-05-04", 80.0), ("N", "2022-05-04", 10.0)]
    schema = "legId string, searchDate string, totalFare float"

    def frame(rows):
        df = spark.createDataFrame(rows, schema)
        return df.selectExpr("*", "'A' AS startingAirport", "'B' AS destinationAirport")

    hist = history.fare_history_scd2(frame(first))
    out = sorted((r.legId, str(r.valid_from), str(r.valid_to), r.fare, r.is_current)
                 for r in history.extend_fare_history(hist, frame(later)).collect())
    assert out == [
        ("L", "2022-05-01", "2022-05-02", 100.0, False),
        ("L", "2022-05-02", "2022-05-04", 90.0, False),
        ("L", "2022-05-04", "None", 80.0, True),
        ("M", "2022-05-01", "None", 50.0, True),
        ("N", "2022-05-04", "None", 10.0, True),
    ]
