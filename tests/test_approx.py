"""Sketches and sampling meet their error bounds against exact answers."""

import math
import os

import duckdb
import pytest

from aerofare.operators import approx
from tests.compare import assert_matches, duck_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_legs_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.starting_airport, r.destination_airport): (r.n_rows, r.approx_legs)
           for r in approx.approx_distinct_legs_per_route_job(spark, folder).collect()}
    _, exact = duck_rows(
        "SELECT startingAirport, destinationAirport, count(*), count(DISTINCT legId) "
        "FROM itineraries GROUP BY 1, 2", folder)
    assert len(exact) == len(got)
    for a, b, n, legs in exact:
        n_rows, est = got[(a, b)]
        assert n_rows == n
        assert abs(est - legs) <= max(1, 0.08 * legs)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quantiles_within_rank_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW it AS SELECT * FROM '{os.path.join(folder, 'itineraries.parquet')}'")
    for r in approx.approx_fare_quantiles_by_airline_job(spark, folder).collect():
        cond = "segmentsAirlineCode IS NULL" if r.airline_code is None else "segmentsAirlineCode = ?"
        params = [] if r.airline_code is None else [r.airline_code]
        fares = sorted(x[0] for x in con.execute(
            f"SELECT CAST(totalFare AS DOUBLE) FROM it WHERE {cond} AND totalFare IS NOT NULL", params
        ).fetchall())
        assert r.n_priced == len(fares)
        if not fares:
            assert r.p10 is None and r.p50 is None and r.p90 is None
            continue
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(fares))
            ranks = [i + 1 for i, f in enumerate(fares) if f == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * len(fares) + 1


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_hitters_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duck_rows("SELECT startingAirport, destinationAirport, count(*) FROM itineraries "
                         "GROUP BY 1, 2", folder)
    n = sum(c for _, _, c in exact)
    counts = {(a, b): c for a, b, c in exact}
    got = {(r.starting_airport, r.destination_airport): r.est_count
           for r in approx.approx_route_heavy_hitters_job(spark, folder).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= 0.009 * n
        assert counts[key] <= est <= counts[key] + 0.001 * n


def test_heavy_hitters_with_few_counters_stay_bounded(spark):
    # Made-up skewed routes: one hot pair and a long tail of rare pairs.
    rows = [("HOT", "X")] * 500 + [(f"A{i}", "B") for i in range(600)] + [("WARM", "Y")] * 40
    df = spark.createDataFrame(rows, "startingAirport string, destinationAirport string").repartition(4)
    got = {(r.starting_airport, r.destination_airport): r.est_count
           for r in approx.approx_route_heavy_hitters(df, threshold=0.02, counters=50).collect()}
    n = len(rows)
    assert ("HOT", "X") in got and 500 <= got[("HOT", "X")] <= 500 + n / 51 + 1
    assert ("WARM", "Y") in got
    assert all(k in {("HOT", "X"), ("WARM", "Y")} or got[k] >= 0.02 * n for k in got)


def test_sample_size_per_route_and_repeatable(spark, sf01):
    first = approx.stratified_sample_by_route_job(spark, sf01)
    per_route = {(r[0], r[1]): r[2] for r in first.groupBy("startingAirport", "destinationAirport").count().collect()}
    _, exact = duck_rows("SELECT startingAirport, destinationAirport, count(*) FROM itineraries GROUP BY 1, 2", sf01)
    for a, b, n in exact:
        k = per_route.get((a, b), 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    again = approx.stratified_sample_by_route_job(spark, sf01)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_interpolated_median_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(approx.interpolated_histogram_median_job(spark, folder),
                   approx.INTERPOLATED_HISTOGRAM_MEDIAN_SQL, folder)


def test_interpolated_median_of_three_values(spark):
    df = spark.createDataFrame([("2022-04-01", 10.0), ("2022-04-02", 20.0), ("2022-04-03", 30.0)],
                               "flightDate string, totalFare float")
    assert approx.interpolated_histogram_median(df).first().median_price == 15.0


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    samples = []
    for size in ("128m", "32k"):
        spark.conf.set(setting, size)
        samples.append(sorted(map(str, approx.stratified_sample_by_route_job(spark, sf01).collect())))
    spark.conf.set(setting, before)
    assert samples[0] == samples[1]
