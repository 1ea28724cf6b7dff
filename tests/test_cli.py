"""The command line runs a job and the layered refresh."""

import os

from aerofare.__main__ import main


def test_job_writes_its_result(spark, sf01, scratch):
    out = os.path.join(scratch, "out")
    main(["job", "aerofare.operators.fares:fare_by_route_job", "--folder", sf01, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(sf01, "itineraries.parquet")).select("startingAirport", "destinationAirport").distinct().count()


def test_refresh_from_a_lines_table(spark, sf01, scratch):
    root = os.path.join(scratch, "layers")
    main(["refresh", "--source", os.path.join(sf01, "itinerary_lines.parquet"), "--root", root,
          "--source-format", "lines"])
    assert os.path.exists(os.path.join(root, "gold", "frequent_routes", "_SUCCESS"))
