"""Buy-or-wait advice: labels and features on small rows, and the error on held-out days."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from aerofare.operators import advice


def test_leg_days(spark):
    rows = [("L", "2022-05-01", "2022-06-01", 100.0), ("L", "2022-05-01", "2022-06-01", 120.0), ("L", "2022-05-04", None, 80.0),
            ("L", "2022-05-18", "2022-06-01", 80.0), ("L", "2022-06-10", "2022-06-20", 10.0), ("L", "junk", "2022-06-01", 1.0),
            ("M", "2022-05-01", "2022-06-01", None), ("M", "2022-05-02", "2022-06-01", float("nan"))]
    table = spark.createDataFrame(rows, "legId string, searchDate string, flightDate string, totalFare float")
    found = {(r.legId, r.search_date): r for r in advice.leg_days(table).collect()}
    assert {k[1]: (r.fare, r.will_drop, r.days_left, r.is_first) for k, r in found.items()} == {
        date(2022, 5, 1): (100.0, True, 31.0, 1.0), date(2022, 5, 4): (80.0, False, 28.0, 0.0)}
    second = found["L", date(2022, 5, 4)]
    assert second.above_mean == second.above_last == second.above_least == pytest.approx(-20 / 180)
    assert second.searched_share == 0.25


def test_features_know_only_the_past(spark, sf01):
    table = spark.read.parquet(f"{sf01}/itineraries.parquet")
    features = ["legId", "search_date", *[F.round(c, 9) for c in advice.FEATURES]]
    cut = F.col("search_date") < "2022-07-01"
    early = advice.leg_days(table.where("searchDate < '2022-07-01'")).select(*features)
    assert early.count() > 100
    assert early.exceptAll(advice.leg_days(table).where(cut).select(*features)).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_better_than_a_constant(spark, request, which):
    judged = advice.buy_or_wait_model(spark, request.getfixturevalue(which))
    assert judged.columns == ["legId", "search_date", "fare", "will_drop", "drop_chance"]
    assert judged.where("drop_chance NOT BETWEEN 0 AND 1 OR search_date < '2022-09-01'").count() == 0
    days = advice.leg_days(spark.read.parquet(f"{request.getfixturevalue(which)}/itineraries.parquet"))
    share = days.where("search_date < '2022-08-18'").agg(F.avg(F.col("will_drop").cast("double"))).first()[0]
    error = advice.squared_error(judged, share).first()
    assert error.model_error <= 0.95 * error.constant_error
