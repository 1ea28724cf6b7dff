"""Fare model beats the route-median baseline on held-out searches; segments cover rows."""

from pyspark.sql import functions as F

from aerofare.operators import model
from aerofare.sources.tables import read_table


def test_fare_model_beats_route_median(spark, sf01, scratch):
    it = read_table(spark, sf01, "itineraries")
    scored = model.fit_fare_model(it, scratch)
    assert scored.columns == ["legId", "search_date", "actual_fare", "predicted_fare"]
    n_test = model.model_frame(it).where(F.col("search_date") >= F.lit(model.CUTOFF).cast("date")).count()
    assert scored.count() == n_test
    m = spark.read.parquet(f"{scratch}/metrics").first()
    assert m.model_mae <= 0.9 * m.baseline_mae
    assert scored.where(F.col("search_date") < F.lit(model.CUTOFF).cast("date")).count() == 0


def test_segments_cover_all_rows(spark, sf01):
    it = read_table(spark, sf01, "itineraries")
    seg = {r.segment: r for r in model.fare_segment_clusters(it, k=4).collect()}
    assert set(seg) == {None, 0, 1, 2, 3}
    assert sum(r.n_rows for r in seg.values()) == it.count()
    assert seg[None].n_rows == it.where("totalFare is null or isnan(totalFare)").count()
    # Filled values don't enter the means.
    known = it.where("totalFare is not null").agg(F.min("totalTravelDistance"), F.max("totalTravelDistance")).first()
    assert all(known[0] <= r.avg_distance <= known[1] for r in seg.values())


def test_segments_without_any_distance(spark, sf01):
    it = read_table(spark, sf01, "itineraries").withColumn("totalTravelDistance", F.lit(None).cast("int"))
    seg = model.fare_segment_clusters(it, k=4).collect()
    assert sum(r.n_rows for r in seg) == it.count()
    assert all(r.avg_distance is None for r in seg)


def test_fare_model_handles_empty_and_null_categories(spark, odd, scratch):
    scored = model.fit_fare_model(read_table(spark, odd, "itineraries"), scratch)
    assert scored.count() > 0
    assert scored.where(F.col("predicted_fare").isNull()).count() == 0
