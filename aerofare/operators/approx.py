"""Approximate aggregates and sampling over itineraries.

* distinct legs per route: HyperLogLog++ (``approx_count_distinct``), whose
  per-group sketch is a fixed-size register array merged across tasks.
* fare quantiles: Spark's mergeable quantile summary (``percentile_approx``).
* route heavy hitters: Spark's frequent-items sketch (``approx_top_k``), with a
  fixed number of counters per task, merged across tasks.
* stratified sample: an independent Bernoulli draw per row.
"""

import math

from pyspark.sql import DataFrame, Window, functions as F

from aerofare.operators.common import fare, flight_date, one, route_keys, table_job
from aerofare.operators.summaries import MEDIAN_ACCURACY
from aerofare.sources.tables import ensure_checkpoint_dir


def approx_distinct_legs_per_route(itineraries: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact rows and estimated distinct legs per route (relative error ``rsd``)."""
    return itineraries.groupBy(*route_keys()).agg(
        F.count(one()).alias("n_rows"),
        F.approx_count_distinct("legId", rsd).alias("approx_legs"),
    )


def approx_fare_quantiles_by_airline(
    itineraries: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """10th, 50th and 90th percentile fare per airline code string.

    Each value is one of the group's fares whose rank is within
    n/accuracy of the exact rank; the three come from one summary, so they
    are ordered.
    """
    q = F.percentile_approx(fare(), [0.1, 0.5, 0.9], accuracy)
    return (
        itineraries.groupBy(F.col("segmentsAirlineCode").alias("airline_code"))
        .agg(F.count(fare()).alias("n_priced"), q.alias("q"))
        .select(
            "airline_code", "n_priced",
            F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
        )
    )


def approx_route_heavy_hitters(
    itineraries: DataFrame, threshold: float = 0.01, counters: int = 4000
) -> DataFrame:
    """Routes carrying at least ``threshold`` of all rows, in one pass.

    Spark's frequent-items sketch keeps a fixed number of counters however many
    routes there are. ``est_count`` is never below the exact count and at most
    rows / (counters + 1) above it. Every route at or above the threshold is
    reported, and nothing below ``threshold - 1/(counters + 1)``.
    """
    # The sketch errs by at most 3.5 / (items tracked / 0.75) of all rows, and lists
    # routes above twice that error, which has to lie below the threshold.
    tracked = math.ceil(0.75 * 3.5 * max(counters + 1, 2 / threshold))
    # At most so many routes have half the threshold or more.
    most = math.ceil(2 / threshold)
    route = F.to_json(F.struct(*route_keys()))
    top = F.call_function("approx_top_k", route, F.lit(most), F.lit(tracked))
    return (
        itineraries.agg(F.count(one()).alias("n"), top.alias("top"))
        .select("n", F.explode("top").alias("found"))
        .where(F.col("found.count") >= F.lit(threshold) * F.col("n"))
        .select(
            F.from_json("found.item", "starting_airport string, destination_airport string").alias("route"),
            F.col("found.count").alias("est_count"),
        )
        .select("route.*", "est_count")
    )


def stratified_sample_by_route(
    itineraries: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Each row kept independently with probability ``fraction``, for every route.

    The same probability in every route makes the sample stratified by route
    in expectation. A row is drawn by its place in its file, so the same seed and
    files give the same sample however they are split. ``itineraries`` must
    come straight from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return itineraries.where(F.pmod(place, F.lit(1_000_000)) < fraction * 1_000_000).select(
        "legId", "searchDate", "startingAirport", "destinationAirport", "totalFare"
    )


def interpolated_histogram_median(itineraries: DataFrame, bins: int = 10000) -> DataFrame:
    """Per month of flight: the median interpolated on the fare histogram.

    This is the median of Hive's ``percentile_approx``, kept for comparing
    with figures computed that way: with the histogram's bins in ascending order and their counts, take the
    first bin b where the running count reaches half of all fares; the
    result is x[b-1] + (n/2 - count before b) * (x[b] - x[b-1]) / count(b),
    or x[0] if b is the first bin. While a month has at most ``bins`` distinct
    fares the histogram holds one bin per distinct fare, so the value is
    exactly Hive's; ``exact_histogram`` says whether that holds.

    Fares are counted per (month, fare) with partial aggregation; the window
    then runs over the distinct fares of a month, not its rows.
    """
    per_value = (
        itineraries.select(F.month(flight_date()).alias("month"), fare().alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("month", "x")
        .agg(F.count(one()).alias("y"))
    )
    ordered = Window.partitionBy("month").orderBy("x")
    whole = Window.partitionBy("month")
    bins_df = per_value.select(
        "month", "x", "y",
        F.sum("y").over(ordered).alias("csum"),
        F.sum("y").over(whole).alias("total"),
        F.count(one()).over(whole).alias("n_bins"),
        F.lag("x").over(ordered).alias("prev_x"),
    )
    hit = bins_df.where(F.col("csum") / F.col("total") >= 0.5)
    first_hit = hit.groupBy("month").agg(
        F.min(F.struct("x", "y", "csum", "total", "n_bins", "prev_x")).alias("b")
    )
    b = F.col("b")
    before = b["csum"] - b["y"]
    median = F.when(
        b["prev_x"].isNull(), b["x"]
    ).otherwise(b["prev_x"] + (F.lit(0.5) * b["total"] - before) * (b["x"] - b["prev_x"]) / b["y"])
    months = itineraries.select(F.month(flight_date()).alias("m")).distinct()
    return months.join(first_hit, F.col("m").eqNullSafe(F.col("month")), "left").select(
        F.col("m").alias("month"),
        median.alias("median_price"),
        F.coalesce(b["total"], F.lit(0)).cast("bigint").alias("n_priced"),
        F.coalesce(b["n_bins"], F.lit(0)).cast("bigint").alias("n_distinct_fares"),
        F.coalesce(b["n_bins"] <= bins, F.lit(True)).alias("exact_histogram"),
    )


INTERPOLATED_HISTOGRAM_MEDIAN_SQL = """
WITH v AS (
  SELECT CAST(month(CAST(try_strptime(regexp_extract(flightDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'),
         '%Y-%m-%d') AS DATE)) AS INTEGER) AS month, CAST(totalFare AS DOUBLE) AS x
  FROM itineraries),
h AS (SELECT month, x, count(*) AS y FROM v WHERE x IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT *, sum(y) OVER (PARTITION BY month ORDER BY x) AS csum,
         sum(y) OVER (PARTITION BY month) AS total,
         count(*) OVER (PARTITION BY month) AS n_bins,
         lag(x) OVER (PARTITION BY month ORDER BY x) AS prev_x
  FROM h),
f AS (SELECT * FROM c WHERE csum / total >= 0.5 QUALIFY row_number() OVER (PARTITION BY month ORDER BY x) = 1),
m AS (SELECT DISTINCT month FROM v)
SELECT m.month,
       CASE WHEN f.prev_x IS NULL THEN f.x
            ELSE f.prev_x + (0.5 * f.total - (f.csum - f.y)) * (f.x - f.prev_x) / f.y END AS median_price,
       CAST(coalesce(f.total, 0) AS BIGINT) AS n_priced,
       CAST(coalesce(f.n_bins, 0) AS BIGINT) AS n_distinct_fares,
       coalesce(f.n_bins <= 10000, true) AS exact_histogram
FROM m LEFT JOIN f ON m.month IS NOT DISTINCT FROM f.month
"""


approx_distinct_legs_per_route_job = table_job(approx_distinct_legs_per_route)
approx_fare_quantiles_by_airline_job = table_job(approx_fare_quantiles_by_airline)
approx_route_heavy_hitters_job = table_job(approx_route_heavy_hitters)
stratified_sample_by_route_job = table_job(stratified_sample_by_route)
interpolated_histogram_median_job = table_job(interpolated_histogram_median)
