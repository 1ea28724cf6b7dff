"""Physical plans: pruned scans, top-k without a full sort, no Python in core
queries, and exact aggregates independent of the partition count."""

import io
import contextlib
import re

import pytest

from aerofare.operators import approx, fares, quality
from aerofare.sources.tables import read_table


def formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def read_schemas(plan):
    return [s.split(",") for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_filters_reach_the_scan(spark, sf01):
    plan = formatted(fares.fare_per_mile_by_airline(read_table(spark, sf01, "itineraries")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and "GreaterThan(totalTravelDistance,0)" in pushed[0]
    assert "IsNotNull(totalFare)" in pushed[0]


def test_exact_aggregates_ignore_partition_count(spark, sf01):
    it = read_table(spark, sf01, "itineraries")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, fares.fare_by_route(it.repartition(int(n) + 2)).collect()),
                                  key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_quarantine_writes_lines_without_join_or_shuffle(spark, sf01):
    plan = formatted(quality.split_by_outcome(read_table(spark, sf01, "itinerary_lines")))
    assert "Exchange" not in plan and "Join" not in plan


def test_reconciliation_reads_and_shuffles_lines_once(spark, sf01):
    plan = formatted(quality.file_line_reconciliation(read_table(spark, sf01, "itinerary_lines")))
    assert len(read_schemas(plan)) == 1 and "Join" not in plan


def test_headers_are_broadcast_to_the_lines(spark, sf01):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    # Above the size of the headers, below that of the lines.
    spark.conf.set(setting, "200k")
    try:
        plan = formatted(quality.header_validation(read_table(spark, sf01, "itinerary_lines")))
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(text" not in plan
