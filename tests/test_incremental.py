"""Incremental ingest, keyed upsert and month partitions on small built rows."""

import os

from aerofare import schemas
from aerofare.plans import incremental
from tests.compare import assert_matches

HEADER = ",".join(schemas.BRONZE_NAMES)


def lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate([HEADER] + lines):
            rows.append((name, i + 1, line))
    return spark.createDataFrame(rows, "source_file string, line_number bigint, line string")


def test_each_file_reaches_bronze_once(spark, scratch):
    files = {"a.csv": ["l1", "l2", ""], "b.csv": ["l3"], "c.csv": ["l4", "l4"]}
    lines = lines_df(spark, files)
    bronze, ledger = os.path.join(scratch, "bronze"), os.path.join(scratch, "ledger")
    incremental.ingest_new_files(spark, lines.where("source_file = 'a.csv'"), bronze, ledger, 1)
    incremental.ingest_new_files(spark, lines, bronze, ledger, 2)
    again = incremental.ingest_new_files(spark, lines, bronze, ledger, 3)
    assert again.count() == 0
    got = {r.source_file: (r.ingested_in_run, r.bronze_rows) for r in spark.read.parquet(ledger).collect()}
    assert got == {"a.csv": (1, 2), "b.csv": (2, 1), "c.csv": (2, 2)}
    per_file = {r.source_file: r["count"] for r in spark.read.parquet(bronze).groupBy("source_file").count().collect()}
    assert per_file == {"a.csv": 2, "b.csv": 1, "c.csv": 2}


def _batch(spark, rows):
    df = spark.createDataFrame(rows, "legId string, searchDate string, totalFare float, "
                                     "fareBasisCode string, seatsRemaining int")
    return df


def test_upsert_replaces_keys_and_replay_changes_nothing(spark, scratch):
    root = os.path.join(scratch, "keyed")
    b1 = _batch(spark, [("L", "2022-05-01", 100.0, "B", 3), ("L", "2022-05-01", 90.0, "C", 4),
                        ("L", "2022-05-01", None, "A", 5), ("M", "2022-05-01", None, "Z", 1),
                        ("M", "2022-05-01", None, "Y", 2), ("N", "bad", 1.0, "A", 1)])
    b2 = _batch(spark, [("L", "2022-05-01", 120.0, "B", 9), ("L", "2022-05-02", 80.0, None, 7)])
    incremental.upsert_batch(spark, root, b1, 1)
    incremental.upsert_batch(spark, root, b2, 2)
    first = sorted(tuple(r) for r in incremental.read_keyed(spark, root).collect())
    incremental.upsert_batch(spark, root, b2, 2)
    second = sorted(tuple(r) for r in incremental.read_keyed(spark, root).collect())
    assert first == second
    as_text = [(r[0], str(r[1]), r[2], r[3], r[4]) for r in first]
    assert as_text == [
        ("L", "2022-05-01", 120.0, 9, 2),
        ("L", "2022-05-02", 80.0, 7, 2),
        ("M", "2022-05-01", None, 2, 1),
    ]


def test_partitioned_silver_job_matches_sql(spark, sf01):
    assert_matches(incremental.partitioned_silver_by_flight_month(spark, sf01),
                   incremental.PARTITIONED_SILVER_BY_FLIGHT_MONTH_SQL, sf01)
