"""Segment and reference-list operators match their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from aerofare.operators import reference


def test_duration_minutes_forms(spark):
    from aerofare.functions.segments import duration_minutes

    texts = ["PT5H30M", "PT7H", "PT45M", "P1DT2H", "PT", "5H", "PT1H2", None, "P99999999999D" + "T1H",
             "PT1D2H"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_minutes(F.col("t"))).collect()]
    assert got == [330, 420, 45, 1560, None, None, None, None, None, 1560]


def test_segment_count_is_null_for_null_field_without_ansi(spark):
    from aerofare.functions.segments import piece_count

    df = spark.createDataFrame([("A||B",), (None,), ("",)], "f string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert [r[0] for r in df.select(piece_count(F.col("f"))).collect()] == [2, None, 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
