"""Raw-line and bronze quality checks match their DuckDB statements."""

import pytest

from aerofare.operators import quality


def test_duplicates_with_signed_zero_and_nulls(spark):
    from aerofare.operators.quality import exact_duplicate_rows

    # Made-up rows: -0.0 equals 0.0, NULL equals NULL, swapped NULLs differ.
    rows = [("L", "d", "F", 0.0, None), ("L", "d", "F", -0.0, None), ("L", "d", "F", None, 1.0),
            ("L", "d", "F", 1.0, None), ("M", None, None, 2.0, 2.0), ("M", None, None, 2.0, 2.0),
            ("M", None, None, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "legId string, searchDate string, fareBasisCode string, a float, b float")
    got = sorted(tuple(r) for r in exact_duplicate_rows(df).collect())
    assert got == [("L", "d", "F", 2), ("M", None, None, 3)]
