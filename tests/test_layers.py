"""Layered refresh on small export files built by the tests.

Covers the golden summaries, lenient decoding, reruns, forced refresh, a
missing source, a header-only source and an interrupted silver write.
"""

import os

import pytest
from pyspark.sql import functions as F

from aerofare import schemas
from aerofare.operators import summaries
from aerofare.plans import layers
from aerofare.sources import raw
from aerofare.sources.tables import hadoop_path

HEADER = ",".join(schemas.BRONZE_NAMES)
# Positions (0-based) of the fields the golden case fills in.
POS = {n: i for i, n in enumerate(schemas.BRONZE_NAMES)}

# Golden itineraries, made up for this test: flight date, origin, destination,
# airline code, airline name, total fare.
GOLDEN = [
    ("2022-04-17", "LGA", "LAX", "DL", "Carrier DL", "100.00"),
    ("2022-04-18", "LGA", "LAX", "DL", "Carrier DL", "200.00"),
    ("2023-04-02", "LGA", "LAX", "AS", "Carrier AS", "300.00"),
    ("2022-04-30", "LAX", "LGA", "AS", "Carrier AS", "400.00"),
    ("2022-05-01", "LAX", "LGA", "DL||AS", "Carrier DL||Carrier AS", "217.67"),
    ("2022-05-02", "LAX", "EWR", "DL", "Carrier DL", ""),
    ("unknown", "LAX", "EWR", "AS", "Carrier AS", "50.00"),
    ("2022-06-01", "BOS", "ORD", "NK", "Carrier NK", ""),
]
F217 = 217.6699981689453


def golden_line(flight, origin, dest, code, name, fare_text):
    fields = [""] * len(schemas.BRONZE_NAMES)
    fields[POS["legId"]] = "leg"
    fields[POS["flightDate"]] = flight
    fields[POS["startingAirport"]] = origin
    fields[POS["destinationAirport"]] = dest
    fields[POS["segmentsAirlineCode"]] = code
    fields[POS["segmentsAirlineName"]] = name
    fields[POS["totalFare"]] = fare_text
    return ",".join(fields)


def write_lines(spark, folder, files):
    """Write an export-lines table: {file name: [line, ...]} with the header first."""
    rows = []
    for name, lines in files.items():
        for i, line in enumerate([HEADER] + lines):
            rows.append((name, i + 1, line))
    path = os.path.join(folder, "itinerary_lines.parquet")
    spark.createDataFrame(rows, "source_file string, line_number bigint, line string") \
        .write.mode("overwrite").parquet(path)
    return path


@pytest.fixture()
def golden_source(spark, scratch):
    lines = [golden_line(*g) for g in GOLDEN]
    return write_lines(spark, os.path.join(scratch, "in1"), {"a.csv": lines[:5], "b.csv": lines[5:]})


def test_missing_source_fails_before_writing(spark, scratch):
    root = os.path.join(scratch, "root")
    with pytest.raises(layers.StageFailed):
        layers.run_layered_refresh(spark, os.path.join(scratch, "absent.parquet"), root)
    assert not os.path.exists(root)


def test_silver_follows_a_rebuilt_bronze(spark, golden_source, scratch):
    root = os.path.join(scratch, "root")
    paths = layers.layer_paths(root)
    few = spark.read.parquet(golden_source).where("line_number <= 3")
    few.write.parquet(os.path.join(scratch, "few.parquet"))
    layers.run_layered_refresh(spark, os.path.join(scratch, "few.parquet"), root).collect()
    fs, marker = hadoop_path(spark, paths[layers.BRONZE] + "/_SUCCESS")
    fs.delete(marker, False)
    report = {r.table_name: r for r in layers.run_layered_refresh(spark, golden_source, root).collect()}
    assert report["silver_itineraries"].rebuilt
    assert report["silver_itineraries"].n_rows == report["bronze_itineraries"].n_rows == 8


def test_landing_keeps_lines_and_drops_headers(spark, scratch):
    # Made-up lines: CRLF endings, a blank line, a duplicate and a repeated header.
    lines = ["x,1\r", "", "x,1", HEADER, "y,2"]
    src = write_lines(spark, os.path.join(scratch, "in"), {"f1.csv": lines, "f2.csv": ["z"], "f3.csv": []})
    target = os.path.join(scratch, "bronze")
    first = {r.source_file: (r.data_lines, r.copied)
             for r in raw.land_raw_exports(spark, src, target).collect()}
    assert first == {"f1.csv": (5, True), "f2.csv": (1, True), "f3.csv": (0, True)}
    landed = sorted(r.value for r in raw.read_landed_text(spark, target).collect())
    assert landed == sorted(["x,1", "", "x,1", HEADER, "y,2", "z"])
    again = {r.source_file: r.copied for r in raw.land_raw_exports(spark, src, target).collect()}
    assert again == {"f1.csv": False, "f2.csv": False, "f3.csv": False}
    assert raw.read_landed(spark, target).count() == 5


DECODE_CASES = [
    ("elapsedDays", "12.7", 12), ("elapsedDays", ".5", 0), ("elapsedDays", "+3", 3),
    ("elapsedDays", "", None), ("elapsedDays", "1e2", None), ("elapsedDays", "2147483648", None),
    ("elapsedDays", " 5 ", None), ("elapsedDays", "abc", None), ("elapsedDays", "\\N", None),
    ("segmentsDepartureTimeEpochSeconds", "12.", 12),
    ("segmentsDepartureTimeEpochSeconds", "1.x", None),
    ("segmentsDepartureTimeEpochSeconds", "1||2", None),
    ("isNonStop", "True", True), ("isNonStop", "FALSE", False), ("isNonStop", "1", None),
    ("isNonStop", "t", None), ("isNonStop", "yes", None), ("isNonStop", " true", None),
    ("totalFare", "217.67", F217), ("totalFare", "1e2", 100.0), ("totalFare", "abc", None),
    ("totalFare", "", None), ("legId", "", ""), ("legId", "\\N", None), ("legId", '"x"', '"x"'),
]


@pytest.mark.parametrize("column,text,expected", DECODE_CASES)
def test_decode_field(spark, column, text, expected):
    fields = [""] * len(schemas.BRONZE_NAMES)
    fields[POS[column]] = text
    df = spark.createDataFrame([(2, ",".join(fields))], "line_number bigint, line string")
    got = raw.decode_export_lines(df).select(column).first()[0]
    assert got == expected


def test_decode_shapes(spark):
    # Made-up rows: a quoted comma shifts fields, short rows pad, long rows truncate.
    rows = [(2, '"p,q",x'), (3, "only"), (4, ",".join(["a"] * 30)), (5, "\r"), (1, "header")]
    out = raw.decode_export_lines(spark.createDataFrame(rows, "line_number bigint, line string"))
    got = {r.legId: r for r in out.collect()}
    assert set(got) == {'"p', "only", "a"}
    assert got['"p'].searchDate == 'q"' and got['"p'].flightDate == "x"
    assert got["only"].flightDate is None
    assert got["a"].segmentsCabinCode == "a"


def test_silver_dates_and_epochs(spark):
    from aerofare.functions.dates import epoch_to_utc_text, parse_date

    df = spark.createDataFrame(
        [("2022-04-17 10:00:00",), ("2022-4-7",), ("",), ("junk",), ("2022",), ("2022-02-30",), (None,)],
        "t string",
    )
    got = [str(r[0]) for r in df.select(parse_date(F.col("t"))).collect()]
    assert got == ["2022-04-17", "2022-04-07", "None", "None", "None", "None", "None"]
    e = spark.createDataFrame([(1650214620,), (None,), (-1,), (9_000_000_000_000_000_000,)], "e bigint")
    assert [r[0] for r in e.select(epoch_to_utc_text(F.col("e"))).collect()] == [
        "2022-04-17 16:57:00", None, "1969-12-31 23:59:59", None]


def test_register_keeps_an_existing_name(spark, golden_source, scratch):
    target = os.path.join(scratch, "bronze")
    raw.land_raw_exports(spark, golden_source, target).collect()
    name = "bronze_itineraries_case"
    spark.catalog.dropTempView(name)
    first = raw.register_bronze_table(spark, target, name)
    assert [r.column_name for r in first.collect()] == schemas.BRONZE_NAMES
    assert spark.table(name).count() == 8
    other = os.path.join(scratch, "other")
    raw.land_raw_exports(spark, write_lines(spark, os.path.join(scratch, "in2"),
                                            {"x.csv": [golden_line(*GOLDEN[0])]}), other).collect()
    raw.register_bronze_table(spark, other, name)
    assert spark.table(name).count() == 8
    spark.catalog.dropTempView(name)


def test_refresh_from_raw_files_matches_lines_table(spark, golden_source, scratch):
    # The golden lines written as raw export files, with CRLF endings and a blank line.
    files = os.path.join(scratch, "raw")
    os.makedirs(files)
    lines = [golden_line(*g) for g in GOLDEN]
    for name, part in (("a.csv", lines[:5]), ("b.csv", [""] + lines[5:])):
        with open(os.path.join(files, name), "w", newline="") as fh:
            fh.write("\r\n".join([HEADER] + part) + "\r\n")
    from_files = {r.table_name: r.n_rows for r in layers.run_layered_refresh(
        spark, files, os.path.join(scratch, "r1"), source_format="files").collect()}
    from_lines = {r.table_name: r.n_rows for r in layers.run_layered_refresh(
        spark, golden_source, os.path.join(scratch, "r2")).collect()}
    assert from_files == from_lines
    a = sorted(map(tuple, layers.read_layer(spark, os.path.join(scratch, "r1"), layers.GOLD_AIRLINE).collect()), key=str)
    b = sorted(map(tuple, layers.read_layer(spark, os.path.join(scratch, "r2"), layers.GOLD_AIRLINE).collect()), key=str)
    assert a == b
    landed = {r.source_file: (r.data_lines, r.copied)
              for r in raw.land_export_files(spark, files, os.path.join(scratch, "r1", "bronze", "itineraries")).collect()}
    assert landed == {"a.csv": (5, False), "b.csv": (3, False)}


def test_layers_are_queryable_by_name(spark, golden_source, scratch):
    root = os.path.join(scratch, "root")
    layers.run_layered_refresh(spark, golden_source, root).collect()
    layers.register_layers(spark, root, replace=True)
    try:
        top = spark.sql("SELECT starting_airport, destination_airport, frequency FROM gold_frequent_routes "
                        "ORDER BY frequency DESC, starting_airport, destination_airport LIMIT 1").first()
        assert tuple(top) == ("LGA", "LAX", 3)
        assert spark.sql("SELECT count(*) FROM silver_itineraries").first()[0] == 8
    finally:
        for name in layers.LAYER_TABLES:
            spark.catalog.dropTempView(name)


def test_published_names_follow_the_latest_refresh(spark, golden_source, scratch):
    root = os.path.join(scratch, "it's `root`")
    layers.run_layered_refresh(spark, golden_source, root)
    names = layers.publish_layers(spark, root)
    other = spark.newSession()
    try:
        assert [other.table(n).count() for n in names] == [8, 8, 4, 4, 4]
        assert other.table(names[0]).schema == layers.read_layer(spark, root, layers.BRONZE).schema
        assert sorted(map(str, other.table(names[0]).collect())) == sorted(
            map(str, layers.read_layer(spark, root, layers.BRONZE).collect()))
        changed = write_lines(spark, os.path.join(scratch, "in1"), {"a.csv": [golden_line(*GOLDEN[0])]})
        layers.run_layered_refresh(spark, changed, root, refresh=True)
        assert [other.table(n).count() for n in names] == [1] * 5
        assert layers.publish_layers(spark, root) == names
        assert [spark.newSession().table(n).count() for n in names] == [1] * 5
    finally:
        for name in names:
            spark.sql(f"DROP VIEW {name}")


def test_refresh_logs_samples_and_counts(spark, golden_source, scratch, caplog):
    with caplog.at_level("INFO", "aerofare.plans.layers"):
        layers.run_layered_refresh(spark, golden_source, os.path.join(scratch, "root"))
    said = [r.getMessage() for r in caplog.records]
    for name, n_rows in zip(layers.LAYER_TABLES, (8, 8, 4, 4, 4)):
        assert f"{name}: {n_rows} rows" in said
        assert sum(m.startswith(f"{name} sample:") for m in said) == n_rows


def test_carriage_return_inside_a_line_stays(spark, scratch):
    # Made-up lines with carriage returns inside and, twice, at the end.
    lines = ["a\rb,2022-04-16", "c,d\r\r", "e\r"]
    src = write_lines(spark, os.path.join(scratch, "in"), {"f.csv": lines})
    expected = sorted(map(str, raw.decode_export_lines(spark.read.parquet(src)).collect()))
    assert len(expected) == 3
    raw.land_raw_exports(spark, src, os.path.join(scratch, "b1"))
    assert sorted(map(str, raw.read_landed(spark, os.path.join(scratch, "b1")).collect())) == expected
    files = os.path.join(scratch, "raw")
    os.makedirs(files)
    with open(os.path.join(files, "f.csv"), "w", newline="") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    raw.land_export_files(spark, files, os.path.join(scratch, "b2"))
    assert sorted(map(str, raw.read_landed(spark, os.path.join(scratch, "b2")).collect())) == expected
