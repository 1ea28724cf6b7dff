"""Reading raw export files: one header per file, even when a file is split."""

import os

from aerofare.sources import raw


def test_split_files_drop_one_header_each(spark, scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    # Made-up export files; a repeated header inside a file stays a data line.
    for name, n in (("big.csv", 6000), ("small.csv", 3)):
        body = [f"leg{i:05d},2022-05-01,{name}" for i in range(n)]
        if name == "big.csv":
            body.insert(2500, "legId,searchDate,flightDate")
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(["legId,searchDate,flightDate"] + body) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        df = raw.read_export_files(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        counts = {r.source_file: r["count"] for r in df.groupBy("source_file").count().collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts == {"big.csv": 6001, "small.csv": 3}
