"""Incremental loads: file-by-file ingest, keyed upserts and month partitions.

* ``ingest_new_files`` appends only export files not ingested before. Bronze
  is partitioned by source file and written with dynamic partition
  overwrite, so a file interrupted mid-way is simply rewritten on the next
  run; a ledger table records each ingested file durably.
* ``upsert_batch`` merges a batch into a table keyed by (leg, search date),
  partitioned by search date; only the dates a batch touches are rewritten.
* ``write_silver_by_flight_month`` writes silver partitioned by flight
  month; rewriting some months replaces only their partitions.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerofare.functions.dates import parse_date
from aerofare.operators.common import fare, one
from aerofare.operators.refine import to_silver
from aerofare.sources.raw import decode_export_lines, is_data_line
from aerofare.sources.tables import is_complete, path_exists, read_table, work_folder

LEDGER_SCHEMA = "source_file string, ingested_in_run int, bronze_rows bigint"


def ingested_files(spark: SparkSession, ledger: str) -> DataFrame:
    """Files recorded in the ingest ledger (empty if there is none yet)."""
    if is_complete(spark, ledger):
        return spark.read.parquet(ledger)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def ingest_new_files(
    spark: SparkSession, lines: DataFrame, bronze: str, ledger: str, run_no: int
) -> DataFrame:
    """Ingest the export files in ``lines`` that the ledger has not seen.

    Returns the ledger rows added by this run (empty when nothing was new).
    """
    seen = ingested_files(spark, ledger).select("source_file")
    new_lines = lines.join(seen, "source_file", "left_anti")
    (
        decode_export_lines(new_lines, keep=("source_file",))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(bronze)
    )
    added = new_lines.groupBy("source_file").agg(
        F.count(F.when(is_data_line(), one())).alias("bronze_rows")
    ).select("source_file", F.lit(run_no).alias("ingested_in_run"), "bronze_rows")
    added.write.mode("append").parquet(ledger)
    return added


def dedupe_batch(batch: DataFrame, batch_no: int) -> DataFrame:
    """One row per (legId, search_date) of a batch.

    The row with the lowest non-NULL fare wins (NULL fares last), then the
    smallest fare basis code (NULL last); combined partially per task.
    """
    d = parse_date(F.col("searchDate"))
    fbc = F.col("fareBasisCode")
    order = F.struct(
        fare().isNull().alias("no_fare"), fare().alias("fare"),
        fbc.isNull().alias("no_fbc"), fbc.alias("fbc"),
        F.col("seatsRemaining").alias("seats"),
    )
    return (
        batch.where(d.isNotNull())
        .groupBy("legId", d.alias("search_date"))
        .agg(F.min(order).alias("best"))
        .select(
            "legId", "search_date",
            F.col("best.fare").alias("total_fare"),
            F.col("best.seats").alias("seats_remaining"),
            F.lit(batch_no).alias("batch_no"),
        )
    )


KEY = ["legId", "search_date"]
KEYED_SCHEMA = "legId string, total_fare double, seats_remaining int, batch_no int, search_date date"


def read_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The current contents of a keyed table."""
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no keyed table at {root}")
    return (
        spark.read.schema(KEYED_SCHEMA).option("basePath", root).parquet(root)
        .select("legId", "search_date", "total_fare", "seats_remaining", "batch_no")
    )


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame, batch_no: int) -> None:
    """Merge a batch of itinerary rows into the keyed table at ``root``.

    The table is partitioned by search date. A key present in the batch takes
    the batch's row; other keys keep theirs. Only the search dates the batch
    touches are rewritten: their merged rows are staged in a fresh folder, then
    moved into the table with dynamic partition overwrite (a job may not
    overwrite the partitions it reads). Replaying a batch yields the same
    contents, so a merge interrupted between the two steps can simply be rerun.
    """
    rows = dedupe_batch(batch, batch_no)
    if path_exists(spark, root):
        touched = rows.select("search_date").distinct()
        current = read_keyed(spark, root).join(touched, "search_date", "left_semi")
        rows = current.join(rows.select(*KEY), KEY, "left_anti").unionByName(rows)
    staging = f"{work_folder(spark, 'upsert-staging')}/rows"
    (
        rows.repartitionByRange("search_date", "legId")
        .write.mode("overwrite").partitionBy("search_date").parquet(staging)
    )
    (
        spark.read.schema(KEYED_SCHEMA).option("basePath", staging).parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("search_date")
        .parquet(root)
    )


def flight_month(silver: DataFrame) -> DataFrame:
    """Silver rows with their ``flight_month`` partition value (yyyy-MM or NULL)."""
    return silver.withColumn("flight_month", F.date_format("flight_date", "yyyy-MM"))


def write_silver_by_flight_month(silver: DataFrame, path: str, months=None) -> None:
    """Write silver partitioned by flight month.

    With ``months`` only those months are written, and only their partitions
    are replaced (dynamic partition overwrite); others stay untouched.
    """
    rows = flight_month(silver)
    if months is not None:
        rows = rows.where(F.col("flight_month").isin(list(months)))
    # Range partitioning on (month, leg) gives each task a contiguous slice of
    # one or two months, so each month is written as a few large files, and a
    # month holding most rows is still spread over many tasks.
    (
        rows.repartitionByRange("flight_month", "legId")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("flight_month")
        .orc(path)
    )


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per flight-month partition of a partitioned silver folder."""
    return (
        spark.read.option("basePath", path).orc(path)
        .groupBy(F.col("flight_month").cast("string").alias("flight_month"))
        .agg(F.count(one()).alias("n_rows"))
    )


def partitioned_silver_by_flight_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver by flight month, rewrite the earliest month in place, and
    report the rows of every partition.
    """
    silver = to_silver(read_table(spark, folder, "itineraries"))
    path = f"{work_folder(spark, 'by-month')}/silver"
    write_silver_by_flight_month(silver, path)
    first = (
        flight_month(silver).where(F.col("flight_month").isNotNull())
        .agg(F.min("flight_month").alias("m"))
    )
    months = [r.m for r in first.collect() if r.m is not None]
    if months:
        write_silver_by_flight_month(silver, path, months)
    return partition_counts(spark, path)


PARTITIONED_SILVER_BY_FLIGHT_MONTH_SQL = """
SELECT strftime(CAST(try_strptime(regexp_extract(flightDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'),
                '%Y-%m-%d') AS DATE), '%Y-%m') AS flight_month, count(*) AS n_rows
FROM itineraries GROUP BY 1
"""

