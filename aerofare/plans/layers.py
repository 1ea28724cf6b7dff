"""The layered refresh: land raw exports, decode bronze, build silver, publish gold.

Stages run in order and a failing stage stops the run. Reruns are safe:
bronze is landed once, silver is created once (ORC), and the gold summaries
(Parquet) are replaced on every run. ``refresh=True`` rebuilds every layer
from the current source. Each layer is a folder under one root:

    <root>/bronze/itineraries          landed text, one folder per source file
    <root>/silver/itineraries          ORC
    <root>/gold/<summary>              Parquet
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from aerofare import schemas
from aerofare.operators import summaries
from aerofare.operators.refine import to_silver
from aerofare.plans.storage import conform, replace, write_once
from aerofare.sources.raw import (
    file_table,
    land_export_files,
    land_raw_exports,
    landed_row_count,
    landed_sql,
    read_landed,
)
from aerofare.sources.tables import is_complete

log = logging.getLogger(__name__)

BRONZE = "bronze_itineraries"
SILVER = "silver_itineraries"
GOLD_AIRLINE = "gold_avg_price_by_airline"
GOLD_ROUTES = "gold_frequent_routes"
GOLD_MONTH = "gold_price_distribution_by_month"
LAYER_TABLES = [BRONZE, SILVER, GOLD_AIRLINE, GOLD_ROUTES, GOLD_MONTH]

_LAYER_OF = {BRONZE: "bronze", SILVER: "silver"}
_SUBPATH = {
    BRONZE: "bronze/itineraries",
    SILVER: "silver/itineraries",
    GOLD_AIRLINE: "gold/avg_price_by_airline",
    GOLD_ROUTES: "gold/frequent_routes",
    GOLD_MONTH: "gold/price_distribution_by_month",
}
_FORMAT = {SILVER: "orc", GOLD_AIRLINE: "parquet", GOLD_ROUTES: "parquet", GOLD_MONTH: "parquet"}


class StageFailed(RuntimeError):
    """A stage of the layered refresh failed; later stages did not run."""


def layer_paths(root: str) -> dict:
    """Folder of each layer table under ``root``."""
    return {name: f"{str(root).rstrip('/')}/{sub}" for name, sub in _SUBPATH.items()}


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one layer table of a run rooted at ``root``."""
    path = layer_paths(root)[name]
    if name == BRONZE:
        return read_landed(spark, path)
    return spark.read.format(_FORMAT[name]).load(path)


def register_layers(spark: SparkSession, root: str, replace: bool = False) -> list:
    """Make the five layer tables of ``root`` queryable by name in this session.

    Existing names are kept unless ``replace`` is set. Returns the names.
    """
    for name in LAYER_TABLES:
        if replace or not spark.catalog.tableExists(name):
            read_layer(spark, root, name).createOrReplaceTempView(name)
    return list(LAYER_TABLES)


def publish_layers(spark: SparkSession, root: str, database: str = "default") -> list:
    """Publish the five layer tables of ``root`` in the session's catalog, under their names.

    Any session that uses the catalog can then query them; in a metastore they
    outlive the application. The names are views over the layers' files, listed
    anew by each query, so they always give the rows of the latest refresh.
    Publishing again, or another root, replaces the views. A table of such a
    name that isn't a view is an error. Returns the names.
    """
    paths = layer_paths(root)
    for name in LAYER_TABLES:
        query = landed_sql(paths[name]) if name == BRONZE else f"SELECT * FROM {file_table(_FORMAT[name], paths[name])}"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return [f"{database}.{name}" for name in LAYER_TABLES]


def gold_frames(silver: DataFrame, k: int = 100, accuracy: int = summaries.MEDIAN_ACCURACY):
    """The three gold summaries of a silver DataFrame, in their declared schemas."""
    return {
        GOLD_AIRLINE: conform(summaries.fare_by_airline(silver), schemas.GOLD_AIRLINE_COLUMNS),
        GOLD_ROUTES: conform(summaries.frequent_routes(silver, k), schemas.GOLD_ROUTES_COLUMNS),
        GOLD_MONTH: conform(summaries.fare_by_month(silver, accuracy), schemas.GOLD_MONTH_COLUMNS),
    }


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` and an observation of its row count (``n_rows``), taken while it is written."""
    rows = Observation(name)
    return df.observe(rows, F.count(F.lit(1)).alias("n_rows")), rows


def build_silver(bronze: DataFrame, path: str, refresh: bool = False) -> int | None:
    """Create the silver ORC layer from bronze once; its row count if written now, else None."""
    silver, rows = counted(to_silver(bronze), SILVER)
    return rows.get["n_rows"] if write_once(silver, path, "orc", refresh) else None


def publish_gold(spark: SparkSession, silver_path: str, root: str) -> dict:
    """Replace the three gold summaries with those of the stored silver layer; their row counts."""
    silver = spark.read.orc(silver_path)
    paths, counts = layer_paths(root), {}
    for name, frame in gold_frames(silver).items():
        frame, rows = counted(frame, name)
        replace(frame, paths[name])
        counts[name] = rows.get["n_rows"]
    return counts


def _stage(name, fn, *args, **kwargs):
    try:
        return fn(*args, **kwargs)
    except Exception as exc:
        log.error("stage %s failed: %s", name, exc)
        raise StageFailed(f"stage {name} failed: {exc}") from exc


def run_layered_refresh(
    spark: SparkSession, source: str, root: str, refresh: bool = False,
    source_format: str = "lines",
) -> DataFrame:
    """Run all stages for the raw exports at ``source`` into ``root``.

    ``source_format`` is ``"lines"`` for a Parquet table of export lines
    (source_file, line_number, line) or ``"files"`` for the raw delimited
    export files themselves. Returns one row per layer table: layer,
    table_name, location, rebuilt (written by this run) and n_rows.
    """
    land = {"lines": land_raw_exports, "files": land_export_files}[source_format]
    paths = layer_paths(root)
    rebuilt = {BRONZE: refresh or not is_complete(spark, paths[BRONZE])}
    _stage("land", land, spark, source, paths[BRONZE], force=refresh)
    bronze = read_landed(spark, paths[BRONZE])
    counts = {BRONZE: landed_row_count(spark, paths[BRONZE])}
    # Silver made from an earlier bronze layer must not outlive it.
    counts[SILVER] = _stage("silver", build_silver, bronze, paths[SILVER], rebuilt[BRONZE])
    rebuilt[SILVER] = counts[SILVER] is not None
    counts |= _stage("gold", publish_gold, spark, paths[SILVER], root)
    for name in (GOLD_AIRLINE, GOLD_ROUTES, GOLD_MONTH):
        rebuilt[name] = True
    return layer_report(spark, root, rebuilt, counts)


def log_samples(name: str, df: DataFrame, n_rows: int, sample: int = 10) -> None:
    """Log a table's row count and ``sample`` of its rows, for a visual check after a load."""
    log.info("%s: %d rows", name, n_rows)
    for row in df.limit(sample).collect():
        log.info("%s sample: %s", name, row)


def layer_report(spark: SparkSession, root: str, rebuilt: dict, counts: dict) -> DataFrame:
    """Location, rebuilt flag and row count of each layer table, which are logged with sample rows.

    ``counts`` has the row counts observed when the layers were written; a layer
    without one, kept from an earlier run, is counted here.
    """
    paths, rows = layer_paths(root), []
    for name in LAYER_TABLES:
        table = read_layer(spark, root, name)
        n_rows = table.count() if counts.get(name) is None else int(counts[name])
        log_samples(name, table, n_rows)
        rows.append((_LAYER_OF.get(name, "gold"), name, paths[name], bool(rebuilt.get(name, False)), n_rows))
    return spark.createDataFrame(rows, "layer string, table_name string, location string, rebuilt boolean, n_rows bigint")


def layer_audit(tables: dict, sample: int = 10) -> DataFrame:
    """Post-load audit of named tables: column count, row count, emptiness.

    ``tables`` maps a table name to its DataFrame. ``sample`` rows of each are
    logged for a visual check; an empty table is reported, not an error.
    """
    rows = []
    for name, df in tables.items():
        n_rows = df.count()
        log_samples(name, df, n_rows, sample)
        rows.append((name, len(df.columns), n_rows, n_rows == 0))
    return next(iter(tables.values())).sparkSession.createDataFrame(
        rows, "table_name string, n_columns int, n_rows bigint, is_empty boolean")


class InvariantViolated(RuntimeError):
    """A cross-layer law does not hold for the built layers."""


def layer_invariants(bronze: DataFrame, silver: DataFrame, gold: dict) -> DataFrame:
    """Cross-layer laws of one run, one row per check.

    silver_rows, airline_counts and month_counts compare row counts carried
    from bronze to silver to gold; route_limit checks the top-route table has
    min(100, distinct routes) rows; month_order checks min <= median <= max.
    All counts are computed in one aggregation per table.
    """
    one = F.lit(1)

    def metrics(df, **aggs):
        row = df.agg(*[expr.cast("bigint").alias(name) for name, expr in aggs.items()])
        return row.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(n) for n in aggs]), F.array(*[F.col(n) for n in aggs])
        )).alias("metric", "value"))

    bad_order = F.sum(F.when(
        (F.col("min_price") > F.col("median_price"))
        | (F.col("median_price") > F.col("max_price")), 1).otherwise(0))
    long = (
        metrics(bronze, bronze_rows=F.count(one))
        .unionByName(metrics(silver, silver_rows=F.count(one), n_routes=F.count_distinct(
            F.struct(F.col("startingAirport"), F.col("destinationAirport")))))
        .unionByName(metrics(gold[GOLD_AIRLINE], airline_rows=F.sum("flight_count")))
        .unionByName(metrics(gold[GOLD_MONTH], month_rows=F.sum("flight_count"),
                             bad_order=bad_order))
        .unionByName(metrics(gold[GOLD_ROUTES], route_rows=F.count(one)))
    )
    names = ["bronze_rows", "silver_rows", "n_routes", "airline_rows", "month_rows",
             "bad_order", "route_rows"]
    c = long.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])

    def count_check(name, left, right):
        return F.struct(
            F.lit(name).alias("check_name"),
            (F.coalesce(F.col(left), F.lit(0)) == F.coalesce(F.col(right), F.lit(0))).alias("passed"),
            F.concat_ws(
                " vs ",
                F.coalesce(F.col(left), F.lit(0)).cast("string"),
                F.coalesce(F.col(right), F.lit(0)).cast("string"),
            ).alias("detail"),
        )

    route_ok = F.col("route_rows") == F.least(F.lit(100).cast("bigint"), F.col("n_routes"))
    checks = F.array(
        count_check("silver_rows", "silver_rows", "bronze_rows"),
        count_check("airline_counts", "airline_rows", "silver_rows"),
        count_check("month_counts", "month_rows", "silver_rows"),
        F.struct(
            F.lit("route_limit").alias("check_name"),
            route_ok.alias("passed"),
            F.concat_ws(
                " vs ",
                F.col("route_rows").cast("string"),
                F.least(F.lit(100).cast("bigint"), F.col("n_routes")).cast("string"),
            ).alias("detail"),
        ),
        F.struct(
            F.lit("month_order").alias("check_name"),
            (F.coalesce(F.col("bad_order"), F.lit(0)) == 0).alias("passed"),
            F.lit("").alias("detail"),
        ),
    )
    return c.select(F.inline(checks))


def enforce(checks: DataFrame) -> DataFrame:
    """Raise InvariantViolated if any check failed; return the checks otherwise."""
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise InvariantViolated("failed checks: " + ", ".join(failed))
    return checks
