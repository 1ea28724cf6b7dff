"""Streaming operators over fare quotes.

A quote may be redelivered: the copy repeats its id and values with a later
``received_at``. First arrivals are kept with a streaming aggregation per
quote id, run entirely in the JVM: ``min_by`` over arrival time picks the
earliest copy within a micro-batch, and the aggregation records the first and
last micro-batch that touched the key. In update mode each micro-batch emits
the keys it touched; those whose first and last micro-batch are the current one
are new and are written once. State never expires, so neither a quote that
arrives months late nor a redelivery months later is misjudged; it is kept on
disk (``DISK_STATE``).
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerofare.functions.segments import first_piece
from aerofare.streaming.sinks import KeyedLog, publish_batch

QUOTE_SCHEMA = (
    "quote_id bigint, leg_id string, searched_at timestamp, received_at timestamp, "
    "starting_airport string, destination_airport string, airline_codes string, "
    "cabin_codes string, channel string, total_fare float, seats_remaining int, "
    "is_basic_economy boolean"
)
QUOTE_COLUMNS = [c.strip().split(" ")[0] for c in QUOTE_SCHEMA.split(",")]

# State that grows with the number of quotes lies on disk, not in executor memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The quote stream landing as Parquet files anywhere below ``folder``."""
    return (
        spark.readStream.schema(QUOTE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def read_quote_table(spark: SparkSession, folder: str) -> DataFrame:
    """What a quote stream wrote below ``folder``, read as a table."""
    return spark.read.schema(QUOTE_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def first_arrival_state(stream: DataFrame) -> DataFrame:
    """Updating aggregate of each quote's earliest copy (update output mode)."""
    columns = list(stream.columns)
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy("quote_id")
        .agg(
            F.min_by(F.struct(*columns), F.col("received_at")).alias("first"),
            F.min("_batch_time").alias("_first_batch"),
            F.max("_batch_time").alias("_last_batch"),
        )
    )


def new_first_arrivals(changed: DataFrame) -> DataFrame:
    """From one micro-batch of ``first_arrival_state``, the quotes seen for the
    first time in that micro-batch, as their earliest copy."""
    return changed.where(F.col("_first_batch") == F.col("_last_batch")).select("first.*")


def first_arrivals_writer(path: str, transform=None):
    """``foreachBatch`` function writing each micro-batch's new first arrivals.

    Micro-batch n is published whole as ``path/batch=n`` (kept if Spark
    reruns the batch), so every quote is written exactly once and readers
    of ``path`` never see a half-written batch.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        rows = new_first_arrivals(changed)
        if transform is not None:
            rows = transform(rows)
        publish_batch(rows, path, f"batch={batch_id:012d}")

    return write


def late_copies(stream: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Quote copies arriving more than ``lateness_seconds`` after their search."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("searched_at")
    return stream.where(delay_us > F.lit(lateness_seconds * 1_000_000))


def with_delay(rows: DataFrame) -> DataFrame:
    """Late-quote side table columns, with whole seconds of delay."""
    return rows.select(
        "quote_id", "leg_id", "searched_at", "received_at",
        F.floor((F.unix_micros("received_at") - F.unix_micros("searched_at")) / F.lit(1_000_000))
        .cast("bigint").alias("delay_seconds"),
    )


def normalized_channel(col):
    """Channel name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def channel_fare_stats(quotes: DataFrame) -> DataFrame:
    """Running counts and fare statistics per normalized sales channel."""
    fare = F.col("total_fare").cast("double")
    return quotes.groupBy(normalized_channel(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count(fare).alias("n_priced"),
        F.avg(fare).alias("avg_fare"),
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
        F.avg(F.col("is_basic_economy").cast("double")).alias("basic_share"),
    )


def latest_fare_state(quotes: DataFrame) -> DataFrame:
    """Per leg: the priced quote with the latest search time (ties: largest id)
    and the number of distinct priced quotes, as an updating aggregate.

    Redeliveries are dropped first; any copy will do, since copies differ
    only in arrival time.
    """
    priced = quotes.where(F.col("total_fare").isNotNull()).dropDuplicates(["quote_id"])
    best = F.max(F.struct("searched_at", "quote_id", "total_fare", "seats_remaining"))
    return priced.groupBy("leg_id").agg(best.alias("b"), F.count(F.lit(1)).alias("n_quotes")).select(
        "leg_id",
        F.col("b.quote_id").alias("quote_id"),
        F.col("b.searched_at").alias("searched_at"),
        F.col("b.total_fare").alias("total_fare"),
        F.col("b.seats_remaining").alias("seats_remaining"),
        "n_quotes",
    )


def route_quote_counts_hourly(quotes: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Quotes and mean fare per route in tumbling hours of search time.

    Quotes searched up to ``delay`` before the latest search seen are counted,
    those exactly so long before included. A window is emitted once, when the
    watermark passes it.
    """
    # Rows at the watermark itself count as late, so it trails by one more millisecond, its smallest step.
    deduped = quotes.withWatermark("searched_at", f"{delay} 1 millisecond").dropDuplicatesWithinWatermark(["quote_id"])
    return (
        deduped.groupBy(F.window("searched_at", "1 hour"), "starting_airport", "destination_airport")
        .agg(F.count(F.lit(1)).alias("n_quotes"), F.avg(F.col("total_fare").cast("double")).alias("avg_fare"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "starting_airport", "destination_airport", "n_quotes", "avg_fare",
        )
    )


def hourly_counts(quotes: DataFrame) -> DataFrame:
    """Quotes per route in each UTC hour of search time; counts of separate sets of quotes add up."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("searched_at") / F.lit(3600)) * 3600)
    return quotes.groupBy(hour.alias("hour_start"), "starting_airport", "destination_airport").agg(F.count(F.lit(1)).alias("n"))


def heavy_routes(counts: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Routes with at least ``threshold`` of an hour's quotes, from any number of ``hourly_counts``.

    Airports bound the number of routes of an hour, so all are counted and the
    estimate is exact: no route is missed and none is reported wrongly.
    """
    routes = counts.groupBy("hour_start", "starting_airport", "destination_airport").agg(F.sum("n").alias("est_quotes"))
    hours = routes.withColumn("hour_quotes", F.sum("est_quotes").over(Window.partitionBy("hour_start")))
    return hours.where(F.col("est_quotes") >= F.lit(threshold) * F.col("hour_quotes")).select(
        "hour_start", "starting_airport", "destination_airport", "hour_quotes", "est_quotes")


def quote_enrichment(quotes: DataFrame, airlines: DataFrame) -> DataFrame:
    """Each quote with the reference name and low-cost flag of its first carrier.

    The airline list is fixed in size and broadcast to every task of the
    stream; quotes without a match are kept with NULLs.
    """
    ref = airlines.select(
        F.col("airline_code").alias("first_code"), "airline_name", "is_low_cost"
    )
    return (
        quotes.select("quote_id", "leg_id", first_piece(F.col("airline_codes")).alias("first_code"), "total_fare")
        .join(F.broadcast(ref), "first_code", "left")
        .select("quote_id", "leg_id", "first_code", "airline_name", "is_low_cost", "total_fare")
    )


LAST_FARE_SCHEMA = "leg_id string, received_at timestamp, quote_id bigint, fare double"


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a fare, in the columns of the last fares."""
    return quotes.where(F.col("total_fare").isNotNull()).select(
        "leg_id", "received_at", "quote_id", F.col("total_fare").cast("double").alias("fare"))


def fare_drops(fares: DataFrame, ratio: float = 0.8) -> DataFrame:
    """New quotes whose fare is at most ``ratio`` times that of the leg's quote before.

    A leg's quotes are ordered by arrival, then quote id.
    """
    order = Window.partitionBy("leg_id").orderBy("received_at", "quote_id")
    pairs = fares.select("*", F.lag("quote_id").over(order).alias("prev_quote_id"),
                         F.lag("fare").over(order).alias("prev_fare"))
    return pairs.where(F.col("new") & (F.col("fare") <= F.lit(ratio) * F.col("prev_fare"))).select(
        "leg_id", "quote_id", "prev_quote_id", "prev_fare", "fare",
        (100.0 * (F.col("prev_fare") - F.col("fare")) / F.col("prev_fare")).alias("drop_pct"))


def fare_drops_writer(path: str, last_fares: KeyedLog, ratio: float = 0.8):
    """``foreachBatch`` function publishing each micro-batch's fare drops below ``path``.

    ``last_fares`` holds every leg's last quote without expiry, so a leg that
    was quiet for months still has a fare to compare with.
    """
    def write(quotes: DataFrame, batch_id: int) -> None:
        priced = priced_quotes(quotes)
        # Legs without a new quote are left out before their last fares are looked up.
        known = last_fares.before(batch_id, priced.select("leg_id").distinct())
        fares = priced.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
        publish_batch(fare_drops(fares, ratio), path, f"batch={batch_id:012d}")
        newest = F.max(F.struct("received_at", "quote_id", "fare")).alias("newest")
        last_fares.write(fares.groupBy("leg_id").agg(newest).select("leg_id", "newest.*"), batch_id)

    return write
