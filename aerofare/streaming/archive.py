"""A lasting archive of quotes by search day, which streams extend and merges keep fast to read.

    <root>/part=000000000007-new/search_day=2022-05-01      quotes that micro-batch 7 brought for the day
    <root>/part=000000000007-whole/search_day=2022-05-01    all quotes of the day up to micro-batch 7

Both kinds appear whole or not at all. For each day, readers take its last whole
part and what came after it, from one listing. A merge adds whole parts and
changes no other file, so reading can go on meanwhile. One merge may run at a time.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerofare.functions.dates import utc_day
from aerofare.sources.tables import hadoop_path
from aerofare.streaming.quotes import QUOTE_COLUMNS, QUOTE_SCHEMA, new_first_arrivals
from aerofare.streaming.sinks import publish_batch

# A merged day gets one file for every so many quotes.
QUOTES_PER_FILE = 500_000


class QuoteArchive:
    """The archive below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, str(root).rstrip("/")

    def _names(self, path: str, prefix: str) -> list[str]:
        fs, folder = hadoop_path(self.spark, path)
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(name for name in names if name.startswith(prefix))

    def _days(self) -> dict[str, list[str]]:
        """The parts that hold each day, without those that a later whole part replaces."""
        days = defaultdict(list)
        # By name, a micro-batch's new part comes before the whole one made after it.
        for part in self._names(self.root, "part="):
            for day in self._names(f"{self.root}/{part}", "search_day="):
                days[day] = [part] if part.endswith("-whole") else [*days[day], part]
        return days

    def _read(self, days: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.root}/{part}/{day}" for day, parts in days.items() for part in parts]
        schema = f"{QUOTE_SCHEMA}, search_day date, part string"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)

    def quotes(self) -> DataFrame:
        """Every archived quote once, with its search_day; a filter on the day reads only that day's files."""
        return self._read(self._days()).drop("part")

    def add(self, changed: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function storing the quotes that a micro-batch of ``first_arrival_state`` saw first."""
        rows = new_first_arrivals(changed).withColumn("search_day", utc_day("searched_at"))
        publish_batch(rows, self.root, f"part={batch_id:012d}-new", ["search_day"])

    def merge(self, quotes_per_file: int = QUOTES_PER_FILE) -> int:
        """Merge the files of each day that grew since it was last merged; the number of such days.

        A large day is spread over several tasks and files. The files that were
        merged stay, for readers that already listed them.
        """
        grown = {day: parts for day, parts in self._days().items() if parts[-1].endswith("-new")}
        if not grown:
            return 0
        rows = self._read(grown).drop("part")
        sizes = rows.groupBy(F.col("search_day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
        n_files = F.greatest(F.floor(F.col("n") / quotes_per_file), F.lit(1))
        spread = (rows.join(sizes, F.col("search_day").eqNullSafe(F.col("day")))
                  .repartition("search_day", F.pmod(F.xxhash64("quote_id"), n_files)))
        last = max(part for parts in grown.values() for part in parts).removesuffix("-new")
        publish_batch(spread.select(*QUOTE_COLUMNS, "search_day"), self.root, f"{last}-whole", ["search_day"])
        return len(grown)

    def summary(self) -> DataFrame:
        """Quotes, legs, priced quotes, last arrival and data files of each search day."""
        return self.quotes().withColumn("file", F.input_file_name()).groupBy("search_day").agg(
            F.count(F.lit(1)).alias("n_quotes"), F.countDistinct("leg_id").alias("n_legs"),
            F.count("total_fare").alias("n_priced"), F.max("received_at").alias("last_received_at"),
            F.countDistinct("file").alias("n_files"))
