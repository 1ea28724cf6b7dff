"""Layers that grow by the files each run delivers, instead of being rebuilt.

A run takes in the export files that no earlier run took in. What it writes lies
in folders of its own number, and the last of these is the list of its files:

    <root>/bronze/run=7, <root>/silver/run=7    rows of the new files
    <root>/state/<name>/run=7                   totals of all files so far
    <root>/gold/<name>/run=7                    the summaries, made from the totals
    <root>/taken/run=7                          the new files and their contents; the run counts from here on

Readers see only runs whose list is there. An interrupted run leaves none, so the
next one takes the same number and replaces what was left; no row is lost or
doubled. The totals are small and can be merged, so a run reads only its own
files and the totals of the run before, however long the history is. One run at a
time may write below a root.

Layers may also follow corrections. A file that is delivered again with another
content is then taken in anew, and readers leave out the rows that earlier runs
took from it. Its old part can't be taken out of the totals, so such a run counts
all silver rows again.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerofare import schemas
from aerofare.operators import summaries
from aerofare.operators.common import fare
from aerofare.operators.refine import to_silver
from aerofare.plans.layers import BRONZE, GOLD_AIRLINE, GOLD_MONTH, GOLD_ROUTES, SILVER
from aerofare.plans.storage import conform, replace
from aerofare.sources.raw import decode_export_lines
from aerofare.sources.tables import hadoop_path
from aerofare.streaming.sinks import publish_batch

_FORMATS = {BRONZE: "parquet", SILVER: "orc"}
_KEYS = {
    GOLD_AIRLINE: ["airline_code", "airline_name"],
    GOLD_ROUTES: ["starting_airport", "destination_airport"],
    GOLD_MONTH: ["month", "fare"],
}


def fare_totals(silver: DataFrame) -> dict:
    """Totals of silver rows from which the gold summaries follow, and which add up over sets of rows.

    The fares of a month are counted one by one: their number is bounded by the
    prices that exist, and their exact median can't be had from less.
    """
    rows = F.count(F.lit(1)).alias("n_rows")
    by_airline = silver.groupBy(F.col("segmentsAirlineCode").alias("airline_code"), F.col("segmentsAirlineName").alias("airline_name"))
    return {
        GOLD_AIRLINE: by_airline.agg(F.sum(fare()).alias("fares"), F.count(fare()).alias("n_priced"), rows),
        GOLD_ROUTES: summaries.route_counts(silver).withColumnRenamed("frequency", "n_rows"),
        GOLD_MONTH: silver.groupBy(F.month("flight_date").alias("month"), fare().alias("fare")).agg(rows),
    }


def add_totals(name: str, before: DataFrame, new: DataFrame) -> DataFrame:
    """The totals of two sets of rows together."""
    sums = [F.sum(c).alias(c) for c in new.columns if c not in _KEYS[name]]
    return before.unionByName(new).groupBy(*_KEYS[name]).agg(*sums)


def _month_summary(totals: DataFrame) -> DataFrame:
    by_fare = Window.partitionBy("month").orderBy("fare")
    priced = totals.where("fare IS NOT NULL").withColumn("upto", F.sum("n_rows").over(by_fare))
    fares = priced.groupBy("month").agg(
        F.min("fare").alias("min_price"), F.max("fare").alias("max_price"),
        (F.sum(F.col("fare") * F.col("n_rows")) / F.sum("n_rows")).alias("avg_price"),
        F.sum("n_rows").alias("n_priced"))
    middle = (priced.join(fares.select(F.col("month").alias("m"), "n_priced"), F.col("month").eqNullSafe(F.col("m")))
              .where(2 * F.col("upto") >= F.col("n_priced")).groupBy("m").agg(F.min("fare").alias("median_price")))
    every = totals.groupBy("month").agg(F.sum("n_rows").alias("flight_count"))
    return (every.join(fares.withColumnRenamed("month", "f"), F.col("month").eqNullSafe(F.col("f")), "left")
            .join(middle, F.col("month").eqNullSafe(F.col("m")), "left")
            .select("month", "min_price", "max_price", "avg_price", "median_price", "flight_count"))


def gold_from_totals(totals: dict, k: int = 100) -> dict:
    """The three gold summaries. The median is the exact lower one, within the error of the published one."""
    airlines = totals[GOLD_AIRLINE].select(
        *_KEYS[GOLD_AIRLINE], F.when(F.col("n_priced") > 0, F.col("fares") / F.col("n_priced")).alias("avg_price"), "n_rows")
    routes = totals[GOLD_ROUTES].withColumnRenamed("n_rows", "frequency")
    return {
        GOLD_AIRLINE: conform(airlines, schemas.GOLD_AIRLINE_COLUMNS),
        GOLD_ROUTES: conform(summaries.top_routes(routes, k), schemas.GOLD_ROUTES_COLUMNS),
        GOLD_MONTH: conform(_month_summary(totals[GOLD_MONTH]), schemas.GOLD_MONTH_COLUMNS),
    }


def file_contents(lines: DataFrame) -> DataFrame:
    """A checksum of each file's numbered lines, in any order: source_file and content."""
    def total(*line):
        return F.sum(F.xxhash64(*line).cast("decimal(20,0)")).cast("string")

    return lines.groupBy("source_file").agg(F.concat_ws(
        " ", F.count(F.lit(1)).cast("string"), total("line_number", "line"), total("line", "line_number")).alias("content"))


class GrowingLayers:
    """The layers below ``root``, which ``refresh`` extends; with ``corrections`` it also replaces changed files."""

    def __init__(self, spark: SparkSession, root: str, corrections: bool = False):
        self.spark, self.root, self.corrections = spark, str(root).rstrip("/"), corrections

    def _path(self, part: str, run: int) -> str:
        return f"{self.root}/{part}/run={run:06d}"

    def last_run(self) -> int:
        """The number of the last finished run; 0 if there is none."""
        fs, taken = hadoop_path(self.spark, f"{self.root}/taken")
        names = [s.getPath().getName() for s in fs.listStatus(taken)] if fs.exists(taken) else []
        return max((int(n.removeprefix("run=")) for n in names if n.startswith("run=")), default=0)

    def _load(self, part: str, run: int, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
        """What the runs up to ``run`` wrote of a part, with the run of each row."""
        reader = self.spark.read.format(fmt).option("basePath", f"{self.root}/{part}")
        reader = reader.schema(schema) if schema else reader
        return reader.load([self._path(part, k) for k in range(1, run + 1)])

    def _taken(self, run: int) -> DataFrame:
        """The files taken in up to a run: source_file, content, run and whether a later run up to it replaced them."""
        schema = "source_file string, content string, run int"
        if run == 0:
            return self.spark.createDataFrame([], f"{schema}, replaced boolean")
        later = F.lead("run").over(Window.partitionBy("source_file").orderBy("run"))
        return self._load("taken", run, schema=schema).withColumn("replaced", later.isNotNull())

    def taken(self) -> DataFrame:
        """The files taken in so far, each as last taken in: source_file and content."""
        return self._taken(self.last_run()).where("NOT replaced").select("source_file", "content")

    def _rows(self, name: str, run: int) -> DataFrame:
        """Bronze or silver rows as of a run, with their source_file."""
        rows = self._load(name.removesuffix("_itineraries"), run, _FORMATS[name])
        if self.corrections:
            rows = rows.join(self._taken(run).where("replaced").select("source_file", "run"), ["source_file", "run"], "left_anti")
        return rows.drop("run")

    def read(self, name: str, run: int | None = None) -> DataFrame:
        """A layer table as it stood after a run, by default the last finished one."""
        run = self.last_run() if run is None else run
        if not 1 <= run <= self.last_run():
            raise LookupError(f"no finished run {run} in {self.root}")
        if name in _FORMATS:
            return self._rows(name, run).drop("source_file")
        return self.spark.read.parquet(self._path(f"gold/{name}", run))

    def _totals(self, run: int, files: DataFrame) -> dict:
        """The totals of all files after a run that takes in ``files``."""
        new = self.spark.read.orc(self._path("silver", run))
        if run == 1:
            return fare_totals(new)
        if self.corrections and not files.join(self.taken(), "source_file", "left_semi").isEmpty():
            kept = self._rows(SILVER, run - 1).join(files, "source_file", "left_anti")
            return fare_totals(kept.unionByName(new))
        return {name: add_totals(name, self.spark.read.parquet(self._path(f"state/{name}", run - 1)), own)
                for name, own in fare_totals(new).items()}

    def refresh(self, lines: DataFrame) -> int:
        """Carry the files in ``lines`` that are new through all layers; the number of the last finished run.

        ``lines`` has source_file, line_number and line. A file counts as new by
        its name or, with ``corrections``, if its content isn't the one last taken
        in. Without a new file nothing is written.
        """
        run = self.last_run() + 1
        # The list is stored first: files delivered while the run goes on wait for the next one.
        listed = self._path("pending", run)
        if self.corrections:
            new = file_contents(lines).join(self.taken(), ["source_file", "content"], "left_anti")
        else:
            new = (lines.select("source_file").distinct().join(self.taken(), "source_file", "left_anti")
                   .withColumn("content", F.lit(None).cast("string")))
        replace(new, listed)
        files = self.spark.read.schema("source_file string, content string").parquet(listed)
        if files.isEmpty():
            return run - 1
        source = ["source_file"]
        replace(decode_export_lines(lines.join(files, source, "left_semi"), source), self._path("bronze", run))
        replace(to_silver(self.spark.read.parquet(self._path("bronze", run)), source), self._path("silver", run), "orc")
        totals = {}
        for name, own in self._totals(run, files).items():
            replace(own, self._path(f"state/{name}", run))
            totals[name] = self.spark.read.parquet(self._path(f"state/{name}", run))
        for name, summary in gold_from_totals(totals).items():
            replace(summary, self._path(f"gold/{name}", run))
        publish_batch(files, f"{self.root}/taken", f"run={run:06d}")
        return run
