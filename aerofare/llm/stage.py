"""Tables that a job writes on shared storage between its steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from aerofare.sources.tables import hadoop_path, session_settings, work_folder

# Spark deletes a finished write's shuffle files at once instead of waiting for garbage collection.
RELEASED_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Stage:
    """Intermediate tables of one run, in a fresh folder below the checkpoint folder.

    A written table cuts lineage: what follows reads files that every executor
    shares, so a lost executor costs no earlier step.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = work_folder(spark, label)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; its shuffle files are released at once."""
        path = f"{self.folder}/{name}"
        with session_settings(self.spark, RELEASED_SHUFFLES):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no later step reads."""
        for name in names:
            fs, path = hadoop_path(self.spark, f"{self.folder}/{name}")
            fs.delete(path, True)


def in_parts(batches, rows: int = 1_000):
    """Arrow batches cut to fewer rows, so that what a worker makes of one batch of texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def widened(df: DataFrame, **kinds: str) -> StructType:
    """The schema of ``df`` with more columns after its own."""
    added = [StructField(name, DataType.fromDDL(kind)) for name, kind in kinds.items()]
    return StructType([*df.schema.fields, *added])
