"""Exact deduplication of texts as a stateful stream without expiry.

Documents are appended to a content table on shared storage. A stream over that
table keeps one state entry per digest of a normalised text, on disk in
RocksDB and for ever: how many rows had it, the id of the row to keep, and
where in the content table that row's text lies. Rows that hit an existing
digest are checked byte by byte against the kept text, so two texts that only
share a digest are never merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerofare.llm.stage import RELEASED_SHUFFLES, Stage
from aerofare.sources.tables import read_table, session_settings

# Deleted before comparing: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# State lives on disk; without room set aside for logs, many small stores take little of it.
# All stores of an executor share one bounded cache, however many partitions there are.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}

# Rows of one group compared by one task with a copy of the kept text.
_ROWS_PER_COPY = 2_000


def normalised(text: Column) -> Column:
    """A text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _group_columns() -> list[Column]:
    """How many rows are equal, and the one to keep: the longest text, then the smallest id, nulls last."""
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    return [F.count("*").alias("group_size"), F.min(order).alias("best")]


class CopyFinder:
    """Finds equal texts among all documents added so far.

    ``digest`` maps a normalised text to the key of its state entry.
    """

    def __init__(self, spark: SparkSession, digest=sha256):
        self.spark, self.digest = spark, digest
        self.stage = Stage(spark, "exact-copies")
        self.content_path = f"{self.stage.folder}/content"

    def add(self, docs: DataFrame) -> None:
        """Append documents (doc_id, text and any other columns) and bring the state up to date."""
        rows = docs.select(
            F.expr("uuid()").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
            F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            self.digest(normalised(F.col("text"))).alias("digest"), F.struct(docs.columns).alias("doc"))
        with session_settings(self.spark, RELEASED_SHUFFLES):
            rows.write.mode("append").parquet(self.content_path)
        self.schema = rows.schema
        self._update()

    def _update(self) -> None:
        keys = (self.spark.readStream.schema(self.schema).parquet(self.content_path)
                .select("digest", "row", "doc_id", "n_chars"))
        groups = keys.groupBy("digest").agg(*_group_columns())

        def publish(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").parquet(f"{self.stage.folder}/groups/batch={number}")

        with session_settings(self.spark, _STATE_SETTINGS):
            (groups.writeStream.outputMode("update").foreachBatch(publish).trigger(availableNow=True)
             .option("checkpointLocation", f"{self.stage.folder}/state").start().awaitTermination())

    def content(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.content_path)

    def decisions(self) -> DataFrame:
        """One row per document added: row, doc_id, digest, group_size, keep_row, keep_id and kept."""
        content = self.content()
        batches = self.spark.read.parquet(f"{self.stage.folder}/groups")
        groups = (batches.groupBy("digest").agg(F.max_by(F.struct("group_size", "best"), "batch").alias("g"))
                  .select("digest", "g.group_size", F.col("g.best.row").alias("keep_row"),
                          F.col("g.best.doc_id").alias("keep_id")))
        found = self.stage.keep(content.select("row", "doc_id", "n_chars", "digest").join(groups, "digest")
                                .withColumn("kept", F.col("row") == F.col("keep_row")), "decisions")
        other = self.stage.keep(self._different(content, found), "different")
        if not other.isEmpty():
            found = self._regrouped(content, found, other)
        return found.drop("n_chars")

    def _different(self, content: DataFrame, found: DataFrame) -> DataFrame:
        """Digests under which some text differs from the kept one.

        The kept text is copied once for every few thousand rows of its group,
        so that a large group is compared by many tasks.
        """
        copies = (F.col("group_size") / _ROWS_PER_COPY).cast("int") + 1
        hits = (found.where("group_size > 1")
                .select("row", "digest", "kept", "group_size", copies.alias("copies")))
        texts = content.select("row", normalised(F.col("doc.text")).alias("text")).join(hits, "row")
        one = (texts.where("kept").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
               .select("digest", "copy", F.col("text").alias("kept_text")))
        rest = texts.where("not kept").withColumn("copy", F.pmod(F.hash("row"), F.col("copies")))
        return (rest.join(one, ["digest", "copy"]).where(F.col("text") != F.col("kept_text"))
                .select("digest").distinct())

    def _regrouped(self, content: DataFrame, found: DataFrame, other: DataFrame) -> DataFrame:
        """Group the rows of digests that stand for several texts by the texts themselves."""
        rows = (found.join(other, "digest").select("row", "doc_id", "n_chars", "digest")
                .join(content.select("row", normalised(F.col("doc.text")).alias("text")), "row"))
        groups = (rows.groupBy("text").agg(*_group_columns())
                  .select("text", "group_size", F.col("best.row").alias("keep_row"),
                          F.col("best.doc_id").alias("keep_id")))
        again = rows.join(groups, "text").drop("text").withColumn("kept", F.col("row") == F.col("keep_row"))
        return found.join(other, "digest", "left_anti").unionByName(again)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents that stay: one of each group of equal texts, with all their columns."""
    finder = CopyFinder(docs.sparkSession)
    finder.add(docs)
    dropped = finder.decisions().where("not kept").select("row")
    return finder.content().join(dropped, "row", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of those with an equal text.

    Texts are equal when they differ in white space only; a null text counts as
    empty. The longest text of a group stays, then the smallest doc_id; of
    wholly repeated rows exactly one stays.
    """
    finder = CopyFinder(spark)
    finder.add(read_table(spark, folder, "documents").select("doc_id", "text"))
    return finder.decisions().select("doc_id", "keep_id", "group_size", "kept",
                                     F.col("digest").alias("text_sha256"))
