import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_clashing_columns_and_odd_texts(spark, odd, scratch):
    """All stages keep a table's own columns, whatever their names; missing and empty texts don't stop them."""
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(120)
    added = ["score", "lang_pred", "row", "doc", "digest", "shard", "component_id", "kept"]
    docs = docs.select("*", *[F.col("doc_id").cast("string").alias(c) for c in added])
    # Made up: rows without a text or an id, and one of white space.
    odd_rows = docs.limit(3).withColumn("text", F.element_at(F.array(F.lit(None), F.lit(""), F.lit(" \n")), (F.col("doc_id") % 3 + 1).cast("int")))
    docs = docs.unionByName(odd_rows).unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    for k, (_, step) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = os.path.join(scratch, str(k))
        step(spark, docs, odd).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        changed = [c for c in added if kept.where(F.col("doc_id").isNotNull() & ~F.col(c).eqNullSafe(F.col("doc_id").cast("string"))).count()]
        assert not changed
        docs = kept


def test_empty_table(spark, odd, scratch):
    spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(0).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
