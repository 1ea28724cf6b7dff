"""aerofare: airfare search analytics on Apache Spark.

The package lands raw fare-search exports, decodes them leniently against a
declared schema (bronze), stores a typed columnar layer (silver) once, and
publishes summaries (gold). Around that layered refresh it offers fare
analytics, data-quality checks, fare history, approximate sketches, route
network analysis, a fare model and Structured Streaming jobs over fare quotes.

Every job is a Spark DataFrame plan: work is partitioned and shuffled by Spark,
and nothing is collected to the driver.
"""

__all__ = ["schemas"]
