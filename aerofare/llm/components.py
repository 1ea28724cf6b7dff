"""Connected components of links between rows."""

from pyspark.sql import DataFrame, functions as F

from aerofare.llm.stage import Stage


def components(edges: DataFrame, stage: Stage, label: str) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``edges`` has two long columns, a and b; null ends and loops link nothing.
    Each round hangs a node's larger neighbours on its smallest one, then does
    the same for its smaller neighbours, until every component is a star around
    its smallest node. Work is by joins on nodes, which split a hot node's rows,
    and the number of rounds grows with the logarithm of a component's width.
    """
    links = stage.keep(_larger_first(edges.select("a", "b")), f"{label}-0")
    before, k = _digest(links), 0
    while before[0]:
        k += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        hung = hung.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        links = stage.keep(_larger_first(hung), f"{label}-{k}")
        stage.drop(f"{label}-{k - 1}")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
