"""Near-duplicate vectors by a pigeonhole join over subspaces.

Two unit vectors with cosine c lie at squared distance 2 - 2c. After a common
rotation, which spreads the difference evenly, the dimensions are cut into
blocks of a few each. If every block of a pair exceeded its share of the
squared distance, in proportion to its dimensions, the whole would exceed it
too; so each wanted pair is within the share in at least one block. A range
join per block finds these candidates, and their cosine decides.

The range join deals vectors into cells over the first dimensions of a block.
A pair is judged in one cell of its first fitting block only, so links can be
counted without listing pairs. Rotated coordinates are rounded to integers,
which makes block distances exact and every task agree on that first block.

Equal vectors of a label are joined as one that carries their number, so that
many copies of a vector cost no more than one.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerofare.llm.components import components
from aerofare.llm.stage import Stage
from aerofare.sources.tables import read_table

COSINE = 0.98
BLOCK = 8
# Dimensions of a block that cells are cut along, and a cell's width in radii of the range join.
CELL_DIMENSIONS = 2
CELL_RADII = 3
# Vectors of one cell that a task compares at once; a fuller cell is split into chunks, paired up.
CHUNK = 4096

_SCALE = 2.0**20


@functools.lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def budgets(size: int, cosine: float) -> np.ndarray:
    """Each block's share of the squared distance, in rounded coordinates."""
    widths = np.diff([*range(0, size, BLOCK), size])
    # Rounding moves a vector by at most half a unit in each coordinate.
    reach = np.sqrt(2 - 2 * cosine) * _SCALE + np.sqrt(size) + 1
    return reach**2 * widths / size


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: finite components only, and not all of them zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(embedding, lambda x: x != 0)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each usable vector of a label once: its smallest vec_id and in how many rows it stands."""
    return (vectors.groupBy("label", "digest")
            .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
            .withColumn("node", F.monotonically_increasing_id()))


def deal_cells(vectors: DataFrame, cosine: float) -> DataFrame:
    """A row for every cell that a vector of ``vectors`` (node, first, copies, embedding, label) reaches."""
    schema = ("node long, first long, copies long, label string, size int, block int, cell binary, vector binary, "
              "turned binary")

    def deal(batches):
        for batch in batches:
            by_size: dict[int, list] = {}
            for *names, vector in zip(*(batch.column(c).to_pylist() for c in (
                    "node", "first", "copies", "label", "embedding"))):
                by_size.setdefault(len(vector), []).append((names, vector))
            for size, rows in by_size.items():
                unit = np.array([r[1] for r in rows], np.float64)
                unit /= np.abs(unit).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                turned = np.rint(unit @ rotation(size) * _SCALE)
                out = []
                for block, share in enumerate(budgets(size, cosine)):
                    part = turned[:, block * BLOCK:(block + 1) * BLOCK][:, :CELL_DIMENSIONS]
                    radius = np.sqrt(share)
                    low = np.floor(part / (CELL_RADII * radius)).astype(np.int32)
                    high = np.floor((part + radius) / (CELL_RADII * radius)).astype(np.int32)
                    for corner in np.ndindex(*[2] * part.shape[1]):
                        take = ((high > low) | (np.array(corner) == 0)).all(1)
                        cells = np.where(corner, high, low)
                        out += [(*rows[i][0], size, block, cells[i].tobytes(),
                                 unit[i].tobytes(), turned[i].astype(np.int32).tobytes()) for i in np.flatnonzero(take)]
                for at in range(0, len(out), 5000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out[at:at + 5000]), (
                            pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.binary(),
                            pa.binary(), pa.binary()))],
                        names=["node", "first", "copies", "label", "size", "block", "cell", "vector", "turned"])

    return vectors.select("node", "first", "copies", "label", "embedding").mapInArrow(deal, schema)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i] for all i; a group bears its smallest label."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        lower = np.arange(len(labels))
        np.minimum.at(lower, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (lower[lower] != lower).any():
            lower = lower[lower]
        labels = lower[labels]


def link_cell(copies: np.ndarray, vectors: np.ndarray, turned: np.ndarray, side: np.ndarray, block: int,
              cell: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(links, label) of each vector in a cell, over the pairs that belong to this cell and block.

    A link counts once for each of the other vector's ``copies``.

    ``side`` is all 0 to pair everything, or 0 and 1 for the two chunks of a
    split cell, of which only pairs across count.
    """
    size = turned.shape[1]
    shares = budgets(size, cosine)
    width = CELL_RADII * np.sqrt(shares[block])
    home = np.floor(turned[:, block * BLOCK:(block + 1) * BLOCK][:, :CELL_DIMENSIONS] / width).astype(np.int32)
    squares = [np.square(turned[:, k * BLOCK:(k + 1) * BLOCK]).sum(1) for k in range(block + 1)]
    links, labels = np.zeros(len(copies), np.int64), np.arange(len(copies))
    across = bool(side.any())
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if across else left
    for first in range(0, len(left), 512):
        rows = left[first:first + 512]

        def within(k):
            a, b = (turned[x, k * BLOCK:(k + 1) * BLOCK] for x in (rows, right))
            return squares[k][rows, None] + squares[k][right] - 2 * (a @ b.T) <= shares[k]

        near = within(block)
        if not across:
            near &= rows[:, None] < right
        for k in range(block):
            if near.any():
                near &= ~within(k)
        for d in range(home.shape[1]):
            near &= np.maximum(home[rows, d][:, None], home[right, d]) == cell[d]
        if near.any():
            near &= vectors[rows] @ vectors[right].T >= cosine
            a, b = np.nonzero(near)
            a, b = rows[a], right[b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            labels = merge_labels(labels, a, b)
    return links, labels


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``cosine``.

    Returns vec_id, n_links and component_id for every row of ``vectors``
    (vec_id, embedding, label). Vectors that are null, empty, zero or hold null or
    non-finite values, and rows with a null label or vec_id, link with nothing;
    so do vectors of different lengths. Rows that share a vec_id share its links.
    """
    stage = Stage(vectors.sparkSession, "near-vectors")
    place = ["label", "size", "block", "cell"]
    named = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                            F.col("label").cast("string").alias("label"),
                            F.sha2(F.col("embedding").cast("string"), 256).alias("digest"))
             .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))))
    single = stage.keep(distinct_vectors(named), "single")
    dealt = stage.keep(deal_cells(single, cosine), "cells")
    full = (dealt.groupBy(place).agg(F.count("*").alias("n")).where(F.col("n") > CHUNK)
            .withColumn("chunks", F.ceil(F.col("n") / CHUNK).cast("int")).drop("n"))
    chunks = F.coalesce("chunks", F.lit(1))
    split = (dealt.join(full, place, "left")
             .withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
             .select("*", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))

    def judge(key, table):
        size, block, cell = key[1].as_py(), key[2].as_py(), np.frombuffer(key[3].as_py(), np.int32)
        nodes, firsts, copies = (table.column(c).to_numpy() for c in ("node", "first", "copies"))
        given = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(-1, size)
        turned = np.frombuffer(b"".join(table.column("turned").to_pylist()), np.int32).reshape(-1, size)
        side = (table.column("chunk").to_numpy() != key[4].as_py()).astype(np.int8)
        links, labels = link_cell(copies, given, turned.astype(np.float64), side, block, cell, cosine)
        found = np.flatnonzero(links)
        return pa.table({"node": nodes[found], "n": links[found], "a": firsts[found], "b": firsts[labels[found]]})

    links = stage.keep(split.groupBy(*place, "low", "high").applyInArrow(judge, "node long, n long, a long, b long"),
                       "links")
    stage.drop("cells")
    counts = single.select("node", "label", "digest", "first", "copies").join(
        links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
    members = stage.keep(named.select("vec_id", "label", "digest").join(counts, ["label", "digest"])
                         .select("vec_id", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")), "members")
    edges = links.select("a", "b").unionByName(members.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    groups = components(edges, stage, "groups")
    return (vectors.select("vec_id").join(members.groupBy("vec_id").agg(F.sum("n").alias("n_links")), "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest vec_id of each group is kept."""
    found = near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
