"""Ranked lexical search: the documents that match each item of a query set best.

Scores are sums over an item's terms of a term weight times a document impact,
all in whole numbers, so equal documents get equal scores whatever the order of
the additions. They are computed as dense matrix products:

1. One pass over the texts keeps, for each document, its number of terms and how
   often it has each of the items' terms.
2. The weights of a block of items fill a matrix of terms by items; the impacts
   of a block of documents fill one of documents by terms. Products run in double
   precision over few enough terms that every sum stays below 2^53 and is exact.
3. Each task keeps the best documents of each item. A document whose score equals
   the last of them stays in the running, as its id may be smaller.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerofare.llm.stage import Stage, in_parts
from aerofare.sources.tables import read_table

TOP = 50

# Distinct terms of the items that one pass over the documents looks for; more items take more passes.
PASS_TERMS = 200_000

# Rows and columns of the matrices. A product of weight and impact is below 2^36, so 4,096 add up to less than 2^53.
DOCUMENTS, TERMS, ITEMS = 512, 4_096, 256

# Letters and digits of ASCII and all other characters belong to terms; only A to Z are lower-cased.
_FOLDED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats; none for a null text."""
    return text.translate(_FOLDED).split() if text else []


def _texts(batch):
    return (text.as_py() for text in batch.column("text").cast(pa.binary()))


def _item_terms(batches):
    for batch in in_parts(batches):
        found = [(item, term) for item, text in zip(batch.column("item_id").to_pylist(), _texts(batch))
                 for term in set(terms_of(text))]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()),
                                          pa.array([x[1] for x in found], pa.binary())], names=["item_id", "term"])


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _find_terms(vocabulary):
    """Each document with a term: doc_id, n (its terms) and which terms of the vocabulary it has how often."""
    def find(batches):
        places = vocabulary.value
        for batch in in_parts(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), _texts(batch)):
                every = terms_of(text)
                if every:
                    own = Counter(filter(places.__contains__, every))
                    rows.append((doc, len(every), np.fromiter(map(places.__getitem__, own), np.int32, len(own)).tobytes(),
                                 np.fromiter(own.values(), np.int32, len(own)).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                names=["doc_id", "n", "places", "times"])

    return find


def _count_holding(size: int):
    """How many documents hold each place of the vocabulary."""
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("places").to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held], pa.int64())], names=["place", "n"])

    return count


class Items:
    """The weights of a set of items, given out as dense matrices."""

    def __init__(self, terms: dict[int, list[int]], weights: np.ndarray):
        self.ids = np.array(sorted(terms), np.int64)
        self.terms, self.weights = [np.array(terms[i], np.int32) for i in self.ids.tolist()], weights

    def blocks(self):
        """(first item, terms, their weights as terms by items) with at most ``TERMS`` terms each."""
        for first in range(0, len(self.ids), ITEMS):
            own = self.terms[first:first + ITEMS]
            terms, row = np.unique(np.concatenate(own), return_inverse=True)
            column = np.repeat(np.arange(len(own)), [len(t) for t in own])
            for low in range(0, len(terms), TERMS):
                part = terms[low:low + TERMS]
                inside = (row >= low) & (row < low + len(part))
                matrix = np.zeros((len(part), len(own)))
                matrix[row[inside] - low, column[inside]] = self.weights[part][row[inside] - low]
                yield first, part, matrix


class _Best:
    """The documents with the highest scores for each item so far."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)
        self.added: list[np.ndarray] = []

    def add(self, first: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Scores of documents by items, the first of which is number ``first``; ties with the last place stay."""
        doc, item = np.nonzero(scores >= self.least[first:first + scores.shape[1]])
        self.added.append(np.stack([item + first, -scores[doc, item], docs[doc]]))
        if sum(a.shape[1] for a in self.added) > 500_000:
            self.settle()

    def settle(self) -> np.ndarray:
        """Keep the top of each item: rows of item, negative score and doc_id in this order."""
        rows = np.concatenate([self.rows, *self.added], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        start = np.searchsorted(rows[0], np.arange(len(self.least) + 1))
        place = np.arange(rows.shape[1]) - start[rows[0]]
        last = place == self.top - 1
        self.least[rows[0, last]] = -rows[1, last]
        self.rows, self.added = rows[:, place < self.top], []
        return self.rows


def _score(items, documents: int, terms: int, top: int):
    """The best documents of each item among those of one task."""
    def impacts(n, times):
        # Python's integers, as 50 times both counts can exceed 64 bits.
        base = np.array([20 * (50 + 50 * x * documents // terms) for x in n.tolist()], np.int64)
        lengths = np.array([len(t) // 4 for t in times])
        tf = np.frombuffer(b"".join(times), np.int32).astype(np.int64)
        return np.repeat(np.arange(len(n)), lengths), 1_000_000_000 * tf // (1_000 * tf + np.repeat(base, lengths))

    def score(batches):
        given = items.value
        blocks = list(given.blocks()) if len(given.ids) <= ITEMS and len(given.weights) <= 4 * TERMS else None
        best, column = _Best(len(given.ids), top), np.full(len(given.weights), -1)
        for batch in in_parts(batches, DOCUMENTS):
            batch = batch.filter(batch.column("doc_id").is_valid())
            if not batch.num_rows:
                continue
            docs = batch.column("doc_id").to_numpy()
            row, impact = impacts(batch.column("n").to_numpy(), batch.column("times").to_pylist())
            place = np.frombuffer(b"".join(batch.column("places").to_pylist()), np.int32)
            sums, at = None, None
            for first, part, weights in blocks or given.blocks():
                if at is not None and at != first:
                    best.add(at, sums, docs)
                    sums = None
                column[part] = np.arange(len(part))
                mine = column[place]
                held = mine >= 0
                matrix = np.zeros((len(docs), len(part)))
                matrix[row[held], mine[held]] = impact[held]
                column[part] = -1
                product = (matrix @ weights).astype(np.int64)
                sums, at = product if sums is None else sums + product, first
            if sums is not None:
                best.add(at, sums, docs)
        item, score, doc = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(given.ids[item]), pa.array(doc), pa.array(-score)],
                                         names=["item_id", "doc_id", "score"])

    return score


def _search(docs: DataFrame, wanted: DataFrame, top: int, stage: Stage, name: str) -> DataFrame:
    """The best documents of the items in ``wanted`` (item_id, term), at most ``top`` from each task."""
    spark = docs.sparkSession
    rows = wanted.collect()
    places = {term: k for k, term in enumerate(sorted({bytes(r.term) for r in rows}))}
    found = stage.keep(docs.mapInArrow(_find_terms(spark.sparkContext.broadcast(places)),
                                       "doc_id long, n long, places binary, times binary"), f"found-{name}")
    documents, terms = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(places), weight(documents, 0), np.int64)
    holding = found.select("places").mapInArrow(_count_holding(len(places)), "place int, n long")
    for r in holding.groupBy("place").agg(F.sum("n").alias("n")).collect():
        weights[r.place] = weight(documents, r.n)
    by_item: dict[int, list[int]] = {}
    for r in rows:
        by_item.setdefault(r.item_id, []).append(places[bytes(r.term)])
    items = spark.sparkContext.broadcast(Items(by_item, weights))
    return found.mapInArrow(_score(items, documents, terms, top), "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are not read. Only scores above 0 count, and equal scores are ranked by
    ascending doc_id. Null and empty texts have no terms. Rows that share an
    item_id are one item with the terms of all of them. A row without an id
    isn't ranked or searched for, but such a document counts in the statistics.
    """
    stage = Stage(docs.sparkSession, "ranking")
    wanted = stage.keep(items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
                        .mapInArrow(_item_terms, "item_id long, term binary").distinct(), "items")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passes = 1 + wanted.count() // PASS_TERMS
    number = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    best = None
    for k in range(passes):
        some = _search(texts, wanted.where(number == k), top, stage, str(k))
        best = some if best is None else best.unionByName(some)
    # Two steps, so that no task ranks what all others found for an item.
    order = [F.desc("score"), F.col("doc_id")]
    share = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", share).orderBy(*order)))
    best = best.where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return best.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item, which may have leaked into the corpus."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
