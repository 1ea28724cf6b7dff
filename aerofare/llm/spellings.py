"""Grouping spelling variants: words one edit apart, found with k-d trees.

A word is a point whose coordinates count its letters. One replaced letter moves
the point by at most two (one letter less, another more), one inserted or deleted
letter by one. So a word's near words lie within that distance:

1. A tree over the points of a sample cuts the space into cells. The sample only
   decides how evenly words spread over the cells, never what is found.
2. Each word goes to its own cell as a point, and as a query to all cells that
   its distance reaches, once for words of its own length and once for longer ones.
3. In a cell, words of one length form a tree of boxes. A query leaves out boxes
   that are too far away and compares its letters in order with the words in the others.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerofare.llm.stage import Stage, in_parts

# Letters of ASCII and Latin-1, so that a word in Latin-1 has one byte for each code point.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 7
LEAST_COUNT = 2

# A word's form is used this many times as often.
FORM_RATIO = 10

# Words of a cell, about, and words of the sample that places the cells.
CELL_WORDS = 100_000
SAMPLE_WORDS = 50_000

_DIMENSIONS = 32
_FAR = 2**14
_BUCKET = 32
# Counters of words are handed on when they hold this many.
_COUNTED_WORDS = 200_000
_LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def _count_words(batches):
    def counted():
        kept = [(w, n) for w, n in counts.items() if len(w) >= LEAST_LENGTH]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                           pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

    counts: Counter = Counter()
    for batch in in_parts(batches):
        for text in batch.column("text"):
            counts.update(LETTERS.findall((text.as_py() or "").translate(_LOWER)))
            if len(counts) > _COUNTED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Points of words given as rows of Latin-1 bytes; letters 32 apart share a coordinate.

    Sharing coordinates only brings points closer, so no near word is missed.
    """
    counts = np.zeros((len(words), _DIMENSIONS), np.int32)
    rows = np.arange(len(words))
    for letters in words.T:
        counts[rows, letters % _DIMENSIONS] += 1
    return np.minimum(counts, _FAR // 2).astype(np.int16)


class Tree:
    """A k-d tree over points: halves at the median of the widest coordinate, down to small buckets.

    Boxes either fit the points (to search them) or cover all space (to place other points).
    """

    def __init__(self, points: np.ndarray, bucket: int, covering: bool = False):
        self.points, self.bucket, self.covering = points, bucket, covering
        self.buckets: list[np.ndarray] = []
        far = np.full(_DIMENSIONS, _FAR, np.int16)
        self.root = self._build(np.arange(len(points)), -far, far)

    def _build(self, rows, low, high):
        own = self.points[rows]
        if not self.covering and len(rows):
            low, high = own.min(0), own.max(0)
        if len(rows) > self.bucket:
            spread = own.std(0)
            axis = int(spread.argmax())
            if spread[axis] > 0:
                cut = int(np.median(own[:, axis]))
                cut -= cut == own[:, axis].max()
                left = own[:, axis] <= cut
                until, after = high.copy(), low.copy()
                until[axis], after[axis] = cut, cut + 1
                return low, high, self._build(rows[left], low, until), self._build(rows[~left], after, high)
        self.buckets.append(rows)
        return low, high, len(self.buckets) - 1, None

    def within(self, queries: np.ndarray, distance: int):
        """(bucket, queries) for every bucket whose box has queries within ``distance``."""
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            (low, high, left, right), rows = todo.pop()
            own = queries[rows]
            away = np.maximum(np.maximum(low - own, own - high), 0).sum(1)
            rows = rows[away <= distance]
            if len(rows) and right is None:
                yield left, rows
            elif len(rows):
                todo += [(left, rows), (right, rows)]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one: replaced if equally long, inserted if ``long`` has one more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    n = short.shape[1]
    same, shifted = short == long[:, :n], short == long[:, 1:]
    ahead = np.where(same.all(1), n, same.argmin(1))
    behind = np.where(shifted.all(1), n, shifted[:, ::-1].argmin(1))
    return ahead + behind >= n


def _halves(words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and of the last n letters; one edit in words of 2n letters or more leaves either alone."""
    factors = np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
    return (words[:, :n] * factors).sum(1, dtype=np.uint64), (words[:, -n:] * factors).sum(1, dtype=np.uint64)


def near_pairs(queries: np.ndarray, points: np.ndarray):
    """Yield (query rows, point rows) of words one edit apart; points are equally long or one letter longer."""
    distance = 2 if queries.shape[1] == points.shape[1] else 1
    tree = Tree(letter_counts(points), _BUCKET)
    half = queries.shape[1] // 2
    (q_first, q_last), (p_first, p_last) = _halves(queries, half), _halves(points, half)
    for bucket, rows in tree.within(letter_counts(queries), distance):
        held = tree.buckets[bucket]
        for low in range(0, len(rows), 100_000):
            some = rows[low:low + 100_000]
            q, p = np.nonzero((q_first[some, None] == p_first[held]) | (q_last[some, None] == p_last[held]))
            q, p = some[q], held[p]
            step = max(1, 10_000_000 // points.shape[1])
            for at in range(0, len(q), step):
                found = one_edit(queries[q[at:at + step]], points[p[at:at + step]])
                yield q[at:at + step][found], p[at:at + step][found]


def _letters(words: list[str]) -> np.ndarray:
    """Equally long words as rows of Latin-1 bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _place(tree: Tree):
    """Send each word to its cell as a point and to all cells in reach as a query."""
    def place(batches):
        for batch in in_parts(batches, 10_000):
            words, counts = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
            lengths = np.array(list(map(len, words)), np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                points = letter_counts(_letters(words[own].tolist()))
                for longer, distance, is_point in ((0, 0, True), (0, 2, False), (1, 1, False)):
                    for cell, rows in tree.within(points, distance):
                        rows = own[rows]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), length + longer, np.int32)), pa.array(np.full(len(rows), cell, np.int32)),
                             pa.array(np.full(len(rows), is_point)), pa.array(words[rows], pa.string()), pa.array(counts[rows])],
                            names=["length", "cell", "is_point", "word", "n"])

    return place


def _near_words(key, table):
    """For each word of one cell: how many near words it has there, and the most frequent of them."""
    # In this order, of equally frequent words the first is the smallest.
    table = table.sort_by("word")
    words, counts = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    is_point = table.column("is_point").to_numpy()
    lengths = np.array(list(map(len, words)), np.int64)
    points, pairs = np.flatnonzero(is_point), []
    for length in (key[0].as_py() - 1, key[0].as_py()):
        queries = np.flatnonzero(~is_point & (lengths == length))
        if len(queries) and len(points):
            for q, p in near_pairs(_letters(words[queries].tolist()), _letters(words[points].tolist())):
                pairs.append((queries[q], points[p]))
                if length < key[0].as_py():
                    pairs.append((points[p], queries[q]))
    word = np.concatenate([x for x, _ in pairs]) if pairs else np.empty(0, np.int64)
    near = np.concatenate([x for _, x in pairs]) if pairs else np.empty(0, np.int64)
    order = np.lexsort([near, -counts[near], word])
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best = near[first]
    return pa.table({"word": pa.array(words[word[first]], pa.string()), "n_near": pa.array(np.diff(first, append=len(word))),
                     "form": pa.array(words[best], pa.string()), "form_n": pa.array(counts[best])})


def near_words(words: DataFrame, stage: Stage) -> DataFrame:
    """How many words are one edit away from each of ``words`` (word, n), and the most frequent one.

    Words without a near word are left out.
    """
    total = words.count()
    share = F.pmod(F.xxhash64("word"), F.lit(1_000_003)) < F.lit(1_000_003 * SAMPLE_WORDS / max(total, 1))
    sample = [r.word for r in words.where(share).select("word").collect()] if total > CELL_WORDS else []
    points = np.concatenate([letter_counts(np.frombuffer(w.encode("latin-1"), np.uint8)[None]) for w in sample]
                            or [np.empty((0, _DIMENSIONS), np.int16)])
    tree = Tree(points, max(1, len(sample) * CELL_WORDS // max(total, 1)), covering=True)
    cells = words.mapInArrow(_place(tree), "length int, cell int, is_point boolean, word string, n long")
    found = stage.keep(cells.groupBy("length", "cell").applyInArrow(
        _near_words, "word string, n_near long, form string, form_n long"), "near")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of the texts in ``docs`` with the more usual spelling that each is a variant of.

    Only the column text is read. Words are runs of letters, lower-cased, of at
    least 7 letters and found at least twice. Returns word, form, root, n,
    n_near and form_n: ``form`` is the most frequent of the word's near words (the
    first in code-point order of several) if it is at least ten times as frequent,
    else null, ``root`` the end of the chain of forms. Null texts have no words.
    """
    stage = Stage(docs.sparkSession, "spellings")
    words = stage.keep(docs.select("text").mapInArrow(_count_words, "word string, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "words")
    near = near_words(words, stage)
    has_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = stage.keep(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n")), "forms")
    # Each form is ten times as frequent as the word before, so 19 steps reach the end of any chain; each join doubles them.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for k in range(5):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{k}")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
