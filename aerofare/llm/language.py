"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams in order. A text's own
list is compared with each profile: every n-gram adds the number of places it
stands out of order, or the length of the profile if it is missing there. The
language at the smallest total distance wins.
"""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerofare.llm.stage import widened
from aerofare.sources.tables import read_table

# N-grams in a profile and in a text's list.
PROFILE_GRAMS = 400

# Labelled texts to learn each language from, about; all are used where there are fewer.
LEARN_TEXTS = 1_000

UNKNOWN = "und"

# Below this score a text is like none of the languages.
LEAST_SCORE = 0.05

_WORD = re.compile(r"[^\W\d_]+")
_MEMORY_WORDS = 200_000
_MEMORY_GRAMS = 200_000


def word_grams(word: str) -> list[str]:
    """The 1- to 3-grams of a word with its edges marked, those of the edge mark alone left out."""
    edged = f" {word} "
    pairs = list(map(add, edged, edged[1:]))
    return [*word, *pairs, *map(add, pairs, edged[2:])]


class _Checksums(dict):
    """N-gram -> its 32-bit checksum."""

    def __missing__(self, gram: str) -> int:
        if len(self) >= _MEMORY_GRAMS:
            self.clear()
        found = self[gram] = zlib.crc32(gram.encode("utf-8", "surrogatepass"))
        return found


class _GramCodes(dict):
    """Word -> the checksums of its n-grams; none for a word without a letter."""

    def __init__(self):
        super().__init__()
        self.checksums = _Checksums()

    def __missing__(self, word: str) -> np.ndarray:
        grams = word_grams(word) if any(map(str.isalpha, word)) else []
        found = np.fromiter(map(self.checksums.__getitem__, grams), np.uint32, len(grams))
        if len(word) <= 64:
            if len(self) >= _MEMORY_WORDS:
                self.clear()
            self[word] = found
        return found


def count_grams(text: str | None, codes: _GramCodes) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram codes, their counts) of a whole text, in ascending order of the codes."""
    words = Counter(_WORD.findall((text or "").lower()))
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    found = [codes[w] for w in words]
    every = np.concatenate(found)
    if not len(every):
        return every, np.empty(0, np.int64)
    times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(x) for x in found])
    order = np.argsort(every, kind="stable")
    every, times = every[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[first], np.add.reduceat(times, first)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties by their codes."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """The languages' n-gram ranks: one row per n-gram, one column per language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, lists: dict[str, list[int]], size: int) -> "Profiles":
        grams = np.unique(np.array([g for x in lists.values() for g in x], np.uint32))
        ranks = np.full((len(grams) + 1, len(lists)), -1, np.int64)
        for k, name in enumerate(sorted(lists)):
            ranks[np.searchsorted(grams, np.array(lists[name], np.uint32)), k] = np.arange(len(lists[name]))
        return cls(sorted(lists), grams, ranks, size)

    def nearest(self, listed: np.ndarray) -> tuple[str, float]:
        """The nearest language and a score: 1 for its very profile, 0 if nothing is in place."""
        if not len(listed) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, listed)
        at[at == len(self.grams)] = 0
        at[self.grams[at] != listed] = len(self.grams)
        ranks = self.ranks[at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(listed))[:, None])).sum(0)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / (self.size * len(listed)))


def learn_profiles(labelled: DataFrame, texts: int = LEARN_TEXTS, size: int = PROFILE_GRAMS) -> Profiles:
    """Learn a profile per language from ``labelled`` (doc_id, text, lang).

    Rows with a null text or lang teach nothing. Where a language has more than
    ``texts`` rows, about that many are drawn by a hash of their ids, so the
    same rows are drawn each time. Texts aren't shuffled for it: the shares to
    draw, one row per language, are broadcast. Only the profiles, of fixed size
    for each language, reach the driver.
    """
    known = labelled.where("text is not null and lang is not null")
    share = known.groupBy("lang").agg((F.lit(texts) / F.count("*")).alias("share"))
    drawn = (known.select("text", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)).alias("draw"))
             .join(F.broadcast(share), "lang").where(F.col("draw") < F.col("share") * 1_000_003))

    def count(batches):
        codes, totals = _GramCodes(), {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                grams, counts = count_grams(text.as_py(), codes)
                totals.setdefault(lang, Counter()).update(dict(zip(grams.tolist(), counts.tolist())))
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(total), pa.string()), pa.array(total.keys(), pa.int64()),
                 pa.array(total.values(), pa.int64())], names=["lang", "gram", "n"])

    counts = (drawn.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    lists: dict[str, list[int]] = {}
    for row in (counts.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= size)
                .orderBy("lang", "place").collect()):
        lists.setdefault(row.lang, []).append(row.gram)
    return Profiles.of(lists, size)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs``, judged by the column ``text`` alone.

    A text that is null, empty or has no letter is "und" with score 0. Columns
    of those names are replaced; all others are kept.
    """
    kept = docs.drop("lang_pred", "score")
    schema = widened(kept, lang_pred="string", score="double")

    def judge(batches):
        codes = _GramCodes()
        for batch in batches:
            found = [profiles.nearest(most_frequent(*count_grams(text.as_py(), codes), profiles.size))
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=schema.names)

    return kept.mapInArrow(judge, schema)


def held_out(doc_id="doc_id"):
    """True for the third of the documents that is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in a language learnt from the labelled ones; the others go.

    Where no document is labelled there is nothing to judge by, and those with a letter stay.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns travel in a struct, so that none can clash with those of the judgement.
    others = F.struct([F.col(f"`{c}`") for c in docs.columns if c != "text"])
    known = identify(docs.select("text", others.alias("doc")), profiles)
    return (known.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
            .select([F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    judged = identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles)
    return judged.select("doc_id", "held_out", "lang_pred", "score")
