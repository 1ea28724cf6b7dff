import random
import re

import pytest

from aerofare.llm import near_texts as module
from aerofare.llm.near_texts import near_texts, one_of_each


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def rows():
    """Made-up words: families of edited copies, shared passages, short and odd texts."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    shared = [draw.choice(words) for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.randrange(6, 90))]
        for _ in range(draw.randrange(1, 8)):
            own = list(base)
            for _ in range(draw.randrange(4)):
                own[draw.randrange(len(own))] = draw.choice(words)
            texts.append(" ".join(own))
        texts.append(" ".join(base[:10] + shared))
    texts += ["Ab c", "aB\tc", "ab c d", None, "", " \n", "É a b c d e", "é a b c d e", "x " * 3000, "x " * 10, texts[0]]
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [2_000_000, 150])
def test_groups_match_brute_force(spark, monkeypatch, size):
    """Also when groups of candidates are split over tasks."""
    monkeypatch.setattr(module, "GROUP_SHINGLES", size)
    given = rows()
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_texts(spark.createDataFrame(given, "doc_id long, text string")).collect()}
    assert found == expected(given)


def test_very_common_shingles(spark):
    """Shingles of hundreds of documents still come in one order."""
    given = [(k, f"a b c d e f g h i j k l m n o p q r s t u v w x y z {k} {k}") for k in range(300)]
    found = near_texts(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert {(r.n_shingles, r.component_id) for r in found} == {(24, 0)}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1), (2, "a b c d e f", 2), (None, "a b c d e f", 3), (2, "z", 4)],
                                 "doc_id long, text string, component int")
    assert sorted(one_of_each(docs).collect(), key=str) == sorted(
        [(1, "a b c d e f", 1), (None, "a b c d e f", 3)], key=str)
    assert near_texts(docs.limit(0)).count() == 0


def test_work_grows_with_a_family(spark, monkeypatch):
    """Sets of a large family meet few others, however many chunks they fill, also when made-up strays share shingles."""
    monkeypatch.setattr(module, "GROUP_SHINGLES", 1500)
    met = []
    links = module._links
    monkeypatch.setattr(module, "_links", lambda tasks: (met.append(tasks.count()), links(tasks))[1])
    base = [f"w{k}" for k in range(60)]
    for size in (150, 300):
        given = [(k, " ".join([*base, f"end{k}"])) for k in range(size)]
        given += [(size + k, " ".join([*base[k:k + 44], *(f"other{k}" for _ in range(5))])) for k in (0, 5, 10, 15)]
        met.clear()
        found = {r.doc_id: (r.n_shingles, r.component_id)
                 for r in near_texts(spark.createDataFrame(given, "doc_id long, text string")).collect()}
        assert found == expected(given)
        assert len(met) == 2 and met[1] and sum(met) < 4 * size
