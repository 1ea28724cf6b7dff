import hashlib
import re

import pytest
from pyspark.sql import functions as F

from aerofare.llm.exact_copies import CopyFinder, distinct_documents

ROWS = [(1, "a b c"), (2, "abc"), (3, "a  bc"), (4, "A bc"), (5, None), (6, ""), (7, " \n"), (None, "abc  "),
        (8, "é x"), (9, "éx"), (10, "abc"), (10, "abc"), (11, "long " * 5000)]


def expected(rows):
    groups = {}
    for k, (doc, text) in enumerate(rows):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc is None, doc or 0, k))
    out = []
    for text, members in groups.items():
        best = min(members)
        for m in members:
            out.append((rows[m[3]][0], rows[best[3]][0], len(members), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(text, 1, 1)])
def test_copies_match_brute_force(spark, digest):
    """With a digest of one letter most hits differ in their bytes and must be told apart."""
    finder = CopyFinder(spark, **({"digest": digest} if digest else {}))
    finder.add(spark.createDataFrame(ROWS, "doc_id long, text string"))
    found = finder.decisions().collect()
    if digest is None:
        assert sorted([(r.doc_id, r.keep_id, r.group_size, r.digest) for r in found], key=str) == expected(ROWS)
    assert sorted([(r.doc_id, r.keep_id, r.group_size) for r in found], key=str) == sorted(
        [e[:3] for e in expected(ROWS)], key=str)
    assert sum(r.kept for r in found) == len({e[3] for e in expected(ROWS)})


def test_state_outlives_a_run(spark):
    """Documents added later meet the ones seen before, and a longer text takes over."""
    finder = CopyFinder(spark)
    finder.add(spark.createDataFrame([(5, "x y"), (6, "z")], "doc_id long, text string"))
    finder.add(spark.createDataFrame([(7, "x  y"), (8, "xy")], "doc_id long, text string"))
    found = {r.doc_id: (r.keep_id, r.group_size) for r in finder.decisions().collect()}
    assert found == {5: (7, 3), 6: (6, 1), 7: (7, 3), 8: (7, 3)}


def test_distinct_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x"), (2, " a", None, "y"), (3, "b", 7, None)],
                                 "doc_id long, text string, row int, digest string")
    assert sorted(map(tuple, distinct_documents(docs).collect())) == [(2, " a", None, "y"), (3, "b", 7, None)]
    assert distinct_documents(docs.limit(0)).columns == docs.columns
    assert distinct_documents(docs.where("doc_id < 0")).count() == 0
