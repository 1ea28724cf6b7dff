import math
import re
from collections import Counter

from aerofare.llm import ranking
from aerofare.llm.ranking import benchmark_matches, ranked_documents

SCHEMA = "doc_id long, text string, score string"


def brute_force(docs, items, top):
    """The ranking by plain sums over Python integers; made for comparison."""
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, c) for doc, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    holding, wanted, rows = Counter(t for _, c in counted for t in c), {}, []
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in own)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(rows)


# Made-up texts: repeated rows and ids, ties, odd letters, a missing id, empty and missing texts, a long text.
DOCS = [(k % 70, f"word{k % 7} Über-{k % 5} common {'x ' * (k % 4)}É") for k in range(90)] + [
    (100, None), (101, ""), (102, "., \t"), (None, "word1 common"), (103, "common " * 30_000 + "word2"), (104, "ÜBER über")]
ITEMS = [(1, "WORD1 common common"), (2, "über Über É"), (3, "x word2 word3"), (4, None), (5, "nowhere"), (None, "common"), (3, "5")]


def test_equals_brute_force(spark, monkeypatch):
    docs = spark.createDataFrame([(d, t, "kept out") for d, t in DOCS], SCHEMA).repartition(5)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = brute_force(DOCS, ITEMS, 7)
    assert sorted(map(tuple, ranked_documents(docs, items, 7).collect())) == expected
    # The same with tiny matrices and several passes.
    for name, size in (("DOCUMENTS", 4), ("TERMS", 2), ("ITEMS", 2), ("PASS_TERMS", 3)):
        monkeypatch.setattr(ranking, name, size)
    assert sorted(map(tuple, ranked_documents(docs, items, 7).collect())) == expected
    assert ranked_documents(docs.limit(0), items).count() == ranked_documents(docs, items.limit(0)).count() == 0


def test_benchmark_matches(spark, odd):
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet")
    docs, items = read("documents").select("doc_id", "text").collect(), read("benchmark").select("item_id", "text").collect()
    found = benchmark_matches(spark, odd)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 50)
