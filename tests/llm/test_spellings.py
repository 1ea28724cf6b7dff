import random
import re
from collections import Counter

import pytest

from aerofare.llm import spellings
from aerofare.llm.spellings import spelling_variants


def brute_force(texts):
    """Variants by comparing all deletions and replacements of every word; made for comparison."""
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    masked = {}
    for w in words:
        for k in range(len(w)):
            masked.setdefault((w[:k], w[k + 1:]), set()).add(w)
    near = {w: set() for w in words}
    for same in masked.values():
        for w in same:
            near[w] |= same - {w}
    for w in words:
        for k in range(len(w)):
            shorter = w[:k] + w[k + 1:]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 10 * words[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return sorted((w, forms.get(w) or "", root(w), n, len(near[w]), words[forms[w]] if w in forms else 0) for w, n in words.items())


def rows(df):
    assert df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


@pytest.fixture(scope="module")
def texts():
    """Made-up words over few letters, so that many are one edit apart, with chains of forms and ties."""
    chance = random.Random(3)
    words = ["".join(chance.choices("aeint", k=chance.randint(6, 9))) for _ in range(1500)]
    found = [" ".join(chance.choices(words, k=60)) for _ in range(100)]
    chain = ["Spelling"] * 2000 + ["spellinge"] * 200 + ["spellinges"] * 20 + ["spelingesÉ", "spellingesé"] * 2
    return found + [" ".join(chain), None, "", "12, ×÷×÷×÷×÷ ÷×÷×÷×÷× ×÷×÷×÷×÷", "ab" * 30_000 + " " + "ab" * 30_000 + "b " + "ab" * 30_000 + " " + "ab" * 30_000 + "b"]


def test_equals_brute_force(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    expected = brute_force([t for t in texts if not t or len(t) < 60_000])
    long = [("ab" * 30_000, "", "ab" * 30_000, 2, 1, 0), ("ab" * 30_000 + "b", "", "ab" * 30_000 + "b", 2, 1, 0)]
    assert rows(spelling_variants(docs)) == sorted(expected + long)
    # Many small cells give the same.
    monkeypatch.setattr(spellings, "CELL_WORDS", 100)
    assert rows(spelling_variants(docs)) == sorted(expected + long)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_words_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert rows(spelling_variants(docs)) == brute_force([r.text for r in docs.select("text").collect()])
