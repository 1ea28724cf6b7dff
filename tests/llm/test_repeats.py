import random

import numpy as np
import pyarrow as pa
import pytest

from aerofare.llm import repeats, shared_keys
from aerofare.llm.repeats import trimmed_documents, without_repeats
from aerofare.llm.suffixes import common_prefixes, suffix_array


def test_suffix_array_and_prefixes_match_brute_force():
    draw = np.random.default_rng(0)
    for k in range(400):
        text = draw.integers(0, 1 + k % 4, draw.integers(1, 90)).astype(np.uint8)
        raw, order = text.tobytes(), suffix_array(text)
        expected = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert order.tolist() == expected

        def common(a, b):
            n = 0
            while n < 50 and max(a, b) + n < len(raw) and raw[a + n] == raw[b + n]:
                n += 1
            return n

        assert common_prefixes(text, order, 50, 8).tolist() == [0] + [common(a, b) for a, b in zip(expected, expected[1:])]


def expected(rows):
    starts = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            starts[raw[i:i + 50]] = min(doc, starts.get(raw[i:i + 50], doc))
    out = {}
    for doc, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if starts[raw[i:i + 50]] < doc:
                gone[i:i + 50] = True
        spans = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]]))).reshape(-1, 2)
        out[doc] = (bytes(b for b, g in zip(raw, gone) if not g), [tuple(s) for s in spans.tolist()])
    return out


def rows():
    """Made-up letters: shared passages at any offset, whole copies, runs of one letter, odd texts."""
    draw = random.Random(7)
    letters = "abcdé \n"
    passages = ["".join(draw.choice(letters) for _ in range(draw.randrange(45, 300))) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.5 else "".join(draw.choice(letters) for _ in range(60))
                 for _ in range(draw.randrange(1, 6))]
        texts.append("".join(parts)[draw.randrange(30):])
    texts += [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 400, "ab" * 100, texts[3], texts[3], "é" * 60, "x" + "é" * 60]
    order = list(range(len(texts)))
    draw.shuffle(order)
    return list(zip(order, texts))


@pytest.mark.parametrize("shard,block", [(8_000_000, 2_000_000), (2_000, 400)])
def test_removal_matches_brute_force(spark, monkeypatch, shard, block):
    """Also with many shards of documents and many suffix arrays for each part."""
    monkeypatch.setattr(shared_keys, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    given = rows()
    left = without_repeats(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in left} == expected(given)


@pytest.mark.parametrize("crowded", [2, 40])
def test_strings_around_crowded_anchors(spark, monkeypatch, crowded):
    """Made-up texts around one common line: its strings are compared one by one, with the same result."""
    monkeypatch.setattr(shared_keys, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    draw = random.Random(5)
    around = ["".join(draw.choice("abcdé") for _ in range(40)) for _ in range(60)]
    line = "This line is in very many documents. "
    given = [(k, draw.choice(around) + line + draw.choice(around)) for k in range(150)] + [(k + 150, t) for k, t in rows()]
    left = without_repeats(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in left} == expected(given)


def test_crowded_anchors_are_spread():
    """No task gets most of the made-up texts around one common line."""
    parts, n = 20, 2_000
    draw = random.Random(6)
    texts = ["".join(draw.choice("abcdefgh") for _ in range(30)) + "A line of thirty-eight bytes, repeated"
             + "".join(draw.choice("abcdefgh") for _ in range(30)) for _ in range(n)]
    table = pa.table({"doc_id": range(n), "text": texts})
    key = (pa.scalar(0),)
    sent = repeats._send_anchors(parts)(key, table)

    def largest(crowded):
        found = repeats._send_stretches(parts, crowded)(key, table, sent)
        sizes = [len(k) for k in found.column("keys").to_pylist()]
        return max(sizes) / sum(sizes)

    assert largest(10**9) > 0.15
    assert largest(n // 4) < 0.1


def test_runs_do_not_depend_on_neighbours(monkeypatch):
    monkeypatch.setattr(repeats, "_SLICE", 300)
    draw = np.random.default_rng(3)
    docs = [draw.integers(97, 100, n).astype(np.uint8) for n in (20, 700, 90, 299, 301, 50, 1300, 49)]

    def by_document(order):
        offsets = np.concatenate([[0], np.cumsum([len(docs[k]) for k in order])])
        anchors, starts, counts = repeats.runs(np.concatenate([docs[k] for k in order]), offsets)
        at = np.searchsorted(offsets, starts, "right") - 1
        return sorted(zip(np.array(order)[at].tolist(), (starts - offsets[at]).tolist(), counts.tolist(), anchors.tolist()))

    found = by_document(range(8))
    assert found == by_document([6, 1, 7, 4, 0, 3, 5, 2])
    assert sum(r[2] for r in found) == sum(max(0, len(d) - 49) for d in docs)


def test_blocks_merge_by_binary_search(monkeypatch):
    """One stretch per block: every string must still find its copies in other blocks."""
    text = np.frombuffer(b"abcdefghij" * 13, np.uint8)
    rows = np.zeros((20, repeats.ROW), np.uint8)
    for k in range(20):
        rows[k, repeats.KEY:][:60], rows[k, -1] = text[k:k + 60], 11
    docs = np.arange(20)[::-1] + 5
    whole = repeats.first_documents(rows, docs)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1)
    assert (repeats.first_documents(rows, docs)[:, :11] == whole[:, :11]).all()


def test_trimming_keeps_columns_and_characters(spark):
    passage = "é" * 40
    docs = spark.createDataFrame([(1, passage, 1), (2, "x" + passage + "y", 2), (3, passage, 3), (4, None, 4), (None, "z", 5)],
                                 "doc_id long, text string, shard int")
    found = {r.shard: r.text for r in trimmed_documents(docs).collect()}
    assert found == {1: passage, 2: "xy", 4: "", 5: "z"}
    assert trimmed_documents(docs).columns == docs.columns
    assert trimmed_documents(docs.limit(0)).count() == 0
