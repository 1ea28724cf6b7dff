import numpy as np
import pytest

from aerofare.llm import near_vectors as module
from aerofare.llm.near_vectors import near_vectors


def rows():
    """Clusters around the threshold, among them a large one, and vectors that can't link."""
    draw = np.random.default_rng(1)
    out = []
    for k in range(30):
        centre = draw.standard_normal(20)
        for _ in range(60 if k == 0 else 4):
            out.append((centre * draw.uniform(0.5, 3) + draw.standard_normal(20) * draw.uniform(0, 0.25), k % 3))
    given = [(k, [float(x) for x in v], label) for k, (v, label) in enumerate(out)]
    one = given[0][1]
    odd = [(None, 0), (one, None), ([0.0] * 20, 0), ([*one[:-1], float("nan")], 0), ([*one[:-1], None], 0), ([], 0),
           (one[:-1], 0), (one, 0), (one, 0), ([x * 1e30 for x in one], 0)]
    return given + [(1000 + k, v, label) for k, (v, label) in enumerate(odd)]


def expected(rows):
    usable = [(k, np.array(v), label) for k, v, label in rows
              if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links, group = {k: 0 for k, *_ in rows}, {k: k for k, *_ in rows}
    pairs = []
    for i, (a, v, x) in enumerate(usable):
        for b, w, y in usable[:i]:
            if x == y and len(v) == len(w) and (v / np.linalg.norm(v)) @ (w / np.linalg.norm(w)) >= 0.98:
                pairs.append((a, b))
                links[a] += 1
                links[b] += 1
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (links[k], group[k]) for k, *_ in rows}


@pytest.mark.parametrize("chunk", [4096, 7])
def test_links_match_brute_force(spark, monkeypatch, chunk):
    """Also when full cells are split over tasks."""
    monkeypatch.setattr(module, "CHUNK", chunk)
    given = rows()
    table = spark.createDataFrame(given, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    want = expected(given)
    assert sum(n for n, _ in want.values()) > 200
    assert found == want
    assert near_vectors(table.limit(0)).count() == 0


def test_copies_cost_no_pairs(spark, monkeypatch):
    """Equal vectors are compared once and still counted, under repeated ids too."""
    seen = []
    deal = module.deal_cells
    monkeypatch.setattr(module, "deal_cells", lambda single, cosine: (seen.append(single.count()), deal(single, cosine))[1])
    given = [(k, [1.0, 0.0], "a") for k in range(3000)] + [(5000, [1.0, 0.01], "a"), (5001, [1.0, 0.0], "b"), (7, [0.0, 1.0], "a")]
    table = spark.createDataFrame(given, "vec_id long, embedding array<float>, label string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert seen == [4]
    assert found == {**{k: (3000, 0) for k in range(3000)}, 5000: (3000, 0), 5001: (0, 5001)}
