"""Route network operators against brute-force answers computed in Python."""

import numpy as np
import pytest

from aerofare.operators import network
from tests.compare import assert_matches, duck_rows

EDGES_SQL = """
SELECT unnest(string_split(segmentsDepartureAirportCode, '||')) AS s,
       unnest(string_split(segmentsArrivalAirportCode, '||')) AS d
FROM itineraries
"""


def _segment_pairs(folder):
    _, rows = duck_rows(EDGES_SQL, folder)
    return [(s, d) for s, d in rows if s is not None and d is not None]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    _, od = duck_rows("SELECT startingAirport, destinationAirport FROM itineraries", folder)
    pairs = _segment_pairs(folder) + [(a, b) for a, b in od if a is not None and b is not None]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            expected[m] = (smallest, len(members))
    got = {r.airport_code: (r.component, r.component_size)
           for r in network.route_network_components_job(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reachable_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(network.reachable_airports_within_stops_job(spark, folder),
                   network.REACHABLE_AIRPORTS_WITHIN_STOPS_SQL, folder)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cheapest_connections_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(network.cheapest_connection_fares_job(spark, folder),
                   network.CHEAPEST_CONNECTION_FARES_SQL, folder)


def test_hub_rank_matches_power_iteration(spark, sf01):
    pairs = _segment_pairs(sf01)
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dm = r[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow += (r[nz][:, None] * w[nz] / out[nz][:, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + dm / n)
    got = {x.airport_code: (x.score, x.rank) for x in network.airport_hub_rank_job(spark, sf01).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(s for s, _ in got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node][0] - r[idx[node]]) < 1e-9
    order = sorted(nodes, key=lambda x: (-got[x][0], x))
    assert [got[x][1] for x in order] == list(range(1, n + 1))
