import heapq
import math

import pytest

from fleetlens.operators import graph as G
from fleetlens.plans import roads as R
from tests.conftest import assert_same, data_root, duck

CASES = [
    (R.routable_graph, R.ROUTABLE_GRAPH_SQL),
    (R.snap_to_node, R.SNAP_TO_NODE_SQL),
    (R.snap_to_edge, R.SNAP_TO_EDGE_SQL),
    (R.mission_legs, R.MISSION_LEGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_road_job_matches_sql(spark, folder, job, sql):
    path = f"{data_root()}/{folder}"
    assert_same(job(spark, path), duck(path).execute(sql).fetchall())


def dijkstra_all(nodes, edges):
    ids = {n[0] for n in nodes}
    adj = {i: {} for i in ids}
    for _, a, b, w in edges:
        if a in ids and b in ids and a != b:
            adj[a][b] = min(adj[a].get(b, math.inf), w)
            adj[b][a] = min(adj[b].get(a, math.inf), w)
    out = {}
    for s in ids:
        dist = {s: 0.0}
        heap = [(0.0, s)]
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist[u]:
                continue
            for v, w in adj[u].items():
                if d + w < dist.get(v, math.inf):
                    dist[v] = d + w
                    heapq.heappush(heap, (d + w, v))
        for v, d in dist.items():
            out[(s, v)] = d
    return out


def test_shortest_distances_match_dijkstra(spark):
    path = f"{data_root()}/sf0.001"
    con = duck(path)
    nodes = con.execute("SELECT id FROM road_nodes").fetchall()
    edges = con.execute('SELECT id, "from", "to", length FROM road_edges').fetchall()
    want = dijkstra_all(nodes, edges)
    got = {(r["src"], r["dst"]): r["dist"] for r in R.shortest_distances(spark, path).collect()}
    assert set(got) == set(want)
    for k, d in want.items():
        assert got[k] == pytest.approx(d, abs=1e-9)


def test_small_graph_known_distances(spark):
    from fleetlens.operators.graph import shortest_distances

    # a made-up map: a ring of four nodes with one slow side, and a spur of two nodes
    nodes = spark.createDataFrame(
        [(n, 0.0, 0.0, "junction", i) for i, n in enumerate(("north", "east", "south", "west", "gate", "yard"))],
        "id string, x double, y double, kind string, seq long",
    )
    roads = [("north", "east", 3.0), ("east", "south", 4.0), ("south", "west", 5.0), ("west", "north", 20.0), ("south", "gate", 1.5), ("gate", "yard", 2.5)]
    edges = spark.createDataFrame(
        [(f"road{i}", a, b, 1, length, i) for i, (a, b, length) in enumerate(roads)],
        "id string, `from` string, `to` string, capacity int, length double, seq long",
    )
    d = {(r["src"], r["dst"]): r["dist"] for r in shortest_distances(nodes, edges).collect()}
    # the slow side is never worth taking: 3 + 4 + 5 beats 20
    assert d[("north", "west")] == 12 and d[("north", "yard")] == 11 and d[("yard", "west")] == 9 and d[("east", "gate")] == 5.5


@pytest.mark.parametrize("method", ["per_source", "frontier"])
def test_both_methods_handle_odd_edges(spark, method):
    from fleetlens.operators.graph import shortest_distances

    # parallel edges, a zero-length edge, a self loop, a dangling endpoint and an island
    nodes = spark.createDataFrame(
        [("A", 0.0, 0.0, "dock", 0), ("B", 1.0, 0.0, "junction", 1), ("C", 2.0, 0.0, "junction", 2),
         ("C2", 2.0, 0.0, "junction", 3), ("Z", 9.0, 9.0, "storage", 4)],
        "id string, x double, y double, kind string, seq long",
    )
    edges = spark.createDataFrame(
        [("e1", "A", "B", 1, 5.0, 0), ("e2", "A", "B", 1, 3.0, 1), ("e3", "B", "C", None, 2.0, 2),
         ("e4", "C", "C2", 1, 0.0, 3), ("e5", "B", "B", 1, 0.0, 4), ("e6", "C", "Q", 1, 1.0, 5)],
        "id string, `from` string, `to` string, capacity int, length double, seq long",
    )
    d = {(r["src"], r["dst"]): r["dist"] for r in shortest_distances(nodes, edges, method=method).collect()}
    assert d[("A", "B")] == 3.0 and d[("A", "C2")] == 5.0 and d[("C2", "C")] == 0.0
    assert d[("Z", "Z")] == 0.0 and ("A", "Z") not in d and len(d) == 17


def test_nearest_on_a_map_of_many_nodes_from_near_and_far(spark):
    # a made-up grid of 25,600 nodes 3 m apart, with a road from each to the next in its row
    nodes = spark.range(160 * 160).selectExpr(
        "concat('N', id) as id", "double(id % 160) * 3 as x", "double(id div 160) * 3 as y", "id as seq", "'lane' as kind"
    )
    edges = spark.range(160 * 160).where("id % 160 < 159").selectExpr(
        "concat('E', id) as id", "concat('N', id) as `from`", "concat('N', id + 1) as `to`", "3.0D as length", "id as seq"
    )
    places = [(4.0, 3.2), (-40.0, 6.1), (3000.0, -5000.0), (240.0, 1e7)]
    ticks = spark.createDataFrame(
        [(i, "R1", "r", x, y) for i, (x, y) in enumerate(places)], "ts long, robot_id string, run_id string, x double, y double"
    )
    found = [r.node_id for r in G.snap_to_node(ticks, nodes).orderBy("ts").collect()]
    assert found == ["N161", "N320", "N159", f"N{159 * 160 + 80}"]
    roads = [(r.edge_id, round(r.dist, 3)) for r in G.snap_to_edge(ticks, nodes, edges).orderBy("ts").collect()]
    assert roads[0] == ("E161", 0.2)
    assert roads[1] == ("E320", round((40**2 + 0.1**2) ** 0.5, 3))
    assert roads[2] == ("E158", round((2523**2 + 5000**2) ** 0.5, 3))
    assert roads[3][1] == 1e7 - 477
