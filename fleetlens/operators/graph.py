"""Road-graph operators: routable adjacency, shortest distances, map matching, missions.

The road map is a fixed dimension: it does not grow with the telemetry. Nearest-node and
nearest-edge lookups join ticks with map cells that list the nodes or segments around them,
first in small cells and, for ticks far from everything, in ever wider ones. Shortest
distances are searched per source, or by DataFrame joins to a fixpoint on very large maps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import clean
from fleetlens.sources.tables import ensure_checkpoint_dir

# entries of a cell table (about 100 bytes each) that is sent to every task; larger ones are shuffled
BROADCAST_ENTRIES = 500_000
# how much wider the cells of each further search are
WIDER = 32


def usable_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with both ends among ``nodes``, with the end positions attached."""
    a = nodes.select(F.col("id").alias("from"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    b = nodes.select(F.col("id").alias("to"), F.col("x").alias("bx"), F.col("y").alias("by"))
    return edges.join(a, "from").join(b, "to")


def routable_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Two-way adjacency of the map robots may route on, without repair and reserve nodes."""
    usable = nodes.filter(~F.col("kind").isin("repair", "reserve"))
    e = usable_edges(usable, edges)
    fwd = e.select(F.col("from").alias("node"), F.col("to").alias("neighbor"), F.col("id").alias("edge_id"), "length")
    back = e.filter(F.col("from") != F.col("to")).select(
        F.col("to").alias("node"), F.col("from").alias("neighbor"), F.col("id").alias("edge_id"), "length"
    )
    return fwd.unionByName(back)


def _adjacency(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    e = usable_edges(nodes, edges).filter(F.col("from") != F.col("to"))
    both = e.select(F.col("from").alias("u"), F.col("to").alias("v"), F.col("length").alias("w")).unionByName(
        e.select(F.col("to").alias("u"), F.col("from").alias("v"), F.col("length").alias("w"))
    )
    return both.groupBy("u", "v").agg(F.min("w").alias("w"))


def _extend(adj: DataFrame, hops: int) -> DataFrame:
    """Shortest lengths over paths of at most ``hops`` edges, by min-plus squaring."""
    out = adj
    reach = 1
    while reach * 2 <= hops:
        a = out.alias("a")
        b = out.alias("b")
        two = a.join(b, F.col("a.v") == F.col("b.u")).filter(F.col("a.u") != F.col("b.v")).select(
            F.col("a.u").alias("u"), F.col("b.v").alias("v"), (F.col("a.w") + F.col("b.w")).alias("w")
        )
        out = out.unionByName(two).groupBy("u", "v").agg(F.min("w").alias("w")).checkpoint()
        reach *= 2
    return out


MAX_SEARCH_EDGES = 2_000_000  # adjacency entries shipped to every search task


def shortest_distances(
    nodes: DataFrame, edges: DataFrame, targets: DataFrame | None = None, method: str = "auto"
) -> DataFrame:
    """Shortest road distance between node pairs of the undirected map.

    Declared lengths are the weights, the shortest of parallel edges counts, every node
    is at distance 0 from itself and unreachable pairs have no row. With ``targets``
    (a DataFrame of node ids in column ``id``) only pairs ending at a target are
    computed; the result reads (src, dst, dist) with dst a target.

    ``per_source`` spreads the sources over tasks and runs one Dijkstra search per
    source against the adjacency list, which is shipped to each task; it is used when
    the adjacency has at most ``MAX_SEARCH_EDGES`` entries. Beyond that, ``frontier``
    relaxes distances with DataFrame joins until nothing improves.
    """
    adj = _adjacency(nodes, edges)
    if method == "auto":
        method = "per_source" if adj.limit(MAX_SEARCH_EDGES + 1).count() <= MAX_SEARCH_EDGES else "frontier"
    if method == "per_source":
        return _per_source(nodes, adj, targets)
    return frontier_distances(nodes, edges, targets)


def _per_source(nodes: DataFrame, adj: DataFrame, targets: DataFrame | None) -> DataFrame:
    import heapq

    import pandas as pd

    table: dict[str, list[tuple[str, float]]] = {}
    for r in adj.collect():
        table.setdefault(r["u"], []).append((r["v"], float(r["w"])))
    spark = nodes.sparkSession
    ids = nodes.select("id").distinct()
    seeds = ids if targets is None else targets.select("id").distinct().join(ids, "id")
    shipped = spark.sparkContext.broadcast(table)
    parts = max(1, spark.sparkContext.defaultParallelism)

    def search(batches):
        graph = shipped.value
        for pdf in batches:
            out_src, out_dst, out_d = [], [], []
            for s in pdf["id"]:
                dist = {s: 0.0}
                heap = [(0.0, s)]
                while heap:
                    d, u = heapq.heappop(heap)
                    if d > dist[u]:
                        continue
                    for v, w in graph.get(u, ()):
                        nd = d + w
                        if nd < dist.get(v, float("inf")):
                            dist[v] = nd
                            heapq.heappush(heap, (nd, v))
                out_src.extend(dist.keys())
                out_dst.extend([s] * len(dist))
                out_d.extend(dist.values())
            yield pd.DataFrame({"src": out_src, "dst": out_dst, "dist": out_d})

    return seeds.repartition(parts).mapInPandas(search, "src string, dst string, dist double")


def frontier_distances(
    nodes: DataFrame, edges: DataFrame, targets: DataFrame | None = None, hops: int = 4
) -> DataFrame:
    """Shortest distances by DataFrame relaxation to a fixpoint, for maps of any size.

    Relaxation runs from the targets over paths of up to ``hops`` edges at a time, and
    only pairs that improved in a round are expanded in the next.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    adj = _extend(_adjacency(nodes, edges), hops).checkpoint()
    ids = nodes.select("id").distinct()
    seeds = ids if targets is None else targets.select("id").distinct().join(ids, "id")
    frontier = seeds.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("dist")).checkpoint()
    # improvements of each round are checkpointed; the current best is their union, so
    # the plan grows by one leaf per round and a lost executor replays at most one round
    parts = [frontier]
    while True:
        best = _union_min(parts).withColumnRenamed("dist", "old")
        cand = (
            frontier.join(adj, frontier["dst"] == adj["u"])
            .select("src", F.col("v").alias("dst"), (F.col("dist") + F.col("w")).alias("dist"))
            .groupBy("src", "dst")
            .agg(F.min("dist").alias("dist"))
        )
        improved = (
            cand.join(best, ["src", "dst"], "left")
            .filter(F.col("old").isNull() | (F.col("dist") < F.col("old")))
            .select("src", "dst", "dist")
            .checkpoint()
        )
        if improved.isEmpty():
            break
        parts.append(improved)
        frontier = improved
    dist = _union_min(parts)
    # distances are symmetric; rows read (src, dst) with dst a target when targets are given
    return dist.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "dist")


def _union_min(parts: list[DataFrame]) -> DataFrame:
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("src", "dst").agg(F.min("dist").alias("dist"))


def nearest_node(x: Column, y: Column, nodes_arr: Column) -> Column:
    """Struct (dist, seq, id) of the nearest node; ties to the smallest seq."""
    return F.array_min(
        F.transform(
            nodes_arr,
            lambda n: F.struct(F.hypot(x - n["x"], y - n["y"]).alias("dist"), n["seq"].alias("seq"), n["id"].alias("id")),
        )
    )


def projection(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Position of the point's projection on segment a-b, clamped to [0, 1]; 0 when a = b."""
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    raw = F.try_divide((px - ax) * dx + (py - ay) * dy, len2)
    return F.when(len2 > 0, F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))


def nearest_segment(x: Column, y: Column, seg_arr: Column) -> Column:
    """Struct (dist, seq, id, t) of the nearest segment; ties to the smallest seq."""

    def with_t(s):
        return F.struct(
            s["ax"].alias("ax"), s["ay"].alias("ay"), s["bx"].alias("bx"), s["by"].alias("by"),
            s["seq"].alias("seq"), s["id"].alias("id"),
            projection(x, y, s["ax"], s["ay"], s["bx"], s["by"]).alias("t"),
        )

    def one(s):
        t = s["t"]
        qx = s["ax"] + t * (s["bx"] - s["ax"])
        qy = s["ay"] + t * (s["by"] - s["ay"])
        return F.struct(F.hypot(x - qx, y - qy).alias("dist"), s["seq"].alias("seq"), s["id"].alias("id"), t.alias("t"))

    # the projection is computed once per segment, then reused for the distance
    return F.array_min(F.transform(F.transform(seg_arr, with_t), one))


DEFAULT_CELL_M = 10.0
# ticks lie on the roads, so edge matching uses small cells: a handful of candidate segments
# per tick, and only ticks more than a cell away from every road scan the whole map
EDGE_CELL_M = 2.0


def _cell(v: Column, cell_m: float) -> Column:
    return F.floor(v / F.lit(cell_m)).cast("long")


def _ring(cx: Column, cy: Column) -> Column:
    """The 3 x 3 block of cells around (cx, cy)."""
    return F.explode(
        F.array(*[F.struct((cx + dx).alias("cx"), (cy + dy).alias("cy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    )


def node_cells(nodes: DataFrame, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """Per map cell, the nodes of its 3 x 3 block: every node within ``cell_m`` of a point
    in the cell is among them."""
    n = nodes.select(
        _ring(_cell(F.col("x"), cell_m), _cell(F.col("y"), cell_m)).alias("c"),
        F.struct("x", "y", "seq", "id").alias("node"),
    )
    return n.groupBy(F.col("c.cx").alias("_cx"), F.col("c.cy").alias("_cy")).agg(F.collect_list("node").alias("_cand"))


def segment_cells(nodes: DataFrame, edges: DataFrame, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """Per map cell, the segments within ``cell_m`` of it, and few others."""
    e = usable_edges(nodes, edges)
    x0, x1 = _cell(F.least("ax", "bx"), cell_m), _cell(F.greatest("ax", "bx"), cell_m)
    y0, y1 = _cell(F.least("ay", "by"), cell_m), _cell(F.greatest("ay", "by"), cell_m)
    seg = F.struct("ax", "ay", "bx", "by", "seq", "id").alias("seg")
    covered = e.select(
        seg, F.explode(F.sequence(x0 - 1, x1 + 1)).alias("_cx"), F.sequence(y0 - 1, y1 + 1).alias("_ys")
    ).select("seg", "_cx", F.explode("_ys").alias("_cy"))
    if math.isfinite(cell_m):
        # a diagonal road's bounding box holds many cells that the road doesn't come near
        x, y = (F.col("_cx") + 0.5) * cell_m, (F.col("_cy") + 0.5) * cell_m
        a = [F.col(f"seg.{end}") for end in ("ax", "ay", "bx", "by")]
        t = projection(x, y, *a)
        away = F.hypot(x - a[0] - t * (a[2] - a[0]), y - a[1] - t * (a[3] - a[1]))
        covered = covered.filter(away <= 1.71 * cell_m)  # half a cell's diagonal and cell_m
    return covered.groupBy("_cx", "_cy").agg(F.collect_list("seg").alias("_cand"))


def _with_candidates(points: DataFrame, cells: DataFrame, x: Column, y: Column, cell_m: float) -> DataFrame:
    """``points`` with the candidates of their cell; Spark chooses how to join."""
    p = points.withColumn("_pcx", _cell(x, cell_m)).withColumn("_pcy", _cell(y, cell_m))
    return p.join(cells, (p["_pcx"] == cells["_cx"]) & (p["_pcy"] == cells["_cy"]), "left")


def _nearest_on_map(
    points: DataFrame, x: Column, y: Column, nodes: DataFrame, cells_of, nearest, cell_m: float, wanted: Column | None = None
) -> DataFrame:
    """``points`` with ``_near``, the result of ``nearest`` over the whole map.

    ``cells_of(size)`` lists per cell what may lie within ``size`` of a point in it. A result
    no farther than that is final; other points go on to wider cells, and the last cell is
    the whole plane. Points for which ``wanted`` isn't true get null.
    """
    wanted = F.lit(True) if wanted is None else F.coalesce(wanted, F.lit(False))
    width = max((w or 0.0 for w in nodes.agg(F.max("x") - F.min("x"), F.max("y") - F.min("y")).first()), default=0.0)
    sizes = [cell_m]
    while sizes[-1] * WIDER < width:
        sizes.append(sizes[-1] * WIDER)
    # wider cells have fewer entries, so the first table's size is a bound for all
    entries = cells_of(cell_m).agg(F.sum(F.size("_cand"))).first()[0] or 0
    for i, size in enumerate([*sizes, float("inf")]):
        cells = cells_of(size)
        todo = wanted if i == 0 else wanted & F.col("_near").isNull()
        # points that are done get keys of no cell, spread so that a shuffle stays even
        keyed = points.withColumn("_pcx", F.when(todo, _cell(x, size)).otherwise(F.xxhash64(x, y, "ts")))
        keyed = keyed.withColumn("_pcy", _cell(y, size))
        met = keyed.join(
            F.broadcast(cells) if entries <= BROADCAST_ENTRIES else cells,
            (F.col("_pcx") == F.col("_cx")) & (F.col("_pcy") == F.col("_cy")),
            "left",
        )
        met = met.withColumn("_found", F.when(todo & F.col("_cand").isNotNull(), nearest(x, y, F.col("_cand"))))
        final = F.when(F.col("_found.dist") <= size, F.col("_found"))
        points = met.withColumn("_near", final if i == 0 else F.coalesce("_near", final)).drop(
            "_pcx", "_pcy", "_cx", "_cy", "_cand", "_found"
        )
    return points


def snap_to_node(telemetry: DataFrame, nodes: DataFrame, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    x, y = clean("x"), clean("y")
    pts = telemetry.select("ts", "robot_id", "run_id", "x", "y").filter(x.isNotNull() & y.isNotNull())
    near = _nearest_on_map(pts, x, y, nodes, lambda size: node_cells(nodes, size), nearest_node, cell_m)
    return near.select(
        "ts", "robot_id", "run_id", "x", "y", F.col("_near.id").alias("node_id"), F.col("_near.dist").alias("dist")
    )


def snap_to_edge(telemetry: DataFrame, nodes: DataFrame, edges: DataFrame, cell_m: float = EDGE_CELL_M) -> DataFrame:
    x, y = F.col("_x"), F.col("_y")
    pts = telemetry.select("ts", "robot_id", "run_id", clean("x").alias("_x"), clean("y").alias("_y"))
    pts = pts.filter(x.isNotNull() & y.isNotNull())
    near = _nearest_on_map(pts, x, y, nodes, lambda size: segment_cells(nodes, edges, size), nearest_segment, cell_m)
    return near.select(
        "ts", "robot_id", "run_id",
        F.col("_near.id").alias("edge_id"), F.col("_near.t").alias("t"), F.col("_near.dist").alias("dist"),
    )


def goal_targets(telemetry: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct goal nodes that exist on the map."""
    goals = telemetry.select(F.col("goal_node").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return goals.join(nodes.select("id"), "id")


def distance_to_goal(
    telemetry: DataFrame, nodes: DataFrame, edges: DataFrame, dist: DataFrame | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Remaining road distance from each tick's position on its edge to its goal node.

    On a known edge (u, v) of declared length L, with t the clamped projection of the
    position, the result is min(t*L + D(u, goal), (1-t)*L + D(v, goal)) over reachable
    ends; on a null or unknown edge it is D(nearest node, goal). ``dist`` holds
    (src, dst, dist) with dst the goal; by default it is computed for the goal nodes only.
    """
    keep = keep or ["ts", "robot_id", "run_id"]
    if dist is None:
        dist = shortest_distances(nodes, edges, targets=goal_targets(telemetry, nodes))
    e = usable_edges(nodes, edges).select(
        F.col("id").alias("_edge"), F.col("from").alias("_u"), F.col("to").alias("_v"),
        "ax", "ay", "bx", "by", F.col("length").alias("_L"),
    )
    node_ids = nodes.select(F.col("id").alias("_goal_known"))
    x, y = clean("x"), clean("y")
    t = telemetry.select(*keep, "x", "y", "goal_node", "current_edge")
    t = t.join(node_ids, t["goal_node"] == node_ids["_goal_known"], "left")
    t = t.join(e, t["current_edge"] == e["_edge"], "left")
    on_edge = F.col("_edge").isNotNull()
    t = _nearest_on_map(
        t, x, y, nodes, lambda size: node_cells(nodes, size), nearest_node, DEFAULT_CELL_M, wanted=~on_edge
    )
    t = t.withColumn("_t", F.when(on_edge, projection(x, y, F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))))
    t = t.withColumn("_a", F.when(on_edge, F.col("_u")).otherwise(F.col("_near.id")))
    t = t.withColumn("_b", F.when(on_edge, F.col("_v")))
    da = dist.select(F.col("src").alias("_a"), F.col("dst").alias("goal_node"), F.col("dist").alias("_da"))
    db = dist.select(F.col("src").alias("_b"), F.col("dst").alias("goal_node"), F.col("dist").alias("_db"))
    t = t.join(da, ["_a", "goal_node"], "left").join(db, ["_b", "goal_node"], "left")
    via_a = F.when(on_edge, F.col("_t") * F.col("_L") + F.col("_da")).otherwise(F.col("_da"))
    via_b = F.when(on_edge, (1 - F.col("_t")) * F.col("_L") + F.col("_db"))
    valid = x.isNotNull() & y.isNotNull() & F.col("goal_node").isNotNull() & F.col("_goal_known").isNotNull()
    d = F.when(valid, F.least(via_a, via_b))
    return t.select(*keep, d.alias("dist_to_goal"))


def mission_legs(missions: DataFrame, roster: DataFrame, nodes: DataFrame) -> DataFrame:
    """Legs between consecutive known nodes of each mission, from the robot's start node."""
    starts = roster.select(F.col("run_id").alias("_r_run"), F.col("robot_id").alias("_r_robot"), "start_node")
    m = missions.join(
        starts, missions["run_id"].eqNullSafe(starts["_r_run"]) & (missions["robot_id"] == starts["_r_robot"]), "left"
    )
    seq = F.concat(F.array("start_node"), F.coalesce("goal_sequence", F.array().cast("array<string>")))
    steps = m.select("run_id", "robot_id", F.posexplode(seq).alias("pos", "node"))
    pos = nodes.select(F.col("id").alias("node"), "x", "y")
    known = steps.join(pos, "node")
    # one missions row per robot and run, so each window is one short goal list
    w = Window.partitionBy("run_id", "robot_id").orderBy("pos")
    legs = (
        known.withColumn("to_node", F.lead("node").over(w))
        .withColumn("x2", F.lead("x").over(w))
        .withColumn("y2", F.lead("y").over(w))
        .withColumn("leg_no", F.row_number().over(w).cast("int"))
        .filter(F.col("to_node").isNotNull())
    )
    dist = F.hypot(F.col("x2") - F.col("x"), F.col("y2") - F.col("y"))
    return legs.select(
        "run_id", "robot_id", "leg_no", F.col("node").alias("from_node"), "to_node",
        F.atan2(F.col("y2") - F.col("y"), F.col("x2") - F.col("x")).alias("heading"),
        dist.alias("distance"), F.greatest(F.lit(60.0), dist / 0.15 + 20).alias("budget_s"),
    )
