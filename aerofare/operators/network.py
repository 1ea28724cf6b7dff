"""The route network observed in itineraries: components, reach, fares, hubs.

Itinerary rows are first reduced to distinct airport-to-airport edges (with
counts or lowest fares), which the network's size bounds by the number of
airports squared. Iterative algorithms then run as repeated DataFrame joins
over those edges, checkpointed to the session's checkpoint folder so their
lineage stays short and a lost executor recomputes at most one step.
"""

from pyspark.sql import DataFrame, Window, functions as F

from aerofare.functions.segments import pieces
from aerofare.operators.common import fare, one, table_job
from aerofare.sources.tables import ensure_checkpoint_dir


def segment_edges(itineraries: DataFrame) -> DataFrame:
    """One (src, dst) row per flight segment: departure piece i to arrival piece i.

    Repeats are kept so callers can weight edges; pairs with a missing piece
    give no edge.
    """
    pairs = F.arrays_zip(
        pieces(F.col("segmentsDepartureAirportCode")).alias("src"),
        pieces(F.col("segmentsArrivalAirportCode")).alias("dst"),
    )
    return (
        itineraries.select(F.explode(pairs).alias("e"))
        .select(F.col("e.src").alias("src"), F.col("e.dst").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def route_network_components(itineraries: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Connected airport networks; each airport is labelled with the smallest
    code in its network, and the network's size.

    Edges are the segment pairs plus each (origin, destination) pair, with
    direction ignored. Labels propagate as the minimum over neighbours until
    no label changes; the number of rounds is the network's diameter.
    """
    seg = segment_edges(itineraries)
    od = itineraries.select(
        F.col("startingAirport").alias("src"), F.col("destinationAirport").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    directed = seg.unionByName(od).distinct()
    edges = _checkpoint(
        directed.unionByName(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    labels = _checkpoint(
        edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    )
    for _ in range(max_rounds):
        offered = edges.join(labels, edges["src"] == labels["node"]).select(
            edges["dst"].alias("node"), labels["label"]
        )
        updated = _checkpoint(
            labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        )
        changed = (
            updated.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(one()).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport_code"),
        F.col("label").alias("component"),
        "component_size",
    )


def reachable_airports_within_stops(itineraries: DataFrame, max_segments: int = 3) -> DataFrame:
    """Airports reachable from each airport over observed segments, with the
    fewest segments needed (1 to ``max_segments``)."""
    edges = segment_edges(itineraries).distinct()
    step = edges.select(F.col("src").alias("via"), F.col("dst").alias("next"))
    frontier = edges.select(F.col("src").alias("origin"), F.col("dst").alias("destination"))
    reached = frontier.withColumn("n", F.lit(1))
    for n in range(2, max_segments + 1):
        frontier = (
            frontier.join(step, F.col("destination") == F.col("via"))
            .select("origin", F.col("next").alias("destination"))
            .distinct()
        )
        reached = reached.unionByName(frontier.withColumn("n", F.lit(n)))
    return (
        reached.where(F.col("origin") != F.col("destination"))
        .groupBy("origin", "destination")
        .agg(F.min("n").cast("int").alias("min_segments"))
    )


REACHABLE_AIRPORTS_WITHIN_STOPS_SQL = """
WITH RECURSIVE p AS (
  SELECT unnest(string_split(segmentsDepartureAirportCode, '||')) AS s,
         unnest(string_split(segmentsArrivalAirportCode, '||')) AS d
  FROM itineraries),
e AS (SELECT DISTINCT s, d FROM p WHERE s IS NOT NULL AND d IS NOT NULL),
r1 AS (SELECT s AS o, d, 1 AS n FROM e),
r2 AS (SELECT DISTINCT r1.o, e.d, 2 AS n FROM r1 JOIN e ON r1.d = e.s),
r3 AS (SELECT DISTINCT r2.o, e.d, 3 AS n FROM r2 JOIN e ON r2.d = e.s),
a AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3)
SELECT o AS origin, d AS destination, CAST(min(n) AS INTEGER) AS min_segments
FROM a WHERE o <> d GROUP BY 1, 2
"""


def cheapest_connection_fares(itineraries: DataFrame, max_flights: int = 3) -> DataFrame:
    """Cheapest chain of nonstop fares between airports with 1 to ``max_flights``
    flights, and the fewest flights among chains with that cost.

    An edge is a route with a priced nonstop row; its cost is the lowest such
    fare. Costs are extended one flight at a time (min-plus products over the
    edge table), keeping the cheapest cost per (origin, last airport) at
    each length.
    """
    edges = (
        itineraries.where(F.col("isNonStop") & F.col("totalFare").isNotNull())
        .groupBy(F.col("startingAirport").alias("src"), F.col("destinationAirport").alias("dst"))
        .agg(F.min(fare()).alias("cost"))
    )
    step = edges.select(
        F.col("src").alias("via"), F.col("dst").alias("next"), F.col("cost").alias("leg_cost")
    )
    level = edges.select(
        F.col("src").alias("origin"), F.col("dst").alias("destination"), "cost"
    )
    best = level.withColumn("n", F.lit(1))
    for n in range(2, max_flights + 1):
        level = (
            level.join(step, F.col("destination") == F.col("via"))
            .select("origin", F.col("next").alias("destination"),
                    (F.col("cost") + F.col("leg_cost")).alias("cost"))
            .groupBy("origin", "destination")
            .agg(F.min("cost").alias("cost"))
        )
        best = best.unionByName(level.withColumn("n", F.lit(n)))
    top = F.min(F.struct(F.col("cost"), F.col("n")))
    return (
        best.where(F.col("origin") != F.col("destination"))
        .groupBy("origin", "destination")
        .agg(top.alias("b"))
        .select(
            "origin", "destination",
            F.col("b.cost").alias("cheapest_cost"),
            F.col("b.n").cast("int").alias("n_flights"),
        )
    )


CHEAPEST_CONNECTION_FARES_SQL = """
WITH e AS (
  SELECT startingAirport AS s, destinationAirport AS d, min(CAST(totalFare AS DOUBLE)) AS c
  FROM itineraries WHERE isNonStop AND totalFare IS NOT NULL GROUP BY 1, 2),
l1 AS (SELECT s AS o, d, c FROM e),
l2 AS (SELECT l1.o, e.d, min(l1.c + e.c) AS c FROM l1 JOIN e ON l1.d = e.s GROUP BY 1, 2),
l3 AS (SELECT l2.o, e.d, min(l2.c + e.c) AS c FROM l2 JOIN e ON l2.d = e.s GROUP BY 1, 2),
a AS (SELECT o, d, c, 1 AS n FROM l1 UNION ALL SELECT o, d, c, 2 FROM l2
      UNION ALL SELECT o, d, c, 3 FROM l3)
SELECT o AS origin, d AS destination, min(c) AS cheapest_cost,
       CAST(arg_min(n, (c, n)) AS INTEGER) AS n_flights
FROM a WHERE o <> d GROUP BY 1, 2
"""


def airport_hub_rank(
    itineraries: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_iterations: int = 1000,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of airports over segment edges weighted by occurrences.

    Mass from airports without outgoing edges is spread evenly over all
    airports. That fixed point is proportional to the fixed point of
    x = (1 - d)/N + d * P x, which drops the dangling mass instead of spreading
    it, so each step is a single join over the previous scores with no
    global sum. Steps run ``check_every`` at a time between checkpoints until
    the summed absolute change of a block is below ``tolerance``; the scores
    are normalized to sum 1 at the end.
    """
    spark = itineraries.sparkSession
    weights = segment_edges(itineraries).groupBy("src", "dst").agg(F.count(one()).alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = _checkpoint(
        weights.select(F.col("src").alias("node"))
        .unionByName(weights.select(F.col("dst").alias("node")))
        .distinct()
    )
    count = nodes.count()
    if count == 0:
        return spark.createDataFrame([], "airport_code string, score double, rank int")
    links = _checkpoint(
        weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    base = (1.0 - damping) / count
    x = _checkpoint(nodes.select("node", F.lit(1.0 / count).alias("x")))

    def step(scores):
        inflow = (
            links.join(scores.select(F.col("node").alias("src"), "x"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("inflow"))
        )
        return nodes.join(inflow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x")
        )

    done = 0
    while done < max_iterations:
        previous = x
        for _ in range(check_every):
            x = step(x)
        x = _checkpoint(x)
        done += check_every
        delta = (
            x.join(previous.select("node", F.col("x").alias("old")), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        if delta is None or delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {done} iterations")
    total = x.agg(F.sum("x")).scalar()
    ordered = x.select(F.col("node").alias("airport_code"), (F.col("x") / total).alias("score"))
    return ordered.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("score"), F.asc("airport_code"))).cast("int"),
    )


route_network_components_job = table_job(route_network_components)
reachable_airports_within_stops_job = table_job(reachable_airports_within_stops)
cheapest_connection_fares_job = table_job(cheapest_connection_fares)
airport_hub_rank_job = table_job(airport_hub_rank)
