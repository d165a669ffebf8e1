"""Multi-source shortest paths with a hop limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.sources.scratch import WorkTable, materialize


def shortest_routes(origins: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Return the best route to each reachable ``node``: lowest ``length``, then fewest ``legs``, then lowest ``origin``.

    ``origins`` has ``(node, origin)`` and ``edges`` has ``(node, next_node, length)`` with integer
    lengths. Each iteration joins only the routes that improved in the previous one.
    """
    adjacency = materialize(edges.select("node", "next_node", "length"))
    candidates = origins.selectExpr(
        "node", "struct(0L AS length, 0 AS legs, origin) AS route"
    )
    routes = None
    for hops in range(max_hops + 1):
        previous_routes = routes
        best_routes = candidates.groupBy("node").agg(F.expr("min(route) AS route"))
        routes = WorkTable(best_routes, improved=f"count_if(route.legs = {hops})")
        if previous_routes:
            previous_routes.discard()
        if not routes.measured["improved"]:
            break
        frontier = routes.rows.where(f"route.legs = {hops}").join(adjacency, "node")
        extended_route_sql = (
            f"struct(route.length + length AS length, {hops + 1} AS legs, route.origin)"
        )
        candidates = routes.rows.union(
            frontier.selectExpr("next_node", extended_route_sql)
        )
    return routes.rows.select("node", "route.*")
