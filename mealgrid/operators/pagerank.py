"""Weighted PageRank with a guaranteed relative error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.skew import detect_hot_keys, lookup_join, salted_join
from mealgrid.sources.scratch import WorkTable, materialize

_STEPS_PER_TABLE = 5
_RELAY_NODE = -1


def _transition_probabilities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge's transition probability, plus a zero-probability self-loop for every node.

    Dangling nodes link to a virtual relay node that links to every node. This conserves the total mass,
    so the iteration converges quickly, and needs one edge per node instead of one per pair.
    """
    out_weights = edges.groupBy("source").agg(F.expr("sum(weight) AS total"))
    edges_with_totals = lookup_join(edges, out_weights, ["source"], bounded_by=nodes)
    dangling_nodes = nodes.selectExpr("node AS source").join(
        out_weights, "source", "left_anti"
    )
    relay_targets = nodes.withColumn("nodes", nodes.selectExpr("count(*)").scalar())
    return (
        edges_with_totals.selectExpr("source", "target", "weight / total AS chance")
        .union(dangling_nodes.selectExpr("source", f"{_RELAY_NODE}L", "1D"))
        .union(relay_targets.selectExpr(f"{_RELAY_NODE}L", "node", "1 / nodes"))
        .union(nodes.selectExpr("node", "node", "0D"))
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` (a non-negative integer) from ``(source, target, weight)`` edges.

    Scores sum to 1, and each has a relative error of at most ``tolerance``: once no node's mass changes
    by more than a given fraction of the per-node teleport mass, that fraction also bounds the relative
    error of every node's mass.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "PageRank settles only with a damping from 0 to below 1 and a positive tolerance"
        )
    transitions = materialize(_transition_probabilities(nodes, edges))
    hot_keys = detect_hot_keys(transitions, ["source"])
    teleport_prob = 1 - damping
    new_mass = F.expr(
        f"IF(target = {_RELAY_NODE}, 0, {teleport_prob}D) + {damping}D * sum(chance * mass) AS mass"
    )
    old_mass = F.expr("max(IF(source = target, mass, NULL)) AS old_mass")
    # The average mass lost per node is held by the relay node and will be redistributed in the next iteration.
    max_delta_sql = "coalesce(max(abs(mass - old_mass)) + abs(avg(mass - old_mass)), 0)"

    masses = nodes.selectExpr("node AS target", "1D AS mass")
    checkpoint = None
    while True:
        for _ in range(_STEPS_PER_TABLE):
            sources = masses.selectExpr("target AS source", "mass")
            contributions = salted_join(
                transitions, sources.hint("shuffle_hash"), ["source"], "inner", hot_keys
            )
            masses = contributions.groupBy("target").agg(new_mass, old_mass)
        previous_checkpoint = checkpoint
        checkpoint = WorkTable(masses, change=max_delta_sql)
        if previous_checkpoint:
            previous_checkpoint.discard()
        masses = checkpoint.rows
        # Reserve half of the tolerance for the error in the total used to normalize the masses.
        if checkpoint.measured["change"] <= teleport_prob * tolerance / (2 + tolerance):
            break
    node_masses = masses.where(f"target <> {_RELAY_NODE}")
    return node_masses.withColumn(
        "total", node_masses.selectExpr("sum(mass)").scalar()
    ).selectExpr("target AS node", "mass / total AS score")
