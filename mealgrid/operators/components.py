"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import WorkTable, materialize


def _to_undirected(edges: DataFrame) -> WorkTable:
    symmetric_edges = edges.where("a <> b").selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    return WorkTable(symmetric_edges.distinct(), edges="count(*)")


def _choose_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest seeded hash among itself and its neighbours.

    Seed 0 orders by node id instead, so a star graph centred on its lowest id contracts in one iteration.
    """
    node_rank, neighbour_rank = (
        f"xxhash64({node}, {seed})" if seed else node for node in "ab"
    )
    lowest_neighbour = f"min_by(b, {neighbour_rank})"
    is_own_leader = f"{node_rank} < min({neighbour_rank})"
    return (
        graph.groupBy("a")
        .agg(F.expr(f"IF({is_own_leader}, a, {lowest_neighbour})"))
        .toDF("node", "leader")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, skew_reference: DataFrame
) -> DataFrame:
    """Map ``column`` through ``labels``. ``skew_reference`` must also have that column and be cheap to read."""
    joined = lookup_join(
        df, labels.toDF(column, "_label"), [column], "left", skewed_like=skew_reference
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another by the undirected edges ``(a, b)``.

    A component's id is an arbitrary one of its nodes. Each iteration merges the nodes that share
    a leader, shrinking the graph by a constant factor regardless of topology. Even a long chain needs
    few iterations, and their total cost is little more than that of the first. The result is materialized.
    """
    graph = _to_undirected(edges)
    leader_mappings = []
    while graph.measured["edges"]:
        previous_graph = graph
        leaders = materialize(_choose_leaders(graph.rows, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        graph = _to_undirected(
            _relabel(
                _relabel(previous_graph.rows, "a", leaders, previous_graph.rows),
                "b",
                leaders,
                previous_graph.rows,
            )
        )
        previous_graph.discard()

    labels = leader_mappings.pop() if leader_mappings else graph.rows
    for leaders in reversed(leader_mappings):
        labels = materialize(_relabel(leaders, "leader", labels, leaders))
    return labels.toDF("node", "component")
