"""Greedy maximum coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join
from mealgrid.sources.literals import create_literal_table
from mealgrid.sources.scratch import WorkTable, materialize


def greedy_cover(coverage: DataFrame, elements: DataFrame, max_picks: int) -> DataFrame:
    """Select up to ``max_picks`` candidates, each time taking the one that covers the most uncovered weight.

    ``coverage`` has ``(candidate, need)`` pairs and ``elements`` has ``(need, weight)`` with positive
    weights. ``need`` is a low-cardinality integer ID, such as a tag or city; candidates may have high
    cardinality. Ties go to the lowest candidate, and selection stops when nothing more can be covered.
    The result has ``pick``, ``candidate``, its marginal ``gain`` and the uncovered weight as ``unmet``.
    Each iteration is one scan without a shuffle and collects only the top row to the driver.
    """
    weights = WorkTable(elements, total="coalesce(sum(weight), 0)")
    candidates = materialize(
        lookup_join(coverage, weights.rows, ["need"])
        .groupBy("candidate")
        .agg(F.expr("collect_set(struct(need, weight)) AS meets"))
    )
    uncovered_weight = weights.measured["total"]
    covered_ids = set()
    selected = []
    while uncovered_weight and len(selected) < max_picks:
        is_covered = (
            f"m.need IN ({', '.join(f'{element_id}L' for element_id in covered_ids)})"
            if covered_ids
            else "false"
        )
        gain_sql = f"aggregate(meets, 0L, (total, m) -> total + IF({is_covered}, 0, m.weight)) AS gain"
        gains = candidates.selectExpr("candidate", gain_sql, "meets.need AS needs")
        best = gains.orderBy(F.desc("gain"), "candidate").first()
        if best is None or not best.gain:
            break
        covered_ids.update(best.needs)
        uncovered_weight -= best.gain
        selected.append(
            (len(selected) + 1, best.candidate, best.gain, uncovered_weight)
        )
    candidate_type = dict(coverage.dtypes)["candidate"]
    return create_literal_table(
        coverage.sparkSession,
        selected,
        f"pick int, candidate {candidate_type}, gain bigint, unmet bigint",
    )
