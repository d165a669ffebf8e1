"""Capacity-constrained assignment of addresses to nearby suppliers.

Implements deferred acceptance (Gale and Shapley, 1962) on counts rather than individual addresses.
All addresses in a city rank suppliers identically, and suppliers break ties by lowest address id, so
each city is a *queue* of addresses ordered by id. Likewise, the suppliers at a *site* (their city)
form one sequence of *seats* (capacity slots) ordered by supplier id. An *option* tracks how many of
a city's addresses are allocated to a seat range. Each iteration processes options, whose number
scales with the geography rather than the customer count. Individual ids are compared only to break
ties in rounded distance.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.functions.geo import tenths_to_miles
from mealgrid.operators.sequences import with_position, with_previous
from mealgrid.operators.skew import (
    HotKeys,
    detect_hot_keys,
    hot_key_rows,
    detect_weighted_hot_keys,
    lookup_join,
)
from mealgrid.operators.spatial import distance_join
from mealgrid.sources.scratch import WorkTable, materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import CityLookup, with_normalized_place

# A ring groups the cities equidistant from a site. Their ties for a seat range are broken by address id.
_RING_KEYS = ["site_id", "tenths"]
_SEAT_RANGE_KEYS = [*_RING_KEYS, "first_seat"]
# An option's two bounds tighten monotonically: seats before ``taken`` are allocated to nearer cities,
# and addresses at or after position ``cutoff`` have been rejected in favour of lower ids.
_OPTION_COLUMNS = [
    "city_id",
    *_SEAT_RANGE_KEYS,
    "end_seat",
    "first_supplier",
    "is_split",
    "taken",
    "cutoff",
]
_MAX_BLOCKS = 100_000


def _assign_positions(df: DataFrame, partition_col: str, id_col: str) -> WorkTable:
    """Assign each row a ``position`` within ``partition_col``, ordered by ``id_col``."""
    df = df.select(partition_col, id_col)
    numbered = with_position(
        df, [partition_col], [id_col], "position", detect_hot_keys(df, [partition_col])
    )
    return WorkTable(numbered, rows="count(*)")


def _with_proposals(options: DataFrame, capacity: int) -> DataFrame:
    """Distribute each city's addresses over its options, best first: ``asking`` addresses from position ``start``.

    Options tied on distance are flagged ``is_tangled``, and their proposals are deferred until the sites are split.
    """
    running_window = "OVER (PARTITION BY city_id ORDER BY tenths, first_supplier ROWS UNBOUNDED PRECEDING)"
    tie_window = "OVER (PARTITION BY city_id, tenths)"
    return (
        options.selectExpr(
            "*",
            "end_seat - taken AS room",
            f"sum(end_seat - taken) {running_window} AS all_room",
        )
        .selectExpr(
            "*", f"all_room + least(0, min(cutoff - all_room) {running_window}) AS stop"
        )
        .selectExpr(
            "*",
            "lag(stop, 1, 0L) OVER (PARTITION BY city_id ORDER BY tenths, first_supplier) AS start",
        )
        .selectExpr(
            "*",
            f"""count(*) {tie_window} > 1 AND max(stop - start) {tie_window} > 0
                AND NOT min(is_split) {tie_window} AND max(end_seat) {tie_window} > {capacity} AS is_tangled""",
        )
        .selectExpr(
            *_OPTION_COLUMNS,
            "start",
            "is_tangled",
            "IF(is_tangled, 0, stop - start) AS asking",
        )
    )


def _allocate_capacity(proposals: DataFrame) -> DataFrame:
    """Allocate each site's seats by ascending distance and compute each option's remaining capacity (``room``).

    Proposals to an unsplit site are summed. The few to a split site are capped at the end of their seat range.
    """
    nearer_window = "OVER (PARTITION BY site_id ORDER BY tenths RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    split_proposal = "IF(is_split AND asking > 0, struct(tenths, taken, end_seat, asking, whole), NULL)"
    taken_by_splits = """aggregate(sort_array(filter(splits, s -> s.tenths < tenths)), 0L,
        (n, s) -> greatest(n, least(s.end_seat, greatest(s.whole + n, s.taken) + s.asking) - s.whole))"""
    return (
        proposals.selectExpr(
            "*", f"coalesce(sum(IF(is_split, 0, asking)) {nearer_window}, 0) AS whole"
        )
        .selectExpr(
            "*", f"collect_list({split_proposal}) OVER (PARTITION BY site_id) AS splits"
        )
        .withColumn(
            "taken",
            F.expr(
                f"greatest(taken, whole + IF(size(splits) = 0, 0, {taken_by_splits}))"
            ),
        )
        .selectExpr(
            *proposals.columns,
            "greatest(end_seat - taken, 0) AS room",
            "least(asking, room) AS fitting",
        )
        .selectExpr(
            "*",
            f"sum(fitting) OVER (PARTITION BY {', '.join(_SEAT_RANGE_KEYS)}) AS all_fitting",
        )
    )


class _StableMatcher:
    """Iterative deferred-acceptance solver that matches addresses to suppliers."""

    def __init__(self, queues: WorkTable, suppliers: WorkTable):
        self.capacity = -(
            -queues.measured["rows"] // max(suppliers.measured["rows"], 1)
        )
        self.block_size = max(64, queues.measured["rows"] // _MAX_BLOCKS)
        self.queues = queues.rows
        self.suppliers = suppliers.rows

    def opening_options(self, points: DataFrame, miles: float) -> DataFrame:
        """Build the initial options: one per city-site pair within ``miles``, with no rejections."""
        cities = (
            self.queues.groupBy("city_id")
            .agg(F.expr("count(*) AS cutoff"))
            .join(points, "city_id")
        )
        sites = (
            self.suppliers.groupBy("site_id")
            .agg(
                F.expr(f"count(*) * {self.capacity} AS end_seat"),
                F.expr("min(supplier_id) AS first_supplier"),
            )
            .join(points.toDF("site_id", "point"), "site_id")
        )
        city_site_pairs = distance_join(cities, materialize(sites), miles)
        return city_site_pairs.selectExpr(
            "*", "0L AS first_seat", "0L AS taken", "false AS is_split"
        )

    def settle(self, options: DataFrame) -> WorkTable:
        """Run proposal and rejection rounds until the matching converges."""
        state = None
        while True:
            allocations = _allocate_capacity(_with_proposals(options, self.capacity))
            previous_state = state
            state = WorkTable(
                allocations.where("room > 0 OR asking > 0 OR is_tangled"),
                overflows="count_if(asking > room)",
                contests="count_if(all_fitting > room)",
                tangles="count_if(is_tangled)",
                longest_line="coalesce(max(all_fitting), 0)",
            )
            if previous_state:
                previous_state.discard()
            if not any(
                state.measured[metric]
                for metric in ("overflows", "contests", "tangles")
            ):
                return state
            options = (
                self._with_cutoffs(state) if state.measured["contests"] else state.rows
            ).select(*_OPTION_COLUMNS)
            if state.measured["tangles"]:
                options = self._untangled(options, state.rows)
            options = options.where("taken < end_seat")

    def _in_line(self, state: WorkTable, options: DataFrame) -> DataFrame:
        """Expand each option into the addresses that fit, ranked by id within the seat range as ``turn``."""
        blocks = f"sequence(start div {self.block_size}, (start + fitting - 1) div {self.block_size})"
        option_blocks = options.where("fitting > 0").selectExpr(
            "city_id",
            *_SEAT_RANGE_KEYS,
            "taken",
            "room",
            "start",
            "fitting",
            f"explode({blocks}) AS block",
        )
        queues = self.queues.selectExpr("*", f"position div {self.block_size} AS block")
        candidates = lookup_join(queues, option_blocks, ["city_id", "block"]).where(
            "position - start BETWEEN 0 AND fitting - 1"
        )
        is_skewed = state.measured["longest_line"] >= hot_key_rows(options)
        hot_keys = (
            detect_weighted_hot_keys(options, _SEAT_RANGE_KEYS, "fitting")
            if is_skewed
            else HotKeys()
        )
        return with_position(
            candidates, _SEAT_RANGE_KEYS, ["address_id"], "turn", hot_keys
        )

    def _with_cutoffs(self, state: WorkTable) -> DataFrame:
        """Lower ``cutoff`` to reject the highest address ids where equidistant cities oversubscribe a seat range."""
        rejections = (
            self._in_line(state, state.rows.where("all_fitting > room"))
            .groupBy("city_id", *_SEAT_RANGE_KEYS)
            .agg(F.expr("min(IF(turn >= room, position, NULL)) AS first_refused"))
        )
        joined = lookup_join(
            state.rows,
            rejections,
            ["city_id", *_SEAT_RANGE_KEYS],
            "left",
            bounded_by=state.rows,
        )
        return joined.withColumn("cutoff", F.least("cutoff", "first_refused"))

    def _untangled(self, options: DataFrame, allocations: DataFrame) -> DataFrame:
        """Split the seat ranges of available sites that are equidistant from a city.

        The city ranks their suppliers by id, which can interleave the sites. Seats are therefore split
        wherever the next supplier id belongs to another site, and each resulting range becomes an option.
        """
        rings = (
            allocations.where("is_tangled OR is_split")
            .groupBy(*_RING_KEYS)
            .agg(F.expr("max(end_seat) AS seats"))
        )
        hot_keys = detect_weighted_hot_keys(
            rings, ["tenths"], f"seats / {self.capacity}"
        )
        ring_suppliers = lookup_join(self.suppliers, rings, ["site_id"])
        boundaries = (
            with_previous(
                ring_suppliers,
                ["tenths"],
                ["supplier_id"],
                F.col("site_id"),
                "previous_site",
                hot_keys,
            )
            .where("NOT site_id <=> previous_site")
            .selectExpr(
                *_RING_KEYS, "supplier_id", f"position * {self.capacity} AS cut"
            )
            .withColumn(
                "next_cut",
                F.lead("cut").over(Window.partitionBy(*_RING_KEYS).orderBy("cut")),
            )
        )
        updates = {
            "first_supplier": F.greatest("first_supplier", "supplier_id"),
            "first_seat": F.greatest("first_seat", "cut"),
            "taken": F.greatest("taken", "cut"),
            "end_seat": F.least("end_seat", "next_cut"),
            "is_split": F.isnotnull("cut"),
        }
        return (
            lookup_join(options, materialize(boundaries), _RING_KEYS, "left")
            .withColumns(updates)
            .select(*_OPTION_COLUMNS)
        )

    def assignments(self, final_state: WorkTable) -> DataFrame:
        """Expand the converged counts to one row per address. Unmatched addresses have a null supplier."""
        seats = self._in_line(final_state, final_state.rows).selectExpr(
            "address_id", *_RING_KEYS, f"(taken + turn) div {self.capacity} AS position"
        )
        matched = seats.join(self.suppliers, ["site_id", "position"]).select(
            "address_id", "supplier_id", "tenths"
        )
        match_counts = final_state.rows.groupBy("city_id").agg(
            F.expr("sum(fitting) AS served")
        )
        unmatched = lookup_join(self.queues, match_counts, ["city_id"], "left").where(
            "position >= coalesce(served, 0)"
        )
        return matched.unionByName(
            unmatched.select("address_id"), allowMissingColumns=True
        )


def capacity_supplier_assignment(
    spark: SparkSession, data_dir: str, *, miles: float = 150.0
) -> DataFrame:
    """Return the stable matching of geocoded addresses to geocoded suppliers within ``miles``.

    Each supplier's capacity is an equal share of all addresses, rounded up. Both sides prefer the
    shorter rounded distance, then the lower id. The result is the unique matching with no blocking
    pair (an address and supplier that prefer each other to their matches). Addresses may be unmatched.
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    # Co-located cities are interchangeable, so merge them into one queue and one site under the lowest city id.
    min_city_id = F.min("city_id").over(Window.partitionBy("point"))
    places = materialize(city_lookup.located_cities.withColumn("city_id", min_city_id))
    addresses = city_lookup.attach(
        with_normalized_place(tables["customer_address"]), places
    )
    suppliers = city_lookup.attach(
        with_normalized_place(
            tables["supplier_info"], "supplier_city", "supplier_state"
        ),
        places,
    )
    matcher = _StableMatcher(
        _assign_positions(addresses, "city_id", "address_id"),
        _assign_positions(
            suppliers.withColumnRenamed("city_id", "site_id"), "site_id", "supplier_id"
        ),
    )
    points = places.select("city_id", "point").distinct()
    final_state = matcher.settle(matcher.opening_options(points, miles))
    return matcher.assignments(final_state).select(
        "address_id", "supplier_id", tenths_to_miles("tenths").alias("miles")
    )
