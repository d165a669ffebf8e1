"""Sharding by hierarchical weighted rendezvous hashing, as in CRUSH (Weil et al., 2006). Uses only SQL functions.

A key is routed from region to rack to shard. At each level every child is scored as ``ln(u) / weight``,
where ``u`` is a hash of the key and the child's name. The highest score wins, with probability
proportional to the weight. Scores are independent of other nodes, so adding, removing or reweighting
a node moves keys only into or out of that node, and nothing moves outside its parent.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.operators.sizing import shuffle_partitions

_TREE_TYPE = """array<struct<name: string, weight: double, racks:
    array<struct<name: string, weight: double, shards: array<struct<name: int, weight: double>>>>>>"""
_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class Shard:
    """A leaf node, identified by its shard number. As at every level, its weight is relative to its siblings."""

    name: int
    weight: float = 1.0


@dataclass(frozen=True)
class Rack:
    """A weighted group of shards in the same rack."""

    name: str
    shards: Sequence[Shard]
    weight: float = 1.0


@dataclass(frozen=True)
class Region:
    """A weighted group of racks in the same region."""

    name: str
    racks: Sequence[Rack]
    weight: float = 1.0


def build_balanced_tree(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 2
) -> list[Region]:
    """Assign shards ``0, 1, ...`` round-robin to the racks of equally weighted regions, omitting empty racks.

    Adding a shard moves rows only into the new shard. The expected row count is the same for all shards
    when every rack has the same number of shards.
    """
    n_racks = n_regions * racks_per_region

    def build_rack(rack_id: int) -> Rack:
        return Rack(
            f"rack-{rack_id}",
            [Shard(shard) for shard in range(rack_id, n_shards, n_racks)],
        )

    return [
        Region(
            f"region-{region}",
            [
                build_rack(rack_id)
                for rack_id in range(region, min(n_racks, n_shards), n_regions)
            ],
        )
        for region in range(min(n_regions, n_shards))
    ]


def _validate_and_count_shards(tree: Sequence[Region]) -> int:
    """Validate that the tree maps every key to exactly one shard, and return the shard count."""
    racks = [rack for region in tree for rack in region.racks]
    shards = [shard for rack in racks for shard in rack.shards]
    for nodes in (
        tree,
        shards,
        *(region.racks for region in tree),
        *(rack.shards for rack in racks),
    ):
        if not nodes or len({node.name for node in nodes}) < len(nodes):
            raise ValueError(
                "every level of the tree needs nodes, and their names must differ"
            )
        if not all(0 < node.weight < math.inf for node in nodes):
            raise ValueError("weights must be positive and finite")
    return len(shards)


def _uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def _choose_weighted_child(children: Column, level: str, key: Column) -> Column:
    scores = F.transform(
        children,
        lambda child: F.ln(_uniform_hash(F.lit(level), child["name"], key))
        / child["weight"],
    )
    return F.get(
        children, F.array_position(scores, F.array_max(scores)).cast("int") - 1
    )


def placement(key: Column, tree: Sequence[Region]) -> Column:
    """Return a struct of the ``region``, ``rack`` and ``shard`` for a key. Null is treated like any other key."""
    _validate_and_count_shards(tree)
    regions = F.parse_json(F.lit(json.dumps([asdict(region) for region in tree]))).cast(
        _TREE_TYPE
    )

    def place_in_region(region: Column) -> Column:
        def place_in_rack(rack: Column) -> Column:
            shard = _choose_weighted_child(rack["shards"], "shard", key)
            return F.struct(
                region["name"].alias("region"),
                rack["name"].alias("rack"),
                shard["name"].alias("shard"),
            )

        return F.transform(
            F.array(_choose_weighted_child(region["racks"], "rack", key)), place_in_rack
        )[0]

    # Transforming a one-element array binds the chosen node to a lambda variable, so it is evaluated only once.
    return F.transform(
        F.array(_choose_weighted_child(regions, "region", key)), place_in_region
    )[0]


def assign_shards(
    docs: DataFrame,
    tree: Sequence[Region],
    key_col: str = "doc_id",
    shuffle_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    The shard depends only on the key and the tree, so rows with the same key (including null) are co-located.
    Slots number a shard's rows consecutively from 0, ordered by a hash of the key and the ``shuffle_by``
    columns; set ``shuffle_by`` if keys may be heavily skewed. Rows that tie on all of these columns get
    consecutive slots. Other columns do not affect the assignment, and empty input gives an empty result.

    No task processes a whole shard: each hash range is numbered separately, then offset by the row count
    of the preceding ranges.
    """
    n_slices = math.ceil(
        _SLICES_PER_TASK * shuffle_partitions(docs) / _validate_and_count_shards(tree)
    )
    sort_cols = [F.col(f"row.{name}") for name in (key_col, *shuffle_by)]
    rows = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(placement(F.col(key_col), tree)))
    )
    rows = rows.withColumn("draw", _uniform_hash(F.lit("slot"), *sort_cols)).withColumn(
        "slice", F.floor(F.col("draw") * n_slices)
    )

    counts = rows.groupBy("shard", "slice").count()
    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    # Safe to broadcast: at most one row per shard and slice, regardless of table size.
    offsets = counts.select("shard", "slice", slice_offset.alias("before")).hint(
        "broadcast"
    )

    position = (
        F.row_number().over(
            Window.partitionBy("shard", "slice").orderBy("draw", *sort_cols)
        )
        - 1
    )
    numbered = rows.withColumn("position", position).join(
        offsets, ["shard", "slice"], "left"
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.drop("region", "rack", "shard", "slot").columns
    ]
    return numbered.select(
        *input_cols,
        "region",
        "rack",
        "shard",
        (F.col("before") + F.col("position")).alias("slot"),
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output as Parquet partitioned by ``region=/rack=/shard=``, one slot range per file."""
    partition_cols = ("region", "rack", "shard")
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        *partition_cols, "slot"
    )
    ordered.write.partitionBy(*partition_cols).parquet(output_dir)
