"""Near-duplicate detection using an exact metric-space join on the Jaccard distance of word shingles.

The join follows Quickjoin (Jacox and Samet, 2008) and its distributed variants (Silva and Reed, 2012;
Das Sarma, He and Chaudhuri, 2014). Pivots partition a region into Voronoi regions, documents near a
boundary are replicated into the adjacent region's window, and the subregions are joined recursively:
in further Spark passes while they are too large for a task, and within a task after that. The
initial regions are the neighbourhoods from :mod:`mealgrid.llm.shingles`.

No pivot can split a large, dense cluster of near duplicates. Its core, within half the join radius of its
centre, is a clique by the triangle inequality. The rest is split into blocks, and each pair of blocks is
compared in a task. Tasks never emit matching pairs, only one row per document with its link count.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.llm.arrays import Ragged, is_run_start
from mealgrid.llm.shingles import build_sets_with_neighbourhoods
from mealgrid.llm.voronoi import (
    NUM_PIVOTS,
    MAX_SPLIT_COST_RATIO,
    Members,
    in_core,
    links,
    regions,
    merge_components,
)
from mealgrid.operators.components import connected_components
from mealgrid.operators.ranking import first_per_group
from mealgrid.operators.sizing import shuffle_partitions
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import WorkTable, materialize

_MEMBER_COLUMNS = ("region", "node", "copies", "size", "weight", "items", "tags")
_LINKS_SCHEMA = "node long, leader long, links long"
# A member's weight is its shingle count. This lower bound also limits the number of rows per task.
_MIN_WEIGHT = 256


def _with_tag(tags: Column, condition: Column, reason: Column) -> Column:
    """Append a hash of the region and ``reason`` to ``tags`` where ``condition`` is true."""
    return F.when(
        condition, F.array_append(tags, F.xxhash64("region", reason))
    ).otherwise(tags)


def _find_oversized_regions(members: DataFrame, task_shingles: int) -> WorkTable:
    """Return the regions too large for one task, with the number of ``blocks`` each needs at half a task per block."""
    region_stats = members.groupBy("region").agg(
        F.sum("weight").alias("load"), F.count("*").alias("members")
    )
    oversized = region_stats.where(f"load > {task_shingles} AND members > 2")
    return WorkTable(
        oversized.selectExpr("region", f"ceil(2 * load / {task_shingles}) AS blocks"),
        regions="count(*)",
    )


def _assign_voronoi_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each member's primary Voronoi region (``home``), all its subregions (``parts``) and an ``is_core`` flag."""
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("region", "node", "items"))
    )
    pivots = materialize(
        members.withColumn("rank", rank).where(f"rank <= {NUM_PIVOTS}")
    )
    pivots = pivots.selectExpr(
        "region",
        "explode(sequence(0, blocks - 1)) AS block",
        "rank",
        "size",
        "items",
        "tags",
    )

    def assign_block(block: pa.Table, block_pivots: pa.Table) -> pa.Table:
        block_members = Members.of(block)
        centres = Members.of(block_pivots.sort_by("rank"))
        home_regions, is_replica = regions(block_members, centres, threshold)
        row_indices, subregions = np.nonzero(
            is_replica | (home_regions[:, None] == np.arange(is_replica.shape[1]))
        )
        # Core links are counted in bulk, so exclude tagged members to avoid double counting across regions.
        is_core = in_core(block_members, centres, threshold) & (
            block_members.tags.lengths == 0
        )
        new_columns = {
            "home": home_regions,
            "parts": Ragged.from_rows(subregions, row_indices, len(block)).to_lists(),
            "is_core": is_core,
        }
        return pa.table(
            [*block.columns, *new_columns.values()], [*block.column_names, *new_columns]
        )

    by_block = members.groupBy("region", "block").cogroup(
        pivots.groupBy("region", "block")
    )
    output_schema = f"{members.schema.toNullable().toDDL()}, home long, parts array<long>, is_core boolean"
    assigned = materialize(by_block.applyInArrow(assign_block, output_schema))
    return assigned.withColumn(
        "tags", _with_tag(F.col("tags"), F.col("is_core"), F.lit("core"))
    )


def _core_links(assigned: DataFrame) -> DataFrame:
    """Return ``node``, ``leader`` and ``links`` for each core member."""
    core_members = assigned.where("is_core").select("region", "node", "copies")
    totals = materialize(
        core_members.groupBy("region").agg(
            F.min("node").alias("leader"), F.sum("copies").alias("total")
        )
    )
    return lookup_join(core_members, totals, ["region"]).selectExpr(
        "node", "leader", "total - copies AS links"
    )


def _with_split_decision(assigned: DataFrame) -> DataFrame:
    """Add a ``pays`` flag indicating whether splitting the member's region eliminates enough candidate pairs."""
    by_subregion = assigned.select(
        "region", "home", "is_core", F.explode("parts").alias("part")
    ).groupBy("region", "part")
    subregion_stats = by_subregion.agg(
        F.expr("pow(count(*), 2) - pow(count_if(is_core), 2) AS pairs"),
        F.expr("count_if(part = home) AS members"),
        F.expr("count_if(part = home AND is_core) AS core"),
    )
    should_split = F.expr(
        f"sum(pairs) < {MAX_SPLIT_COST_RATIO} * (pow(sum(members), 2) - pow(sum(core), 2)) AS pays"
    )
    return lookup_join(
        assigned,
        materialize(subregion_stats.groupBy("region").agg(should_split)),
        ["region"],
    )


def _split_into_block_pairs(members: DataFrame, task_shingles: int) -> DataFrame:
    """Split each region into one subregion per block pair. Same-block members are compared only in the self-pair.

    Members sharing a region's most frequent tag need no comparison with each other. They are placed in
    the last blocks, which are paired only with the blocks without that tag.
    """
    tags = members.select(
        "region", "weight", F.explode(F.array_append("tags", F.lit(None))).alias("tag")
    )
    tag_weights = materialize(
        tags.groupBy("region", "tag").agg(F.sum("weight").alias("load"))
    )
    top_tags = first_per_group(
        tag_weights.where("tag IS NOT NULL"), ["region"], [F.desc("load"), "tag"]
    )
    layout = (
        tag_weights.where("tag IS NULL")
        .selectExpr("region", "load AS whole")
        .join(top_tags, "region", "left")
    )
    layout = layout.fillna({"load": 0}).selectExpr(
        "region",
        "tag",
        f"ceil(2 * (whole - load) / {task_shingles}) open",
        f"ceil(2 * load / {task_shingles}) settled",
    )
    hash_sql = "xxhash64(node, region)"
    block = F.expr(
        f"IF(array_contains(tags, tag), open + pmod({hash_sql}, settled), pmod({hash_sql}, open)) AS block"
    )
    by_block = lookup_join(members, materialize(layout), ["region"]).groupBy(
        "region", "open", "settled", block
    )
    other_blocks_sql = (
        "IF(open = 0, array(), sequence(0, open - 1 + IF(block < open, settled, 0)))"
    )
    block_pairs = by_block.agg(
        F.collect_list(F.struct(*_MEMBER_COLUMNS[1:])).alias("members")
    )
    block_pairs = block_pairs.selectExpr("*", f"explode({other_blocks_sql}) AS other")

    def add_side_tag(member: Column) -> Column:
        side = F.expr("IF(block < other, 'lower', 'upper')")
        return member.withField(
            "tags", _with_tag(member["tags"], F.expr("block <> other"), side)
        )

    return block_pairs.select(
        F.expr(
            "xxhash64(region, least(block, other), greatest(block, other)) AS region"
        ),
        F.transform("members", add_side_tag).alias("members"),
    )


def _split_to_size(
    members: DataFrame, threshold: Fraction, task_shingles: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions level by level until each fits in a task.

    Returns rows holding a ``region`` and a subset of its ``members``, and the core links found at each level.
    """
    singleton_array = F.array(F.struct(*_MEMBER_COLUMNS[1:])).alias("members")
    region_dfs, core_link_dfs = [], []
    while (oversized := _find_oversized_regions(members, task_shingles)).measured[
        "regions"
    ]:
        members = lookup_join(members, oversized.rows, ["region"], "left")
        region_dfs.append(
            members.where("blocks IS NULL").select("region", singleton_array)
        )

        oversized_members = members.where("blocks IS NOT NULL").withColumn(
            "block", F.expr("pmod(xxhash64(node, region), blocks)")
        )
        assigned = _assign_voronoi_regions(oversized_members, threshold)
        core_link_dfs.append(_core_links(assigned))
        with_decision = _with_split_decision(assigned)
        region_dfs.append(
            _split_into_block_pairs(
                with_decision.where("NOT pays").select(*_MEMBER_COLUMNS), task_shingles
            )
        )

        split_members = with_decision.where("pays").withColumn(
            "part", F.explode("parts")
        )
        updated_tags = _with_tag(
            F.col("tags"), F.col("part") != F.col("home"), F.lit("guest")
        )
        members = split_members.withColumns(
            {"region": F.xxhash64("region", "part"), "tags": updated_tags}
        ).select(*_MEMBER_COLUMNS)
    return (
        reduce(DataFrame.union, region_dfs, members.select("region", singleton_array)),
        core_link_dfs,
    )


def _iter_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table of members per region. The input must be sorted by region."""
    current_region, buffered_batches = None, []
    for batch in batches:
        keys = batch["region"].to_numpy()
        for start, stop in pairwise([*np.flatnonzero(is_run_start(keys)), len(keys)]):
            if buffered_batches and keys[start] != current_region:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches = []
            current_region = keys[start]
            buffered_batches.append(
                pa.RecordBatch.from_struct_array(batch["members"][start:stop].flatten())
            )
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _join_region(region: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    """Self-join a region and return each linked member with its component representative and linked document count."""
    nodes = region["node"].to_numpy()
    copies = region["copies"].to_numpy()
    leaders = np.arange(len(region))
    link_counts = np.zeros(len(region), np.int64)
    for left, right in links(Members.of(region), threshold):
        leaders = merge_components(leaders, left, right)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
    linked = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": nodes[linked],
            "leader": nodes[leaders[linked]],
            "links": link_counts[linked],
        }
    )


def _find_linked_nodes(
    sets: DataFrame, threshold: Fraction, task_shingles: int
) -> DataFrame:
    """Return ``node``, ``leader`` and ``links`` for each shingle set in every region where it has links."""
    members = sets.withColumn("region", F.explode("neighbourhoods")).withColumns(
        {
            "weight": F.greatest("size", F.lit(_MIN_WEIGHT)),
            # A pair that shares several neighbourhoods is joined only in the first of them.
            "tags": F.filter(
                "neighbourhoods", lambda neighbourhood: neighbourhood < F.col("region")
            ),
        }
    )
    regions_df, core_link_dfs = _split_to_size(
        members.select(*_MEMBER_COLUMNS), threshold, task_shingles
    )

    def join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _join_region(region, threshold)
            for region in _iter_regions(batches)
            if len(region) > 1
        )

    by_region = regions_df.repartition(
        shuffle_partitions(sets), "region"
    ).sortWithinPartitions("region")
    return reduce(
        DataFrame.union,
        core_link_dfs,
        by_region.mapInArrow(join_regions, _LINKS_SCHEMA),
    )


def _shared_id_edges(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges from each ``doc_id`` with multiple distinct texts to the node of each of those texts."""
    id_flags = rows.groupBy("doc_id").agg(
        F.expr("min(xxhash64(digest)) < max(xxhash64(digest)) AS is_shared")
    )
    shared_ids = WorkTable(id_flags.where("is_shared"), ids="count(*)")
    if not shared_ids.measured["ids"]:
        return shared_ids.rows.select("doc_id", "doc_id")
    return lookup_join(
        lookup_join(rows, shared_ids.rows, ["doc_id"]), nodes, ["digest"]
    ).select("doc_id", "node")


def _min_node_per_component(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the minimum node id (``least``) in its connected component."""
    components = connected_components(edges)
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    return lookup_join(components, min_nodes, ["component"]).select("node", "least")


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    task_shingles: int = 1 << 20,
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set holds the distinct
    n-grams of ``shingle_words`` words in its full ``text``, compared by 64-bit hash; a shorter text is a single
    shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``n_links`` counts
    the other rows linked to a row, including exact duplicates, and ``component_id`` is the minimum id in its
    connected component. Each task processes about ``task_shingles`` shingles; this does not affect the result.

    A null or blank text has an empty set and no links. Rows with the same id each produce an output row,
    but count as one document for components and links. Rows with a null id cannot be referenced and
    are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    hashed_docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.when(
            F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.sha2("text", 256))
        ).alias("digest"),
        "text",
    )

    # Collapse exact duplicates into one node before the join, identified by their minimum id.
    digests = WorkTable(
        hashed_docs.select("doc_id", "digest", F.octet_length("text").alias("bytes")),
        bytes="sum(bytes)",
    )
    nonblank_docs = digests.rows.where("digest IS NOT NULL")
    nodes = nonblank_docs.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    texts = hashed_docs.withColumnRenamed("doc_id", "node")
    sets = materialize(
        build_sets_with_neighbourhoods(
            texts, nodes, digests.measured["bytes"] or 0, shingle_words, exact_threshold
        )
    )

    linked_nodes = materialize(_find_linked_nodes(sets, exact_threshold, task_shingles))
    edges = linked_nodes.selectExpr("node AS a", "leader AS b").union(
        _shared_id_edges(nonblank_docs, nodes)
    )
    # Aggregate back to one row per node, combining its set metadata, per-region link counts and component.
    node_dfs = (
        sets.select("node", "digest", "size", "copies"),
        linked_nodes.select("node", "links"),
        _min_node_per_component(edges),
    )
    by_node = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), node_dfs
    ).groupBy("node")
    node_stats = by_node.agg(
        F.expr(
            "collect_list(struct(digest, size, copies)) FILTER (WHERE digest IS NOT NULL) AS texts"
        ),
        F.expr("coalesce(max(least), node) AS component_id"),
        F.expr("coalesce(sum(links), 0) AS links"),
    )
    node_stats = materialize(
        node_stats.selectExpr("inline(texts)", "component_id", "links")
    )
    return (
        lookup_join(nonblank_docs, node_stats, ["digest"])
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "component_id",
            "copies - 1 + links AS n_links",
        )
        .union(
            digests.rows.where("digest IS NULL").selectExpr(
                "doc_id", "0L", "doc_id", "0L"
            )
        )
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`jaccard_join` component, preserving all columns.

    Ties on id are broken by ascending text. All rows with a null id are kept.
    """
    components = jaccard_join(docs, shingle_words=shingle_words, threshold=threshold)
    canonical_ids = components.where("doc_id = component_id").select("doc_id")
    canonical_docs = docs.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    ).join(canonical_ids, "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    return (
        canonical_docs.withColumn("repeat", row_number)
        .where("repeat = 1")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )
