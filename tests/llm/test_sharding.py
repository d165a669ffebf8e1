import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mealgrid.llm.queries import document_shards
from mealgrid.llm.sharding import (
    Rack,
    Region,
    Shard,
    assign_shards,
    build_balanced_tree,
    placement,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    sample_dir,
    settings,
    to_tuples,
)

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *trees):
    shard_columns = (
        placement(F.col("id"), tree)["shard"].alias(f"under_{i}")
        for i, tree in enumerate(trees)
    )
    return to_tuples(spark.range(NUM_KEYS).select(*shard_columns))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distribution_matches_weights_and_rebalancing_stays_within_subtree(spark):
    east = Region(
        "east", [Rack("a", [Shard(0), Shard(1, 3)]), Rack("b", [Shard(2)], 0.5)], 3
    )
    west = Region("west", [Rack("a", [Shard(3), Shard(4)])])
    reweighted_east = replace(
        east, racks=[east.racks[0], replace(east.racks[1], weight=1)]
    )
    assignments = collect_shard_assignments(
        spark, [east, west], [west, reweighted_east]
    )
    shares = {
        shard: count / NUM_KEYS
        for shard, count in Counter(before for before, _ in assignments).items()
    }
    assert shares == pytest.approx(
        {0: 1 / 8, 1: 3 / 8, 2: 1 / 4, 3: 1 / 8, 4: 1 / 8}, abs=0.012
    )
    assert {move for move in assignments if move[0] != move[1]} == {(0, 2), (1, 2)}


@pytest.mark.parametrize("count", [1, 2, 3, 4, 40])
def test_adding_shard_moves_rows_only_to_new_shard(spark, count):
    assignments = collect_shard_assignments(
        spark, build_balanced_tree(count), build_balanced_tree(count + 1)
    )
    assert {before for before, _ in assignments} == set(range(count))
    assert {after for before, after in assignments if before != after} == {count}


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 30),
        *[(7, "again")] * 150,
        *[(None, None)] * 5,
        (-1, "long " * 500_000),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows), "shard", "row", "draw", "slice", "a.b"
    )
    assigned_df = assign_shards(docs, build_balanced_tree(6))
    assert assigned_df.columns == [
        "doc_id",
        "text",
        "row",
        "draw",
        "slice",
        "a.b",
        "region",
        "rack",
        "shard",
        "slot",
    ]
    assignments = to_tuples(assigned_df.select("doc_id", "shard", "slot"))
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        write_shards(
            assign_shards(docs.repartition(5), build_balanced_tree(6)),
            str(tmp_path / "shards"),
        )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.select("doc_id", "shard", "slot"), assignments)
    assert_same_rows(stored_df.select("doc_id", "text"), rows)
    assert_contiguous_slots(stored_df.drop("text").collect())


@pytest.mark.parametrize(
    "racks",
    [
        [],
        [Rack("a", [])],
        [Rack("a", [Shard(0, 0)])],
        [Rack("a", [Shard(0), Shard(0)])],
    ],
)
def test_rejects_invalid_trees(spark, racks):
    with pytest.raises(ValueError):
        placement(F.lit(1), [Region("r", racks)])


def test_document_shards_on_sample_data(spark):
    result = document_shards(spark, sample_dir("sf0.1"))
    assert result.drop("region", "rack").schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    assert "Python" not in physical_plan(
        result
    ) and "SinglePartition" not in physical_plan(result)
    rows = result.collect()
    docs = read_sample_rows("sf0.1", "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert all(190 < size < 310 for size in Counter(row.shard for row in rows).values())
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_handles_empty_table_and_null_text(spark, tmp_path, rows):
    result = document_shards(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(
        result.select("size", "text_crc32", "slot"), [(16, 0, 0)] * len(rows)
    )
