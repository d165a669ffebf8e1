"""Tests for the column profile's per-task workload and edge case counts. All rows are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq

from mealgrid.plans.audits import columns
from mealgrid.sources.tables import Tables
from tests.support import assert_same_rows, physical_plan, settings


def test_value_counts_use_single_scan_and_one_grouping_column_per_type(spark, odd_dir):
    plan = physical_plan(
        columns._value_counts(Tables(spark, odd_dir)["website_activity"], "log")
    )
    assert plan.count("FileScan") == 1
    assert [len(key.split(",")) for key in re.findall(r"keys=\[(.*?)\]", plan)] == [
        4,
        4,
    ]


def test_partitions_scale_with_table_size_without_changing_caller_config(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    value_counts = columns._value_counts
    monkeypatch.setattr(
        columns,
        "_value_counts",
        lambda df, name: captured_dfs.append(df) or value_counts(df, name),
    )
    monkeypatch.setattr(columns, "_BYTES_PER_TASK", 16_384)
    path = tmp_path / "ids.parquet"
    pq.write_table(pa.table({"id": range(100_000)}), path, row_group_size=1000)
    with settings(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.caseSensitive": "true",
        },
    ):
        original_conf = spark.conf.getAll
        profile = columns.source_column_profile(spark, str(tmp_path), tables=("ids",))
        assert spark.conf.getAll == original_conf and profile.sparkSession is spark
    assert_same_rows(profile, [("ids", "id", 100_000, 0, 100_000, 1, None, None)])
    profile_conf = captured_dfs[0].sparkSession.conf
    num_tasks = path.stat().st_size // 16_384
    assert (
        captured_dfs[0].rdd.getNumPartitions()
        >= int(profile_conf.get("spark.sql.shuffle.partitions"))
        == num_tasks
    )
    assert profile_conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "4096"
    assert profile_conf.get("spark.sql.caseSensitive") == "true"


def test_profiles_nulls_duplicates_nested_values_and_empty_table(spark, tmp_path):
    edge_case_table = pa.table(
        {
            "position": [1, 1, 2, None, None],
            "same.type": [1, 2, 3, 4, 5],
            "value_0": [0.0, -0.0, float("nan"), float("nan"), None],
            "it's text": ["a", " A", "a", " ", None],
            "no text": pa.array([None] * 5, pa.string()),
            "list": [[], [None], [None], [1], None],
            "point": [{"x": None}, {"x": 0.0}, {"x": -0.0}, None, None],
        }
    )
    pq.write_table(edge_case_table, tmp_path / "odd.parquet")
    pq.write_table(
        edge_case_table.select(["position", "no text"]).slice(0, 0),
        tmp_path / "empty.parquet",
    )
    assert_same_rows(
        columns.source_column_profile(spark, str(tmp_path), tables=("odd", "empty")),
        [
            ("odd", "position", 5, 2, 2, 2, None, None),
            ("odd", "same.type", 5, 0, 5, 1, None, None),
            ("odd", "value_0", 5, 1, 2, 2, None, None),
            ("odd", "it's text", 5, 1, 3, 2, 1, 2),
            ("odd", "no text", 5, 5, 0, 0, 0, 0),
            ("odd", "list", 5, 1, 3, 2, None, None),
            ("odd", "point", 5, 2, 2, 2, None, None),
            ("empty", "position", 0, 0, 0, 0, None, None),
            ("empty", "no text", 0, 0, 0, 0, 0, 0),
        ],
    )
