"""Tests for the CLI and scratch data cleanup."""

from pathlib import Path

import pytest

from mealgrid.catalog import discover_jobs
from mealgrid.cli import main
from mealgrid.sources import scratch


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_run_applies_query_options_and_does_not_overwrite_output(
    spark, odd_dir, tmp_path
):
    command = [
        "run",
        "rolling_active_users",
        odd_dir,
        "--output",
        str(tmp_path / "users"),
        "--spans",
        "2",
        "3",
    ]
    main(command)
    assert spark.read.parquet(str(tmp_path / "users")).columns == [
        "activity_date",
        "users_2d",
        "users_3d",
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_run_passes_output_dir_to_load_job(spark, odd_dir, tmp_path):
    main(["run", "address_merge", odd_dir, "--output", str(tmp_path)])
    assert (tmp_path / "00000000_start" / "addresses").is_dir()


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "another-application").mkdir()
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.temporary():
        [temp_file, *_] = scratch.materialize(spark.range(3)).inputFiles()
    assert (
        str(checkpoint_dir) in temp_file
        and not Path(temp_file.removeprefix("file://")).exists()
    )
    assert materialized_df.count() == 3
    scratch.clear_scratch(spark)
    assert (
        not list(checkpoint_dir.glob("mealgrid-*"))
        and (checkpoint_dir / "another-application").exists()
    )
