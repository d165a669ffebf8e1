"""Test streaming jobs with out-of-order events, small micro-batches, crash recovery and batch replay."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from mealgrid.catalog import discover_jobs
from mealgrid.loads.incremental import IncrementalJob
from mealgrid.sources.tables import BYTES_PER_BATCH_SETTING
from mealgrid.streaming.attribution import stream_search_attribution
from mealgrid.streaming.ingest import ActivityIngest, stream_activity_ingest
from mealgrid.streaming.visits import stream_user_visits
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    select,
    settings,
    write_file,
    write_tables,
)

STREAMS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
MIDNIGHT = datetime(2025, 1, 2)


@pytest.mark.parametrize("job", STREAMS.values(), ids=list(STREAMS))
def test_results_are_unaffected_by_batching_and_replay(
    spark, tmp_path, monkeypatch, job
):
    rows = generate_edge_case_rows(seed=2)
    feeds = {
        table: rows.pop(table) for table in ("website_activity", "address_updates")
    }
    data_dir = write_tables(tmp_path / "data", **rows)
    output_dir = str(tmp_path / "output")

    def write_parts(*parts):
        for table, feed in feeds.items():
            shuffled = Random(0).sample(feed, len(feed))
            for part in parts:
                write_file(
                    Path(data_dir, f"{table}.parquet", f"part-{part}.parquet"),
                    table,
                    shuffled[part::3],
                )

    original_apply = IncrementalJob.apply

    def fail_before_checkpoint_commit(self, batch_df, label):
        original_apply(self, batch_df, label)
        if label == "stream-1":
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(IncrementalJob, "batches_per_snapshot", 1)
    with settings(spark, {BYTES_PER_BATCH_SETTING: "1"}):
        write_parts(0, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(IncrementalJob, "apply", fail_before_checkpoint_commit)
            job(spark, data_dir, output_dir)
        write_parts(2)
        monkeypatch.undo()
        assert_matches_sql(job(spark, data_dir, output_dir), job, data_dir)
    assert len(list(Path(output_dir).glob("*_stream-*"))) == 3


@pytest.fixture
def after_arrival(spark, tmp_path):
    """Return a helper that writes a file of (event ID, minutes after midnight, event type) rows and runs a job."""

    def write_events_and_run(job, *events):
        rows = [
            (
                n,
                "s",
                1,
                MIDNIGHT + timedelta(minutes=offset),
                f'{{"event":"{name}"}}',
                MIDNIGHT,
            )
            for n, offset, name in events
        ]
        write_file(
            tmp_path / "website_activity.parquet" / f"{events[0][0]}.parquet",
            "website_activity",
            rows,
        )
        return job(spark, str(tmp_path), str(tmp_path / "output"))

    return write_events_and_run


def test_late_event_merges_visits_at_exact_thirty_minute_gap(after_arrival):
    before = MIDNIGHT - timedelta(minutes=30)
    after = MIDNIGHT + timedelta(minutes=30)
    separate_visits = after_arrival(stream_user_visits, (1, -30, "x"), (2, 30, "x"))
    assert_same_rows(separate_visits, [(1, before, before, 1), (1, after, after, 1)])
    assert_same_rows(
        after_arrival(stream_user_visits, (3, 0, "x"), (2, 30, "x")),
        [(1, before, after, 3)],
    )


def test_late_search_from_previous_day_updates_attribution(after_arrival):
    view = ("s", 1, MIDNIGHT + timedelta(minutes=5))
    assert_same_rows(
        after_arrival(stream_search_attribution, (1, 5, "view_recipe")),
        [(*view, None, None)],
    )
    expected = [(*view, 3, MIDNIGHT - timedelta(minutes=5))]
    assert_same_rows(
        after_arrival(stream_search_attribution, (3, -5, "search"), (4, 6, "search")),
        expected,
    )
    assert_same_rows(
        after_arrival(stream_search_attribution, (2, -5, "search")), expected
    )


def test_invalid_rows_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    stream_activity_ingest(spark, odd_dir, str(tmp_path))
    invalid_rows = select(
        odd_dir,
        "SELECT * FROM event_fields WHERE is_malformed OR event_timestamp IS NULL",
    )
    assert_same_rows(
        ActivityIngest(spark, str(tmp_path)).quarantine(),
        [row[:6] for row in invalid_rows],
    )


def test_raises_when_batches_exist_without_checkpoint(spark, odd_dir, tmp_path):
    (tmp_path / "00000000_stream-0").mkdir()
    with pytest.raises(FileNotFoundError, match="_stream is gone"):
        stream_user_visits(spark, odd_dir, str(tmp_path))
