"""Tests for load job output, failure recovery and idempotent reruns."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from mealgrid.loads import account_purge, activity_table, publishing
from mealgrid.loads.account_purge import IncompletePurgeError, closed_account_purge
from mealgrid.loads.activity_table import StaleLoadError, activity_table_load
from mealgrid.loads.addresses import address_merge
from mealgrid.loads.daily_report import daily_session_report_incremental
from mealgrid.loads.publishing import publish_reports
from mealgrid.loads.report_runs import report_runs_from_settings
from mealgrid.loads.store import Store, StoredTable
from mealgrid.plans.reports.daily_sessions import daily_session_report
from mealgrid.sources import scratch
from mealgrid.sources.literals import create_literal_table
from mealgrid.sources.tables import SchemaMismatch, Tables
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    select,
    settings,
    to_tuples,
    write_file,
    write_tables,
)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def stop(*_):
    raise RuntimeError("stopped by the test")


class TestPublishing:
    def test_resumed_run_recomputes_only_failed_report(
        self, spark, odd_dir, tmp_path, monkeypatch
    ):
        def build_failing_report(session, _):
            return session.range(0, 8, 1, 8).selectExpr(
                "IF(id < 7, id, raise_error('stopped by the test'))"
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setitem(
                publishing.REPORTS, "daily_session_report", build_failing_report
            )
            publish_reports(spark, odd_dir, str(tmp_path))
        assert {
            path.name for path in tmp_path.iterdir()
        } == publishing.REPORTS.keys() - {"daily_session_report"}

        mtimes_before = get_file_mtimes(tmp_path)
        assert_matches_sql(
            publish_reports(spark, odd_dir, str(tmp_path)), publish_reports, odd_dir
        )
        assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
        for name, report in publishing.REPORTS.items():
            assert_matches_sql(
                spark.read.parquet(str(tmp_path / name)), report, odd_dir
            )

    def test_writes_nothing_on_input_schema_mismatch(self, spark, tmp_path):
        data_dir = write_tables(tmp_path / "data")
        write_file(
            tmp_path / "data" / "lineitem.parquet" / "part-0.parquet", "orders", []
        )
        with pytest.raises(
            SchemaMismatch,
            match="lineitem: column l_orderkey should be bigint but is missing",
        ):
            publish_reports(spark, data_dir, str(tmp_path / "output"))
        assert not (tmp_path / "output").exists()


def test_narrower_stored_types_are_accepted_and_widened(spark, tmp_path):
    schema = "o_orderkey int, o_custkey int, o_totalprice float, o_orderdate date, o_orderpriority string"
    create_literal_table(
        spark, [(1, 2, 0.5, date(1998, 8, 2), "x")], schema
    ).write.parquet(str(tmp_path / "orders.parquet"))
    tables = Tables(spark, str(tmp_path))
    tables.validate("orders")
    assert to_tuples(tables["orders"]) == [(1, 2, 0.5, datetime(1998, 8, 2), "x")]


def test_activity_load_is_exactly_once_across_failure_and_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write = activity_table._write_load
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(
            activity_table, "_write_load", lambda *args: stop(original_write(*args))
        )
        activity_table_load(spark, odd_dir, str(tmp_path))
    assert not get_file_mtimes(tmp_path)

    activity_table_load(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(
        activity_table_load(spark, odd_dir, str(tmp_path)), activity_table_load, odd_dir
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (tmp_path / "activity" / "events" / "event_date=2025-03-09").is_dir()
    outputs = (
        to_tuples(spark.read.parquet(str(tmp_path / "activity" / name)))
        for name in ("events", "quarantine")
    )
    assert_same_rows(
        [row[:6] for rows in outputs for row in rows],
        select(odd_dir, "SELECT * FROM website_activity"),
    )


def test_activity_load_writes_valid_rows_once_and_rereads_only_rejects(
    spark, odd_dir, tmp_path, monkeypatch
):
    written_files = []
    plans = []
    original_materialize = scratch.materialize

    def spy_materialize(*args, **kwargs):
        df = original_materialize(*args, **kwargs)
        written_files.extend(Path(file).parts[-2:] for file in df.inputFiles())
        plans.append(physical_plan(df.where("outcome <> 'loaded'")))
        return df

    monkeypatch.setattr(scratch, "materialize", spy_materialize)
    activity_table_load(spark, odd_dir, str(tmp_path))
    event_files = {
        file.parts[-2:]
        for file in (tmp_path / "activity" / "events").rglob("*.parquet")
    }
    assert event_files and event_files < set(written_files)
    assert "PartitionFilters: [isnotnull(outcome" in plans[0]


@pytest.mark.parametrize(
    "kept",
    [slice(0), slice(1), slice(2, None), slice(None)],
    ids=["none", "good", "bad", "all"],
)
def test_activity_load_always_writes_both_tables_with_expected_columns(
    spark, tmp_path, kept
):
    # The sessions and payloads are synthetic.
    ts = datetime(2025, 3, 9, 2, 30)
    payload = '{"event":"view_recipe","page":"recipe","recipe_id":"*r1*"}'
    rows = [
        (1, "s", None, ts, payload, ts, "loaded"),
        (1, "s", None, ts, payload, ts, "repeated"),
        (1, "s", 7, ts, None, datetime(2025, 1, 1), "bad_payload"),
        (2, None, 7, ts, payload, ts, "no_session"),
        (3, None, None, None, "", ts, "no_timestamp"),
    ][kept]
    data_dir = write_tables(tmp_path, website_activity=[row[:-1] for row in rows])
    output_dir = tmp_path / "activity"
    assert_matches_sql(
        activity_table_load(spark, data_dir, str(tmp_path)),
        activity_table_load,
        data_dir,
    )
    assert {
        table_dir.name: (table_dir / "_SUCCESS").exists()
        for table_dir in output_dir.iterdir()
    } == {
        "events": True,
        "quarantine": True,
    }
    assert_same_rows(
        spark.read.parquet(str(output_dir / "quarantine")),
        [row for row in rows if row[-1] != "loaded"],
    )
    expected_events = [
        (*row[:-1], "view_recipe", "recipe", "r1", ts.date())
        for row in rows
        if row[-1] == "loaded"
    ]
    assert len(list((output_dir / "events").rglob("*.parquet"))) == len(expected_events)
    if expected_events:
        assert_same_rows(
            spark.read.parquet(str(output_dir / "events")), expected_events
        )


def test_activity_load_raises_if_source_changed_since_load(spark, tmp_path):
    first, second = (
        (n, "s", 1, datetime(2025, 1, 1), "{}", datetime(2025, 1, 1)) for n in (1, 2)
    )
    activity_table_load(
        spark,
        write_tables(tmp_path, website_activity=[first]),
        str(tmp_path / "output"),
    )
    for rows in ([first, second], [first, first], [second]):
        with pytest.raises(StaleLoadError):
            activity_table_load(
                spark,
                write_tables(tmp_path, website_activity=rows),
                str(tmp_path / "output"),
            )


class TestPurge:
    def test_removes_only_closed_accounts_and_is_idempotent(
        self, spark, odd_dir, tmp_path
    ):
        assert closed_account_purge(spark, odd_dir, str(tmp_path)).count() > 0
        purged = Tables(spark, str(tmp_path / "purged"))
        source_rows = generate_edge_case_rows(seed=1)
        purged_rows = {
            name: to_tuples(purged[name])
            for name in source_rows
            if Path(purged.path(name)).exists()
        }
        copy_dir = write_tables(tmp_path / "copy", **source_rows | purged_rows)
        assert len(purged_rows) == 4 and closed_account_purge(spark, copy_dir).isEmpty()
        assert_matches_sql(
            daily_session_report(spark, copy_dir), daily_session_report, odd_dir
        )
        retain_predicate = "customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customer_data)"
        for table in ("address_merge", "customer_survey"):
            expected = select(
                odd_dir, f"SELECT * FROM {table} WHERE {retain_predicate}"
            )
            assert_same_rows(select(copy_dir, f"SELECT * FROM {table}"), expected)

    @pytest.mark.parametrize(
        "fault", [lambda df: df, lambda df: df.limit(0)], ids=["keeps all", "loses all"]
    )
    def test_invalid_output_is_not_published(
        self, spark, odd_dir, tmp_path, monkeypatch, fault
    ):
        monkeypatch.setattr(
            account_purge, "_purged", lambda table, df, closed_accounts: fault(df)
        )
        with pytest.raises(IncompletePurgeError):
            closed_account_purge(spark, odd_dir, str(tmp_path))
        assert not get_file_mtimes(tmp_path)


class TestReportRuns:
    ORDERS, IMPACTED = {"report": "urgent_orders_report"}, {
        "report": "impacted_customers_report"
    }

    def test_output_is_reused_only_when_settings_match(self, spark, odd_dir, tmp_path):
        def run_and_count_rows(limit):
            runs = json.dumps({"latest": self.ORDERS | {"customers": limit}})
            return (
                report_runs_from_settings(spark, odd_dir, str(tmp_path), runs=runs)
                .first()
                .row_count
            )

        assert [run_and_count_rows(1), run_and_count_rows(2)] == [1, 2]
        mtimes_before = get_file_mtimes(tmp_path)
        assert run_and_count_rows(1) == 1 and get_file_mtimes(tmp_path) == mtimes_before
        settings_df = spark.read.json(f"{tmp_path}/latest/*/settings").select(
            "customers", "segment"
        )
        assert_same_rows(settings_df, [(1, "AUTOMOBILE"), (2, "AUTOMOBILE")])

    def test_control_total_is_null_without_hubs(self, spark, odd_dir):
        [row] = report_runs_from_settings(
            spark, odd_dir, runs={"plain": self.IMPACTED | {"hubs": {}}}
        ).collect()
        assert row.row_count > 0 and (row.column_count, row.control_total) == (4, None)

    @pytest.mark.parametrize(
        "run",
        [
            {"../up": ORDERS},
            {"bad": {"report": "other"}},
            {"bad": ORDERS | {"hubs": {}}},
            {"bad": ORDERS | {"customers": "5"}},
            {"bad": IMPACTED | {"regions": {"KY": "concord"}}},
            {"bad": IMPACTED | {"hubs": {"customer_name": ["GARY", "IN"]}}},
        ],
    )
    def test_rejects_invalid_settings_before_writing(
        self, spark, odd_dir, tmp_path, run
    ):
        with pytest.raises(ValueError):
            report_runs_from_settings(
                spark, odd_dir, str(tmp_path), runs={"good": self.ORDERS} | run
            )
        assert not get_file_mtimes(tmp_path)


def test_late_arriving_address_updates_do_not_overwrite_newer_ones(
    spark, odd_dir, tmp_path
):
    rows = generate_edge_case_rows(seed=1)
    newest_first = sorted(
        rows["address_updates"], key=lambda update: (update[6], update[0]), reverse=True
    )
    for run, batch in enumerate(
        [newest_first[:50], newest_first[40:], newest_first[40:]]
    ):
        data_dir = write_tables(
            tmp_path / str(run),
            customer_address=rows["customer_address"],
            address_updates=batch,
        )
        merged_df = address_merge(spark, data_dir, str(tmp_path / "output"))
    assert_matches_sql(merged_df, address_merge, odd_dir)


def test_incremental_report_requires_only_newly_ingested_events(spark, tmp_path):
    def run_daily_load(day, *views):
        payload = '{"recipe_id":"r"}'
        loaded_at = datetime(2025, 1, day)
        rows = [
            (1, session, None, datetime(2025, 1, event_day), payload, loaded_at)
            for session, event_day in views
        ]
        data_dir = write_tables(tmp_path / str(day), website_activity=rows)
        report_df = daily_session_report_incremental(
            spark, data_dir, str(tmp_path / "output")
        )
        return sorted(
            (row[0].day, row[1], row[2], row[5]) for row in to_tuples(report_df)
        )

    assert run_daily_load(5, ("a", 2), ("b", 3), ("c", 4)) == [
        (day, 1, 0, "inserted") for day in (2, 3, 4)
    ]
    expected_after_late_events = [
        (1, 1, 86400, "inserted"),
        (3, 1, 86400, "updated"),
        (4, 1, 0, "unchanged"),
    ]
    assert run_daily_load(6, ("a", 1), ("b", 4)) == expected_after_late_events
    assert run_daily_load(6, ("a", 1), ("b", 4)) == expected_after_late_events
    assert [row[3] for row in run_daily_load(7, ("d", 2))] == [
        "unchanged",
        "inserted",
        "unchanged",
        "unchanged",
    ]


def test_incremental_report_handles_partially_loaded_day(spark, tmp_path):
    def make_event(session, load_day, hour):
        return (
            1,
            session,
            None,
            datetime(2025, 1, 5, hour),
            '{"recipe_id":"r"}',
            datetime(2025, 1, load_day, hour),
        )

    morning = [make_event("a", 5, 8)]
    evening = [make_event("b", 5, 20), make_event("a", 5, 8), make_event("c", 5, 7)]
    next_day = [make_event("a", 5, 23), make_event("d", 6, 1)]
    events, output_dir = [], tmp_path / "output"
    for batch in (morning, evening, next_day):
        events += batch
        data_dir = write_tables(tmp_path / "data", website_activity=events)
        report_df = daily_session_report_incremental(spark, data_dir, str(output_dir))
        assert_matches_sql(
            report_df.drop("merge_action"), daily_session_report, data_dir
        )
        mtimes_before = get_file_mtimes(output_dir)
        assert_same_rows(
            daily_session_report_incremental(spark, data_dir, str(output_dir)),
            to_tuples(report_df),
        )
        assert get_file_mtimes(output_dir) == mtimes_before


class TestStore:
    PRICES = StoredTable(
        "prices",
        "day date, item string, price int",
        key=["day", "item"],
        dated_by="day",
    )

    @pytest.fixture
    def store(self, spark, tmp_path):
        store = Store(spark, str(tmp_path))
        for i, (day, price) in enumerate([(1, 10), (9, 20), (1, 30)]):
            with store.new_batch(f"load-{i}") as batch:
                batch.write(
                    self.PRICES,
                    create_literal_table(
                        spark, [(date(2025, 1, day), None, price)], self.PRICES.schema
                    ),
                )
        return store

    def test_read_by_date_prunes_other_partitions(self, store):
        df = store.read(self.PRICES, dates=[date(2025, 1, 9)])
        assert [row.price for row in df.collect()] == [20]
        assert all("load-1" in path for path in df.inputFiles())

    def test_compaction_supersedes_only_fragmented_partitions_and_deletes_no_files(
        self, store, tmp_path
    ):
        mtimes_before = get_file_mtimes(tmp_path)
        rows = to_tuples(store.read(self.PRICES))
        store.compact([self.PRICES], most_parts=1)
        assert_same_rows(store.read(self.PRICES), rows)
        assert [path.rpartition("/")[2] for path in store.superseded(self.PRICES)] == [
            "part_date=2025-01-01"
        ] * 2
        assert mtimes_before.items() < get_file_mtimes(tmp_path).items()

    def test_unkeyed_rows_are_rewritten_once_per_compaction_level(
        self, spark, tmp_path
    ):
        store = Store(spark, str(tmp_path))
        table = StoredTable("numbers", "id long")
        for i in range(13):
            with store.new_batch(f"load-{i}") as batch:
                batch.write(table, spark.range(i, i + 1))
            store.compact([table], most_parts=2)
        assert_same_rows(store.read(table).select("id"), [(i,) for i in range(13)])
        assert (
            len({path.rpartition("/")[0] for path in store.read(table).inputFiles()})
            == 3
        )
        assert spark.read.parquet(f"{tmp_path}/*/numbers").count() == 13 + 3 + 3 + 9 + 3

    def test_small_upsert_to_large_table_uses_broadcast_join(self, spark, tmp_path):
        store = Store(spark, str(tmp_path))
        day = date(2025, 1, 1)
        for label, num_items, price in [("all", 50_000, 1), ("few", 3, 2)]:
            df = spark.range(num_items).selectExpr(
                f"DATE '{day}' AS day", "string(nullif(id, 0)) AS item"
            )
            with store.new_batch(label) as batch:
                batch.write(self.PRICES, df.selectExpr("*", f"{price} AS price"))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
            current_df = store.read(self.PRICES)
            assert "LeftAnti, BuildRight" in physical_plan(current_df)
            assert_same_rows(current_df.groupBy("price").count(), [(1, 49_997), (2, 3)])

    def test_rejects_tables_without_date_partitions(self, spark, tmp_path):
        (tmp_path / "00000000_load" / "prices").mkdir(parents=True)
        (tmp_path / "00000000_load" / "prices" / "_dates_2025-01-01_2025-01-09").touch()
        with pytest.raises(ValueError, match="without date folders"):
            Store(spark, str(tmp_path))

    def test_failed_batch_is_rolled_back(self, store, tmp_path):
        mtimes_before = get_file_mtimes(tmp_path)
        with pytest.raises(RuntimeError), store.new_batch("failing") as batch:
            stop(batch.write(self.PRICES, store.read(self.PRICES)))
        assert (
            get_file_mtimes(tmp_path) == mtimes_before
            and "failing" not in store.labels()
        )
