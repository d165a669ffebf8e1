"""Update the daily session report incrementally, without reprocessing historical events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.loads.incremental import IncrementalJob
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.plans.reports.daily_sessions import (
    REPORT_FILTER,
    SESSION_CONTRIBUTIONS,
    daily_means,
    compute_daily_totals,
    aggregate_events,
)
from mealgrid.sources.scratch import WorkTable, materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import last_arrival_date

_METRIC_COLUMNS = [
    "total_unique_sessions",
    "avg_session_length_in_sec",
    "avg_searches_per_recipe_view",
    "most_viewed_recipe_id",
]

_AGGREGATE_SCHEMA = "session_start timestamp_ntz, session_end timestamp_ntz, events bigint, searches bigint, recipe_views bigint"
# A late-arriving row may belong to a session of any date, so sessions are looked up by hash bucket, not by date.
_BUCKET_SQL = "int(pmod(xxhash64(session_id), 1024))"
SESSIONS = StoredTable(
    "sessions",
    f"bucket int, session_id string, {_AGGREGATE_SCHEMA}",
    key=["session_id"],
    sorted_by=["bucket"],
)
RECIPES = StoredTable(
    "recipes",
    f"event_date date, recipe_id string, {_AGGREGATE_SCHEMA}",
    key=["event_date", "recipe_id"],
    dated_by="event_date",
)
# Rows merged while their arrival date is still open are fingerprinted so that later runs can skip them.
_FINGERPRINT_SQL = (
    "xxhash64(event_id, session_id, user_id, event_timestamp, event_details, loaded_at)"
)
MERGED_ROWS = StoredTable(
    "merged_rows", "arrival_date date, fingerprint bigint", dated_by="arrival_date"
)
# Report rows with their running totals. A soft-deleted date keeps its totals because it may be reinserted.
REPORT = StoredTable(
    "report",
    f"""session_date date, total_unique_sessions bigint, avg_session_length_in_sec bigint,
        avg_searches_per_recipe_view bigint, most_viewed_recipe_id string, merge_action string,
        {", ".join(f"{column} bigint" for column in SESSION_CONTRIBUTIONS)}""",
    key=["session_date"],
    dated_by="session_date",
)


def _merge_aggregates(stored: DataFrame, incoming: DataFrame, *keys: str) -> DataFrame:
    """Combine stored and incoming aggregates into one row per key. ``is_changed`` flags keys with incoming data."""
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            *(
                F.expr(f"sum({column}) AS {column}")
                for column in ("events", "searches", "recipe_views")
            ),
            F.expr("any(batch_number IS NULL) AS is_changed"),
        )
    )


class StoredDailyReport(IncrementalJob):
    """Maintain the daily session report incrementally.

    New rows may extend a session or move it to an earlier date, so each affected session's previous
    contribution is retracted from the daily totals and its updated contribution is added.
    """

    tables = (SESSIONS, RECIPES, MERGED_ROWS, REPORT)

    def merge(self, rows: DataFrame, batch: Batch) -> None:
        incoming = WorkTable(
            aggregate_events(rows).withColumn(
                "bucket", F.expr(f"IF(event_date IS NULL, {_BUCKET_SQL}, NULL)")
            ),
            buckets="array_join(collect_set(string(bucket)), ', ')",
            dates="collect_set(event_date)",
        )
        new_sessions, new_recipes = (
            incoming.rows.where(f"event_date IS {null_check}")
            for null_check in ("NULL", "NOT NULL")
        )

        bucket_filter = F.expr(f"bucket IN ({incoming.measured['buckets'] or 'NULL'})")
        previous_sessions = materialize(
            self.store.read(
                SESSIONS, where=bucket_filter, like=new_sessions.select("session_id")
            )
        )
        updated_sessions = batch.write(
            SESSIONS,
            _merge_aggregates(previous_sessions, new_sessions, "bucket", "session_id"),
        ).rows
        recipes = _merge_aggregates(
            self.store.read(RECIPES, dates=incoming.measured["dates"]),
            new_recipes,
            *RECIPES.key,
        )
        batch.write(RECIPES, recipes.where("is_changed"))

        additions = updated_sessions.unionByName(
            recipes, allowMissingColumns=True
        ).withColumn("sign", F.lit(1))
        deltas = additions.unionByName(
            previous_sessions.withColumn("sign", F.lit(-1)), allowMissingColumns=True
        )
        batch.write(REPORT, self._revised(compute_daily_totals(deltas, weight="sign")))

    def merge_arrivals(self, activity: DataFrame, day: date) -> None:
        """Merge the unprocessed rows that were loaded up to the end of ``day``.

        Earlier days are closed by a batch labelled with the latest of them and are never read again.
        ``day`` itself stays open: its batches are labelled as parts and record their row fingerprints.
        """
        labels = self.store.labels()
        previous_day = day - timedelta(days=1)
        last_closed_day = max(
            (date.fromisoformat(label) for label in labels if "part" not in label),
            default=date.min,
        )
        if last_closed_day < previous_day:
            first_open_day = last_closed_day + timedelta(days=1)
            unmerged_rows = self._not_merged(
                filter_by_load_date(activity, last_closed_day, first_open_day),
                first_open_day,
            )
            self.apply(
                unmerged_rows.unionByName(
                    filter_by_load_date(activity, first_open_day, previous_day)
                ),
                previous_day.isoformat(),
            )
        if (
            last_closed_day < day
            and not (
                rows := self._not_merged(
                    filter_by_load_date(activity, previous_day, day), day
                )
            ).isEmpty()
        ):

            def merge_partial_day(batch: Batch) -> None:
                fingerprints = rows.selectExpr(
                    "to_date(loaded_at) AS arrival_date",
                    f"{_FINGERPRINT_SQL} AS fingerprint",
                )
                batch.write(MERGED_ROWS, fingerprints)
                self.merge(rows, batch)

            self.once(f"{day}-part-{self._parts_of(day)}", merge_partial_day)

    def _parts_of(self, day: date) -> int:
        return sum(label.startswith(f"{day}-part") for label in self.store.labels())

    def _not_merged(self, rows: DataFrame, day: date) -> DataFrame:
        """Exclude rows already merged by the day's partial batches, removing one occurrence per merged row."""
        if not self._parts_of(day):
            return rows
        fingerprinted = rows.withColumn("fingerprint", F.expr(_FINGERPRINT_SQL))
        new_fingerprints = fingerprinted.select("fingerprint").exceptAll(
            self.store.read(MERGED_ROWS, dates=[day]).select("fingerprint")
        )
        return materialize(
            new_fingerprints.join(fingerprinted.distinct(), "fingerprint").drop(
                "fingerprint"
            )
        )

    def _revised(self, deltas: DataFrame) -> DataFrame:
        """Add per-date deltas to the stored totals, then recompute each date's metrics and ``merge_action``."""
        staged_deltas = WorkTable(deltas, dates="collect_set(session_date)")
        stored = self.store.read(
            REPORT, dates=staged_deltas.measured["dates"]
        ).selectExpr("session_date", "struct(*) AS was")
        unchanged_sql = " AND ".join(
            f"{metric} <=> was.{metric}" for metric in _METRIC_COLUMNS
        )
        action_sql = f"""CASE WHEN NOT ({REPORT_FILTER}) THEN 'deleted'
                          WHEN was IS NULL OR was.merge_action = 'deleted' THEN 'inserted'
                          WHEN {unchanged_sql} THEN 'unchanged' ELSE 'updated' END"""
        return (
            staged_deltas.rows.join(stored, "session_date", "left")
            .withColumns(
                {
                    column: F.expr(f"{column} + coalesce(was.{column}, 0)")
                    for column in SESSION_CONTRIBUTIONS
                }
            )
            .withColumn(
                "most_viewed_recipe_id",
                F.coalesce("most_viewed_recipe_id", "was.most_viewed_recipe_id"),
            )
            .select("*", *daily_means())
            .withColumn("merge_action", F.expr(action_sql))
        )

    def _current(self) -> DataFrame:
        return self.store.read(REPORT).where("merge_action <> 'deleted'")

    def result(self) -> DataFrame:
        return self._current().select("session_date", *_METRIC_COLUMNS)

    def result_with_actions(self) -> DataFrame:
        """Return the report with the ``merge_action`` that the latest batch applied to each row."""
        in_latest_batch = F.col("batch_number") == max(
            self.store.labels().values(), default=0
        )
        action = F.when(in_latest_batch, F.col("merge_action")).otherwise("unchanged")
        return self._current().select(
            "session_date", *_METRIC_COLUMNS, action.alias("merge_action")
        )


def filter_by_load_date(activity: DataFrame, after: date, until: date) -> DataFrame:
    """Return rows with a load date in ``(after, until]``, using a filter that supports predicate pushdown."""
    return activity.where(
        f"loaded_at >= DATE '{after}' + 1 AND loaded_at < DATE '{until}' + 1"
    )


def daily_session_report_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: str | None = None,
) -> DataFrame:
    """Merge the rows loaded on ``day`` into the stored daily report and return it with merge actions.

    ``day`` is an ISO date and defaults to the log's latest arrival date. The day may be incomplete:
    a later run merges any new rows and is a no-op if there are none. Earlier days that have not been
    fully processed are backfilled first, in a separate batch. ``merge_action`` indicates whether the
    latest merge ``inserted`` or ``updated`` a date's row or left it ``unchanged``.
    """
    tables = Tables(spark, data_dir)
    tables.validate("website_activity")
    activity = tables["website_activity"]
    job = StoredDailyReport(spark, output_dir)
    load_date = date.fromisoformat(day) if day else last_arrival_date(activity)
    if load_date:
        job.merge_arrivals(activity, load_date)
    return job.result_with_actions()
