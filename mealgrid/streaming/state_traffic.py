"""Aggregate daily traffic by user home state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.loads.incremental import IncrementalJob
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.sources.scratch import WorkTable
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import event_counts, parsed_events
from mealgrid.staging.places import CityLookup

_COUNT_COLUMNS = ("events", "searches", "recipe_views", "users")

HOME_STATES = StoredTable("home_states", "user_id bigint, state string")
VISITORS = StoredTable(
    "visitors", "event_date date, state string, user_id bigint", dated_by="event_date"
)
TRAFFIC = StoredTable(
    "traffic",
    "event_date date, state string, events bigint, searches bigint, recipe_views bigint, users bigint",
    key=["event_date", "state"],
    dated_by="event_date",
)


class StateTraffic(IncrementalJob):
    """Incremental job that maintains traffic counts per date and state.

    A user counts toward ``users`` once per date, in the first batch containing their events for that date.
    """

    tables = (HOME_STATES, VISITORS, TRAFFIC)

    def start_from(self, addresses: DataFrame, us_cities: DataFrame) -> None:
        """Snapshot each user's home state for the lifetime of the job, unless already initialized."""
        matched = CityLookup(us_cities).matched_addresses(addresses)
        home_states = matched.groupBy(F.expr("customer_id AS user_id")).agg(
            F.expr("min_by(state_abbr, address_id) AS state")
        )
        self.once("start", lambda batch: batch.write(HOME_STATES, home_states))

    def merge(self, batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate to one row per user and date so highly active users do not skew the join.
        user_counts = (
            parsed_events(batch_df.where("event_timestamp IS NOT NULL"), ["event_type"])
            .groupBy("event_date", "user_id")
            .agg(*event_counts())
            .join(self.store.read(HOME_STATES), "user_id", "left")
        )
        staged = WorkTable(user_counts, dates="collect_set(event_date)")
        dates = staged.measured["dates"]
        batch_visitors = staged.rows.where("user_id IS NOT NULL").select(
            "event_date", "state", "user_id"
        )
        new_visitors = batch.write(
            VISITORS, self.store.unseen(VISITORS, batch_visitors, dates)
        ).rows
        totals = (
            staged.rows.unionByName(
                new_visitors.withColumn("users", F.lit(1)), allowMissingColumns=True
            )
            .unionByName(
                self.store.read(TRAFFIC, dates=dates), allowMissingColumns=True
            )
            .groupBy("event_date", "state")
            .agg(
                *(
                    F.expr(f"coalesce(sum({column}), 0) AS {column}")
                    for column in _COUNT_COLUMNS
                )
            )
        )
        batch.write(TRAFFIC, totals)

    def result(self) -> DataFrame:
        return self.store.read(TRAFFIC).drop("batch_number")


def stream_state_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of events, searches, recipe views and distinct users per day and home state.

    A user's home state comes from their matched address with the lowest id, or is null if they have none.
    """
    tables = Tables(spark, data_dir)
    job = StateTraffic(spark, output_dir)
    job.start_from(tables["customer_address"], tables["us_cities"])
    return job.catch_up(tables.stream("website_activity"), every)
