"""Rank the most viewed recipes over one-hour sliding windows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import time_bucket_index, time_bucket_start
from mealgrid.loads.incremental import IncrementalJob, expand_to_adjacent_dates
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.operators.ranking import top_per_group
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import WorkTable, materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import recipe_views

_SLOT_SECONDS = 15 * 60
_SLOTS_PER_WINDOW = 4
_TOP_N = 3
_ON_TIME_FILTER = "loaded_at <= event_timestamp + INTERVAL 24 HOURS"

VIEWS = StoredTable(
    "views",
    "event_id bigint, event_timestamp timestamp_ntz, recipe_id string, event_date date, slot bigint",
    dated_by="event_date",
    sorted_by=["slot"],
)
SLOT_VIEWS = StoredTable(
    "slot_views",
    "event_date date, slot bigint, recipe_id string, views bigint",
    key=["slot", "recipe_id"],
    dated_by="event_date",
    sorted_by=["slot"],
)
# Counts only increase, so a window's rank rows are upserted and never need to be deleted.
TOP_RECIPES = StoredTable(
    "top_recipes",
    "window_start timestamp_ntz, recipe_rank int, recipe_id string, views bigint",
    key=["window_start", "recipe_rank"],
    dated_by="to_date(window_start)",
)


def _slot_range_filter(slots: Iterable[int], max_offset: int) -> Column:
    """Build a predicate for slots within ``max_offset`` of any given slot that can be pushed down to the file scan."""
    nearby_slots = {
        slot + offset for slot in slots for offset in range(-max_offset, max_offset + 1)
    }
    return F.expr(f"slot IN ({', '.join(map(str, nearby_slots)) or 'NULL'})")


class TopRecipes(IncrementalJob):
    """Incremental job that maintains view counts per 15-minute slot and recipe, and the window rankings built on them.

    Each batch updates the counts for its slots and re-ranks only the windows that contain them.
    """

    tables = (VIEWS, SLOT_VIEWS, TOP_RECIPES)

    def merge(self, batch_df: DataFrame, batch: Batch) -> None:
        views = recipe_views(batch_df.where(_ON_TIME_FILTER)).select(
            "event_id", "event_timestamp", "recipe_id", "event_date"
        )
        views = views.distinct().withColumn(
            "slot", time_bucket_index("event_timestamp", _SLOT_SECONDS)
        )
        staged = WorkTable(
            views, dates="collect_set(event_date)", slots="collect_set(slot)"
        )
        slots = staged.measured["slots"]
        deduplicated = self.store.unseen(
            VIEWS,
            staged.rows,
            staged.measured["dates"],
            where=_slot_range_filter(slots, 0),
        )
        new_views, dates = batch.write(VIEWS, deduplicated)

        stored_counts = self.store.read(
            SLOT_VIEWS,
            dates=expand_to_adjacent_dates(dates),
            where=_slot_range_filter(slots, _SLOTS_PER_WINDOW - 1),
        )
        slot_counts = materialize(
            stored_counts.unionByName(
                new_views.withColumn("views", F.lit(1)), allowMissingColumns=True
            )
            .groupBy("event_date", "slot", "recipe_id")
            .agg(
                F.expr("sum(views) AS views"),
                F.expr("any(batch_number IS NULL) AS is_changed"),
            )
        )
        batch.write(SLOT_VIEWS, slot_counts.where("is_changed"))

        windowed_slots = slot_counts.withColumn(
            "first_slot",
            F.expr(f"explode(sequence(slot - {_SLOTS_PER_WINDOW - 1}, slot))"),
        )
        affected_windows = (
            windowed_slots.where("is_changed").select("first_slot").distinct()
        )
        window_counts = (
            lookup_join(windowed_slots, affected_windows, ["first_slot"], "left_semi")
            .groupBy("first_slot", "recipe_id")
            .agg(F.expr("sum(views) AS views"))
        )
        ranked = top_per_group(
            window_counts,
            ["first_slot"],
            [F.desc("views"), "recipe_id"],
            _TOP_N,
            "recipe_rank",
        )
        batch.write(
            TOP_RECIPES,
            ranked.withColumn(
                "window_start", time_bucket_start("first_slot", _SLOT_SECONDS)
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(TOP_RECIPES).drop("batch_number")


def stream_top_recipes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain the three most viewed recipes per one-hour window, sliding every 15 minutes.

    Duplicate deliveries of a view count once. Views loaded more than 24 hours after their event time
    are dropped. Lateness is evaluated per row, so it does not depend on processing order.
    """
    return TopRecipes(spark, output_dir).catch_up(
        Tables(spark, data_dir).stream("website_activity"), every
    )
