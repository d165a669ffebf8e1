"""Estimate distinct sessions and users over any period with HyperLogLog (HLL) sketches, without storing ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import start_of_week
from mealgrid.loads.incremental import IncrementalJob
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.sources.tables import Tables

DAILY_SKETCHES = StoredTable(
    "daily_sketches",
    "event_date date, sessions binary, users binary",
    key=["event_date"],
)
_SKETCH_COLUMNS = ("sessions", "users")
# 2 ** 14 registers: at most 16 KB per sketch, and a standard error below 1%.
_REGISTER_BITS = 14


class AudienceSketchJob(IncrementalJob):
    """Maintain one session sketch and one user sketch per day. Merging is idempotent."""

    tables = (DAILY_SKETCHES,)

    def merge(self, rows: DataFrame, batch: Batch) -> None:
        # Prefix every session id, because an empty string is a valid id but HLL sketches ignore it.
        new_sketches = (
            rows.where("event_timestamp IS NOT NULL")
            .groupBy(F.expr("to_date(event_timestamp) AS event_date"))
            .agg(
                F.hll_sketch_agg(F.expr("'#' || session_id"), _REGISTER_BITS).alias(
                    "sessions"
                ),
                F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
            )
        )
        merged = (
            new_sketches.unionByName(
                self.store.read(DAILY_SKETCHES).drop("batch_number")
            )
            .groupBy("event_date")
            .agg(*(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS))
        )
        batch.write(DAILY_SKETCHES, merged)

    def result(self) -> DataFrame:
        daily_sketches = self.store.read(DAILY_SKETCHES).withColumn(
            "week", start_of_week("event_date")
        )
        periods_sql = "stack(3, 'day', event_date, 'week', week, 'all', NULL) AS (period, period_start)"
        return (
            daily_sketches.selectExpr(periods_sql, *_SKETCH_COLUMNS)
            .groupBy("period", "period_start")
            .agg(
                *(
                    F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                    for name in _SKETCH_COLUMNS
                )
            )
        )


def approx_unique_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct sessions and users per day, per week and overall.

    The activity log is merged into stored daily sketches, from which every period is computed. When
    ``output_dir`` is reused, days that are no longer in the log are still counted.
    """
    job = AudienceSketchJob(spark, output_dir)
    job.apply(Tables(spark, data_dir)["website_activity"])
    return job.result()
