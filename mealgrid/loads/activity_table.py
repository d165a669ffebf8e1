"""Validate the raw event log and split it into a clean table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.sequences import with_previous
from mealgrid.operators.skew import detect_hot_keys
from mealgrid.sources import files, scratch
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import DEFAULT_PAYLOAD_FIELDS, parsed_events

_REJECTION_REASON_SQL = """CASE WHEN event_timestamp IS NULL THEN 'no_timestamp'
                WHEN session_id IS NULL THEN 'no_session'
                WHEN is_malformed THEN 'bad_payload' END"""


class StaleLoadError(RuntimeError):
    """Raised when the existing output was loaded from a different version of the log."""


def with_load_outcome(activity: DataFrame) -> DataFrame:
    """Parse the log and add each row's ``outcome``: its first rejection reason, else ``loaded`` or ``repeated``.

    Valid rows are deduplicated by ``event_id``: the first to arrive is loaded, with ties broken by earliest timestamp.
    """
    order_cols = [
        "loaded_at",
        "event_timestamp",
        "session_id",
        "user_id",
        "event_details",
    ]
    validated_df = parsed_events(activity).withColumn(
        "flaw", F.expr(_REJECTION_REASON_SQL)
    )
    valid_flag = F.expr("IF(flaw IS NULL, true, NULL)")
    hot_keys = detect_hot_keys(activity, ["event_id"])
    return (
        with_previous(
            validated_df, ["event_id"], order_cols, valid_flag, "is_repeat", hot_keys
        )
        .withColumn(
            "outcome", F.expr("coalesce(flaw, IF(is_repeat, 'repeated', 'loaded'))")
        )
        .select(*activity.columns, "event_date", *DEFAULT_PAYLOAD_FIELDS, "outcome")
    )


def _write_load(activity: DataFrame, folder: str) -> None:
    """Write all rows once, partitioned by outcome. Loaded files are moved to ``events``; only rejects are rewritten."""
    spark = activity.sparkSession
    outcomes_folder = files.ManagedFolder(spark, folder, "_outcomes")
    outcomes_df = with_load_outcome(activity).withColumn(
        "event_date", F.expr("IF(outcome = 'loaded', event_date, NULL)")
    )
    # Rebalance so that small date partitions get one file, while large ones or many rejects are split across tasks.
    rebalanced_df = outcomes_df.hint("rebalance", "event_date")
    partitioned_df = scratch.materialize(
        rebalanced_df, into=outcomes_folder, by=["outcome", "event_date"]
    )
    rejected_df = partitioned_df.where("outcome <> 'loaded'").select(
        *activity.columns, "outcome"
    )
    rejected_df.write.parquet(f"{folder}/quarantine")
    if files.exists(spark, f"{outcomes_folder.path}/outcome=loaded"):
        outcomes_folder.hand_over("outcome=loaded", f"{folder}/events")
    # An empty append marks the table as complete, and creates it if nothing was loaded.
    partitioned_df.drop("outcome").limit(0).write.mode("append").partitionBy(
        "event_date"
    ).parquet(f"{folder}/events")
    outcomes_folder.remove()


def _checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return tuple(
        rows.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(28, 0)))").first()
    )


def activity_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log into ``activity/events``, partitioned by date, and rejected rows into ``activity/quarantine``.

    Both tables are published atomically, and the write is skipped if they already exist. Returns the
    stored row counts by date and outcome, which sum to the log's row count. Raises
    :class:`StaleLoadError` if the log has changed since the tables were written.
    """
    tables = Tables(spark, data_dir)
    tables.validate("website_activity")
    activity = tables["website_activity"]
    output_dir = output_dir or scratch.new_scratch_folder(spark, "load").path
    already_loaded = files.exists(spark, f"{output_dir}/activity")
    if not already_loaded:
        with scratch.temporary(), files.appearing_at_once(
            spark, output_dir, "activity"
        ) as staging_dir:
            _write_load(activity, staging_dir)
    loaded_df = spark.read.schema(activity.schema).parquet(
        f"{output_dir}/activity/events"
    )
    rejected_df = spark.read.parquet(f"{output_dir}/activity/quarantine")
    stored_df = loaded_df.selectExpr(*activity.columns, "'loaded' AS outcome").union(
        rejected_df
    )
    if already_loaded and _checksum(stored_df.drop("outcome")) != _checksum(activity):
        raise StaleLoadError(
            f"{output_dir} holds other rows than the log now has; load it into a new folder"
        )
    return stored_df.groupBy(
        F.expr("to_date(event_timestamp) AS event_date"), "outcome"
    ).agg(F.expr("count(*) AS row_count"))
