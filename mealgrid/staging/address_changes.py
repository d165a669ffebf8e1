"""Address change data capture (CDC) feed. Each change upserts or deletes a whole row and may be redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.ranking import first_per_group

# The latest change by these columns determines an address's state, regardless of arrival order.
CHANGE_ORDER = ("updated_at", "update_id")


def to_change_feed(addresses: DataFrame) -> DataFrame:
    """Convert an initial snapshot to change feed inserts that sort before any real change."""
    return addresses.selectExpr(
        "*",
        "false AS is_deleted",
        "CAST(NULL AS timestamp_ntz) AS updated_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each address."""
    return first_per_group(
        updates, ["address_id"], [F.desc(column) for column in CHANGE_ORDER]
    )
