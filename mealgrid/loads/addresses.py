"""Maintain the address table from a change data capture (CDC) feed of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession

from mealgrid.loads.incremental import IncrementalJob
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.sources.tables import SCHEMAS, Tables
from mealgrid.staging.address_changes import (
    CHANGE_ORDER,
    to_change_feed,
    get_latest_changes,
)

# Deletes are stored as tombstones so that a late-arriving older change cannot undo them.
ADDRESSES = StoredTable(
    "addresses", SCHEMAS["address_updates"], key=["address_id"], version=CHANGE_ORDER
)


class AddressUpsertJob(IncrementalJob):
    """Upsert changes into the address table. A batch writes only changed addresses and reads no stored rows."""

    tables = (ADDRESSES,)

    def start_from(self, addresses: DataFrame) -> None:
        """Run the initial load, unless an earlier run has already committed it."""
        self.once(
            "start", lambda batch: batch.write(ADDRESSES, to_change_feed(addresses))
        )

    def merge(self, rows: DataFrame, batch: Batch) -> None:
        batch.write(ADDRESSES, get_latest_changes(rows))

    def result(self) -> DataFrame:
        active_addresses = self.store.read(ADDRESSES).where("NOT is_deleted")
        return active_addresses.select(
            "address_id", "customer_id", "customer_city", "customer_state", "updated_at"
        )


def address_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the address change feed into the stored address table and return that table.

    The latest change to an address replaces or deletes its whole row, with ties broken by the highest
    update id. Changes may be duplicated, arrive late or be split across runs in any way.
    ``updated_at`` is null for an address that was never changed.
    """
    tables = Tables(spark, data_dir)
    tables.validate("customer_address", "address_updates")
    job = AddressUpsertJob(spark, output_dir)
    job.start_from(tables["customer_address"])
    job.apply(tables["address_updates"])
    return job.result()
