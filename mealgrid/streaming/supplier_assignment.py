"""Maintain each address's nearest supplier as addresses change."""

from pyspark.sql import DataFrame, SparkSession

from mealgrid.functions.geo import tenths_to_miles
from mealgrid.loads.incremental import IncrementalJob
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.tables import Tables
from mealgrid.staging.address_changes import (
    CHANGE_ORDER,
    to_change_feed,
    get_latest_changes,
)
from mealgrid.staging.places import PLACE_KEYS, CityLookup, with_normalized_place

CITY_SUPPLIERS = StoredTable(
    "city_suppliers",
    "city_name string, state_abbr string, supplier_id bigint, miles double",
)
ASSIGNMENTS = StoredTable(
    "assignments",
    """address_id bigint, customer_id bigint, supplier_id bigint, miles double,
       is_deleted boolean, updated_at timestamp_ntz, update_id bigint""",
    key=["address_id"],
    version=CHANGE_ORDER,
)


def _assign_suppliers(changes: DataFrame, city_suppliers: DataFrame) -> DataFrame:
    return lookup_join(
        with_normalized_place(changes), city_suppliers, PLACE_KEYS, "left"
    )


class SupplierAssignments(IncrementalJob):
    """Incremental job that upserts supplier assignments.

    Distances are precomputed at initialization, so each batch only needs a lookup join by city.
    """

    tables = (CITY_SUPPLIERS, ASSIGNMENTS)

    def start_from(
        self, addresses: DataFrame, us_cities: DataFrame, suppliers: DataFrame
    ) -> None:
        """Store each city's nearest supplier and the initial assignments, unless already initialized."""

        def write_initial_state(batch: Batch) -> None:
            nearest = (
                CityLookup(us_cities)
                .nearest_suppliers(suppliers)
                .withColumn("miles", tenths_to_miles("tenths"))
            )
            batch.write(
                ASSIGNMENTS,
                _assign_suppliers(
                    to_change_feed(addresses), batch.write(CITY_SUPPLIERS, nearest).rows
                ),
            )

        self.once("start", write_initial_state)

    def merge(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.write(
            ASSIGNMENTS,
            _assign_suppliers(
                get_latest_changes(batch_df), self.store.read(CITY_SUPPLIERS)
            ),
        )

    def result(self) -> DataFrame:
        active_assignments = self.store.read(ASSIGNMENTS).where("NOT is_deleted")
        return active_assignments.select(
            "address_id", "customer_id", "supplier_id", "miles"
        )


def stream_supplier_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain the nearest supplier and its distance in miles for every non-deleted address.

    Both are null if the address cannot be geocoded.
    """
    tables = Tables(spark, data_dir)
    job = SupplierAssignments(spark, output_dir)
    job.start_from(
        tables["customer_address"], tables["us_cities"], tables["supplier_info"]
    )
    return job.catch_up(tables.stream("address_updates"), every)
