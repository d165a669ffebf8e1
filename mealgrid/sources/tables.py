"""Raw input tables, each stored as a Parquet file or folder ``NAME.parquet`` under a common folder."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from mealgrid.sources import files

# Read schemas for the columns the jobs use. Stored tables may have additional columns.
SCHEMAS = {
    "us_cities": """city_id bigint, city_name string, state_name string, state_abbr string,
        geo_location struct<lat: double, lon: double>""",
    "customer_data": "customer_id bigint, first_name string, last_name string, email string",
    "customer_address": "address_id bigint, customer_id bigint, customer_city string, customer_state string",
    "address_updates": """update_id bigint, address_id bigint, customer_id bigint, customer_city string,
        customer_state string, is_deleted boolean, updated_at timestamp_ntz""",
    "supplier_info": "supplier_id bigint, supplier_name string, supplier_city string, supplier_state string",
    "customer_survey": "customer_id bigint, tag_id bigint, is_active boolean",
    "recipe_tags": "tag_id bigint, tag_property string",
    "recipe": "recipe_id string, recipe_name string, tag_list array<string>",
    "website_activity": """event_id bigint, session_id string, user_id bigint, event_timestamp timestamp_ntz,
        event_details string, loaded_at timestamp_ntz""",
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": """o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber bigint, l_quantity double, l_extendedprice double",
}
REPORT_INPUTS = tuple(name for name in SCHEMAS if name != "address_updates")
# (stored, declared) type pairs that the Parquet reader widens losslessly.
_WIDENINGS = {("int", "bigint"), ("float", "double"), ("date", "timestamp_ntz")}

BYTES_PER_BATCH_SETTING = "spark.mealgrid.bytesPerBatch"
_DEFAULT_BYTES_PER_BATCH = 256 * 1024**3


class SchemaMismatch(ValueError):
    """Raised when an input table or column is missing, or a column has an incompatible type."""


@dataclass(frozen=True)
class Tables:
    """Reader for the raw tables in a folder; ``tables["recipe"]`` loads one with its declared schema."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        # Reuse the DataFrame to avoid listing the table's files on every access.
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, in micro-batches of about ``spark.mealgrid.bytesPerBatch`` bytes."""
        bytes_per_batch = self.spark.conf.get(
            BYTES_PER_BATCH_SETTING, str(_DEFAULT_BYTES_PER_BATCH)
        )
        path = self.path(name)
        if files.is_file(self.spark, path):
            # The file source requires a folder or a glob pattern, so pass a single file as a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(path)
        )

    def validate(self, *names: str) -> None:
        """Validate the stored schemas, raising :class:`SchemaMismatch` with all errors found.

        Reading with a declared schema silently fills missing columns with nulls, so jobs that save
        their output validate first.
        """
        errors = [
            f"{name}: {error}" for name in names for error in self._problems(name)
        ]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        if not files.exists(self.spark, self.path(name)):
            return [f"nothing is stored at {self.path(name)}"]
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        return [
            f"column {column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self[name].dtypes
            if actual_types.get(column) != expected_type
            and (actual_types.get(column), expected_type) not in _WIDENINGS
        ]
