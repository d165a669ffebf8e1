"""Purge the data of closed accounts: those missing from ``customer_data`` but still referenced by other tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join
from mealgrid.sources import files, scratch
from mealgrid.sources.tables import Tables

# Maps each table to its account key column and the purge report column that counts its affected rows.
_ACCOUNT_TABLES = {
    "customer_address": ("customer_id", "addresses_removed"),
    "customer_survey": ("customer_id", "answers_removed"),
    "address_updates": ("customer_id", "updates_blanked"),
    "website_activity": ("user_id", "events_unlinked"),
}
# Replacement values for tables whose rows are redacted rather than dropped. An address update becomes
# a tombstone, since dropping it would revert the address to its previous owner.
_REDACTED_VALUES = {
    "address_updates": {
        "is_deleted": True,
        "customer_id": None,
        "customer_city": None,
        "customer_state": None,
    },
    "website_activity": {"user_id": None},
}


class IncompletePurgeError(RuntimeError):
    """Raised when the purged tables still reference a closed account or have lost other rows."""


def _count_rows_per_account(tables: Tables, customers: DataFrame) -> scratch.WorkTable:
    """Count the rows per ``customer_id`` in each table and flag closed accounts with ``is_closed``.

    The metrics hold the number of closed accounts and, keyed by table name, the expected row count after a purge.
    """
    account_refs = (
        tables[table].selectExpr(f"{key_col} AS customer_id", f"'{table}' AS source")
        for table, (key_col, _) in _ACCOUNT_TABLES.items()
    )
    count_exprs = (
        F.expr(f"count_if(source = '{table}') AS {count_col}")
        for table, (_, count_col) in _ACCOUNT_TABLES.items()
    )
    accounts = (
        reduce(DataFrame.union, account_refs)
        .groupBy("customer_id")
        .agg(*count_exprs)
        .join(
            customers.selectExpr("customer_id", "false AS is_closed"),
            "customer_id",
            "left",
        )
        .withColumn("is_closed", F.expr("coalesce(is_closed, customer_id IS NOT NULL)"))
    )
    retained_count_exprs = {
        table: f"coalesce(sum(IF(NOT is_closed OR {table in _REDACTED_VALUES}, {count_col}, 0)), 0)"
        for table, (_, count_col) in _ACCOUNT_TABLES.items()
    }
    return scratch.WorkTable(
        accounts, closed="count_if(is_closed)", **retained_count_exprs
    )


def _purged(table: str, rows: DataFrame, closed: DataFrame) -> DataFrame:
    key_col, _ = _ACCOUNT_TABLES[table]
    flagged_df = lookup_join(
        rows,
        closed.selectExpr(f"customer_id AS {key_col}", "is_closed"),
        [key_col],
        "left",
    )
    if table not in _REDACTED_VALUES:
        return flagged_df.where("is_closed IS NULL").select(*rows.columns)
    redactions = {
        name: F.when(F.col("is_closed"), value).otherwise(F.col(name))
        for name, value in _REDACTED_VALUES[table].items()
    }
    return flagged_df.withColumns(redactions).select(*rows.columns)


def closed_account_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write purged copies of the customer tables and event log, and return affected row counts per closed account.

    Closed accounts' addresses and survey answers are dropped, their address updates become anonymous
    tombstones, and their events get a null ``user_id``. The four tables are published atomically to a new
    ``purged`` folder, only after a read-back check confirms that no closed account remains and no other row is lost.
    """
    tables = Tables(spark, data_dir)
    tables.validate("customer_data", *_ACCOUNT_TABLES)
    accounts = _count_rows_per_account(tables, tables["customer_data"])
    closed = scratch.materialize(accounts.rows.where("is_closed"))
    output_dir = output_dir or scratch.new_scratch_folder(spark, "purge").path
    with scratch.temporary(), files.appearing_at_once(
        spark, output_dir, "purged"
    ) as staging_dir:
        staged_tables = Tables(spark, staging_dir)
        for table in _ACCOUNT_TABLES:
            _purged(table, tables[table], closed).write.parquet(
                staged_tables.path(table)
            )
        actual = _count_rows_per_account(
            staged_tables, tables["customer_data"]
        ).measured
        expected = accounts.measured | {"closed": 0}
        if actual != expected:
            raise IncompletePurgeError(
                f"the copies should have {expected} but have {actual}"
            )
    return closed.drop("is_closed")
