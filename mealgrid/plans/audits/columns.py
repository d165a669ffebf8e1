"""Column profiling for the reports' source tables, to check data quality before joining them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.text import upper_trimmed
from mealgrid.operators.sizing import estimated_bytes, shuffle_partitions
from mealgrid.sources import scratch
from mealgrid.sources.literals import create_literal_table
from mealgrid.sources.tables import REPORT_INPUTS, Tables

# Keep tasks small: hash aggregation needs about 100 bytes per distinct value, versus a few bytes on disk.
_BYTES_PER_TASK = 8 * 1024**2


def _session_with_small_tasks(spark: SparkSession) -> SparkSession:
    """Clone the session with partition sizes capped at ``_BYTES_PER_TASK``, where the data is splittable."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        session.conf.set(key, min(parse_bytes(spark.conf.get(key)), _BYTES_PER_TASK))
    return session


def _unpivot_columns(table: DataFrame) -> DataFrame:
    """Unpivot to one row per cell with its column ``position``. Same-type columns share a field to keep rows narrow."""
    dtypes = [dtype for _, dtype in table.dtypes]
    field_by_dtype = {dtype: f"value_{dtypes.index(dtype)}" for dtype in dtypes}
    stack_rows = (
        ", ".join(
            [
                str(position),
                *(
                    f"column_{position}" if dtype == col_type else "NULL"
                    for dtype in field_by_dtype
                ),
            ]
        )
        for position, col_type in enumerate(dtypes)
    )
    renamed = table.toDF(*(f"column_{position}" for position in range(len(dtypes))))
    return renamed.selectExpr(f"stack({len(dtypes)}, {', '.join(stack_rows)})").toDF(
        "position", *field_by_dtype.values()
    )


def _value_counts(table: DataFrame, table_name: str) -> DataFrame:
    """Count ``rows`` per column and value in a single scan, adding an ``is_null`` flag and the ``cleaned`` text."""
    unpivoted = _unpivot_columns(table)
    string_cols = [field for field, dtype in unpivoted.dtypes if dtype == "string"]
    by_value = unpivoted.groupBy(*unpivoted.columns)
    return by_value.agg(F.expr("count(*) AS rows")).select(
        F.lit(table_name).alias("table_name"),
        F.get(F.lit(table.columns), "position").alias("column_name"),
        "rows",
        F.expr(
            " AND ".join(
                f"{field} IS NULL" for field in unpivoted.drop("position").columns
            )
        ).alias("is_null"),
        upper_trimmed(F.coalesce(*string_cols, F.lit(None).cast("string"))).alias(
            "cleaned"
        ),
    )


def _profile_tables(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...]
) -> DataFrame:
    """Build the column profile. Needs a dedicated session, as it scales shuffle partitions with table size."""
    source_dfs = {
        name: spark.read.parquet(Tables(spark, data_dir).path(name)) for name in tables
    }
    num_partitions = max(
        max(shuffle_partitions(df), estimated_bytes(df) // _BYTES_PER_TASK)
        for df in source_dfs.values()
    )
    spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    columns = [
        (name, column, dtype == "string")
        for name, df in source_dfs.items()
        for column, dtype in df.dtypes
    ]
    group_keys = ["table_name", "column_name"]
    normalized_counts = (
        reduce(
            DataFrame.union,
            (_value_counts(df, name) for name, df in source_dfs.items()),
        )
        .groupBy(*group_keys, "is_null", "cleaned")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("count(*) AS spellings"),
            F.expr("max(rows) AS most"),
        )
    )
    # Add one metadata row per column so that empty tables still appear in the profile.
    column_metadata = create_literal_table(
        spark, columns, "table_name string, column_name string, is_text boolean"
    )
    return (
        normalized_counts.unionByName(column_metadata, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.expr("coalesce(sum(rows), 0) AS row_count"),
            F.expr("sum(IF(is_null, rows, 0)) AS null_rows"),
            F.expr("sum(IF(NOT is_null, spellings, 0)) AS distinct_values"),
            F.expr("max(IF(NOT is_null, most, 0)) AS top_value_rows"),
            F.expr(
                "IF(any(is_text), sum(IF(cleaned = '', rows, 0)), NULL) AS blank_rows"
            ),
            F.expr("IF(any(is_text), count(cleaned), NULL) AS cleaned_values"),
        )
    )


def source_column_profile(
    spark: SparkSession, data_dir: str, *, tables: tuple[str, ...] = REPORT_INPUTS
) -> DataFrame:
    """Profile every source column with exact row, null and distinct counts and the frequency of its top value.

    String columns also get ``blank_rows`` (empty after trimming) and ``cleaned_values`` (distinct after
    trimming and upper-casing). Fewer cleaned than distinct values indicates inconsistent case or whitespace.
    """
    output_path = scratch.new_scratch_folder(spark, "profile").path
    _profile_tables(_session_with_small_tasks(spark), data_dir, tables).write.parquet(
        output_path
    )
    return spark.read.parquet(output_path)
