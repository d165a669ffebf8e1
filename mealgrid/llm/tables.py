"""Helpers for reading corpus tables and writing tables with large rows."""

from pyspark.sql import DataFrame, SparkSession

# Parquet writer options for multi-megabyte rows. By default the writer checks the row group size
# only every 100 rows, and a reader would have to hold all of them in memory.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
