"""Small literal tables whose values are visible to the optimizer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame whose rows are literals in the query plan.

    Unlike ``createDataFrame``, this starts no Python workers, and a join with an empty table is optimized away.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        ArrayType(row_type)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(literals))
        .where(F.lit(bool(rows)))
    )
