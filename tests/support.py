"""Helpers for building small tables and for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from mealgrid.crosscheck import get_crosscheck_sql, prepend_view_definitions
from mealgrid.operators.skew import HOT_KEY_ROWS_SETTING
from mealgrid.sources.tables import SCHEMAS

# Exercise large-scale code paths on small tables by disabling auto-broadcast joins and lowering the hot key threshold.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "16",
}
MILES_PER_DEGREE = 111_195.08 / 1609


def make_city(
    city_id: int, name: str | None, state: str, miles_east: float | None = 0.0
) -> tuple:
    """Build a `us_cities` row for a city on the equator."""
    point = (
        None
        if miles_east is None
        else {"lat": 0.0, "lon": miles_east / MILES_PER_DEGREE}
    )
    return city_id, name, None, state, point


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_file(path: Path, table: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write every raw table as Parquet. Tables omitted from `rows` are written empty."""
    for table in SCHEMAS:
        write_file(
            data_dir / f"{table}.parquet" / "part-0.parquet", table, rows.get(table, ())
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query against the raw tables and the library's SQL views, and return its rows."""
    return to_tuples(run_sql(data_dir, prepend_view_definitions(statement)))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count


def _is_same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: [
                f"{v:.9g}" if isinstance(v, float) else repr(v) for v in row
            ],
        )

    actual = sort_rows(to_tuples(actual) if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query, data_dir: str) -> None:
    """Check a result's column names, types and rows against the query's SQL statement."""
    expected = run_sql(data_dir, get_crosscheck_sql(query))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        result.schema.simpleString() == expected_schema.simpleString()
    ), expected_schema.simpleString()
    assert_same_rows(result, to_tuples(expected))
