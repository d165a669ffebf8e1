"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from mealgrid.crosscheck import get_crosscheck_sql
from tests.support import assert_same_rows, sample_dir, to_tuples

DOCS_SCHEMA = "doc_id long, text string"
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "a",
    "Two  spaces,\ttab\r\nand   more.  ",
    "ÉCOLE école \u00a0 no-break\u2003 space\u3000 x\u0085 y\u1680 z",
    "日本語のテキスト 한국어 🙂🙂 \U0001f9ea",
    "nul\x00inside ▁marked ▁ word",
    "<s> it's </s> <unk>  <|endoftext|> we'll  <|endoftext|>, done",
]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal column names."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def write_corpus(output_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for table, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(table, ()), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def read_sample_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{sample_dir(scale)}/{table}.parquet", columns=list(columns))
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_words(
    rng: random.Random, num_words: int, prefix: str = "w", vocabulary: int = 2000
) -> list[str]:
    return [f"{prefix}{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(rng: random.Random, words: list[str], num_edits: int) -> str:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.randrange(3)}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    )


def assert_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_crosscheck_sql(query)).to_arrow_table()
    result = query(spark, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, to_tuples(expected))
