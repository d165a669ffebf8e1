"""Comparing two versions of a table as bags of rows. Only aggregations touch the rows, so no key is too large."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import materialize


def _changed_columns(counted: DataFrame, columns: dict[str, str]) -> DataFrame:
    """For each ``key``, the sorted names of the ``{column: name}`` that have some value on one side only."""
    name = F.coalesce(
        *(F.when(F.grouping(column) == 0, name) for column, name in columns.items())
    )
    by_value = counted.groupingSets(
        [["key", column] for column in columns], "key", *columns
    ).agg(
        name.alias("name"),
        F.expr("sum(expected) = 0 OR sum(actual) = 0 AS is_one_sided"),
    )
    return (
        by_value.where("is_one_sided")
        .groupBy("key")
        .agg(F.expr("sort_array(collect_set(name)) AS names"))
    )


def table_differences(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """One row for each value of ``keys`` whose rows differ. Keys may repeat, and null equals null everywhere.

    ``expected_rows`` and ``actual_rows`` count the key's rows. Equal rows cancel one for one, which
    leaves ``lost_rows`` and ``gained_rows``. ``status`` is ``missing``, ``added`` or ``changed``; for the
    last, ``changed_columns`` names the columns whose sets of values differ. Tables whose column names or
    types differ, and keys that are not columns, raise ``ValueError``.
    """
    if differing := sorted(set(expected.dtypes) ^ set(actual.dtypes)):
        raise ValueError(f"the tables differ in their columns: {differing}")
    if unknown := sorted(set(keys) - set(expected.columns)):
        raise ValueError(f"no such key columns: {unknown}")
    # The other columns get plain names, which cannot clash with those used here.
    values = {
        f"value_{number}": name
        for number, name in enumerate(expected.columns)
        if name not in keys
    }

    def side(rows: DataFrame, is_expected: bool) -> DataFrame:
        row = F.col("row")
        return rows.select(F.struct("*").alias("row")).select(
            F.struct(*(row[name].alias(name) for name in keys)).alias("key"),
            *(row[name].alias(column) for column, name in values.items()),
            F.lit(is_expected).alias("is_expected"),
        )

    both = side(expected, True).union(side(actual, False)).groupBy("key", *values)
    counted = both.agg(
        F.expr("count_if(is_expected) AS expected"),
        F.expr("count_if(NOT is_expected) AS actual"),
    )
    counted = materialize(counted)
    totals = counted.groupBy("key").agg(
        F.expr(
            "CASE 0 WHEN sum(actual) THEN 'missing' WHEN sum(expected) THEN 'added' ELSE 'changed' END AS status"
        ),
        F.expr("sum(expected) AS expected_rows"),
        F.expr("sum(actual) AS actual_rows"),
        F.expr("sum(greatest(expected - actual, 0)) AS lost_rows"),
        F.expr("sum(greatest(actual - expected, 0)) AS gained_rows"),
    )
    unequal = materialize(totals.where("lost_rows + gained_rows > 0"))
    names = F.array().cast("array<string>")
    if values:
        changed = lookup_join(
            counted, unequal.where("status = 'changed'"), ["key"], "left_semi"
        )
        unequal = unequal.join(_changed_columns(changed, values), "key", "left")
        names = F.coalesce("names", names)
    return unequal.select("key.*", *totals.columns[1:], names.alias("changed_columns"))
