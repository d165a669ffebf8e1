"""Run reports with configurable regions, hubs, segment, priority and customer limit."""

import hashlib
import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.numbers import round_to_cents
from mealgrid.plans.reports.impacted_customers import (
    AFFECTED_REGIONS,
    HUBS,
    build_impacted_customers_report,
)
from mealgrid.plans.reports.urgent_orders import (
    MAX_REPORT_CUSTOMERS,
    build_urgent_orders_report,
)
from mealgrid.sources import files, scratch
from mealgrid.sources.literals import create_literal_table
from mealgrid.sources.tables import Tables
from mealgrid.staging.orders import AUTOMOBILE, URGENT

# Used when the caller does not specify any runs.
DEFAULT_RUNS = {
    "second_region": {
        "report": "impacted_customers_report",
        "regions": {"IL": ["chicago"], "IN": ["gary", "arlington"], "TX": ["concord"]},
        "hubs": {
            "oakland_distance_miles": ["OAKLAND", "CA"],
            "brownsville_distance_miles": ["BROWNSVILLE", "TX"],
            "ashland_distance_miles": ["ASHLAND", "KY"],
        },
    },
    "building_high": {
        "report": "urgent_orders_report",
        "segment": "BUILDING",
        "priority": "2-HIGH",
        "customers": None,
    },
    "machinery_latest": {
        "report": "urgent_orders_report",
        "segment": "MACHINERY",
        "customers": 25,
    },
}


@dataclass(frozen=True)
class _ReportSpec:
    """A report's build function, input tables, default settings and regex for its control total columns."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    defaults: dict
    totalled: str


_DISTANCE_COLUMN_PATTERN = r"[a-z][a-z0-9_]*_miles"
_REPORTS = {
    "impacted_customers_report": _ReportSpec(
        build_impacted_customers_report,
        ("us_cities", "customer_data", "customer_address", "customer_survey"),
        {"regions": AFFECTED_REGIONS, "hubs": HUBS},
        totalled=_DISTANCE_COLUMN_PATTERN,
    ),
    "urgent_orders_report": _ReportSpec(
        build_urgent_orders_report,
        ("customer", "orders", "lineitem"),
        {"segment": AUTOMOBILE, "priority": URGENT, "customers": MAX_REPORT_CUSTOMERS},
        totalled="total_spent",
    ),
}


def _is_matching_string(value: object, pattern: str = ".+") -> bool:
    return isinstance(value, str) and bool(re.fullmatch(pattern, value))


def _is_string_list_mapping(value: object, key_pattern: str = ".+") -> bool:
    return isinstance(value, Mapping) and all(
        _is_matching_string(key, key_pattern)
        and isinstance(strings, list | tuple)
        and all(map(_is_matching_string, strings))
        for key, strings in value.items()
    )


_SETTING_VALIDATORS = {
    "regions": _is_string_list_mapping,
    "hubs": lambda hubs: _is_string_list_mapping(hubs, _DISTANCE_COLUMN_PATTERN)
    and all(len(place) == 2 for place in hubs.values()),
    "segment": _is_matching_string,
    "priority": _is_matching_string,
    "customers": lambda limit: limit is None
    or (type(limit) is int and 0 <= limit < 2**31),
}


def _resolve_settings(name: str, settings: object) -> dict:
    """Validate a run's settings and apply defaults. Raises ``ValueError`` if any is unknown or invalid."""
    if not _is_matching_string(name, r"[A-Za-z0-9][\w-]*"):
        raise ValueError(
            f"{name!r} cannot name a run; use letters, digits, underscores and hyphens"
        )
    if not isinstance(settings, Mapping) or settings.get("report") not in list(
        _REPORTS
    ):
        raise ValueError(f"{name}: report must be one of {', '.join(_REPORTS)}")
    defaults = _REPORTS[settings["report"]].defaults
    for setting in settings.keys() - {"report"}:
        if setting not in defaults:
            raise ValueError(
                f"{name}: unknown setting {setting!r}; this report has {', '.join(defaults)}"
            )
        if not _SETTING_VALIDATORS[setting](settings[setting]):
            raise ValueError(
                f"{name}: {settings[setting]!r} is not valid for {setting}"
            )
    return {**defaults, **settings}


def _run_report(
    tables: Tables, name: str, settings: dict, output_dir: str
) -> DataFrame:
    spec = _REPORTS[settings["report"]]
    settings_json = json.dumps({**settings, "data_dir": tables.folder})
    digest = hashlib.sha256(settings_json.encode()).hexdigest()[:16]
    if not files.exists(tables.spark, f"{output_dir}/{name}/{digest}"):
        with scratch.temporary(), files.appearing_at_once(
            tables.spark, f"{output_dir}/{name}", digest
        ) as staging_dir:
            options = {setting: settings[setting] for setting in spec.defaults}
            spec.build(
                *(tables[table] for table in spec.inputs), **options
            ).write.parquet(f"{staging_dir}/table")
            create_literal_table(
                tables.spark, [(settings_json,)], "settings string"
            ).write.text(f"{staging_dir}/settings")

    report_df = tables.spark.read.parquet(f"{output_dir}/{name}/{digest}/table")
    sums = [
        F.sum(round_to_cents(column))
        for column in report_df.columns
        if re.fullmatch(spec.totalled, column)
    ]
    return report_df.agg(
        F.expr("count(*) AS row_count"),
        F.array(*sums).cast("array<double>").alias("sums"),
    ).selectExpr(
        f"'{name}' AS run_name",
        f"'{settings['report']}' AS report",
        "row_count",
        f"{len(report_df.columns)} AS column_count",
        "aggregate(sums, double(NULL), (total, part) -> coalesce(total + part, total, part)) AS control_total",
    )


def report_runs_from_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    runs: Mapping | str | None = None,
) -> DataFrame:
    """Write a report for each of ``runs`` and return each one's row count, column count and control total.

    ``runs`` maps names to settings and may be a JSON string. ``report`` is either ``impacted_customers_report``,
    with ``regions`` as {state: [city substring]} and ``hubs`` as {NAME_miles: [city, state]}, or
    ``urgent_orders_report``, with ``segment``, ``priority`` and a ``customers`` limit (null for no limit).
    Omitted settings use the report's defaults. Settings and inputs are validated before anything is written.

    A run's ``table`` and ``settings`` are written to ``output_dir/NAME/DIGEST``, where the digest is a hash of
    all settings. A restarted job therefore skips completed runs, and changed settings never reuse stale output.
    The control total is the sum of the distance columns, or of ``total_spent``.
    """
    runs = (
        json.loads(runs)
        if isinstance(runs, str)
        else DEFAULT_RUNS if runs is None else runs
    )
    if not isinstance(runs, Mapping) or not runs:
        raise ValueError("runs must map at least one name to its settings")
    resolved_runs = {
        name: _resolve_settings(name, settings) for name, settings in runs.items()
    }
    tables = Tables(spark, data_dir)
    tables.validate(
        *{
            table
            for settings in resolved_runs.values()
            for table in _REPORTS[settings["report"]].inputs
        }
    )
    output_dir = output_dir or scratch.new_scratch_folder(spark, "runs").path
    return reduce(
        DataFrame.union,
        (
            _run_report(tables, name, settings, output_dir)
            for name, settings in resolved_runs.items()
        ),
    )
