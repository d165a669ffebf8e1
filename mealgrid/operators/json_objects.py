"""Parse JSON objects stored in string columns.

A string is *malformed* unless it is exactly one well-formed JSON object with no duplicate keys at any level.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the start of a number with 16 or more digits, or with a three-digit exponent.
_LONG_NUMBER = r"[\d.]{16}|[\d.]++[eE][-+]?\d{3}"


def may_mention(json_col: str, *keywords: str) -> Column:
    """Return a predicate that is false only if the JSON cannot contain any of the plain keywords, even escaped.

    A substring search is far cheaper than parsing, so highly selective jobs use this as a prefilter.
    """
    return reduce(
        or_,
        (F.contains(json_col, F.lit(substring)) for substring in (*keywords, "\\u")),
    )


def _simple_object_pattern(most_members: int) -> str:
    """Build a regex for the common case: a small object with unique keys and string values without escapes."""
    pattern = ""
    for position in range(most_members, 0, -1):
        unique_key_lookahead = "".join(rf"(?!\{group})" for group in range(1, position))
        pattern = rf'{unique_key_lookahead}("\w+"): ?"[^"\\\x00-\x1f]*"{pattern}'
        pattern = f"(?:, ?{pattern})?" if position > 1 else pattern
    return rf"^\{{{pattern}\}}\z"


def _unique_number_prefix(json_col: str) -> str:
    """Build SQL for a marker prefix that does not collide with any string in the JSON."""
    return f"concat('number', xxhash64({json_col}), ':')"


def _quote_long_numbers(json_col: str) -> str:
    """Build SQL that rewrites numbers that may not fit a double as prefixed strings, preserving their precision."""
    skip_pattern = (
        rf"""(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-?(?:{_LONG_NUMBER}))[-+.\deE]++)*+"""
    )
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*[,\]}])"
    return rf"""regexp_replace({json_col}, r'\G({skip_pattern})({number_pattern})', concat('$1"', {_unique_number_prefix(json_col)}, '$2"'))"""


def _restore_long_numbers(value_sql: str, json_col: str) -> str:
    prefix = _unique_number_prefix(json_col)
    unquoted = rf"""regexp_replace({value_sql}, concat('"?', {prefix}, r'([-+.\deE]+)"?'), '$1')"""
    return f"IF(_has_long_number, {unquoted}, {value_sql})"


def _parse_with_sentinel(
    df: DataFrame, json_col: str, is_wanted: str = "true"
) -> DataFrame:
    """Add ``_exact``, the JSON with long numbers quoted, and ``_sealed``, the parsed array ``[_exact, hash]``.

    Spark's parser ignores anything after the first value, so the hash acts as a sentinel: it is the
    second element only if the input is a single value.
    """
    parse_sql = f"try_parse_json(concat('[', _exact, ',', xxhash64({json_col}), ']'))"
    return (
        df.selectExpr(
            "*",
            rf"{is_wanted} AND {json_col} RLIKE r'[-:,\[\s](?:{_LONG_NUMBER})' AS _has_long_number",
        )
        .selectExpr(
            "*",
            f"IF(_has_long_number, {_quote_long_numbers(json_col)}, {json_col}) AS _exact",
        )
        .selectExpr("*", f"IF({is_wanted}, {parse_sql}, NULL) AS _sealed")
    )


def _is_object(json_col: str, strict: bool = False) -> str:
    """Build a SQL predicate that uses the sentinel in ``_sealed`` to check for exactly one JSON object."""
    on_invalid = (
        f"raise_error(concat('{json_col} is not JSON: ', {json_col}))"
        if strict
        else "false"
    )
    return rf"""CASE WHEN {json_col} IS NULL THEN false
                     WHEN try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({json_col}) THEN {json_col} RLIKE r'^\s*\{{'
                     ELSE {on_invalid} END"""


def extract_fields(
    df: DataFrame,
    json_col: str,
    fields: Mapping[str, str],
    *,
    strip: str = "",
    strict: bool = False,
) -> DataFrame:
    """Add a string column for each ``{column: top-level key}`` entry in ``fields``, plus an ``is_malformed`` flag.

    Keys are case-sensitive and consist of word characters. Strings are decoded, other values are returned
    as compact JSON, and the characters in ``strip`` are trimmed from both ends. Missing keys, JSON nulls
    and malformed input yield null. With ``strict``, unparseable input fails the job instead. Very long or
    large numbers are preserved verbatim.

    Simple, flat objects use a substring-based fast path that costs about a third as much as parsing.
    """

    def extract_value(key: str) -> Column:
        key_literal = f"""'"{key}":'"""
        next_string = f"""substring_index(substring_index(substring_index({json_col}, {key_literal}, -1), '"', 2), '"', -1)"""
        fast_path = f"IF(contains({json_col}, {key_literal}), {next_string}, NULL)"
        parsed = f"try_variant_get(_sealed, '$[0].{key}', 'string')"
        # A variant renders 1.0 as 1 and sorts keys, so read the rare affected values from the source JSON.
        verbatim = rf"IF({parsed} RLIKE r'^(?:-?\d+$|[\[{{])', get_json_object(_exact, '$.{key}'), {parsed})"
        verbatim = _restore_long_numbers(verbatim, json_col)
        return F.btrim(
            F.expr(
                f"CASE WHEN _is_plain THEN {fast_path} WHEN _is_object THEN {verbatim} END"
            ),
            F.lit(strip),
        )

    columns = [extract_value(key).alias(name) for name, key in fields.items()]
    flagged = df.withColumn(
        "_is_plain", F.rlike(json_col, F.lit(_simple_object_pattern(most_members=5)))
    )
    return (
        _parse_with_sentinel(flagged, json_col, is_wanted="NOT _is_plain").selectExpr(
            "*", f"_is_plain IS TRUE OR {_is_object(json_col, strict)} AS _is_object"
        )
        # Emit the fields from a generator to block predicate pushdown below the parse,
        # where each downstream filter would parse the JSON again.
        .select(
            *df.columns,
            F.inline(
                F.array(F.struct(*columns, F.expr("NOT _is_object AS is_malformed")))
            ),
        )
    )


def explode_members(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per top-level member, with ``json_key``, ``value_type``, ``string_value`` and ``value_json``.

    ``string_value`` is null for non-string values. Malformed input and empty objects produce no rows.
    """
    parsed = _parse_with_sentinel(df, json_col)
    objects = parsed.selectExpr(
        "*",
        f"IF({_is_object(json_col)}, variant_get(_sealed, '$[0]'), NULL) AS _object",
    )
    members = objects.lateralJoin(
        df.sparkSession.tvf.variant_explode(F.col("_object").outer())
    )
    is_quoted_number = f"_has_long_number AND startswith(string(value), {_unique_number_prefix(json_col)})"
    value_type = f"""CASE left(schema_of_variant(value), 4) WHEN 'STRI' THEN IF({is_quoted_number}, 'number', 'string')
                     WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array'
                     WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
    return members.withColumn("value_type", F.expr(value_type)).selectExpr(
        *df.columns,
        "key AS json_key",
        "value_type",
        "IF(value_type = 'string', string(value), NULL) AS string_value",
        f"{_restore_long_numbers('to_json(value)', json_col)} AS value_json",
    )
