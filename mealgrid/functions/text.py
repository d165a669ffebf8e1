"""Normalization of user-entered text. Trimming removes only ASCII spaces; tabs and accents remain significant."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase text. Used to compare and display place names."""
    return F.upper(F.trim(text))


def lower_trimmed(text: Column | str) -> Column:
    """Trim and lowercase text. Used to compare tags, emails and personal names."""
    return F.lower(F.trim(text))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace, including Unicode separators, to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " "))


def unquoted_tag(text: Column | str) -> Column:
    """Remove the double quotes that editors leave in a recipe tag, then trim and lowercase it."""
    return lower_trimmed(F.replace(text, F.lit('"')))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space. Return null rather than a partial name if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
