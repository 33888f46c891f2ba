"""Strict parsers for manually entered text. Malformed input returns null instead of raising."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, trim, when

# Accepted formats. Casts alone are too lenient: they accept "1e2", "+3" or "2026-1-5".
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COUNT_PATTERN = "[0-9]{1,9}"
_AMOUNT_PATTERN = r"[0-9]{1,8}(\.[0-9]{1,2})?"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_count(text: Column) -> Column:
    """Parse an unsigned integer of up to nine digits."""
    return _cast_if_matches(text, _COUNT_PATTERN, "int")


def parse_amount(text: Column) -> Column:
    """Parse an unsigned decimal with up to eight integer digits and up to two decimal places."""
    return _cast_if_matches(text, _AMOUNT_PATTERN, "decimal(10,2)")


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether any keyword is an exact substring. Supports Parquet predicate pushdown."""
    return reduce(or_, (text.contains(keyword) for keyword in keywords), lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))
