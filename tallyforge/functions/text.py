"""Text cleaning for missing-value markers, labels, numeric strings and delimited lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    create_map,
    lit,
    regexp_substr,
    replace,
    split,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

# Strings the source systems use for missing values.
MISSING_MARKERS = ("", "NA")

PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null. Other text, including whitespace, is unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)


def first_digits(text: Column) -> Column:
    """Extract the first one or two consecutive digits as a string: ' 36 months' gives '36'."""
    return regexp_substr(text, lit("[0-9]{1,2}"))


def percent_points(text: Column) -> Column:
    """Parse a percentage: '10.65%' gives 10.65, while '10,6%' and 'tbd' give null."""
    number = trim(replace(text, lit("%")))
    return when(number.rlike(PLAIN_DECIMAL), number.try_cast("double"))


def first_word(text: Column) -> Column:
    """Return the first word delimited by spaces or hyphens, or null if there is none."""
    return regexp_substr(text, lit("[^ -]+"))


def first_item(text: Column, separator: str) -> Column:
    """Return the first item of a delimited list, without trimming it."""
    return substring_index(text, separator, 1)


def distinct_items(text: Column, separator: str) -> Column:
    """Split a delimited list into distinct, trimmed, non-empty items."""
    items = transform(split(text, rf"\Q{separator}\E"), lambda item: trim(item))
    return array_remove(array_distinct(items), "")


def replace_exact_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches only, never substrings. Unmapped values are unchanged."""
    lookup = create_map(*(lit(item) for pair in replacements.items() for item in pair))
    return coalesce(try_element_at(lookup, text), text)
