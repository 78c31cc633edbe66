"""Helpers for parsing the catalog's delimited list fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    lit,
    nullif,
    split,
)

from creditroll.schemas import MISSING


def marker_to_null(text: Column | str, marker: str = MISSING) -> Column:
    """Replace exact matches of the missing-value marker with null."""
    return nullif(text, lit(marker))


def tokens(field: Column | str, delimiter: str = ",") -> Column:
    """Split a field into verbatim tokens, keeping empty and duplicate ones. Null input returns null."""
    return split(field, re.escape(delimiter))


def title_tokens(field: Column | str = "knownForTitles") -> Column:
    """Split a title list into tokens, or return null if the field is null or the missing-value marker."""
    return tokens(marker_to_null(field))


def title_count(field: Column | str = "knownForTitles") -> Column:
    """Count the distinct tokens in a title list, or return null if the list is missing."""
    return array_size(array_distinct(title_tokens(field))).cast("long")


def valid_tokens(field: Column | str) -> Column:
    """Return the distinct tokens, excluding empty strings and the missing-value marker."""
    return array_except(tokens(field), array(lit(""), lit(MISSING)))
