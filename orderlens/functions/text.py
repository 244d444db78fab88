"""Normalization of invoice text, file names and feed names."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")
_EXTENSION_PATTERN = r"\.[^.]*\z"


def normalize_text(text: Column) -> Column:
    """Collapse whitespace, trim and convert to uppercase. Null becomes an empty string."""
    # Most values are already clean, and a substring check avoids decoding them and running the regex.
    needs_collapse = reduce(operator.or_, map(text.contains, _IRREGULAR_WHITESPACE))
    collapsed = when(needs_collapse, regexp_replace(text, r"\s+", " ")).otherwise(text)
    return coalesce(upper(trim(collapsed)), lit(""))


def slugify(name: Column) -> Column:
    """Reduce a name to lowercase letters, digits and underscores. Inner spaces become underscores."""
    normalized = lower(regexp_replace(name, _OUTER_WHITESPACE_PATTERN, ""))
    return regexp_replace(translate(normalized, " ", "_"), "[^a-z0-9_]", "")


def file_stem(file_name: Column) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name, _EXTENSION_PATTERN, "")


def file_extension(file_name: Column) -> Column:
    """Return the last extension, including the dot, or an empty string if there is none."""
    return regexp_extract(file_name, _EXTENSION_PATTERN, 0)
