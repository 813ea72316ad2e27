"""Text helpers: UTF-8 handling, white space, headers and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space, as a Java regex class (Spark evaluates regexes on the JVM).
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_utf8(binary: Column) -> Column:
    return F.is_valid_utf8(binary.cast("string"))


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, CR, NBSP ...)."""
    return F.regexp_replace(text, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def header_value(headers: Column, name: str) -> Column:
    """UTF-8 value of the first header whose key is exactly ``name``."""
    first = F.get(F.filter(headers, lambda h: h["key"] == F.lit(name)), 0)
    return utf8_text(first["value"])


def percent_label(value: Column) -> Column:
    """A gauge label such as ``'42.5%'``."""
    return F.concat(value.cast("string"), F.lit("%"))


def rate_label(rate: Column) -> Column:
    """A rate with exactly one decimal, such as ``'2.5 msg/s'``."""
    return F.format_string("%.1f msg/s", rate)
