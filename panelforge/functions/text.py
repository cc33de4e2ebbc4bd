"""Column expressions for parsing shop and category names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, substring_index, when

from panelforge.config import DEFAULT_CONFIG, Config

OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def replace_values(value: Column, replacements: Mapping) -> Column:
    """Replace values that exactly match a key in ``replacements``. Replacements are not chained."""
    cases = [when(value == old, new) for old, new in replacements.items()]
    return coalesce(*cases, value)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and no-break spaces."""
    return regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")


def shop_city(name: Column, config: Config = DEFAULT_CONFIG) -> Column:
    """Extract the city (text before the first space) from a shop name, applying spelling fixes."""
    first_word = substring_index(replace_values(name, config.shop_name_fixes), " ", 1)
    return replace_values(first_word, config.city_fixes)


def category_type(name: Column) -> Column:
    """Extract the part of a category name before the first hyphen."""
    return strip(substring_index(name, "-", 1))


def category_subtype(name: Column) -> Column:
    """Extract the second hyphen-separated part of a category name, or the whole name if none."""
    return strip(substring_index(substring_index(name, "-", 2), "-", -1))
