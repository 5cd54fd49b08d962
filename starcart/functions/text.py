"""Empty-string handling and chart label formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, format_string, lit, when


def has_text(text: Column) -> Column:
    """Check that the string is neither null nor empty. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def text_or_default(text: Column, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return when(has_text(text), text).otherwise(default)


def format_money(amount: Column | str) -> Column:
    """Format an amount as currency, e.g. '$1,234.50'."""
    return concat(lit("$"), format_number(amount, 2))


def format_product_label(name: Column | str, category: Column | str) -> Column:
    """Format a product name and category as a label, e.g. 'Kettle (Kitchen)'."""
    return concat(name, lit(" ("), category, lit(")"))


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage, e.g. 0.125 as '12.5%'."""
    return format_string("%.1f%%", ratio * 100)
