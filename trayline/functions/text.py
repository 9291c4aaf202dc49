"""String cleaning, comparison and formatting."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.functions.columns import ColumnOrName, as_column, holds

# HTML special characters. The ampersand must come first to avoid double-escaping the others.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    text = as_column(text)
    return F.when(text != "", text)


def collapse_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive spaces into one and trim leading and trailing spaces."""
    text = as_column(text)
    return F.trim(
        F.when(text.contains("  "), F.regexp_replace(text, " +", " ")).otherwise(text)
    )


def replace_suffix(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace the suffix ``old`` with ``new``, leaving strings without that suffix unchanged."""
    text = as_column(text)
    stem = F.left(text, F.length(text) - len(old))
    return F.when(text.endswith(old), F.concat(stem, F.lit(new))).otherwise(text)


def differs_ignoring_case(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether both strings are non-null and differ, ignoring case. Never returns null."""
    return holds(F.lower(left) != F.lower(right))


def escape_html(text: ColumnOrName) -> Column:
    """Escape ``text`` for use in an HTML element or attribute."""
    escaped = as_column(text)
    for character, entity in HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def render_template(template: str, **values: ColumnOrName) -> Column:
    """Replace each ``{field}`` in ``template`` with its value. Nulls render as empty strings.

    A field missing from ``values`` resolves to the column of that name. Dates use ISO format.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field:
            parts.append(as_column(values.get(field, field)).cast("string"))
    return F.concat_ws("", *parts)
