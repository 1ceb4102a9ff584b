"""Text expressions used on screens and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the store shows for missing values.
WALK_IN_NAME = "Cliente General"
MISSING = "N/A"
NO_DESCRIPTION = "Sin descripción"


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def or_placeholder(col: Column | str, placeholder: str = MISSING) -> Column:
    """The value, or ``placeholder`` when it is NULL or empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(placeholder))


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or empty after trimming outer whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == F.lit(""))


def contains_ignore_case(col: Column | str, term: str) -> Column:
    """Case-insensitive plain substring test; ``%`` and ``_`` are literal and
    accents are significant. An empty term matches every non-NULL value."""
    c = F.col(col) if isinstance(col, str) else col
    if not term:
        return F.lit(True)
    return F.coalesce(F.lower(c).contains(F.lower(F.lit(term))), F.lit(False))
