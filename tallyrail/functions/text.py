"""Text and metadata helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, concat, lit, nullif, when

from tallyrail.functions.columns import ColumnOrName, column
from tallyrail.model import INSTRUMENT_ENTRIES

# All characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(column(text), lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the string is neither null nor empty."""
    return column(text).isNotNull() & (column(text) != "")


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(r"\P{IsWhite_Space}")


def entry(key: str) -> Column:
    """Return the ``metadata`` value for ``key``, or null if it is missing."""
    return col("metadata")[key]


def payment_instrument() -> Column:
    """Return the payment's card or UPI id prefixed with its rail, or null if it has neither."""
    by_rail = [
        when(col("source") == rail, concat(lit(f"{rail}:"), empty_to_null(entry(key))))
        for rail, key in INSTRUMENT_ENTRIES.items()
    ]
    return coalesce(*by_rail)
