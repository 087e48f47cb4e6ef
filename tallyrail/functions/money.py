"""Exact money arithmetic on integer minor units, with two decimal places in every currency."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from tallyrail.functions.columns import ColumnOrName, column, first_matching_label

WIDE_DECIMAL_TYPE = "decimal(38,0)"

_MAX_AMOUNT = 2**63 - 1
_AMOUNT_PATTERN = r"\A(?:[+-]?[0-9]+(?:\.[0-9]{0,2})?|-?\.[0-9]{1,2})\z"


def to_wide_decimal(amount: ColumnOrName) -> Column:
    """Cast the amount to a decimal wide enough to sum 64-bit amounts without overflow."""
    return column(amount).cast(WIDE_DECIMAL_TYPE)


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum amounts as a wide decimal, or return 0 if there are none. The sum is order-independent."""
    return coalesce(F.sum(to_wide_decimal(amount)), to_wide_decimal(lit(0)))


def try_cast_to_long(amount: ColumnOrName) -> Column:
    """Cast a wide decimal amount to a 64-bit integer, returning null on overflow."""
    return column(amount).try_cast("bigint")


def format_amount(minor_units: ColumnOrName) -> Column:
    """Format minor units as a decimal string, e.g. 7 as ``0.07`` and -1230 as ``-12.30``."""
    return (column(minor_units).cast("decimal(19,0)") * expr("0.01")).cast("string")


def parse_amount(text: Column) -> Column:
    """Parse a trimmed decimal string into minor units, or null if it cannot be converted exactly."""
    minor_units = text.try_cast("decimal(19,2)") * 100
    is_valid = text.rlike(_AMOUNT_PATTERN) & (F.abs(minor_units) <= _MAX_AMOUNT)
    return when(is_valid, try_cast_to_long(minor_units))


def amount_error_reason(text: Column) -> Column:
    """Return the error code for a trimmed string that ``parse_amount`` rejected."""
    return first_matching_label(
        [
            ("AMOUNT_EMPTY", text.isNull() | (text == "")),
            ("AMOUNT_FORMAT", text.rlike(r"\.[^.]*\.")),
            ("AMOUNT_PRECISION", text.rlike(r"\.[^.]{3}")),
        ],
        otherwise="AMOUNT_INVALID",
    )
