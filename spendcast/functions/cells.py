"""Typing of worksheet cells that arrive as text.

Cells are trimmed and an empty cell means null. Numbers may be written in
float style (``12.0``), dates in one of three shapes. Every parser returns
null for text it cannot read, and a companion ``*_fails`` expression tells a
non-empty unreadable cell apart from an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial days count from this wall-clock origin.
SERIAL_EPOCH = "1899-12-30 00:00:00"
# The serial day after 9999-12-31.
SERIAL_DAYS = 2958466

_INT_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
_DMY_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
_SERIAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"


def cell(name: str) -> Column:
    """The trimmed cell text, null when empty."""
    trimmed = F.trim(F.col(name))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def parse_integer(text: Column) -> Column:
    """Whole number, accepting a float-style ``.0`` tail; null otherwise."""
    digits = F.regexp_replace(text, r"\.0+$", "")
    return F.when(text.rlike(_INT_TEXT), digits.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def parse_invoice_no(text: Column) -> Column:
    """Invoice number as text, with a float-style trailing ``.0`` removed."""
    return F.regexp_replace(text, r"\.0$", "")


def parse_timestamp(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss``, ``dd/MM/yyyy HH:mm`` or a serial day number.

    Impossible dates (31/02) give null, as does any other shape. A serial
    number's fraction is the time of day, rounded to the nearest second; one
    after 9999-12-31 gives null.
    """

    written = F.when(text.rlike(_ISO_TEXT), text).when(
        text.rlike(_DMY_TEXT), F.regexp_replace(text, _DMY_TEXT, "$3-$2-$1 $4:$5:00")
    )
    seconds = F.round(text.try_cast("decimal(20,9)") * F.lit(86400)).cast("long")
    serial = F.lit(SERIAL_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )
    return F.when(text.rlike(_SERIAL_TEXT), F.when(seconds < SERIAL_DAYS * 86400, serial)).otherwise(
        written.try_cast("timestamp_ntz")
    )


def fails(text: Column, parsed: Column) -> Column:
    """A non-empty cell whose value could not be read."""
    return text.isNotNull() & parsed.isNull()
