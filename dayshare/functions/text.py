"""Strict parsers for string columns. Malformed input returns null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number_list(text: Column) -> Column:
    """Parse ``[1.5, -2e-3]`` or ``(1.5, -2e-3)`` into an array of doubles.

    Text without matching brackets returns null. An item that is not a finite decimal number
    becomes a null element.
    """
    brackets = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
    items = F.split(F.substring(text, 2, F.length(text) - 2), ",")
    return F.when(brackets.isin("[]", "()"), F.transform(items, _parse_finite_number))


def _parse_finite_number(item: Column) -> Column:
    number = item.try_cast("double")
    return F.when(item.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def format_number_list(*numbers: Column) -> Column:
    """Format numbers as a string that round-trips losslessly through :func:`parse_number_list`."""
    items = F.concat_ws(", ", *[number.cast("string") for number in numbers])
    return F.concat(F.lit("["), items, F.lit("]"))


def parse_iso_day(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(ISO_DAY), text.try_cast("date"))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")
