"""Strict parsers for numeric and date strings. Invalid values become null.

Spark's casts alone are too permissive for malformed exports: they accept ``NaN``, ``1d`` and ``2019-1-5``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_FIXED_POINT_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _matches_format(text: Column, pattern: str) -> Column:
    """Match a regex after a much cheaper byte comparison rejects words, which sort after all numbers and dates."""
    return (text < ":") & text.rlike(pattern)


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(number.cast("double")) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse a finite double from ASCII digits with optional sign, fraction, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(_matches_format(text, _DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer within the range of ``data_type``. Decimal strings such as ``12.0`` become null."""
    return F.when(_matches_format(text, _INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(_matches_format(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as one of the catalog's column types."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, StringType):
        return text
    raise TypeError(f"no reader for columns of type {data_type.simpleString()}")


def whole_part(text: Column) -> Column:
    """Truncate a decimal string to a bigint, or null on overflow. Avoids the precision loss of a cast via double."""
    magnitude = F.abs(parse_decimal(text))
    return (
        F.when(
            text.rlike(_FIXED_POINT_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,18)").try_cast("bigint"))
    )


def has_fraction(text: Column) -> Column:
    """Return whether a decimal string has a nonzero fractional part, or null if it cannot be parsed."""
    return F.when(text.rlike(_FIXED_POINT_PATTERN), text.rlike(r"\.0*[1-9]")).otherwise(
        parse_decimal(text) % 1 != 0
    )


def column_as_double(df: DataFrame, name: str) -> Column:
    """Convert a numeric or string column to double."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_decimal(F.col(name))
    return F.col(name).cast("double")
