"""Encoding and decoding of typed values in the cells of the crawl's CSV files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType

from cratemill.schemas import DOUBLE, LONG, STRING_ARRAY

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[-+]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?[0-9]++)?\z"
_LIST_ENTRY_PATTERN = r"""\s*+(?:null|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')\s*+"""
_LIST_PATTERN = (
    rf"\A\s*+\[(?:{_LIST_ENTRY_PATTERN}(?:,{_LIST_ENTRY_PATTERN})*+|\s*+)\]\s*+\z"
)


def decode_integer(cell: Column, data_type: DataType) -> Column:
    """Parse digits with an optional minus sign; return null on invalid input or overflow."""
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))


def decode_double(cell: Column) -> Column:
    """Parse a finite decimal number with an optional exponent; return null on invalid input."""
    number = cell.try_cast(DOUBLE)
    return F.when(cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def decode_count(cell: Column) -> Column:
    """Parse a decimal number and truncate it to a long, so ``1000.0`` becomes 1000."""
    return F.coalesce(decode_integer(cell, LONG), decode_double(cell).try_cast(LONG))


def decode_flag(cell: Column) -> Column:
    """Parse ``1`` or ``0`` as a boolean; return null on invalid input."""
    return F.when(cell.isin("0", "1"), cell == "1")


def decode_list(cell: Column) -> Column:
    """Parse a JSON array of nulls and single- or double-quoted strings; return null if invalid.

    The regex rejects input that ``from_json`` alone would accept: elements of other types, and
    trailing text after the closing bracket.
    """
    return F.when(
        cell.rlike(_LIST_PATTERN), F.from_json(cell, STRING_ARRAY.simpleString())
    )


def encode_cell(value: Column, data_type: DataType) -> Column:
    """Serialize arrays as JSON and booleans as 1 or 0, leaving other types to the CSV writer."""
    if isinstance(data_type, ArrayType):
        return F.to_json(value)
    if isinstance(data_type, BooleanType):
        return value.cast("int")
    return value
