"""Strict parsers for raw string columns.

Spark's casts are lenient: they accept ``2024-12`` as a date and ``1e3`` as a price. These parsers
accept one format per type, ignore surrounding spaces, and return null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

# The accepted format for each type. Year 0000 is rejected because it is not a calendar year.
_TYPE_PATTERNS = {
    IntegerType: r"[+-]?[0-9]+",
    DecimalType: r"[+-]?[0-9]+(\.[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# An RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear on long text.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'


def needs_parsing(data_type: DataType) -> bool:
    """Return whether raw values of this type must be parsed rather than passed through."""
    return type(data_type) in _TYPE_PATTERNS


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; null if malformed or out of range. Decimals round half up."""
    if not needs_parsing(data_type):
        return text
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"),
        trimmed.try_cast(data_type),
    )


def split_csv_record(record: Column, num_fields: int) -> Column:
    """Split an RFC 4180 record, keeping quotes; null unless it has exactly ``num_fields`` fields."""
    is_valid = record.rlike(r"\A" + ",".join([_CSV_FIELD] * num_fields) + r"\z")
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CSV_FIELD + ","), 1
    )
    return F.when(is_valid, fields)


def csv_value(field: Column) -> Column:
    """Unquote a CSV field. An empty field becomes null, whereas ``""`` becomes an empty string."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
