"""Strict parsers for raw string columns. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.numeric import finite

# Spark's built-in casts are more lenient: they accept "1.5d", hexadecimal, "NaN" and "2020-1-5".
DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(DECIMAL_NUMBER), finite(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))
