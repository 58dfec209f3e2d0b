"""Parsing of numeric extract text.

Extract numbers are spreadsheet exports such as '412.0'.  They are read
through an exact decimal so that '2.5' rounds to 3 and '1.0' becomes 1;
a direct cast to int would reject '1.0'.  Casts are strict: under ANSI mode a
malformed number stops the job, which is how staging refuses bad input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedstar.schemas import MONEY

PARSE_TYPE = "decimal(38,10)"

# Market threshold: sales at or above this price are valid market sales.
MARKET_THRESHOLD = 10000

# A decimal number as written in the extracts: optional sign, digits, and an
# optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_number(c: Column) -> Column:
    """Exact decimal value of trimmed text; fails the job on malformed text."""
    return F.trim(c).cast(PARSE_TYPE)


def try_parse_number(c: Column) -> Column:
    """Exact decimal value of trimmed text, NULL when it does not parse."""
    return F.trim(c).try_cast(PARSE_TYPE)


def to_int(c: Column) -> Column:
    """Integer value, rounding halves away from zero."""
    return F.round(parse_number(c), 0).cast("int")


def to_money(c: Column) -> Column:
    return parse_number(c).cast(MONEY)


def is_number_text(c: Column) -> Column:
    return F.trim(c).rlike(NUMBER_PATTERN)


def market_flag(price: Column, threshold: int = MARKET_THRESHOLD) -> Column:
    """1 when the exact price reaches the threshold, else 0."""
    return F.when(price >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
