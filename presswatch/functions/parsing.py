"""Parsers for the raw values that presses send. Malformed values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

# Every character with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinities with null, as they would otherwise propagate through sums and distort sorting."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def parse_number(text: str) -> Column:
    """Parse a decimal string as a finite double. Stricter than a cast, which also accepts `NaN`, `1d` and `0x1p3`."""
    number = f"try_cast({text} AS double)"
    return F.expr(
        f"if({text} RLIKE r'{NUMBER_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"
    )


def parse_thousands(text: str) -> Column:
    """Parse like `parse_number`, but multiply by 1000 if the string contains `K` or `k`."""
    factor = F.expr(f"if({text} RLIKE '[Kk]', 1000, 1)")
    return parse_number(f"translate({text}, 'Kk', '')") * factor


def parse_time(text: str) -> Column:
    """Parse a UTC timestamp in the exact format `YYYY-MM-DD HH:MM:SS`."""
    return F.expr(
        f"if({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast(concat({text}, 'Z') AS timestamp), NULL)"
    )


def strip_text(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes plain spaces only."""
    return F.btrim(column, F.lit(WHITESPACE))
