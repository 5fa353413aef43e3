"""Numeric parsing and rounding expressions.

Spark's ``round`` rounds half up on the binary value, which differs from the
half-to-even rounding the scores are defined with. ``rint(x * 10^n) / 10^n``
reproduces NumPy's rounding exactly, so it is used everywhere a double is
rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskatlas.functions.text import strip_outer

# A plain decimal number: optional sign, digits with an optional fraction,
# or a fraction alone. No exponent, no thousands separators, no "NaN".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Wide enough for any price or measurement without losing digits.
_EXACT_DECIMAL = "DECIMAL(38,10)"


def parse_decimal(col: Column | str) -> Column:
    """Parse text as an exact decimal after removing outer white space.

    Returns null for null, empty or non-numeric text (``POA``, ``n/a``).
    """
    text = strip_outer(_as_col(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(_EXACT_DECIMAL))


def parse_double(col: Column | str) -> Column:
    """Lenient number parse to double: null when the text is not a decimal."""
    return parse_decimal(col).cast("double")


def truncate_to_long(dec: Column) -> Column:
    """Truncate a decimal toward zero to BIGINT; null if out of range."""
    return dec.try_cast("bigint")


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy does.

    Adding 0.0 clears negative zero so that -0.0 and 0.0 compare and hash alike.
    """
    scale = float(10**places)
    return F.rint(_as_col(col) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_decimal_half_up(col: Column | str, places: int) -> Column:
    """Round half up on the exact decimal value (52.45 gives 52.5).

    The double is first read back as a two-more-places decimal, which is exact
    for values that already carry at most ``places + 2`` decimals.
    """
    dec = _as_col(col).cast(f"DECIMAL(20,{places + 2})")
    return F.round(dec, places).cast("double")


def exact_mean_half_even(total: Column, count: Column, places: int) -> Column:
    """Round ``total / count`` half to even at ``places`` decimals, exactly.

    ``total`` must be an exact (integer or decimal) sum; the division and the
    rounding run on decimals, so means that land on a rounding tie are
    resolved the same way regardless of summation order.
    """
    quotient = total.cast("DECIMAL(38,12)") / count.cast("DECIMAL(20,0)")
    return F.bround(quotient, places).cast("double")


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
