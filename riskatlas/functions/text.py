"""String expressions used when cleaning sales and joining on postcodes.

All of them are built from Spark SQL functions, so they run inside the JVM
and are null-preserving: a null input gives a null output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's ``str.strip`` sees it: tab, line feed,
# vertical tab, form feed, carriage return, the file, group, record and unit
# separators, space, next line, no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
OUTER_WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Leading postcode district: one or two letters, then one or two digits.
# "SW1A 1AA" gives "SW1" because the pattern stops at the digits.
POSTCODE_DISTRICT_PATTERN = r"^([A-Z]{1,2}[0-9]{1,2})"


def strip_outer(col: Column | str) -> Column:
    """Remove outer white space, tabs included (``trim`` keeps tabs)."""
    return F.btrim(_as_col(col), F.lit(OUTER_WHITE_SPACE))


def normalise_code(col: Column | str) -> Column:
    """Strip outer white space and upper-case: postcodes, labels, codes."""
    return F.upper(strip_outer(col))


def title_case(col: Column | str) -> Column:
    """Strip, then upper-case every letter that starts the text or follows a
    non-letter and lower-case the others.

    ``initcap`` only capitalises after spaces ("Stoke-on-trent"); this gives
    "Stoke-On-Trent" and "King'S Lynn". Text of ASCII letters and spaces
    (most names) goes straight to ``initcap``. Other text gets a space after
    every non-letter, so ``initcap`` capitalises there too, and the added
    spaces are removed again. No array is built per row, so the expression
    stays inside whole-stage code generation.
    """
    stripped = strip_outer(col)
    spaced = F.regexp_replace(stripped, r"(\P{L})", "$1 ")
    general = F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
    return F.when(stripped.rlike(r"^[A-Za-z ]*\z"), F.initcap(stripped)).otherwise(general)


def postcode_district(col: Column | str) -> Column:
    """Leading district of a clean postcode, or null when there is none."""
    return F.nullif(F.regexp_extract(_as_col(col), POSTCODE_DISTRICT_PATTERN, 1), F.lit(""))


def is_blank_or_null(col: Column | str) -> Column:
    """True for null or the empty string; a value of only spaces is not blank."""
    c = _as_col(col)
    return c.isNull() | (c == F.lit(""))


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
