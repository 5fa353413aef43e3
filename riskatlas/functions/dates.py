"""Date expressions: strict transfer-date parsing and 360-day calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', optionally followed by ' HH:mm' or ' HH:mm:ss'.
TRANSFER_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"


def parse_transfer_date(col: Column | str) -> Column:
    """Parse a transfer date to TIMESTAMP_NTZ, or null.

    The pattern gate keeps other layouts (``DD/MM/YYYY``, single-digit
    months) out; the cast then rejects dates that do not exist, such as
    30 February, and out-of-range times. Each value is parsed on its own.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TRANSFER_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def day_key(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """``year*10000 + month*100 + day`` as INT.

    A 360-day calendar has 30 February, which ``DateType`` rejects, so climate
    days are compared through this integer key.
    """
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return (y * 10000 + m * 100 + d).cast("int")
