"""Sales cleaning and raw-line auditing.

Both are narrow transformations of the raw scan (one filter/projection chain
and one partial aggregate), so ingest is a single pass with no shuffle other
than the audit's small per-file aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.dates import parse_transfer_date
from riskatlas.functions.numbers import parse_decimal, truncate_to_long
from riskatlas.functions.text import is_blank_or_null, normalise_code, title_case

# Property types a standard line may carry; anything else is counted as bad.
PROPERTY_TYPES = ("D", "S", "T", "F", "O")
# Only standard price-paid entries that are additions are kept.
STANDARD_CATEGORY = "A"
ADDITION_STATUS = "A"

CLEAN_SALES_COLUMNS = (
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type", "old_new", "duration",
    "paon", "saon", "street", "locality", "town_city", "district", "county", "ppd_category", "record_status",
    "source_file", "year", "month",
)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw price-paid lines to clean typed sales.

    A line is kept when price, postcode and date are present and non-empty,
    the price is a decimal number above 0, category and status are exactly
    ``A`` (before any trimming), and the date is a real ``YYYY-MM-DD`` date with
    an optional ``HH:mm[:ss]``. Repeated lines stay; change and delete lines are
    dropped, not applied. Prices are truncated toward zero; postcode and
    property type are stripped and upper-cased; town and county are stripped
    and title-cased; year and month come from the date.
    """
    price_num = parse_decimal("price")
    when = parse_transfer_date("date_of_transfer")
    checked = raw.withColumns({"__price": price_num, "__when": when})
    kept = checked.where(
        ~is_blank_or_null("price") & ~is_blank_or_null("postcode") & ~is_blank_or_null("date_of_transfer")
        & (F.col("ppd_category") == F.lit(STANDARD_CATEGORY))
        & (F.col("record_status") == F.lit(ADDITION_STATUS))
        & (F.col("__price") > 0)
        & truncate_to_long(F.col("__price")).isNotNull()
        & F.col("__when").isNotNull()
    )
    out = kept.withColumns({
        "price": truncate_to_long(F.col("__price")),
        "date_of_transfer": F.col("__when"),
        "postcode": normalise_code("postcode"),
        "property_type": normalise_code("property_type"),
        "town_city": title_case("town_city"),
        "county": title_case("county"),
        "year": F.year("__when").cast("int"),
        "month": F.month("__when").cast("int"),
    })
    return out.select(*CLEAN_SALES_COLUMNS)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def quality_counts() -> list[Column]:
    """Audit aggregates over raw lines; case and white space matter as stated."""
    price_num = parse_decimal("price")
    return [
        F.count(F.lit(1)).alias("rows_in"),
        _count_if(is_blank_or_null("price")).alias("null_price"),
        _count_if(is_blank_or_null("postcode")).alias("null_postcode"),
        _count_if(is_blank_or_null("date_of_transfer")).alias("null_date"),
        _count_if(F.coalesce(price_num == 0, F.lit(False))).alias("zero_price"),
        _count_if(~F.coalesce(F.col("property_type").isin(*PROPERTY_TYPES), F.lit(False))).alias("bad_property_type"),
    ]


def quality_log(raw: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Per batch (the source file by default): lines and counts of missing,
    zero and badly typed values, before any cleaning."""
    return raw.groupBy(batch_col).agg(*quality_counts())
