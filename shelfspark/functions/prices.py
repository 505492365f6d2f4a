"""Price expressions for both chains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import col_of, utrim

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def is_bad_number(c: Column | str) -> Column:
    """True when the text is present but is not a decimal number after trimming."""
    c = col_of(c)
    return c.isNotNull() & ~utrim(c).rlike(DECIMAL_TEXT)


def to_number(c: Column | str, default: float | None = None) -> Column:
    """Text to double after trimming; null (or unparseable) gives `default`."""
    n = utrim(col_of(c)).try_cast("double")
    return n if default is None else F.coalesce(n, F.lit(float(default)))


def first_price(campaigns: Column | str, product_prices: Column | str) -> Column:
    """The price block a BHX listing is sold at.

    The first campaign's `productPrice` when there is a campaign (null when that
    campaign has none, without falling back), else the first base price, else
    null. "First" is the lowest index, not the lowest price.
    """
    camp = col_of(campaigns)
    base = col_of(product_prices)
    return (
        F.when(F.coalesce(F.size(camp), F.lit(0)) > 0, F.get(camp, 0)["productPrice"])
        .when(F.coalesce(F.size(base), F.lit(0)) > 0, F.get(base, 0))
    )


def price_columns(block: Column) -> dict[str, Column]:
    """price, sys_price, discount_percent and validity dates from a price block.

    A start or due time that is null or '' falls back to the purchase-order date.
    """
    return {
        "price": block["price"],
        "sys_price": block["sysPrice"],
        "discount_percent": block["discountPercent"],
        "date_begin": F.coalesce(F.nullif(block["startTime"], F.lit("")), block["poDate"]),
        "date_end": F.coalesce(F.nullif(block["dueTime"], F.lit("")), block["poDate"]),
    }


def effective_price(sale_price: Column | str, original_price: Column | str) -> Column:
    """Catalog price of a WM item: the sale price unless it is 0, else the list price."""
    sale, orig = col_of(sale_price), col_of(original_price)
    return F.when(sale != 0, sale).otherwise(orig)


def discount_percent(sale_price: Column | str, original_price: Column | str) -> Column:
    """(list - sale) / list * 100 to two places, ties to even; 0 without a list price.

    An item with no sale price therefore reads 100, and a sale above list is negative.
    """
    sale, orig = col_of(sale_price), col_of(original_price)
    return F.when(orig > 0, F.bround((orig - sale) / orig * 100, 2)).otherwise(F.lit(0.0))
