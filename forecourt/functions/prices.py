"""Price arithmetic that preserves all nine decimal places, and business rules for prices.

At the maximum precision of 38, Spark reduces the scale to make room for a carry. Each function
picks operand types that give a result scale of exactly nine, so it is rounded only once (HALF_UP).
Results of 10^29 or more overflow the price type and return null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.domain import (
    ELECTRIC,
    MAX_PLAUSIBLE_PRICE,
    HIKE_CENTS,
    MIN_PLAUSIBLE_PRICE,
    PRICE_TYPE,
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def exact_mean(price: Column | str) -> Column:
    """Aggregate prices to a mean with nine decimal places. ``avg`` would round to thirteen places first."""
    return F.try_divide(F.try_sum(price), F.count(price)).cast(PRICE_TYPE)


def difference(price: Column | str, base: Column | str) -> Column:
    """Return ``price`` minus ``base``."""
    price, base = _to_column(price), _to_column(base)
    direct_diff = price.try_cast("decimal(37,9)") - base.try_cast("decimal(37,9)")
    # Operands that overflow decimal(37,9) are subtracted as unscaled integers (units of 1e-9).
    unscaled_diff = F.try_subtract(
        *(
            _shift_decimal_point(value, 9).try_cast("decimal(38,0)")
            for value in (price, base)
        )
    )
    return F.coalesce(
        direct_diff, _shift_decimal_point(unscaled_diff, -9).try_cast(PRICE_TYPE)
    )


def _shift_decimal_point(number: Column, places: int) -> Column:
    """Return ``number`` times 10^``places`` as a string, avoiding the rounding of decimal multiplication."""
    return F.concat(number.try_cast("string"), F.lit(f"e{places}"))


def relative_change(price: Column | str, base: Column | str) -> Column:
    """Return ``(price - base) / base``, or null when ``base`` is zero."""
    return F.try_divide(difference(price, base).try_cast("decimal(29,9)"), base).cast(
        PRICE_TYPE
    )


def plain_text(number: Column) -> Column:
    """Format a decimal without an exponent or trailing fractional zeros, e.g. '180.5', '200', '0'."""
    text = number.try_cast("string")
    return F.when(
        text.contains("."), F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    ).otherwise(text)


def is_plausible(price: Column | str) -> Column:
    return _to_column(price).between(MIN_PLAUSIBLE_PRICE, MAX_PLAUSIBLE_PRICE)


def is_sold_by_litre(fueltype: Column | str = "fueltype") -> Column:
    return _to_column(fueltype) != ELECTRIC


def is_hike(price: Column | str, previous_price: Column | str) -> Column:
    """Return whether both prices are plausible and the increase is large enough to start a new price cycle."""
    return (
        is_plausible(price)
        & is_plausible(previous_price)
        & (difference(price, previous_price) >= HIKE_CENTS)
    )
