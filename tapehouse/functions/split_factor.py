"""Stock split adjustment factors in decimal arithmetic.

Adjusted values are rounded once, half away from zero, and common ratios such as 2 or 1.5 often produce exact
ties. With binary floating point, representation error in the product of ratios would decide those ties.
A factor therefore holds a `shares` and a `price` multiplier, each a 26-digit significand (`digits`) with a
base-10 exponent. Multipliers that need more precision are rounded up, so exact ties always round correctly
and the error is otherwise negligible. The arithmetic is the same at every magnitude, and a result that
overflows its type raises an error.

Scaling by a power of ten requires a slow string conversion. Each factor is converted once with
`to_fixed_point`, so adjusting a bar needs only decimal multiplication.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    concat,
    floor,
    left,
    length,
    lit,
    raise_error,
    repeat,
    rpad,
    struct,
    substring,
    when,
)

from tapehouse.schemas import ADJUSTED_PRICE, SPLIT_RATIO

_SIGNIFICANT_DIGITS = 26
# Maximum multiplier scales that keep price and volume products within the 38-digit decimal precision limit.
_PRICE_PLACES, _VOLUME_PLACES = 25, 18
# Three fractional chunks hold every digit of the smallest multiplier that can yield a non-zero volume.
_VOLUME_PARTS = ("high", "middle", "low")
# Any non-zero value overflows its type at this multiplier, so larger multipliers can be clamped to it.
_MAX_WHOLE = Decimal(10**19 - 1)
_WHOLE = "decimal(19,0)"


def _build_multiplier(significand: Column, exponent: Column) -> Column:
    """Represent significand * 10**exponent, rounded up to `_SIGNIFICANT_DIGITS` digits.

    `significand` must be an integer with at least that many digits.
    """
    excess_digits = length(significand.cast("string")) - _SIGNIFICANT_DIGITS
    digits = ceil(
        _scale_by_power_of_ten(significand, -excess_digits).cast(
            f"decimal(38,{38 - _SIGNIFICANT_DIGITS})"
        )
    ).cast(f"decimal({_SIGNIFICANT_DIGITS + 1},0)")
    return struct(digits.alias("digits"), (exponent + excess_digits).alias("exponent"))


def _scale_by_power_of_ten(number: Column, exponent: Column) -> Column:
    """Return number * 10**exponent as a string, so a cast to decimal rounds only once, from full precision."""
    return concat(number.cast("string"), lit("E"), exponent.cast("string"))


def _multiply_by_ratio(factor: Column, ratio: Column) -> Column:
    precision = SPLIT_RATIO.precision
    shares = factor["shares"]
    price = factor["price"]
    unscaled_text = (ratio * 10**SPLIT_RATIO.scale).cast("bigint").cast("string")
    digits = rpad(unscaled_text, precision, "0").cast(f"decimal({precision},0)")
    exponent = length(unscaled_text) - precision - SPLIT_RATIO.scale
    quotient = ceil(price["digits"] * Decimal(10**precision) / digits) + 1
    return struct(
        _build_multiplier(
            shares["digits"] * digits, shares["exponent"] + exponent
        ).alias("shares"),
        _build_multiplier(quotient, price["exponent"] - precision - exponent).alias(
            "price"
        ),
    )


def cumulative_split_factor(ratios: Column) -> Column:
    """Multiply an array of positive split ratios into a cumulative factor. An empty array yields 1."""
    identity = _build_multiplier(
        lit(Decimal(10**_SIGNIFICANT_DIGITS)), lit(-_SIGNIFICANT_DIGITS)
    )
    return aggregate(
        ratios,
        struct(identity.alias("shares"), identity.alias("price")),
        _multiply_by_ratio,
    )


def value(factor: Column) -> Column:
    """Convert a factor to a double for reporting."""
    return _scale_by_power_of_ten(
        factor["shares"]["digits"], factor["shares"]["exponent"]
    ).cast("double")


def to_fixed_point(factor: Column) -> Column:
    """Convert a factor to the fixed-point representation used by `adjust_price` and `adjust_volume`."""
    return struct(
        _decompose_multiplier(factor["price"], fraction=_PRICE_PLACES).alias("price"),
        _decompose_multiplier(
            factor["shares"], **dict.fromkeys(_VOLUME_PARTS, _VOLUME_PLACES)
        ).alias("shares"),
    )


def _decompose_multiplier(multiplier: Column, **scales: int) -> Column:
    """Split a multiplier into its integer part (`whole`) and named fractional chunks, rounding the last one up."""
    remaining_scale = sum(scales.values())
    digits = multiplier["digits"].cast("string")
    shift = multiplier["exponent"] + remaining_scale
    rounded_up = (
        concat(lit("0"), left(digits, length(digits) + shift)).cast(
            f"decimal({_SIGNIFICANT_DIGITS + 1},0)"
        )
        + 1
    )
    unscaled_text = when(shift < 0, rounded_up.cast("string")).otherwise(
        concat(digits, repeat(lit("0"), shift))
    )
    unscaled_text = concat(lit("0" * remaining_scale), unscaled_text)
    integer_part = left(
        unscaled_text, length(unscaled_text) - remaining_scale
    ).try_cast(_WHOLE)
    parts = [coalesce(integer_part, lit(_MAX_WHOLE)).alias("whole")]
    for name, scale in scales.items():
        fraction = concat(lit("0."), substring(unscaled_text, -remaining_scale, scale))
        parts.append(fraction.cast(f"decimal({scale},{scale})").alias(name))
        remaining_scale -= scale
    return struct(*parts)


def _raise_on_overflow(adjusted: Column, field_name: str) -> Column:
    return coalesce(
        adjusted,
        raise_error(f"A split-adjusted {field_name} is too large for its type."),
    )


def adjust_price(price: Column, factor: Column) -> Column:
    """Divide a price by a `to_fixed_point` factor, to four decimal places. A null factor leaves it unchanged."""
    multiplier = factor["price"]
    scaled = price * multiplier["whole"] + (price * multiplier["fraction"]).cast(
        ADJUSTED_PRICE
    )
    adjusted = _raise_on_overflow(scaled.try_cast(ADJUSTED_PRICE), "price")
    return when(factor.isNull() | price.isNull(), price.cast(ADJUSTED_PRICE)).otherwise(
        adjusted
    )


def adjust_volume(volume: Column, factor: Column) -> Column:
    """Multiply a volume by a `to_fixed_point` factor, rounding to whole shares. A null factor leaves it unchanged."""
    shares = F.abs(volume.cast(_WHOLE))
    multiplier = factor["shares"]
    exact_type = f"decimal(37,{_VOLUME_PLACES})"
    fraction = shares * multiplier[_VOLUME_PARTS[-1]]
    # Long multiplication. Truncating the low-order digits cannot move a value across a rounding boundary.
    for part in reversed(_VOLUME_PARTS[:-1]):
        carry = floor(fraction).cast(_WHOLE) * Decimal(10) ** -_VOLUME_PLACES
        fraction = (shares * multiplier[part]).cast(exact_type) + carry.cast(exact_type)
    scaled = shares * multiplier["whole"] + fraction.cast(_WHOLE)
    adjusted = _raise_on_overflow(
        (scaled * when(volume < 0, -1).otherwise(1)).try_cast("bigint"), "volume"
    )
    return when(factor.isNull() | volume.isNull(), volume).otherwise(adjusted)


def adjusted_change_exceeds_pct(
    before: Column, after: Column, factor: Column, threshold_pct: int
) -> Column:
    """Check whether `after * factor` differs from a positive `before` by strictly more than `threshold_pct` percent."""
    wide_type = "decimal(38,26)"
    lower_bound, upper_bound = (
        (before * (Decimal(100 + change) / 100)).cast(wide_type)
        for change in (-threshold_pct, threshold_pct)
    )
    adjusted = _scale_by_power_of_ten(
        after * factor["shares"]["digits"], factor["shares"]["exponent"]
    )
    return (
        ~adjusted.try_cast(wide_type).between(lower_bound, upper_bound).eqNullSafe(True)
    )
