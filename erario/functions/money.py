"""Sums, ratios and rounding for monetary amounts. Amounts remain decimals until the final division."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    pmod,
    positive,
    rint,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
)

from erario.schemas import AMOUNT_SUM

MILLION = 1_000_000
BILLION = 1_000_000_000

# Well above the relative error of a few double-precision operations.
DOUBLE_TOLERANCE = 1e-13


def cast_to_sum_type(amount: Column) -> Column:
    """Cast an amount to the decimal type used for all reported sums."""
    return amount.cast(AMOUNT_SUM)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def total(amount: Column | str = "amount") -> Column:
    """Sum amounts exactly; null if there are no values."""
    return cast_to_sum_type(F.sum(amount))


def sum_if(condition: Column, amount_column: str = "amount") -> Column:
    """Sum amounts exactly over the rows matching a condition; null if there are no values."""
    return total(when(condition, col(amount_column)))


def stage_total(*stages: str) -> Column:
    """Sum amounts exactly over the given stages; null if there are no values."""
    return sum_if(col("stage").isin(*stages))


def multiply_exact(amount: Column, factor: float) -> Column:
    """Multiply using decimal arithmetic so that threshold comparisons are exact."""
    return amount * lit(Decimal(str(factor)))


def _to_cents(amount: Column) -> Column:
    """Convert to whole cents, which doubles represent exactly, so equal ratios yield equal doubles."""
    return rint(amount.cast("double") * 100)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an amount by an amount or a count; null for a zero denominator."""
    return try_divide(_to_cents(numerator), _to_cents(denominator))


def percentage(part: Column, whole: Column) -> Column:
    """Compute ``100 * part / whole``; null if ``whole`` is zero."""
    return try_divide(_to_cents(part) * 100, _to_cents(whole))


def share_pct(part: Column, whole: Column) -> Column:
    """Compute ``100 * part / whole``; null unless ``whole`` is positive."""
    return when(whole > 0, percentage(part, whole))


def in_units(amount: Column, unit: int) -> Column:
    """Express an amount in millions, billions or any other unit."""
    return amount.cast("double") / unit


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, factor: int = 1
) -> Column:
    """Compute ``factor * numerator / denominator``, rounded exactly, half away from zero.

    Dividing and then rounding causes double rounding, which can misround values near a tie.
    Values clearly away from a tie use doubles; the rest fall back to much slower decimal
    modulo arithmetic. Returns null for a zero denominator.
    """
    scale = factor * 10**places
    estimate = try_divide(numerator.cast("double") * scale, denominator.cast("double"))
    nearest = rint(estimate)
    is_near_tie = 0.5 - F.abs(estimate - nearest) <= F.abs(estimate) * DOUBLE_TOLERANCE

    divisor = F.abs(cast_to_sum_type(denominator))
    dividend = F.abs(numerator) * (2 * scale) + divisor
    exact = (dividend - try_mod(dividend, divisor * 2)) / (divisor * 2)

    scaled_result = when(
        is_near_tie, signum(estimate) * exact.cast("double")
    ).otherwise(nearest)
    return normalize_negative_zero(scaled_result / 10**places)


def rounded_percentage(part: Column, whole: Column) -> Column:
    """Compute ``100 * part / whole``, rounded exactly to one decimal place; null if ``whole`` is zero."""
    return rounded_ratio(part, whole, places=1, factor=100)


def _fraction_sum_at_least(fractions: Column, threshold: Column) -> Column:
    """Check exactly whether an array of ``(part, whole)`` fractions sums to at least an integer threshold.

    Denominators must be positive. Runs long division on all fractions together, six digits per step.
    The remaining fractions sum to less than their count, so a deficit that large cannot be recovered.
    Five steps per fraction cover the full precision of the sum type.
    """
    count = size(fractions)

    def long_division_step(state: Column, scale: Column) -> Column:
        def remainder(fraction: Column) -> Column:
            return pmod(fraction.part * scale, fraction.whole)

        def quotient(fraction: Column) -> Column:
            return call_function(
                "div", fraction.part * scale - remainder(fraction), fraction.whole
            )

        deficit = aggregate(
            state.left,
            state.short * scale.cast("long"),
            lambda acc, x: acc - quotient(x),
        )
        remainders = transform(
            state.left, lambda x: x.withField("part", cast_to_sum_type(remainder(x)))
        )
        return struct(
            remainders.alias("left"),
            least(greatest(deficit, lit(0)), count).alias("short"),
        )

    scales = array_prepend(array_repeat(lit(MILLION), 5 * count + 1), 1).cast(
        "array<decimal(7,0)>"
    )
    return (
        aggregate(
            scales,
            struct(fractions.alias("left"), threshold.alias("short")),
            long_division_step,
        ).short
        < count
    )


def mean_percentages(
    df: DataFrame, keys: list[str], part: str, whole: str, output_column: str
) -> DataFrame:
    """Compute the exact mean of ``100 * part / whole`` per group, rounded half away from zero to one decimal place.

    Each group's fractions are collected into an array, so groups must be small (e.g. one row per year).
    As in ``rounded_ratio``, doubles are used unless the mean is near a rounding tie.
    """
    signed_part = when(col(whole) > 0, col(part)).when(col(whole) < 0, -col(part))
    fraction = struct(
        cast_to_sum_type(signed_part).alias("part"),
        cast_to_sum_type(F.abs(whole)).alias("whole"),
    )
    fractions = sort_array(collect_list(when(signed_part.isNotNull(), fraction)))
    groups = df.groupBy(*keys).agg(fractions.alias("fractions"))

    def mean_tenths(part_fn: Callable[[Column], Column]) -> Column:
        terms = transform(
            "fractions", lambda x: 10 * percentage(part_fn(x.part), x.whole)
        )
        term_sum = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        return try_divide(term_sum, size("fractions"))

    tenths = col("tenths")
    error_bound = col("doubt")
    estimates = groups.withColumns(
        {
            "tenths": mean_tenths(positive),
            "doubt": mean_tenths(F.abs) * DOUBLE_TOLERANCE,
        }
    )
    is_near_tie = (0.5 - F.abs(tenths - rint(tenths)) <= error_bound) & (
        error_bound < 0.5
    )
    floor_tenths = floor(F.abs(tenths))
    factor = (signum(tenths) * 2000).cast("decimal(4,0)")
    half_tenths = transform(
        "fractions", lambda x: x.withField("part", cast_to_sum_type(x.part * factor))
    )
    rounds_away = _fraction_sum_at_least(
        half_tenths, size("fractions") * (2 * floor_tenths + 1)
    )
    rounded = when(
        is_near_tie, signum(tenths) * (floor_tenths + rounds_away.cast("int"))
    ).otherwise(rint(tenths))
    return estimates.select(
        *keys, normalize_negative_zero(rounded / 10).alias(output_column)
    )


def normalize_negative_zero(value: Column) -> Column:
    """Convert ``-0.0`` to ``0.0`` so that it is not printed with a minus sign."""
    return value + 0.0
