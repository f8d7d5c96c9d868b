"""Monetary amounts, which are stored and compared as doubles but summed as exact cents.

A double needs up to 311 digits in cents, while a decimal holds only 38. Cents are therefore represented as an array
of 24-digit *limbs*, least significant first. Limbs are summed element-wise without carrying, so totals can be merged
and subtracted in any order, with headroom for 10 ** 13 amounts. Carries are propagated only when a total is read.
Typical amounts fit in a single limb.
"""

from collections.abc import Callable
from fractions import Fraction
from math import floor
from operator import sub

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# Amounts at or above ALERT_THRESHOLD raise an alert; deployments may override it. HIGH_RISK_AMOUNT is fixed.
ALERT_THRESHOLD = 10_000.0
HIGH_RISK_AMOUNT = 10_000.0

LIMB_DIGITS = 24
MAX_LIMBS = 13
_LIMB = "decimal(28,2)"
_LIMB_SUM = "decimal(38,2)"
TOTAL_TYPE = f"array<{_LIMB_SUM}>"
# At or above this magnitude, the JVM does not always format a double with the fewest digits.
_LARGE_AMOUNT_THRESHOLD = 1e15
# Once the higher limbs exceed this magnitude, the lower limbs cannot change the sign of the total.
_DOMINANT_LIMB_THRESHOLD = 5 * 10**11


def is_finite(amount: Column | str) -> Column:
    """Check that ``amount`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(amount) < float("inf")


def is_at_least(amount: Column, limit: float) -> Column:
    """Check ``amount >= limit``, excluding NaN, which Spark sorts above every number."""
    return (amount >= limit) & ~F.isnan(amount)


def risk_level(amount: Column) -> Column:
    """Classify ``amount`` as ``high`` or ``normal`` risk. Null input returns null."""
    return F.when(is_at_least(amount, HIGH_RISK_AMOUNT), "high").when(
        amount.isNotNull(), "normal"
    )


def cents(amount: Column) -> Column:
    """Convert the shortest decimal form of ``amount`` to limbs, rounded half-up to cents; null if not finite."""
    small_amount_case = F.when(
        F.abs(amount) < _LARGE_AMOUNT_THRESHOLD, F.array(amount.try_cast(_LIMB))
    )
    return small_amount_case.when(is_finite(amount), _large_amount_to_limbs(amount))


def get_limb_count(df: DataFrame, amount: str = "amount") -> int:
    """Return the number of limbs needed for the largest finite ``amount`` in ``df``.

    Streaming DataFrames use ``MAX_LIMBS`` because future amounts are unknown.
    """
    if df.isStreaming:
        return MAX_LIMBS
    max_abs_amount = df.filter(is_finite(amount)).agg(F.max(F.abs(amount))).first()[0]
    return len(_amount_to_limbs(max_abs_amount or 0.0))


def sum_cents(
    values: Column | str, limb_count: int, window: WindowSpec | None = None
) -> Column:
    """Sum cents or totals of at most ``limb_count`` limbs, either as an aggregate or over ``window``."""
    limb_sums = (F.sum(F.get(values, i)) for i in range(limb_count))
    return F.array(
        *(limb_sum.over(window) if window else limb_sum for limb_sum in limb_sums)
    )


def combine_totals(
    combine: Callable[[Column, Column], Column], left: Column | str, right: Column | str
) -> Column:
    """Combine two totals limb by limb with a linear function, such as subtraction."""
    return F.zip_with(
        left, right, lambda x, y: combine(F.zeroifnull(x), F.zeroifnull(y))
    )


def exceeds(total: Column, limit: float) -> Column:
    """Check whether ``total`` is strictly greater than ``limit``."""
    limit_limbs = F.array(
        *(F.lit(f"{limb}e-2").cast(_LIMB) for limb in _amount_to_limbs(limit))
    )
    return settled(combine_totals(sub, total, limit_limbs)) > 0


def settled(total: Column | str) -> Column:
    """Collapse the limbs of ``total`` into one decimal. Beyond 35 integer digits, only the sign is correct."""
    base = F.expr(f"{10**LIMB_DIGITS}BD")

    def add_limb(acc: Column, limb: Column) -> Column:
        clamped = F.least(
            F.greatest(acc, F.lit(-_DOMINANT_LIMB_THRESHOLD)),
            F.lit(_DOMINANT_LIMB_THRESHOLD),
        ).cast("decimal(14,2)")
        return (clamped * base + F.zeroifnull(limb)).cast(_LIMB_SUM)

    return F.aggregate(F.reverse(total), F.lit(0).cast(_LIMB_SUM), add_limb)


def total_to_decimal(total: Column | str) -> Column:
    """Convert ``total`` to the output decimal type, or null if it has more than 16 integer digits."""
    return settled(total).try_cast("decimal(18,2)")


def mean_from_total(total: Column | str, count: Column) -> Column:
    """Return ``total`` divided by ``count`` as a double."""
    limb_means = F.transform(
        F.reverse(total), lambda limb: F.zeroifnull(limb).cast("double") / count
    )
    return F.aggregate(
        limb_means,
        F.lit(0.0),
        lambda acc, limb_mean: acc * 10.0**LIMB_DIGITS + limb_mean,
    )


def _large_amount_to_limbs(amount: Column) -> Column:
    """Convert a large amount to limbs by splitting its decimal digit string."""
    magnitude = F.abs(amount)
    *candidates, full_precision = (
        F.format_string(f"%.{decimals}e", magnitude) for decimals in (14, 15, 16)
    )
    shortest = F.coalesce(
        *(F.when(text.try_cast("double") == magnitude, text) for text in candidates),
        full_precision,
    )
    exponent = F.substring_index(shortest, "e", -1).try_cast("int")
    digits = F.lpad(
        F.rpad(F.regexp_replace(shortest, r"\.|e.*", ""), exponent + 3, "0"),
        MAX_LIMBS * LIMB_DIGITS,
        "0",
    )
    limb_pattern = rf"(?:\A(?:0{{{LIMB_DIGITS}}})*)?(\d{{{LIMB_DIGITS}}})"
    replacement = F.when(amount < 0, "-$1e-2 ").otherwise("$1e-2 ")
    return F.reverse(
        F.split(F.rtrim(F.regexp_replace(digits, limb_pattern, replacement)), " ")
    ).try_cast(f"array<{_LIMB}>")


def _amount_to_limbs(amount: float) -> list[int]:
    """Round ``amount`` down to integer cents and split it into limbs."""
    amount_cents = floor(Fraction(repr(amount)) * 100)
    sign = -1 if amount_cents < 0 else 1
    digit_count = len(str(abs(amount_cents)))
    return [
        sign * (abs(amount_cents) // 10**shift % 10**LIMB_DIGITS)
        for shift in range(0, digit_count, LIMB_DIGITS)
    ]
