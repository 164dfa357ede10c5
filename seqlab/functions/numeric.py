"""Exact decimal arithmetic as Column expressions.

Quality verdicts sit right on their thresholds, so every ratio here is exact:
numerator and denominator are scaled to integers held as DECIMAL(38, 0), an
integer quotient is taken, and only then is the decimal point placed.  Spark's
own decimal division rounds at six places, and doubles cannot hold 0.29 * 100,
so neither is used for a result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT38 = DecimalType(38, 0)


def as_int38(col: Column) -> Column:
    """Cast an integer-valued column to DECIMAL(38, 0)."""
    return col.cast(INT38)


def scaled_int(col: Column, scale: int) -> Column:
    """``col * 10**scale`` as DECIMAL(38, 0); exact for a decimal of that scale."""
    if scale == 0:
        return col.cast(INT38)
    return (col.cast(DecimalType(38, scale)) * F.lit(10 ** scale)).cast(INT38)


def _floor_quotient(num: Column, den: Column) -> Column:
    """Exact floor(num / den) for integer-valued num >= 0 and den > 0.

    The decimal quotient is rounded by Spark, so the first guess can be one
    off near an integer; one comparison in each direction corrects it.
    """
    guess = F.floor(num / den).cast(INT38)
    return (
        F.when(guess * den > num, guess - 1)
        .when((guess + 1) * den <= num, guess + 1)
        .otherwise(guess)
    )


def truncated_quotient(num: Column, den: Column) -> Column:
    """Integer quotient of two integer-valued columns, truncated toward zero.

    NULL when either side is NULL or the divisor is zero.
    """
    n, d = as_int38(num), as_int38(den)
    q = _floor_quotient(F.abs(n), F.abs(d))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, q * sign)


def rounded_quotient(num: Column, den: Column) -> Column:
    """Integer quotient of two integer-valued columns, halves away from zero.

    NULL when either side is NULL or the divisor is zero.
    """
    n, d = as_int38(num), as_int38(den)
    an, ad = F.abs(n), F.abs(d)
    q = _floor_quotient(an * 2 + ad, ad * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, q * sign)


def place_decimal(q: Column, scale: int, precision: int = 38) -> Column:
    """Turn an integer ``q`` into the decimal ``q / 10**scale`` exactly."""
    if scale == 0:
        return q.cast(DecimalType(precision, 0))
    # DECIMAL(37 - s, 0) times DECIMAL(s, s) is exactly DECIMAL(38, s); a wider
    # factor would make Spark drop scale from the product.
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (q.cast(DecimalType(37 - scale, 0)) * unit).cast(DecimalType(precision, scale))


def ratio(num: Column, den: Column, scale: int, mode: str = "truncate",
          num_scale: int = 0, den_scale: int = 0, precision: int = 38) -> Column:
    """``num / den`` to ``scale`` decimal places, exactly.

    ``num_scale`` and ``den_scale`` give the decimal scale of the inputs (0 for
    integers).  ``mode`` is ``"truncate"`` (toward zero) or ``"half_up"``
    (halves away from zero).  NULL for a NULL input or a zero divisor.
    """
    # num/den * 10^scale == (num * 10^(scale + den_scale)) / (den * 10^num_scale)
    # with both sides integers once their own scales are removed.
    n = scaled_int(num, num_scale)
    if scale + den_scale:
        n = n * F.lit(10 ** (scale + den_scale)).cast(INT38)
    d = scaled_int(den, den_scale)
    if num_scale:
        d = d * F.lit(10 ** num_scale).cast(INT38)
    q = truncated_quotient(n, d) if mode == "truncate" else rounded_quotient(n, d)
    return place_decimal(q, scale, precision)


def format_fixed(col: Column, places: int = 2) -> Column:
    """Text with comma thousands and exactly ``places`` decimals, halves away
    from zero: 1234.505 -> '1,234.51', 0.125 -> '0.13', 0 -> '0.00'.

    ``format_number`` alone rounds halves to even, so the value is rounded
    first and formatted with nothing left to round.
    """
    return F.format_number(F.round(col, places), places)


def gigabases(totalbases: Column) -> Column:
    """Bases as an exact decimal number of gigabases, DECIMAL(38, 9)."""
    return place_decimal(totalbases, 9)


def long_div(num: Column, den: Column) -> Column:
    """Integer division of BIGINT columns, truncated toward zero."""
    return F.call_function("div", num, den)


def _mate_parts(totalbases: Column, own_length: Column, other_length: Column) -> tuple[Column, Column]:
    """Whole bases of one mate and the rest in ten thousandths, rounded half up.

    The bases are divided by the summed length before the own length comes
    in, so no product exceeds the bases themselves by more than the lengths.
    """
    tb, own, other = (c.cast("bigint") for c in (totalbases, own_length, other_length))
    total = F.when(own + other != 0, own + other)
    each = long_div(tb, total)
    left = (tb - each * total) * own
    rest = left - long_div(left, total) * total
    half = F.when(rest < 0, -total).otherwise(total)
    return each * own + long_div(left, total), long_div(rest * F.lit(20_000) + half, total * F.lit(2))


def mate_bases_scaled(totalbases: Column, own_length: Column, other_length: Column) -> Column:
    """One mate's share of the bases, ``totalbases * own / (own + other)``,
    rounded half away from zero to 4 decimals and returned times 10**4 as a
    BIGINT.  NULL when the bases or a length is NULL or the lengths sum to 0.
    A share above 9.2e14 bases does not fit and fails the job; see
    :func:`mate_bases` for one that does."""
    whole, rest = _mate_parts(totalbases, own_length, other_length)
    return whole * F.lit(10_000) + rest


def mate_bases(totalbases: Column, own_length: Column, other_length: Column) -> Column:
    """One mate's share of the bases as an exact DECIMAL(38, 4), for any BIGINT
    number of bases; NULL as for :func:`mate_bases_scaled`."""
    whole, rest = _mate_parts(totalbases, own_length, other_length)
    return place_decimal(as_int38(whole) * F.lit(10_000).cast(INT38) + as_int38(rest), 4)
