"""Number rounding and formatting.

Reports use four rounding methods that differ on ties and near-ties. Published figures must match
to the cent, so each method has its own function:

==================  =====  =====  =====  =====
to two places       0.125  1.005  2.665  2.675
==================  =====  =====  =====  =====
``round_scaled``    0.12   1.0    2.66   2.68
``round_half_up``   0.13   1.0    2.67   2.67
``fixed_text``      0.12   1.00   2.67   2.67
``format_grouped``  0.13   1.01   2.67   2.68
==================  =====  =====  =====  =====
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    concat,
    get,
    length,
    lit,
    log2,
    lpad,
    printf,
    regexp_replace,
    rint,
    rpad,
    sequence,
    signum,
    substring,
    substring_index,
    transform,
    translate,
    typeof,
    when,
)

# Thousands and decimal separators for US English and Costa Rican Spanish.
_ENGLISH_SEPARATORS = ",."
_SPANISH_SEPARATORS = "\u00a0,"

# At or above this value, adjacent doubles are more than a cent apart, so rounding to cents is a no-op.
_CENT_PRECISION_LIMIT = 2.0**46

# Any decimal with this many digits survives a round trip through a double.
_SAFE_DIGITS = 15

# A double has at most 309 integer digits, which fit into 18 limbs of 18 digits.
_NUM_LIMBS = 18
_LIMB_DIGITS = 18


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def round_scaled(value: Column, places: int = 2) -> Column:
    """Scale in double precision, round half to even, and scale back."""
    return rint(value * 10**places) / 10**places


def round_half_up(value: Column) -> Column:
    """Round the exact binary value to two decimal places, with ties away from zero."""
    abs_value = F.abs(value)
    fraction = abs_value % 1
    is_tie = (fraction * 8) % 2 == 1
    cents = when(is_tie, ceil(fraction * 100)).otherwise(
        rint(format_with_pattern(fraction, "0.00").cast("double") * 100)
    )
    rounded = signum(value) * ((abs_value - fraction) * 100 + cents) / 100
    return when(abs_value < _CENT_PRECISION_LIMIT, rounded).otherwise(value)


def fixed_text(value: Column, places: int) -> Column:
    """Format the exact binary value to ``places`` decimals, rounding half to even. Non-finite values return null."""
    abs_value = finite_or_null(F.abs(value))
    if places == 0:
        return concat(_sign_prefix(value), _exact_integer_digits(rint(abs_value)))
    fraction = abs_value % 1
    fraction_text = format_with_pattern(fraction, "0." + "0" * places)
    carry = fraction_text.startswith("1").cast("int")
    return concat(
        _sign_prefix(value),
        _exact_integer_digits(abs_value - fraction + carry),
        substring(fraction_text, 2, places + 1),
    )


def format_percent(value: Column) -> Column:
    return concat(fixed_text(value, 1), lit("%"))


def figure_text(value: Column) -> Column:
    """Format a summary statistic with two decimals, or as ``inf``, ``-inf`` or ``nan``."""
    non_finite_text = (
        when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .otherwise("nan")
    )
    return coalesce(fixed_text(value, 2), non_finite_text)


def format_grouped(value: Column, max_places: int = 1) -> Column:
    """Format the shortest decimal representation with US English separators.

    Ties round away from zero. Non-finite values return null.
    """
    abs_value = finite_or_null(F.abs(value))
    standard_text = format_with_pattern(
        F.round(abs_value, max_places), "#,##0." + "#" * max_places
    )
    large_value_text = regexp_replace(
        _shortest_integer_digits(abs_value), r"\B(?=(?:\d{3})+\z)", ","
    )
    return concat(
        _sign_prefix(value),
        when(abs_value < 2.0**53, standard_text).when(
            abs_value.isNotNull(), large_value_text
        ),
    )


def format_shortest(number: Column) -> Column:
    """Return the shortest decimal string for a finite number of any type. It may have an exponent or trailing zeros."""
    text = number.cast("string")
    may_be_too_long = (typeof(number) == "double") & (length(text) > _SAFE_DIGITS)
    return when(
        may_be_too_long, _format_shortest_scientific(number.cast("double"))
    ).otherwise(text)


def in_spanish(english_number: Column) -> Column:
    """Convert the output of `format_grouped` to Costa Rican Spanish separators."""
    return translate(english_number, _ENGLISH_SEPARATORS, _SPANISH_SEPARATORS)


def format_with_pattern(value: Column, pattern: str | Column) -> Column:
    """Format the value with a Java ``DecimalFormat`` pattern, which rounds exact ties to even."""
    return call_function("format_number", value, lit(pattern))


def _sign_prefix(value: Column) -> Column:
    """Return a minus sign for negative values, including negative zero (detected by the sign of its reciprocal)."""
    return when((value < 0) | ((value == 0) & (F.pow(value, -1.0) < 0)), "-").otherwise(
        ""
    )


def _exact_integer_digits(value: Column) -> Column:
    """Return the exact decimal digits of a non-negative, integer-valued double.

    Values too large for a long are rebuilt by repeatedly doubling their leading bits. Doubling a number
    stored in decimal limbs carries at most one into the next limb, so each step is a plain ``transform``.
    """
    base = 10**_LIMB_DIGITS

    def double_limbs(limbs: Column, _: Column) -> Column:
        def get_carry(index: Column) -> Column:
            return when(get(limbs, index + 1) >= base // 2, 1).otherwise(0)

        return transform(limbs, lambda limb, index: limb * 2 % base + get_carry(index))

    n_doublings = (log2(value) - 55).cast("int")
    leading_bits = (value / F.pow(2.0, n_doublings)).cast("long")
    initial_limbs = array_append(
        array_repeat(lit(0).cast("long"), _NUM_LIMBS - 1), leading_bits
    )
    limbs = aggregate(sequence(lit(1), n_doublings), initial_limbs, double_limbs)
    padded = array_join(
        transform(limbs, lambda limb: lpad(limb, _LIMB_DIGITS, "0")), ""
    )
    return when(value < 2.0**63, value.cast("long").cast("string")).otherwise(
        regexp_replace(padded, r"\A0+", "")
    )


def _shortest_integer_digits(abs_value: Column) -> Column:
    """Return the shortest round-trip digits of a large double, right-padded with zeros to its full length."""
    shortest = _format_shortest_scientific(abs_value)
    n_digits = substring_index(shortest, "e", -1).cast("int") + 1
    return rpad(regexp_replace(shortest, r"\.|e.*", ""), n_digits, "0")


def _format_shortest_scientific(value: Column) -> Column:
    """Format a double with the fewest of 15, 16 or 17 digits that round-trip. Java 17 prints too many by default."""
    candidates = transform(
        lit(["%.14e", "%.15e", "%.16e"]), lambda pattern: printf(pattern, value)
    )
    return get(F.filter(candidates, lambda text: text.try_cast("double") == value), 0)
