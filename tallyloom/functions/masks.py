"""Format the absolute value of a number using one section of a spreadsheet number format.

A section is a sequence of *placeholders* surrounded by literal text. A placeholder is a single digit,
an exponent, an entire fraction or ``General``. The number is rounded once and its digits are assigned to
placeholders by position, so ``(000) 000-0000`` and ``# ##0.00`` need no special handling.

Rounding is applied to the decimal string, with ties rounded away from zero. This avoids floating-point
error and supports numbers of any length.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_repeat,
    call_function,
    concat,
    concat_ws,
    get,
    greatest,
    left,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    rint,
    rpad,
    rtrim,
    sequence,
    size,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_divide,
    try_mod,
    when,
    zeroifnull,
    zip_with,
)

from tallyloom.functions.columns import let

LITERAL = r'"[^"]*+"|[\\_*].|\[[^\]]*+\]'

_GENERAL = r"(?i:General)|@"
_FRACTION = r'([#0?]++(?:\\?+ |" ")++)?+([#0?]++)/([#0?]++|[1-9]\d*+)'
_EXPONENT = r"[Ee][+-][#0]++"
_PLACEHOLDER = rf"{_GENERAL}|{_FRACTION}|{_EXPONENT}|[#0?],*+"

# Marks placeholder positions while literals are rendered. This character cannot occur in a workbook.
_PLACEHOLDER_SENTINEL = "\uffff"
_GENERAL_DIGITS, _GENERAL_MANTISSA_PLACES = 10, 5

# Clamp exponents to avoid overflow. Any smaller number is displayed as zero anyway.
_MIN_EXPONENT = -(10**9)

# Enough terms because continued fraction denominators grow at least as fast as the Fibonacci numbers.
_TERMS_PER_DIGIT = 5


def parse_number_format(section: Column) -> Column:
    """Parse a section into the struct used by `apply_number_format`. Spark constant-folds this for a literal section."""
    with_integer_part = regexp_replace(
        section, rf"(?s)\A((?:{LITERAL}|(?!\.?[#0?]).)*+)(?=\.)", "$1#"
    )
    mask = ltrim(
        regexp_replace(
            with_integer_part, rf"(?s){LITERAL}|({_PLACEHOLDER}|\.)|.", "$1"
        ),
        lit("."),
    )
    n_percent_signs = regexp_count(regexp_replace(section, LITERAL, ""), lit("%"))
    n_scaling_commas = length(regexp_replace(mask, r",++[#0?]|[^,]", ""))
    return struct(
        extract_literals(_PLACEHOLDER, with_integer_part).alias("literals"),
        mask.rlike(_GENERAL).alias("is_general"),
        regexp_extract(mask, _FRACTION, 0).alias("fraction"),
        regexp_replace(mask, r"[^#0?,].*|,", "").alias("whole"),
        translate(regexp_extract(mask, r"\.[#0?,.]*+", 0), ",.", "").alias("decimals"),
        regexp_extract(mask, _EXPONENT, 0).alias("exponent"),
        mask.rlike(r"\A[#0?,]*,[#0?]").alias("is_grouped"),
        (2 * n_percent_signs - 3 * n_scaling_commas).alias("shift"),
    )


def apply_number_format(number_text: Column, parsed_format: Column) -> Column:
    """Format the absolute value of a finite decimal string using the result of `parse_number_format`."""

    def render(form: Column) -> Column:
        fraction_text = between(
            form["literals"],
            _format_fraction(F.abs(number_text.try_cast("double")), form["fraction"]),
        )
        decimal_text = let(
            let(_parse_decimal(number_text), partial(_split_number_parts, form)),
            partial(_fill_placeholders, form),
        )
        return when(form["fraction"] != "", fraction_text).otherwise(decimal_text)

    return let(parsed_format, render)


def extract_literals(placeholder_pattern: str, section: Column) -> Column:
    """Return the rendered literal text before each match of ``placeholder_pattern`` and after the last match."""
    segment_pattern = rf"(?s)((?:{LITERAL}|(?!{placeholder_pattern})[^{_PLACEHOLDER_SENTINEL}])*+)(?:{placeholder_pattern}|{_PLACEHOLDER_SENTINEL})"
    segments = regexp_extract_all(
        concat(section, lit(_PLACEHOLDER_SENTINEL)), lit(segment_pattern), 1
    )
    return split(
        render_literal(array_join(segments, _PLACEHOLDER_SENTINEL)),
        _PLACEHOLDER_SENTINEL,
    )


def between(literals: Column, text: Column) -> Column:
    """Join the result of `extract_literals`, inserting ``text`` at every placeholder position."""
    return call_function("array_join", literals, text)


def render_literal(fragment: Column) -> Column:
    """Render a format fragment with no placeholders, resolving quotes, escapes, currency symbols and padding."""
    padded = regexp_replace(fragment, rf"(?s)\G((?:(?!_)(?:{LITERAL}|.))*+)_.", "$1 ")
    return regexp_replace(
        padded, r'(?s)"([^"]*+)"|\\(.)|\[(?:\$([^-\]]*+))?+[^\]]*+\]|\*.', "$1$2$3"
    )


def _parse_decimal(number_text: Column) -> Column:
    """Parse a decimal string into ``digits`` (no leading zeros) and ``magnitude`` (the first digit's power of ten)."""
    mantissa = regexp_extract(number_text, r"[\d.]++", 0)
    raw_exponent = zeroifnull(get(split(number_text, "[Ee]"), 1).try_cast("double"))
    exponent = greatest(raw_exponent, lit(_MIN_EXPONENT)).try_cast("int")
    scale = exponent - length(split_part(mantissa, lit("."), lit(2)))
    return let(
        ltrim(replace(mantissa, lit(".")), lit("0")),
        lambda digits: struct(
            digits.alias("digits"),
            when(digits != "", length(digits) - 1 + scale).alias("magnitude"),
        ),
    )


def _split_number_parts(form: Column, number: Column) -> Column:
    """Round the number and split it into ``whole`` digits, ``fraction`` digits and an optional ``exponent``.

    Leading and trailing zeros are stripped. The exponent is a multiple of the number of placeholders
    before the decimal point, which supports engineering notation.
    """
    magnitude = zeroifnull(number["magnitude"] + form["shift"])
    needs_scientific = (magnitude > _GENERAL_DIGITS) | (magnitude <= -_GENERAL_DIGITS)
    fixed_places = greatest(_GENERAL_DIGITS - 1 - greatest(magnitude, lit(0)), lit(0))
    general_places = when(needs_scientific, _GENERAL_MANTISSA_PLACES).otherwise(
        fixed_places
    )
    exponent_step = greatest(length(form["whole"]), lit(1))
    has_exponent = when(form["is_general"], needs_scientific).otherwise(
        form["exponent"] != ""
    )
    scale = struct(
        when(form["is_general"], general_places)
        .otherwise(length(form["decimals"]))
        .alias("places"),
        when(has_exponent, magnitude - pmod(magnitude, exponent_step)).alias(
            "exponent"
        ),
    )

    def split_digits(places: Column, exponent: Column, digits: Column) -> Column:
        has_carry = exponent.isNotNull() & (length(digits) > exponent_step + places)
        return struct(
            when(has_carry, "1")
            .otherwise(left(digits, length(digits) - places))
            .alias("whole"),
            rtrim(lpad(right(digits, places), places, "0"), lit("0")).alias("fraction"),
            (exponent + when(has_carry, exponent_step).otherwise(0)).alias("exponent"),
        )

    def round_and_split(scale: Column) -> Column:
        n_digits = magnitude + 1 + scale["places"] - zeroifnull(scale["exponent"])
        rounded = let(n_digits, partial(_round_digits, number["digits"]))
        return let(rounded, partial(split_digits, scale["places"], scale["exponent"]))

    return let(scale, round_and_split)


def _round_digits(digits: Column, n: Column) -> Column:
    """Round a digit string half up to ``n`` digits. A carry out of the leading digit adds one more digit."""
    prefix = rtrim(left(digits, n), lit("9"))
    incremented_digit = concat(lit("0"), substring(prefix, -1, 1)).cast("int") + 1
    rounded_up = concat(
        left(digits, length(prefix) - 1),
        incremented_digit,
        repeat(lit("0"), n - length(prefix)),
    )
    should_round_up = (n >= 0) & (substr(digits, n + 1, lit(1)) >= "5")
    return (
        when(digits == "", "")
        .when(should_round_up, rounded_up)
        .otherwise(rpad(digits, n, "0"))
    )


def _fill_placeholders(form: Column, figures: Column) -> Column:
    """Substitute digits into the placeholders and interleave them with the literals.

    Integer digits fill from the right, and any extra digits go to the leftmost placeholder.
    An unfilled placeholder renders as a zero for ``0``, nothing for ``#`` and a space for ``?``.
    """
    integer_part = figures["whole"]
    fraction = figures["fraction"]
    literals = form["literals"]
    exponent = _format_exponent(
        figures["exponent"],
        when(form["is_general"], "E+00").otherwise(form["exponent"]),
    )
    decimal_point = when(fraction != "", ".")
    general_text = concat_ws(
        "",
        when(integer_part == "", "0").otherwise(integer_part),
        decimal_point,
        fraction,
        exponent,
    )

    n_extra_digits = length(integer_part) - length(form["whole"])
    filled = concat(left(form["whole"], -n_extra_digits), integer_part)
    grouped = when(
        form["is_grouped"], regexp_replace(filled, r"(?<=\d)(?=(?:\d{3})++\z)", ",")
    ).otherwise(filled)
    all_digits = concat(
        grouped, fraction, substr(form["decimals"], length(fraction) + 1)
    )
    digit_tokens = regexp_extract_all(
        replace(all_digits, lit("?"), lit(" ")), lit("#|(.,?)")
    )
    first_literal = F.slice(literals, 1, 1)
    other_literals = F.slice(literals, 2, size(literals))
    prefixes = concat(
        first_literal, array_repeat(lit(""), n_extra_digits), other_literals
    )
    segments = zip_with(
        prefixes,
        array_append(digit_tokens, exponent),
        lambda prefix, token: concat_ws("", prefix, token),
    )
    return (
        when(form["is_general"], between(literals, general_text))
        .when(form["whole"] == "", literals[0])
        .otherwise(array_join(segments, ""))
    )


def _format_exponent(exponent: Column, mask: Column) -> Column:
    sign = when(exponent < 0, "-").when(mask.contains("+"), "+").otherwise("")
    digits, width = F.abs(exponent).cast("string"), length(ltrim(mask, lit("Ee+-#")))
    return concat(lit("E"), sign, repeat(lit("0"), width - length(digits)), digits)


def _format_fraction(abs_value: Column, mask: Column) -> Column:
    """Format a value as the nearest fraction, or as a mixed number if the mask has an integer part.

    The mask either fixes the denominator or limits its number of digits.
    """
    integer_mask, numerator_mask, denominator_mask = (
        regexp_extract(mask, _FRACTION, group) for group in (1, 2, 3)
    )
    fixed_denominator = when(denominator_mask.rlike("[1-9]"), denominator_mask).cast(
        "double"
    )

    def approximate(denominator: Column) -> Column:
        numerator = F.round(abs_value * denominator)
        error = F.abs(abs_value - numerator / denominator)
        return struct(
            error,
            denominator.try_cast("long").alias("bottom"),
            numerator.try_cast("long").alias("top"),
        )

    def render(best: Column) -> Column:
        numerator = when(integer_mask == "", best["top"]).otherwise(
            best["top"] % best["bottom"]
        )
        integer_part = call_function("div", best["top"], best["bottom"]).cast("string")
        padded_numerator = lpad(
            numerator.cast("string"),
            greatest(length(numerator_mask), length(numerator)),
            " ",
        )
        fraction_text = concat(
            padded_numerator,
            lit("/"),
            rpad(best["bottom"].cast("string"), length(denominator_mask), " "),
        )
        return (
            when(integer_mask == "", fraction_text)
            .when(
                numerator == 0,
                concat(integer_part, repeat(lit(" "), length(fraction_text) + 1)),
            )
            .otherwise(
                concat(
                    when(integer_part == "0", "").otherwise(integer_part),
                    lit(" "),
                    fraction_text,
                )
            )
        )

    denominators = when(
        fixed_denominator.isNull(),
        _candidate_denominators(abs_value, length(denominator_mask)),
    ).otherwise(array(fixed_denominator))
    return let(array_min(transform(denominators, approximate)), render)


def _candidate_denominators(abs_value: Column, n_digits: Column) -> Column:
    """Return the denominators of the last convergent and the next semiconvergent. One gives the nearest fraction."""
    max_denominator = F.pow(10, n_digits) - 1

    def make_state(*values: Column) -> Column:
        names = "dividend", "divisor", "earlier", "latest"
        return struct(*(value.alias(name) for name, value in zip(names, values)))

    def euclid_step(state: Column, _: Column) -> Column:
        remainder = try_mod(state["dividend"], state["divisor"])
        quotient = rint(try_divide(state["dividend"] - remainder, state["divisor"]))
        next_denominator = state["earlier"] + quotient * state["latest"]
        return when(
            next_denominator <= max_denominator,
            make_state(state["divisor"], remainder, state["latest"], next_denominator),
        ).otherwise(state)

    def to_candidates(state: Column) -> Column:
        return array(
            state["latest"],
            max_denominator - (max_denominator - state["earlier"]) % state["latest"],
        )

    initial_state = make_state(lit(1.0), abs_value % 1, lit(0.0), lit(1.0))
    return aggregate(
        sequence(lit(0), _TERMS_PER_DIGIT * n_digits),
        initial_state,
        euclid_step,
        to_candidates,
    )
