"""Parsing and type checks for text cells.

Configured reports and requests use *strict* parsing: tokens such as ``NA`` are missing values and
the entire cell must be a valid number. Reports without a config use *lenient* parsing: only empty
cells are blank, blanks count as zero, and a column is treated as numeric if its cells have a
numeric prefix.

Every cast is guarded by a regex, because Spark's casts accept more (``1d``, ``inf``) than either
mode does. The regexes are in turn guarded by much cheaper comparisons that short-circuit most cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    substr,
    substring,
    when,
)

# Strings that strict parsing treats as missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WHITESPACE = r"\p{IsWhite_Space}*+"
_UNSIGNED_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_STRICT_DECIMAL = rf"\A\s*+[+-]?{_UNSIGNED_DECIMAL}\s*+\z"
_STRICT_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_NUMBER_START = rf"\A{_WHITESPACE}[+-]?(?:\.?\d|Infinity)"
_LENIENT_DECIMAL = (
    rf"\A{_WHITESPACE}([+-]?(?:{_UNSIGNED_DECIMAL}|Infinity)){_WHITESPACE}\z"
)
_WHITESPACE_ONLY = rf"\A{_WHITESPACE}\z"
_RADIX_LITERAL = rf"\A{_WHITESPACE}0(?i:x[0-9a-f]++|o[0-7]++|b[01]++){_WHITESPACE}\z"

# Digits, signs, the decimal point and ASCII whitespace all sort before this character; letters do not.
_CHAR_AFTER_DIGITS = ":"

# Radix prefix letter -> (base, maximum number of digits that fit in 64 bits).
_RADIXES = {"x": (16, 16), "o": (8, 21), "b": (2, 64)}


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_extract(text, rf"(?s)\A{_WHITESPACE}(.*\P{{IsWhite_Space}})", 1)


def present(cell: Column) -> Column:
    """Return the cell, or null if it is one of the `MISSING_TOKENS`."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def decimal_value(cell: Column) -> Column:
    """Parse the cell strictly as a double, returning null if it is invalid."""
    return when(
        (cell < _CHAR_AFTER_DIGITS) & cell.rlike(_STRICT_DECIMAL), cell.cast("double")
    )


def integer_value(cell: Column) -> Column:
    """Parse the cell as a 64-bit integer, returning null if it is invalid."""
    return when(
        ~cell.contains(".") & cell.rlike(_STRICT_INTEGER), cell.try_cast("long")
    )


def boolean_value(cell: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring ASCII case. Any other value returns null."""
    return when(
        (octet_length(cell) <= 5) & lower(cell).isin("true", "false"),
        lower(cell) == "true",
    )


def filled(cell: Column) -> Column:
    """Return the cell, or null if it is empty. Whitespace, zero and ``NA`` are not considered empty."""
    return when(cell != "", cell)


def first_non_blank_pos(cells: Column) -> Column:
    """Return the 1-based position of the first non-blank cell in an array, or null if there is none."""
    first_non_blank = get(array_except(cells, lit(["", None])), 0)
    return when(get(cells, 0) != "", 1).otherwise(
        array_position(cells, first_non_blank)
    )


def starts_like_number(cell: Column) -> Column:
    """Check for a numeric prefix, as in ``12kg`` or ``2024-01-05``. Used for lenient type inference."""
    return ((cell >= "0") & (cell < _CHAR_AFTER_DIGITS)) | (
        ~_starts_with_letter(cell) & cell.rlike(_NUMBER_START)
    )


def is_numeric_text(cell: Column) -> Column:
    """Check whether the entire cell, ignoring surrounding whitespace, is a decimal number or ``Infinity``."""
    return ~_starts_with_letter(cell) & cell.rlike(_LENIENT_DECIMAL)


def lenient_value(cell: Column) -> Column:
    """Parse the cell leniently for statistics: blanks become 0 and unparseable cells become null."""
    is_ascii = length(cell) == octet_length(cell)
    number_text = when(is_ascii, cell).otherwise(
        regexp_extract(cell, _LENIENT_DECIMAL, 1)
    )
    return (
        when(is_numeric_text(cell), number_text.cast("double"))
        .when(cell.isNull() | cell.isin("", "false", "FALSE"), 0.0)
        .when(_starts_with_letter(cell), when(cell.isin("true", "TRUE"), 1.0))
        .when(cell.rlike(_WHITESPACE_ONLY), 0.0)
        .when(cell.rlike(_RADIX_LITERAL), _parse_radix_literal(lower(cell)))
    )


def parse_number_lenient(cell: Column) -> Column:
    """Parse the cell leniently for charts, defaulting to 0 if it is unparseable."""
    return coalesce(lenient_value(cell), lit(0.0))


def _starts_with_letter(cell: Column) -> Column:
    """Check whether the cell starts with an ASCII letter or symbol that rules out a number."""
    return cell.between(_CHAR_AFTER_DIGITS, "~") & ~cell.startswith("Infinity")


def _parse_radix_literal(literal: Column) -> Column:
    """Parse a lowercase 0x, 0o or 0b literal to the nearest double."""
    digits = regexp_extract(literal, r"0[xob]0*(\w+)", 1)

    def to_double(base: int, max_digits: int) -> Column:
        # Digits beyond 64 bits can only break a rounding tie, so any nonzero overflow is approximated as 0.5.
        overflow = substr(digits, lit(max_digits + 1))
        leading = concat_ws(
            ".",
            conv(substring(digits, 1, max_digits), base, 10),
            when(overflow.rlike("[^0]"), "5"),
        )
        return leading.cast("double") * F.pow(float(base), length(overflow))

    return coalesce(
        *(
            when(literal.rlike(rf"\A{_WHITESPACE}0{letter}"), to_double(*radix))
            for letter, radix in _RADIXES.items()
        )
    )
