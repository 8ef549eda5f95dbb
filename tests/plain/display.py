"""Reference implementation of spreadsheet cell formatting, using exact arithmetic."""

import math
import operator
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

# Built-in number formats, which a workbook can reference by ID without defining them.
BUILT_IN_FORMATS = {
    0: "General",
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    12: "# ?/?",
    13: "# ??/??",
    14: "m/d/yy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yy h:mm",
    37: "#,##0 ;(#,##0)",
    40: "#,##0.00;[Red](#,##0.00)",
    45: "mm:ss",
    46: "[h]:mm:ss",
    49: "@",
}
COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
}
TOKEN_PATTERN = re.compile(
    r'".*?"|[\\_*].|\[.*?\]|General|AM/PM|# \?+/\?+|[#0?][#0?,.]*(?:E\+00)?|([ymdhs])\1*|.'
)


def shown(cell_type, raw_value, format_code, is_1904):
    sections = format_code.split(";")
    if cell_type == "text" and len(sections) == 4:
        return "".join(
            raw_value if token == "@" else render_literal(token)
            for token in tokens(sections[3])
        )
    if cell_type not in ("number", "date"):
        return (
            {"0": "FALSE", "1": "TRUE"}[raw_value]
            if cell_type == "boolean"
            else raw_value
        )
    value = Decimal(raw_value)
    if conditions := re.findall(r"\[([<>=]+)(.*?)\]", format_code):
        condition_results = [
            COMPARISON_OPERATORS[op](value, Decimal(threshold))
            for op, threshold in conditions
        ]
        section_idx = [*condition_results, True].index(True)
        has_minus = value < 0
    else:
        section_idx = (
            1
            if value < 0 and len(sections) > 1
            else 2 if value == 0 and len(sections) > 2 else 0
        )
        has_minus = value < 0 and section_idx == 0
    format_tokens = tokens(sections[section_idx])
    if any(token[0] in "ymdhs" for token in format_tokens):
        return format_datetime(abs(value), format_tokens, is_1904)
    return "-" * has_minus + "".join(
        format_number(abs(value) * (100 if "%" in format_tokens else 1), token)
        for token in format_tokens
    )


def tokens(section):
    return [match[0] for match in TOKEN_PATTERN.finditer(section)]


def render_literal(token):
    text_by_prefix = {'"': token[1:-1], "\\": token[1:], "_": " ", "*": "", "[": ""}
    return (
        token[2:].partition("-")[0]
        if token.startswith("[$")
        else text_by_prefix.get(token[0], token)
    )


def format_number(magnitude, token):
    if token in ("General", "@"):
        if magnitude >= 10**11 or 0 < magnitude < Decimal("1e-9"):
            return re.sub(r"\.?0*E", "E", format_number(magnitude, "0.00000E+00"))
        text = format_number(magnitude, "0." + "0" * (9 - max(magnitude.adjusted(), 0)))
        return text.rstrip("0").rstrip(".") if "." in text else text
    if token[0] not in "#0?":
        return render_literal(token)
    if "/" in token:
        return format_fraction(Fraction(magnitude), token.count("?") // 2)
    decimal_places = len(re.sub(r"^[^.]*\.?|[,E].*", "", token))
    with localcontext(rounding=ROUND_HALF_UP, prec=400):
        if "E" in token:
            mantissa, exponent = f"{magnitude:.{decimal_places}E}".split("E")
            return f"{mantissa}E{int(exponent) if magnitude else 0:+03d}"
        mask = token.rstrip(",")
        text = f"{magnitude / 1000 ** (len(token) - len(mask)):{',' * (',' in mask)}.{decimal_places}f}"
    if "0" not in mask:
        return text.lstrip("0").rjust(mask.count("?"))
    return text.zfill(len(mask.lstrip("#,")))


def format_fraction(magnitude, width):
    nearest = magnitude.limit_denominator(10**width - 1)
    whole, numerator = divmod(nearest.numerator, nearest.denominator)
    return (
        f"{whole or ''} {numerator:>{width}}/{nearest.denominator:<{width}}"
        if numerator
        else f"{whole}" + " " * (2 * width + 2)
    )


def format_datetime(serial_days, format_tokens, is_1904):
    seconds = int((serial_days * 86400).to_integral(ROUND_HALF_UP))
    epoch = (
        datetime(1904, 1, 1)
        if is_1904
        else datetime(1899, 12, 31 if serial_days < 60 else 30)
    )
    timestamp = epoch + timedelta(seconds=seconds)
    hour = int(f"{timestamp:%I}") if "AM/PM" in format_tokens else timestamp.hour
    strftime_codes = {
        "yy": "y",
        "yyyy": "Y",
        "mm": "m",
        "mmm": "b",
        "mmmm": "B",
        "dd": "d",
        "ddd": "a",
        "dddd": "A",
        "ss": "S",
    }
    token_values = {
        token: timestamp.strftime(f"%{code}") for token, code in strftime_codes.items()
    }
    token_values |= {
        "m": timestamp.month,
        "d": timestamp.day,
        "h": hour,
        "hh": f"{hour:02d}",
        "[h]": seconds // 3600,
        "AM/PM": f"{timestamp:%p}",
    }

    def is_minute_token(idx):
        return (
            format_tokens[idx] == "mm"
            and ":" in format_tokens[max(idx - 1, 0) : idx + 2]
        )

    parts = (
        (
            f"{timestamp:%M}"
            if is_minute_token(idx)
            else token_values.get(token, render_literal(token))
        )
        for idx, token in enumerate(format_tokens)
    )
    return "".join(map(str, parts))


def apply_digit_mask(number, format_code):
    """Format a number with a single-section mask of digit placeholders and literals.

    A mask ending in ``E+0`` adds an exponent.
    """
    if number is None or not math.isfinite(number):
        return None
    mask, exponent_marker, _ = format_code.partition("E")
    integer_mask, decimal_point, fraction_mask = mask.partition(".")
    integer_places, decimal_places = (
        len(re.findall("[#0?]", mask_part))
        for mask_part in (integer_mask, fraction_mask)
    )
    with localcontext(rounding=ROUND_HALF_UP, prec=400):
        magnitude = abs(Decimal(str(number)))
        exponent = (
            magnitude.adjusted() // integer_places * integer_places
            if exponent_marker and magnitude
            else 0
        )
        if (
            exponent_marker
            and round(magnitude.scaleb(-exponent), decimal_places) >= 10**integer_places
        ):
            exponent += integer_places
        whole, _, fraction = (
            f"{magnitude.scaleb(-exponent):.{decimal_places}f}".partition(".")
        )

    def fill_placeholders(mask_part, digits):
        padding = {"0": "0", "#": "", "?": " "}
        return re.sub(
            "[#0?]",
            lambda match: digits.pop(0) if digits else padding[match[0]],
            mask_part,
        )

    reversed_digits = whole.lstrip("0")[::-1]
    placeholder_values = [
        *reversed_digits[: integer_places - 1],
        *filter(None, [reversed_digits[integer_places - 1 :]]),
    ]
    formatted = (
        fill_placeholders(integer_mask[::-1], placeholder_values)[::-1]
        + decimal_point
        + fill_placeholders(fraction_mask, list(fraction.rstrip("0")))
    )
    return (
        "-" * (number < 0) + formatted + (f"E{exponent:+d}" if exponent_marker else "")
    )
